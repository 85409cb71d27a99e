"""Main text of made-up pages, with and without marked articles."""

from __future__ import annotations

import re
from html import unescape

from riskloom.llm.main_text import aligned_texts, extract_main_text, main_text, page_texts, parse


def page(i, body):
    return (f'<!DOCTYPE html><html><head><title>T{i}</title><script>var t="</p>";</script></head><body>'
            f'<header><h1>Site</h1></header><nav><ul><li><a href="/">x{i}</a></li></ul></nav>{body}'
            f'<div class="comments"><p>Reader {i} says</p></div><footer>&copy; {i}</footer>')


def test_elements_and_blocks():
    html = page(1, '<div class="ad top">Buy</div><main><article><header><h2>A &amp;  B</h2></header><p>one <b>bo</b>ld<br>two'
                   '<p>&lt;three&gt;\n\tfour<ul><li>five<li>six</ul><form>name</form><div id="cookie-notice">ok?</div>'
                   '<aside>see also</aside><table><tr><td>a<td>b</table>seven<p role="alert">no</p></article></main>')
    assert main_text(parse(html), set()) == "A & B\none bold two\n<three> four\nfive\nsix\na\nb\nseven"


def test_only_whole_attribute_names_hide_an_element():
    shown = ['style="overflow:hidden"', 'aria-hidden="false"', 'title="the hidden truth"', "data-role=menu", 'data-id="nav"',
             """title='class="ad"'""", 'alt="a" data-class = "menu"', "title=hidden", 'href="/hidden/id=ad"']
    hidden = ["hidden", 'HIDDEN=""', 'title="x"hidden', "a=b hidden", 'Class = "top ad"', "id=nav", "role='menu'", "data-x/hidden"]
    for attributes in shown:
        assert main_text(parse(f"<div {attributes}><article>story</article></div>"), set()) == "story", attributes
    for attributes in hidden:
        assert main_text(parse(f"<div {attributes}>menu</div><p>story"), set()) == "story", attributes


def test_template_of_a_host_without_marked_articles(spark):
    rows = [(i, "http://a.b/x", page(i, f"<div><div>Share this page now</div><div><p>Story {i}</p>"
                                        + f"<p>Part {i}</p>" * (i % 4) + "</div><div>All about us</div></div>")) for i in range(12)]
    rows += [(20 + i, "http://a.b/copy", rows[3][2]) for i in range(30)]  # copies say nothing of the template
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    expected = {i: "\n".join([f"Story {i}"] + [f"Part {i}"] * (i % 4)) for i in range(12)}
    assert found == expected | {20 + i: expected[3] for i in range(30)}


def test_template_that_is_most_of_each_page(spark):
    labels = [f"<div>Label {k}</div>" for k in range(20)]
    def around(i, story):
        return page(i, "".join(labels[:10]) + story + "".join(labels[10:]))

    story = ["".join(f"<p>Story {i} part {k}</p>" for k in range(6)) for i in range(8)]
    rows = [(i, "http://a.b/x", around(i, f"<div>{story[i]}</div>")) for i in range(8)]
    rows += [(10 + i, "http://c.d/x", page(i, f"<article>{''.join(labels)}{story[i]}</article>")) for i in range(8)]
    rows += [(20 + i, "http://e.f/x", around(i, f"<div>{story[0]}</div>")) for i in range(8)]  # one page with other menus
    found = {r.page_id: r.text for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    expected = ["\n".join(f"Story {i} part {k}" for k in range(6)) for i in range(8)]
    assert [found[i] for i in range(8)] == expected
    assert [found[10 + i] for i in range(8)] == expected
    assert all(expected[0] in found[20 + i] for i in range(8))


def test_long_lists_are_paired_like_short_ones():
    """A page with some more blocks at its start and middle, of a made-up site."""
    for n in (6, 60, 600):
        rows = [f"<div><p>{i}</p>{'<ul><li>x</ul>' * (i % 3)}</div>" for i in range(n)]
        more = ["<div><h2>new</h2></div>"] * 3
        page_, reference = parse("".join(["<h1>a</h1>", *more, *rows[:n // 2], *more, *rows[n // 2:], "<h2>b</h2>"])), parse("".join(["<h3>c</h3>", *rows, "<h4>d</h4>"]))
        pairs = [(a.text, b.text) for a, b in aligned_texts(page_, reference)]
        assert len(pairs) == n + sum(i % 3 for i in range(n)) and all(a == b for a, b in pairs)


def test_odd_rows(spark):
    long = "word " * 200_000
    rows = [(1, None, None), (2, "", ""), (3, "http://a/", "no tags"), (3, "http://a/", "no tags"), (None, "http://a/", "<p>x"),
            (4, "http://a/", f"<article><p>{long}</p></article>"), (5, "http://a/", "<script>never closed"),
            (6, "http://b/", "</div></p><li>a &am <i>b"), (7, "http://b/", "<div>" * 3000 + "deep")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    found = [(r.page_id, r.text) for r in extract_main_text(pages).collect()]
    assert sorted(found, key=str) == sorted([
        (1, ""), (2, ""), (3, "no tags"), (3, "no tags"), (None, "x"), (4, long.strip()), (5, ""), (6, "a &am b"), (7, "deep")],
        key=str)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_articles_of_all_pages(spark, sf_small):
    """The articles of these pages hold only headings, paragraphs and line breaks."""
    def plain(html):
        article = html.partition("<article>")[2].partition("</article>")[0]
        blocks = re.split(r"</?(?:h1|p)>", re.sub(r"</?b>", "", article.replace("<br>", " ")))
        return "\n".join(t for b in blocks if (t := " ".join(unescape(b).split())))

    expected = {r.page_id: plain(r.html) for r in spark.read.parquet(f"{sf_small}/pages.parquet").collect()}
    found = page_texts(spark, sf_small).collect()
    assert {r.page_id: r.text for r in found} == expected
    assert all(r.n_chars == len(r.text) for r in found)
