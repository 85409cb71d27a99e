"""Main text of web pages, by a wrapper induced from each host's pages.

Pages of one host are made from one template. Every page is aligned with a reference page of its
host by simple tree matching: the pairing of nodes, in order and level by level, that pairs the
most. Text that stays the same wherever pages differ is template; slots whose text varies hold
content. Menus, adverts, forms, comments and the like vary too, so elements that say they are such
are left out, and where a page marks its article, only that part counts.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.common import cut_lineage, free_name, read_corpus_table
from riskloom.llm.url_filter import url_host

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby rt rp s samp small "
              "span strike strong sub sup time tt u var wbr".split())
_HEAD = set("base link meta noscript script style template title".split())
# Elements that never hold main text.
_OTHER = set("aside audio button canvas datalist dialog embed fieldset footer form frameset head iframe input label "
             "map math menu nav noscript object optgroup option script select style svg template textarea title "
             "video".split())
_OTHER_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search "
                   "toolbar".split())
# Words in a class or id that mark such elements.
_OTHER_WORDS = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                   "cookies disqus footer login masthead menu modal nav navbar navigation newsletter notice notices "
                   "notification pagination popup promo promotion related respond share sharing sidebar signup social "
                   "sponsor sponsored subscribe toolbar widget".split())
_MAIN = {"article", "main"}
# A start tag that ends an open element of these kinds, looked for up to the enclosing list or table.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "tbody": {"thead", "tbody"}, "tfoot": {"tbody"}, "option": {"option"}}
_SCOPES = {"ul", "ol", "dl", "table", "select", "article", "section", "div", "main", "body"}
# Text is template if it is the same on so many differing pages, and on this share of them.
MIN_PAGES = 3
SAME_SHARE = 0.9
# The hosts' reference pages are sent to every task up to this size.
BROADCAST_CHARS = 16 << 20


class Node:
    """A block element with its child blocks, or, with the tag ``#``, a piece of text."""

    __slots__ = ("tag", "other", "parts", "text", "shape")

    def __init__(self, tag: str, other: bool = False, text: str = ""):
        self.tag, self.other, self.parts, self.text, self.shape = tag, other, [], text, 0


_TOKEN = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|!--.*?(?:-->|$)|[!?][^>]*>)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORDS = re.compile("[a-z]+")
_CUT_TAG = re.compile("<[a-zA-Z/!?]")
# Elements whose content is text, whatever it looks like.
_RAW = {"script", "style", "textarea", "title", "iframe", "noframes", "xmp"}


def _is_other(tag: str, attributes: str) -> bool:
    """Whether an element says that it holds no main text."""
    if tag in _OTHER:
        return True
    if tag in _MAIN or tag == "body":
        return False
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        value, name = value.lower(), name.lower()
        if (name == "hidden" or name == "role" and value.strip("\"'") in _OTHER_ROLES
                or name in ("class", "id") and not _OTHER_WORDS.isdisjoint(_WORDS.findall(value))):
            return True
    return False


class _Builder:
    """Turns tags and text into a block tree."""

    def __init__(self):
        self.root = Node("")
        self.open = [self.root]
        self.text: list[str] = []

    def end_text(self) -> None:
        if self.text:
            if text := " ".join("".join(self.text).split()):
                self.open[-1].parts.append(Node("#", text=text))
            self.text.clear()

    def close_to(self, kinds: set[str], scope: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in kinds:
                self.end_text()
                del self.open[i:]
                return
            if self.open[i].tag in scope:
                return

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.text.append(" ")
            return
        other = _is_other(tag, attributes)
        if tag in _INLINE and not other or tag == "html":
            return
        if tag not in _HEAD and self.open[-1].tag == "head":
            self.close_to({"head"}, set())
        if tag in _ENDS:
            self.close_to(_ENDS[tag], _SCOPES - {"tr"})
        elif tag not in _INLINE:
            self.close_to({"p"}, _P_SCOPES)
        self.end_text()
        if tag == "header":  # an article's own header holds its title
            other = not any(n.tag in _MAIN for n in self.open)
        if tag not in _VOID:
            node = Node(tag, other)
            self.open[-1].parts.append(node)
            self.open.append(node)

    def end(self, tag: str) -> None:
        if tag in _INLINE:
            if self.open[-1].tag == tag:
                self.close_to({tag}, set())
        elif tag not in _VOID:
            self.close_to({tag}, set() if tag in _P_SCOPES else _END_SCOPES)


_P_SCOPES, _END_SCOPES = _SCOPES | _OTHER, {"article", "main", "body"}


def parse(html: str) -> Node:
    """The block tree of a page. Unclosed and misplaced tags are repaired as browsers do mostly."""
    builder, at = _Builder(), 0
    if cut := _CUT_TAG.search(html, html.rfind(">") + 1):
        html = html[:cut.start()]
    while True:
        token = _TOKEN.search(html, at)
        text = html[at:token.start() if token else len(html)]
        if text:
            builder.text.append(unescape(text) if "&" in text else text)
        if not token:
            break
        closing, tag, attributes = token.groups()
        at = token.end()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
            continue
        builder.start(tag, attributes)
        if tag in _RAW:  # never main text
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
    builder.end_text()
    _shape(builder.root)
    return builder.root


def _in_order(root: Node) -> Iterator[Node]:
    todo = [root]
    while todo:
        node = todo.pop()
        yield node
        todo.extend(reversed(node.parts))


def _shape(root: Node) -> None:
    """Give every node a number that equals that of nodes with the same tags below."""
    for node in reversed(list(_in_order(root))):
        node.shape = hash((node.tag, *(p.shape for p in node.parts)))


def _codes(nodes: list[Node]) -> tuple[list[Node], np.ndarray]:
    """One node of each shape, and for each node the place of its shape among them."""
    places = {n.shape: i for i, n in reversed(list(enumerate(nodes)))}
    numbers = {shape: i for i, shape in enumerate(places)}
    return [nodes[i] for i in places.values()], np.array([numbers[n.shape] for n in nodes])


def _gains(a: list[Node], b: list[Node], depth: int, known: dict) -> Callable[[int], np.ndarray]:
    """What pairing a node of ``a``, given by its place, with each node of ``b`` is worth; equal shapes are weighed once."""
    (kinds, own), (others, columns) = _codes(a), _codes(b)
    table = np.array([[_weight(x, y, depth, known) for y in others] for x in kinds])
    return lambda i: table[own[i]][columns]


def _next_row(row: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Best weights with one more node of the first list; entry j is for the first j nodes of the second."""
    new = row.copy()
    np.maximum(row[1:], row[:-1] + gains, out=new[1:])
    return np.maximum.accumulate(new, out=new)


def _weight(a: Node, b: Node, depth: int, known: dict) -> int:
    """How many nodes the best matching of two trees pairs; below ``depth`` levels, tags decide.

    ``known`` keeps the weights of pairs of shapes.
    """
    if a.tag != b.tag:
        return 0
    if not depth or not a.parts or not b.parts:
        return 1
    key = a.shape, b.shape, depth
    if key not in known:
        if len(a.parts) == 1 or len(b.parts) == 1:
            known[key] = 1 + max(_weight(x, y, depth - 1, known) for x in a.parts for y in b.parts)
        else:
            gains, row = _gains(a.parts, b.parts, depth - 1, known), np.zeros(len(b.parts) + 1, int)
            for i in range(len(a.parts)):
                row = _next_row(row, gains(i))
            known[key] = 1 + int(row[-1])
    return known[key]


def _pair(a: list[Node], b: list[Node], known: dict) -> Iterator[tuple[Node, Node]]:
    """Pairs of two child lists in the matching of highest weight, however long they are.

    Only some rows of best weights are kept; those between them are worked out again on the way back.
    """
    low, ends = 0, (len(a), len(b))
    while low < min(ends) and a[low].shape == b[low].shape:
        low += 1
    tail = 0
    while tail < min(ends) - low and a[-1 - tail].shape == b[-1 - tail].shape:
        tail += 1
    yield from zip(a[:low], b[:low])
    yield from zip(a[len(a) - tail:], b[len(b) - tail:])
    a, b = a[low:len(a) - tail], b[low:len(b) - tail]
    tags = [x.tag for x in a]
    if tags == [y.tag for y in b] and len(set(tags)) == len(tags):
        yield from zip(a, b)  # no other pairing could pair more
        return
    if not a or not b:
        return
    gains, row, kept, step = _gains(a, b, 3, known), np.zeros(len(b) + 1, int), [], math.isqrt(len(a)) + 1
    for i in range(len(a)):
        if i % step == 0:
            kept.append(row)
        row = _next_row(row, gains(i))
    i, j = len(a), len(b)
    while i and j:
        best = [kept.pop()]
        first = len(kept) * step
        for k in range(first, i):
            best.append(_next_row(best[-1], gains(k)))
        while i > first and j:
            if best[i - first][j] == best[i - first - 1][j]:
                i -= 1
            elif best[i - first][j] == best[i - first][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                yield a[i], b[j]


def _references() -> Callable[[str], tuple[Node, dict[int, int], bytes]]:
    """A reader of reference pages: the tree, the number of each of its texts, in page order, and its digest.

    It keeps the pages it has read, for the task that made it.
    """
    known: dict[str, tuple[Node, dict[int, int], bytes]] = {}

    def read(html: str) -> tuple[Node, dict[int, int], bytes]:
        if html not in known:
            if len(known) >= 64:
                known.clear()
            root = parse(html)
            known[html] = root, {id(n): i for i, n in enumerate(n for n in _in_order(root) if n.tag == "#")}, _digest(root)
        return known[html]

    return read


def aligned_texts(page: Node, reference: Node) -> list[tuple[Node, Node]]:
    """Texts of two pages that simple tree matching pairs."""
    found, todo, known = [], [(page, reference)], {}
    while todo:
        a, b = todo.pop()
        if a.tag == "#":
            found.append((a, b))
        else:
            todo += _pair(a.parts, b.parts, known)
    return found


def main_text(page: Node, template: set[int]) -> str:
    """Text of the page without other elements and ``template`` nodes, one line for each block."""
    blocks: list[tuple[bool, str]] = []
    todo = [(page, False)]
    while todo:
        node, inside = todo.pop()
        if node.tag == "#" and id(node) not in template:
            blocks.append((inside, node.text))
        elif not node.other:
            inside = inside or node.tag in _MAIN
            todo += [(p, inside) for p in reversed(node.parts)]
    marked = [text for inside, text in blocks if inside]
    return "\n".join(marked or [text for _, text in blocks])


def _digest(page: Node) -> bytes:
    """Equal for copies: pages with the same text, whatever their menus, adverts and the like say."""
    return hashlib.blake2b(main_text(page, set()).encode("utf-8", "surrogatepass"), digest_size=16).digest()


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page, its digest and the texts of its host's reference that it is paired with.

    A text is given as twice its number, plus one if it is equal on both pages. Copies of the
    reference say nothing and are left out.
    """
    read = _references()
    for batch in batches:
        rows = []
        for host, html, reference in zip(*(batch[c].to_pylist() for c in ("host", "html", "reference"))):
            page, (root, numbers, copied) = parse(html), read(reference)
            if (digest := _digest(page)) != copied:
                rows.append((host, digest, [2 * numbers[id(b)] + (a.text == b.text) for a, b in aligned_texts(page, root)]))
        kinds = (pa.string(), pa.binary(), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([pa.array(r, k) for r, k in zip(list(zip(*rows)) or [()] * 3, kinds)],
                                         names=["host", "digest", "paired"])


@F.arrow_udf(T.StringType())
def _extract(pages: pa.Array, references: pa.Array, templates: pa.Array) -> pa.Array:
    out, read = [], _references()
    for html, reference, numbers in zip(pages.to_pylist(), references.to_pylist(), templates.to_pylist()):
        page, template = parse(html or ""), set()
        if numbers:
            root, order, _ = read(reference)
            fixed = set(numbers)
            template = {id(a) for a, b in aligned_texts(page, root) if a.text == b.text and order[id(b)] in fixed}
        out.append(main_text(page, template))
    return pa.array(out, pa.string())


def _with_small(pages: DataFrame, table: DataFrame, keys: list[str], text: str, how: str = "left") -> DataFrame:
    """Join with a written table, sent to every task if its texts are measured to be few.

    A larger table is joined by shuffling, where a host with very many pages can be split.
    """
    size = table.agg(F.sum(F.length(text))).first()[0] or 0
    return pages.join(F.broadcast(table) if size <= BROADCAST_CHARS else table, keys, how)


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """For each host of ``pages`` (``page_id``, ``host``, ``html``): a reference page and its template texts.

    The reference is picked by a hash. ``template`` lists the numbers of its texts that are the
    same on at least ``MIN_PAGES`` differing pages and on ``SAME_SHARE`` of all where they are paired.
    Copies of one page count once.
    """
    whole = pages.where("html IS NOT NULL")
    picks = cut_lineage(whole.groupBy("host").agg(F.min(F.struct(F.xxhash64("page_id").alias("h"), "page_id")).alias("pick"))
                        .select("host", "pick.page_id"))
    references = cut_lineage(_with_small(whole, picks, ["host", "page_id"], "host", "inner").groupBy("host").agg(
        F.min("html").alias("reference")))
    distinct = _with_small(whole, references, ["host"], "reference", "inner").select("host", "html", "reference").mapInArrow(
        _evidence, "host string, digest binary, paired array<int>").groupBy("host", "digest").agg(
        F.min("paired").alias("paired"))
    counts = distinct.select("host", F.explode("paired").alias("text")).groupBy(
        "host", F.shiftright("text", 1).alias("number")).agg(
        F.count("*").alias("n"), F.sum(F.col("text").bitwiseAND(1)).alias("same"))
    template = counts.where((F.col("same") >= MIN_PAGES) & (F.col("same") >= SAME_SHARE * F.col("n"))).groupBy(
        "host").agg(F.collect_list("number").alias("template"))
    return cut_lineage(references.join(template, "host", "left"))


def extract_main_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """Add the main text of each page (``page_id``, ``url``, ``html``) as ``column``.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by line breaks in page order. Null and empty pages give an empty text. Pages of a host
    with few others are judged by their elements alone. All rows and columns come back; a column
    named like ``column`` is replaced.
    """
    host, reference, template = (free_name(pages.columns, c) for c in ("host", "reference", "template"))
    known = pages.withColumn(host, url_host(F.col("url")))
    wrappers = induce_wrappers(known.select("page_id", F.col(host).alias("host"), "html")).toDF(host, reference, template)
    return _with_small(known, wrappers, [host], reference).withColumn(column, _extract("html", reference, template)).drop(
        host, reference, template)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
