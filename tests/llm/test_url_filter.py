"""URL parts, rules and the learned verdicts."""

from __future__ import annotations

import random

from riskloom.llm.url_filter import judge_urls


def plain(url):
    """Host, path and longest fitting rule of a URL."""
    rest = (url or "").partition("://")[2]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].partition("?")[0].partition("#")[0]
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    fits = [(len(h + p), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


ODD = [None, "", "no scheme", "http://", "https://NET/", "http://net", "http://a.net?x=/en/", "http://internet/x",
       "http://Example.NET/en/a#b", "http://x.example.net/en", "http://example.com/de/?q", "http://é.org/fr/ü",
       "http://a.org#/fr/", "x://y://z.net/", "http://a.b/" + "long/" * 4000, "http://example.com/de/://x.net/"]


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*ODD, ODD[4]])],
                                  "page_id long, url string, triples string")
    found = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(found) == len(ODD) + 1
    for i, url in enumerate(ODD):
        r = found[i]
        host, path, rule, verdict = plain(url)
        assert (r.host, r.path, r.rule) == (host, path, rule), url
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")
    assert found[0].verdict == "allow"
    assert judge_urls(pages.limit(0)).count() == 0


def test_models_tell_made_up_good_from_bad_urls(spark):
    rng = random.Random(4)
    good, bad = ["meadow", "river", "willow", "harbour"], ["xxqz", "zzkwin", "qqbetz", "kkzpill"]

    def url(words, top):
        return f"https://{'-'.join(rng.choices(words, k=2))}.{top}/{rng.choice(words)}/{rng.randrange(9999)}"

    rows = [(url(good, "ok"), "good") for _ in range(300)] + [(url(bad, "no"), "bad") for _ in range(300)]
    rows += [(url(good, "site"), "good?") for _ in range(100)] + [(url(bad, "site"), "bad?") for _ in range(100)]
    pages = spark.createDataFrame(rows, "url string, kind string")
    found = judge_urls(pages, [("ok", "/", "allow"), ("no", "/", "block")]).where("rule IS NULL")
    counts = {(r.kind, r.verdict): r["count"] for r in found.groupBy("kind", "verdict").count().collect()}
    assert counts.get(("good?", "allow"), 0) >= 98 and counts.get(("bad?", "block"), 0) >= 98
