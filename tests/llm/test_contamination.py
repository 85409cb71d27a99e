"""Benchmark text in documents against a search for every window at every place."""

from __future__ import annotations

import hashlib
import random
import re

from riskloom.llm import contamination


def plain_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(text, items, window=13):
    words = plain_words(text)
    hit, found = set(), set()
    for item, item_text in items:
        target = plain_words(item_text)
        size = min(window, len(target))
        for i in range(len(target) - size + 1 if size else 0):
            for p in range(len(words) - size + 1):
                if words[p:p + size] == target[i:i + size]:
                    hit.update(range(p, p + size))
                    found.add(str(item))
    return (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
            bool(hit) and 20 * len(hit) >= len(words))


def tables():
    rng = random.Random(2)
    words = ["of", "the", "Und", "über", "x1", "É", "été", *(f"w{i}" for i in range(30))]
    draw = lambda n: rng.choices(words, k=n)
    items = [(i, " ".join(draw(n))) for i, n in enumerate([1, 2, 3, 5, 8, 12, 13, 14, 20, 40, 60, 13])]
    items[0] = (0, "rareword")
    items += [(20, items[8][1]), (8, items[8][1]), (21, None), (22, " ... "), (23, "")]
    texts = [None, "", " ,;", "rareword", "of the " * 20]
    for _ in range(120):
        text = draw(rng.randint(0, 80))
        for _ in range(rng.randint(0, 2)):
            part = plain_words(rng.choice(items)[1])
            text += part[rng.randint(0, 3):] + draw(rng.randint(0, 80))
        texts.append(rng.choice([" ", ", ", "-"]).join(text))
    return items, texts


def test_matches_equal_plain_search(spark, monkeypatch):
    items, texts = tables()
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, matches string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: plain(t, items) for i, t in enumerate(texts)}
    for size in (4 << 20, 300):  # in one pass over the documents, and in several
        monkeypatch.setattr(contamination, "PASS_BYTES", size)
        found = contamination.find_benchmark_text(docs, benchmark, "m").select(
            "doc_id", "m.n_words", contamination.hit_words("m"), "m.items",
            contamination.is_contaminated("m")).collect()
        assert {r[0]: (r[1], r[2], len(r[3]), hashlib.sha256(",".join(r[3]).encode()).hexdigest(), r[4])
                for r in found} == expected
    kept = contamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if not e[-1]}


def test_empty_tables_repeated_rows_and_items_without_id(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "x")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "b c")], "item_id long, text string")
    find = contamination.find_benchmark_text
    assert [r.matches.n_words for r in find(docs, benchmark.limit(0)).collect()] == [3, 3, 1]
    assert find(docs.limit(0), benchmark).count() == 0
    assert [(len(r.matches.hits), r.matches["items"]) for r in find(docs, benchmark).collect()] == [(1, []), (1, []), (0, [])]


def test_digest_of_all_documents(spark, sf_small):
    items = [tuple(r) for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect() if r.doc_id % 4 == 0}
    found = {r[0]: tuple(r[1:]) for r in contamination.document_contamination(spark, sf_small).collect()}
    assert {i: found[i] for i in texts} == {i: plain(t, items) for i, t in texts.items()}


def test_benchmark_parts_are_collected_one_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(contamination, "PASS_BYTES", 30)
    items = [(str(i), f"text {i}") for i in range(10)]
    passes = contamination._passes(spark.createDataFrame(items, "item_id string, text string").coalesce(1))
    assert sorted(next(passes) + [item for part in passes for item in part]) == [(i, t.encode()) for i, t in items]
