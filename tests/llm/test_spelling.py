"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from riskloom.llm import spelling
from riskloom.llm.spelling import count_words, group_variants, number_trie_nodes


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
    out = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        out[word] = (form, root, counts[word], len(near[word]), counts.get(form))
    return out


def found(df) -> dict[str, tuple]:
    rows = df.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def vocabulary() -> dict[str, int]:
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(0, 7))) for _ in range(500)}
    words |= {"letter", "leter", "lettter", "lettr", "x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499, "ÿz", "z"}
    return {w: rng.choice([1, 2, 10, 20, 100, 1000, 20000]) for w in words}


@pytest.mark.parametrize("partitions", [1, 7])
def test_variants_equal_all_comparisons(spark, partitions):
    counts = vocabulary()
    kept = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(partitions == 1).lower())
    try:
        words = spark.createDataFrame([(w, n, 1) for w, n in counts.items()], "word string, n long, id int")
        assert found(group_variants(words)) == plain_variants(counts)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", kept)


def test_nodes_are_shared_by_equal_prefixes_only(spark):
    words = spark.createDataFrame([(w,) for w in vocabulary()], "word string").repartition(5)
    prefixes = {}
    for r in number_trie_nodes(words, "word", "nodes").collect():
        assert len(r.nodes) == len(r.word) + 1
        for i, node in enumerate(r.nodes[:50]):
            assert prefixes.setdefault(node, r.word[:i]) == r.word[:i]
    assert len(set(prefixes.values())) == len(prefixes)


def plain_counts(texts) -> dict[str, int]:
    runs = [run for text in texts for run in re.findall("[A-Za-z\u00C0-\u00FF]+", text or "")]
    counts = Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in run) for run in runs)
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def test_word_counts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_COUNTED_WORDS", 3)
    rng = random.Random(2)
    words = ["ÉCOLES", "Écolesé", "abcdefg", "ABCDEFGH", "ab÷cdefgh", "Ÿabcdefgh", "x1abcdefghi", "naïvement", "short"]
    texts = [" ".join(rng.choices(words, k=20)) for _ in range(40)] + [None, "", "abcdefgh"]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word int").repartition(3)
    assert {r.word: r.n for r in count_words(docs).collect()} == plain_counts(texts)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert group_variants(count_words(docs)).collect() == []


def test_all_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    assert found(group_variants(count_words(docs))) == plain_variants(plain_counts([r.text for r in docs.collect()]))
