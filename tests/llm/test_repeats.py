"""Removal of repeated passages against a dictionary of all windows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import repeats


def plain(rows, width):
    """Words, removed count and kept words of each id, from the first place of every window."""
    words = {i: (t or "").encode().split() for i, t in rows.items()}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][p:p + width]), (i, p))
    out = {}
    for i, w in words.items():
        gone = set()
        for p in range(len(w) - width + 1):
            if first[tuple(w[p:p + width])] != (i, p):
                gone.update(range(p, p + width))
        out[i] = (len(w), len(gone), b" ".join(x for p, x in enumerate(w) if p not in gone))
    return out


def corpus():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    draw = lambda n: rng.choices(words, k=n)
    shared = [draw(n) for n in (19, 20, 21, 50, 120)]
    rows = []
    for i in range(150):
        text = draw(rng.randint(0, 60))
        for part in rng.choices(shared, k=rng.randint(0, 3)):
            text += part[rng.randint(0, 5):] + draw(rng.randint(0, 9))
        rows.append(" \n".join(text) if i % 5 else " ".join(text))
    rows += [rows[3], rows[3], "the " * 100, "the the " * 30, None, "", " \t ", "ß é " * 30, "\x0b\x0c a", "x" * 3000]
    rng.shuffle(rows)
    return dict(enumerate(rows))


@pytest.mark.parametrize("part_bytes, slice_bytes", [(1 << 21, 1 << 24), (500, 1 << 24), (500, 1000), (500, 1)])
def test_removed_words_equal_all_windows(spark, monkeypatch, part_bytes, slice_bytes):
    monkeypatch.setattr(repeats, "PART_BYTES", part_bytes)
    monkeypatch.setattr(repeats, "SLICE_BYTES", slice_bytes)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "a", 2) for i, t in rows.items()],
                                 "doc_id long, text string, spans string, n_words int").repartition(5)
    out = repeats.cut_repeats(docs, counts=True)
    assert out.columns == ["doc_id", "text", "spans", "n_words", "n_words_", "n_removed"]
    found = {r.doc_id: (r["n_words_"], r.n_removed, b" ".join((r.text or "").encode().split()))
             for r in out.collect()}
    assert found == plain(rows, 20)


def test_layout_of_kept_text_stays(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    docs = spark.createDataFrame([(1, passage), (2, f"  head\n\n{passage}\n tail  end\n")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in repeats.cut_repeats(docs).collect()} == {
        1: passage, 2: "  head\n\ntail  end\n"}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(f"p{i}" for i in range(30))
    docs = spark.createDataFrame([(4, text), (4, text), (None, text), (5, text)], "doc_id long, text string")
    found = [(r.doc_id, r.text) for r in repeats.cut_repeats(docs).collect()]
    assert sorted(found, key=str) == sorted([(4, text), (4, text), (None, text), (5, "")], key=str)
    assert repeats.cut_repeats(docs.limit(0)).count() == 0


def test_different_texts_that_share_an_id(spark):
    a, b = (" ".join(f"{k}{i}" for i in range(30)) for k in "ab")
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (3, b + " end")], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in repeats.cut_repeats(docs).collect()) == [(1, a), (2, ""), (2, b), (3, "end")]


def test_spans_of_a_document_given_twice_in_one_part():
    a, b, c = (" ".join(f"{k}{i}" for i in range(25)) for k in "abc")
    rows = [(1, a), (2, c), (9, f"{a} {b} {c}"), (9, f"{a} {b} {c}")]
    part = pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows]), pa.array([hash(t) % 99 for _, t in rows], pa.int32()),
                                        pa.array([t.encode() for _, t in rows])], names=["doc_id", "text_key", "text"])
    found = [r for batch in repeats._seed(20, 8, 1)(iter([part])) for r in batch.to_pylist() if r["doc_id"] is not None]
    spans = [(r["doc_id"], np.frombuffer(r["data"], "<i4").reshape(-1, 2).tolist()) for r in found]
    assert spans == [(9, [[0, 25], [50, 75]])]


def test_digest_of_all_documents(spark, sf_small):
    rows = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    expected = {i: (n, gone, hashlib.sha256(kept).hexdigest()) for i, (n, gone, kept) in plain(rows, 20).items()}
    found = repeats.document_repeats(spark, sf_small).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected
