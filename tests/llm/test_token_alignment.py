"""Token alignment against overlaps worked out byte by byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from riskloom.llm import token_alignment
from riskloom.llm.token_alignment import align_tokens, byte_level_tokenizer, document_alignments, piece_tokenizer

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in (token_alignment.BYTE_LEVEL_FILE, token_alignment.PIECE_FILE)]
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def plain(texts: list[str | None]) -> list[tuple]:
    encoders = []
    for build, path in zip((byte_level_tokenizer, piece_tokenizer), FILES):
        with open(path, "rb") as f:
            encoders.append(build(f.read()))
    docs = []
    for text in texts:
        sides = []
        for encode, tokens in encoders:
            ids = encode([text or ""])[0]
            owner = [k for k, t in enumerate(ids) for _ in tokens[t]]
            sides.append((ids, owner, b"".join(tokens[t] for t in ids)))
        (a, own_a, bytes_a), (b, own_b, bytes_b) = sides
        if not text or not bytes_a == bytes_b == f" {text}".encode():
            docs.append(None)
            continue
        links = [(a[i], b[j]) for i, j in sorted(set(zip(own_a, own_b)))]
        ends = [k for k in range(1, len(own_a) + 1) if k == len(own_a) or own_a[k - 1] != own_a[k] and own_b[k - 1] != own_b[k]]
        groups = []
        for begin, end in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(ids[k]) for k in sorted(set(own[begin:end]))) for ids, own in ((a, own_a), (b, own_b))))
        docs.append((len(a), len(b), groups, links))
    counts = Counter(link for d in docs if d for link in d[3])
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if d is None else
            (d[0], d[1], len(d[2]), len(d[3]), sum(counts[k] == most[k[1]] for k in d[3]), sum(counts[k] for k in d[3]),
             hashlib.sha256(";".join(d[2]).encode()).hexdigest()) for d in docs]


@pytest.mark.parametrize("pairs, chars", [(1 << 22, 1 << 20), (60, 30)])
def test_alignment_equals_byte_overlaps(spark, monkeypatch, pairs, chars):
    monkeypatch.setattr(token_alignment, "PAIRS_PER_PASS", pairs)
    monkeypatch.setattr(token_alignment, "TEXT_CHARS", chars)
    texts = ["The quick brown fox", "The quick brown fox", "  two  spaces\n\n\ttab ", "naïve café — 東京 🙂", "<|endoftext|> <s> </s> <unk> <0x0A>",
             "a", " ", "\n", "", None, "▁ marked", "x" * 5000, "a" + " " * 120_000 + "b", "\x00\x01", "unbelievably antidisestablishmentarianism", "don't 12345 3.14 ..."]
    docs = spark.createDataFrame([(i, t, i * 2) for i, t in enumerate(texts)], "doc_id long, Text string, N_A int").repartition(3)
    out = align_tokens(docs, *FILES)
    assert out.columns == ["doc_id", "N_A", "n_a_", *COLUMNS[1:]]
    rows = {r[0]: tuple(r)[1:] for r in out.collect()}
    assert [rows[i] for i in range(len(texts))] == [(2 * i, *row) for i, row in enumerate(plain(texts))]


def test_all_documents_and_empty_table(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    found = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in document_alignments(spark, sf_small).collect()}
    assert found == dict(zip([r.doc_id for r in rows], plain([r.text for r in rows])))
    assert align_tokens(docs.limit(0), *FILES).collect() == []
