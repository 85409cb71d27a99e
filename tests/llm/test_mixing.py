"""Source quotas, shards and texts of the mix."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from riskloom.llm import mixing


def documents(spark):
    rows = [(i, f"s{i % 3}" if i % 4 else None, "w " * (i % 700), 1) for i in range(400)]
    rows += [(900, "s0", None, 1), (901, "s9", " \n", 1), (902, "s0", "word " * 30_000, 1), (903, "Z", "one", 1)]
    return rows, spark.createDataFrame(rows, "doc_id long, source string, text string, words int")


def test_targets_by_hand():
    assert mixing.source_targets({"b": 100, "a": 100, None: 100}) == {"a": 200.0, "b": pytest.approx(250 / 3), None: pytest.approx(500 / 3)}
    assert mixing.source_targets({"a": 10, "b": 0}) == {"a": 15.0, "b": 0.0}
    assert mixing.source_targets({}) == {}


def test_taken_words_meet_targets(spark):
    rows, docs = documents(spark)
    mix, sources = mixing.plan_mix(docs)
    size = {i: len((t or "").split()) for i, _, t, _ in rows}
    totals = Counter()
    for i, s, _, _ in rows:
        totals[s] += size[i]
    found = {r.source: (r.source_size, r.target) for r in sources.collect()}
    assert found == {s: (totals[s], pytest.approx(t)) for s, t in mixing.source_targets(totals).items()}
    taken, by_doc, blocks = Counter(), Counter(), Counter()
    drawn = mix.collect()
    for r in drawn:
        taken[r.source] += r.words
        by_doc[r.doc_id] += r.words
        blocks[r.doc_id, r.block, r.turn] += 1
    assert all(abs(taken[s] - t) <= mixing.BLOCK_WORDS / 2 for s, (_, t) in found.items())
    assert all(n <= 2 * size[i] for i, n in by_doc.items())
    assert set(blocks.values()) == {1}
    again, _ = mixing.plan_mix(docs.repartition(7))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, drawn), key=str)
    other, _ = mixing.plan_mix(docs, seed=1)
    assert sorted(map(tuple, other.collect()), key=str) != sorted(map(tuple, drawn), key=str)


def test_splitting_tree_deals_exact_quotas():
    quotas = np.array([5000, 300, 0, 1700])
    source = np.repeat(np.arange(4), quotas)
    rank = np.concatenate([np.arange(n) for n in quotas])
    shard = mixing.deal(source, rank, quotas, 7, seed=3)
    assert np.bincount(shard).tolist() == [1000] * 7
    share = np.bincount(shard[source == 0], minlength=7)
    assert share.std() > 0 and abs(share - 5000 / 7).max() < 100
    order = np.random.default_rng(0).permutation(len(rank))[:50]  # a task sees only some blocks
    assert (mixing.deal(source[order], rank[order], quotas, 7, seed=3) == shard[order]).all()


def test_splits_above_the_draw_limit_stay_exact():
    left = mixing._split(np.array([3 * 10**9, 10**9 + 1]), 2 * 10**9, [1])
    # A random draw with a standard deviation of about 14,000.
    assert left.sum() == 2 * 10**9 and 0 < abs(left[0] - 1.5 * 10**9) < 100_000


def test_texts_of_fully_taken_documents_come_back(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 64)
    rows, docs = documents(spark)
    out = mixing.mixed_text(docs, share=2.0).collect()  # twice everything
    parts = defaultdict(list)
    for r in out:
        parts[r.doc_id].append((r.block, r.text))
        assert len(r.text.split()) == r.words
    for i, _, text, _ in rows:
        once = sorted(parts[i])[::2]
        assert "".join(t for _, t in once) == (text if (text or "").strip() else "")
    places = sorted((r.shard, r.position) for r in out)
    assert len(set(places)) == len(out) and {p for _, p in places if _ == 0} == set(range(1, 1 + sum(s == 0 for s, _ in places)))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x y"), (1, "a", "x y"), (None, "a", "z")], "doc_id long, source string, text string")
    assert [(r.doc_id, r.words) for r in mixing.plan_mix(docs, share=1.0)[0].collect()] == [(1, 2)]
    assert mixing.mixed_text(docs.limit(0)).count() == 0


def test_large_draws_follow_the_hypergeometric_distribution(monkeypatch):
    counts, take = np.array([300, 0, 500, 200]), 400
    small = np.array([mixing._split(counts, take, [1, i]) for i in range(4000)])
    monkeypatch.setattr(mixing, "_DRAW_LIMIT", 1)
    large = np.array([mixing._split(counts, take, [2, i]) for i in range(4000)])
    assert (large.sum(axis=1) == take).all() and (large <= counts).all() and (large >= 0).all()
    assert large.mean(axis=0) == pytest.approx(small.mean(axis=0), abs=0.6)
    assert large.std(axis=0) == pytest.approx(small.std(axis=0), rel=0.08)


def test_a_draw_from_more_blocks_than_numpy_takes():
    counts = np.array([10 ** 11, 3 * 10 ** 11, 7])
    left = mixing._split(counts, 2 * 10 ** 11 + 3, [4, 0, 9])
    assert left.sum() == 2 * 10 ** 11 + 3 and (left <= counts).all()
    assert 0 < abs(left[0] - 5 * 10 ** 10) < 10 ** 6
