"""Near-copy groups against a comparison of all pairs."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from riskloom.llm import near_copies
from riskloom.llm.graph import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    grams = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """The smallest id reachable from each id, by repeated comparison of all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if group[j] < group[i] and (prints[i] ^ prints[j]).bit_count() <= distance:
                    group[i] = group[j]
                    changed = True
    return group


def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    near = []
    for text in base[:20]:
        for _ in range(4):
            changed = text.split()
            changed[rng.randrange(len(changed))] = rng.choice(words)
            near.append(" ".join(changed))
    return [*base, *near, base[0], base[0].upper(), None, "", " \t\n", "one", "One  two", "Ünï çödé ÀB c d"]


def test_groups_equal_comparison_of_all_pairs(spark):
    rows = dict(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows.items()],
                                 "doc_id long, text string, fingerprint string, root int")
    found = {r.doc_id: r for r in near_copies.near_copy_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows.items()}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == plain_groups(prints, 4)
    kept = near_copies.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(plain_groups(prints, 4).values())


def test_every_pair_within_the_distance_meets(spark):
    """Fingerprints that differ in any four bits share a key that leads to a link."""
    rng = random.Random(3)
    pairs = []
    for _ in range(1500):
        one = rng.getrandbits(64)
        other = one
        for b in rng.sample(range(64), rng.choice([1, 2, 3, 4, 4, 4])):
            other ^= 1 << b
        pairs.append((one, other))
    signed = [x - (1 << 64) if x >> 63 else x for pair in pairs for x in pair]
    prints = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    filed = near_copies._filed(prints, 4).repartition("start", "code").sortWithinPartitions("start", "code")
    links = filed.mapInArrow(near_copies._link_within_keys(4), "a long, b long").collect()
    found = {frozenset((r.a, r.b)) for r in links}
    assert {frozenset(signed[i:i + 2]) for i in range(0, len(signed), 2)} <= found


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "a b c d e"), (7, "a b c d e"), (9, "a b c d e"), (None, "zz")],
                                 "doc_id long, text string")
    found = near_copies.near_copy_groups(docs)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found.collect()) == [(0, 0), (7, 7), (7, 7), (9, 7)]
    assert near_copies.near_copy_groups(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, 1000 + i) for i in range(1, 300)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (None, 3), (2, 1)], "a long, b long")
    found = connected_components(edges).groupBy("root").agg(
        F.min("node").alias("low"), F.count("*").alias("n")).collect()
    assert sorted((r.low, r.n) for r in found) == [(0, 201), (1000, 300)]
