"""Near-duplicate documents by SimHash fingerprints and pigeonring candidate filtering.

A document's fingerprint has bit b set when more than half of its word shingles' XXH64 hashes
have bit b set. Two fingerprints link when they differ in at most ``max_distance`` bits.

Candidates come from the pigeonring principle. Lay the fingerprint's segments on a ring. If two
fingerprints differ in at most t bits over m segments, then from some segment on, every chain of
l consecutive segments differs in at most floor(l * t / m) bits. With m = t + 1 the chain's first
segment is equal and the second differs in at most one bit, so each fingerprint is filed once
under its own two-segment key and looked up under the keys one flipped bit away. Within a key,
longer chains are held to their budgets before the full distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.common import as_bytes, binary_values, cut_lineage, read_corpus_table
from riskloom.llm.graph import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def simhash(text: bytes, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text, as an unsigned number; no words give zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    begin = list(accumulate(map(len, words), lambda total, n: total + n + 1, initial=0))
    last = [b - 1 for b in begin[shingle_words:]] or [len(joined)]
    spans = map(slice, begin, last)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(42)),
                         dtype="<u8", count=len(last))
    counts = np.zeros(64, dtype=np.int64)
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column (a long with the 64 bits) of a text column."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.array([simhash(t, shingle_words) for t in binary_values(texts)], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return of(as_bytes(text))


def _segments(max_distance: int) -> list[int]:
    """Widths of the ring's segments: one more than the allowed distance, as even as can be."""
    m = max_distance + 1
    return [64 // m + (i < 64 % m) for i in range(m)]


def _filed(prints: DataFrame, max_distance: int) -> DataFrame:
    """A row for each fingerprint and key: ``own`` where it is filed, else where it looks."""
    widths = _segments(max_distance)
    ways = []
    for i, first in enumerate(widths):
        second = widths[(i + 1) % len(widths)]
        turn = sum(widths[:i])
        ways += [(i, turn, 64 - first - second, flip) for flip in [0, *(1 << b for b in range(second))]]
    fields = ("start", "turn", "drop", "flip")
    way = F.explode(F.array(*(F.struct(*(F.lit(v).cast("long" if f == "flip" else "int").alias(f)
                                         for f, v in zip(fields, w))) for w in ways)))
    return prints.select("fingerprint", way.alias("way")).selectExpr(
        "way.start", "(shiftrightunsigned(shiftleft(fingerprint, way.turn)"
        " | shiftrightunsigned(fingerprint, 64 - way.turn), way.drop) ^ way.flip) as code",
        "way.flip = 0 as own", "fingerprint")


def _near(one: np.uint64, others: np.ndarray, masks: list, budgets: list) -> np.ndarray:
    """Which of ``others`` keep every chain's budget; the last mask is the whole fingerprint."""
    differ = others ^ one
    keep = np.ones(len(others), dtype=bool)
    for mask, budget in zip(masks, budgets):
        keep &= np.bitwise_count(differ & mask) <= budget
    return keep


def _links(prints: np.ndarray, masks: list, budgets: list) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect what is connected within a key, each fingerprint reached once.

    A fingerprint already reached is not compared again, so a dense group costs about one pass
    and gives one link for each member, not one for each pair.
    """
    left = prints
    while len(left) > 1:
        found, left = [left[0]], left[1:]
        while found and len(left):
            one = found.pop()
            near = _near(one, left, masks, budgets)
            if near.any():
                reached, left = left[near], left[~near]
                found.extend(reached)
                yield one, reached


def _link_within_keys(max_distance: int):
    widths = _segments(max_distance)
    ring = {}
    for i in range(len(widths)):
        masks, covered = [], 0
        for n in range(len(widths)):
            j = (i + n) % len(widths)
            covered |= ((1 << widths[j]) - 1) << (64 - sum(widths[:j + 1]))
            masks.append(np.uint64(covered))
        ring[i] = masks
    budgets = [(n + 1) * max_distance // len(widths) for n in range(len(widths))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def links(last: bool) -> pa.RecordBatch:
            start, code, own, prints = (np.concatenate(c) for c in zip(*held))
            held.clear()
            new = np.flatnonzero((np.diff(code) != 0) | (np.diff(start) != 0)) + 1
            cuts = np.concatenate([[0], new, [len(code)]] if last else [[0], new]).astype(np.int64)
            if not last:
                held.append(tuple(c[cuts[-1]:] for c in (start, code, own, prints)))
            sizes = np.diff(cuts)
            filed = np.add.reduceat(own[:cuts[-1]], cuts[:-1], dtype=np.int64) if len(sizes) else sizes
            one, other = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for k in np.flatnonzero((sizes > 1) & (filed > 0)):
                at = cuts[k]
                for a, reached in _links(prints[at:cuts[k + 1]], ring[int(start[at])], budgets):
                    one.append(np.full(len(reached), a))
                    other.append(reached)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c).view(np.int64)) for c in (one, other)], names=["a", "b"])

        for batch in batches:
            if batch.num_rows:
                start, code, own, prints = (batch[c].to_numpy(zero_copy_only=False)
                                            for c in ("start", "code", "own", "fingerprint"))
                held.append((start, code, own, prints.view(np.uint64)))
                if sum(len(h[1]) for h in held) >= 1 << 18:
                    yield links(last=False)
        if held:
            yield links(last=True)

    return run


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) whose fingerprints are linked, directly or not.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` of the group, one row per input row. Null, empty and blank texts have the
    fingerprint zero and are linked like any other. Rows with equal ids or equal texts share a
    group; a null ``doc_id`` gets a row, but never names a group with other ids. Other columns
    are ignored, whatever their names.

    Equal fingerprints are merged before the search, so exact copies cost one row however many
    there are. Only distinct fingerprints are shuffled under keys.
    """
    if not 1 <= max_distance <= 15:
        raise ValueError("max_distance must be between 1 and 15")
    prints = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle_words)
                                     .alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    filed = _filed(distinct, max_distance).repartition("start", "code")
    links = filed.sortWithinPartitions("start", "code").mapInArrow(
        _link_within_keys(max_distance), "a long, b long")
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    members = distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = members.join(named, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                           max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest id stays."""
    groups = near_copy_groups(docs, shingle_words, max_distance)
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents: fingerprint and group id of each."""
    return near_copy_groups(read_corpus_table(spark, data_dir, "documents"))
