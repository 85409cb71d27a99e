"""Exact search for the vectors with the highest inner products, over an impact-ordered index.

Components are whole numbers. Within a block of vectors, each dimension's components are
quantised to a few levels, and a posting segment lists the vectors at one level. For a query, a
segment's impact is what it can add to a score beyond the least that its dimension gives anyone.
Segments are processed from the highest impact down, one score at a time. The search stops when
what is left to add proves that only few vectors can still be among the best; these are scored
exactly, so quantisation never changes a result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import read_corpus_table

BLOCK_VECTORS = 16384
BLOCK_QUERIES = 2048
LEVELS = 16
# The proof is tried after every so many segments, and ends the search when at most this share of
# the block is left.
_ROUND = 64
_LEFT = 0.02


class ImpactIndex:
    """Posting segments of a block of vectors (one row each, whole numbers)."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.postings, dims, lows, highs = [], [], [], []
        for d, values in enumerate(vectors.T):
            order = np.argsort(values, kind="stable")
            values = values[order]
            span = int(values[-1]) - int(values[0]) + 1
            level = (values - values[0]).astype(np.float64) * LEVELS // span
            cuts = np.flatnonzero(np.diff(level, prepend=-1))
            self.postings += np.split(order.astype(np.int32), cuts[1:])
            dims += [d] * len(cuts)
            lows += values[cuts].tolist()
            highs += values[np.append(cuts[1:], len(values)) - 1].tolist()
        self.dims, self.lows, self.highs = (np.array(x, np.int64) for x in (dims, lows, highs))

    def search(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that are certain to include the ``k`` best, ties among them included."""
        n = len(self.vectors)
        if n <= k or not len(self.dims):
            return np.arange(n)
        weight = query[self.dims]
        least = np.minimum(weight * self.lows, weight * self.highs)
        most = np.maximum(weight * self.lows, weight * self.highs)
        floor = np.full(len(query), np.iinfo(np.int64).max)
        np.minimum.at(floor, self.dims, least)
        sure, impact = least - floor[self.dims], most - floor[self.dims]
        order = np.argsort(-impact, kind="stable")
        # After the i-th segment: the most that one more segment of each dimension could add.
        doubt = np.zeros(len(query), np.int64)
        np.maximum.at(doubt, self.dims, most - least)
        total = np.zeros(n, np.int64)
        for at in range(0, len(order), _ROUND):
            for s in order[at:at + _ROUND]:
                if sure[s]:
                    total[self.postings[s]] += sure[s]
            left = order[at + _ROUND:]
            ahead = np.zeros(len(query), np.int64)
            np.maximum.at(ahead, self.dims[left], impact[left])
            bar = np.partition(total, n - k)[n - k]
            # A vector's dimension is either done, off by its level's width at most, or still ahead.
            possible = np.flatnonzero(total + np.maximum(ahead, doubt).sum() >= bar)
            if len(possible) <= max(_LEFT * n, 4 * k):
                return possible
        return possible


def _search_block(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(rows: pa.Table) -> pa.Table:
        asked = rows["asked"].to_numpy(zero_copy_only=False)
        width = max(map(len, rows["vector"]), default=0)

        def side(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Each id once, in order, with its vector padded by zeros."""
            part = rows.filter(pa.array(mask))
            ids, first = np.unique(part["vec_id"].to_numpy(), return_index=True)
            vectors = np.zeros((len(ids), width), np.int64)
            for i, v in enumerate(part["vector"].take(pa.array(first))):
                vectors[i, :len(v)] = v.values.to_numpy()
            return ids, vectors

        (queries, wanted), (ids, vectors) = side(asked), side(~asked)
        found: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in schema]
        index = ImpactIndex(vectors) if len(ids) else None
        for query, vector in zip(queries, wanted) if index else ():
            near = index.search(vector, k + 1)  # one more, as the query itself does not count
            near = near[ids[near] != query]
            scores = vectors[near] @ vector
            best = np.lexsort((ids[near], -scores))[:k]
            for column, values in zip(found, (np.full(len(best), query), ids[near][best], scores[best])):
                column.append(values)
        return pa.table([np.concatenate(c) for c in found], schema=schema)

    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, best first.

    Both tables have ``vec_id`` and ``vector``, a list of whole numbers; a query never finds the
    vector with its own id. Ties go to the smaller id. A shorter vector counts as padded with
    zeros, an id given twice counts once, and rows with a null id or vector take no part. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Vectors and queries are dealt into blocks of bounded size by a hash of their ids; each pair of
    blocks is one task's work and gives ``k`` rows for each query.
    """
    def sized(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        whole = rows.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector")
        return whole, max(1, -(-whole.count() // size))

    (vectors, n), (queries, m) = sized(vectors, BLOCK_VECTORS), sized(queries, BLOCK_QUERIES)

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int, asked: bool) -> DataFrame:
        return rows.select("vec_id", "vector", F.lit(asked).alias("asked"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
                           F.explode(F.sequence(*(F.lit(i).cast("long") for i in (0, others - 1)))).alias(other))

    pairs = dealt(vectors, "block", n, "turn", m, False).unionByName(dealt(queries, "turn", m, "block", n, True))
    found = pairs.groupBy("block", "turn").applyInArrow(_search_block(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def whole_numbers(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``, its components times ``scale`` rounded down.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    parts = F.transform("embedding", lambda x: x.cast("double"))
    whole = embeddings.select("vec_id", parts.alias("v")).where("v IS NOT NULL").where(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return whole.select("vec_id", F.transform("v", lambda x: F.floor(x * scale)).alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = whole_numbers(read_corpus_table(spark, data_dir, "embeddings"))
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
