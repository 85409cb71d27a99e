"""Mixing of sources to target weights, in exact quotas dealt over output shards.

Documents are cut into blocks of up to ``BLOCK_WORDS`` words. A source's target says how many of
its words the mix takes; its blocks are put in a random order and taken until the target is met,
all of them once before any is taken again. The taken blocks are dealt to the shards by a
splitting tree: each node splits its quotas of all sources between two halves of its shards with
a multivariate hypergeometric draw, as if the blocks had been shuffled together. Every task
derives the draws on its path from the seed, so no table of all shards is ever made. Within a
shard the blocks are shuffled by a hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.common import as_bytes, binary_values, cut_lineage, read_corpus_table

BLOCK_WORDS = 256
SHARD_BLOCKS = 8192
MAX_REPEATS = 2
# Groups into which the random order of a source is cut, so that no task sorts a whole source.
ORDER_GROUPS = 1024
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
# NumPy's hypergeometric draw takes up to this many blocks.
_DRAW_LIMIT = 10**9

_WORD = np.ones(256, dtype=np.int8)
_WORD[[32, *range(9, 14)]] = 0


def _blocks(with_text: bool):
    """Cut each document at every ``BLOCK_WORDS``-th word; blocks together give the whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc, source, text in zip(batch["doc_id"].to_pylist(), batch["source"].to_pylist(),
                                         binary_values(batch["text"])):
                begin = np.flatnonzero(np.diff(_WORD[np.frombuffer(text, np.uint8)], prepend=0) == 1)
                cuts = [0, *begin[BLOCK_WORDS::BLOCK_WORDS].tolist(), len(text)]
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    words = min(BLOCK_WORDS, len(begin) - i * BLOCK_WORDS)
                    rows.append((doc, source, i, words, text[a:b] if with_text else None))
                size += len(text)
                if size >= 1 << 23:
                    yield _rows(rows)
                    rows, size = [], 0
            yield _rows(rows)

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["doc_id", "source", "block", "words", "text"])

    return run


def cut_blocks(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """The blocks (``doc_id``, ``source``, ``block``, ``words``, ``text``) of all documents.

    An empty document has one block of no words. Rows that share an id are one document given
    twice, and rows without an id are left out.
    """
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       as_bytes(F.col("text")).alias("text"))
    blocks = rows.mapInArrow(_blocks(with_text), "doc_id long, source string, block int, words long, text binary")
    same = Window.partitionBy("doc_id", "block").orderBy("source", "words")
    return blocks.withColumn("again", F.lag("block").over(same).isNotNull()).where("NOT again").drop("again")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_repeats: float = MAX_REPEATS) -> dict[str | None, float]:
    """Words to take from each source.

    Sources, sorted by code point with null last, take the weights in turn and divide ``share``
    times all words by them. No source gives more than ``max_repeats`` times its words; what is
    over goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    rest = min(share, max_repeats) * sum(sizes.values())
    free = list(order)
    while free:
        total = sum(weight[s] for s in free)
        over = [s for s in free if rest * weight[s] / total > max_repeats * sizes[s]]
        if not over:
            return targets | {s: rest * weight[s] / total for s in free}
        for s in over:
            targets[s] = float(max_repeats * sizes[s])
        rest -= sum(targets[s] for s in over)
        free = [s for s in free if s not in targets]
    return targets


def _split(counts: np.ndarray, take: int, seed: Sequence[int]) -> np.ndarray:
    """How many of ``take`` blocks, drawn from all sources together, come from each source."""
    rng = np.random.default_rng(seed)
    if counts.sum() < _DRAW_LIMIT:
        return rng.multivariate_hypergeometric(counts, take, method="marginals")
    left, rest = np.zeros(len(counts), np.int64), int(counts.sum())
    for i, n in enumerate(counts.tolist()):
        rest -= n
        left[i] = _draw(n, rest, take, rng)
        take -= int(left[i])
    return left


def _draw(own: int, others: int, take: int, rng: np.random.Generator) -> int:
    """How many of ``take`` blocks come from a source, by inverting the hypergeometric distribution.

    All numbers within 12 standard deviations of the mean are weighed; a double holds no smaller chance.
    """
    total = own + others
    if not take or not own or not others:
        return min(take, own)
    mean = take * own / total
    spread = 12 * (mean * (others / total) * ((total - take) / max(1, total - 1))) ** 0.5 + 12
    low, high = max(0, take - others, int(mean - spread)), min(own, take, int(mean + spread))
    k = np.arange(low, high, dtype=float)
    steps = np.log((own - k) / (k + 1)) + np.log((take - k) / (others - take + k + 1))
    weight = np.append(0.0, np.cumsum(steps))
    chance = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(chance, rng.random() * chance[-1], side="right"))


def deal(source: np.ndarray, rank: np.ndarray, quotas: np.ndarray, shards: int, seed: int,
         known: dict[tuple[int, int], np.ndarray] | None = None) -> np.ndarray:
    """The shard of each block, given as source number and rank in that source's order.

    ``known`` keeps the draws of large nodes from one call to the next.
    """
    known = {} if known is None else known
    out = np.empty(len(rank), np.int64)
    total = int(quotas.sum())
    todo = [(0, shards, quotas, np.arange(len(rank)), rank)]
    while todo:
        low, high, counts, rows, place = todo.pop()
        if high - low == 1:
            out[rows] = low
            continue
        middle = (low + high) // 2
        take = total * middle // shards - total * low // shards
        left = known.get((low, high))
        if left is None:
            left = _split(counts, take, [seed, low, high])
            if counts.sum() >= _DRAW_LIMIT:
                known[low, high] = left
        goes_left = place < left[source[rows]]
        for part, a, b, n, shift in ((goes_left, low, middle, left, 0),
                                     (~goes_left, middle, high, counts - left, left)):
            if part.any():
                own = rows[part]
                todo.append((a, b, n, own, place[part] - (shift[source[own]] if b == high else 0)))
    return out


def _order(seed: int, turn: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(turn), *columns)


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
             max_repeats: int = MAX_REPEATS, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Decide which blocks of the documents the mix takes, and where they go.

    Returns the taken blocks (``shard``, ``position``, ``source``, ``doc_id``, ``block``,
    ``words``, ``turn``) and a row for each source (``source``, ``source_size``, ``target``).
    ``turn`` counts how often the block was taken before. The result depends only on the rows and
    the seed. A source's taken words differ from its target by half a block at most.

    Null and blank texts have no words and are not taken; a null source is a source of its own.
    """
    if any(w <= 0 for w in weights) or not weights:
        raise ValueError("weights must be positive")
    blocks = cut_lineage(cut_blocks(docs).drop("text"))
    sizes = {r["source"]: r["n"] for r in blocks.groupBy("source").agg(F.sum("words").alias("n")).collect()}
    targets = source_targets(sizes, weights, share, max_repeats)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    spark = docs.sparkSession
    sources = spark.createDataFrame([(i, s, sizes[s], targets[s]) for i, s in enumerate(names)],
                                    "number int, source string, source_size long, target double")
    turns = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("turn")
    order = F.xxhash64(F.lit(seed), "turn", "doc_id", "block")
    tickets = blocks.where("words > 0").select("*", turns).join(
        sources, blocks["source"].eqNullSafe(sources["source"])).select(
        "number", "turn", "doc_id", "block", "words", "source_size", "target", order.alias("order")).where(
        # A turn begins only when all blocks of the source were taken before.
        "turn * source_size < target").withColumn("part", F.pmod("order", F.lit(ORDER_GROUPS)))
    parts = tickets.groupBy("number", "turn", "part").agg(F.count("*").alias("n"), F.sum("words").alias("w"))
    before = Window.partitionBy("number").orderBy("turn", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("number", "turn", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n0"),
                          F.coalesce(F.sum("w").over(before), F.lit(0)).alias("w0"))
    within = Window.partitionBy("number", "turn", "part").orderBy("order", "doc_id", "block")
    ranked = tickets.withColumn("i", F.row_number().over(within) - 1).withColumn(
        "w", F.sum("words").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words"))
    taken = cut_lineage(ranked.join(starts, ["number", "turn", "part"])
                        .where("w0 + w + words / 2 <= target")
                        .select("number", "turn", "doc_id", "block", "words", (F.col("n0") + F.col("i")).alias("rank")))
    quotas = np.zeros(len(names), np.int64)
    for r in taken.groupBy("number").count().collect():
        quotas[r["number"]] = r["count"]
    shards = max(1, -(-int(quotas.sum()) // SHARD_BLOCKS))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            shard = deal(batch["number"].to_numpy(), batch["rank"].to_numpy(), quotas, shards, seed, known)
            yield pa.RecordBatch.from_arrays([pa.array(shard), *batch.columns],
                                             names=["shard", *batch.schema.names])

    dealt = taken.mapInArrow(assign, "shard long, " + ", ".join(f"{n} {t}" for n, t in taken.dtypes))
    shuffle = Window.partitionBy("shard").orderBy(_order(seed, -1, "doc_id", "block", "turn"), "number", "rank")
    mix = dealt.withColumn("position", F.row_number().over(shuffle)).join(
        sources.select("number", "source"), "number")
    return (mix.select("shard", "position", "source", "doc_id", "block", "words", "turn"),
            sources.select("source", "source_size", "target"))


def mixed_text(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the taken blocks with their text, in shards and in their order there.

    Options are those of ``plan_mix``. Returns ``shard``, ``position``, ``source``, ``doc_id``,
    ``block``, ``words`` and ``text``.
    """
    mix, _ = plan_mix(docs, **options)
    texts = cut_blocks(docs, with_text=True).select("doc_id", "block", "text")
    return mix.join(texts, ["doc_id", "block"]).select(
        "shard", "position", "source", "doc_id", "block", "words", F.col("text").cast("string").alias("text")
    ).repartition("shard").sortWithinPartitions("shard", "position")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, beside its size and its source's target."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mix, sources = plan_mix(docs)
    taken = mix.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    sizes = cut_blocks(docs).groupBy("doc_id", "source").agg(F.sum("words").alias("size"))
    return sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).join(
        taken, "doc_id", "left").select("doc_id", "size", "source_size", "target",
                                        F.coalesce("taken", F.lit(0)).alias("taken"))
