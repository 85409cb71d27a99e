"""Benchmark passages in a corpus, found by Wu-Manber search for many patterns at once.

Patterns are the windows of ``window_words`` consecutive words of the benchmark items; a shorter
item is one pattern. The search looks at the last two words of the place where a pattern could
lie. A shift table tells how many places can be skipped after that pair; where it says none,
the patterns ending in that pair and starting with the pair found there are compared word by word.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.common import as_bytes, binary_values, cut_lineage, free_name, read_corpus_table

WINDOW_WORDS = 13
# Benchmark text searched for in one pass over the documents; more text takes more passes.
PASS_BYTES = 4 << 20

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))

MATCHES = (T.StructType().add("n_words", "long")
           .add("hits", T.ArrayType(T.StructType().add("start", "integer").add("end", "integer")))
           .add("items", T.ArrayType(T.StringType())))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and all characters beyond ASCII."""
    return text.translate(_FOLD).split()


class _Patterns:
    """Shift table and buckets of patterns whose lengths are at least half of the longest."""

    def __init__(self, patterns: dict[tuple, set]):
        self.least = least = min(map(len, patterns))
        self.block = block = min(2, least)
        self.shift: dict[tuple, int] = {}
        self.ending: dict[tuple, dict[tuple, list]] = defaultdict(lambda: defaultdict(list))
        for words, items in patterns.items():
            for end in range(block, least + 1):
                pair = words[end - block:end]
                self.shift[pair] = min(self.shift.get(pair, least), least - end)
            self.ending[words[least - block:least]][words[:block]].append((words, items))

    def search(self, text: list[bytes], found: list, items: set) -> None:
        least, block, shift = self.least, self.block, self.shift
        beyond = least - block + 1
        end = least
        while end <= len(text):
            pair = tuple(text[end - block:end])
            skip = shift.get(pair, beyond)
            if skip:
                end += skip
                continue
            at = end - least
            for words, owners in self.ending[pair].get(tuple(text[at:at + block]), ()):
                if tuple(text[at:at + len(words)]) == words:
                    found.append((at, at + len(words)))
                    items |= owners
            end += 1


def _tables(items: list[tuple[str | None, bytes]], window: int) -> list[_Patterns]:
    by_size: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            # Lengths that differ by a factor of two or more would shorten the skips.
            by_size[size.bit_length()][tuple(words[at:at + size])] |= {item} - {None}
    return [_Patterns(p) for p in by_size.values()]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _matcher(items: list[tuple[str | None, bytes]], window: int):
    """Search one pass's items in texts, adding to what earlier passes found."""
    made: list[list[_Patterns]] = []

    @F.arrow_udf(MATCHES)
    def match(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        if not made:
            made.append(_tables(items, window))
        rows = []
        for text, before in zip(binary_values(texts), earlier.to_pylist()):
            words = words_of(text)
            found = [(h["start"], h["end"]) for h in before["hits"]] if before else []
            owners = set(before["items"]) if before else set()
            for patterns in made[0]:
                patterns.search(words, found, owners)
            rows.append({"n_words": len(words), "items": sorted(owners),
                         "hits": [{"start": a, "end": b} for a, b in _merged(found)]})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(span)),
                                         ("items", pa.list_(pa.string()))]))

    return match


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark in parts of about ``PASS_BYTES``, dealt out by a hash of the item.

    Each part is collected when it is asked for. There is always one, though it may be empty.
    """
    items = benchmark.where("text IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item"), as_bytes(F.col("text")).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(-(-size // PASS_BYTES), 1)
    part = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    for i in range(parts):
        yield [(r["item"], bytes(r["text"])) for r in items.where(part == i).collect()]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, column: str = "matches",
                        window_words: int = WINDOW_WORDS) -> DataFrame:
    """Add to each document what it shares with the benchmark (``item_id``, ``text``).

    ``column`` is a struct: ``n_words``, ``hits`` (merged word ranges, end exclusive, inside any
    occurrence of a window) and ``items`` (ids, as sorted strings, of the items with a window in
    the document). Null texts have no words; items without words match nothing; an item without
    an id still hits words but is not listed. All rows and columns of ``docs`` come back.

    The benchmark is read in parts of bounded size, each searched in one pass over the documents.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    found = docs.withColumn(column, F.lit(None).cast(MATCHES))
    for i, items in enumerate(_passes(benchmark)):
        found = cut_lineage(found) if i else found
        found = found.withColumn(column, _matcher(items, window_words)(as_bytes(F.col("text")), F.col(column)))
    return found


def hit_words(matches: str) -> Column:
    """Number of words inside an occurrence."""
    return F.aggregate(f"{matches}.hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])


def is_contaminated(matches: str) -> Column:
    """Whether at least a twentieth of the words are benchmark text."""
    return (hit_words(matches) > 0) & (20 * hit_words(matches) >= F.col(f"{matches}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which less than a twentieth is benchmark text."""
    column = free_name(docs.columns, "matches")
    return find_benchmark_text(docs, benchmark, column).where(~is_contaminated(column)).select(
        [F.col(f"`{c}`") for c in docs.columns])


@F.arrow_udf(T.StringType())
def _items_digest(items: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(",".join(i or ()).encode()).hexdigest() for i in items.to_pylist()])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text each document holds, and whether it is too much."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "matches.n_words", hit_words("matches").alias("n_hit"),
        F.size("matches.items").cast("long").alias("n_items"),
        _items_digest("matches.items").alias("items_sha256"),
        is_contaminated("matches").alias("contaminated"))
