"""Removal of passages that repeat across a corpus, by seed and extend.

A window is ``min_words`` consecutive words of one document. Every window is seeded at an anchor,
the word group with the smallest hash inside it, so equal windows always share their anchor and
its place (winnowing). Windows with one anchor meet in one bucket, where those that extend the
anchor by the same words to both sides are found and all but the earliest are marked. Marked
windows that touch merge into maximal repeated passages, which are cut from the text.

One document part at a time is handled with array operations. What repeats within such a part is
settled there, so a passage found in a third of all documents sends one copy for each part, not
one for each document, and no bucket fills up with it. A phrase that is frequent with ever other
surroundings still fills its bucket; such a bucket is worked off in slices, and the windows left of
each are dealt out again by their own hash, under which equal windows meet as well.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.common import as_bytes, binary_values, free_name, read_corpus_table

MIN_WORDS = 20
ANCHOR_WORDS = 8
# Bytes of text whose arrays are in memory at once; a longer document is one part by itself.
PART_BYTES = 2 << 20
BUCKETS_PER_PARTITION = 4
# Packed windows of a bucket that are compared at once; their arrays take some ten times as much.
SLICE_BYTES = 16 << 20

_WORD = np.ones(256, dtype=bool)
_WORD[[32, *range(9, 14)]] = False
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Rolling:
    """Hashes of many slices of a sequence, from prefix sums of a polynomial modulo 2**64."""

    def __init__(self, base: int):
        self.base, self.powers, self.inverse = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __call__(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if len(self.powers) <= len(values):
            for name, factor in (("powers", self.base), ("inverse", pow(self.base, -1, 1 << 64))):
                steps = np.full(len(values) + 1, factor, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[:len(values)], out=sums[1:])
        return _mix((sums[end] - sums[start]) * self.inverse[start])


def _word_places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a UTF-8 text start and end."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _WORD[data]
    step = np.diff(inside)
    return np.flatnonzero(step == 1), np.flatnonzero(step == -1)


# Spans of a text have its id; packed windows have none.
_SEEDS = pa.schema([("bucket", pa.int32()), ("doc_id", pa.int64()), ("text_key", pa.int32()), ("data", pa.binary())])
_SEEDS_DDL = "bucket int, doc_id long, text_key int, data binary"
_RUN = np.dtype([("anchor", "<u8"), ("doc", "<i8"), ("key", "<i4"), ("start", "<i4"), ("n", "<i4")])


def _span_rows(doc: np.ndarray, key: np.ndarray, start: np.ndarray, width: int, buckets: int) -> pa.RecordBatch:
    """One row for each text: its windows, merged where they follow one another directly.

    Spans are packed pairs of (first word, end word). A text goes by its document and a checksum, as
    different texts may share an id.
    """
    order = np.lexsort((start, key, doc))  # a document given twice runs through its starts twice
    doc, key, start = doc[order], key[order], start[order]
    text = np.ones(len(doc), bool)
    text[1:] = (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])
    first = text.copy()
    first[1:] |= start[1:] > start[:-1] + 1
    at = np.flatnonzero(first)
    last = np.append(at[1:], len(doc)) - 1
    spans = np.stack([start[at], start[last] + width], axis=1).astype("<i4")
    at = np.flatnonzero(text)
    cut = np.cumsum(first)[at] - 1
    packed = [spans[a:b].tobytes() for a, b in zip(cut, [*cut[1:], len(spans)])]
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(
        (doc[at] % buckets, doc[at], key[at], packed), _SEEDS)], schema=_SEEDS)


def _run_rows(runs: np.ndarray, tails: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket: runs of windows on one anchor, and six bytes of each window's hash."""
    order = np.argsort(bucket, kind="stable")
    begin = np.append(0, np.cumsum(runs["n"]))[:-1][order]
    runs, bucket = runs[order], bucket[order]
    ends = np.append(0, np.cumsum(runs["n"]))
    tails = tails[np.repeat(begin - ends[:-1], runs["n"]) + np.arange(len(tails))]
    used, cut = np.unique(bucket, return_index=True)
    data = [len(runs[a:b]).to_bytes(4, "little")
            + b"".join(runs[a:b][f].tobytes() for f in _RUN.names) + tails[ends[a]:ends[b]].tobytes()
            for a, b in zip(cut, [*cut[1:], len(runs)])]
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.nulls(len(used), pa.int64()), pa.nulls(len(used), pa.int32()),
                                       pa.array(data, pa.binary())], schema=_SEEDS)


def _not_first(order: np.ndarray, keys: list[np.ndarray], doc: np.ndarray,
               start: np.ndarray) -> np.ndarray:
    """Marks what has equal ``keys`` with something at an earlier place.

    ``order`` sorts by the keys and, among equals, by place. A row at the same place as the
    earliest one (a document given twice) is not later than it.
    """
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.zeros(len(order), bool)
    later[order] = (doc[order] != doc[head]) | (start[order] != start[head])
    return later


def _seed(min_words: int, anchor_words: int, buckets: int):
    """Find the windows of each part, settle those that repeat in it, send the others on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, words = _Rolling(_BASES[0]), _Rolling(_BASES[1])
        part: list[tuple[int, int, bytes]] = []
        size = 0

        def seeds() -> Iterator[pa.RecordBatch]:
            part.sort(key=lambda d: d[:2])
            data = np.frombuffer(b"\n".join(text for *_, text in part), np.uint8)
            begin, end = _word_places(data)
            if len(begin) < min_words:
                return
            codes = letters(_BYTE_CODES[data], begin, end)
            offsets = np.cumsum([0, *(len(text) + 1 for *_, text in part)])[:-1]
            owner = np.searchsorted(offsets, begin, side="right") - 1
            head = np.searchsorted(begin, offsets)
            n = len(codes)
            at = np.arange(n - min_words + 1)
            grams = words(codes, np.arange(n - anchor_words + 1), np.arange(anchor_words, n + 1))
            anchor = at + np.lib.stride_tricks.sliding_window_view(
                grams, min_words - anchor_words + 1).argmin(axis=1)
            window = words(codes, at, at + min_words)
            whole = owner[at] == owner[at + min_words - 1]
            at, anchor, window = at[whole], anchor[whole], window[whole]
            doc = np.array([d for d, *_ in part], np.int64)[owner[at]]
            key = np.array([k for _, k, _ in part], np.int32)[owner[at]]
            start = at - head[owner[at]]
            later = _not_first(np.argsort(window, kind="stable"), [window], doc, start)
            if later.any():
                yield _span_rows(doc[later], key[later], start[later], min_words, buckets)
            keep = ~later
            at, anchor, window, doc, key, start = (x[keep] for x in (at, anchor, window, doc, key, start))
            if not len(at):
                return
            new = np.ones(len(at), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
            first = np.flatnonzero(new)
            runs = np.empty(len(first), _RUN)
            runs["anchor"], runs["doc"], runs["key"], runs["start"] = grams[anchor[first]], doc[first], key[first], start[first]
            runs["n"] = np.diff(np.append(first, len(at)))
            bucket = (runs["anchor"] % np.uint64(buckets)).astype(np.int32)
            yield _run_rows(runs, window.view(np.uint8).reshape(-1, 8)[:, :6], bucket)

        for batch in batches:
            for doc, key, text in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), batch["text"]):
                text = text.as_py()
                part.append((doc, key, text))
                size += len(text)
                if size >= PART_BYTES:
                    yield from seeds()
                    part, size = [], 0
        if part:
            yield from seeds()

    return run


def _extend(min_words: int, buckets: int, slice_bytes: float):
    """Compare the windows of each bucket and mark all that start earlier somewhere.

    Spans that are settled already pass through. A bucket of more than ``slice_bytes`` is compared slice
    by slice; what is first in its slice is dealt out again, by its hash.
    """

    def repeats(packed: list[bytes], sliced: bool) -> Iterator[pa.RecordBatch]:
        runs, tails = [], []
        for data in packed:
            n, at = int.from_bytes(data[:4], "little"), 4
            part = np.empty(n, _RUN)
            for f in _RUN.names:
                part[f] = np.frombuffer(data, _RUN[f], n, at)
                at += n * _RUN[f].itemsize
            runs.append(part)
            tails.append(np.frombuffer(data, np.uint8, offset=at).reshape(-1, 6))
        run, tail = np.concatenate(runs), np.concatenate(tails)
        if not sliced:
            _, which, seen = np.unique(run["anchor"], return_inverse=True, return_counts=True)
            shared = seen[which] > 1  # windows on an anchor that occurs once repeat nowhere
            tail, run = tail[np.repeat(shared, run["n"])], run[shared]
        if not len(run):
            return
        n = run["n"]
        start = np.repeat(run["start"] - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(len(tail))
        doc, key, anchor = (np.repeat(run[f], n) for f in ("doc", "key", "anchor"))
        window = np.zeros((len(tail), 8), np.uint8)
        window[:, :6] = tail
        window = window.view("<u8").ravel()
        later = _not_first(np.lexsort((start, doc, window, anchor)), [anchor, window], doc, start)
        if later.any():
            yield _span_rows(doc[later], key[later], start[later], min_words, buckets)
        if sliced:
            left = np.ones((~later).sum(), _RUN)
            for f, values in (("anchor", anchor), ("doc", doc), ("key", key), ("start", start)):
                left[f] = values[~later]
            yield _run_rows(left, tail[~later], (window[~later] % np.uint64(buckets)).astype(np.int32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed: list[bytes] = []
        current, size, sliced = None, 0, False
        for batch in batches:
            settled = pc.indices_nonzero(batch["doc_id"].is_valid())
            if len(settled):
                yield batch.take(settled)
            for at in pc.indices_nonzero(batch["doc_id"].is_null()).to_pylist():
                bucket = batch["bucket"][at].as_py()
                if packed and (bucket != current or size >= slice_bytes):
                    sliced = sliced or bucket == current
                    yield from repeats(packed, sliced)
                    packed, size, sliced = [], 0, sliced and bucket == current
                current = bucket
                packed.append(batch["data"][at].as_py())
                size += len(packed[-1])
        if packed:
            yield from repeats(packed, sliced)

    return run


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS,
                      anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """Where documents (``doc_id``, ``text``) repeat what starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same one. Returns
    ``doc_id``, ``text_key`` (a checksum of the text) and ``spans``, a list of packed (first word, end
    word) pairs as 4-byte numbers, counted in words and possibly overlapping, for texts that have any.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    spark = docs.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(_seed(min_words, anchor_words, buckets), _SEEDS_DDL)
    for slice_bytes in (SLICE_BYTES, math.inf):
        found = found.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
            _extend(min_words, buckets, slice_bytes), _SEEDS_DDL)
    return found.groupBy("doc_id", "text_key").agg(F.collect_list("data").alias("spans"))


@F.arrow_udf(T.StructType().add("text", "string").add("n_words", "long").add("n_removed", "long"))
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept, words, removed = [], [], []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        data = np.frombuffer(text or b"", np.uint8)
        begin, end = _word_places(data)
        words.append(len(begin))
        if not found:
            removed.append(0)
            kept.append(text)
            continue
        pairs = np.frombuffer(b"".join(found), "<i4").reshape(-1, 2)
        depth = np.bincount(pairs[:, 0], minlength=len(begin) + 1)
        depth = np.cumsum(depth - np.bincount(pairs[:, 1], minlength=len(begin) + 1))[:-1]
        gone = np.concatenate([[0], (depth > 0).astype(np.int8), [0]])
        removed.append(int(gone.sum()))
        step = np.diff(gone)
        # A passage goes with the white space after it, up to the next kept word.
        stop = np.append(begin, len(data))
        left = zip([0, *stop[np.flatnonzero(step == -1)]], [*begin[np.flatnonzero(step == 1)], len(data)])
        kept.append(b"".join(text[a:b] for a, b in left))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(words, pa.int64()),
         pa.array(removed, pa.int64())], names=["text", "n_words", "n_removed"])


def cut_repeats(docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS,
                counts: bool = False) -> DataFrame:
    """The documents with every passage cut that starts earlier in the corpus.

    Each word covered by a repeated window of ``min_words`` words goes; the first occurrence and
    the layout of what is left stay. Windows are judged on the input. With ``counts``, columns
    ``n_words`` and ``n_removed`` are added (with underscores after the name if it is taken).

    Every input row comes back with all its columns. Null texts stay null and have no words; a
    text that is a repeat as a whole becomes empty. Rows without an id are left as they are.
    Equal rows that share an id are one document given twice: neither is a repeat of the other.
    Different texts that share an id are judged each by itself.
    """
    spans, cut = free_name(docs.columns, "spans"), free_name(docs.columns, "cut")
    doc, text = free_name(docs.columns, "repeat_id"), free_name(docs.columns, "repeat_text")
    found = repeated_passages(docs, min_words, anchor_words).toDF(doc, text, spans)
    joined = docs.join(found, (F.col("doc_id") == F.col(doc)) & (F.hash("text") == F.col(text)), "left").withColumn(
        cut, _cut(F.col("text").cast("binary"), F.col(spans)))
    columns = [F.col(f"{cut}.text").alias(c) if c.lower() == "text" else F.col(f"`{c}`")
               for c in docs.columns]
    if counts:
        columns += [F.col(f"{cut}.{c}").alias(free_name(docs.columns, c)) for c in ("n_words", "n_removed")]
    return joined.select(columns)


@F.arrow_udf(T.StringType())
def _words_digest(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(b" ".join(t.split())).hexdigest() for t in binary_values(texts)])


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the words that stay."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return cut_repeats(docs, counts=True).select(
        "doc_id", "n_words", "n_removed", _words_digest(as_bytes(F.col("text"))).alias("kept_sha256"))
