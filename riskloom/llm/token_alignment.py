"""Alignment of two tokenizers over a corpus: which tokens of one cover the text of which of the other.

Both tokenizers encode a whole text. Where both start a token with a space at the same byte, the text
splits into windows of a word or so. The same windows come back all over a corpus, so each is aligned
once for its pair of id tuples and looked up from then on.

A link is a token of the one and a token of the other whose bytes overlap. Links are packed and written
once; counts of linked id pairs are then gathered over the corpus and looked up for every document.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.common import cut_lineage, free_name, read_corpus_table
from riskloom.session import fresh_work_path

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# Code points of text whose tokens are in memory at once; a longer text is taken by itself.
TEXT_CHARS = 1 << 20
KNOWN_WINDOWS = 1 << 18
# Id pairs in memory at once; corpora with more take further passes over the packed links.
PAIRS_PER_PASS = 1 << 22

# Longer white space would overflow the stack of the fast encoder.
_LONG_SPACE = 50_000

Encoder = Callable[[list[str]], list[list[int]]]


# How text splits into words before byte pairs are merged.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_tokenizer(definition: bytes) -> tuple[Encoder, list[bytes]]:
    """Encoder of ``" " + text`` and the bytes of every token, from a byte-level BPE definition in JSON.

    Merges must be listed in the order of their ids, as they then rank by id. Special tokens are left
    out, so their strings in a text are plain text.
    """
    from tiktoken import Encoding

    model = json.loads(definition)["model"]
    ids = {token: i for token, i in model["vocab"].items()}
    merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the merges are not in the order of their ids")
    # Printable Latin-1 characters stand for their own byte, those from U+0100 on for the others in turn.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    learned = set(merged) | {ids[c] for c in byte}
    ranks = {bytes(byte[c] for c in token): i for token, i in ids.items() if i in learned}
    encoding = Encoding("corpus", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token

    def encode(text: str) -> list[int]:
        if len(text) > _LONG_SPACE and re.search(rf"\s{{{_LONG_SPACE}}}", text):
            return _plain_encode(definition, text)
        return encoding.encode_ordinary(f" {text}")

    return lambda texts: [encode(t) for t in texts], tokens


def _plain_encode(definition: bytes, text: str) -> list[int]:
    """A slower encoder that takes white space of any length."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition.decode())
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(f" {text}", add_special_tokens=False).ids


def piece_tokenizer(model: bytes) -> tuple[Encoder, list[bytes]]:
    """Encoder and the bytes of every token, from a SentencePiece model that puts a space before a text."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    tokens = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
              else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]
    return lambda texts: pieces.encode(texts, num_threads=1), tokens


_ALIGNED = [pa.field(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")] + [
    pa.field("groups_sha256", pa.string()), pa.field("links", pa.binary())]


def _aligner(byte_level: bytes, piece_model: bytes, pair_type: str) -> Callable[[list[str]], pa.StructArray]:
    """Build the tokenizers once in a task, and align texts with them."""
    encode_a, bytes_a = byte_level_tokenizer(byte_level)
    encode_b, bytes_b = piece_tokenizer(piece_model)
    (size_a, spaced_a), (size_b, spaced_b) = (
        (np.array([len(t) for t in tokens]), np.array([t.startswith(b" ") for t in tokens])) for tokens in (bytes_a, bytes_b))

    lengths_a, lengths_b, n_b = size_a.tolist(), size_b.tolist(), len(bytes_b)
    # By the tuple of a window's ids, packed to bytes; those of b are moved up, so that they differ from those of a.
    known: dict[bytes, tuple[str, bytes]] = {}

    def window(a: list[int], b: list[int]) -> tuple[str, bytes]:
        """The groups of a window as text, and its links."""
        ends_a, ends_b = list(accumulate([lengths_a[t] for t in a])), list(accumulate([lengths_b[t] for t in b]))
        if ends_a == ends_b:
            return (";".join([f"{t}|{u}" for t, u in zip(a, b)]),
                    array(pair_type, [t * n_b + u for t, u in zip(a, b)]).tobytes())
        links, i, j = [], 0, 0
        text, right = f"{a[0]}", f"|{b[0]}"  # the right side of a group follows when the group ends
        while True:
            links.append(a[i] * n_b + b[j])
            end_a, end_b = ends_a[i], ends_b[j]
            if end_a < end_b:
                i += 1
                text += f",{a[i]}"
            elif end_b < end_a:
                j += 1
                right += f",{b[j]}"
            else:
                i, j = i + 1, j + 1
                text += right
                if i == len(a):
                    return text, array(pair_type, links).tobytes()
                text, right = f"{text};{a[i]}", f"|{b[j]}"

    def document(text: str, a: list[int], b: list[int]) -> tuple[int, int, int, int, str, bytes]:
        # A byte-level tokenizer keeps every byte; the other one may normalise a text.
        if not text or b"".join(map(bytes_b.__getitem__, b)) != f" {text}".encode():
            return 0, 0, 0, 0, "", b""
        cuts, starts, packed = [], [], []
        for ids, size, spaced, up in ((a, size_a, spaced_a, 0), (b, size_b, spaced_b, len(bytes_a))):
            at = np.frombuffer(array("I", ids), np.uint32)
            packed.append((at + np.uint32(up)).tobytes())
            cuts.append(np.flatnonzero(spaced[at]))
            starts.append((np.cumsum(size[at]) - size[at])[cuts[-1]])
        _, *shared = np.intersect1d(*starts, assume_unique=True, return_indices=True)
        # Where the windows start and end, in bytes of the packed ids.
        (cut_a, cut_b), (packed_a, packed_b) = ([*(4 * cut[at]).tolist(), 4 * len(ids)] for cut, at, ids in zip(cuts, shared, (a, b))), packed
        keys = [packed_a[i:k] + packed_b[j:m] for i, k, j, m in zip(cut_a, cut_a[1:], cut_b, cut_b[1:])]
        found = list(map(known.get, keys))
        if None in found:
            if len(known) >= KNOWN_WINDOWS:
                known.clear()
            for at, aligned in enumerate(found):
                if aligned is None:
                    found[at] = known[keys[at]] = known.get(keys[at]) or window(
                        a[cut_a[at] // 4:cut_a[at + 1] // 4], b[cut_b[at] // 4:cut_b[at + 1] // 4])
        groups = ";".join([w[0] for w in found])
        links = b"".join([w[1] for w in found])
        return (len(a), len(b), groups.count(";") + 1, len(links) // array(pair_type).itemsize,
                hashlib.sha256(groups.encode()).hexdigest(), links)

    def align(texts: list[str]) -> pa.StructArray:
        rows = zip(*map(document, texts, encode_a(texts), encode_b(texts)))
        return pa.StructArray.from_arrays([pa.array(column, f.type) for column, f in zip(rows, _ALIGNED)], fields=_ALIGNED)

    return align


def _align(byte_level: bytes, piece_model: bytes, pair_type: str, text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = None
        for batch in batches:
            align = align or _aligner(byte_level, piece_model, pair_type)
            texts = [t or "" for t in batch[text_column].to_pylist()]
            first = size = 0
            for i, text in enumerate(texts, 1):
                size += len(text)
                if size >= TEXT_CHARS or i == len(texts):
                    rest = batch.slice(first, i - first).drop_columns([text_column])
                    yield pa.RecordBatch.from_arrays([*rest.columns, align(texts[first:i])],
                                                     names=[*rest.schema.names, "aligned"])
                    first, size = i, 0

    return run


def _count_pairs(pair_type: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                links = np.frombuffer(b"".join(batch["links"].slice(first, 1000).to_pylist()), pair_type)
                pairs, n = np.unique(links, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], names=["pair", "n"])

    return run


def _link_counts(known: Broadcast, pair_type: str):
    """A function of packed links: how many are their right token's most frequent, and the sum of counts."""

    @F.arrow_udf(T.StructType().add("n_best", "long").add("count_sum", "long"))
    def looked_up(packed: pa.Array) -> pa.Array:
        pairs, counts, best = known.value
        sums = []
        for row in packed.to_pylist():
            links = np.sort(np.frombuffer(row, pair_type))  # neighbours are found faster
            at = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
            at = at[pairs[at] == links]
            sums.append({"n_best": int(best[at].sum()), "count_sum": int(counts[at].sum())})
        return pa.array(sums, pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64())]))

    return looked_up


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of each text (``text``) by a byte-level tokenizer (a) and a piece tokenizer (b).

    Returns the other columns of ``docs`` and, with underscores after the name if it is taken: ``n_a`` and
    ``n_b`` tokens; ``n_groups``, the shortest stretches where tokens of both end together; ``n_links``;
    ``n_best``, the links that are the most frequent of their b id in the corpus; ``count_sum``, the corpus-wide
    counts of the links' id pairs added up; ``groups_sha256`` of the groups, written as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null, empty or changed by a tokenizer have no tokens: zeros and an empty digest. Repeated
    rows count again; an empty table gives an empty table. Each whole text is encoded at once.
    """
    spark = docs.sparkSession
    files = []
    for path in (byte_level_file, piece_file):
        with open(path, "rb") as f:
            files.append(f.read())
    n_b = len(piece_tokenizer(files[1])[1])
    pair_type = "I" if len(byte_level_tokenizer(files[0])[1]) * n_b < 1 << 32 else "Q"

    others = [c for c in docs.columns if c.lower() != "text"]
    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)], "text")
    schema = T.StructType([f for f in rows.schema if f.name != "text"]).add("aligned", T.StructType(
        [T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")]
        + [T.StructField("groups_sha256", T.StringType()), T.StructField("links", T.BinaryType())]))
    path = fresh_work_path(spark, "token_links")
    rows.mapInArrow(_align(*files, pair_type, "text"), schema).write.option("compression", "zstd").parquet(path)
    found = spark.read.parquet(path)

    pairs = found.select("aligned.links").mapInArrow(_count_pairs(pair_type), "pair long, n long").groupBy("pair").agg(
        F.sum("n").alias("n")).withColumn("b", F.col("pair") % n_b)
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))
    pairs = cut_lineage(pairs.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")))
    passes = max(1, -(-pairs.count() // PAIRS_PER_PASS))
    found = found.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k in range(passes):
        some = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == k).sort("pair").toArrow()
        if some.num_rows:
            known = spark.sparkContext.broadcast((some["pair"].to_numpy().astype(pair_type), some["n"].to_numpy(),
                                                  some["best"].to_numpy()))
            found = found.withColumn("more", _link_counts(known, pair_type)("aligned.links")).withColumns(
                {c: F.col(c) + F.col(f"more.{c}") for c in ("n_best", "count_sum")}).drop("more")
            if k < passes - 1:  # the next pairs take this pass's place in memory
                found = cut_lineage(found)
    results = {c: F.col(f"aligned.{c}") for c in ("n_a", "n_b", "n_groups", "n_links")}
    results |= {"n_best": F.col("n_best"), "count_sum": F.col("count_sum"), "groups_sha256": F.col("aligned.groups_sha256")}
    return found.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(others)],
                        *[value.alias(free_name(others, c)) for c, value in results.items()])


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of every document align; tokenizer files default to the folder in TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return align_tokens(docs, os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE))
