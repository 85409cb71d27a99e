"""Document lengths in flat token files that carry no index.

Such a file is one run of fixed-width token numbers, with a separator after each document. The
files are searched in blocks, each with array operations and by itself. A document may begin in
one block and end in a later one, so a running maximum over the blocks of a file (a prefix scan of
one short row for each block) tells every block where its first document began.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark lists it, and the path there."""
    return fs.FileSystem.from_uri(quote(path.replace("file:/", "file:///", 1) if path[:7] != "file://" else path, safe="/:@"))


def _in_ranges(files: DataFrame) -> bool:
    """Whether byte ranges of the files can be read; some stores are open to Spark's readers only."""
    first = files.select("path").first()
    try:
        return first is None or bool(_store(first["path"]))
    except (ValueError, OSError, NotImplementedError):
        return False


def _read(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Add the bytes of each block, a block at a time."""
    for batch in batches:
        for i, (path, at) in enumerate(zip(batch["path"].to_pylist(), batch["at"].to_pylist())):
            store, name = _store(path)
            with store.open_input_file(name) as file:
                file.seek(at)
                data = pa.array([file.read(block_bytes)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, data], names=[*batch.schema.names, "data"])


def _find(separators: Sequence[int], token_bytes: int, block_bytes: int | None = None):
    """Positions of the separators in each block, counted in tokens from the start of the file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _read(batches, block_bytes) if block_bytes else batches:
            ends = []
            for at, length, data in zip(*(batch[c].to_pylist() for c in ("at", "length", "data"))):
                tokens = np.frombuffer(data, f"<u{token_bytes}", len(data) // token_bytes)
                found = np.flatnonzero(np.isin(tokens, separators)) + at // token_bytes
                total = length // token_bytes
                if at + len(data) == length and len(tokens) and tokens[-1] not in separators:
                    found = np.append(found, total)  # the last document lacks its separator
                ends.append(found)
            yield pa.RecordBatch.from_arrays([batch["path"], batch["at"], pa.array(ends, pa.list_(pa.int64()))],
                                             names=["path", "at", "ends"])

    return run


def count_document_tokens(spark: SparkSession, path: str, separators: Sequence[int],
                          token_bytes: int = 2) -> DataFrame:
    """One row for each document in the token files at ``path`` (a folder or pattern).

    Tokens are little-endian and ``token_bytes`` wide; any of ``separators`` ends a document.
    Returns ``path``, ``document`` (its number in the file, from 0), ``start`` (its first token) and
    ``n_tokens`` (without the separator). Separators in a row enclose documents of no tokens. Text
    after the last separator is a document too; empty files have none, and bytes after the last
    whole token are ignored. Blocks of one file are dealt over all tasks. Only in a store
    that pyarrow cannot open is a file read as one value, of up to 2 GB.
    """
    if token_bytes not in (1, 2, 4, 8):
        raise ValueError("token_bytes must be 1, 2, 4 or 8")
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    ranges = _in_ranges(files)
    blocks = files.select("path", "length", *([] if ranges else ["content"]), F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(BLOCK_BYTES).cast("long"))).alias("at"))
    if ranges:
        blocks = blocks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path", "at")
    else:
        blocks = blocks.selectExpr("path", "length", "at", f"substring(content, cast(at + 1 as int), {BLOCK_BYTES}) as data")
    found = blocks.mapInArrow(_find(list(separators), token_bytes, BLOCK_BYTES if ranges else None),
                              "path string, at long, ends array<long>")
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.select("path", "ends", F.max(F.array_max("ends")).over(before).alias("last"),
                           F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("earlier"))
    starts = F.transform(F.concat(F.array(F.coalesce("last", F.lit(-1))), "ends"), lambda end: end + 1)
    return scanned.select("path", "earlier", F.posexplode(F.arrays_zip(F.slice(starts, 1, F.size("ends")).alias("start"),
                                                                       F.col("ends").alias("end")))).select(
        "path", (F.col("earlier") + F.col("pos")).alias("document"), "col.start",
        (F.col("col.end") - F.col("col.start")).alias("n_tokens"))
