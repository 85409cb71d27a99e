"""CSV files whose quoted fields hold line breaks, each read by many tasks.

A line break ends a record only outside quotes, and whether a place is inside quotes depends on all
quotes before it. So the file is first cut into pieces of whole lines, each with a note on whether it
holds an odd number of quotes. A running count over the notes, one short row for each piece, tells
every piece whether it starts inside a field. From then on the pieces are split into records
independently; the few records that cross from one piece to the next are put together by a shuffle.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import fresh_work_path

PIECE_LINES = 2000
# Notes of this many pieces are broadcast (some 10 MB); more are joined by a shuffle.
BROADCAST_PIECES = 100_000

_PIECES = pa.schema([("file", pa.string()), ("start", pa.int64()), ("n", pa.int64()), ("lines", pa.int64()),
                     ("odd", pa.bool_()), ("breaks", pa.bool_()), ("quoted_breaks", pa.bool_()), ("text", pa.string())])


def _cut(piece_lines: int, note_lines: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, n = None, 0
        for batch in batches:
            starts = batch["start"].to_numpy()
            files = batch["file"].dictionary_encode().indices.to_numpy()
            new = np.flatnonzero((np.diff(starts) != 0) | (np.diff(files) != 0)) + 1
            for first, end in zip([0, *new], [*new, batch.num_rows]):
                for at in range(first, end, piece_lines):
                    lines = batch["value"].slice(at, min(piece_lines, end - at)).to_pylist()
                    place = batch["file"][at].as_py(), int(starts[at])
                    split, n = place, (n + 1 if place == split else 0)
                    if place[1] == n == 0:
                        lines[:note_lines] = [""] * len(lines[:note_lines])
                    text = "\n".join(lines) + "\n"
                    parts = text.split('"')
                    row = (*place, n, len(lines), len(parts) % 2 == 0, any("\n" in p for p in parts[::2]),
                           any("\n" in p for p in parts[1::2]), text)
                    yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _PIECES)], schema=_PIECES)

    return run


def _joined_parts(lines: DataFrame, path: str) -> DataFrame:
    """Lines of the files in a folder, placed as if the files, in the order of their names, were one."""
    parts = lines.sparkSession.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("file"), "length")
    # One short row for each file.
    earlier = F.sum("length").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    placed = parts.select("file", F.coalesce(earlier, F.lit(0)).alias("before"))
    return lines.join(F.broadcast(placed), "file").select(
        "value", F.lit(path).alias("file"), (F.col("before") + F.col("start")).alias("start"))


def _pieces(spark: SparkSession, path: str, note_lines: int = 0, in_parts: bool = False) -> DataFrame:
    """Pieces of the files with, for each, whether it starts and ends ``inside`` quotes.

    ``origin`` is the piece where the record that is open at its start begins, ``line`` the number of its
    first line. The first ``note_lines`` lines of a file, which are free text, count as empty.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed package
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    if in_parts:
        lines = _joined_parts(lines, path)
    # Written, as two scans of a file may be split at different places.
    cut = fresh_work_path(spark, "csv", "pieces")
    lines.mapInArrow(_cut(PIECE_LINES, note_lines), "file string, start long, n long, lines long, odd boolean, breaks boolean, "
                                        "quoted_breaks boolean, text string").write.parquet(cut)
    pieces = spark.read.parquet(cut)

    before = Window.partitionBy("file").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    notes = pieces.drop("text").withColumn(
        "inside", F.coalesce(F.sum(F.col("odd").cast("long")).over(before), F.lit(0)) % 2 == 1)
    ends_inside = F.col("inside") != F.col("odd")
    opens = ends_inside & (~F.col("inside") | F.col("quoted_breaks"))
    notes = notes.select("file", "start", "n", "inside", ends_inside.alias("ends_inside"),
                         F.count("n").over(before).alias("earlier"),
                         (F.coalesce(F.sum("lines").over(before), F.lit(0)) + 1).alias("line"),
                         F.last(F.when(opens, F.struct("start", "n")), ignorenulls=True).over(before).alias("origin"))
    found = fresh_work_path(spark, "csv", "notes")
    notes.write.parquet(found)
    notes = spark.read.parquet(found)
    if notes.count() <= BROADCAST_PIECES:
        notes = F.broadcast(notes)
    return pieces.select("file", "start", "n", "text").join(notes, ["file", "start", "n"])


def _split(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The header of each file (file, header) and the other records (file, value), without their line breaks."""
    # Parts between quotes hold none themselves, so a quote with a letter can stand for a quote (q) and
    # for the end of a record (r) until the text is split.
    inside = F.col("inside").cast("int")
    marked = F.transform(F.split("text", '"'), lambda part, i: F.when(
        i % 2 == inside, F.replace(part, F.lit("\n"), F.lit('"r'))).otherwise(part))
    split = pieces.withColumn("parts", F.split(F.array_join(marked, '"q'), '"r')).drop("text")

    def text(value):
        return F.regexp_replace(F.replace(value, F.lit('"q'), F.lit('"')), r"\r\z", "")

    headers = split.where("earlier = 0").select("file", text(F.get("parts", F.lit(0))).alias("header"))
    # The last part is a record that goes on in the next piece, or empty.
    skipped = F.when(F.col("inside") | (F.col("earlier") == 0), 1).otherwise(0)
    whole = split.select("file", F.explode(F.slice("parts", skipped + 1, F.greatest(
        F.size("parts") - 1 - skipped, F.lit(0)))).alias("value"))
    begun = F.when(F.col("inside"), F.struct(F.col("origin").alias("begun"), F.get("parts", F.lit(0)).alias("value")))
    goes_on = F.when(F.col("ends_inside") & (~F.col("inside") | (F.size("parts") > 1)), F.struct(
        F.struct("start", "n").alias("begun"), F.element_at("parts", -1).alias("value")))
    crossing = split.where("inside OR ends_inside").select(
        "file", "start", "n", F.explode(F.array_compact(F.array(begun, goes_on))).alias("part"))
    joined = crossing.groupBy("file", "part.begun").agg(
        F.array_sort(F.collect_list(F.struct("start", "n", "part.value"))).alias("parts")).select(
        "file", F.array_join("parts.value", "").alias("value"))
    return headers, whole.unionByName(joined).select("file", text(F.col("value")).alias("value")).where("value <> ''")


_PARTS = pa.schema([("file", pa.string()), ("begun", pa.struct([("start", pa.int64()), ("n", pa.int64())])),
                    ("start", pa.int64()), ("n", pa.int64()), ("line", pa.int64()), ("whole", pa.bool_()), ("value", pa.string())])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each piece with their first lines; ``whole`` is false where another piece holds the rest."""
    for batch in batches:
        for piece in batch.to_pylist():
            lines = piece["text"].split("\n")[:-1]
            place = {k: piece[k] for k in ("file", "start", "n")}
            own, earlier = {"start": piece["start"], "n": piece["n"]}, piece["inside"]
            first, inside, found = 0, piece["inside"], []
            for at, line in enumerate(lines, 1):
                inside ^= line.count('"') % 2 == 1
                if not inside or at == len(lines):
                    found.append({**place, "begun": piece["origin"] if earlier else own, "line": piece["line"] + first,
                                  "whole": not inside and not earlier, "value": "\n".join(lines[first:at]) + "\n" * inside})
                    first, earlier = at, False
            yield pa.RecordBatch.from_pylist(found, schema=_PARTS)


def numbered_records(spark: SparkSession, path: str, note_lines: int = 0, in_parts: bool = False) -> DataFrame:
    """Every record of CSV files as it stands there, headers too: (file, line, value, n_fields).

    ``line`` is the number of the line on which the record starts, from 1; only line feeds end a line.
    The first ``note_lines`` lines of each file are left out, and so are empty lines. Records may have any
    number of fields. A file is read by many tasks, as in ``read_quoted_csv``.

    With ``in_parts``, ``path`` is a folder with one large file in parts: put together in the order of their
    names they give the file, and each ends with a line break. Records may cross from part to part, lines
    are counted through all of them, and ``file`` is the folder.
    """
    place = "struct<start: long, n: long>"
    parts = _pieces(spark, path, note_lines, in_parts).select("file", "start", "n", "text", "inside", "origin", "line").mapInArrow(
        _parts, f"file string, begun {place}, start long, n long, line long, whole boolean, value string")
    crossing = parts.where("NOT whole").groupBy("file", "begun").agg(
        F.min("line").alias("line"), F.array_sort(F.collect_list(F.struct("start", "n", "value"))).alias("parts")).select(
        "file", "line", F.array_join("parts.value", "").alias("value"))
    records = parts.where("whole").select("file", "line", "value").unionByName(crossing)
    # Every other part between quotes is outside of them.
    commas = F.transform(F.split("value", '"'), lambda part, i: F.when(
        i % 2 == 0, F.length(part) - F.length(F.replace(part, F.lit(","), F.lit("")))).otherwise(0))
    return records.withColumn("value", F.regexp_replace("value", r"\r\z", "")).where("value <> ''").withColumn(
        "n_fields", F.aggregate(commas, F.lit(1), lambda total, n: total + n))


def read_quoted_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The named columns of headered CSV files as text; empty fields are null.

    Fields with commas, quotes or line breaks are quoted, quotes inside them doubled. Columns go by the
    names in each file's header, whatever their order there; a file that lacks one fails the reading.
    Empty lines are left out. A file of any size is read by many tasks, unless it is compressed.
    """
    headers, rows = _split(_pieces(spark, path))
    found = [r["header"] for r in headers.select("header").distinct().collect()]
    parsed = []
    for header in found:
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        missing = [c for c in columns if c not in names]
        if missing:
            raise ValueError(f"a file of {path} has no column {', '.join(missing)}")
        own = rows if len(found) == 1 else rows.join(headers.where(F.col("header") == header), "file", "left_semi")
        fields = F.from_csv("value", ", ".join(f"c{i} string" for i in range(len(names))),
                            {"escape": '"', "multiLine": "true"})
        parsed.append(own.select(fields.alias("fields")).select(*[F.col(f"fields.c{names.index(c)}").alias(c) for c in columns]))
    if not parsed:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
    result = parsed[0]
    for more in parsed[1:]:
        result = result.unionByName(more)
    return result
