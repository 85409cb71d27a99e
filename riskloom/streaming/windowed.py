"""Restart-safe streaming runs with exactly-once outputs.

Two sink patterns:

* ``append_stream``: row-level results (scored requests) go to a Parquet file sink, whose
  commit log makes the output exactly-once across restarts.
* ``upsert_stream``: windowed aggregates run in update mode without a watermark, so a row
  arriving days late still counts in its window. Each micro-batch writes the keys it
  updated to its own ``batch=<id>`` folder, overwriting on a retry (idempotent by batch
  id); the current result is each key's value from its latest batch. State is one row
  per (window, key) and stays small: days x features x bins.

Both run with a checkpoint under the working area and the ``availableNow`` trigger, so a
run processes what has arrived and stops; the next run continues where it stopped.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import table_exists


# Files read at once; bounds what a restart has to repeat.
FILES_PER_BATCH = 1000


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A Parquet file source read in file order, ``files_per_batch`` files per micro-batch.

    ``path`` is a folder of files, or a single file; a single file is streamed from its
    folder with a file-name filter, since the source watches folders.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    local = path[len("file:"):] if path.startswith("file:") else (path if "://" not in path else None)
    if local is not None and os.path.isfile(local):
        folder, name = os.path.split(local.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def append_stream(frame: DataFrame, out: str, checkpoint: str) -> None:
    """Run ``frame`` to the end of its input into a Parquet sink (append, exactly-once)."""
    query = (frame.writeStream.format("parquet").outputMode("append").option("path", out)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def upsert_stream(aggregated: DataFrame, out: str, checkpoint: str) -> None:
    """Run a streaming aggregate in update mode into the per-batch upsert log at ``out``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    query = (aggregated.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_values(spark: SparkSession, out: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Each key's row from the latest batch that updated it."""
    if not table_exists(spark, f"{out}/batch=0"):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(out)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
