"""Shared inputs of the jobs: raw tables, the clean training table and its spec."""

from __future__ import annotations

import datetime as _dt
import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import presets
from riskloom.operators import features
from riskloom.session import files_fingerprint, path_exists, spread, table_exists, work_path
from riskloom.sources.tables import read_table, table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def loans_key(spark: SparkSession, data_dir: str, as_of: _dt.date = presets.AS_OF) -> str:
    """Names what is derived from the loans table as it is now; new files give a new name."""
    files = files_fingerprint(spark, table_path(data_dir, "loans"))
    return hashlib.sha1(f"{data_dir.rstrip('/')}|{as_of.isoformat()}|{files}".encode()).hexdigest()[:16]


SOURCE_FILE = "source_file"


def _by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw loans with a name for the file that holds each row: it changes when the file does."""
    meta = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    raw = read_table(spark, data_dir, "loans")
    return raw.select("*", F.concat(F.lit("f"), F.hex(F.xxhash64(*meta))).alias(SOURCE_FILE))


def _known(spark: SparkSession, path: str) -> set[str]:
    """The source files that a table names."""
    if not path_exists(spark, path):
        return set()
    found = spark.read.schema(f"{SOURCE_FILE} string").parquet(path)
    return {r[SOURCE_FILE] for r in found.distinct().collect()}


def build_clean_loans(spark: SparkSession, data_dir: str,
                      as_of: _dt.date = presets.AS_OF) -> tuple[DataFrame, features.FeatureSpec]:
    """Bring the clean table and its spec up to date with the raw loans and read them back.

    The table has a partition for each file of loans, and so do the counts that the spec depends on. Only
    files without them are read: one more export costs the cleaning of that export. If it changes the
    spec (a column becomes sparse, a category gets a new value), all files are cleaned anew, under the
    name of the new spec. Earlier tables stay readable.

    Reading the written table back cuts the lineage: later jobs scan Parquet instead of
    re-running the cleaning plan, and a lost executor costs one file split, not the plan.
    """
    raw = _by_file(spark, data_dir)
    columns = [c for c in raw.columns if c != SOURCE_FILE]
    files = {r[SOURCE_FILE] for r in raw.select(SOURCE_FILE).distinct().collect()}
    store = work_path(spark, "clean", hashlib.sha1(f"{data_dir.rstrip('/')}|{columns}".encode()).hexdigest()[:16])

    new = files - _known(spark, store + "/stats")
    if new:
        features.file_stats(raw.where(F.col(SOURCE_FILE).isin(new)), SOURCE_FILE).write.mode("append").parquet(store + "/stats")
    stats = spark.read.schema(features.FILE_STATS_SCHEMA).parquet(store + "/stats") if files else \
        spark.createDataFrame([], features.FILE_STATS_SCHEMA)
    stats = stats.where(F.col(SOURCE_FILE).isin(files)).dropDuplicates([SOURCE_FILE])
    spec = features.feature_spec(raw.drop(SOURCE_FILE), *features.merge_file_stats(stats, columns), as_of)

    path = f"{store}/{hashlib.sha1(spec.to_json().encode()).hexdigest()[:16]}"
    clean = features.apply_feature_spec(raw, spec, carry=(*CARRIED, SOURCE_FILE))
    done = path + "-files"  # a file without a clean row has no partition
    new = files - _known(spark, done)
    if new:
        rows = raw.where(F.col(SOURCE_FILE).isin(new))
        # Many files are spread already, and dealing them out would cut each partition into many parts.
        rows = spread(rows) if len(new) < spark.sparkContext.defaultParallelism else rows
        (features.apply_feature_spec(rows, spec, carry=(*CARRIED, SOURCE_FILE))
         .write.partitionBy(SOURCE_FILE).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path))
        spark.createDataFrame([(f,) for f in sorted(new)], f"{SOURCE_FILE} string").coalesce(1).write.mode("append").parquet(done)
    made = work_path(spark, "clean", loans_key(spark, data_dir, as_of))
    spark.createDataFrame([(spec.to_json(), path, clean.schema.json(), sorted(files), sorted(new))],
                          "spec string, path string, schema string, files array<string>, cleaned array<string>").write.mode("overwrite").parquet(made)
    return _read_clean(spark, made)


# Kept beside the clean columns for jobs that compare loans by their month of issue.
CARRIED = ("issue_d",)


def _read_clean(spark: SparkSession, made: str, carried: bool = False) -> tuple[DataFrame, features.FeatureSpec]:
    row = spark.read.parquet(made).first()
    table_ = spark.read.schema(T.StructType.fromJson(json.loads(row["schema"]))).parquet(row["path"])
    table_ = table_.where(F.col(SOURCE_FILE).isin(row["files"])).drop(SOURCE_FILE, *(() if carried else CARRIED))
    return table_, features.FeatureSpec.from_json(row["spec"])


def clean_rows_by_month(spark: SparkSession, data_dir: str, as_of: _dt.date = presets.AS_OF) -> DataFrame:
    """What the last build made of each month of issue: (issue_d, n_loans, n_clean, cleaned).

    ``cleaned`` tells whether that build had to clean any file with loans of the month.
    """
    clean, _ = clean_loans(spark, data_dir, as_of, carried=True)
    cleaned = spark.read.parquet(work_path(spark, "clean", loans_key(spark, data_dir, as_of))).first()["cleaned"]
    loans = _by_file(spark, data_dir).groupBy("issue_d").agg(
        F.count("*").alias("n_loans"), F.bool_or(F.col(SOURCE_FILE).isin(cleaned)).alias("cleaned"))
    found = clean.groupBy("issue_d").agg(F.count("*").alias("n_clean"))
    return loans.join(found, "issue_d", "left").select("issue_d", "n_loans", F.coalesce("n_clean", F.lit(0)).alias("n_clean"), "cleaned")


def clean_loans(spark: SparkSession, data_dir: str, as_of: _dt.date = presets.AS_OF,
                carried: bool = False) -> tuple[DataFrame, features.FeatureSpec]:
    """The clean table and spec, built once for the loans as they are; with ``carried``, ``issue_d`` too."""
    made = work_path(spark, "clean", loans_key(spark, data_dir, as_of))
    if not table_exists(spark, made):
        build_clean_loans(spark, data_dir, as_of)
    return _read_clean(spark, made, carried)
