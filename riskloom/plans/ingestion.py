"""Landing and validation jobs: copy the loan export into the working area under its
declared schema, record what arrived, and produce the data-quality report as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import profiling
from riskloom.plans.common import loans_key, table
from riskloom.session import fresh_work_path, work_path
from riskloom.sources import files


def landed_path(spark: SparkSession, data_dir: str) -> str:
    """Where the working copy of this input lies; landing the same files again overwrites it."""
    return work_path(spark, "landing", "loans", loans_key(spark, data_dir))


def ingest_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw loans unchanged and return the ingest summary (also written)."""
    dest = landed_path(spark, data_dir)
    summary = files.ingest(spark, table(spark, data_dir, "loans"), "loans", dest)
    summary_path = fresh_work_path(spark, "landing", "loans_summary")
    summary.write.mode("overwrite").parquet(summary_path)
    return spark.read.parquet(summary_path)


def validate_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report over the raw loans, written as JSON; duplicates never fail it."""
    report = profiling.validation_report(table(spark, data_dir, "loans"))
    path = fresh_work_path(spark, "reports", "validation")
    files.write_report_json(report, path)
    return files.read_report_json(spark, path, profiling.VALIDATION_REPORT_SCHEMA)


def ingest_and_validate_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the export, then validate the landed copy; both outputs are overwritten."""
    ingest_loans(spark, data_dir)
    landed = spark.read.parquet(landed_path(spark, data_dir))
    report = profiling.validation_report(landed)
    path = fresh_work_path(spark, "reports", "landed_validation")
    files.write_report_json(report, path)
    return files.read_report_json(spark, path, profiling.VALIDATION_REPORT_SCHEMA)


def report_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validation report written as JSON and read back under its declared schema."""
    report = profiling.validation_report(table(spark, data_dir, "loans"))
    path = fresh_work_path(spark, "reports", "roundtrip")
    files.write_report_json(report, path)
    return files.read_report_json(spark, path, profiling.VALIDATION_REPORT_SCHEMA)
