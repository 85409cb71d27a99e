"""Streaming jobs: request scoring and daily drift, prediction-shift and null-rate checks
of the prediction stream against frozen baselines."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import presets
from riskloom.operators import drift as D
from riskloom.operators.quantiles import long_values
from riskloom.plans import monitoring
from riskloom.plans.scoring import score_frame
from riskloom.session import table_exists, work_path
from riskloom.sources.tables import PREDICTION_LOG_SCHEMA, SCORE_REQUESTS_SCHEMA, table_path
from riskloom.streaming import windowed as W

DAY = "1 day"


def _stream_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return work_path(spark, "streams", name, key)


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request table read as a stream; checkpointed, exactly-once, error rows kept."""
    base = _stream_dir(spark, data_dir, "scores")
    requests = W.file_stream(spark, table_path(data_dir, "score_requests"), SCORE_REQUESTS_SCHEMA)
    W.append_stream(score_frame(requests), base + "/out", base + "/checkpoint")
    return spark.read.parquet(base + "/out")


def _windowed(stream: DataFrame) -> DataFrame:
    return stream.withColumn("window_start", F.window("scored_at", DAY).start)


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.file_stream(spark, table_path(data_dir, "prediction_log"), PREDICTION_LOG_SCHEMA)


BIN_COUNTS = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("feature", T.StringType()), T.StructField("bin", T.IntegerType()),
                           T.StructField("count", T.LongType())])


def _frozen_baseline(spark: SparkSession, data_dir: str, base: str) -> tuple[DataFrame, DataFrame]:
    """The bin edges and shares that the stream started with, kept beside its checkpoint.

    Counts of earlier batches hold only for these edges, also after the baseline was built anew.
    """
    names = ("edges", "shares")
    if not all(table_exists(spark, f"{base}/{name}") for name in names):
        _, *built = monitoring.saved_baseline(spark, data_dir)
        for name, part in zip(names, built):
            part.write.mode("overwrite").parquet(f"{base}/{name}")
    edges, shares = (spark.read.parquet(f"{base}/{name}") for name in names)
    return edges, shares


def feature_psi_by_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PSI of each monitored feature in the prediction stream against the frozen baseline."""
    base = _stream_dir(spark, data_dir, "feature_psi")
    edges, base_shares = _frozen_baseline(spark, data_dir, base)
    stream = _windowed(_log_stream(spark, data_dir))
    values = long_values(stream, list(presets.MONITORED_FEATURES), ["window_start"]) \
        .withColumnRenamed("column", "feature")
    binned = values.join(F.broadcast(edges), "feature").select(
        "window_start", "feature", D.bin_of(F.col("v"), F.col("edges")).alias("bin"))
    counts = binned.groupBy("window_start", "feature", "bin").agg(F.count(F.lit(1)).alias("count"))
    W.upsert_stream(counts, base + "/out", base + "/checkpoint")
    latest = W.latest_values(spark, base + "/out", ["window_start", "feature", "bin"], BIN_COUNTS)
    totals = latest.groupBy("window_start", "feature").agg(F.sum("count").alias("n"))
    with_n = latest.join(totals, ["window_start", "feature"])
    current = D.shares(with_n, edges, by=["window_start"])
    terms = D.psi_terms(base_shares, current, by=["window_start"])
    psi = D.psi_by_feature(terms, by=["window_start"])
    return psi.join(totals, ["window_start", "feature"]).select("window_start", "feature", "n", "psi", "status")


SHIFT_SUMS = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("n", T.LongType()), T.StructField("total", T.DoubleType())])


def prediction_shift_by_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean predicted probability in the stream against the January 2024 baseline mean."""
    base_mean = monitoring.prediction_drift(spark, data_dir).first()["base_mean"]
    stream = _windowed(_log_stream(spark, data_dir))
    p = F.when(~F.isnan("default_probability"), F.col("default_probability"))
    sums = stream.where(p.isNotNull()).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n"), F.sum(p).alias("total"))
    base = _stream_dir(spark, data_dir, "prediction_shift")
    W.upsert_stream(sums, base + "/out", base + "/checkpoint")
    latest = W.latest_values(spark, base + "/out", ["window_start"], SHIFT_SUMS)
    mean = F.col("total") / F.col("n")
    shift = F.abs(mean - F.lit(base_mean))
    return latest.select("window_start", "n", mean.alias("mean_probability"), shift.alias("shift"),
                         D.shift_status(shift).alias("status"))


NULL_COUNTS = T.StructType([T.StructField("window_start", T.TimestampType()),
                            T.StructField("feature", T.StringType()), T.StructField("n", T.LongType()),
                            T.StructField("n_missing", T.LongType())])


def null_rate_by_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of missing values per checked feature in the prediction stream."""
    stream = _windowed(_log_stream(spark, data_dir))
    feats = list(presets.NULL_CHECK_FEATURES)
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"),
                                         (F.col(f).isNull() | F.isnan(f)).alias("missing")) for f in feats]))
    long = stream.select("window_start", cells.alias("c")).select("window_start", "c.feature", "c.missing")
    counts = long.groupBy("window_start", "feature").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("missing").alias("n_missing"))
    base = _stream_dir(spark, data_dir, "null_rate")
    W.upsert_stream(counts, base + "/out", base + "/checkpoint")
    latest = W.latest_values(spark, base + "/out", ["window_start", "feature"], NULL_COUNTS)
    rate = F.col("n_missing") / F.col("n")
    return latest.select("window_start", "feature", "n", rate.alias("null_rate"),
                         (rate > presets.NULL_RATE_ALERT).alias("alert"))
