"""Curves over ordered scores: the cut that separates two classes best, and calibrated scores.

Both need, for each distinct score, how many rows lie below it. Rows are first counted by score. The
distinct scores are then cut into value buckets, running sums stay inside a bucket, and a small table
adds what all lower buckets hold, so no task sorts a whole group.

Calibration is isotonic regression. With the rows sorted by score, draw the running number of positives
over the running number of rows: the fitted values are the slopes of the greatest convex minorant of that
line. Only corners of a bucket's own minorant can be corners of the whole one, so buckets are reduced to
their corners by many tasks and the few corners that are left are put together. A group of n rows has at
most some n^(2/3) corners, as all of them lie on whole numbers.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import fresh_work_path

SCORES_PER_BUCKET = 200_000
# Steps of a calibration that share a join key, and the most keys that are made.
STEPS_PER_KEY = 8
MAX_KEYS = 10_000


def _bucketed(df: DataFrame, column: str, edges: Sequence[float], output: str) -> DataFrame:
    splits = [-math.inf, *sorted({e for e in edges if math.isfinite(e)}), math.inf]
    if len(splits) < 3:
        return df.withColumn(output, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=column, outputCol=output).transform(df)


def _edges(df: DataFrame, column: str, buckets: int) -> list[float]:
    """Values that cut ``column`` into about equally full buckets."""
    if buckets < 2:
        return []
    return df.agg(F.percentile_approx(column, [i / buckets for i in range(1, buckets)], 10_000)).first()[0] or []


def ordered_counts(df: DataFrame, score: str, label: str, by: Sequence[str] = (),
                   scores_per_bucket: int = SCORES_PER_BUCKET) -> DataFrame:
    """One row for each group and distinct score, with counts of all rows (n) and of positives (pos).

    ``n_below`` and ``pos_below`` count the group's rows with a lower score, ``n_all`` and ``pos_all`` all
    its rows. ``next_score`` is the next higher score. Scores must be neither null nor NaN.
    """
    by = list(by)
    path = fresh_work_path(df.sparkSession, "score_counts")
    df.groupBy(*by, F.col(score).alias("score")).agg(
        F.count("*").alias("n"), F.count_if(F.col(label) == 1).alias("pos")).write.parquet(path)
    counts = df.sparkSession.read.parquet(path)
    counts = _bucketed(counts, "score", _edges(counts, "score", math.ceil(counts.count() / scores_per_bucket)), "bucket")

    group = Window.partitionBy(*by)
    lower = group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = counts.groupBy(*by, "bucket").agg(F.sum("n").alias("_n"), F.sum("pos").alias("_pos"), F.min("score").alias("_first"))
    buckets = buckets.select(
        *by, "bucket", F.sum("_n").over(group).alias("n_all"), F.sum("_pos").over(group).alias("pos_all"),
        F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_n_lower"),
        F.coalesce(F.sum("_pos").over(lower), F.lit(0)).alias("_pos_lower"),
        F.lead("_first").over(group.orderBy("bucket")).alias("_next"))
    inside = Window.partitionBy(*by, "bucket").orderBy("score")
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.select("*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_n_in"),
                           F.coalesce(F.sum("pos").over(before), F.lit(0)).alias("_pos_in"),
                           F.lead("score").over(inside).alias("_next_in"))
    # One row for each group and bucket.
    return ranked.join(F.broadcast(buckets), [*by, "bucket"]).select(
        *by, "bucket", "score", "n", "pos", (F.col("_n_lower") + F.col("_n_in")).alias("n_below"),
        (F.col("_pos_lower") + F.col("_pos_in")).alias("pos_below"), "n_all", "pos_all",
        F.coalesce("_next_in", "_next").alias("next_score"))


def best_cut(df: DataFrame, score: str, label: str, by: Sequence[str] = (), usual: float = 0.5,
             scores_per_bucket: int = SCORES_PER_BUCKET) -> DataFrame:
    """The score at or above which calling a row positive gives the highest F1, for each group.

    Returns (by..., n, n_pos, cut, precision, recall, f1, f1_at_half), the last with the cut ``usual``.
    Ties go to the highest cut. A group without positives has nulls.
    """
    counts = ordered_counts(df, score, label, by, scores_per_bucket)
    found = (F.col("pos_all") - F.col("pos_below")).alias("found")
    called = (F.col("n_all") - F.col("n_below")).alias("called")

    def f1(found: Column, called: Column) -> Column:
        return F.try_divide(2.0 * found, called + F.col("pos_all"))

    above = F.col("score") >= usual
    best = counts.groupBy(*by, "n_all", "pos_all").agg(
        F.max(F.struct(f1(found, called).alias("f1"), "score", found, called)).alias("best"),
        F.coalesce(F.sum(F.when(above, F.col("pos"))), F.lit(0)).alias("found"),
        F.coalesce(F.sum(F.when(above, F.col("n"))), F.lit(0)).alias("called"))
    values = {"cut": F.col("best.score"), "precision": F.col("best.found") / F.col("best.called"),
              "recall": F.try_divide("best.found", "pos_all"), "f1": F.col("best.f1"),
              "f1_at_half": f1(F.col("found"), F.col("called"))}
    return best.select(*by, F.col("n_all").alias("n"), F.col("pos_all").alias("n_pos"),
                       *[F.when(F.col("pos_all") > 0, v).alias(name) for name, v in values.items()])


def _corners(n: pd.Series, pos: pd.Series) -> list[int]:
    """Places of the corners of the greatest convex minorant of points sorted by ``n``."""
    kept: list[tuple[int, int, int]] = []
    for i, (x, y) in enumerate(zip(n.tolist(), pos.tolist())):  # Python's integers do not overflow
        while len(kept) > 1:
            (x0, y0, _), (x1, y1, _) = kept[-2:]
            if (y1 - y0) * (x - x1) < (y - y1) * (x1 - x0):
                break
            kept.pop()
        kept.append((x, y, i))
    return [i for _, _, i in kept]


def _bucket_corners(points: pd.DataFrame) -> pd.DataFrame:
    points = points.sort_values("n")
    return points.iloc[_corners(points["n"], points["pos"])]


def _steps(by: Sequence[str]):
    def run(points: pd.DataFrame) -> pd.DataFrame:
        start = pd.DataFrame({"n": [0], "pos": [0], "score": [-math.inf], "next_score": [-math.inf]})
        points = pd.concat([start, points.sort_values("n")], ignore_index=True)
        corners = points.iloc[_corners(points["n"], points["pos"])]
        value = np.diff(corners["pos"]) / np.diff(corners["n"])
        first, last = corners["next_score"].to_numpy()[:-1], corners["score"].to_numpy()[1:].copy()
        last[-1] = math.inf
        return pd.DataFrame({**{c: points[c].iloc[-1] for c in by}, "first": first, "last": last, "value": value,
                             "next_first": np.append(first[1:], math.inf), "next_value": np.append(value[1:], value[-1])})

    return run


def isotonic_steps(df: DataFrame, score: str, label: str, by: Sequence[str] = (),
                   scores_per_bucket: int = SCORES_PER_BUCKET) -> DataFrame:
    """The non-decreasing function of the score that is nearest to a 0/1 label by least squares.

    One row for each group and step: scores from ``first`` to ``last`` have ``value``; the next step has
    ``next_value`` from ``next_first`` on. The lowest step starts at minus infinity, the highest has no end.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no installed package
    by = list(by)
    points = ordered_counts(df, score, label, by, scores_per_bucket).select(
        *by, "bucket", "score", (F.col("n_below") + F.col("n")).alias("n"), (F.col("pos_below") + F.col("pos")).alias("pos"),
        "next_score")
    corners = points.groupBy(*by, "bucket").applyInPandas(_bucket_corners, points.schema)
    types = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in by)
    return corners.groupBy(*by).applyInPandas(
        _steps(by), (types + ", " if by else "") + "first double, last double, value double, next_first double, next_value double")


def calibrate(df: DataFrame, known: DataFrame, score: str, label: str, by: Sequence[str],
              output: str = "calibrated", scores_per_bucket: int = SCORES_PER_BUCKET) -> DataFrame:
    """``df`` with its scores turned into the rates that ``known`` rows of the same group had.

    The rates are those of ``isotonic_steps``; between two steps they are linear in the score. Scores
    of groups without known rows become null.
    """
    path = fresh_work_path(df.sparkSession, "calibration")
    isotonic_steps(known, score, label, by, scores_per_bucket).write.parquet(path)
    steps = df.sparkSession.read.parquet(path)
    # A row meets only the steps near its score. Spark broadcasts the steps where they are few.
    edges = _edges(steps, "first", min(MAX_KEYS, math.ceil(steps.count() / STEPS_PER_KEY)))
    steps = _bucketed(_bucketed(steps, "first", edges, "_from"), "next_first", edges, "_to")
    steps = steps.withColumn("_key", F.explode(F.sequence(F.col("_from").cast("int"), F.col("_to").cast("int"))))
    steps = steps.select(*[F.col(c).alias(f"_{c}") for c in by], "_key", F.struct("first", "last", "value", "next_first", "next_value").alias("_step"))
    rows = _bucketed(df, score, edges, "_at").withColumn("_at", F.col("_at").cast("int"))
    s, step = F.col(score), F.col("_step")
    met = (F.col("_at") == F.col("_key")) & (s >= step["first"]) & ((s < step["next_first"]) | (step["next_first"] == math.inf))
    for c in by:
        met = met & (F.col(c) == F.col(f"_{c}"))
    between = step["value"] + (step["next_value"] - step["value"]) * ((s - step["last"]) / (step["next_first"] - step["last"]))
    value = F.when(s <= step["last"], step["value"]).otherwise(F.least(between, step["next_value"]))
    return rows.join(steps, met, "left").select(*[F.col(f"`{c}`") for c in df.columns], value.alias(output))
