"""Classification metrics as aggregates: exact ROC AUC, confusion counts, reports.

``roc_auc`` is the rank-sum AUC with ties counted one half:
``AUC = sum_s pos_s * (neg_below_s + neg_s / 2) / (P * N)`` over distinct scores s.
Rows are first grouped by (group, score), so repeated scores cost nothing. The running
count of negatives below each score is computed in two levels: the distinct scores are
cut into value buckets (edges from ``percentile_approx``), a window runs inside each
(group, bucket) only, and each bucket adds the negatives of all lower buckets from a
small per-bucket table. No window ever holds a whole group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import presets
from riskloom.session import fresh_work_path

# Target number of distinct scores per (group, bucket) window partition.
SCORES_PER_BUCKET = 200_000


def _rows(condition: Column, weight: str | None) -> Column:
    """How many rows meet ``condition``; a row stands for ``weight`` rows where that is given."""
    if weight is None:
        return F.count_if(condition)
    return F.coalesce(F.sum(F.when(condition, F.col(weight))), F.lit(0))


def roc_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = (),
            scores_per_bucket: int = SCORES_PER_BUCKET, weight: str | None = None) -> DataFrame:
    """Exact ROC AUC per group: (by..., n, n_pos, auc); auc is null when a class is empty.

    ``weight`` names a column that says how many equal rows each row stands for. The counts of equal scores are
    written, as they are read several times and the scores may be costly.
    """
    by = list(by)
    counts = (df.groupBy(*by, F.col(score).alias("_s"))
              .agg(_rows(F.col(label) == 1, weight).alias("_pos"), _rows(F.col(label) == 0, weight).alias("_neg")))
    path = fresh_work_path(df.sparkSession, "auc")
    counts.write.parquet(path)
    counts = df.sparkSession.read.parquet(path)
    n_distinct = counts.count()
    buckets = max(1, math.ceil(n_distinct / scores_per_bucket))
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        edges = counts.agg(F.percentile_approx("_s", probs, 10_000).alias("e")).first()["e"]
        splits = [-math.inf] + sorted(set(edges)) + [math.inf]
        counts = Bucketizer(splits=splits, inputCol="_s", outputCol="_b").transform(counts)
    else:
        counts = counts.withColumn("_b", F.lit(0.0))
    totals = counts.groupBy(*by, "_b").agg(F.sum("_neg").alias("_bneg"))
    before = totals.select(*by, "_b", F.coalesce(F.sum("_bneg").over(
        Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    within = F.coalesce(F.sum("_neg").over(
        Window.partitionBy(*by, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = counts.select(*by, "_b", "_pos", "_neg", within.alias("_within"))
    # One offset row per (group, bucket): a small table next to the scores.
    joined = ranked.join(F.broadcast(before), [*by, "_b"])
    term = F.col("_pos") * (F.col("_offset") + F.col("_within") + F.col("_neg") / 2.0)
    agg = joined.groupBy(*by).agg(F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("_n_neg"),
                                  F.sum(term).alias("_u"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("_n_neg") > 0),
                 F.col("_u") / (F.col("n_pos").cast("double") * F.col("_n_neg")))
    return agg.select(*by, (F.col("n_pos") + F.col("_n_neg")).cast("bigint").alias("n"),
                      F.col("n_pos").cast("bigint").alias("n_pos"), auc.alias("auc"))


def rank_parts(df: DataFrame, label: str, by: Sequence[str], partitions: int,
               threshold: float = presets.CLASSIFICATION_THRESHOLD) -> DataFrame:
    """Merge packed lists of scores: (by..., part, label, prediction, n, wins), few rows for each part.

    ``df`` has the columns by..., part, label, p and n as ``saved_trees.score_counts`` gives them: each part is a
    range of scores. ``wins`` of positive rows counts the negative rows of their part with a lower score, ties half.
    """
    keys = [*by, "part"]

    def merged(pdf: pd.DataFrame, cls: int) -> tuple[np.ndarray, np.ndarray]:
        rows = pdf[pdf[label] == cls]
        p, n = np.frombuffer(b"".join(rows["p"])), np.frombuffer(b"".join(rows["n"]), dtype=np.int32)
        order = np.argsort(p)
        return p[order], n[order].astype(np.int64)

    def rank(pdf: pd.DataFrame) -> pd.DataFrame:
        (neg, n_neg), (pos, n_pos) = merged(pdf, 0), merged(pdf, 1)
        below = np.concatenate([[0], np.cumsum(n_neg)])
        wins = n_pos * (below[np.searchsorted(neg, pos, "left")] + below[np.searchsorted(neg, pos, "right")]) / 2
        out = [(*pdf.loc[0, keys], cls, int(high), int(n[at].sum()), float(wins[at].sum()) if cls else 0.0)
               for cls, p, n in ((0, neg, n_neg), (1, pos, n_pos)) for high in (False, True)
               for at in [(p >= threshold) == high]]
        return pd.DataFrame(out, columns=[*keys, label, "prediction", "n", "wins"])

    types = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keys)
    return df.repartition(partitions, *keys).groupBy(*keys).applyInPandas(
        rank, f"{types}, {label} int, prediction int, n long, wins double")


def roc_auc_of_parts(ranked: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Exact ROC AUC per group as in ``roc_auc``, from the result of ``rank_parts``."""
    parts = ranked.groupBy(*by, "part").agg(
        _rows(F.col(label) == 1, "n").alias("_pos"), _rows(F.col(label) == 0, "n").alias("_neg"), F.sum("wins").alias("_wins"))
    lower = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("_pos") * F.coalesce(F.sum("_neg").over(lower), F.lit(0)) + F.col("_wins")
    total = parts.select(*by, "_pos", "_neg", wins.alias("_u")).groupBy(*by).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("_n_neg"), F.sum("_u").alias("_u"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("_n_neg") > 0), F.col("_u") / (F.col("n_pos").cast("double") * F.col("_n_neg")))
    return total.select(*by, (F.col("n_pos") + F.col("_n_neg")).alias("n"), "n_pos", auc.alias("auc"))


def predicted(score: str | Column, threshold: float = presets.CLASSIFICATION_THRESHOLD) -> Column:
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s >= threshold, F.lit(1)).otherwise(F.lit(0))


def confusion(df: DataFrame, actual: str, pred: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """(by..., tp, fp, tn, fn) as one partial aggregate; ``weight`` as in ``roc_auc``."""
    a, p = F.col(actual), F.col(pred)
    return df.groupBy(*by).agg(
        _rows((a == 1) & (p == 1), weight).alias("tp"), _rows((a == 0) & (p == 1), weight).alias("fp"),
        _rows((a == 0) & (p == 0), weight).alias("tn"), _rows((a == 1) & (p == 0), weight).alias("fn"))


def _safe(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def prf(tp: Column, fp: Column, fn: Column) -> tuple[Column, Column, Column]:
    """Precision, recall and F1 of one class; each 0 on a zero denominator."""
    precision = _safe(tp.cast("double"), tp + fp)
    recall = _safe(tp.cast("double"), tp + fn)
    f1 = _safe(2 * precision * recall, precision + recall)
    return precision, recall, f1


def binary_metrics(conf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Precision, recall and F1 of the positive class from confusion counts."""
    p, r, f = prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return conf.select(*by, p.alias("precision"), r.alias("recall"), f.alias("f1"))


def confusion_long(conf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Four rows per group, one per (actual, predicted), zero cells included."""
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("n"))
                      for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return conf.select(*by, F.explode(cells).alias("c")).select(*by, "c.actual", "c.predicted",
                                                               F.col("c.n").cast("bigint").alias("n"))


def classification_report(conf: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, and macro and weighted means."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    p1, r1, f1 = prf(tp, fp, fn)
    p0, r0, f0 = prf(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    n = s0 + s1
    acc = _safe((tp + tn).cast("double"), n)

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    def wavg(a, b):
        return _safe(a * s0 + b * s1, n)

    rows = F.array(row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1), row("accuracy", acc, acc, acc, n),
                   row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
                   row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n))
    return conf.select(*by, F.explode(rows).alias("r")).select(*by, "r.*")
