"""Metrics against SQL statements, brute-force pair counting and hand-computed vectors."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators import metrics as M
from riskloom.plans import evaluation as P
from tests.conftest import assert_frames_match, run_sql

CASES = [
    (P.score_auc, P.SCORE_AUC_SQL, ["model_version"]),
    (P.binary_metrics, P.BINARY_METRICS_SQL, ["model_version"]),
    (P.confusion_matrix, P.CONFUSION_MATRIX_SQL, ["model_version", "actual", "predicted"]),
    (P.model_performance_by_month, P.MODEL_PERFORMANCE_BY_MONTH_SQL, ["month", "model_version"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, keys):
    data_dir = request.getfixturevalue(which)
    actual = job(spark, data_dir).toPandas()
    assert_frames_match(actual, run_sql(data_dir, sql), keys, tol=1e-9)


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_edge_vector(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, y int")
    assert M.roc_auc(df, "s", "y").first()["auc"] == pytest.approx(0.875)


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 1), (0.4, 1)], "s double, y int")
    assert M.roc_auc(df, "s", "y").first()["auc"] is None


@pytest.mark.parametrize("per_bucket", [1_000_000, 7, 2])
def test_bucketed_auc_equals_brute_force(spark, per_bucket):
    rng = random.Random(7)
    rows = [(g, round(rng.random(), 2), int(rng.random() < 0.3)) for g in ("a", "b") for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, s double, y int").repartition(5)
    got = {r["g"]: r["auc"] for r in M.roc_auc(df, "s", "y", ["g"], scores_per_bucket=per_bucket).collect()}
    for g in ("a", "b"):
        sc = [s for gg, s, _ in rows if gg == g]
        lb = [y for gg, _, y in rows if gg == g]
        assert got[g] == pytest.approx(brute_auc(sc, lb), abs=1e-12)


def test_classification_report_rows(spark, sf_mid):
    rep = {(r["model_version"], r["label"]): r for r in P.classification_report(spark, sf_mid).collect()}
    conf = {(r["model_version"], r["actual"], r["predicted"]): r["n"]
            for r in P.confusion_matrix(spark, sf_mid).collect()}
    for mv in {k[0] for k in rep}:
        tp, fp = conf[(mv, 1, 1)], conf[(mv, 0, 1)]
        tn, fn = conf[(mv, 0, 0)], conf[(mv, 1, 0)]
        n = tp + fp + tn + fn
        assert rep[(mv, "1")]["precision"] == pytest.approx(tp / (tp + fp) if tp + fp else 0.0)
        assert rep[(mv, "0")]["recall"] == pytest.approx(tn / (tn + fp) if tn + fp else 0.0)
        assert rep[(mv, "accuracy")]["f1"] == pytest.approx((tp + tn) / n)
        assert rep[(mv, "weighted avg")]["support"] == n
        macro = (rep[(mv, "0")]["f1"] + rep[(mv, "1")]["f1"]) / 2
        assert rep[(mv, "macro avg")]["f1"] == pytest.approx(macro)


def test_fixed_model_evaluation(spark, sf_small):
    r = P.fixed_model_evaluation(spark, sf_small).first()
    scored = P.classify_clean(P.clean_loans(spark, sf_small)[0]).collect()
    assert r["n_rows"] == len(scored)
    assert r["auc"] == pytest.approx(brute_auc([x["default_probability"] for x in scored],
                                                [x["is_default"] for x in scored]))


def test_scores_are_computed_once(spark):
    scored = spark.range(10).select((F.col("id") / 10).alias("p"), (F.col("id") > 4).cast("int").alias("y"))
    auc = M.roc_auc(scored, "p", "y")
    assert auc.first()["auc"] == 1.0
    assert "Range (" not in auc._jdf.queryExecution().optimizedPlan().toString()
