"""Cuts and calibrated scores, against a plain search over all cuts and a plain pooling of neighbours."""

from __future__ import annotations

import random

import pytest

from riskloom.operators import score_curves as S
from riskloom.plans import evaluation as P
from tests.conftest import assert_frames_match, run_sql


def rows(n=400):
    rng = random.Random(11)
    made = [(g, round(rng.random() ** 2, 2), int(rng.random() < 0.4)) for g in "ab" for _ in range(n)]
    return made + [("none", 0.3, 0), ("none", 0.7, 0), ("one", 0.2, 1)]


def pooled(known):
    """Neighbours are pooled until the means rise: {score: value}."""
    blocks = []
    for score in sorted({s for s, _ in known}):
        labels = [y for s, y in known if s == score]
        blocks.append([[score], sum(labels), len(labels)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return {s: total / n for scores, total, n in blocks for s in scores}


def expected_value(fitted, score):
    if not fitted:
        return None
    below, above = [s for s in fitted if s <= score], [s for s in fitted if s >= score]
    if not below or not above:
        return fitted[min(fitted) if not below else max(fitted)]
    low, high = max(below), min(above)
    return fitted[low] if low == high else fitted[low] + (fitted[high] - fitted[low]) * (score - low) / (high - low)


@pytest.mark.parametrize("per_bucket,per_key", [(200_000, 8), (7, 1)])
def test_calibration_equals_pooling(spark, monkeypatch, per_bucket, per_key):
    monkeypatch.setattr(S, "STEPS_PER_KEY", per_key)
    known = rows()
    asked = [(g, s / 40) for g in ("a", "b", "none", "one", "unknown") for s in range(-2, 44)] + [(g, s) for g, s, _ in known]
    asked += [("a", float("inf")), ("a", float("-inf"))]
    df = spark.createDataFrame(asked, "g string, s double")
    got = S.calibrate(df, spark.createDataFrame(known, "g string, s double, y int").repartition(5), "s", "y", ["g"],
                      scores_per_bucket=per_bucket).collect()
    assert len(got) == len(asked)
    fitted = {g: pooled([(s, y) for k, s, y in known if k == g]) for g in ("a", "b", "none", "one", "unknown")}
    for r in got:
        assert r["calibrated"] == pytest.approx(expected_value(fitted[r["g"]], r["s"]), abs=1e-12), r
    a = [r["calibrated"] for r in sorted((r for r in got if r["g"] == "a"), key=lambda r: r["s"])]
    assert a == sorted(a)


@pytest.mark.parametrize("per_bucket", [200_000, 7])
def test_best_cut_equals_a_plain_search(spark, per_bucket):
    known = rows()
    df = spark.createDataFrame(known * 2, "g string, s double, y int")
    got = {r["g"]: r for r in S.best_cut(df, "s", "y", ["g"], scores_per_bucket=per_bucket).collect()}
    assert set(got) == {"a", "b", "none", "one"} and got["none"]["cut"] is None and got["none"]["f1_at_half"] is None
    for g in ("a", "b", "one"):
        mine = [(s, y) for k, s, y in known if k == g]
        n_pos = sum(y for _, y in mine)

        def f1(cut):
            called = [y for s, y in mine if s >= cut]
            return 2 * sum(called) / (len(called) + n_pos)

        best = max((f1(s), s) for s, _ in mine)
        assert (got[g]["f1"], got[g]["cut"]) == best and got[g]["f1_at_half"] == f1(0.5)
        assert (got[g]["n"], got[g]["n_pos"]) == (2 * len(mine), 2 * n_pos)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_decision_cut_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(P.best_decision_cut(spark, data_dir).toPandas(), run_sql(data_dir, P.BEST_DECISION_CUT_SQL), ["model_version"])


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_calibrated_log(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = P.calibrate_predictions(spark, data_dir).toPandas()
    log = run_sql(data_dir, "SELECT pred_id, outcome FROM prediction_log WHERE NOT isnan(default_probability)")
    assert sorted(found["pred_id"]) == sorted(log["pred_id"])
    known = found.merge(log.dropna(), on="pred_id")
    for _, group in known.groupby("model_version"):
        assert group["calibrated_probability"].mean() == pytest.approx(group["outcome"].mean())
    low = found["calibrated_probability"].round(6) < 0.15
    assert ((found["calibrated_tier"] == "Low") == low).all()
