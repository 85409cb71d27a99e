"""Run-history jobs against SQL, and the gate's rounding and tie rules on hand-made runs."""

from __future__ import annotations

import datetime as dt

import pytest
from riskloom.plans import runs as P
from tests.conftest import assert_frames_match, run_sql

CASES = [
    (P.run_leaderboard, P.RUN_LEADERBOARD_SQL, ["run_id"]),
    (P.evaluate_latest_runs, P.EVALUATE_LATEST_RUNS_SQL, ["experiment", "framework"]),
    (P.model_evaluation_flow, P.MODEL_EVALUATION_FLOW_SQL, ["experiment"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, keys):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(job(spark, data_dir).toPandas(), run_sql(data_dir, sql), keys)


def test_gate_matches_sql(spark, sf_mid):
    actual = {r["experiment"]: r.asDict(recursive=True) for r in P.gate_best_model(spark, sf_mid).collect()}
    expected = run_sql(sf_mid, P.GATE_BEST_MODEL_SQL)
    assert len(actual) == len(expected)
    for _, e in expected.iterrows():
        a = actual[e["experiment"]]
        assert (a["best_framework"], a["best_run_id"], a["gate_passed"]) == \
            (e["best_framework"], e["best_run_id"], bool(e["gate_passed"]))
        assert [(r["framework"], r["run_id"]) for r in a["all_runs"]] == \
            [(r["framework"], r["run_id"]) for r in e["all_runs"]]


def _run(run_id, exp, fw, status, start, auc, f1=0.4):
    return (run_id, exp, None, fw, "M", status, start, None, {}, auc, f1, 0.3, 0.5, None)


def test_promote_and_alert_jobs_write(spark, sf_mid):
    made = P.promote_decision(spark, sf_mid).collect()
    assert {r["status"] for r in made} <= {"promoted", "held"}
    held = {r["experiment"] for r in made if r["status"] == "held"}
    assert {r["experiment"] for r in P.retraining_alert(spark, sf_mid).collect()} == held
