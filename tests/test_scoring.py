"""Request parsing, serving features, fixed dummies, the reference forest and policy jobs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from riskloom.operators import scoring
from riskloom.plans import scoring as P
from tests.conftest import assert_frames_match, run_sql

SQL_CASES = [
    (P.policy_corpus, P.POLICY_CORPUS_SQL),
    (P.policy_bands, P.POLICY_BANDS_SQL),
    (P.verification_check, P.VERIFICATION_CHECK_SQL),
    (P.risk_decision, P.RISK_DECISION_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(job(spark, data_dir).toPandas(), run_sql(data_dir, sql))


# A made-up request.
SAMPLE = {"grade": "D", "term": 60, "purpose": "car", "home_ownership": "OWN", "verification_status": "Source Verified",
          "loan_amnt": 12000, "annual_inc": 60000, "installment": 400, "int_rate": 14.2, "dti": 16,
          "revol_bal": 5200, "revol_util": 42, "open_acc": 6, "total_acc": 15, "pub_rec": 0, "delinq_2yrs": 0}


def _requests(spark, payloads):
    rows = [(i, None, None, None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "request_id long, partner_id string, submitted_at timestamp, "
                                       "received_at timestamp, payload string")


def test_parse_unwraps_and_flags_errors(spark):
    # Made-up request payloads, including malformed ones.
    payloads = [json.dumps({"data": SAMPLE}), json.dumps(SAMPLE),
                json.dumps({"data": {"loan_amnt": " 1000.5 ", "int_rate": "13.5%", "dti": None,
                                     "term": "60", "grade": 7}}),
                "", "{\"data\": {\"loan_amnt\": 1", "[1, 2]", json.dumps({"data": [1]}), "42"]
    out = scoring.parse_requests(_requests(spark, payloads), keep=["request_id"]).orderBy("request_id").collect()
    assert out[0]["loan_amnt"] == 12000.0 and out[0]["term"] == "60" and out[0]["error"] is None
    assert out[1]["grade"] == "D" and out[1]["error"] is None
    assert out[2]["loan_amnt"] == 1000.5 and out[2]["int_rate"] is None and out[2]["dti"] is None
    assert out[2]["grade"] == "7"
    for r in out[3:]:
        assert r["error"] and r["loan_amnt"] is None and r["grade"] is None


def test_contributions_are_additive(spark, sf_small):
    frame = scoring.serving_frame(P._requests(spark, sf_small)).where("error is null")
    contrib = scoring.stump_contributions()
    total = F.aggregate(contrib, F.lit(0.0), lambda acc, e: acc + e["value"])
    gap = frame.select(F.max(F.abs(F.lit(scoring.stump_base_value()) + total - scoring.stump_probability())))
    assert gap.first()[0] < 1e-12


def test_risk_tier_edges(spark):
    df = spark.createDataFrame([(0.1499,), (0.15,), (0.35,), (0.375,)], "p double")
    out = df.select(*scoring.risk_decision(F.col("p"))).collect()
    assert [(r["risk_tier"], r["risk_score"]) for r in out] == \
        [("Low", 85), ("Medium", 85), ("High", 65), ("High", 62)]


def test_fixed_dummies_tolerate_case_and_spacing(spark):
    df = spark.createDataFrame([(" Mortgage ", " Home_Improvement ", " 60 months", "VERIFIED", None)],
                               "home_ownership string, purpose string, term string, "
                               "verification_status string, grade string")
    r = scoring.encode_fixed(df).first()
    assert r["home_ownership_mortgage"] == 1 and r["purpose_home_improvement"] == 1
    assert r["term_60"] == 1 and r["verification_status_verified"] == 0
    assert sum(r[f"grade_{g}"] for g in "bcdefg") == 0


def test_score_applications_keeps_error_rows(spark, sf_small):
    scored = P.score_applications(spark, sf_small)
    n_in = P._requests(spark, sf_small).count()
    assert scored.count() == n_in
    bad = scored.where("error is not null")
    assert bad.where("default_probability is not null or risk_tier is not null").count() == 0
    good = scored.where("error is null").select("default_probability").distinct().collect()
    assert {round(r[0], 4) for r in good} <= {round((a + b + c) / 3, 4) for a in (0.08, 0.5)
                                              for b in (0.1, 0.4) for c in (0.12, 0.45)}


def test_policy_context_sections(spark, sf_small):
    out = P.policy_context(spark, sf_small).first()
    assert out["documents"] == sorted(out["documents"])
    assert out["policy_text"].startswith("--- " + out["documents"][0] + " ---\n")


@pytest.mark.parametrize("names, most_text", [((), 10 ** 6), (["dti", "Grade_E", "loan_amnt", "home_ownership"], 10 ** 6), (["dti"], 5)])
def test_policy_lookup_rules(spark, monkeypatch, names, most_text):
    from riskloom.operators import policy

    monkeypatch.setattr(policy, "MAX_PLAN_TEXT", most_text)
    # Made-up keyword map and policy texts for the test.
    keywords = spark.createDataFrame([("dti", "debt_policy.txt"), ("grade", "grade_policy.txt"),
                                      ("home_ownership", "collateral_policy.txt")], "keyword string, doc_name string")
    docs = spark.createDataFrame([("debt_policy.txt", "  Debt rule.\n"), ("grade_policy.txt", "Grade rule."),
                                  ("general_lending_policy.txt", "General rule.")], "name string, text string")
    rows = spark.createDataFrame([(["dti", "Grade_E", "dti"],), (["loan_amnt"],), (["home_ownership"],), (None,)],
                                 "factors array<string>")
    rows = rows.withColumn("i", F.monotonically_increasing_id())
    found = policy.with_policies(rows, F.col("factors"), keywords, docs, names=names)
    out = found.orderBy("i").select(F.col("documents").alias("n"), F.col("policy_text").alias("t")).collect()
    assert out[0]["n"] == ["debt_policy.txt", "grade_policy.txt"]
    assert out[0]["t"] == "--- debt_policy.txt ---\nDebt rule.\n\n--- grade_policy.txt ---\nGrade rule."
    assert out[1]["n"] == ["general_lending_policy.txt"] and out[1]["t"].endswith("General rule.")
    assert out[2]["t"] == ("--- collateral_policy.txt ---\n"
                           "[Policy document not available. Apply standard lending guidelines.]")
    assert out[3]["n"] is None and out[3]["t"] is None
