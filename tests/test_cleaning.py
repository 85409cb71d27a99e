"""Cleaning and feature jobs against SQL statements, plus edge vectors of the expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.operators import features
from riskloom.plans import cleaning as P
from tests.conftest import assert_frames_match, run_sql

CASES = [
    (P.label_resolved_loans, P.LABEL_RESOLVED_LOANS_SQL),
    (P.drop_sparse_columns, P.DROP_SPARSE_COLUMNS_SQL),
    (P.complete_rows, P.COMPLETE_ROWS_SQL),
    (P.drop_redundant_columns, P.DROP_REDUNDANT_COLUMNS_SQL),
    (P.select_kept_columns, P.SELECT_KEPT_COLUMNS_SQL),
    (P.null_na_tokens, P.NULL_NA_TOKENS_SQL),
    (P.parse_percent_fields, P.PARSE_PERCENT_FIELDS_SQL),
    (P.normalize_term, P.NORMALIZE_TERM_SQL),
    (P.ratio_features, P.RATIO_FEATURES_SQL),
    (P.utilization_and_derog, P.UTILIZATION_AND_DEROG_SQL),
    (P.credit_age_years, P.CREDIT_AGE_YEARS_SQL),
    (P.fit_one_hot_vocabulary, P.FIT_ONE_HOT_VOCABULARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    actual = job(spark, sf_small).toPandas()
    expected = run_sql(sf_small, sql)
    assert_frames_match(actual, expected, tol=1e-9)


@pytest.mark.parametrize("job,sql", CASES[3:12], ids=[c[0].__name__ for c in CASES[3:12]])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    actual = job(spark, odd_dir).toPandas()
    expected = run_sql(odd_dir, sql)
    assert_frames_match(actual, expected, tol=1e-9)


def test_preprocess_matches_sql_with_full_vocabulary(spark, sf_mid):
    # The SQL statement spells out the serving vocabulary, which sf0.01 covers fully.
    actual = P.preprocess_loans(spark, sf_mid).toPandas()
    expected = run_sql(sf_mid, P.PREPROCESS_LOANS_SQL)
    assert_frames_match(actual, expected, tol=1e-9)


def test_expression_edge_vectors(spark):
    rows = [("-5", None, None, "Jan-2010"), ("55%", 0.0, 1.0, "JAN-2010"),
            (" 120 %", None, 0.0, "January-2010"), (None, 2.0, None, "2010-01-01")]
    df = spark.createDataFrame(rows, "u string, pub double, delinq double, d string")
    out = df.select(C.credit_utilization(C.parse_percent("u")).alias("cu"),
                    C.has_derog("pub", "delinq").alias("hd"),
                    C.credit_age_years("d", dt.date(2019, 1, 1)).alias("age")).collect()
    assert [r["cu"] for r in out] == [0.0, 0.55, 1.0, None]
    assert [r["hd"] for r in out] == [0, 1, 0, 1]
    assert out[0]["age"] == pytest.approx(8.9993, abs=1e-4)
    assert out[1]["age"] == pytest.approx(8.9993, abs=1e-4)
    assert out[2]["age"] is None and out[3]["age"] is None


def test_vocabulary_sorts_by_code_point(spark):
    df = spark.createDataFrame([("Fully Paid", v) for v in ["b", None, "a", "B"]],
                               "loan_status string, grade string")
    vocab = features.fit_vocabulary(df)
    assert vocab["grade"] == ["B", "a", "b"]


def test_sparse_threshold_is_strict(spark):
    df = spark.createDataFrame([(1, None, None), (2, None, None), (3, 1, None), (4, 1, 1), (5, 1, 1)],
                               "id int, two_null int, three_null int")
    assert P.cleaning.sparse_columns(df, 0.40) == ["three_null"]


def test_spec_order_and_parity_with_table(spark, sf_small):
    clean = P.preprocess_loans(spark, sf_small)
    spec = P.fit_feature_spec(spark, sf_small).orderBy("position").collect()
    names = [r["feature"] for r in spec]
    assert names == [c for c in clean.columns if c not in ("id", "is_default")]
    assert [r["kind"] for r in spec][:3] == ["numeric"] * 3
    vec = P.assemble_feature_vector(spark, sf_small)
    assert vec.select(F.size("features").alias("n")).distinct().collect()[0]["n"] == len(names)


def test_vocabulary_has_no_upper_bound(spark):
    df = spark.range(3000).select(F.format_string("p%05d", "id").alias("purpose"))
    last = features.vocabulary_table(df).orderBy(F.desc("rank")).first()
    assert (last["value"], last["rank"], last["dummy"]) == ("p02999", 3000, "purpose_p02999")


def test_texts_are_parsed_once(spark, sf_small):
    raw = P.table(spark, sf_small, "loans")
    clean = features.apply_feature_spec(raw, features.fit_feature_spec(raw))
    plan = clean._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert any("RLIKE" in line for line in plan)
    assert not any("RLIKE" in line for line in plan if "Filter" in line)
