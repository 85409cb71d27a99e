"""Exploration jobs against their SQL statements, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from riskloom.plans import exploration as X
from tests.conftest import assert_frames_match, run_sql

CASES = [
    (X.default_rate, X.DEFAULT_RATE_SQL, None),
    (X.default_rate_by_grade, X.DEFAULT_RATE_BY_GRADE_SQL, ["grade"]),
    (X.default_rate_by_purpose, X.DEFAULT_RATE_BY_PURPOSE_SQL, ["purpose"]),
    (X.default_rate_by_ownership, X.DEFAULT_RATE_BY_OWNERSHIP_SQL, ["home_ownership"]),
    (X.status_value_counts, X.STATUS_VALUE_COUNTS_SQL, ["loan_status"]),
    (X.correlation_matrix, X.CORRELATION_MATRIX_SQL, ["x", "y"]),
    (X.target_correlation, X.TARGET_CORRELATION_SQL, ["feature"]),
    (X.describe_numeric, X.DESCRIBE_NUMERIC_SQL, ["column"]),
    (X.numeric_summary, X.NUMERIC_SUMMARY_SQL, ["column"]),
    (X.duplicate_count, X.DUPLICATE_COUNT_SQL, None),
    (X.trim_income_outliers, X.TRIM_UPPER_QUANTILE_SQL, None),
    (X.class_density, X.CLASS_DENSITY_SQL, ["feature", "is_default", "bin"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, keys):
    data_dir = request.getfixturevalue(which)
    actual = job(spark, data_dir).toPandas()
    expected = run_sql(data_dir, sql)
    assert_frames_match(actual, expected, keys, tol=1e-7)


def test_grade_table_is_ordered(spark, sf_small):
    grades = [r["grade"] for r in X.default_rate_by_grade(spark, sf_small).collect()]
    assert grades == sorted(grades)


def test_feature_histograms_match_sql(spark, sf_mid):
    actual = X.feature_histograms(spark, sf_mid).toPandas()
    expected = run_sql(sf_mid, X.FEATURE_HISTOGRAMS_SQL)
    assert_frames_match(actual, expected, ["feature", "bin"], tol=1e-9)
