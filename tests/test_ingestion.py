"""Landing, validation report, JSON round trip and the note-line CSV reader."""

from __future__ import annotations

import os
import tempfile

import pytest

from riskloom.operators import profiling
from riskloom.plans import ingestion as P
from riskloom.plans.common import table
from tests.conftest import run_sql


def test_ingest_summary_and_copy(spark, sf_small):
    s = P.ingest_loans(spark, sf_small).first()
    loans = table(spark, sf_small, "loans")
    assert s["total_rows"] == loans.count() and s["total_columns"] == 36
    assert s["columns"] == loans.columns and s["missing_required"] == []


def test_validation_report_values(spark, sf_small):
    r = P.validate_loans(spark, sf_small).first()
    exp = run_sql(sf_small, "SELECT COUNT(*) AS n, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM loans)) AS d,"
                            " COUNT(*) FILTER (WHERE dti IS NULL OR isnan(dti)) AS dti_nulls,"
                            " median(loan_amnt) AS med FROM loans").iloc[0]
    assert r["total_rows"] == exp["n"] and r["total_columns"] == 36
    assert r["missing_values"]["dti"]["count"] == exp["dti_nulls"]
    assert set(r["numeric_summary"]) == {"loan_amnt", "annual_inc", "dti"}
    assert r["numeric_summary"]["loan_amnt"]["median"] == pytest.approx(round(exp["med"], 2))
    assert r["validation_passed"] is True
    assert r["issues"] == ([f"Found {int(exp['d'])} duplicate rows"] if exp["d"] else [])


def test_missing_required_fails_validation(spark, sf_small):
    r = profiling.validation_report(table(spark, sf_small, "loans").drop("dti")).first()
    assert r["validation_passed"] is False and r["issues"][0].startswith("Missing required columns")


def test_report_round_trip_is_exact(spark, sf_small):
    direct = profiling.validation_report(table(spark, sf_small, "loans")).first().asDict(recursive=True)
    back = P.report_json_roundtrip(spark, sf_small).first().asDict(recursive=True)
    assert back == direct
