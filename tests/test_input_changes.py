"""Derived tables follow their input, and column checks look at the files themselves."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import features, quantiles, scoring
from riskloom.plans import cleaning, common, ingestion
from riskloom.session import work_path


def test_a_new_file_is_cleaned_alone(spark, sf_small, tmp_path):
    """Only a file that changes a vocabulary makes the others be cleaned again."""
    loans = spark.read.parquet(f"{sf_small}/loans.parquet")
    path = str(tmp_path / "loans.parquet")

    def written() -> tuple[str, dict[str, float]]:
        spec = spark.read.parquet(work_path(spark, "clean", common.loans_key(spark, str(tmp_path)))).first()
        return spec["path"], {f: os.path.getmtime(f) for f in glob.glob(f"{spec['path'].removeprefix('file:')}/source_file=*/*.parquet")}

    def expected():
        raw = spark.read.parquet(path)
        return features.preprocess(raw)

    loans.where("id % 2 = 0").coalesce(1).write.parquet(path)
    common.clean_loans(spark, str(tmp_path))
    table, files = written()
    loans.where("id % 2 = 1").coalesce(1).write.mode("append").parquet(path)
    clean, spec = common.clean_loans(spark, str(tmp_path))
    same_table, more = written()
    assert same_table == table and len(more) > len(files) and files.items() <= more.items()
    rows, fitted = expected()
    assert spec == fitted and clean.columns == rows.columns
    assert clean.exceptAll(rows).isEmpty() and rows.exceptAll(clean).isEmpty()

    # Made up: a purpose that no other loan has.
    loans.where("loan_status = 'Fully Paid'").limit(5).withColumn("purpose", F.lit("zeppelin")).write.mode("append").parquet(path)
    clean, spec = common.clean_loans(spark, str(tmp_path))
    assert written()[0] != table and "purpose_zeppelin" in clean.columns
    rows, fitted = expected()
    assert spec == fitted and clean.count() == rows.count()


def test_a_file_without_a_required_column(spark, sf_small, tmp_path):
    spark.read.parquet(f"{sf_small}/loans.parquet").drop("dti").write.parquet(str(tmp_path / "loans.parquet"))
    flags = {r["column"]: r["present"] for r in cleaning.require_columns(spark, str(tmp_path)).collect()}
    assert [c for c, ok in flags.items() if not ok] == ["dti"]
    with pytest.raises(ValueError, match="dti"):
        ingestion.ingest_loans(spark, str(tmp_path))
    assert not ingestion.validate_loans(spark, str(tmp_path)).first()["validation_passed"]


def test_malformed_requests_and_numbers(spark):
    payloads = ['{"loan_amnt":5} trailing', '{"loan_amnt":"12d"}', '{"loan_amnt":"0x1p3"}', '{"loan_amnt":" 1.5e3 "}',
                '{"data":{"loan_amnt":7}} ', '{"loan_amnt":1},{"loan_amnt":2}', "[]", ""]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "request_id int, payload string")
    rows = {r.request_id: r for r in scoring.parse_requests(df, keep=["request_id"]).collect()}
    assert [rows[i].error is not None for i in range(8)] == [True, False, False, False, False, True, True, True]
    assert [rows[i].loan_amnt for i in range(5)] == [None, None, None, 1500.0, 7.0]


def test_quantiles_of_infinite_values(spark):
    inf = float("inf")
    values = [-inf, *map(float, range(40)), inf, inf]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    found = quantiles.exact_quantiles(df, ["x"], [0.0, 0.5, 1.0], window_rows=2)
    assert found[("x",)]["q"] == {0.0: -inf, 0.5: 20.0, 1.0: inf}


def test_histogram_counts_match_their_edges(spark):
    from riskloom.operators.profiling import histogram

    values = [i / 100 for i in range(101)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in histogram(df, ["x"]).orderBy("bin").collect():
        assert r["count"] == sum(r.lower <= v and (v < r.upper or r.bin == 40) for v in values)
    assert histogram(df, ["x"]).agg(F.sum("count")).first()[0] == 101


def test_merged_exports_keep_one_whole_record(spark, sf_small):
    loans = spark.read.parquet(f"{sf_small}/loans.parquet")
    rows = {}
    for r in loans.collect():
        rows.setdefault(r["id"], []).append(r)
    merged = cleaning.merge_loan_exports(spark, sf_small).collect()
    assert len(merged) == len(rows)
    open_statuses = {"Current", "In Grace Period", "Late (16-30 days)", "Late (31-120 days)"}
    for r in merged:
        same = rows[r["id"]]
        assert r["n_records"] == len(same) and tuple(r)[:-1] in {tuple(s) for s in same}
        assert r["loan_status"] not in open_statuses or all(s["loan_status"] in open_statuses for s in same)
