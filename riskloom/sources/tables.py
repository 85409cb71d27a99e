"""Declared schemas of the lending tables and their Parquet reads.

Reading with a declared schema keeps types stable across exports and lets the Parquet
scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L = T.StringType(), T.DoubleType(), T.LongType()

# The raw loan export: 36 columns in table order.
LOANS_SCHEMA = T.StructType([
    T.StructField("id", _L), T.StructField("member_id", _L),
    T.StructField("loan_status", _S), T.StructField("loan_amnt", _D),
    T.StructField("int_rate", _S), T.StructField("installment", _D),
    T.StructField("grade", _S), T.StructField("sub_grade", _S), T.StructField("term", _S),
    T.StructField("purpose", _S), T.StructField("title", _S),
    T.StructField("annual_inc", _D), T.StructField("verification_status", _S),
    T.StructField("home_ownership", _S), T.StructField("emp_length", _S),
    T.StructField("addr_state", _S), T.StructField("zip_code", _S), T.StructField("dti", _D),
    T.StructField("revol_bal", _D), T.StructField("revol_util", _S),
    T.StructField("open_acc", _D), T.StructField("total_acc", _D),
    T.StructField("pub_rec", _D), T.StructField("delinq_2yrs", _D),
    T.StructField("earliest_cr_line", _S), T.StructField("fico_range_low", _D),
    T.StructField("fico_range_high", _D), T.StructField("inq_last_6mths", _D),
    T.StructField("mort_acc", _D), T.StructField("open_rv_12m", _D),
    T.StructField("bc_util", _D), T.StructField("num_bc_tl", _D),
    T.StructField("issue_d", _S), T.StructField("url", _S), T.StructField("desc", _S),
    T.StructField("policy_code", _L),
])

SCORE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", _L), T.StructField("partner_id", _S),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("payload", _S),
])

PREDICTION_LOG_SCHEMA = T.StructType([
    T.StructField("pred_id", _L), T.StructField("request_id", _L),
    T.StructField("model_version", _S), T.StructField("scored_at", T.TimestampType()),
    T.StructField("grade", _S), T.StructField("loan_amnt", _D), T.StructField("int_rate", _D),
    T.StructField("installment", _D), T.StructField("annual_inc", _D),
    T.StructField("dti", _D), T.StructField("revol_util", _D),
    T.StructField("fico_range_low", _D), T.StructField("fico_range_high", _D),
    T.StructField("loan_to_income", _D), T.StructField("credit_utilization", _D),
    T.StructField("payment_to_income", _D), T.StructField("default_probability", _D),
    T.StructField("outcome", T.IntegerType()),
])

TRAINING_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", _S), T.StructField("experiment", _S),
    T.StructField("run_name", _S), T.StructField("framework", _S),
    T.StructField("model_type", _S), T.StructField("status", _S),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("params", T.MapType(_S, _S)),
    T.StructField("auc", _D), T.StructField("f1", _D), T.StructField("precision", _D),
    T.StructField("recall", _D), T.StructField("model_path", _S),
])

# One row per tree of a saved model.
MODEL_TREES_SCHEMA = T.StructType([
    T.StructField("tree_id", _L), T.StructField("run_id", _S),
    T.StructField("nodes", T.ArrayType(T.StructType([
        T.StructField("node", _L), T.StructField("feature", _S), T.StructField("threshold", _D),
        T.StructField("left", _L), T.StructField("right", _L), T.StructField("value", _D),
        T.StructField("cover", _L)]))),
])

POLICY_DOCUMENTS_SCHEMA = T.StructType([T.StructField("name", _S), T.StructField("text", _S)])
POLICY_KEYWORDS_SCHEMA = T.StructType([
    T.StructField("keyword", _S), T.StructField("doc_name", _S),
])
MONITOR_SPEC_SCHEMA = T.StructType([
    T.StructField("feature", _S), T.StructField("value_type", _S),
    T.StructField("variable_type", _S), T.StructField("importance", _D),
    T.StructField("alert_priority", _S), T.StructField("psi_monitor", _D),
    T.StructField("psi_retrain", _D),
])

SCHEMAS = {
    "loans": LOANS_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "training_runs": TRAINING_RUNS_SCHEMA,
    "model_trees": MODEL_TREES_SCHEMA,
    "policy_documents": POLICY_DOCUMENTS_SCHEMA,
    "policy_keywords": POLICY_KEYWORDS_SCHEMA,
    "monitor_spec": MONITOR_SPEC_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the lending tables from ``data_dir`` under its declared types.

    Declared columns that the files lack stay absent, so that later checks see them missing.
    """
    path = table_path(data_dir, name)
    found = spark.read.parquet(path)
    if name not in SCHEMAS:
        return found
    present = set(found.columns)
    declared = T.StructType([f for f in SCHEMAS[name].fields if f.name in present])
    return spark.read.schema(declared).parquet(path)


def read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans")
