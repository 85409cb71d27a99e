"""Run-history jobs: leaderboard, latest runs, gate, promotion decisions and alerts.

Decisions are appended to a decisions table in the working area; only promoted models
are appended to the model registry table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import presets
from riskloom.operators import runs as R
from riskloom.plans.common import table
from riskloom.session import fresh_work_path, work_path


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All training runs per experiment by AUC, whatever their status."""
    return R.run_leaderboard(table(spark, data_dir, "training_runs"))


RUN_LEADERBOARD_SQL = """
SELECT experiment, run_id, run_name, framework, status, auc, f1, precision, recall,
       CAST(ROW_NUMBER() OVER (PARTITION BY experiment
            ORDER BY CASE WHEN isnan(auc) THEN NULL ELSE auc END DESC NULLS LAST,
                     start_time DESC, run_id ASC) AS INTEGER) AS rank
FROM training_runs
"""

_FW_ORDER_SQL = "CASE framework WHEN 'sklearn' THEN 1 WHEN 'xgboost' THEN 2 ELSE 3 END"


def _r4(c: str) -> str:
    return f"floor(CASE WHEN isnan({c}) THEN NULL ELSE {c} END * 10000.0 + 0.5) / 10000.0"


LATEST_RUNS_SQL = f"""
SELECT experiment, framework, run_id, coalesce(run_name, framework) AS run_name,
       {_r4('auc')} AS auc, {_r4('f1')} AS f1, {_r4('precision')} AS precision, {_r4('recall')} AS recall
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY experiment, framework
                                   ORDER BY start_time DESC, run_id ASC) AS rn
      FROM training_runs
      WHERE status = 'FINISHED' AND framework IN ('sklearn', 'xgboost', 'h2o'))
WHERE rn = 1 AND auc IS NOT NULL AND NOT isnan(auc)
"""


def evaluate_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest finished run of each framework per experiment, ranked by rounded AUC."""
    return R.ranked_latest_runs(table(spark, data_dir, "training_runs"))


EVALUATE_LATEST_RUNS_SQL = f"""
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY experiment ORDER BY auc DESC, {_FW_ORDER_SQL}) AS INTEGER) AS rank
FROM ({LATEST_RUNS_SQL})
"""


def _gated(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.gate(table(spark, data_dir, "training_runs"), presets.AUC_THRESHOLD)


def gate_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each experiment's best recent model and whether it clears the AUC gate; writes the result."""
    gated = _gated(spark, data_dir).select(
        "experiment", "best_framework", "best_run_id", "auc", "gate_passed", "auc_threshold", "all_runs")
    path = fresh_work_path(spark, "evaluation", "gate")
    gated.write.parquet(path)
    return spark.read.parquet(path)


GATE_BEST_MODEL_SQL = f"""
SELECT experiment,
       list(framework ORDER BY auc DESC, {_FW_ORDER_SQL})[1] AS best_framework,
       list(run_id ORDER BY auc DESC, {_FW_ORDER_SQL})[1] AS best_run_id,
       max(auc) AS auc, max(auc) >= 0.8 AS gate_passed, 0.8 AS auc_threshold,
       list({{'framework': framework, 'run_id': run_id, 'auc': auc, 'f1': f1}}
            ORDER BY auc DESC, {_FW_ORDER_SQL}) AS all_runs
FROM ({LATEST_RUNS_SQL})
GROUP BY experiment
"""


def model_evaluation_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled evaluate-and-select: best model per experiment; fails if there is no candidate."""
    result = _gated(spark, data_dir).select(
        "experiment", "best_framework", "best_run_id", "auc", "gate_passed", "n_candidates")
    path = fresh_work_path(spark, "evaluation", "flow")
    result.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    if written.isEmpty():
        raise RuntimeError("no experiment has a finished, tagged run with an AUC to evaluate")
    return written


MODEL_EVALUATION_FLOW_SQL = f"""
SELECT experiment, best_framework, best_run_id, auc, gate_passed,
       CAST(len(all_runs) AS INTEGER) AS n_candidates
FROM ({GATE_BEST_MODEL_SQL})
"""


def promote_decision(spark: SparkSession, data_dir: str, dry_run: bool = False) -> DataFrame:
    """A promotion decision per experiment, appended to the decisions table.

    Promoted models are appended to the registry; a failed gate never promotes.
    """
    made = R.decisions(_gated(spark, data_dir), dry_run=dry_run)
    batch = fresh_work_path(spark, "decisions", "batch")
    made.write.mode("overwrite").parquet(batch)
    made = spark.read.parquet(batch)
    made.write.mode("append").parquet(work_path(spark, "decisions", "all"))
    made.where(F.col("status") == "promoted").write.mode("append").parquet(
        work_path(spark, "registry", "promoted"))
    return made


def retraining_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert report for every experiment whose best model failed the gate; writes the report."""
    report = R.alerts(_gated(spark, data_dir))
    path = fresh_work_path(spark, "alerts", "gate")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
