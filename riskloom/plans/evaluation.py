"""Evaluation jobs: production-model metrics from the prediction log, and the fixed
reference forest evaluated on the clean loan table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import columns as C
from riskloom.operators import metrics as M
from riskloom.operators import score_curves, scoring
from riskloom.plans.common import clean_loans, table
from riskloom.plans.scoring import classify_clean

_LABELLED_SQL = """
SELECT * FROM prediction_log
WHERE outcome IS NOT NULL AND default_probability IS NOT NULL AND NOT isnan(default_probability)
"""


def labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions whose outcome is known and whose probability is usable."""
    log = table(spark, data_dir, "prediction_log")
    p = C.nan_to_null(F.col("default_probability"))
    return log.where(F.col("outcome").isNotNull() & p.isNotNull()).withColumn(
        "predicted", M.predicted("default_probability"))


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of logged probabilities against outcomes, per model version."""
    return M.roc_auc(labelled_predictions(spark, data_dir), "default_probability", "outcome", ["model_version"])


def _auc_sql(source: str, by: str) -> str:
    return f"""
WITH c AS (SELECT {by}, default_probability AS s, SUM(outcome) AS pos, SUM(1 - outcome) AS neg
           FROM ({source}) GROUP BY {by}, default_probability),
r AS (SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY {by} ORDER BY s
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT {by}, CAST(SUM(pos + neg) AS BIGINT) AS n, CAST(SUM(pos) AS BIGINT) AS n_pos,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
            THEN SUM(pos * (below + neg / 2.0)) / (SUM(pos) * SUM(neg)) END AS auc
FROM r GROUP BY {by}
"""


SCORE_AUC_SQL = _auc_sql(_LABELLED_SQL, "model_version")


def _confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion(labelled_predictions(spark, data_dir), "outcome", "predicted", ["model_version"])


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the default class at the 0.5 cut, per model version."""
    return M.binary_metrics(_confusion(spark, data_dir), ["model_version"])


_CONF_SQL = f"""
SELECT model_version,
  COUNT(*) FILTER (WHERE outcome = 1 AND default_probability >= 0.5) AS tp,
  COUNT(*) FILTER (WHERE outcome = 0 AND default_probability >= 0.5) AS fp,
  COUNT(*) FILTER (WHERE outcome = 0 AND default_probability < 0.5) AS tn,
  COUNT(*) FILTER (WHERE outcome = 1 AND default_probability < 0.5) AS fn
FROM ({_LABELLED_SQL}) GROUP BY model_version
"""


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) > 0 THEN CAST({a} AS DOUBLE) / ({b}) ELSE 0.0 END"


BINARY_METRICS_SQL = f"""
WITH c AS ({_CONF_SQL}),
p AS (SELECT model_version, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall FROM c)
SELECT model_version, precision, recall, {_div('2 * precision * recall', 'precision + recall')} AS f1 FROM p
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome against predicted class, four cells per model version."""
    return M.confusion_long(_confusion(spark, data_dir), ["model_version"])


CONFUSION_MATRIX_SQL = f"""
WITH c AS ({_CONF_SQL})
SELECT model_version, 0 AS actual, 0 AS predicted, tn AS n FROM c
UNION ALL SELECT model_version, 0, 1, fp FROM c
UNION ALL SELECT model_version, 1, 0, fn FROM c
UNION ALL SELECT model_version, 1, 1, tp FROM c
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support, per model version."""
    return M.classification_report(_confusion(spark, data_dir), ["model_version"])


def model_performance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrimination and calibration of the production model per month and version."""
    df = labelled_predictions(spark, data_dir).withColumn(
        "month", F.to_date(F.date_trunc("month", "scored_at")))
    auc = M.roc_auc(df, "default_probability", "outcome", ["month", "model_version"])
    calib = df.groupBy("month", "model_version").agg(F.avg("default_probability").alias("mean_probability"))
    return (auc.join(calib, ["month", "model_version"])
            .select("month", "model_version", "n", "n_pos",
                    (F.col("n_pos") / F.col("n")).alias("observed_rate"), "mean_probability", "auc"))


MODEL_PERFORMANCE_BY_MONTH_SQL = f"""
WITH l AS (SELECT *, CAST(date_trunc('month', scored_at) AS DATE) AS month FROM ({_LABELLED_SQL})),
a AS ({_auc_sql("SELECT * FROM l", "month, model_version")}),
m AS (SELECT month, model_version, avg(default_probability) AS mean_probability FROM l GROUP BY ALL)
SELECT a.month, a.model_version, n, n_pos, n_pos / n AS observed_rate, mean_probability, auc
FROM a JOIN m USING (month, model_version)
"""


def best_decision_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability cut with the highest F1 of the default class, per model version, beside F1 at 0.5."""
    return score_curves.best_cut(labelled_predictions(spark, data_dir), "default_probability", "outcome", ["model_version"])


BEST_DECISION_CUT_SQL = f"""
WITH l AS ({_LABELLED_SQL}),
t AS (SELECT model_version, COUNT(*) AS n, COUNT(*) FILTER (WHERE outcome = 1) AS n_pos,
             COUNT(*) FILTER (WHERE default_probability >= 0.5) AS called_half,
             COUNT(*) FILTER (WHERE outcome = 1 AND default_probability >= 0.5) AS found_half
      FROM l GROUP BY model_version),
c AS (SELECT DISTINCT model_version, default_probability AS cut,
             COUNT(*) OVER w AS called, COUNT(*) FILTER (WHERE outcome = 1) OVER w AS found
      FROM l WINDOW w AS (PARTITION BY model_version ORDER BY default_probability DESC)),
b AS (SELECT *, 2.0 * found / (called + n_pos) AS f1,
             ROW_NUMBER() OVER (PARTITION BY model_version ORDER BY 2.0 * found / (called + n_pos) DESC, cut DESC) AS place
      FROM c JOIN t USING (model_version))
SELECT model_version, n, n_pos, CASE WHEN n_pos > 0 THEN cut END AS cut,
       CASE WHEN n_pos > 0 THEN found / called END AS precision, CASE WHEN n_pos > 0 THEN found / n_pos END AS recall,
       CASE WHEN n_pos > 0 THEN f1 END AS f1,
       CASE WHEN n_pos > 0 THEN 2.0 * found_half / (called_half + n_pos) END AS f1_at_half
FROM b WHERE place = 1
"""


def calibrate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged probability beside the default rate that such scores of its model version had.

    Models trained on balanced classes overstate risk; the tiers of both values show by how much.
    """
    log = table(spark, data_dir, "prediction_log").select("pred_id", "model_version", "default_probability", "outcome")
    usable = log.where(C.nan_to_null(F.col("default_probability")).isNotNull())
    calibrated = score_curves.calibrate(usable, usable.where(F.col("outcome").isNotNull()), "default_probability",
                                        "outcome", ["model_version"], "calibrated_probability")

    def tier(p):
        return scoring.risk_decision(p)[2]

    return calibrated.select("pred_id", "model_version", "default_probability", "calibrated_probability",
                             tier(F.col("default_probability")),
                             tier(C.round_half_up("calibrated_probability", 6)).alias("calibrated_tier"))


def fixed_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reference forest on all clean resolved loans: AUC, precision, recall, F1."""
    clean, _ = clean_loans(spark, data_dir)
    scored = classify_clean(clean)
    auc = M.roc_auc(scored, "default_probability", "is_default").first()
    prf = M.binary_metrics(M.confusion(scored, "is_default", "prediction")).first()
    return spark.createDataFrame(
        [(auc["n"], auc["n_pos"], auc["auc"], prf["precision"], prf["recall"], prf["f1"])],
        "n_rows bigint, n_pos bigint, auc double, precision double, recall double, f1 double")
