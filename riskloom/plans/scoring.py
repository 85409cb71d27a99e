"""Scoring jobs over application requests and the production prediction log.

Requests are parsed and scored by the fixed reference forest (three single-split trees)
with row-level expressions only; explanations and policy text are projections too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import presets
from riskloom.functions import columns as C
from riskloom.operators import cleaning, policy, scoring
from riskloom.plans.common import clean_loans, table
from riskloom.session import fresh_work_path, spread

KEEP = ("request_id", "received_at")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request table, spread over the cores when it arrives as a few files."""
    return spread(table(spark, data_dir, "score_requests"))


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed request fields, with unreadable requests flagged in ``error``."""
    return scoring.parse_requests(_requests(spark, data_dir), keep=KEEP)


def _valid(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("error").isNull())


def fill_request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 18 numeric request fields, absent ones taking the serving defaults."""
    parsed = _valid(scoring.parse_requests(_requests(spark, data_dir), keep=KEEP))
    return scoring.fill_defaults(parsed).select(*KEEP, *presets.SERVING_NUMERICS)


def serving_engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six engineered features as computed at scoring time, with serving fallbacks."""
    parsed = _valid(scoring.parse_requests(_requests(spark, data_dir), keep=KEEP))
    feats = scoring.serving_features(scoring.fill_defaults(parsed), presets.AS_OF)
    return feats.select(*KEEP, *presets.ENGINEERED_FEATURES)


def encode_fixed_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request categories encoded into the model's 27 fixed dummy columns."""
    parsed = _valid(scoring.parse_requests(_requests(spark, data_dir), keep=KEEP))
    dummies = [c for c in presets.SERVING_FEATURES if c not in presets.SERVING_NUMERICS
               and c not in presets.ENGINEERED_FEATURES]
    return scoring.encode_fixed(parsed).select(*KEEP, *dummies)


def score_frame(requests: DataFrame, keep=KEEP) -> DataFrame:
    """Requests scored by the reference forest: probability, score, tier, recommendation, error."""
    frame = scoring.serving_frame(requests, keep=keep)
    return scoring.scored_response(frame, scoring.stump_probability(), keep)


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request; bad requests keep an error instead of failing. Writes the scores."""
    scored = score_frame(_requests(spark, data_dir))
    path = fresh_work_path(spark, "scores", "applications")
    scored.write.parquet(path)
    return spark.read.parquet(path)


def explain_frame(requests: DataFrame, keep=KEEP) -> DataFrame:
    """Valid requests with probability, base value and top-5 contributions (reference forest)."""
    frame = _valid(scoring.serving_frame(requests, keep=keep))
    contributions = scoring.stump_contributions(presets.SERVING_FEATURES)
    return frame.select(
        *keep, C.round_half_up(scoring.stump_probability(), 4).alias("default_probability"),
        F.lit(scoring.stump_base_value()).alias("base_value"),
        scoring.top_contributions(contributions, 5, 4).alias("contributions"))


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-request top-five feature contributions to the default probability."""
    return explain_frame(_requests(spark, data_dir))


def policy_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching lending-policy texts for each explained score, keyed by its top factors."""
    explained = explain_frame(_requests(spark, data_dir))
    found = policy.with_policies(explained, F.col("contributions.feature"), table(spark, data_dir, "policy_keywords"),
                                 table(spark, data_dir, "policy_documents"), names=presets.SERVING_FEATURES)
    return found.select(*KEEP, "documents", "policy_text")


def policy_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean text per policy document."""
    return policy.clean_corpus(table(spark, data_dir, "policy_documents"))


POLICY_CORPUS_SQL = r"""
SELECT name, regexp_replace(text, '^\s+|\s+$', '', 'g') AS text,
       CAST(length(regexp_replace(text, '^\s+|\s+$', '', 'g')) AS INTEGER) AS n_chars
FROM policy_documents
"""


def policy_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's lending-policy bands."""
    return policy.policy_bands(table(spark, data_dir, "loans"))


POLICY_BANDS_SQL = r"""
WITH n AS (
  SELECT *, TRY_CAST(trim(replace(trim(int_rate), '%', '')) AS DOUBLE) AS r,
         TRY_CAST(trim(replace(trim(revol_util), '%', '')) AS DOUBLE) AS u,
         CASE WHEN annual_inc > 0 THEN loan_amnt / annual_inc END AS lti,
         pub_rec + delinq_2yrs AS marks,
         CASE grade WHEN 'A' THEN 750 WHEN 'B' THEN 700 WHEN 'C' THEN 650 WHEN 'D' THEN 600
                    WHEN 'E' THEN 550 WHEN 'F' THEN 500 END AS floor_
  FROM loans)
SELECT id,
  CASE WHEN dti <= 20 THEN 'low' WHEN dti <= 35 THEN 'moderate' WHEN dti <= 43 THEN 'elevated'
       WHEN dti IS NOT NULL THEN 'high' END AS dti_band,
  CASE WHEN r > 25 THEN 'manager' WHEN r > 20 THEN 'affordability' WHEN r IS NOT NULL THEN 'none' END AS rate_flag,
  CASE WHEN u <= 30 THEN 'acceptable' WHEN u <= 60 THEN 'moderate' WHEN u <= 80 THEN 'high'
       WHEN u IS NOT NULL THEN 'very high' END AS util_band,
  CASE WHEN lti <= 0.20 THEN 'low' WHEN lti <= 0.35 THEN 'moderate' WHEN lti <= 0.50 THEN 'elevated'
       WHEN lti IS NOT NULL THEN 'high' END AS lti_band,
  CASE WHEN marks >= 2 THEN 'senior review' WHEN marks >= 1 THEN 'document'
       WHEN marks IS NOT NULL THEN 'none' END AS derog_action,
  CASE WHEN grade = 'G' THEN 'ok'
       WHEN floor_ IS NOT NULL AND fico_range_low IS NOT NULL AND NOT isnan(fico_range_low)
         THEN CASE WHEN fico_range_low < floor_ THEN 'below_floor' ELSE 'ok' END END AS fico_check
FROM n
"""


def verification_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required income-verification level per loan and whether the actual level falls short."""
    return policy.verification_check(table(spark, data_dir, "loans"))


VERIFICATION_CHECK_SQL = """
WITH n AS (
  SELECT id, verification_status AS actual_level,
    CASE WHEN loan_amnt > 25000 OR grade IN ('E', 'F', 'G') THEN 'Verified'
         WHEN loan_amnt >= 10000 OR grade IN ('C', 'D') THEN 'Source Verified'
         WHEN loan_amnt IS NOT NULL OR grade IS NOT NULL THEN 'Not Verified' END AS required_level
  FROM loans)
SELECT id, required_level, actual_level,
  CASE WHEN list_position(['Not Verified', 'Source Verified', 'Verified'], actual_level) IS NOT NULL
        AND list_position(['Not Verified', 'Source Verified', 'Verified'], required_level) IS NOT NULL
       THEN list_position(['Not Verified', 'Source Verified', 'Verified'], actual_level)
            < list_position(['Not Verified', 'Source Verified', 'Verified'], required_level) END
    AS needs_escalation
FROM n
"""


def risk_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk tier, recommendation and 0-100 score for each logged default probability."""
    log = table(spark, data_dir, "prediction_log")
    p = C.nan_to_null(F.col("default_probability"))
    return log.where(p.isNotNull()).select("pred_id", *scoring.risk_decision(p))


RISK_DECISION_SQL = """
SELECT pred_id, floor(default_probability * 10000.0 + 0.5) / 10000.0 AS probability,
       CAST(round_even((1 - default_probability) * 100, 0) AS INTEGER) AS risk_score,
       CASE WHEN default_probability < 0.15 THEN 'Low' WHEN default_probability < 0.35 THEN 'Medium'
            ELSE 'High' END AS risk_tier,
       CASE WHEN default_probability < 0.15 THEN 'Approve' WHEN default_probability < 0.35 THEN 'Review'
            ELSE 'Decline' END AS recommendation
FROM prediction_log WHERE default_probability IS NOT NULL AND NOT isnan(default_probability)
"""


def classify_clean(clean: DataFrame) -> DataFrame:
    """Class-1 probability and 0/1 prediction of the reference forest on clean loans."""
    p = scoring.stump_probability()
    return clean.select("id", "is_default", p.alias("default_probability"),
                        F.when(p >= presets.CLASSIFICATION_THRESHOLD, 1).otherwise(0).alias("prediction"))


def classify_fixed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and prediction for every clean loan under the reference forest."""
    clean, _ = clean_loans(spark, data_dir)
    return classify_clean(clean)


def training_serving_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether training-time and scoring-time feature code agree on every loan valid for both.

    Each resolved loan is sent through the request path as a JSON payload (rates as
    numbers); rows with all 18 numerics, positive income and accounts, and an ``Mmm-yyyy``
    credit line are compared feature by feature.
    """
    loans = cleaning.filter_resolved(table(spark, data_dir, "loans"))
    numeric = loans.select(
        *[scoring.loan_number(c).alias(c) for c in presets.SERVING_NUMERICS],
        *presets.CATEGORICAL_COLUMNS, "earliest_cr_line")
    valid = numeric
    for c in presets.SERVING_NUMERICS:
        valid = valid.where(F.col(c).isNotNull())
    valid = valid.where((F.col("annual_inc") > 0) & (F.col("total_acc") > 0)
                        & C.month_year_date("earliest_cr_line").isNotNull())
    payload = F.to_json(F.struct(F.struct(*presets.SERVING_NUMERICS, *presets.CATEGORICAL_COLUMNS,
                                          "earliest_cr_line").alias("data")))
    training = valid.select(
        payload.alias("payload"),
        C.loan_to_income().alias("t_loan_to_income"),
        C.credit_utilization().alias("t_credit_utilization"),
        C.payment_to_income().alias("t_payment_to_income"),
        C.has_derog().alias("t_has_derog"),
        C.credit_breadth().alias("t_credit_breadth"),
        C.credit_age_years("earliest_cr_line", presets.AS_OF).alias("t_credit_age_years"))
    serving = scoring.serving_features(
        scoring.fill_defaults(scoring.parse_requests(training, keep=[*[
            f"t_{f}" for f in presets.ENGINEERED_FEATURES]])), presets.AS_OF)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 (F.abs(F.col(f).cast("double") - F.col(f"t_{f}").cast("double")) > 1e-9).alias("differs"))
        for f in presets.ENGINEERED_FEATURES]))
    return (serving.select(stacked.alias("s")).groupBy("s.feature")
            .agg(F.count(F.lit(1)).alias("rows_compared"),
                 F.count_if(F.col("s.differs")).alias("rows_differing")))
