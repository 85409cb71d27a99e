"""Scoring: request parsing, serving features, fixed dummies, risk decisions, contributions.

Everything here is a row-level projection with built-in functions (JSON parsing
included), so a request table or stream is scored without a shuffle or a Python worker.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import presets
from riskloom.functions import columns as C

REQUEST_FIELDS = presets.SERVING_NUMERICS + presets.REQUEST_TEXT_FIELDS
_AS_TEXT = T.StructType([T.StructField(f, T.StringType()) for f in REQUEST_FIELDS])


def parse_requests(df: DataFrame, payload: str = "payload", keep: Sequence[str] = ()) -> DataFrame:
    """Unwrap ``{"data": {...}}`` (or a bare object) and type the request fields.

    The 18 numeric fields become doubles (JSON numbers, or strings that read as numbers
    after trimming); the text fields are kept as sent, a JSON number as its decimal text.
    A payload that is not a JSON object, or whose ``data`` is not one, is an error row:
    ``error`` is set and every field is null.
    """
    p = F.col(payload)
    # As the only element of a list, a payload with text after its object does not parse.
    alone = F.size(F.from_json(F.concat(F.lit("["), p, F.lit("]")), "array<string>")) == 1
    top_keys = F.when(alone & C.strip(p).endswith("}"), F.json_object_keys(p))
    has_data = F.array_contains(top_keys, "data")
    inner = F.when(has_data, F.get_json_object(p, "$.data")).otherwise(p)
    inner_ok = F.json_object_keys(inner).isNotNull()
    error = (F.when(top_keys.isNull(), F.lit("payload is not a JSON object"))
             .when(has_data & ~F.coalesce(inner_ok, F.lit(False)), F.lit("data is not a JSON object")))
    parsed = F.from_json(inner, _AS_TEXT)
    out = df.select(*keep, error.alias("error"), parsed.alias("_r"))
    fields = []
    for name in presets.SERVING_NUMERICS:
        fields.append(F.when(F.col("error").isNull(), C.to_double(C.strip(F.col(f"_r.{name}")))).alias(name))
    for name in presets.REQUEST_TEXT_FIELDS:
        fields.append(F.when(F.col("error").isNull(), F.col(f"_r.{name}")).alias(name))
    return out.select(*keep, *fields, "error")


def fill_defaults(parsed: DataFrame,
                  defaults: Sequence[tuple[str, float]] = presets.SERVING_NUMERIC_DEFAULTS) -> DataFrame:
    """Every absent numeric field takes its serving default (a column missing entirely too)."""
    present = set(parsed.columns)
    out = parsed
    for name, value in defaults:
        c = F.col(name) if name in present else F.lit(None).cast("double")
        out = out.withColumn(name, F.coalesce(c, F.lit(float(value))))
    return out


def serving_features(filled: DataFrame, as_of: _dt.date = presets.AS_OF) -> DataFrame:
    """The six engineered features with serving fallbacks: 0.0 for a non-positive
    denominator and 10.0 years for an unreadable credit line date."""
    return filled.select(
        "*",
        C.loan_to_income(fallback=0.0).alias("loan_to_income"),
        C.credit_utilization().alias("credit_utilization"),
        C.payment_to_income(fallback=0.0).alias("payment_to_income"),
        C.has_derog().alias("has_derog"),
        C.credit_breadth(fallback=0.0).alias("credit_breadth"),
        C.serving_credit_age_years("earliest_cr_line", as_of).alias("credit_age_years"))


def clean_category(name: str, c: Column) -> Column:
    """Serving-time category cleaning: strip; upper-case grade and ownership; lower-case
    purpose with spaces as ``_``; remove ``' months'`` from term; verification as sent."""
    c = C.strip(c)
    if name in ("grade", "home_ownership"):
        return F.upper(c)
    if name == "purpose":
        return F.replace(F.lower(c), F.lit(" "), F.lit("_"))
    if name == "term":
        return C.strip(F.replace(c, F.lit(" months"), F.lit("")))
    return c


def encode_fixed(df: DataFrame, vocabulary=presets.SERVING_VOCABULARY,
                 defaults=presets.SERVING_CATEGORY_DEFAULTS) -> DataFrame:
    """The model's fixed dummies; absent values take defaults, unknown values give zeros."""
    default = dict(defaults)
    present = set(df.columns)
    dummies = []
    for name, values in vocabulary:
        raw = F.col(name) if name in present else F.lit(None).cast("string")
        cleaned = clean_category(name, F.coalesce(raw, F.lit(default[name])))
        for v in values:
            dummies.append(F.when(cleaned == F.lit(v), F.lit(1)).otherwise(F.lit(0))
                           .alias(f"{name}_{v}".lower().replace(" ", "_")))
    return df.select("*", *dummies)


# Names of the model's fixed dummies, in model order.
FIXED_DUMMIES = tuple(f"{name}_{v}".lower().replace(" ", "_")
                      for name, values in presets.SERVING_VOCABULARY for v in values)


def exact_dummies(categories: dict[str, Column]) -> list[Column]:
    """The model's fixed dummies from category expressions that are compared as they are."""
    wanted = [categories[name] == v for name, values in presets.SERVING_VOCABULARY for v in values]
    return [F.when(hit, 1).otherwise(0).alias(name) for name, hit in zip(FIXED_DUMMIES, wanted)]


def loan_number(name: str) -> Column:
    """A numeric scoring input from the raw loan table; null where it cannot be read."""
    if name in ("int_rate", "revol_util"):
        return C.parse_percent(name)
    return C.emp_length_years(name) if name == "emp_length" else C.nan_to_null(F.col(name))


def serving_frame(requests: DataFrame, keep: Sequence[str] = ("request_id", "received_at"),
                  as_of: _dt.date = presets.AS_OF) -> DataFrame:
    """Requests to the full serving feature frame: parsed, filled, engineered and encoded.

    Error rows keep ``error`` set; their features are computed from defaults and must be
    masked by the caller.
    """
    parsed = parse_requests(requests, keep=keep)
    return encode_fixed(serving_features(fill_defaults(parsed), as_of))


# ---------------------------------------------------------------------------------------
# The reference forest of single-split trees.

def stump_leaf(feature: str, threshold: float, left: float, right: float) -> Column:
    return F.when(F.col(feature) <= threshold, F.lit(left)).otherwise(F.lit(right))


def stump_probability(stumps=presets.REFERENCE_STUMPS) -> Column:
    """Mean of the stumps' leaf values (go left on ``x <= threshold``)."""
    total = None
    for feature, thr, lv, _, rv, _ in stumps:
        leaf = stump_leaf(feature, thr, lv, rv)
        total = leaf if total is None else total + leaf
    return total / float(len(stumps))


def stump_base_value(stumps=presets.REFERENCE_STUMPS) -> float:
    """Expected output with no feature known: the mean of cover-weighted leaf means."""
    means = [(lv * lc + rv * rc) / (lc + rc) for _, _, lv, lc, rv, rc in stumps]
    return sum(means) / len(means)


def stump_contributions(features: Sequence[str] = presets.SERVING_FEATURES,
                        stumps=presets.REFERENCE_STUMPS) -> Column:
    """Exact Shapley contributions of every model feature under the stump forest.

    A single-split tree's contribution is its leaf value minus its cover-weighted mean;
    the forest averages them. Features without a stump contribute 0.
    Returns ``array<struct<feature, value>>`` in model feature order.
    """
    by_feature: dict[str, list] = {}
    for feature, thr, lv, lc, rv, rc in stumps:
        mean = (lv * lc + rv * rc) / (lc + rc)
        term = stump_leaf(feature, thr, lv - mean, rv - mean) / float(len(stumps))
        by_feature.setdefault(feature, []).append(term)
    entries = []
    for f in features:
        terms = by_feature.get(f)
        value = F.lit(0.0)
        if terms:
            value = terms[0]
            for t in terms[1:]:
                value = value + t
        entries.append(F.struct(F.lit(f).alias("feature"), value.alias("value")))
    return F.array(*entries)


def top_contributions(contributions: Column, k: int = 5, digits: int = 4) -> Column:
    """Top ``k`` contributions by absolute value, sign kept, ties in the array's order; rounded."""
    indexed = F.transform(contributions, lambda e, i: F.struct(
        (-F.abs(e["value"])).alias("k"), i.alias("i"), e["feature"].alias("feature"),
        e["value"].alias("value")))
    top = F.slice(F.sort_array(indexed), 1, k)
    return F.transform(top, lambda e: F.struct(
        e["feature"].alias("feature"), C.round_half_up(e["value"], digits).alias("value")))


def risk_decision(p: Column, tiers=presets.RISK_TIERS, otherwise=presets.RISK_TIER_ELSE) -> list[Column]:
    """probability (4 dp), risk_score (half-even (1 - p) x 100), risk_tier, recommendation.

    Tiers are decided on the unrounded probability.
    """
    tier = rec = None
    for upper, t, r in tiers:
        tier = F.when(p < upper, F.lit(t)) if tier is None else tier.when(p < upper, F.lit(t))
        rec = F.when(p < upper, F.lit(r)) if rec is None else rec.when(p < upper, F.lit(r))
    valid = p.isNotNull()
    tier = F.when(valid, tier.otherwise(F.lit(otherwise[0])))
    rec = F.when(valid, rec.otherwise(F.lit(otherwise[1])))
    return [C.round_half_up(p, 4).alias("probability"),
            F.bround((1 - p) * 100, 0).cast("int").alias("risk_score"),
            tier.alias("risk_tier"), rec.alias("recommendation")]


def scored_response(frame: DataFrame, probability: Column, keep: Sequence[str]) -> DataFrame:
    """The response columns for a scored frame; error rows get nulls."""
    p = F.when(F.col("error").isNull(), probability)
    prob, score, tier, rec = risk_decision(p)
    return frame.select(*keep, prob.alias("default_probability"), score, tier, rec, "error")
