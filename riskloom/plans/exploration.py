"""Exploration jobs over the raw loan table: default rates, distributions, correlations.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The ``*_SQL`` constants state
the same results in plain SQL over the raw tables; the tests run them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import presets
from riskloom.functions import columns as C
from riskloom.operators import cleaning, profiling
from riskloom.operators.quantiles import approx_quantiles, exact_quantiles, long_values
from riskloom.plans.common import clean_loans, table
from riskloom.plans.loan_sql import DEFAULT_SQL, RESOLVED_SQL

# The bin whose edges, lo + i * (hi - lo) / 40, hold the value v; the last one is closed.
BIN_SQL = """(SELECT least(count(*), 40) FROM range(40) AS e(i) WHERE v >= lo + e.i * ((hi - lo) / 40))"""



def resolved_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved loans with ``is_default``; the status filter is pushed into the Parquet scan."""
    return cleaning.label_resolved(table(spark, data_dir, "loans"))


def resolved_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved loans with the percent fields read as numbers."""
    df = resolved_loans(spark, data_dir)
    return (df.withColumn("int_rate", C.parse_percent("int_rate"))
            .withColumn("revol_util", C.parse_percent("revol_util")))


def default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall default rate of resolved loans."""
    return profiling.default_rate(resolved_loans(spark, data_dir))


DEFAULT_RATE_SQL = f"""
SELECT COUNT(*) AS n_loans, CAST(SUM({DEFAULT_SQL}) AS BIGINT) AS n_defaults,
       SUM({DEFAULT_SQL}) / COUNT(*) AS default_rate
FROM loans WHERE {RESOLVED_SQL}
"""


def default_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by credit grade (4 dp), in grade order: the headline risk table."""
    rates = profiling.default_rate_by(resolved_loans(spark, data_dir), "grade")
    return (rates.withColumn("default_rate", C.round_half_up("default_rate", 4))
            .orderBy("grade"))


DEFAULT_RATE_BY_GRADE_SQL = f"""
SELECT grade, COUNT(*) AS n_loans, CAST(SUM({DEFAULT_SQL}) AS BIGINT) AS n_defaults,
       floor(CAST(SUM({DEFAULT_SQL}) AS BIGINT) / COUNT(*) * 10000.0 + 0.5) / 10000.0 AS default_rate
FROM loans WHERE {RESOLVED_SQL} AND grade IS NOT NULL
GROUP BY grade ORDER BY grade
"""


def default_rate_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate and volume by stated purpose, ranked by rate."""
    return profiling.ranked_default_rate(resolved_loans(spark, data_dir), "purpose")


def default_rate_by_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by home-ownership status, ranked by rate."""
    return profiling.ranked_default_rate(resolved_loans(spark, data_dir), "home_ownership")


def _ranked_rate_sql(key: str) -> str:
    return f"""
SELECT {key}, n_loans, default_rate,
       CAST(ROW_NUMBER() OVER (ORDER BY default_rate DESC, {key} ASC) AS INTEGER) AS rank
FROM (SELECT {key}, COUNT(*) AS n_loans, SUM({DEFAULT_SQL}) / COUNT(*) AS default_rate
      FROM loans WHERE {RESOLVED_SQL} AND {key} IS NOT NULL GROUP BY {key})
"""


DEFAULT_RATE_BY_PURPOSE_SQL = _ranked_rate_sql("purpose")
DEFAULT_RATE_BY_OWNERSHIP_SQL = _ranked_rate_sql("home_ownership")


def status_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How loans are distributed over their statuses."""
    return profiling.value_counts(table(spark, data_dir, "loans"), "loan_status")


STATUS_VALUE_COUNTS_SQL = """
SELECT loan_status, n, n / SUM(n) OVER () AS share,
       CAST(ROW_NUMBER() OVER (ORDER BY n DESC, loan_status ASC) AS INTEGER) AS rank
FROM (SELECT loan_status, COUNT(*) AS n FROM loans WHERE loan_status IS NOT NULL GROUP BY loan_status)
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among key loan features and the default label (pairwise complete)."""
    df = resolved_numeric(spark, data_dir)
    return profiling.correlation_matrix(df, [*presets.EXPLORATION_FEATURES, "is_default"])


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key features ranked by the strength of their linear relation to default."""
    df = resolved_numeric(spark, data_dir)
    return profiling.target_correlation(df, list(presets.EXPLORATION_FEATURES), "is_default", k=10)


def _numeric_loans_sql() -> str:
    return f"""
SELECT *, {DEFAULT_SQL} AS is_default,
       TRY_CAST(trim(replace(trim(int_rate), '%', '')) AS DOUBLE) AS int_rate_n,
       TRY_CAST(trim(replace(trim(revol_util), '%', '')) AS DOUBLE) AS revol_util_n
FROM loans WHERE {RESOLVED_SQL}
"""


def _corr_sql(x: str, y: str) -> str:
    return (f"CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2 "
            f"THEN corr({x}, {y}) END")


_EXPLORE_SQL_COLS = {"int_rate": "int_rate_n", "revol_util": "revol_util_n"}


def _target_correlation_sql() -> str:
    parts = []
    for f in presets.EXPLORATION_FEATURES:
        c = _EXPLORE_SQL_COLS.get(f, f)
        parts.append(f"SELECT '{f}' AS feature, {_corr_sql(c, 'is_default')} AS corr FROM n")
    return f"""
WITH n AS ({_numeric_loans_sql()})
SELECT feature, corr, abs(corr) AS abs_corr,
       CAST(ROW_NUMBER() OVER (ORDER BY abs(corr) DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM ({' UNION ALL '.join(parts)})
QUALIFY rank <= 10
"""


TARGET_CORRELATION_SQL = _target_correlation_sql()


def _correlation_matrix_sql() -> str:
    names = [*presets.EXPLORATION_FEATURES, "is_default"]
    parts = []
    for x in names:
        for y in names:
            cx, cy = _EXPLORE_SQL_COLS.get(x, x), _EXPLORE_SQL_COLS.get(y, y)
            n = f"count(*) FILTER (WHERE {cx} IS NOT NULL AND {cy} IS NOT NULL)"
            parts.append(f"SELECT '{x}' AS x, '{y}' AS y, {n} AS n, {_corr_sql(cx, cy)} AS corr FROM n")
    return f"WITH n AS ({_numeric_loans_sql()})\n" + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _correlation_matrix_sql()


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty-bin histograms and means of the monitored features of the clean loan table."""
    clean, _ = clean_loans(spark, data_dir)
    return profiling.histogram(clean, list(presets.MONITORED_FEATURES), bins=40)


def trim_income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved loans without missing or top-percentile incomes, per outcome class."""
    return cleaning.trim_upper_quantile(resolved_loans(spark, data_dir), "annual_inc", "is_default", 0.99)


TRIM_UPPER_QUANTILE_SQL = f"""
WITH r AS (SELECT *, {DEFAULT_SQL} AS is_default FROM loans WHERE {RESOLVED_SQL}),
cut AS (SELECT is_default, quantile_cont(annual_inc, 0.99) AS c FROM r
        WHERE annual_inc IS NOT NULL AND NOT isnan(annual_inc) GROUP BY is_default)
SELECT r.* FROM r JOIN cut USING (is_default) WHERE r.annual_inc IS NOT NULL AND r.annual_inc <= cut.c
"""


def class_density(spark: SparkSession, data_dir: str, bins: int = 40, q: float = 0.99) -> DataFrame:
    """Per feature and class: density histogram after trimming the class's top percentile.

    Each class gets its own bin edges from its kept minimum to maximum;
    density = count / (n * width).
    """
    df = resolved_numeric(spark, data_dir)
    feats = list(presets.EXPLORATION_FEATURES)
    cuts = exact_quantiles(df, feats, [q], by=["is_default"])
    cut_df = spark.createDataFrame([(k[0], k[1], v["q"][q]) for k, v in cuts.items()],
                                   "is_default int, column string, cut double")
    values = (long_values(df, feats, ["is_default"])
              .join(F.broadcast(cut_df), ["is_default", "column"])
              .where(F.col("v") <= F.col("cut")).select("is_default", "column", "v"))
    edges = values.groupBy("column", "is_default").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"))
    counts = profiling.binned_counts(values, edges.select("column", "is_default", "lo", "hi"),
                                     ["column", "is_default"], bins)
    return (counts.join(F.broadcast(edges.select("column", "is_default", "n")), ["column", "is_default"])
            .select(F.col("column").alias("feature"), "is_default", "bin", "lower", "upper", "count",
                    (F.col("count") / (F.col("n") * (F.col("upper") - F.col("lower")))).alias("density")))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the monitored features (rank error at most n / 10,000)."""
    clean, _ = clean_loans(spark, data_dir)
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    q = approx_quantiles(clean, list(presets.MONITORED_FEATURES), probs, accuracy=10_000)
    return q.select(F.col("column").alias("feature"), "n",
                    *[F.col("q")[i].alias(f"p{int(round(p * 100)):02d}") for i, p in enumerate(probs)])


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, min, max and std (2 dp) of the key numeric loan columns."""
    return profiling.numeric_summary(table(spark, data_dir, "loans"), presets.SUMMARY_COLUMNS, 2)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread and exact quartiles for every double column of the raw loans."""
    return profiling.describe(table(spark, data_dir, "loans"))


def _describe_sql() -> str:
    from riskloom.sources.tables import LOANS_SCHEMA
    from pyspark.sql import types as T

    parts = []
    for f in LOANS_SCHEMA.fields:
        if isinstance(f.dataType, T.DoubleType):
            c = f"(CASE WHEN NOT isnan({f.name}) THEN {f.name} END)"
            parts.append(
                f"SELECT '{f.name}' AS column, count({c}) AS count, avg({c}) AS mean, "
                f"stddev_samp({c}) AS std, min({c}) AS min, quantile_cont({c}, 0.25) AS p25, "
                f"quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, max({c}) AS max FROM loans")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_SQL = _describe_sql()


def _round2_sql(e: str) -> str:
    return f"floor(({e}) * 100.0 + 0.5) / 100.0"


def _numeric_summary_sql() -> str:
    parts = []
    r = _round2_sql
    for c in ["loan_amnt", "annual_inc", "dti", "installment", "revol_bal"]:
        v = f"(CASE WHEN NOT isnan({c}) THEN {c} END)"
        parts.append(f"SELECT '{c}' AS column, {r(f'avg({v})')} AS mean, "
                     f"{r(f'quantile_cont({v}, 0.5)')} AS median, {r(f'min({v})')} AS min, "
                     f"{r(f'max({v})')} AS max, {r(f'stddev_samp({v})')} AS std FROM loans")
    return "\nUNION ALL\n".join(parts)


NUMERIC_SUMMARY_SQL = _numeric_summary_sql()


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which loan columns have nulls, how many, and which exceed 40 percent."""
    return profiling.null_profile(table(spark, data_dir, "loans"))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and column types of the raw loan table."""
    return profiling.schema_profile(table(spark, data_dir, "loans"))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate rows of the raw loan table (all 36 columns, nulls equal)."""
    return profiling.duplicate_count(table(spark, data_dir, "loans"))


DUPLICATE_COUNT_SQL = """
SELECT (SELECT COUNT(*) FROM loans) AS n_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM loans)) AS n_distinct,
       (SELECT COUNT(*) FROM loans) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM loans)) AS n_duplicates
"""


def _histogram_sql() -> str:
    from riskloom.plans.cleaning import PREPROCESS_LOANS_SQL

    longs = " UNION ALL ".join(f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS v FROM c"
                               for f in presets.MONITORED_FEATURES)
    return f"""
WITH c AS ({PREPROCESS_LOANS_SQL}),
l AS (SELECT * FROM ({longs}) WHERE v IS NOT NULL AND NOT isnan(v)),
e AS (SELECT feature,
             CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi,
             avg(v) AS mean
      FROM l GROUP BY feature),
b AS (SELECT l.feature, {BIN_SQL} AS bin
      FROM l JOIN e USING (feature)),
k AS (SELECT feature, bin, COUNT(*) AS n FROM b GROUP BY feature, bin),
g AS (SELECT feature, lo, hi, mean, unnest(range(1, 41)) AS bin FROM e)
SELECT g.feature, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * ((hi - lo) / 40) AS lower,
       CASE WHEN g.bin = 40 THEN hi ELSE lo + g.bin * ((hi - lo) / 40) END AS upper,
       CAST(coalesce(k.n, 0) AS BIGINT) AS count, mean
FROM g LEFT JOIN k ON g.feature = k.feature AND g.bin = k.bin
"""


FEATURE_HISTOGRAMS_SQL = _histogram_sql()


def _class_density_sql() -> str:
    cols = {f: _EXPLORE_SQL_COLS.get(f, f) for f in presets.EXPLORATION_FEATURES}
    longs = " UNION ALL ".join(f"SELECT '{f}' AS feature, is_default, CAST({c} AS DOUBLE) AS v FROM n"
                               for f, c in cols.items())
    return f"""
WITH n AS ({_numeric_loans_sql()}),
l AS (SELECT * FROM ({longs}) WHERE v IS NOT NULL AND NOT isnan(v)),
q AS (SELECT feature, is_default, quantile_cont(v, 0.99) AS cut FROM l GROUP BY ALL),
k AS (SELECT l.* FROM l JOIN q USING (feature, is_default) WHERE v <= cut),
e AS (SELECT feature, is_default, COUNT(*) AS n,
             CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM k GROUP BY ALL),
b AS (SELECT k.feature, k.is_default,
             {BIN_SQL} AS bin
      FROM k JOIN e USING (feature, is_default)),
c AS (SELECT feature, is_default, bin, COUNT(*) AS cnt FROM b GROUP BY ALL),
g AS (SELECT feature, is_default, n, lo, hi, unnest(range(1, 41)) AS bin FROM e),
r AS (SELECT g.feature, g.is_default, CAST(g.bin AS INTEGER) AS bin,
             lo + (g.bin - 1) * ((hi - lo) / 40) AS lower,
             CASE WHEN g.bin = 40 THEN hi ELSE lo + g.bin * ((hi - lo) / 40) END AS upper,
             CAST(coalesce(c.cnt, 0) AS BIGINT) AS count, n
      FROM g LEFT JOIN c ON g.feature = c.feature AND g.is_default = c.is_default AND g.bin = c.bin)
SELECT feature, is_default, bin, lower, upper, count, count / (n * (upper - lower)) AS density FROM r
"""


CLASS_DENSITY_SQL = _class_density_sql()
