"""Validation, profiling and exploration aggregates.

Each profile is one wide aggregate over a single scan (Catalyst does not merge separate
actions, so several statistics are gathered in one ``agg``); exact quantiles come from
``quantiles.exact_quantiles``. Results are small tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import presets
from riskloom.functions.columns import is_missing, round_half_up
from riskloom.operators import cleaning
from riskloom.operators.quantiles import exact_quantiles


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Count and share of each non-null value; ranked by count descending, ties by value."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc(column)))
    # The windows run over the aggregated values (one row per distinct value), not over rows.
    return counts.select(column, "n", (F.col("n") / total).alias("share"), rank.alias("rank"))


def default_rate(labelled: DataFrame, label: str = "is_default") -> DataFrame:
    """One row: number of loans, defaults and the default rate."""
    return labelled.agg(F.count(F.lit(1)).alias("n_loans"),
                        F.sum(label).cast("bigint").alias("n_defaults")) \
        .withColumn("default_rate", F.try_divide(F.col("n_defaults"), F.col("n_loans")))


def default_rate_by(labelled: DataFrame, key: str, label: str = "is_default") -> DataFrame:
    """Per non-null ``key``: number of loans, defaults and default rate."""
    return (labelled.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_loans"), F.sum(label).cast("bigint").alias("n_defaults"))
            .withColumn("default_rate", F.col("n_defaults") / F.col("n_loans")))


def ranked_default_rate(labelled: DataFrame, key: str) -> DataFrame:
    """Default rate per ``key`` ranked by rate descending, ties by key ascending."""
    rates = default_rate_by(labelled, key)
    rank = F.row_number().over(Window.orderBy(F.desc("default_rate"), F.asc(key)))
    return rates.select(key, "n_loans", "default_rate", rank.alias("rank"))


def null_profile(df: DataFrame, threshold: float = presets.SPARSE_NULL_THRESHOLD) -> DataFrame:
    """Per column with nulls (NaN counts): count, percent (2 dp) and whether above ``threshold``."""
    counts = cleaning.null_counts(df)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("bigint").alias("null_count"))
        for c in df.columns]))
    rows = F.col("__rows")
    out = counts.select(rows, stacked.alias("s")).select("__rows", "s.*")
    return (out.where(F.col("null_count") > 0)
            .select("column", "null_count",
                    round_half_up(F.col("null_count") * 100.0 / rows, 2).alias("null_pct"),
                    (F.col("null_count") / rows > threshold).alias("above_40"))
            .orderBy(F.desc("null_pct"), F.asc("column")))


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: position, Spark SQL type name, row and column counts, columns per type."""
    fields = df.schema.fields
    per_type: dict[str, int] = {}
    for f in fields:
        per_type[f.dataType.simpleString()] = per_type.get(f.dataType.simpleString(), 0) + 1
    n_rows = df.count()
    meta = [(f.name, i + 1, f.dataType.simpleString(), n_rows, len(fields),
             per_type[f.dataType.simpleString()]) for i, f in enumerate(fields)]
    return df.sparkSession.createDataFrame(
        meta, "column string, position int, data_type string, n_rows bigint, n_columns int, type_count int")


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, distinct whole rows (nulls equal) and their difference.

    ``groupBy`` over all columns with map-side combine; only the group count is kept, so
    a row copied a billion times is one partial-aggregate entry per task.
    """
    distinct = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("m"))
    return distinct.agg(F.sum("m").cast("bigint").alias("n_rows"),
                        F.count(F.lit(1)).alias("n_distinct")) \
        .withColumn("n_duplicates", F.col("n_rows") - F.col("n_distinct"))


def numeric_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [c for c in columns if c in types and isinstance(types[c], T.NumericType)]


def summary_stats(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict:
    """Count, mean, sample std, min, max and exact quantiles of numeric columns (NaN as null).

    All from the quantile search: its first pass over the unpivoted values already groups
    by column, so the moments come with it and no separate wide aggregate is needed.
    """
    if not columns:
        return {}
    quant = exact_quantiles(df, columns, probs)
    out = {}
    for c in columns:
        q = quant.get((c,), {"n": 0, "mean": None, "std": None, "min": None, "max": None,
                             "q": {p: None for p in probs}})
        out[c] = {"count": q["n"], "mean": q["mean"], "std": q["std"], "min": q["min"],
                  "max": q["max"], "q": q["q"]}
    return out


def numeric_summary(df: DataFrame, columns: Sequence[str] = presets.SUMMARY_COLUMNS,
                    digits: int = 2) -> DataFrame:
    """Mean, median, min, max and sample std (rounded) of the numeric ones of ``columns``."""
    cols = numeric_columns(df, columns)
    stats = summary_stats(df, cols, [0.5])
    spark = df.sparkSession

    def r(x):
        return None if x is None else float(_round(x, digits))

    rows = [(c, r(stats[c]["mean"]), r(stats[c]["q"][0.5]), r(stats[c]["min"]),
             r(stats[c]["max"]), r(stats[c]["std"])) for c in cols]
    return spark.createDataFrame(
        rows, "column string, mean double, median double, min double, max double, std double")


def _round(x: float, digits: int) -> float:
    import math
    scale = 10.0 ** digits
    return math.floor(x * scale + 0.5) / scale


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles (exact, interpolated) and max per numeric column."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    stats = summary_stats(df, list(columns), [0.25, 0.5, 0.75])
    rows = [(c, s["count"], s["mean"], s["std"], s["min"], s["q"][0.25], s["q"][0.5], s["q"][0.75],
             s["max"]) for c, s in stats.items()]
    return df.sparkSession.createDataFrame(
        rows, "column string, count bigint, mean double, std double, min double, p25 double, "
              "p50 double, p75 double, max double")


def binned_counts(values: DataFrame, edges: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Equal-width histogram rows (keys..., bin, lower, upper, count) with empty bins.

    ``values`` holds (keys..., v); ``edges`` holds (keys..., lo, hi) per key. A constant
    range is widened to [lo - 0.5, hi + 0.5]; bins are [lower, upper) except the last.
    The edge table has one row per key, so it is broadcast.
    """
    e = edges.select(*keys,
                     F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
                     F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    near = F.least(F.floor((F.col("v") - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
    # The division can miss by one bin next to an edge; the returned edges decide.
    b = (F.when(F.col("v") < F.col("lo") + (near - 1) * width, near - 1)
         .when((near < bins) & (F.col("v") >= F.col("lo") + near * width), near + 1).otherwise(near))
    counted = (values.join(F.broadcast(e), list(keys))
               .where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
               .groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    grid = e.select(*keys, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    lower = F.col("lo") + (F.col("bin") - 1) * width
    upper = F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width)
    return (grid.join(counted, [*keys, "bin"], "left")
            .select(*keys, "bin", lower.alias("lower"), upper.alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 40) -> DataFrame:
    """Per column: ``bins`` equal-width bins from min to max (last closed) and the column mean."""
    from riskloom.operators.quantiles import long_values

    values = long_values(df, columns)
    edges = values.groupBy("column").agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                                         F.avg("v").alias("mean"))
    counts = binned_counts(values, edges.select("column", "lo", "hi"), ["column"], bins)
    return (counts.join(F.broadcast(edges.select("column", "mean")), "column")
            .select(F.col("column").alias("feature"), "bin", "lower", "upper", "count", "mean"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows.

    Each row is unpivoted into its (x, y) value pairs (x <= y in column order), rows where
    either side is null are dropped per pair, and one small aggregate per pair gives
    ``count``, ``covar_samp`` and both ``stddev_samp`` (a partial aggregate with one group
    per pair per task). Null with fewer than two rows or a constant side; ANSI-safe.
    """
    cols = list(columns)
    vals = df.select(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c)
                       for c in cols])
    pairs = [F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(x).alias("a"), F.col(y).alias("b"))
             for i, x in enumerate(cols) for y in cols[i:]]
    long = (vals.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
            .where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    stats = long.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("a", "b").alias("c"),
        F.stddev_samp("a").alias("sx"), F.stddev_samp("b").alias("sy"))
    corr = F.when((F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
                  F.try_divide(F.col("c"), F.col("sx") * F.col("sy")))
    upper = stats.select("x", "y", "n", corr.alias("corr"))
    mirrored = upper.where(F.col("x") != F.col("y")).select(
        F.col("y").alias("x"), F.col("x").alias("y"), "n", "corr")
    # Pairs never seen together still get a row (n = 0, corr null).
    grid = df.sparkSession.createDataFrame([(x, y) for x in cols for y in cols], "x string, y string")
    both = upper.unionByName(mirrored)
    return (grid.join(F.broadcast(both), ["x", "y"], "left")
            .select("x", "y", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "corr"))


def target_correlation(df: DataFrame, columns: Sequence[str], label: str = "is_default",
                       k: int = 10) -> DataFrame:
    """Features ranked by |Pearson correlation| with ``label``; null correlations last."""
    corr = correlation_matrix(df.select(*columns, label), [*columns, label])
    corr = corr.where((F.col("y") == label) & (F.col("x") != label))
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("abs_corr"), F.asc("feature")))
    return (corr.select(F.col("x").alias("feature"), "corr", F.abs("corr").alias("abs_corr"))
            .select("feature", "corr", "abs_corr", rank.alias("rank"))
            .where(F.col("rank") <= k))


def validation_report(df: DataFrame, required: Sequence[str] = presets.REQUIRED_COLUMNS,
                      summary_columns: Sequence[str] = presets.VALIDATION_SUMMARY_COLUMNS) -> DataFrame:
    """One-row data-quality report: shape, nulls, types, key statistics, duplicates, required columns.

    Only a missing required column fails validation; duplicates add an issue.
    """
    spark = df.sparkSession
    counts = cleaning.null_counts(df).first()
    total = counts["__rows"]
    missing_values = {c: (int(counts[c]), float(_round(100.0 * counts[c] / total, 2)) if total else 0.0)
                      for c in df.columns}
    data_types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols = numeric_columns(df, summary_columns)
    stats = summary_stats(df, cols, [0.5])

    def r(x):
        return None if x is None else float(_round(x, 2))

    numeric_summary_map = {c: (r(s["mean"]), r(s["q"][0.5]), r(s["min"]), r(s["max"]), r(s["std"]))
                           for c, s in stats.items()}
    missing_required = [c for c, ok in cleaning.require_columns(df, required) if not ok]
    dup = duplicate_count(df).first()["n_duplicates"]
    issues = []
    if missing_required:
        issues.append(f"Missing required columns: {missing_required}")
    if dup > 0:
        issues.append(f"Found {dup} duplicate rows")
    row = (int(total), len(df.columns), missing_values, data_types, numeric_summary_map,
           not missing_required, issues)
    return spark.createDataFrame([row], VALIDATION_REPORT_SCHEMA)


VALIDATION_REPORT_SCHEMA = T.StructType([
    T.StructField("total_rows", T.LongType()), T.StructField("total_columns", T.LongType()),
    T.StructField("missing_values", T.MapType(T.StringType(), T.StructType([
        T.StructField("count", T.LongType()), T.StructField("percentage", T.DoubleType())]))),
    T.StructField("data_types", T.MapType(T.StringType(), T.StringType())),
    T.StructField("numeric_summary", T.MapType(T.StringType(), T.StructType([
        T.StructField("mean", T.DoubleType()), T.StructField("median", T.DoubleType()),
        T.StructField("min", T.DoubleType()), T.StructField("max", T.DoubleType()),
        T.StructField("std", T.DoubleType())]))),
    T.StructField("validation_passed", T.BooleanType()),
    T.StructField("issues", T.ArrayType(T.StringType())),
])


def missing_share(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per group and column: rows and the share of null or NaN values (long format)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.count_if(is_missing(c, types[c])).alias(c) for c in columns]
    wide = df.groupBy(*by).agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("n_missing")) for c in columns]))
    return (wide.select(*by, "__n", stacked.alias("s"))
            .select(*by, "s.feature", F.col("__n").alias("n"),
                    (F.col("s.n_missing") / F.col("__n")).alias("null_rate")))
