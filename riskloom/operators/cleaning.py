"""Row and column cleaning operators for raw loan tables.

All are DataFrame-in, DataFrame-out. Only ``null_shares`` runs a job: one wide aggregate
that measures every column in a single scan.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import presets
from riskloom.functions.columns import is_missing
from riskloom.operators.quantiles import exact_quantiles

log = logging.getLogger(__name__)


def select_present(df: DataFrame, columns: Sequence[str] = presets.KEPT_COLUMNS) -> DataFrame:
    """Keep the listed columns that exist, in list order; absent ones are skipped with a warning."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        log.warning("columns not in the input, skipped: %s", ", ".join(missing))
    return df.select(*[F.col(f"`{c}`") for c in columns if c in present])


def drop_redundant(df: DataFrame, columns: Iterable[str] = presets.REDUNDANT_COLUMNS) -> DataFrame:
    """Drop leakage, identifier, free-text, date and location columns where present."""
    return df.drop(*[c for c in columns if c in df.columns])


def null_token_to_null(df: DataFrame, tokens: Sequence[str] = presets.NA_TOKENS) -> DataFrame:
    """Null out the reader's missing-value tokens in string columns (exact, case-sensitive)
    and NaN in floating-point columns; all else unchanged."""
    exprs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.when(~c.isin(list(tokens)), c)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        exprs.append(c.alias(field.name))
    return df.select(*exprs)


def null_counts(df: DataFrame) -> DataFrame:
    """One row: the total row count and, per column, its null (or NaN) count.

    A single aggregate, so every column is measured in one scan with map-side combine.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for field in df.schema.fields:
        aggs.append(F.count_if(is_missing(f"`{field.name}`", field.dataType)).alias(field.name))
    return df.agg(*aggs)


def null_shares(df: DataFrame) -> dict[str, float]:
    """Share of nulls per column (a small dict on the driver)."""
    row = null_counts(df).first()
    rows = row["__rows"]
    return {c: (row[c] / rows if rows else 0.0) for c in df.columns}


def sparse_columns(df: DataFrame, threshold: float = presets.SPARSE_NULL_THRESHOLD) -> list[str]:
    """Columns whose null share is strictly above ``threshold``."""
    shares = null_shares(df)
    return [c for c in df.columns if shares[c] > threshold]


def drop_sparse_columns(df: DataFrame, threshold: float = presets.SPARSE_NULL_THRESHOLD,
                        measured_on: DataFrame | None = None) -> DataFrame:
    """Drop columns whose null share (measured on ``measured_on`` or ``df``) is above ``threshold``."""
    drop = sparse_columns(measured_on if measured_on is not None else df, threshold)
    return df.drop(*drop)


def resolved_condition(status: str | Column = "loan_status",
                       statuses: Sequence[str] = presets.RESOLVED_STATUSES) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s.isin(list(statuses))


def filter_resolved(df: DataFrame, statuses: Sequence[str] = presets.RESOLVED_STATUSES,
                    status_col: str = "loan_status") -> DataFrame:
    """Keep rows whose status is exactly one of ``statuses``; null status is dropped."""
    return df.where(resolved_condition(status_col, statuses))


def default_label(status: str | Column = "loan_status",
                  positive: Sequence[str] = presets.DEFAULT_STATUSES) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s.isin(list(positive)), F.lit(1)).otherwise(F.lit(0))


def add_label(df: DataFrame, positive: Sequence[str] = presets.DEFAULT_STATUSES,
              status_col: str = "loan_status", label: str = "is_default") -> DataFrame:
    """``is_default`` = 1 for a defaulted status, else 0."""
    return df.withColumn(label, default_label(status_col, positive))


def label_resolved(df: DataFrame) -> DataFrame:
    """Resolved rows with the binary default label appended."""
    return add_label(filter_resolved(df))


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop a row with a null (or NaN) in any column (or any column of ``subset``)."""
    cond = None
    wanted = set(subset) if subset is not None else None
    for field in df.schema.fields:
        if wanted is not None and field.name not in wanted:
            continue
        ok = ~is_missing(f"`{field.name}`", field.dataType)
        cond = ok if cond is None else cond & ok
    return df if cond is None else df.where(cond)


def require_columns(df: DataFrame, required: Sequence[str] = presets.REQUIRED_COLUMNS,
                    on_missing: str = "flag") -> list[tuple[str, bool]]:
    """``(column, present)`` per required column; ``on_missing`` is ``raise``, ``warn`` or ``flag``."""
    present = set(df.columns)
    result = [(c, c in present) for c in required]
    missing = [c for c, ok in result if not ok]
    if missing and on_missing == "raise":
        raise ValueError(f"missing required columns: {missing}")
    if missing and on_missing == "warn":
        log.warning("missing required columns: %s", missing)
    return result


def trim_upper_quantile(df: DataFrame, column: str, by: str, q: float = 0.99) -> DataFrame:
    """Per ``by`` class, drop nulls of ``column`` and values above the class's ``q`` quantile.

    The cuts are exact (interpolated) quantiles; the cut table has one row per class and
    is broadcast."""
    cuts = exact_quantiles(df, [column], [q], by=[by])
    rows = [(k[0], v["q"][q]) for k, v in cuts.items()]
    key_type = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)[by]
    cut_df = df.sparkSession.createDataFrame(rows, f"{by} {key_type}, __cut double")
    return (df.join(F.broadcast(cut_df), by)
            .where(F.col(column).isNotNull() & (F.col(column) <= F.col("__cut")))
            .select(*df.columns))


def merge_records(df: DataFrame, key: str, is_open: Column, count_column: str = "n_records") -> DataFrame:
    """One whole record for each ``key``, with the number of records it had.

    A record for which ``is_open`` is false goes before one that may still change. The choice is an
    aggregate that combines before the shuffle, so a key with very many records is no burden.
    """
    record = F.struct(*(F.col(f"`{c}`") for c in df.columns))
    merged = df.groupBy(F.col(key).alias("__key")).agg(
        F.max_by(record, F.when(is_open, 0).otherwise(1)).alias("__r"), F.count("*").alias(count_column))
    return merged.select("__r.*", count_column)
