"""Exact and approximate quantiles of many columns, optionally per group.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation
buffer, which does not survive a near-unique column (a ratio) over billions of rows.
``exact_quantiles`` scans the rows twice instead:

1. one aggregate gives count, moments and a mergeable quantile sketch (KLL) per group and
   column, and the sketch gives a bracket of values that holds each wanted rank;
2. the second scan counts what lies below each bracket and how often each value inside it
   occurs, and writes these counts, a small share of the values.

The exact order statistics are then looked up in the counts, by histogram refinement: each
pass bins a bracket into ``buckets`` equal-width buckets and shrinks it to the bucket that
holds the rank, until a window over at most ``window_rows`` rows picks the value. A sketch can
miss, with a small probability; the ranks concerned are then refined over the rows themselves.
Interpolation is linear between order statistics, as in NumPy and Spark's ``percentile``.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import fresh_work_path

# The largest finite double.
_LARGEST = sys.float_info.max
DEFAULT_BUCKETS = 1024
DEFAULT_WINDOW_ROWS = 200_000
# Size of a sketch (some 80 KB), and the rank error that it exceeds about once in a million times.
SKETCH_K = 4096
SKETCH_ERROR = 0.002


def long_values(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(group..., column, v): one row per non-null, non-NaN value of each column."""
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v"))
                    for c in columns])
    out = df.select(*by, F.explode(arr).alias("_p")).select(*by, "_p.column", "_p.v")
    return out.where(F.col("v").isNotNull() & ~F.isnan("v"))


def _key_cond(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def exact_order_statistics(values: DataFrame, by: Sequence[str],
                           requests: dict[tuple, set[int]], counts: dict[tuple, tuple],
                           buckets: int = DEFAULT_BUCKETS,
                           window_rows: int = DEFAULT_WINDOW_ROWS) -> dict[tuple, dict[int, float]]:
    """Exact k-th smallest values (0-based) of ``v`` per key = (group..., column).

    ``values`` holds (group..., column, v, c), where ``c`` is how often the row's value counts.
    ``counts`` maps each key to (n, min, max); ``requests`` maps it to the ranks needed.
    """
    spark = values.sparkSession
    keys = [*by, "column"]
    result: dict[tuple, dict[int, float]] = {k: {} for k in requests}
    # pending: (key, rank) -> [lo, hi, below, n_in_bracket]
    pending: dict[tuple, list] = {}
    for key, ranks in requests.items():
        n, lo, hi = counts[key]
        for r in ranks:
            if r <= 0:
                result[key][r] = lo
            elif r >= n - 1:
                result[key][r] = hi
            elif lo == hi:
                result[key][r] = lo
            else:
                pending[(key, r)] = [lo, hi, 0, n]

    while pending:
        brackets: dict[tuple, int] = {}
        for (key, _), (lo, hi, below, cnt) in pending.items():
            brackets.setdefault((key, lo, hi, below, cnt), len(brackets))
        rows = [(*key, bid, lo, hi, cnt) for (key, lo, hi, below, cnt), bid in brackets.items()]
        bdf = spark.createDataFrame(rows, T.StructType(
            list(values.select(*keys).schema.fields)
            + [T.StructField("_bid", T.IntegerType()), T.StructField("_lo", T.DoubleType()),
               T.StructField("_hi", T.DoubleType()), T.StructField("_cnt", T.LongType())]))
        joined = (values.join(F.broadcast(bdf), _key_cond(values, bdf, keys))
                  .where((F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi")))
                  .select("_bid", "_lo", "_hi", "_cnt", "v", "c"))

        small = {bid for (_, _, _, _, cnt), bid in brackets.items() if cnt <= window_rows}
        if small:
            wanted = [(brackets[(key, lo, hi, below, cnt)], r - below)
                      for (key, r), (lo, hi, below, cnt) in pending.items()
                      if brackets[(key, lo, hi, below, cnt)] in small]
            wdf = spark.createDataFrame(wanted, "_bid int, _pos long")
            upto = F.sum("c").over(Window.partitionBy("_bid").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
            ranked = joined.where(F.col("_bid").isin(sorted(small))).withColumn("_end", upto)
            picked = {(r["_bid"], r["_pos"]): r["v"] for r in
                      ranked.join(F.broadcast(wdf), "_bid").where("_pos >= _end - c AND _pos < _end")
                      .select("_bid", "_pos", "v").collect()}
            for (key, r), (lo, hi, below, cnt) in list(pending.items()):
                bid = brackets[(key, lo, hi, below, cnt)]
                if bid in small:
                    result[key][r] = picked[(bid, r - below)]
                    del pending[(key, r)]

        big = {bid for bid in brackets.values() if bid not in small}
        if not big:
            continue
        # Infinite ends would make the width infinite and the bracket would never shrink.
        lo, hi = F.greatest("_lo", F.lit(-_LARGEST)), F.least("_hi", F.lit(_LARGEST))
        width = hi / buckets - lo / buckets
        bucket = F.greatest(F.least(F.floor((F.col("v") - lo) / width), F.lit(buckets - 1)), F.lit(-1))
        hist = (joined.where(F.col("_bid").isin(sorted(big)))
                .groupBy("_bid", bucket.alias("_b"))
                .agg(F.sum("c").alias("n"), F.min("v").alias("mn"), F.max("v").alias("mx"))
                .collect())
        by_bid: dict[int, list] = {}
        for h in hist:
            by_bid.setdefault(h["_bid"], []).append((h["_b"], h["n"], h["mn"], h["mx"]))
        for bid in by_bid:
            by_bid[bid].sort()
        for (key, r), (lo, hi, below, cnt) in list(pending.items()):
            bid = brackets[(key, lo, hi, below, cnt)]
            if bid not in big:
                continue
            acc = below
            for _, c, mn, mx in by_bid[bid]:
                if r < acc + c:
                    if mn == mx:
                        result[key][r] = mn
                        del pending[(key, r)]
                    else:
                        pending[(key, r)] = [mn, mx, acc, c]
                    break
                acc += c
    return result


def _sketched(df: DataFrame, columns: Sequence[str], probs: Sequence[float], by: Sequence[str]) -> dict[tuple, Row]:
    """One scan: count (n), min, max, mean and std per key, and for each of ``probs`` a low and a high value."""
    aggregates = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        v = F.when(~F.isnan(v), v)
        aggregates.append(F.struct(
            F.lit(c).alias("column"), F.count(v).alias("n"), F.min(v).alias("mn"), F.max(v).alias("mx"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"), F.kll_sketch_agg_double(v, F.lit(SKETCH_K)).alias("sketch")).alias(f"_s{i}"))
    wide = df.groupBy(*by).agg(*aggregates)
    long = wide.select(*by, F.explode(F.array(*[f"_s{i}" for i in range(len(columns))])).alias("_s")).select(*by, "_s.*")
    lows = F.array(*[F.lit(max(p - SKETCH_ERROR, 0.0)) for p in probs])
    highs = F.array(*[F.lit(min(p + SKETCH_ERROR, 1.0)) for p in probs])
    rows = long.where("n > 0").select(*by, "column", "n", "mn", "mx", "mean", "std",
                                      F.kll_sketch_get_quantile_double("sketch", lows).alias("lows"),
                                      F.kll_sketch_get_quantile_double("sketch", highs).alias("highs")).collect()
    return {tuple(r[k] for k in [*by, "column"]): r for r in rows}


def _bracketed(values: DataFrame, by: Sequence[str], brackets: dict[tuple, list[int]], buckets: int,
               window_rows: int) -> dict[tuple, dict[int, float]]:
    """The order statistics of ``brackets`` ((key, low, high): ranks) that lie in their bracket; one scan of ``values``."""
    if not brackets:
        return {}
    spark = values.sparkSession
    keys = [*by, "column"]
    # Brackets that overlap are merged, so that a value lies in one at most.
    merged: dict[tuple, list[list]] = {}
    for (key, lo, hi), ranks in sorted(brackets.items(), key=lambda b: b[0][1:]):
        own = merged.setdefault(key, [])
        if own and lo <= own[-1][1]:
            own[-1][1] = max(own[-1][1], hi)
            own[-1][2].update(ranks)
        else:
            own.append([lo, hi, set(ranks)])
    rows, slots = [], 0
    for key, own in merged.items():
        rows.append((*key, slots, [lo for lo, _, _ in own], [hi for _, hi, _ in own]))
        slots += len(own) + 1  # slot 0 holds what lies below all brackets
    doubles = T.ArrayType(T.DoubleType())
    table = spark.createDataFrame(rows, T.StructType([
        *values.select(*keys).schema, T.StructField("_first", T.IntegerType()), T.StructField("_los", doubles), T.StructField("_his", doubles)]))
    slot = F.size(F.filter("_los", lambda lo: lo <= F.col("v")))
    path = fresh_work_path(spark, "quantiles")
    (values.join(F.broadcast(table), _key_cond(values, table, keys)).withColumn("_slot", slot)
     .groupBy((F.col("_first") + F.col("_slot")).alias("column"),
              F.when(F.col("v") <= F.get("_his", F.col("_slot") - 1), F.col("v")).alias("v"))
     .agg(F.sum("c").alias("c")).write.parquet(path))
    counted = spark.read.parquet(path)
    found = {r["column"]: r for r in counted.groupBy("column").agg(
        F.sum("c").alias("all"), F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("c"))), F.lit(0)).alias("n"),
        F.min("v").alias("mn"), F.max("v").alias("mx")).collect()}
    wanted, counts, below = {}, {}, {}
    for (*key, first, _, _), own in zip(rows, merged.values()):
        earlier = found[first]["all"] if first in found else 0
        for i, (_, _, ranks) in enumerate(own, first + 1):
            below[i] = tuple(key), earlier
            if i in found:
                r = found[i]
                counts[(i,)] = r["n"], r["mn"], r["mx"]
                wanted[(i,)] = {k - earlier for k in ranks if 0 <= k - earlier < r["n"]}
                earlier += r["all"]
    out: dict[tuple, dict[int, float]] = {}
    for (i,), picked in exact_order_statistics(counted.where("v IS NOT NULL"), [], wanted, counts, buckets, window_rows).items():
        key, earlier = below[i]
        out.setdefault(key, {}).update({k + earlier: v for k, v in picked.items()})
    return out


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    by: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS,
                    window_rows: int = DEFAULT_WINDOW_ROWS) -> dict[tuple, dict]:
    """Linearly interpolated quantiles of ``columns`` over non-null, non-NaN values.

    Returns ``{(group..., column): {"n", "min", "max", "mean", "std", "q": {p: value}}}``
    (``std`` is the sample standard deviation); keys with no values are absent. Only these
    statistics reach the driver.
    """
    stats = _sketched(df, columns, probs, by)
    counts = {key: (r["n"], r["mn"], r["mx"]) for key, r in stats.items()}
    requests: dict[tuple, set[int]] = {key: set() for key in counts}
    plan: dict[tuple, dict] = {key: {} for key in counts}
    brackets: dict[tuple, list] = {}
    for key, (n, _, _) in counts.items():
        for p, lo, hi in zip(probs, stats[key]["lows"], stats[key]["highs"]):
            h = (n - 1) * p
            k0 = int(math.floor(h))
            frac = h - k0
            plan[key][p] = (k0, frac)
            ranks = [k0] + ([k0 + 1] if frac > 0 and k0 + 1 < n else [])
            requests[key].update(ranks)
            if n * SKETCH_ERROR < 4:  # so few values that the next rank can lie outside; all of them are counted
                lo, hi = stats[key]["mn"], stats[key]["mx"]
            brackets.setdefault((key, lo, hi), []).extend(ranks)
    values = long_values(df, columns, by).withColumn("c", F.lit(1).cast("long"))
    stats_by_rank = _bracketed(values, by, brackets, buckets, window_rows)
    missed = {key: {r for r in ranks if r not in stats_by_rank.get(key, {})} for key, ranks in requests.items()}
    if any(missed.values()):
        found = exact_order_statistics(values, by, {k: r for k, r in missed.items() if r}, counts, buckets, window_rows)
        for key, ranks in found.items():
            stats_by_rank.setdefault(key, {}).update(ranks)
    out: dict[tuple, dict] = {}
    for key, (n, mn, mx) in counts.items():
        q = {}
        for p, (k0, frac) in plan[key].items():
            a = stats_by_rank[key][k0]
            b = stats_by_rank[key].get(k0 + 1, a)
            q[p] = a + (b - a) * frac if frac > 0 else a
        out[key] = {"n": n, "min": mn, "max": mx, "mean": stats[key]["mean"], "std": stats[key]["std"], "q": q}
    return out


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """One row per column: ``n`` (exact) and ``percentile_approx`` values in ``q`` (an array).

    The rank error of each value is at most ``n / accuracy``; a single scan with bounded
    sketches per task, merged map-side.
    """
    values = long_values(df, columns)
    return (values.groupBy("column")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("v", list(probs), accuracy).alias("q")))
