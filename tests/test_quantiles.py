"""Exact quantiles from sketches and two scans, against NumPy."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from riskloom.operators import quantiles
from riskloom.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.999, 1.0]


def table(spark, n=30_000):
    rng = random.Random(8)
    rows = [(rng.choice(["a", "a", "a", "b", None]), rng.gauss(0, 1), float(rng.randint(0, 3)), 5.0 if i % 3 else rng.random(),
             rng.choice([None, math.nan, rng.expovariate(1)])) for i in range(n)] + [("tiny", 1.0, 2.0, 3.0, None), ("tiny", 2.0, 2.0, 9.0, None)]
    return rows, spark.createDataFrame(rows, "g string, x double, few double, hot double, gaps double").repartition(4)


def check(found, rows, by):
    names = ["x", "few", "hot", "gaps"]
    groups = {r[0] for r in rows} if by else {None}
    keys = set()
    for g in groups:
        for i, c in enumerate(names, 1):
            v = np.array([r[i] for r in rows if (not by or r[0] == g) and r[i] is not None and not math.isnan(r[i])])
            if len(v):
                key = (g, c) if by else (c,)
                keys.add(key)
                row = found[key]
                assert (row["n"], row["min"], row["max"]) == (len(v), v.min(), v.max())
                assert row["mean"] == pytest.approx(v.mean())
                assert [row["q"][p] for p in PROBS] == pytest.approx(np.quantile(v, PROBS).tolist(), abs=1e-12)
    assert set(found) == keys


@pytest.mark.parametrize("by", [[], ["g"]])
@pytest.mark.parametrize("k, error, window_rows", [(4096, 0.002, 200_000), (64, 0.1, 50), (8, 0.0, 200_000)])
def test_quantiles_equal_numpy(spark, monkeypatch, by, k, error, window_rows):
    """The last case has a sketch that often misses, so that ranks are refined over the rows."""
    monkeypatch.setattr(quantiles, "SKETCH_K", k)
    monkeypatch.setattr(quantiles, "SKETCH_ERROR", error)
    rows, df = table(spark)
    check(exact_quantiles(df, ["x", "few", "hot", "gaps"], PROBS, by, window_rows=window_rows), rows, by)


def test_two_scans_of_the_rows(spark):
    rows, df = table(spark, 3000)
    scans = spark.sparkContext.accumulator(0)

    def counted(batches):
        scans.add(1)
        yield from batches

    exact_quantiles(df.coalesce(1).mapInArrow(counted, df.schema), ["x", "hot"], PROBS)
    assert scans.value == 2
