"""Saved models: tree walks, scores, briefs, the loan book and the back-test, against plain walks of the trees."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from riskloom.operators import saved_trees
from riskloom.operators import metrics as M
from riskloom.operators.features import dummy_name
from riskloom.plans.common import clean_loans, table
from riskloom.sources.tables import MODEL_TREES_SCHEMA


def walk(nodes, row):
    by_id = {n["node"]: n for n in nodes}
    node = by_id[1]
    while node["feature"] is not None:
        node = by_id[node["left"] if row[node["feature"]] <= node["threshold"] else node["right"]]
    return node["value"]


def test_single_leaf_and_deeper_trees(spark):
    trees = spark.createDataFrame([
        (1, "r", [(1, None, None, None, None, 0.4, 9)]),
        (2, "r", [(1, "a", 1.0, 2, 3, None, 9), (2, None, None, None, None, 0.0, 4), (3, "a", 2.0, 4, 5, None, 5),
                  (4, None, None, None, None, 0.6, 3), (5, None, None, None, None, 1.0, 2)]),
    ], MODEL_TREES_SCHEMA)
    rows = saved_trees.model_rows(trees, "r")
    df = spark.createDataFrame([(1.0,), (1.5,), (3.0,)], "a double")
    got = [r["p"] for r in df.select("a", saved_trees.probability(df, rows).alias("p")).orderBy("a").collect()]
    assert got == pytest.approx([0.2, 0.5, 0.7])
    one_leaf = df.select(saved_trees.probability(df, rows[:1]).alias("p")).collect()
    assert [r["p"] for r in one_leaf] == [0.4] * 3
    with pytest.raises(ValueError):
        saved_trees.model_rows(trees, "unknown")


def test_groups_hold_whole_models(spark, sf_small):
    trees = table(spark, sf_small, "model_trees")
    groups = list(saved_trees.model_groups(trees, max_nodes=2000))
    assert len(groups) > 1
    runs = [run for g in groups for run in g]
    assert len(runs) == len(set(runs)) == trees.select("run_id").distinct().count()
    assert sum(len(t) for g in groups for t in g.values()) == trees.count()
