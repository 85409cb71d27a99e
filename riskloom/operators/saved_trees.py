"""Scoring with models saved as tables of trees.

Such a table has one row per tree: ``tree_id``, ``run_id`` (the training run that saved the model)
and ``nodes``, a list of (node, feature, threshold, left, right, value, cover). Node 1 is the root;
a row goes left if its feature is ``<= threshold``; a leaf has a value and no feature. A model's
probability is the mean of the leaf values that a row reaches.

One model is a few arrays, so it is broadcast and walked for a whole Arrow batch at a time. Many
models are scored in groups of a bounded number of nodes, one group in memory at a time.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise, zip_longest

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.operators import explain
from riskloom.operators.explain import probabilities

# Nodes of the models that are scored together; about 100 MB as Python objects.
NODES_PER_GROUP = 500_000
# Leaves of deeper trees have numbers of more than a byte; such trees are walked.
PACKED_DEPTH = 8
# Tests whose outcomes are kept for a batch of rows; some 12 KB each.
TESTS_KEPT = 4096
# Rows of one model that are ranked together, and rows that the cuts between them are taken from.
ROWS_PER_PART = 500_000
EDGE_ROWS = 20_000


def model_rows(trees: DataFrame, run_id: str) -> list[Row]:
    """The trees of one saved model in tree order; fails if the run has saved none."""
    rows = trees.where(F.col("run_id") == run_id).select("tree_id", "nodes").collect()
    if not rows:
        raise ValueError(f"run {run_id} has no saved trees")
    return sorted(rows, key=lambda r: r["tree_id"])


def model_groups(trees: DataFrame, max_nodes: int = NODES_PER_GROUP) -> Iterator[dict[str, list[Row]]]:
    """All models of ``trees``, whole, in groups of about ``max_nodes`` nodes: {run_id: its trees}."""
    total = trees.agg(F.sum(F.size("nodes")).alias("n")).first()["n"] or 0
    groups = math.ceil(total / max_nodes)
    for g in range(groups):
        found: dict[str, list[Row]] = {}
        for r in trees.where(F.pmod(F.xxhash64("run_id"), F.lit(groups)) == g).collect():
            found.setdefault(r["run_id"], []).append(r)
        if found:
            yield {run: sorted(rows, key=lambda r: r["tree_id"]) for run, rows in found.items()}


def node_arrays(rows: Sequence[Row], features: Sequence[str]) -> list[tuple[np.ndarray, ...]]:
    """Per tree: feature position (-1 in a leaf), threshold, left, right and value by node, root first."""
    place = {f: i for i, f in enumerate(features)}
    trees = []
    for row in rows:
        nodes = sorted(row["nodes"], key=lambda n: n["node"])
        at = {n["node"]: i for i, n in enumerate(nodes)}
        inner = [n["feature"] is not None for n in nodes]
        trees.append((
            np.array([place[n["feature"]] if i else -1 for n, i in zip(nodes, inner)]),
            np.array([n["threshold"] if i else 0.0 for n, i in zip(nodes, inner)], dtype=float),
            np.array([at[n["left"]] if i else 0 for n, i in zip(nodes, inner)]),
            np.array([at[n["right"]] if i else 0 for n, i in zip(nodes, inner)]),
            np.array([0.0 if i else n["value"] for n, i in zip(nodes, inner)], dtype=float)))
    return trees


def _ship_by_value() -> None:
    """Serialise the functions used in tasks by value, so executors need no installed package."""
    for module in (sys.modules[__name__], explain):
        cloudpickle.register_pickle_by_value(module)


def probability(df: DataFrame, rows: Sequence[Row]) -> Column:
    """Class-1 probability of each row of ``df`` under one model; only the features it tests are read."""
    _ship_by_value()
    used = sorted({n["feature"] for r in rows for n in r["nodes"] if n["feature"] is not None})
    shared = df.sparkSession.sparkContext.broadcast(node_arrays(rows, used))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        trees = shared.value
        for pdf in batches:
            yield pd.Series(probabilities(pdf.to_numpy(dtype=float), trees))

    # A model of single leaves tests nothing, but the function needs a column to know the row count.
    inputs = [F.col(f).cast("double").alias(f) for f in used] or [F.lit(0.0).alias("none")]
    return score(F.struct(*inputs))


def _depth(tree: tuple[np.ndarray, ...]) -> int:
    feature, _, left, right, _ = tree
    level, depth = np.array([0]), 0
    while len(inner := level[feature[level] >= 0]):
        level, depth = np.concatenate([left[inner], right[inner]]), depth + 1
    return depth


def _leaf_values(tree: tuple[np.ndarray, ...], goes_right: Callable[[int, float], np.ndarray], out: np.ndarray) -> np.ndarray:
    """Fill ``out`` with the leaf value that each row reaches in a tree of at most ``PACKED_DEPTH`` levels.

    ``goes_right`` gives the outcomes of a test, a bit for each row. The turns on a row's way, one bit for
    each level, number its leaf.
    """
    feature, threshold, left, right, value = (a.tolist() for a in tree)

    def ways(node: int) -> tuple[list[np.ndarray], list[float]]:
        """For each level below ``node`` the rows' turns, and the leaf values by number."""
        if feature[node] < 0:
            return [], [value[node]]
        turn = goes_right(feature[node], threshold[node])
        (lefts, left_values), (rights, right_values) = ways(left[node]), ways(right[node])
        below = [a ^ (turn & (a ^ b)) for a, b in zip_longest(lefts, rights, fillvalue=np.uint8(0))]
        size = 1 << len(below)
        return [turn, *below], [v for values in (left_values, right_values) for v in values for _ in range(size // len(values))]

    turns, values = ways(0)
    leaf = np.zeros(len(out), dtype=np.uint8)
    for turn in turns:
        leaf <<= 1
        leaf |= np.unpackbits(turn, count=len(out))
    return np.take(values, leaf, out=out, mode="clip")


def many_probabilities(x: np.ndarray, group: dict[str, list[tuple]]) -> Iterator[tuple[str, np.ndarray]]:
    """(run_id, probability of each row of ``x``) for each model; the same numbers as ``probabilities`` gives.

    Each test is made once for all rows and models and kept as bits.
    """
    columns = np.ascontiguousarray(x.T)
    reached = np.empty(len(x))

    @lru_cache(maxsize=TESTS_KEPT)
    def goes_right(feature: int, threshold: float) -> np.ndarray:
        return np.packbits(~(columns[feature] <= threshold))

    for run_id, trees in group.items():
        if max(map(_depth, trees)) > PACKED_DEPTH:
            yield run_id, probabilities(x, trees)
            continue
        total = np.zeros(len(x))
        for tree in trees:
            total += _leaf_values(tree, goes_right, reached)
        yield run_id, total / len(trees)


def part_edges(df: DataFrame, group: dict[str, list[Row]], features: Sequence[str], n_rows: int,
               rows_per_part: int = ROWS_PER_PART) -> dict[str, np.ndarray]:
    """For each model, probabilities that cut the ``n_rows`` rows of ``df`` into parts of about equal size.

    They come from a sample of the rows. Parts may be uneven, but no result depends on where they are cut.
    """
    parts = math.ceil(n_rows / rows_per_part)
    if parts <= 1:
        return {run: np.array([]) for run in group}
    sample = df.select(*[F.col(f).cast("double").alias(f) for f in features]).sample(min(1.0, EDGE_ROWS / n_rows), seed=0)
    x = sample.toPandas().to_numpy(dtype=float)
    if not len(x):
        return {run: np.array([]) for run in group}
    models = {run: node_arrays(rows, features) for run, rows in group.items()}
    return {run: np.unique(np.quantile(p, np.arange(1, parts) / parts)) for run, p in many_probabilities(x, models)}


def score_counts(df: DataFrame, group: dict[str, list[Row]], features: Sequence[str], label: str,
                 edges: dict[str, np.ndarray]) -> DataFrame:
    """How often each probability occurs for each model and class: (run_id, part, label, p, n).

    ``p`` and ``n`` are packed lists (float64 and int32): the distinct probabilities of many rows in order, and
    how many rows have each. ``part`` numbers the ranges between the model's ``edges``.
    """
    _ship_by_value()
    features = list(features)
    shared = df.sparkSession.sparkContext.broadcast(
        ({run: node_arrays(rows, features) for run, rows in group.items()}, edges))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models, cuts = shared.value
        for block in explain._joined(batches):
            y = block[:, -1]
            classes = [(int(c), y == c) for c in np.unique(y)]
            for run_id, p in many_probabilities(block[:, :-1], models):
                found = []
                for c, rows in classes:
                    values, n = np.unique(p[rows], return_counts=True)
                    n = n.astype(np.int32)
                    ends = [0, *np.searchsorted(values, cuts[run_id]), len(values)]
                    found += [(run_id, i, c, values[a:b].tobytes(), n[a:b].tobytes())
                              for i, (a, b) in enumerate(pairwise(ends)) if a < b]
                yield pd.DataFrame(found, columns=["run_id", "part", label, "p", "n"])

    return df.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias(label)) \
        .mapInPandas(run, f"run_id string, part int, {label} int, p binary, n binary")


def forest(rows: Sequence[Row], features: Sequence[str]) -> dict:
    """One model in the form that ``explain.explain_forest`` takes."""
    place = {f: i for i, f in enumerate(features)}
    by_tree = {r["tree_id"]: {n["node"]: (float(n["cover"]), n["value"], n["left"], n["right"],
                                          place[n["feature"]] if n["feature"] is not None else None, n["threshold"])
                              for n in r["nodes"]} for r in rows}
    return explain.forest_of(by_tree, 1, len(features))
