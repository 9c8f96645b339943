"""Per-asset regression forests: fitted by group, stored as rows, scored in the JVM.

MLlib fits one model per DataFrame, so one model per asset over thousands of
assets would be thousands of Spark jobs. Here Spark groups the hourly feature
rows by asset (a group holds at most one row per hour, however many ticks the
asset has) and each group's forest is grown inside one task with numpy,
following MLlib's random-forest regression recipe: Poisson(1) bootstrap
weights, one third of the features tried per node, up to 32 bins per feature,
variance impurity, a split only when it lowers impurity, and leaves that
predict the weighted mean label.

A fitted forest is plain data, one row per tree with its nodes in parallel
arrays, so it can be stored as a table and scored later by walking the arrays
with Spark's higher-order functions, without Python.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.session import ship_package
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Forest settings of the next-hour forecast (those of MLlib's defaults plus 150 trees).
NUM_TREES = 150
MAX_DEPTH = 5
MAX_BINS = 32
DEFAULT_SEED = 42


def model_schema(key: str) -> StructType:
    return StructType(
        [
            StructField(key, StringType()),
            StructField("tree", IntegerType()),
            StructField("feature", ArrayType(IntegerType())),
            StructField("threshold", ArrayType(DoubleType())),
            StructField("left", ArrayType(IntegerType())),
            StructField("right", ArrayType(IntegerType())),
            StructField("value", ArrayType(DoubleType())),
            StructField("rows", LongType()),
            StructField("label_min", DoubleType()),
            StructField("label_max", DoubleType()),
        ]
    )


def split_candidates(x: np.ndarray, max_bins: int = MAX_BINS) -> np.ndarray:
    """Thresholds for one feature: midpoints of distinct values, or quantiles when there are many."""
    distinct = np.unique(x)
    if distinct.size <= 1:
        return np.empty(0)
    if distinct.size <= max_bins:
        return (distinct[:-1] + distinct[1:]) / 2.0
    qs = np.quantile(x, np.arange(1, max_bins) / max_bins, method="inverted_cdf")
    return np.unique(qs[qs < distinct[-1]])


def grow_forest(x: np.ndarray, y: np.ndarray, seed: int, num_trees: int = NUM_TREES,
                max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A bootstrap forest of regression trees over the rows of ``x``: split features, thresholds and values per node.

    All trees grow together, one depth level at a time: per level, weighted
    histograms of the features drawn for each (tree, node) give every candidate
    split's left and right sums, so the work is a few numpy passes over
    ``trees x rows`` per level rather than a Python step per node. Nodes use
    heap numbering (children of ``i`` are ``2i+1`` and ``2i+2``); the feature
    of a leaf is -1.
    """
    rng = np.random.default_rng(seed)
    n, n_features = x.shape
    thresholds = [split_candidates(x[:, f], max_bins) for f in range(n_features)]
    n_bins = max(t.size for t in thresholds) + 1
    bins = np.stack([np.searchsorted(thresholds[f], x[:, f], side="left") for f in range(n_features)])
    thr_table = np.zeros((n_features, n_bins))
    for f in range(n_features):
        thr_table[f, : thresholds[f].size] = thresholds[f]
    per_node = max(1, math.ceil(n_features / 3))

    drawn = rng.poisson(1.0, size=(num_trees, n)).astype(float)
    drawn[drawn.sum(axis=1) == 0] = 1.0
    size = 2 ** (max_depth + 1) - 1
    feature = np.full((num_trees, size), -1, dtype=np.int64)
    threshold = np.zeros((num_trees, size))
    value = np.zeros((num_trees, size))
    # One entry per tree and row drawn for it, for as long as its node is open.
    tree, row = np.nonzero(drawn)
    w = drawn[tree, row]
    wy = w * y[row]
    wyy = wy * y[row]
    local = np.zeros(len(row), dtype=np.int64)

    for depth in range(max_depth + 1):
        first, width = 2 ** depth - 1, 2 ** depth
        key = tree * width + local
        cells = num_trees * width
        tw, ts, tq = (np.bincount(key, weights=v, minlength=cells) for v in (w, wy, wyy))
        occupied = tw > 0
        with np.errstate(divide="ignore", invalid="ignore"):
            value[:, first:first + width] = np.where(occupied, ts / tw, 0.0).reshape(num_trees, width)
        if depth == max_depth:
            break
        parent = tq - np.where(occupied, ts * ts / np.where(occupied, tw, 1.0), 0.0)
        chosen = np.argsort(rng.random((num_trees, width, n_features)), axis=2) < per_node
        chosen = np.nonzero(chosen)[2].reshape(cells, per_node)
        best_gain = np.full(cells, -np.inf)
        best_f = np.zeros(cells, dtype=np.int64)
        best_j = np.zeros(cells, dtype=np.int64)
        for f in chosen.T if n_bins > 1 else ():
            fkey = key * n_bins + bins[f[key], row]
            wl, sl, ql = (np.bincount(fkey, weights=v, minlength=cells * n_bins).reshape(cells, n_bins).cumsum(axis=1)[:, :-1]
                          for v in (w, wy, wyy))
            wr, sr, qr = tw[:, None] - wl, ts[:, None] - sl, tq[:, None] - ql
            with np.errstate(divide="ignore", invalid="ignore"):
                child = (ql - sl * sl / wl) + (qr - sr * sr / wr)
            gain = np.where((wl >= 1) & (wr >= 1), parent[:, None] - child, -np.inf)
            j = gain.argmax(axis=1)
            g = gain[np.arange(cells), j]
            better = g > best_gain
            best_gain = np.where(better, g, best_gain)
            best_f = np.where(better, f, best_f)
            best_j = np.where(better, j, best_j)
        split = occupied & (best_gain > 1e-12 * np.abs(tq))
        if not split.any():
            break
        feature[:, first:first + width] = np.where(split, best_f, -1).reshape(num_trees, width)
        threshold[:, first:first + width] = np.where(split, thr_table[best_f, best_j], 0.0).reshape(num_trees, width)
        still = split[key]
        tree, row, w, wy, wyy, local, key = (v[still] for v in (tree, row, w, wy, wyy, local, key))
        local = 2 * local + (bins[best_f[key], row] > best_j[key])
    return feature, threshold, value


def fit_forest(x: np.ndarray, y: np.ndarray, seed: int, num_trees: int = NUM_TREES,
               max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS) -> list[dict[str, list]]:
    """The trees of ``grow_forest``, each as lists that a table can hold."""
    feature, threshold, value = grow_forest(x, y, seed, num_trees, max_depth, max_bins)
    idx = np.arange(feature.shape[1])
    trees = []
    for t in range(num_trees):
        is_split = feature[t] >= 0
        trees.append(
            {
                "feature": feature[t].tolist(),
                "threshold": threshold[t].tolist(),
                "left": np.where(is_split, 2 * idx + 1, -1).tolist(),
                "right": np.where(is_split, 2 * idx + 2, -1).tolist(),
                "value": value[t].tolist(),
            }
        )
    return trees


def predict_forest(trees: list[dict[str, list]], x: np.ndarray) -> np.ndarray:
    """Mean of the trees' leaf values for each row of ``x``, walked in plain Python (checks the JVM scorer)."""
    out = np.zeros(x.shape[0])
    for t in trees:
        for r in range(x.shape[0]):
            node = 0
            while t["feature"][node] >= 0:
                node = t["left"][node] if x[r, t["feature"][node]] <= t["threshold"][node] else t["right"][node]
            out[r] += t["value"][node]
    return out / len(trees)


def predict_rows(trees: list[dict[str, list]], x: np.ndarray) -> np.ndarray:
    """The same means for many rows: all trees are walked at once, one level at a time."""
    return predict_grown(*(np.array([t[c] for t in trees]) for c in ("feature", "threshold", "value")), x)


def predict_grown(feature: np.ndarray, threshold: np.ndarray, value: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The mean forecast for each row of ``x`` by the trees of ``grow_forest``."""
    tree, row = np.arange(len(feature))[:, None], np.arange(len(x))[None, :]
    node = np.zeros((len(feature), len(x)), dtype=np.int64)
    while True:
        f = feature[tree, node]
        if (f < 0).all():
            return value[tree, node].mean(axis=0)
        child = 2 * node + np.where(x[row, f] <= threshold[tree, node], 1, 2)
        node = np.where(f >= 0, child, node)


def group_seed(seed: int, key: str) -> int:
    """A stable per-group seed, so each asset's forest repeats run after run."""
    return (seed * 1_000_003 + zlib.crc32(key.encode("utf-8"))) % (2**32)


def fit_forests(features: DataFrame, key: str, order: str, label: str, inputs: list[str],
                seed: int = DEFAULT_SEED, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                max_bins: int = MAX_BINS) -> DataFrame:
    """One forest per ``key`` group, as rows of the model table (one per tree)."""
    schema = model_schema(key)
    cols = [key, order, label, *inputs]

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        name = str(pdf[key].iloc[0])
        x = pdf[inputs].to_numpy(dtype=float)
        y = pdf[label].to_numpy(dtype=float)
        trees = fit_forest(x, y, group_seed(seed, name), num_trees, max_depth, max_bins)
        return pd.DataFrame(
            {
                key: name,
                "tree": np.arange(len(trees), dtype=np.int32),
                "feature": [t["feature"] for t in trees],
                "threshold": [t["threshold"] for t in trees],
                "left": [t["left"] for t in trees],
                "right": [t["right"] for t in trees],
                "value": [t["value"] for t in trees],
                "rows": np.int64(len(y)),
                "label_min": float(y.min()),
                "label_max": float(y.max()),
            }
        )

    # Fitting is CPU-bound while its input is tiny, so the groups are spread over
    # a fixed number of partitions that adaptive execution leaves uncoalesced;
    # the grouping then reuses this partitioning without another shuffle.
    spark = features.sparkSession
    ship_package(spark)
    parts = max(spark.sparkContext.defaultParallelism * 4, 1)
    spread = features.select(*cols).repartition(parts, key)
    return spread.groupBy(key).applyInPandas(fit_group, schema)


def score_forests(models: DataFrame, inputs: DataFrame, key: str, features: list[str],
                  max_depth: int = MAX_DEPTH) -> DataFrame:
    """Adds ``prediction`` to each input row by walking its group's stored trees.

    The walk is a fixed number of steps of an ``aggregate`` over the node
    arrays, so scoring is a join plus JVM expressions, then a mean per row.
    """
    x = F.array(*[F.col(c).cast("double") for c in features])

    def step(node, _):
        f = F.get(F.col("feature"), node)
        nxt = F.when(F.get(x, f) <= F.get(F.col("threshold"), node), F.get(F.col("left"), node)).otherwise(
            F.get(F.col("right"), node)
        )
        return F.when(f < 0, node).otherwise(nxt)

    leaf = F.aggregate(F.sequence(F.lit(1), F.lit(max_depth)), F.lit(0), step)
    per_tree = inputs.join(models.select(key, "feature", "threshold", "left", "right", "value"), key).withColumn(
        "_leaf_value", F.get(F.col("value"), leaf)
    )
    group_cols = [c for c in inputs.columns]
    return per_tree.groupBy(*group_cols).agg(F.avg("_leaf_value").alias("prediction"))
