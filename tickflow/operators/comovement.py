"""Which assets rise and fall together: correlations of hourly returns between all pairs of the market.

A self-join on the hour would bring every pair to a shuffle once an hour. Instead assets are dealt to blocks, and each
pair of blocks is one small task that gets the sums behind all its correlations from a few matrix products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.time import hour_start
from tickflow.operators.market import STEADY, hourly_returns
from tickflow.session import frozen, ship_package

LEAST_HOURS = 24
# About so many assets share a block: with five years of hours, one matrix of returns takes 45 MB.
BLOCK_ASSETS = 128
# Sums lose digits where a variance is so small a part of the squares it comes from; such pairs are computed directly.
DOUBTFUL = 1e-4


def _matrix(rows: pd.DataFrame, hours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns less their asset's mean, and which exist; one row per asset, 0 where there is none."""
    returns, known = np.zeros((len(rows), len(hours))), np.zeros((len(rows), len(hours)))
    for i, (at, values) in enumerate(zip(rows["hours"], rows["returns"])):
        places = np.searchsorted(hours, at)
        returns[i, places], known[i, places] = values - values.mean(), 1.0
    return returns, known


def pair_correlations(left: pd.DataFrame, right: pd.DataFrame, least_hours: int) -> tuple[np.ndarray, np.ndarray]:
    """(common hours, correlation) of each left asset with each right one; NaN for too few hours or a steady price."""
    hours = np.unique(np.concatenate([*left["hours"], *right["hours"]]))
    (x, in_x), (y, in_y) = _matrix(left, hours), _matrix(right, hours)
    n, sum_x, sum_y = in_x @ in_y.T, x @ in_y.T, in_x @ y.T
    squares_x, squares_y = x**2 @ in_y.T, in_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        var_x, var_y = squares_x - sum_x**2 / n, squares_y - sum_y**2 / n
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(var_x * var_y)
        steady = np.minimum(var_x, var_y) < STEADY**2 * (n - 1)
    doubtful = (n >= least_hours) & ((var_x <= DOUBTFUL * squares_x) | (var_y <= DOUBTFUL * squares_y))
    for i, j in np.argwhere(doubtful):
        common = (in_x[i] * in_y[j]).astype(bool)
        a, b = x[i, common] - x[i, common].mean(), y[j, common] - y[j, common].mean()
        steady[i, j] = min(a @ a, b @ b) < STEADY**2 * (common.sum() - 1)
        found[i, j] = np.nan if steady[i, j] else (a @ b) / np.sqrt(a @ a) / np.sqrt(b @ b)
    return n.astype(np.int64), np.where((n < least_hours) | steady, np.nan, np.clip(found, -1, 1))


def co_movement(hourly: DataFrame, least_hours: int = LEAST_HOURS, block_assets: int = BLOCK_ASSETS) -> DataFrame:
    """(id_a, id_b, hours, correlation) of every two assets with returns in at least ``least_hours`` common hours.

    ``hourly`` holds id, hour and avg_price. ``id_a`` is the smaller id. Pairs of which one asset has a steady price over
    the common hours have no correlation and are left out.
    """
    ship_package(hourly.sparkSession)
    step = F.struct((F.unix_seconds(hour_start("hour")) / 3600).cast("int").alias("hour"), "ret")
    series = hourly_returns(hourly).groupBy("id").agg(F.array_sort(F.collect_list(step)).alias("steps")).where(F.size("steps") >= least_hours)
    series = frozen(series.select("id", F.col("steps.hour").alias("hours"), F.col("steps.ret").alias("returns")), "returns")
    blocks = max(1, -(-series.count() // block_assets))

    def correlate(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        left, right = (rows[rows["block"] == k].sort_values("id") for k in key)
        if left.empty or right.empty:
            return pd.DataFrame({"id_a": [], "id_b": [], "hours": [], "correlation": []})
        hours, found = pair_correlations(left, right, least_hours)
        a, b = np.nonzero(~np.isnan(found) & (np.triu(np.ones_like(hours), 1) > 0 if key[0] == key[1] else True))
        ids = np.array([left["id"].to_numpy(object)[a], right["id"].to_numpy(object)[b]], object)
        return pd.DataFrame({"id_a": np.minimum(*ids), "id_b": np.maximum(*ids), "hours": hours[a, b], "correlation": found[a, b]})

    dealt = series.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    tiles = dealt.groupBy(F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    return tiles.applyInPandas(correlate, "id_a string, id_b string, hours long, correlation double")
