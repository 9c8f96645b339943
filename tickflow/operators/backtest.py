"""Rolling backtest of the next-hour forecast: every hour is predicted by a forest that never saw it.

Each asset's forest is fitted anew for each UTC day, on all of the asset's complete feature rows of earlier days, and
predicts the hours of that day. A row is therefore training material for every later day of its asset. It is sent
once per span of days: a task gets the asset's hourly rows up to the span's end, in time order, and fits the
span's days one after another. A busy asset has no more hourly rows than any other, and its spans spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.forest import DEFAULT_SEED, MAX_BINS, MAX_DEPTH, NUM_TREES, group_seed, grow_forest, predict_grown
from tickflow.session import ship_package

# Consecutive days of one asset that a task backtests with one copy of its rows.
DAYS_PER_SPAN = 7
FORECASTS = "id string, hour string, actual_price double, predicted_price double"


def day_spans(features: DataFrame, days: int = DAYS_PER_SPAN) -> DataFrame:
    """One row per asset and span of days: ``since``, its first day, and ``series``, the asset's rows before its end.

    Days count from the asset's first one; spans in which the asset has no row are left out.
    """
    day = F.to_date(F.substring("hour", 1, 10))
    row = F.struct("hour", *[c for c in features.columns if c not in ("id", "hour")])
    series = features.groupBy("id").agg(F.array_sort(F.collect_list(row)).alias("series"), F.min(day).alias("first"), F.max(day).alias("last"))
    spans = F.sequence(F.lit(0), F.floor(F.datediff("last", "first") / days).cast("int"))
    cut = series.select("id", "series", "first", F.explode(spans).alias("span"))
    since = F.date_add("first", F.col("span") * days)
    cut = cut.select("id", "series", since.cast("string").alias("since"), F.date_add(since, days).cast("string").alias("until"))
    cut = cut.withColumn("series", F.filter("series", lambda r: r["hour"] < F.col("until")))
    return cut.where(F.element_at("series", -1)["hour"] >= F.col("since")).drop("until")


def backtest_days(asset: str, hours: np.ndarray, prices: np.ndarray, inputs: np.ndarray, since: str,
                  seed: int = DEFAULT_SEED, num_trees: int = NUM_TREES) -> tuple[np.ndarray, np.ndarray]:
    """Forecasts of an asset's rows from the day ``since`` on, as (row numbers, forecasts); rows are in time order.

    Rows of the asset's first day are left out, as nothing comes before them.
    """
    days = np.array([h[:10] for h in hours])
    rows, forecasts = [np.empty(0, int)], [np.empty(0)]
    for day in np.unique(days[days >= since]):
        today = np.flatnonzero(days == day)
        known = slice(0, today[0])
        if today[0]:
            trees = grow_forest(inputs[known], prices[known], group_seed(seed, f"{asset} {day}"), num_trees, MAX_DEPTH, MAX_BINS)
            # A mean of equal prices can differ from them by a rounding error.
            forecasts.append(np.clip(predict_grown(*trees, inputs[today]), prices[known].min(), prices[known].max()))
            rows.append(today)
    return np.concatenate(rows), np.concatenate(forecasts)


def rolling_forecasts(features: DataFrame, inputs: list[str], seed: int = DEFAULT_SEED, num_trees: int = NUM_TREES) -> DataFrame:
    """(id, hour, actual_price, predicted_price) for each row whose asset has rows on an earlier UTC day.

    ``features`` holds id, hour, avg_price and the ``inputs``, complete and one row per asset and hour. A forecast
    depends on nothing but the asset's earlier days and its own inputs, and repeats run after run.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                columns = np.column_stack([getattr(row, c) for c in inputs])
                found, forecasts = backtest_days(row.id, row.hour, row.avg_price, columns, row.since, seed, num_trees)
                yield pd.DataFrame({"id": row.id, "hour": row.hour[found], "actual_price": row.avg_price[found], "predicted_price": forecasts})

    spark = features.sparkSession
    ship_package(spark)
    spans = day_spans(features.select("id", "hour", "avg_price", *inputs))
    # Fitting takes far longer than reading the rows, so the spans go to a set number of tasks that stay apart.
    spans = spans.repartition(spark.sparkContext.defaultParallelism * 8, "id", "since")
    return spans.select("id", "since", *[f"series.{c}" for c in ("hour", "avg_price", *inputs)]).mapInPandas(predict, FORECASTS)


def with_errors(forecasts: DataFrame) -> DataFrame:
    """Adds each forecast's error in price and in percent of the actual price (null where that is 0)."""
    error = F.col("predicted_price") - F.col("actual_price")
    return forecasts.withColumn("error", error).withColumn("error_pct", F.when(F.col("actual_price") != 0, error / F.col("actual_price") * 100))
