"""Hourly means, lag features and next-step inputs for the forecast.

Ticks are first reduced to one mean per asset and hour, so every later window
is partitioned by asset over at most one row per hour (8,784 a year), however
many ticks a hot asset has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.stats import exact_mean
from tickflow.functions.time import hour_label, hour_start

EXACT = "exact"
REPEAT = "repeat"


def hourly_average(ticks: DataFrame, key: str = "name", hour: str = "date_hour_ref",
                   price: str = "current_price") -> DataFrame:
    """Unweighted mean price per key and hour; hours without ticks have no row.

    Nulls are ignored, a group of nulls gives null and any NaN gives NaN.
    Spark computes partial sums per map task before the shuffle.
    """
    return (
        ticks.filter(F.col(key).isNotNull() & F.col(hour).isNotNull())
        .groupBy(key, hour)
        .agg(exact_mean(price).alias("avg_price"))
    )


def hourly_average_by_id(silver: DataFrame) -> DataFrame:
    """Hourly means keyed by asset id, so assets that share a name stay apart.

    Given rows of :func:`~tickflow.operators.layers.bucketed_silver` by hour,
    the mean is grouped on that bucket, so it reuses the rows' (id, hour)
    partitioning instead of shuffling them again.
    """
    timed = silver.filter(F.col("id").isNotNull() & F.col("last_updated").isNotNull())
    if "_bucket" not in timed.columns:
        timed = timed.withColumn("_bucket", F.date_trunc("hour", "last_updated"))
    means = timed.groupBy("id", "_bucket").agg(exact_mean("current_price").alias("avg_price"))
    return means.select("id", hour_label("_bucket").alias("hour"), "avg_price")


def _usable(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def lag_features(hourly: DataFrame, key: str = "name", hour: str = "date_hour_ref", lags: int = 3) -> DataFrame:
    """Each hour's mean with the means of the ``lags`` previous observed hours.

    Lags count observed rows, so gaps are skipped rather than filled. Only
    complete rows stay: the mean and every lag present and not NaN.
    """
    w = Window.partitionBy(key).orderBy(hour)
    cols = [F.lag("avg_price", k).over(w).alias(f"lag_{k}") for k in range(1, lags + 1)]
    feats = hourly.select(key, hour, "avg_price", *cols)
    keep = _usable("avg_price")
    for k in range(1, lags + 1):
        keep = keep & _usable(f"lag_{k}")
    return feats.filter(keep)


def latest_features(features: DataFrame, key: str = "name", hour: str = "date_hour_ref") -> DataFrame:
    """Per key, the complete feature row with the greatest hour (an aggregate, not a sort)."""
    others = [c for c in features.columns if c not in (key,)]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(hour)).alias("_r")
    return features.groupBy(key).agg(latest).select(key, *[F.col("_r." + c).alias(c) for c in others])


def next_step_inputs(latest: DataFrame, key: str = "name", hour: str = "date_hour_ref",
                     shifts: tuple[str, ...] = (EXACT, REPEAT)) -> DataFrame:
    """Shift each key's latest complete row one step forward.

    ``exact`` gives ``[p(t), p(t-1), p(t-2)]``; ``repeat`` gives
    ``[p(t), p(t-1), p(t-1)]``, the simplified input that repeats the first lag.
    """
    shift = F.explode(F.array(*[F.lit(s) for s in shifts])).alias("shift")
    expanded = latest.select("*", shift)
    return expanded.select(
        key,
        "shift",
        F.col(hour).alias("reference_hour"),
        F.col("avg_price").alias("current_price"),
        F.col("avg_price").alias("next_lag_1"),
        F.col("lag_1").alias("next_lag_2"),
        F.when(F.col("shift") == EXACT, F.col("lag_2")).otherwise(F.col("lag_1")).alias("next_lag_3"),
    )


def hourly_gap_report(hourly: DataFrame, key: str = "name", hour: str = "date_hour_ref") -> DataFrame:
    """Per key: observed hours, first and last hour, missing hours between, and gaps."""
    w = Window.partitionBy(key).orderBy(hour)
    t = hour_start(hour)
    step = (F.unix_seconds(t) - F.unix_seconds(F.lag(t, 1).over(w))) / F.lit(3600)
    marked = hourly.select(key, hour, step.alias("_step"))
    span = (F.unix_seconds(hour_start(F.max(hour))) - F.unix_seconds(hour_start(F.min(hour)))) / F.lit(3600)
    return marked.groupBy(key).agg(
        F.count(F.lit(1)).alias("observed_hours"),
        F.min(hour).alias("first_hour"),
        F.max(hour).alias("last_hour"),
        (span.cast("long") + F.lit(1) - F.count(F.lit(1))).alias("missing_hours"),
        F.count(F.when(F.col("_step") > 1, F.lit(1))).alias("gaps"),
    )
