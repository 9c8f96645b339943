"""Intraday figures: day open and last, the latest day's ticks, price series,
the bounded live history and the board cards.

Ticks have few keys and a hot asset can hold a large share of them, so no
window here is partitioned by asset alone over raw ticks: per-asset results are
aggregates (with map-side partial aggregation), joins on (asset, day), or
windows over small pre-aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.report import card_delta_text, card_value_text, price_change_pct, trend_title
from tickflow.functions.time import event_date


def append_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing on one side become null."""
    return history.unionByName(batch, allowMissingColumns=True)


def with_change(df: DataFrame) -> DataFrame:
    """Adds ``delta_abs = last - open`` and ``delta_pct = delta_abs / open * 100``."""
    delta = F.col("last_price") - F.col("open_price")
    return df.withColumn("delta_abs", delta).withColumn("delta_pct", price_change_pct(delta, F.col("open_price")))


def day_open_last(ticks: DataFrame, order: Column, key: str = "id", day: Column | None = None) -> DataFrame:
    """Per key and day: the price of the first and last tick in ``order``.

    Null prices are not skipped: a null at the day's first tick is the open.
    """
    day = event_date("last_updated") if day is None else day
    return (
        ticks.groupBy(F.col(key), day.alias("day"))
        .agg(
            F.min_by("current_price", order).alias("open_price"),
            F.max_by("current_price", order).alias("last_price"),
            F.count(F.lit(1)).alias("ticks"),
        )
    )


def daily_open_last(silver: DataFrame) -> DataFrame:
    """Each asset's open, last and change per UTC day, in event-time order.

    Each task aggregates its own ticks first, so a busy asset's day meets in
    one task only as one row per task.
    """
    timed = silver.filter(F.col("last_updated").isNotNull())
    if "_bucket" not in timed.columns:
        timed = timed.withColumn("_bucket", F.date_trunc("day", "last_updated"))
    days = day_open_last(timed, F.col("last_updated"), day=F.col("_bucket"))
    return with_change(days.withColumn("day", F.to_date("day"))).select(
        "id", "day", "open_price", "last_price", "ticks", "delta_abs", "delta_pct"
    )


def latest_day_ticks(silver: DataFrame) -> DataFrame:
    """All ticks of each asset's most recent day of data.

    The latest day per asset is a small aggregate; joining it back on (asset,
    day) leaves the ticks where they are when that aggregate is small enough to
    broadcast; otherwise adaptive execution splits a busy asset's day.
    """
    timed = silver.filter(F.col("last_updated").isNotNull())
    if "_bucket" not in timed.columns:
        timed = timed.withColumn("_bucket", F.date_trunc("day", "last_updated"))
    latest = timed.groupBy("id").agg(F.max("_bucket").alias("_bucket"))
    return timed.join(latest, ["id", "_bucket"], "left_semi").select(
        "id", "name", "symbol", "current_price", "last_updated", "last_updated_date", "last_updated_time"
    )


def price_series(silver: DataFrame, bucket: str = "hour") -> DataFrame:
    """Each asset's points numbered 1, 2, ... in time order.

    A global row number per asset needs no partition holding a whole asset:
    rows are numbered within (asset, time bucket), and each bucket's offset is
    a running total over the per-bucket counts, a table with one row per
    bucket that is tiny next to the ticks. Given rows of
    :func:`~tickflow.operators.layers.bucketed_silver`, the counts, the
    numbering and the join all reuse their (asset, bucket) partitioning.
    """
    timed = silver.filter(F.col("last_updated").isNotNull())
    if "_bucket" not in timed.columns:
        timed = timed.withColumn("_bucket", F.date_trunc(bucket, "last_updated"))
    timed = timed.select("id", "last_updated", "current_price", "_bucket")
    # The count branch reads only the key columns of the same input.
    counts = timed.groupBy("id", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("id", "_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"))
    within = Window.partitionBy("id", "_bucket").orderBy("last_updated")
    numbered = timed.withColumn("_rn", F.row_number().over(within))
    return numbered.join(offsets, ["id", "_bucket"]).select(
        "id", (F.col("_off") + F.col("_rn")).cast("long").alias("seq"), "last_updated", "current_price"
    )


def watchlist_ticks(silver: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Silver ticks of watched assets, with their board slot and forecast flag."""
    watched = watchlist.select(F.col("asset_id").alias("id"), "board_slot", "forecast")
    return silver.join(watched, "id").select(
        "id", "name", "symbol", "current_price", "last_updated", "last_updated_date", "last_updated_time",
        "board_slot", "forecast",
    )


def with_card_text(cards: DataFrame, id_col: str = "asset_id") -> DataFrame:
    """Label, price text and change text of a board card."""
    return (
        cards.withColumn("label", F.upper(F.col(id_col)))
        .withColumn("value_text", card_value_text("last_price"))
        .withColumn("delta_text", card_delta_text("delta_abs", "delta_pct"))
    )


def trend_charts(history: DataFrame, watchlist: DataFrame, order: Column) -> DataFrame:
    """Title and points of each watched asset's chart, the points in ``order``: a late quote stands where it arrived.

    Meant for a bounded history; assets without a row in it have no chart.
    """
    point = F.struct("last_updated", "current_price")
    series = F.array_sort(F.collect_list(F.struct(order.alias("at"), point.alias("point"))))
    points = history.groupBy(F.col("id").alias("asset_id")).agg(series["point"].alias("points"))
    slots = watchlist.where("board_slot is not null").select("asset_id", "board_slot")
    return slots.join(points, "asset_id").select("asset_id", "board_slot", trend_title("asset_id").alias("title"), "points")


def board_cards(ticks: DataFrame, watchlist: DataFrame, order: Column) -> DataFrame:
    """One card per watched asset (board slot set) with timed ticks.

    The card's day is the UTC date of the asset's last timed tick in
    ``order``; open and last are the first and last prices of that day.
    """
    timed = ticks.filter(F.col("id").isNotNull() & F.col("last_updated").isNotNull())
    days = day_open_last(timed, order, day=event_date("last_updated"))
    last_day = timed.groupBy("id").agg(F.max_by(event_date("last_updated"), order).alias("day"))
    slots = watchlist.filter(F.col("board_slot").isNotNull()).select(F.col("asset_id").alias("id"), "board_slot")
    cards = with_change(days.join(last_day, ["id", "day"]).join(slots, "id"))
    return with_card_text(cards.withColumnRenamed("id", "asset_id")).select(
        "asset_id", "board_slot", "day", "open_price", "last_price", "delta_abs", "delta_pct",
        "label", "value_text", "delta_text",
    )
