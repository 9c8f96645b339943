"""Batch jobs of the lake: layer builds, checks and hourly analyses.

Every job reads the input tables of one snapshot folder. Layer builds write
their layer under a fresh lake in the session's shared folder and return it as
stored; analyses return a plan over the inputs that Spark runs in one go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import features as feat
from tickflow.operators import intraday, layers
from tickflow.session import run_dir, use_utc
from tickflow.sources.lake import Lake, overwrite_layer, read_layer
from tickflow.sources.tables import InputTables, read_landed_json


def open_tables(spark: SparkSession, tables_dir: str) -> InputTables:
    """The input tables of a snapshot folder, with the session pinned to UTC."""
    use_utc(spark)
    return InputTables(spark, tables_dir)


def committed_raw(t: InputTables) -> DataFrame:
    """The raw layer: landed rows of committed files only."""
    return layers.committed_only(t.landed_ticks, t.sink_commits)


def bronze_plan(t: InputTables) -> DataFrame:
    return layers.raw_to_bronze(committed_raw(t))


def bronze_of(t: InputTables, ids: DataFrame) -> DataFrame:
    """Bronze rows of the assets in ``ids`` (id), a short stored table.

    Spark sends such a table to the landed rows, so only the rows of these assets are shuffled to find their file's commit.
    """
    return layers.raw_to_bronze(layers.committed_only(t.landed_ticks.join(ids, "id", "left_semi"), t.sink_commits))


def silver_plan(t: InputTables) -> DataFrame:
    return layers.bronze_to_silver(bronze_plan(t))


def gold_plan(t: InputTables) -> DataFrame:
    return layers.silver_to_gold(silver_plan(t), newest_first=False)


def hourly_plan(t: InputTables) -> DataFrame:
    return feat.hourly_average(gold_plan(t))


def features_plan(t: InputTables) -> DataFrame:
    return feat.lag_features(hourly_plan(t))


def features_by_id_plan(t: InputTables) -> DataFrame:
    hourly = feat.hourly_average_by_id(layers.bucketed_silver(bronze_plan(t), "hour"))
    return feat.lag_features(hourly, key="id", hour="hour")


# ---------------------------------------------------------------- layer builds


def build_bronze(spark: SparkSession, t: InputTables, lake: Lake) -> int:
    """Overwrite bronze with the committed, keyed raw rows; returns its stored row count."""
    overwrite_layer(bronze_plan(t), lake.bronze, lake.fmt)
    return read_layer(spark, lake.bronze, lake.fmt).count()


def build_bronze_from_landing(spark: SparkSession, lake: Lake) -> int:
    """Overwrite bronze with the keyed rows that the landing stream committed; returns its stored row count."""
    overwrite_layer(layers.raw_to_bronze(read_landed_json(spark, lake.landing)), lake.bronze, lake.fmt)
    return read_layer(spark, lake.bronze, lake.fmt).count()


def build_silver(spark: SparkSession, lake: Lake) -> int:
    bronze = read_layer(spark, lake.bronze, lake.fmt)
    overwrite_layer(layers.bronze_to_silver(bronze), lake.silver, lake.fmt)
    return read_layer(spark, lake.silver, lake.fmt).count()


def build_gold(spark: SparkSession, lake: Lake) -> int:
    silver = read_layer(spark, lake.silver, lake.fmt)
    overwrite_layer(layers.silver_to_gold(silver, newest_first=True), lake.gold, lake.fmt)
    return read_layer(spark, lake.gold, lake.fmt).count()


def raw_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds bronze in a fresh lake and returns the stored layer."""
    t = open_tables(spark, tables_dir)
    lake = Lake(run_dir(spark, "bronze"))
    build_bronze(spark, t, lake)
    return read_layer(spark, lake.bronze, lake.fmt)


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds bronze then silver (reading stored bronze) and returns stored silver."""
    t = open_tables(spark, tables_dir)
    lake = Lake(run_dir(spark, "silver"))
    build_bronze(spark, t, lake)
    build_silver(spark, lake)
    return read_layer(spark, lake.silver, lake.fmt)


def silver_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds bronze, silver and gold in order and returns stored gold."""
    t = open_tables(spark, tables_dir)
    lake = Lake(run_dir(spark, "gold"))
    build_bronze(spark, t, lake)
    build_silver(spark, lake)
    build_gold(spark, lake)
    return read_layer(spark, lake.gold, lake.fmt)


def rejected_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the quarantine of dropped raw rows beside bronze and returns it."""
    t = open_tables(spark, tables_dir)
    lake = Lake(run_dir(spark, "quarantine"))
    overwrite_layer(layers.rejected_raw_rows(t.landed_ticks, t.sink_commits), lake.quarantine, lake.fmt)
    return read_layer(spark, lake.quarantine, lake.fmt)


def latest_ingested_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most recently ingested rows of stored bronze, through SQL on a view."""
    t = open_tables(spark, tables_dir)
    lake = Lake(run_dir(spark, "bronze-check"))
    build_bronze(spark, t, lake)
    return layers.latest_ingested(read_layer(spark, lake.bronze, lake.fmt), n=5)


def recent_bronze_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1000 bronze rows latest in arrival order, all assets together."""
    t = open_tables(spark, tables_dir)
    cols = [c for c in layers.RAW_COLUMNS]
    return layers.latest_in_arrival(bronze_plan(t), 1000).select(*cols)


def landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed or committed file: commit state, batch, size and row count."""
    t = open_tables(spark, tables_dir)
    return layers.landing_inventory(t.landed_ticks, t.sink_commits)


def unparsed_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows whose event-time text is present but names no instant."""
    t = open_tables(spark, tables_dir)
    return layers.unparsed_event_times(bronze_plan(t))


def dedup_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver keys whose bronze rows disagree on price, with the price silver keeps."""
    t = open_tables(spark, tables_dir)
    return layers.dedup_conflicts(bronze_plan(t))


def shared_name_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display names held by two or more asset ids, with their ids and tick count."""
    t = open_tables(spark, tables_dir)
    return layers.shared_names(silver_plan(t))


# ---------------------------------------------------------------- hourly analyses


def hourly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per display name and UTC hour over gold."""
    return hourly_plan(open_tables(spark, tables_dir))


def hourly_lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means with the three previous observed hours, complete rows only (per name)."""
    return features_plan(open_tables(spark, tables_dir))


def hourly_lag_features_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means and three lags keyed by asset id."""
    return features_by_id_plan(open_tables(spark, tables_dir))


def next_step_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each name's latest complete feature row shifted one hour forward, exactly and repeating lag 1."""
    latest = feat.latest_features(features_plan(open_tables(spark, tables_dir)))
    return feat.next_step_inputs(latest)


def hourly_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: observed hours, first and last hour, missing hours between and gaps."""
    return feat.hourly_gap_report(hourly_plan(open_tables(spark, tables_dir)))


# ---------------------------------------------------------------- intraday analyses


def daily_open_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset and UTC day: open, last and change in event-time order."""
    bronze = bronze_plan(open_tables(spark, tables_dir))
    return intraday.daily_open_last(layers.bronze_to_silver(bronze))


def latest_day_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All silver ticks of each asset's most recent day of data."""
    bronze = bronze_plan(open_tables(spark, tables_dir))
    return intraday.latest_day_ticks(layers.bronze_to_silver(bronze))


def tick_price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's points numbered in time order over its whole history."""
    bronze = bronze_plan(open_tables(spark, tables_dir))
    return intraday.price_series(layers.bucketed_silver(bronze, "hour"))


def watchlist_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver ticks of watched assets; bronze is narrowed to watched ids before deduplication."""
    t = open_tables(spark, tables_dir)
    bronze = bronze_of(t, t.watchlist.select(F.col("asset_id").alias("id")))
    return intraday.watchlist_ticks(layers.bronze_to_silver(bronze), t.watchlist)


