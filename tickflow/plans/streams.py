"""Streaming jobs over a snapshot's tables, run to completion.

Each job starts its stream on the given tables with an available-now trigger
(the same code a long-running query runs every 30 seconds), waits until the
backlog is processed and returns the resulting table.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickflow.operators import intraday, layers
from tickflow.plans.batch import build_bronze_from_landing, build_gold, build_silver
from tickflow.schemas import MESSAGE, RAW
from tickflow.session import run_dir, use_utc
from tickflow.sources.lake import Lake, layer_row_counts, overwrite_layer, read_layer
from tickflow.sources.tables import InputTables
from tickflow.streaming import candles, landing, live
from tickflow.streaming import silver as silver_stream

log = logging.getLogger(__name__)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """A stored table as a file stream (a pattern that matches just its file or folder)."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    pattern = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(schema).parquet(pattern)


def message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quote log of a snapshot folder as a stream, from its earliest message."""
    return table_stream(spark, tables_dir, "quote_messages", MESSAGE)


def _backfill_logged(spark: SparkSession, tables_dir: str, lake: Lake) -> None:
    """A landing backfill that logs its progress beside the landed data."""
    started = dt.datetime.now(dt.timezone.utc)
    query = landing.start_landing(spark, message_stream(spark, tables_dir), lake, available_now=True)
    landing.log_progress(spark, query, lake, started)


def land_quote_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quote log streamed from its earliest message into a new landing folder.

    The run's progress log (start, non-empty batches, stop) is appended beside
    the landed data.
    """
    use_utc(spark)
    lake = Lake(run_dir(spark, "landing"))
    _backfill_logged(spark, tables_dir, lake)
    return landing.read_landed(spark, lake)


def backfill_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A backfill, then a second one on the same checkpoint, which finds nothing new."""
    use_utc(spark)
    lake = Lake(run_dir(spark, "backfill"))
    landing.backfill(spark, message_stream(spark, tables_dir), lake)
    landing.backfill(spark, message_stream(spark, tables_dir), lake)
    return landing.read_landed(spark, lake).select(
        "topic", "partition", "offset", "pos", "kafka_timestamp", "id", "symbol", "name", "current_price",
        "last_updated", "ingested_at",
    )


def refresh_from_messages(spark: SparkSession, messages: DataFrame, lake: Lake) -> DataFrame:
    """Land the messages that are new, then rebuild bronze, silver and gold from all that has landed.

    Returns each layer's stored row count. Running it again without new messages changes nothing.
    """
    landing.backfill(spark, messages, lake)
    build_bronze_from_landing(spark, lake)
    build_silver(spark, lake)
    build_gold(spark, lake)
    return layer_row_counts(spark, {"bronze": lake.bronze, "silver": lake.silver, "gold": lake.gold}, lake.fmt)


def land_and_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the message log to gold over one new lake: the row count of each layer."""
    use_utc(spark)
    return refresh_from_messages(spark, message_stream(spark, tables_dir), Lake(run_dir(spark, "messages-to-gold")))


def messages_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole message log carried to gold over one new lake, each layer built from the stored one before.

    Landing logs its batches while it runs; bronze's row count is logged, and the first rows of silver and gold are shown.
    """
    use_utc(spark)
    lake = Lake(run_dir(spark, "messages-to-gold"))
    _backfill_logged(spark, tables_dir, lake)
    log.info("bronze holds %d rows", build_bronze_from_landing(spark, lake))
    for build, path in ((build_silver, lake.silver), (build_gold, lake.gold)):
        build(spark, lake)
        layers.preview(read_layer(spark, path, lake.fmt)).show()
    return read_layer(spark, lake.gold, lake.fmt)


def ingest_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The progress log of one landing backfill: start, non-empty batches, stop."""
    use_utc(spark)
    lake = Lake(run_dir(spark, "progress"))
    _backfill_logged(spark, tables_dir, lake)
    return landing.read_progress(spark, lake).orderBy(F.expr("array_position(array('start', 'batch', 'stop'), event)"), "batch_id")


# ---------------------------------------------------------------- live figures


def run_to_table(changes: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None):
    """Run a change stream to an append-only Parquet table until the backlog is done.

    Returns the table's schema, so readers need not infer it (an empty table has no files to infer from).
    """
    writer = changes.writeStream.format("parquet").outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.trigger(availableNow=True).start().awaitTermination()
    return changes.schema


def intraday_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the live intraday stream and returns its current table (one row per asset and day)."""
    use_utc(spark)
    root = run_dir(spark, "live-intraday")
    schema = run_to_table(live.intraday_changes(message_stream(spark, tables_dir)), f"{root}/changes",
                          f"{root}/_checkpoint")
    current = live.latest_versions(spark.read.schema(schema).parquet(f"{root}/changes"), ["id", "day"])
    return intraday.with_change(current)


def live_intraday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset and day, open, last and change kept by the live stream (current table)."""
    return intraday_table(spark, tables_dir).select(
        "id", "day", "open_price", "last_price", "delta_abs", "delta_pct"
    )


def live_board_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A card per watched asset from the live intraday table: its latest day's figures and text."""
    current = intraday_table(spark, tables_dir)
    slots = InputTables(spark, tables_dir).watchlist.filter(F.col("board_slot").isNotNull()).select(
        F.col("asset_id").alias("id"), "board_slot"
    )
    latest_day = current.groupBy("id").agg(F.max("day").alias("day"))
    cards = current.join(latest_day, ["id", "day"]).join(slots, "id").withColumnRenamed("id", "asset_id")
    return intraday.with_card_text(cards).select(
        "asset_id", "board_slot", "day", "open_price", "last_price", "delta_abs", "delta_pct",
        "label", "value_text", "delta_text",
    )


def live_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the rolling-history stream (a folder per version) and returns the latest version."""
    use_utc(spark)
    root = run_dir(spark, "live-history")
    changes = live.history_versions(message_stream(spark, tables_dir))
    schema = run_to_table(changes, f"{root}/history", f"{root}/_checkpoint", partition_by=["version"])
    versions = spark.read.schema(schema).parquet(f"{root}/history")
    newest = versions.agg(F.max("version").alias("version"))
    return versions.join(newest, "version").select(*live.HISTORY_COLUMNS)


def live_trend_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and points of each watched asset's trend chart, from the rolling history that the stream keeps."""
    history = live_history(spark, tables_dir)
    order = F.struct("timestamp", "partition", "offset", "pos")
    return intraday.trend_charts(history, InputTables(spark, tables_dir).watchlist, order)


def close_daily_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each asset's open, high, low and close of every day that the log has left behind for good."""
    use_utc(spark)
    root = run_dir(spark, "candles")
    schema = run_to_table(candles.daily_candles(message_stream(spark, tables_dir)), f"{root}/candles", f"{root}/_checkpoint")
    return spark.read.schema(schema).parquet(f"{root}/candles")


# ---------------------------------------------------------------- silver and hourly streams

LANDED_TABLE = StructType([*RAW.fields, StructField("landed_file", StringType())])


def run_silver_stream(spark: SparkSession, tables_dir: str, root: str):
    """Streams the landed rows into a silver change table; returns its folder and schema."""
    raw = table_stream(spark, tables_dir, "landed_ticks", LANDED_TABLE)
    commits = InputTables(spark, tables_dir).sink_commits
    path = f"{root}/silver_changes"
    schema = run_to_table(silver_stream.silver_changes(raw, commits), path, f"{root}/_checkpoints/silver")
    return path, schema


def stream_silver_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver built by the deduplicating stream; equals the batch rebuild apart from stamps."""
    use_utc(spark)
    root = run_dir(spark, "silver-stream")
    path, schema = run_silver_stream(spark, tables_dir, root)
    return silver_stream.current_silver(spark.read.schema(schema).parquet(path))


def live_hourly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means kept by a stream over the silver change table; the stored table is rewritten with the changed hours."""
    use_utc(spark)
    root = run_dir(spark, "hourly-stream")
    silver_path, schema = run_silver_stream(spark, tables_dir, root)
    changes = silver_stream.hourly_changes(spark.readStream.schema(schema).parquet(silver_path))
    hourly_schema = run_to_table(changes, f"{root}/hourly_changes", f"{root}/_checkpoints/hourly")
    current = silver_stream.current_hourly(spark.read.schema(hourly_schema).parquet(f"{root}/hourly_changes"))
    overwrite_layer(current, f"{root}/hourly")
    return read_layer(spark, f"{root}/hourly")
