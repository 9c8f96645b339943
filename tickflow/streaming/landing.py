"""Landing: the quote log decoded into flat JSON rows, one per payload member.

The production query triggers every 30 seconds and runs until stopped; a
backfill runs the same code with an available-now trigger, which lands the
whole backlog and stops. The checkpoint lives beside the landed data, and a
landing folder that has a sink log but no checkpoint is refused: a fresh
checkpoint would restart batch ids at zero, and the file sink would silently
skip them as already written.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.payload import decode_payload
from tickflow.schemas import LANDED, TICK_FIELDS
from tickflow.sources.lake import Lake, layer_exists

LANDING_TRIGGER = "30 seconds"
# Seconds between looks at a query's progress. Spark keeps the last hundred updates, far more than come in between.
LOG_SECONDS = 1
# Clocks are written with microseconds and an explicit zone.
LANDING_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class LandingError(RuntimeError):
    """The landing folder and its checkpoint do not belong together."""


def landing_rows(messages: DataFrame) -> DataFrame:
    """Envelope, processing time and one row per decoded member of each message."""
    exploded = messages.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        F.current_timestamp().alias("ingested_at"),
        F.posexplode(decode_payload(F.col("value"))).alias("pos", "tick"),
    )
    return exploded.select(
        "topic", "partition", "offset", "pos", "kafka_timestamp", "ingested_at",
        *[F.col("tick." + f).alias(f) for f in TICK_FIELDS],
    )


def check_landing_folder(spark: SparkSession, lake: Lake) -> None:
    """Refuse a landing folder whose sink log exists without its checkpoint."""
    sink_log = os.path.join(lake.landing, "_spark_metadata")
    if layer_exists(spark, sink_log) and not layer_exists(spark, os.path.join(lake.landing_checkpoint, "offsets")):
        raise LandingError(
            f"{lake.landing} already holds landed batches but {lake.landing_checkpoint} has no checkpoint; "
            "restore the checkpoint or land into a new folder"
        )


def start_landing(spark: SparkSession, messages: DataFrame, lake: Lake, trigger: str | None = LANDING_TRIGGER,
                  available_now: bool = False, query_name: str | None = None) -> StreamingQuery:
    """Start the landing query over a streaming DataFrame of messages."""
    check_landing_folder(spark, lake)
    writer = (
        landing_rows(messages)
        .writeStream.format("json")
        .outputMode("append")
        .option("path", lake.landing)
        .option("checkpointLocation", lake.landing_checkpoint)
        .option("timestampFormat", LANDING_TIMESTAMP_FORMAT)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def backfill(spark: SparkSession, messages: DataFrame, lake: Lake) -> StreamingQuery:
    """Land everything available now and stop; returns the finished query."""
    query = start_landing(spark, messages, lake, available_now=True)
    query.awaitTermination()
    return query


def read_landed(spark: SparkSession, lake: Lake) -> DataFrame:
    """Committed landed rows (the folder is read through the sink's log)."""
    return spark.read.schema(LANDED).option("timestampFormat", LANDING_TIMESTAMP_FORMAT).json(lake.landing)


PROGRESS_SCHEMA = "event string, query_id string, batch_id bigint, input_rows bigint, duration_ms bigint, at timestamp"


def log_progress(spark: SparkSession, query: StreamingQuery, lake: Lake, started_at: dt.datetime | None = None,
                 every: int = LOG_SECONDS) -> None:
    """Append a query's start, non-empty batches and stop to the lake while it runs; returns once it has stopped.

    Durations are the trigger's execution time; input rows are messages read from the source, not landed ticks.
    An interrupt stops the query; a failure of the query is raised after its stop is logged.
    """
    last = -1

    def write(events: list[tuple]) -> None:
        if events:
            rows = [(event, str(query.id), *rest) for event, *rest in events]
            spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(lake.progress_log)

    def new_batches() -> list[tuple]:
        nonlocal last
        found = []
        for p in query.recentProgress:
            if p["batchId"] > last and p["numInputRows"] > 0:
                last, at = p["batchId"], dt.datetime.fromisoformat(p["timestamp"])
                found.append(("batch", last, p["numInputRows"], p["durationMs"].get("triggerExecution", 0), at))
        return found

    now = lambda: dt.datetime.now(dt.timezone.utc)
    write([("start", None, None, None, started_at or now())])
    try:
        while not query.awaitTermination(every):
            write(new_batches())
    finally:
        query.stop()
        write([*new_batches(), ("stop", None, None, None, now())])


def read_progress(spark: SparkSession, lake: Lake) -> DataFrame:
    """The progress log of all landing runs of a lake."""
    return spark.read.schema(PROGRESS_SCHEMA).parquet(lake.progress_log)
