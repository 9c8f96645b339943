"""The quote log: reading it in batch or as a stream, and publishing to it.

On a cluster the log is a Kafka topic (``format="kafka"`` with the usual
``kafka.bootstrap.servers`` and ``subscribe`` options). Offline, a folder of
Parquet files with the columns of a Kafka source stands in for the topic:
publishing appends files, and a stream over the folder picks new files up in
order, with the file source's own offset log providing exactly-once reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.schemas import MESSAGE

KAFKA = "kafka"
MESSAGE_FOLDER = "parquet"


def read_message_log(spark: SparkSession, path: str | None = None, fmt: str = MESSAGE_FOLDER,
                     options: dict[str, str] | None = None) -> DataFrame:
    """The whole retained log in one batch, earliest to latest offset."""
    opts = dict(options or {})
    if fmt == KAFKA:
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("endingOffsets", "latest")
        return spark.read.format(KAFKA).options(**opts).load()
    return spark.read.schema(MESSAGE).options(**opts).format(fmt).load(path)


def read_message_stream(spark: SparkSession, path: str | None = None, fmt: str = MESSAGE_FOLDER,
                        options: dict[str, str] | None = None, starting: str = "earliest") -> DataFrame:
    """The log as a stream; a new query starts at the earliest retained message."""
    opts = dict(options or {})
    if fmt == KAFKA:
        opts.setdefault("startingOffsets", starting)
        return spark.readStream.format(KAFKA).options(**opts).load()
    return spark.readStream.schema(MESSAGE).options(**opts).format(fmt).load(path)


def publish_messages(messages: DataFrame, topic: str, path: str | None = None, fmt: str = MESSAGE_FOLDER,
                     options: dict[str, str] | None = None) -> None:
    """Append unkeyed messages; returns once the write has been acknowledged.

    ``messages`` needs a binary ``value``; a ``key`` column is written as is
    and other columns are kept in a message folder (a Kafka topic keeps only
    key and value).
    """
    out = messages
    if "key" not in out.columns:
        out = out.withColumn("key", F.lit(None).cast("binary"))
    out = out.withColumn("topic", F.lit(topic))
    if fmt == KAFKA:
        out.select("key", "value", "topic").write.format(KAFKA).options(**(options or {})).save()
        return
    out.write.format(fmt).mode("append").save(path)
