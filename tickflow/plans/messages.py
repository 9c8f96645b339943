"""Jobs over the message log and the captured API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.time import parse_event_time
from tickflow.operators import intraday, market
from tickflow.operators import messages as msg
from tickflow.plans.batch import open_tables
from tickflow.session import frozen, run_dir
from tickflow.sources.messages import publish_messages
from tickflow.streaming.live import HISTORY_ROWS

QUOTES_TOPIC = "quotes"


def decoded_log(messages: DataFrame) -> DataFrame:
    """Flat tick rows of a message log, with the envelope of each message."""
    return msg.flatten_ticks(messages.withColumnRenamed("timestamp", "kafka_timestamp"))


def accept_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured responses with status 200 and one complete JSON document as body."""
    return msg.accept_responses(open_tables(spark, tables_dir).api_responses)


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outage of the market API as the poller saw it."""
    return msg.feed_outages(open_tables(spark, tables_dir).api_responses)


def market_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assets by market value per day, with their share of the whole market."""
    return market.market_shares(open_tables(spark, tables_dir).quote_messages)


def publish_responses(spark: SparkSession, responses: DataFrame, folder: str, topic: str = QUOTES_TOPIC) -> DataFrame:
    """Gate responses, publish each accepted one as a message, and return what was delivered."""
    publish_messages(msg.response_messages(msg.accept_responses(responses)), topic, path=folder)
    return spark.read.parquet(folder).select("key", "value", "topic", "fetched_at")


def publish_accepted_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted responses published as unkeyed messages to a new message folder; returns them."""
    t = open_tables(spark, tables_dir)
    return publish_responses(spark, t.api_responses, run_dir(spark, "published"))


def responses_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses carried end to end: gate, publish, decode and flatten."""
    t = open_tables(spark, tables_dir)
    delivered = publish_responses(spark, t.api_responses, run_dir(spark, "published"))
    return msg.flatten_ticks(delivered, envelope=("fetched_at",))


def replay_message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole retained log decoded in one batch, in arrival order."""
    rows = decoded_log(open_tables(spark, tables_dir).quote_messages)
    return rows.select(
        "topic", "partition", "offset", "pos", "kafka_timestamp", "id", "symbol", "name", "current_price",
        "last_updated",
    ).orderBy("kafka_timestamp", "partition", "offset", "pos")


def peek_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and latest message of each log partition, body as text."""
    return msg.peek_messages(open_tables(spark, tables_dir).quote_messages)


def payload_decode_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each message decodes, with the rows and keyed rows it lands."""
    return msg.decode_report(open_tables(spark, tables_dir).quote_messages)


def pack_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows packed back into one JSON array per source message."""
    return msg.pack_snapshots(open_tables(spark, tables_dir).landed_ticks)


def live_history_rows(messages: DataFrame, n: int = HISTORY_ROWS) -> DataFrame:
    """The ``n`` decoded members latest in arrival order, event time parsed."""
    rows = decoded_log(messages)
    latest = rows.orderBy(
        F.col("kafka_timestamp").desc(), F.col("partition").desc(), F.col("offset").desc(), F.col("pos").desc()
    ).limit(n)
    return latest.withColumn("last_updated", parse_event_time("last_updated"))


def intraday_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Board cards from the last 1000 replayed members, in arrival order."""
    t = open_tables(spark, tables_dir)
    # The history is small; stored once, both of the board's aggregates read it
    # instead of decoding the whole log twice.
    history = frozen(live_history_rows(t.quote_messages), "live-history")
    order = F.struct("kafka_timestamp", "partition", "offset", "pos")
    return intraday.board_cards(history, t.watchlist, order)
