"""Message-level operators: gating responses, decoding, flattening, packing.

A message is one unkeyed JSON snapshot. Flattening gives one row per member of
the decoded array (``pos`` is its index); packing is the inverse, turning the
rows of one message back into one JSON array.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType

from tickflow.functions.payload import decode_payload, payload_shape
from tickflow.session import frozen, ship_package
from tickflow.schemas import TICK_FIELDS


def _is_json_document(text: str | None) -> bool:
    if text is None:
        return False
    try:
        json.loads(text, parse_int=str)
    except (ValueError, RecursionError):
        return False
    return True


@pandas_udf(BooleanType())
def is_json_document(body: pd.Series) -> pd.Series:
    """True when the text is one complete JSON document (white space around it allowed).

    Bare NaN, Infinity and -Infinity count as numbers. Text nested deeper than
    the parser can follow (thousands of levels) is refused. Runs on Arrow batches;
    Spark's own JSON functions either accept trailing text or reject NaN.
    """
    return body.map(_is_json_document).astype(bool)


def feed_outages(responses: DataFrame) -> DataFrame:
    """Each run of polls without a good response: its first and last poll, the good poll that ended it, and its statuses.

    Responses of one time are one poll, good if any of them is. Polls are dealt to tasks by ranges of time. Each failed one
    looks for the next good poll in its range and then in the later ranges' first ones; those with the same are one outage.
    """
    good = accept_responses(responses).select("fetched_at").distinct().withColumn("good", F.lit(True))
    polls = responses.groupBy("fetched_at").agg(F.collect_set("status").alias("statuses")).join(good, "fetched_at", "left")
    polls = polls.withColumn("good_at", F.when(F.col("good"), F.col("fetched_at")))
    ranges = frozen(polls.repartitionByRange("fetched_at").withColumn("range", F.spark_partition_id()), "polls")
    # One row per range, so this window is small however many polls there are. Both windows run backwards in time: Spark
    # extends a frame that starts at the first row, but computes one that ends at the last row anew for each row.
    later = F.min("first_good").over(Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1))
    firsts = ranges.groupBy("range").agg(F.min("good_at").alias("first_good")).select("range", later.alias("later"))
    ahead = F.min("good_at").over(Window.partitionBy("range").orderBy(F.desc("fetched_at")).rowsBetween(Window.unboundedPreceding, 0))
    failed = ranges.withColumn("ahead", ahead).where("good_at is null").join(firsts, "range")
    outages = failed.groupBy(F.coalesce("ahead", "later").alias("recovered_at")).agg(
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("last_failed_at"), F.count(F.lit(1)).alias("failed_polls"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("statuses")))).alias("statuses"))
    return outages.select("started_at", "last_failed_at", "recovered_at", "failed_polls", "statuses")


def accept_responses(responses: DataFrame) -> DataFrame:
    """Responses with status 200 and a JSON body; everything else is skipped."""
    ship_package(responses.sparkSession)
    ok = responses.filter((F.col("status") == 200) & F.col("body").isNotNull())
    return ok.filter(is_json_document(F.col("body")))


def response_messages(accepted: DataFrame) -> DataFrame:
    """One unkeyed UTF-8 JSON message per accepted response, stamped with its fetch time."""
    return accepted.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("body"), "UTF-8").alias("value"),
        "fetched_at",
    )


def flatten_ticks(messages: DataFrame, envelope: tuple[str, ...] = ("topic", "partition", "offset", "kafka_timestamp")) -> DataFrame:
    """One row per member of each decoded body, with ``pos`` and the envelope columns.

    A body that decodes to null or to an empty array gives no row; a null
    member gives a row whose tick fields are all null.
    """
    exploded = messages.select(*envelope, F.posexplode(decode_payload(F.col("value"))).alias("pos", "tick"))
    return exploded.select(*envelope, "pos", *[F.col("tick." + f).alias(f) for f in TICK_FIELDS])


def decode_report(messages: DataFrame) -> DataFrame:
    """How each message's body decodes, and how many rows and keyed rows it lands."""
    # A column of its own, so that each body is decoded once however often the result is used.
    bodies = messages.select("partition", "offset", "value", decode_payload("value").alias("decoded"))
    decoded = F.col("decoded")
    return bodies.select(
        "partition",
        "offset",
        payload_shape("value", decoded).alias("outcome"),
        F.when(decoded.isNotNull(), F.size(decoded)).alias("members"),
        F.when(decoded.isNotNull(), F.size(F.filter(decoded, lambda x: x["id"].isNotNull()))).alias("keyed_members"),
    )


def peek_messages(messages: DataFrame) -> DataFrame:
    """Per partition, the message with the lowest and the highest offset, body as text."""
    # The ends are found from the narrow columns, so only their bodies are read into the result.
    ends = messages.groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("latest"))
    wanted = ends.select("partition", F.expr("stack(2, 'first', first, 'latest', latest)").alias("which", "offset"))
    found = messages.select("partition", "offset", "timestamp", "value").join(wanted, ["partition", "offset"])
    return found.select("partition", "which", "offset", "timestamp", F.col("value").cast("string").alias("payload"))


def pack_snapshots(landed: DataFrame) -> DataFrame:
    """Each source message's landed rows as one JSON array again, members in ``pos`` order.

    Readable rows only; rows repeating a (partition, offset, pos) count once,
    and the most complete of them is taken. Prices that are not finite are
    written as bare numbers, as in the source messages.
    One shuffle on (partition, offset); a message holds at most a few hundred
    members, so each group is small.
    """
    lacking = [F.col(f).isNull().alias(f"no_{f}") for f in ("current_price", "name", "symbol", "id", "last_updated")]
    member = F.struct("pos", *lacking, *TICK_FIELDS)
    grouped = landed.filter(F.col("topic").isNotNull()).groupBy("partition", "offset").agg(
        F.array_sort(F.array_distinct(F.collect_list(member))).alias("_m")
    )
    unique = F.filter(F.col("_m"), lambda x, i: (i == 0) | ~F.col("_m")[i - 1]["pos"].eqNullSafe(x["pos"]))
    body = F.transform(F.col("_u"), lambda x: F.struct(*[x[f].alias(f) for f in TICK_FIELDS]))
    return grouped.withColumn("_u", unique).select(
        "partition",
        "offset",
        F.encode(F.regexp_replace(F.to_json(body), '"current_price":"(NaN|-?Infinity)"', '"current_price":$1'), "UTF-8").alias("value"),
        F.size("_u").alias("members"),
    )
