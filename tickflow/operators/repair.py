"""Repair of silver from the message log after an outage of the landing stream.

The log keeps messages that the lake may never have received. Each tick that silver lacks is added from it once; what
silver holds is never changed, even where the log has another price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.time import event_date, event_time_of_day
from tickflow.operators import layers
from tickflow.operators.messages import flatten_ticks
from tickflow.session import frozen
from tickflow.sources.lake import append_layer, read_layer

KEY = ["id", "last_updated"]
FROM_LAKE, FROM_LOG = "lake", "log"


def log_ticks(messages: DataFrame) -> DataFrame:
    """The ticks that a message log would give if nothing else had arrived: one per asset id and instant.

    Members without an id are dropped; the first in arrival order (message time, partition, offset, place) wins with all its values.
    """
    members = flatten_ticks(messages.withColumnRenamed("timestamp", "kafka_timestamp")).where("id is not null")
    typed = layers.type_ticks(members, keep=layers.ARRIVAL_ORDER)
    first = layers.dedup_ticks(typed, order=F.struct(*layers.ARRIVAL_ORDER))
    return first.withColumn("last_updated_date", event_date("last_updated")).withColumn("last_updated_time", event_time_of_day("last_updated"))


def missing_ticks(ticks: DataFrame, silver: DataFrame) -> DataFrame:
    """The ticks whose id and instant silver lacks; a missing instant equals another of the same id."""
    held = silver.select(*[F.col(c).alias(f"_{c}") for c in KEY])
    same = (F.col("id") == F.col("_id")) & F.col("last_updated").eqNullSafe(F.col("_last_updated"))
    return ticks.join(held, same, "left_anti")


def repair_silver(spark: SparkSession, messages: DataFrame, path: str) -> int:
    """Append what the silver table at ``path`` lacks, with ``source`` naming the log, and return how many ticks that was.

    Running it again adds nothing, also after a run that was cut off: an append shows up whole or not at all.
    """
    silver = read_layer(spark, path)
    # Stored first, as the append must not read the table that it extends.
    missing = frozen(missing_ticks(log_ticks(messages), silver).withColumn("source", F.lit(FROM_LOG)), "silver-repair")
    added = missing.count()
    if added:
        append_layer(missing.select(*silver.columns), path)
    return added
