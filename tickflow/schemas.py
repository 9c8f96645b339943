"""Schemas of the message log, the payload and every lake layer.

All fields are nullable: the log carries whatever the market API returned.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One asset quote inside a snapshot; extra fields of the API are dropped.
TICK_FIELDS = ["id", "symbol", "name", "current_price", "last_updated"]

TICK = StructType(
    [
        StructField("id", StringType()),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("current_price", DoubleType()),
        StructField("last_updated", StringType()),
    ]
)

PAYLOAD = ArrayType(TICK)

# The columns of a Kafka source, as the message log keeps them.
MESSAGE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Landed rows as the landing stream writes them (one per payload element).
LANDED = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("pos", IntegerType()),
        StructField("kafka_timestamp", TimestampType()),
        StructField("ingested_at", TimestampType()),
    ]
    + TICK.fields
)

# The fixed schema used to read the raw layer back: no inference, and both
# clocks kept as text so a malformed stamp cannot fail the scan.
RAW = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", LongType()),
        StructField("offset", LongType()),
        StructField("pos", IntegerType()),
        StructField("kafka_timestamp", StringType()),
        StructField("ingested_at", StringType()),
    ]
    + TICK.fields
)

RAW_COLUMNS = [f.name for f in RAW.fields]
