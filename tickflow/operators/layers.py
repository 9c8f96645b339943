"""Raw -> bronze -> silver -> gold.

* Bronze keeps every committed raw row that has an asset id, with the file it
  came from and a load stamp. Nothing is deduplicated or changed.
* Silver types the ticks and keeps one row per asset id and parsed event
  instant: the first in arrival order (broker time, partition, offset, position
  in the message).
* Gold reduces every silver tick to its display name, price and UTC hour label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.time import (
    arrival_instant,
    event_date,
    event_time_of_day,
    hour_label,
    parse_event_time,
)
from tickflow.schemas import RAW_COLUMNS
from tickflow.sources.lake import sql_over_layer

# Arrival order of raw rows; it stands in for the row order of a consumer.
ARRIVAL_ORDER = ["kafka_timestamp", "partition", "offset", "pos"]

def stamp(now: str | Column | None = None) -> Column:
    """One processing time for a whole query: the current time or a given one."""
    if now is None:
        return F.current_timestamp()
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp")


def arrival_key() -> Column:
    """A struct that orders rows by arrival; a missing part sorts first, as nulls do in Spark's structs."""
    return F.struct(
        arrival_instant("kafka_timestamp").alias("at"),
        F.col("partition").cast("long").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("pos").cast("int").alias("pos"),
    )


# Values that decide between rows alike in arrival and completeness: the smallest first, NaN last.
TIE_ORDER = ["current_price", "name", "symbol"]


def survivor_key() -> Column:
    """Order of rows competing for one silver key: arrival first, then completeness.

    Copies of a row can share one arrival position while one of them lacks a
    value; among such ties the row with a price, then a name, then a symbol,
    comes first. What is still tied is decided by the values in ``TIE_ORDER``.
    """
    return F.struct(arrival_key().alias("arrival"), *[F.col(c).isNull().alias(f"no_{c}") for c in TIE_ORDER])


def committed_only(landed: DataFrame, commits: DataFrame) -> DataFrame:
    """Landed rows whose file the sink's commit log records.

    A semi join: the commit log is only probed, never multiplied. Adaptive
    execution broadcasts it when its measured size is small and otherwise
    runs a shuffled join on the file name.
    """
    files = commits.select(F.col("file").alias("landed_file"))
    return landed.join(files, on="landed_file", how="left_semi")


def uncommitted_only(landed: DataFrame, commits: DataFrame) -> DataFrame:
    files = commits.select(F.col("file").alias("landed_file"))
    return landed.join(files, on="landed_file", how="left_anti")


def raw_to_bronze(raw: DataFrame, now: str | Column | None = None) -> DataFrame:
    """Committed raw rows with an id, plus ``origin_file`` and ``processed_to_bronze``."""
    return raw.filter(F.col("id").isNotNull()).select(
        *RAW_COLUMNS,
        F.col("landed_file").alias("origin_file"),
        stamp(now).alias("processed_to_bronze"),
    )


def rejected_raw_rows(landed: DataFrame, commits: DataFrame) -> DataFrame:
    """Every landed row that bronze does not keep, with the first reason that applies.

    Semi and anti joins against the commit log, so a file listed twice in the
    log cannot duplicate rows.
    """
    uncommitted = uncommitted_only(landed, commits).withColumn("reason", F.lit("uncommitted"))
    committed = committed_only(landed, commits).filter(F.col("id").isNull())
    dropped = committed.withColumn(
        "reason", F.when(F.col("topic").isNull(), F.lit("unreadable")).otherwise(F.lit("no_id"))
    )
    cols = [*RAW_COLUMNS, "landed_file", "reason"]
    return uncommitted.select(*cols).unionByName(dropped.select(*cols))


def type_ticks(bronze: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Business columns of bronze with the price as double and the event time parsed."""
    return bronze.select(
        "id",
        "name",
        "symbol",
        F.col("current_price").cast("double").alias("current_price"),
        parse_event_time("last_updated").alias("last_updated"),
        *keep,
    )


def dedup_ticks(typed: DataFrame, keys: tuple[str, ...] = ("id", "last_updated"),
                order: Column | None = None) -> DataFrame:
    """One row per key: the first in ``order`` (by default the survivors' order) wins.

    Written as a min over a struct that leads with the order key, so each
    map task pre-aggregates its rows and a hot key sends one row per task
    through the shuffle instead of all of its rows.
    """
    order = survivor_key() if order is None else order
    others = [c for c in typed.columns if c not in (*keys, *ARRIVAL_ORDER, *TIE_ORDER)]
    payload = [c for c in TIE_ORDER if c in typed.columns] + others
    best = F.min(F.struct(order.alias("_k"), *[F.col(c) for c in payload])).alias("_best")
    return typed.groupBy(*keys).agg(best).select(*keys, *[F.col("_best." + c).alias(c) for c in payload])


def bronze_to_silver(bronze: DataFrame, now: str | Column | None = None) -> DataFrame:
    """Typed, calendar-labelled ticks, one per asset id and parsed instant."""
    typed = type_ticks(bronze, keep=ARRIVAL_ORDER)
    return to_silver_columns(dedup_ticks(typed), now)


def bucketed_silver(bronze: DataFrame, bucket: str, now: str | Column | None = None) -> DataFrame:
    """Timed silver rows, deduplicated inside (asset, time bucket) partitions.

    For analyses that work per asset and bucket (a day, an hour): the rows
    are hash-partitioned once on (id, bucket), the bucket is carried as a
    grouping key of the deduplication (it is a function of the instant, so
    the groups are the same), and the later per-bucket counts, windows and
    joins reuse that partitioning instead of shuffling silver again. A hot
    asset is spread over its buckets. The bucket column is ``_bucket``.
    """
    typed = type_ticks(bronze, keep=ARRIVAL_ORDER).filter(F.col("last_updated").isNotNull())
    typed = typed.withColumn("_bucket", F.date_trunc(bucket, "last_updated")).repartition("id", "_bucket")
    silver = dedup_ticks(typed, keys=("id", "last_updated", "_bucket"))
    return to_silver_columns(silver, now, keep=("_bucket",))


def to_silver_columns(ticks: DataFrame, now: str | Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    return ticks.select(
        *keep,
        "id",
        "name",
        "symbol",
        "current_price",
        "last_updated",
        event_date("last_updated").alias("last_updated_date"),
        event_time_of_day("last_updated").alias("last_updated_time"),
        stamp(now).alias("processed_to_silver"),
    )


def silver_to_gold(silver: DataFrame, newest_first: bool = True) -> DataFrame:
    """Name, price and UTC hour label of every silver tick; no aggregation.

    With ``newest_first`` the rows are range-partitioned and sorted on the hour
    label, descending with nulls last, so files are written newest hour first. A hash of
    the rest lets the sort split a crowded hour over tasks.
    """
    gold = silver.select("name", "current_price", hour_label("last_updated").alias("date_hour_ref"))
    if newest_first:
        gold = gold.orderBy(F.col("date_hour_ref").desc_nulls_last(), F.xxhash64("name", "current_price"))
    return gold


def unparsed_event_times(bronze: DataFrame) -> DataFrame:
    """Bronze rows with event-time text that names no instant."""
    return bronze.filter(
        F.col("last_updated").isNotNull() & parse_event_time("last_updated").isNull()
    ).select("partition", "offset", "pos", "id", "last_updated", "origin_file")


def dedup_conflicts(bronze: DataFrame) -> DataFrame:
    """Silver keys whose bronze rows disagree on price, and the price silver keeps.

    Prices are compared as values where NaN equals NaN and null is one more
    value; Spark's grouping already treats them so.
    """
    typed = type_ticks(bronze, keep=ARRIVAL_ORDER)
    per_price = typed.groupBy("id", "last_updated", "current_price").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(survivor_key().alias("k"), *TIE_ORDER)).alias("first"),
    )
    return (
        per_price.groupBy("id", "last_updated")
        .agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_prices"),
            F.min("first").alias("first"),
        )
        .filter(F.col("distinct_prices") > 1)
        .select("id", "last_updated", "rows", "distinct_prices", F.col("first.current_price").alias("kept_price"))
    )


def shared_names(silver: DataFrame) -> DataFrame:
    """Display names held by at least two distinct asset ids."""
    per_pair = (
        silver.filter(F.col("name").isNotNull() & F.col("id").isNotNull())
        .groupBy("name", "id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_pair.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("ids"),
            F.sum("n").alias("ticks"),
            F.array_sort(F.collect_list("id")).alias("id_list"),
        )
        .filter(F.col("ids") >= 2)
    )


def latest_in_arrival(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows latest in arrival order, as one global top-k.

    Spark plans this as a per-partition top-k followed by a merge of at most
    ``n`` rows per partition, so no partition is sorted in full.
    """
    return df.orderBy(
        arrival_instant("kafka_timestamp").desc_nulls_last(),
        F.col("partition").desc_nulls_last(),
        F.col("offset").desc_nulls_last(),
        F.col("pos").desc_nulls_last(),
    ).limit(n)


LATEST_INGESTED_SQL = """
SELECT topic, `partition`, `offset`, pos, kafka_timestamp, ingested_at, id, symbol, name,
       current_price, last_updated, origin_file
FROM {view}
ORDER BY ingested_at DESC NULLS LAST, try_to_timestamp(kafka_timestamp) DESC NULLS LAST,
         `partition` DESC NULLS LAST, `offset` DESC NULLS LAST, pos DESC NULLS LAST
LIMIT {n}
"""


def latest_ingested(bronze: DataFrame, n: int = 5, view: str = "v_bronze") -> DataFrame:
    """The post-load check: the ``n`` most recently ingested bronze rows, in SQL."""
    return sql_over_layer(bronze, view, LATEST_INGESTED_SQL.format(view=view, n=int(n)))


def landing_inventory(landed: DataFrame, commits: DataFrame) -> DataFrame:
    """Every landed or committed file with its commit state, batch, size and rows."""
    per_file = landed.groupBy(F.col("landed_file").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
    # One entry per file: a file listed twice counts from its first commit.
    first = F.min_by(F.struct("batch_id", "size_bytes", "committed_at"), F.col("batch_id")).alias("_e")
    log = commits.groupBy("file").agg(first).select(
        "file", "_e.batch_id", "_e.size_bytes", "_e.committed_at", F.lit(True).alias("_c")
    )
    return per_file.join(log, "file", "full_outer").select(
        "file",
        F.coalesce(F.col("_c"), F.lit(False)).alias("committed"),
        "batch_id",
        "size_bytes",
        "committed_at",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def select_assets(df: DataFrame, values: list[str], column: str = "id") -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly (case and white space matter)."""
    return df.filter(F.col(column).isin(list(values)))


def preview(df: DataFrame, n: int = 10, order: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with an order, a top-n that Spark merges from per-partition top-n."""
    return (df.orderBy(*order) if order else df).limit(n)
