"""Silver kept current by merging newly committed landing batches.

Instead of rebuilding silver, each merge takes the landing batches committed
since the last merge, types their bronze rows and upserts them on (asset id,
parsed instant): the row first in arrival order wins, whichever merge brought
it. Silver is stored partitioned by event date with each row's arrival key, so
a merge rewrites only the dates its new rows touch (dynamic partition
overwrite). A merge log records the last merged batch id; a restart resumes
after it, and replaying a merged batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import layers
from tickflow.session import frozen, run_dir, use_utc
from tickflow.sources.lake import Lake, layer_exists, read_layer
from tickflow.sources.tables import InputTables

MERGE_LOG_SCHEMA = "upto_batch bigint, merged_at timestamp"
# Hash slices of asset ids per event date when rewriting silver partitions.
DATE_WRITE_SLICES = 64
SILVER_SCHEMA = (
    "id string, name string, symbol string, current_price double, last_updated timestamp, "
    "last_updated_date date, last_updated_time string, processed_to_silver timestamp"
)


def merge_log_path(lake: Lake) -> str:
    return lake.path("silver/_merge_log")


def merged_silver_path(lake: Lake) -> str:
    return lake.path("silver/quotes_merged")


def last_merged_batch(spark: SparkSession, lake: Lake) -> int | None:
    path = merge_log_path(lake)
    if not layer_exists(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max("upto_batch")).first()[0]


def _keyed_rows(bronze: DataFrame) -> DataFrame:
    """Typed bronze rows with their arrival key and event date (the partition column)."""
    typed = layers.type_ticks(bronze, keep=[*layers.ARRIVAL_ORDER, "batch_id"])
    return typed.select(
        "batch_id", "id", "name", "symbol", "current_price", "last_updated",
        layers.survivor_key().alias("arrival"),
        F.to_date("last_updated").alias("last_updated_date"),
    )


def batch_rows(t: InputTables) -> DataFrame:
    """Typed bronze rows of every committed landing file, with the batch that committed it (the first, if several did)."""
    batches = t.sink_commits.groupBy(F.col("file").alias("landed_file")).agg(F.min("batch_id").alias("batch_id"))
    return _keyed_rows(t.landed_ticks.filter(F.col("id").isNotNull()).join(batches, "landed_file"))


def merge_batches(spark: SparkSession, rows: DataFrame, lake: Lake, upto_batch: int,
                  after_batch: int | None = None) -> None:
    """Upserts the ``rows`` of the landing batches in ``(after_batch, upto_batch]`` into merged silver.

    ``rows`` are those of :func:`batch_rows`, stored, so that no merge looks up the file of every landed row again.
    """
    new = rows.filter(F.col("batch_id") <= upto_batch)
    if after_batch is not None:
        new = new.filter(F.col("batch_id") > after_batch)
    new = new.drop("batch_id")
    target = merged_silver_path(lake)
    candidates = new
    if layer_exists(spark, target):
        touched = new.select("last_updated_date").distinct()
        current = read_layer(spark, target).drop("processed_to_silver")
        # A plain equality lets Spark read only the dates touched. Rows without a date, at most one
        # per asset, lie in a partition of their own that every merge rewrites.
        dated = current.join(touched, "last_updated_date", "left_semi")
        candidates = dated.unionByName(current.filter(F.col("last_updated_date").isNull())).unionByName(new)
    # One task per (date, id slice) both deduplicates and writes: a date's files stay few on small
    # data (adaptive execution merges small partitions) and a large date is still split across tasks.
    placed = candidates.withColumn("slice", F.pmod(F.hash("id"), F.lit(DATE_WRITE_SLICES))).repartition("last_updated_date", "slice")
    merged = layers.dedup_ticks(placed, keys=("last_updated_date", "slice", "id", "last_updated"), order=F.col("arrival"))
    # The rewrite replaces partitions the plan reads, so it is materialised first.
    stable = frozen(merged.drop("slice").withColumn("processed_to_silver", F.current_timestamp()), "silver-merge-step")
    (stable.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("last_updated_date").parquet(target))
    log = spark.createDataFrame([(upto_batch, None)], MERGE_LOG_SCHEMA).withColumn("merged_at", F.current_timestamp())
    log.write.mode("append").parquet(merge_log_path(lake))


def merge_new_batches(spark: SparkSession, rows: DataFrame, lake: Lake, upto_batch: int) -> None:
    """Merges everything committed after the last recorded merge, up to ``upto_batch``."""
    merge_batches(spark, rows, lake, upto_batch, last_merged_batch(spark, lake))


def read_merged_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    stored = read_layer(spark, merged_silver_path(lake))
    return stored.select(
        "id", "name", "symbol", "current_price", "last_updated", "last_updated_date",
        F.date_format("last_updated", "HH:mm:ss").alias("last_updated_time"), "processed_to_silver",
    )


def silver_incremental_merge(spark: SparkSession, tables_dir: str, merges: int = 4) -> DataFrame:
    """Merges the commit log's batches in ``merges`` ascending runs, then replays the last run."""
    use_utc(spark)
    t = InputTables(spark, tables_dir)
    lake = Lake(run_dir(spark, "silver-merge"))
    lo, hi = t.sink_commits.agg(F.min("batch_id"), F.max("batch_id")).first()
    if lo is None:
        return spark.createDataFrame([], SILVER_SCHEMA)
    step = max((hi - lo + 1) // merges, 1)
    bounds = sorted({min(lo - 1 + step * k, hi) for k in range(1, merges + 1)} | {hi})
    rows, previous = frozen(batch_rows(t), "landed-batches"), None
    for upto in bounds:
        merge_new_batches(spark, rows, lake, upto)
        previous = upto
    merge_batches(spark, rows, lake, previous, bounds[-2] if len(bounds) > 1 else None)
    return read_merged_silver(spark, lake)
