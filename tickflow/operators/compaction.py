"""Compaction of the raw layer: many small landing files become few large ones per day.

Each landing file goes to one stored file whole, and files are packed in the order in which they were committed, so
the rows of a batch stay together. The landing files and their log are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

# Landing bytes that go into one stored file.
TARGET_BYTES = 16 << 20
DAY = "committed_day"


class CompactionError(RuntimeError):
    """The compacted table doesn't hold exactly the rows that it was made from."""


def packed_files(commits: DataFrame, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """(landed_file, day, pack) for each committed file: the stored file of its day that it goes to.

    A day has at most 1 + (its bytes / ``target_bytes``, rounded down) packs. A file listed twice counts from its first commit.
    """
    first = F.min(F.struct("committed_at", "size_bytes")).alias("c")
    files = commits.groupBy(F.col("file").alias("landed_file")).agg(first)
    files = files.select("landed_file", F.to_date("c.committed_at").alias(DAY), "c.committed_at", F.col("c.size_bytes").alias("size"))
    before = Window.partitionBy(DAY).orderBy("committed_at", "landed_file").rowsBetween(Window.unboundedPreceding, -1)
    pack = F.floor(F.coalesce(F.sum("size").over(before), F.lit(0)) / target_bytes)
    return files.select("landed_file", DAY, pack.alias("pack"))


def file_fingerprints(rows: DataFrame) -> DataFrame:
    """Row count and sum of row hashes of each landing file; repeated rows count as often as they occur."""
    return rows.groupBy("landed_file").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("hashes"))


def committed_fingerprints(landed: DataFrame, commits: DataFrame) -> DataFrame:
    """Those of the committed files. Files are looked up once summed up, so that their rows aren't shuffled for it."""
    return file_fingerprints(landed).join(commits.select(F.col("file").alias("landed_file")), "landed_file", "left_semi")


def _total(fingerprints: DataFrame) -> tuple:
    count, hashes = fingerprints.agg(F.sum("rows"), F.sum("hashes")).first()
    return count or 0, hashes


def compact(landed: DataFrame, commits: DataFrame, path: str, target_bytes: int = TARGET_BYTES) -> None:
    """Store the committed rows of ``landed`` at ``path``, by day and in files of about ``target_bytes`` of landing data.

    Raises :class:`CompactionError` if a row was lost, added or changed on the way.
    """
    packs = packed_files(commits, target_bytes)
    # With a set number of tasks, adaptive execution doesn't put small packs together again.
    tasks = max(packs.select(DAY, "pack").distinct().count(), 1)
    packed = landed.join(packs, "landed_file").repartition(tasks, DAY, "pack")
    packed.select(*landed.columns, DAY).write.mode("overwrite").partitionBy(DAY).parquet(path)
    source = _total(committed_fingerprints(landed, commits))
    stored = _total(file_fingerprints(read_compacted(landed.sparkSession, path, landed)))
    if source != stored:
        raise CompactionError(f"{path} holds {stored[0]} rows, its source {source[0]}, or their values differ")


def read_compacted(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The compacted raw layer with the columns of ``like``, the layer it was made from."""
    schema = StructType([*like.schema.fields, StructField(DAY, DateType())])
    return spark.read.schema(schema).parquet(path).select(*like.columns)


def compaction_report(spark: SparkSession, commits: DataFrame, path: str) -> DataFrame:
    """Per day of the commit log: its landing files, the files stored for it and their rows."""
    before = commits.groupBy("file").agg(F.to_date(F.min("committed_at")).alias("day")).groupBy("day").agg(F.count("file").alias("files_before"))
    stored = spark.read.schema(f"{DAY} date").parquet(path).groupBy(F.col(DAY).alias("day"), "_metadata.file_path").agg(F.count(F.lit(1)).alias("rows"))
    after = stored.groupBy("day").agg(F.count("file_path").alias("files_after"), F.sum("rows").alias("rows"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return before.join(after, "day", "left").select("day", "files_before", zero("files_after"), zero("rows"))
