"""The input tables of a lake snapshot.

A snapshot folder holds one Parquet table per name:

* ``landed_ticks``: the raw layer as read back with the fixed raw schema, plus
  ``landed_file``, the landing file that holds the row;
* ``sink_commits``: the landing sink's log of committed files;
* ``quote_messages``: the message log, with the columns of a Kafka source;
* ``api_responses``: responses captured by the poller;
* ``watchlist``: the assets the live board shows and the forecast covers.

Scans declare no filter or projection of their own; Catalyst pushes the
caller's filters and column choice into the Parquet reader.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.schemas import RAW, RAW_COLUMNS


@dataclass(frozen=True)
class InputTables:
    """Access to the tables of one snapshot folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.root, f"{name}.parquet"))

    @property
    def landed_ticks(self) -> DataFrame:
        return self.table("landed_ticks")

    @property
    def sink_commits(self) -> DataFrame:
        return self.table("sink_commits")

    @property
    def quote_messages(self) -> DataFrame:
        return self.table("quote_messages")

    @property
    def api_responses(self) -> DataFrame:
        return self.table("api_responses")

    @property
    def watchlist(self) -> DataFrame:
        return self.table("watchlist")


def read_landed_json(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Scan landing JSON files with the fixed raw schema, never inferring one.

    Reading the landing folder itself goes through the file sink's commit log,
    so files of failed attempts are skipped. A ``glob`` such as ``*.json``
    bypasses that log and reads every file present, committed or not. A line
    that cannot be read becomes a row whose columns are all null. Each row
    carries ``landed_file``, the file that holds it.
    """
    target = os.path.join(path, glob) if glob else path
    raw = spark.read.schema(RAW).option("mode", "PERMISSIVE").json(target)
    return raw.select(*RAW_COLUMNS, F.col("_metadata.file_path").alias("landed_file"))


def stream_landed_json(spark: SparkSession, path: str) -> DataFrame:
    """The landing folder as a stream: each file's rows once its batch has been committed to the sink's log."""
    raw = spark.readStream.schema(RAW).option("mode", "PERMISSIVE").json(path)
    return raw.select(*RAW_COLUMNS, F.col("_metadata.file_path").alias("landed_file"))


def file_name(path: Column) -> Column:
    """The last component of a file path or URI."""
    return F.regexp_extract(path, r"([^/]+)$", 1)


def landed_file_inventory(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """What the landing stream has written: per file its size, modification time and rows.

    Uses the scan's hidden file metadata, so the listing and the row counts
    come from one distributed pass over the files.
    """
    target = os.path.join(path, glob) if glob else path
    raw = spark.read.schema(RAW).option("mode", "PERMISSIVE").json(target)
    return raw.groupBy(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    ).agg(F.count(F.lit(1)).alias("rows"))
