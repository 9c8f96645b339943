"""Upkeep of a lake: compacting the raw layer and filling gaps that an outage left."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import compaction, repair
from tickflow.plans.batch import build_bronze, build_silver, open_tables
from tickflow.session import run_dir
from tickflow.sources.lake import Lake, overwrite_layer, read_layer

log = logging.getLogger(__name__)


def compact_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the committed raw rows in few large files per day and reports the files of each day."""
    t = open_tables(spark, tables_dir)
    path = Lake(run_dir(spark, "compaction")).compacted
    compaction.compact(t.landed_ticks, t.sink_commits, path)
    return compaction.compaction_report(spark, t.sink_commits, path)


def repair_silver_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds silver, adds the ticks that only the message log holds, and returns the repaired table."""
    t = open_tables(spark, tables_dir)
    lake = Lake(run_dir(spark, "repair"))
    build_bronze(spark, t, lake)
    build_silver(spark, lake)
    silver = read_layer(spark, lake.silver, lake.fmt).drop("processed_to_silver")
    overwrite_layer(silver.withColumn("source", F.lit(repair.FROM_LAKE)), lake.repaired, lake.fmt)
    added = repair.repair_silver(spark, t.quote_messages, lake.repaired)
    log.info("added %d ticks from the message log to %s", added, lake.repaired)
    return read_layer(spark, lake.repaired, lake.fmt)
