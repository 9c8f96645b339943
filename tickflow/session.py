"""Session settings and shared storage locations.

Every job works in UTC: event hours, calendar days and time-of-day text are
all defined in UTC, so the session time zone is pinned before a plan is built.
Intermediate tables go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); a session without one gets a private folder, which
is only suitable for a single machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and keep adaptive execution on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach for lineage cuts and layers.

    Reads ``spark.checkpoint.dir`` from the session or the context. Only when
    neither names one is a private folder created and registered, which is
    what a local session in a test needs.
    """
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="tickflow-")
        spark.sparkContext.setCheckpointDir(path)
        spark.conf.set(_CHECKPOINT_KEY, path)
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path.rstrip("/")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Python UDFs and grouped pandas functions refer to code in this package,
    which executors import by name; the package is zipped once per
    application and distributed with ``addPyFile``. Where the package is
    installed on every node this only adds a redundant copy.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tickflow-code-"), "tickflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def frozen(df: DataFrame, job: str) -> DataFrame:
    """Compute ``df`` once into a table in the shared folder and read it back.

    Cuts lineage without computing the plan twice (a checkpoint of an
    unpersisted plan runs it once to count and once to write). Nothing reads
    the write's shuffle files again, so executors delete them once it is done;
    otherwise a job of many steps holds those of every step on its disks.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    before = spark.conf.get(_CLEANUP_KEY, "false")
    spark.conf.set(_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP_KEY, before)
    return spark.read.parquet(path)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    path = os.path.join(shared_dir(spark), "tickflow-runs", f"{job}-{uuid.uuid4().hex[:12]}")
    return path
