"""Lake layers: where they live and how they are replaced or extended.

A layer is replaced as a whole (data and schema), so rerunning a job never adds
rows. Parquet overwrite first deletes the target, which would destroy the input
of a plan that reads the same path; :func:`overwrite_layer` refuses that case
before anything is deleted. Delta can be chosen where it is installed.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FORMAT = "parquet"


@dataclass(frozen=True)
class Lake:
    """Every path of one lake, so that each job reads what the one before wrote."""

    root: str
    fmt: str = DEFAULT_FORMAT

    def path(self, layer: str) -> str:
        return os.path.join(self.root, layer)

    @property
    def landing(self) -> str:
        return self.path("raw/quotes")

    @property
    def landing_checkpoint(self) -> str:
        # Kept beside the landed data so the two cannot drift apart.
        return self.path("raw/_checkpoints/quotes")

    @property
    def progress_log(self) -> str:
        return self.path("raw/_progress/quotes")

    @property
    def compacted(self) -> str:
        return self.path("raw/quotes_compacted")

    @property
    def bronze(self) -> str:
        return self.path("bronze/quotes")

    @property
    def quarantine(self) -> str:
        return self.path("bronze/quotes_rejected")

    @property
    def silver(self) -> str:
        return self.path("silver/quotes")

    @property
    def repaired(self) -> str:
        return self.path("silver/quotes_repaired")

    @property
    def gold(self) -> str:
        return self.path("gold/quotes")

    @property
    def forecast(self) -> str:
        return self.path("gold/forecast")

    @property
    def forecast_history(self) -> str:
        return self.path("gold/forecast_history")

    @property
    def models(self) -> str:
        return self.path("models/price_forest")


class LayerWriteError(RuntimeError):
    """A layer write that would lose data."""


def reads_path(df: DataFrame, path: str) -> bool:
    """True when the plan of ``df`` scans files under ``path``."""
    spark = df.sparkSession
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(target).toUri()
    place, folder = (uri.getScheme(), uri.getAuthority() or ""), uri.getPath().rstrip("/")
    for file in map(urlsplit, df.inputFiles()):
        name = unquote(file.path)
        if (file.scheme, file.netloc) == place and (name == folder or name.startswith(folder + "/")):
            return True
    return False


def overwrite_layer(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT, partition_by: list[str] | None = None) -> None:
    """Replace the layer at ``path`` with ``df``: data and schema."""
    if reads_path(df, path):
        raise LayerWriteError(f"refusing to overwrite {path}: the plan being written reads it")
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_layer(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Add the rows of ``df`` to the layer at ``path``; nothing is deduplicated."""
    if reads_path(df, path):
        raise LayerWriteError(f"refusing to append {path} to itself")
    df.write.format(fmt).mode("append").save(path)


def read_layer(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Scan a stored layer."""
    return spark.read.format(fmt).load(path)


def layer_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def sql_over_layer(df: DataFrame, view: str, sql: str) -> DataFrame:
    """Run SQL over a DataFrame registered as a temporary view named ``view``."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(sql)


def layer_row_counts(spark: SparkSession, layers: dict[str, str], fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Re-read stored layers and count their rows: one row per layer name."""
    parts = [read_layer(spark, path, fmt).groupBy().count().selectExpr(f"'{name}' AS layer", "count AS rows")
             for name, path in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
