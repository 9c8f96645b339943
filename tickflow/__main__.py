"""Run one job over a snapshot folder and store its result.

    python -m tickflow batch.hourly_lag_features /lake/snapshot /lake/out/features
    PYTHONPATH=. spark-submit tickflow/__main__.py forecast.forecast_watchlist /lake/snapshot /lake/out/forecast --format json

The job is named as ``<module>.<function>`` under ``tickflow.plans``; it must
take ``(spark, tables_dir)`` and return a DataFrame, which is written to the
output path. An existing output is left alone unless ``--mode overwrite`` or
``--mode append`` asks otherwise.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under tickflow.plans, e.g. batch.hourly_average")
    parser.add_argument("tables_dir", help="folder with one Parquet table per input")
    parser.add_argument("output", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"],
                        help="what to do when the output exists (default: fail)")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tickflow.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"tickflow {args.job}").getOrCreate()
    job(spark, args.tables_dir).write.format(args.format).mode(args.mode).save(args.output)


if __name__ == "__main__":
    main()
