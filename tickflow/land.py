"""Land the message log into a lake until stopped, logging each batch.

    spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2 tickflow/land.py /lake \\
        --option kafka.bootstrap.servers=broker:9092 --option subscribe=quotes
    python -m tickflow.land /lake --format parquet --path /messages --once

A restart goes on after the last batch that was committed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tickflow.session import use_utc
from tickflow.sources.lake import Lake
from tickflow.sources.messages import KAFKA, read_message_stream
from tickflow.streaming.landing import log_progress, start_landing


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickflow.land", description=__doc__.splitlines()[0])
    parser.add_argument("lake", help="root folder of the lake")
    parser.add_argument("--format", default=KAFKA, help="source format (default kafka)")
    parser.add_argument("--path", help="message folder, for file formats")
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="source option; may be repeated")
    parser.add_argument("--once", action="store_true", help="stop when everything available has landed")
    args = parser.parse_args(argv)
    spark = use_utc(SparkSession.builder.appName("tickflow landing").getOrCreate())
    messages = read_message_stream(spark, args.path, args.format, dict(x.split("=", 1) for x in args.option))
    lake = Lake(args.lake)
    log_progress(spark, start_landing(spark, messages, lake, available_now=args.once), lake)


if __name__ == "__main__":
    main()
