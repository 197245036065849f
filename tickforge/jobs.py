"""Command-line entry point for the batch layer.

    spark-submit -m tickforge.jobs --mode full --tables s3a://raw/tables --out s3a://serving
    spark-submit -m tickforge.jobs --mode refresh --offset-minutes 120 --kafka broker:9092 --topic trade_ticks ...

``full`` rebuilds everything from the earliest log offsets; ``refresh`` reads
what the lake doesn't hold yet, recomputes the buckets from (as_of - offset
minutes), floored to a 4-hour boundary, and merges them into the stored tables. The serving tables and
the lake live under --out; the first run seeds them from the tables folder's
candle_store and profile_store when present.
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import SparkSession

from tickforge import defaults
from tickforge.functions.columns import to_epoch_ms
from tickforge.plans.batch import ServingStores, backfill, refresh, resume_time
from tickforge.sources import tables
from tickforge.sources.log import read_kafka_log
from tickforge.sources.sinks import exists


def _seed(spark: SparkSession, base: str | None, name: str, reader):
    """A stored table, or None if there is none yet; any other fault in reading it is an error."""
    if base is None or not exists(spark, tables.table_path(base, name)):
        return None
    return reader(spark, base)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Rebuild or refresh candles, statistics, profiles and the lake.")
    parser.add_argument("--mode", choices=["full", "refresh"], default="refresh")
    parser.add_argument("--offset-minutes", type=int, default=defaults.LOOKBACK_MINUTES)
    parser.add_argument("--as-of", default=None, help="UTC instant that replaces the wall clock (default: now)")
    parser.add_argument("--tables", default=None, help="folder holding tick_log.parquet and stored tables")
    parser.add_argument("--kafka", default=None, help="bootstrap servers; read the log from Kafka instead")
    parser.add_argument("--min-partitions", type=int, default=None, help="tasks to read the topic with, if more than its partitions")
    parser.add_argument("--topic", default="trade_ticks")
    parser.add_argument("--out", required=True, help="shared folder for serving tables and the lake")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tickforge-batch-{args.mode}").getOrCreate()
    as_of_ms = to_epoch_ms(args.as_of) if args.as_of else int(time.time() * 1000)
    if args.kafka:
        start = None if args.mode == "full" else resume_time(spark, f"{args.out}/lake")
        log = read_kafka_log(spark, args.kafka, args.topic, start, args.min_partitions)
    else:
        log = tables.tick_log(spark, args.tables)
    stores = ServingStores.seeded(
        spark, f"{args.out}/serving",
        _seed(spark, args.tables, "candle_store", tables.candle_store),
        _seed(spark, args.tables, "profile_store", tables.profile_store),
    )
    if args.mode == "full":
        rules = _seed(spark, args.tables, "alert_rules", tables.alert_rules)
        result = backfill(spark, log, stores, f"{args.out}/lake", as_of_ms, rules=rules)
    else:
        result = refresh(spark, log, stores, f"{args.out}/lake", as_of_ms, args.offset_minutes)
    print("lake datasets:", result.lake.collect())


if __name__ == "__main__":
    main()
