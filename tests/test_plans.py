"""Plan shapes that matter at scale."""

import os
import re

from pyspark.sql import functions as F

from tests.helpers import tick_log
from tickforge.operators import bars, ingest
from tickforge.sources import tables
from tickforge.streaming import streams


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_both_bar_widths_share_one_shuffle(spark):
    ticks = ingest.valid_ticks(ingest.decode_ticks(tick_log(spark)))
    plan = _plan(bars.candles_from(bars.bar_aggregates(ticks, (60, 240))))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "SortAggregate" not in plan and "partial_min_by" in plan


def test_a_small_log_is_decoded_on_all_cores(spark, data_root, tmp_path):
    """One file with one row group is dealt over 8 tasks; a log of many files is read as it is."""
    log = tables.tick_log(spark, os.path.join(data_root, "sf0.1"))
    sizes = log.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 8 and max(row["count"] for row in sizes) < 2 * log.count() / 8
    log.limit(100).repartition(9).write.parquet(str(tmp_path / "tick_log.parquet"))
    assert "Exchange" not in _plan(tables.tick_log(spark, str(tmp_path)))


def test_decode_parses_each_payload_once(spark):
    plan = _plan(ingest.valid_ticks(ingest.decode_ticks(tick_log(spark))).where("price > 1"))
    below_generate = plan.split("Generate")[1]
    assert below_generate.count("from_json") == 1


def test_stored_points_prune_dates_and_push_time_filter(spark, tmp_path):
    log = ingest.valid_ticks(ingest.decode_ticks(tick_log(spark)))
    out = str(tmp_path / "points")
    log.select(*streams.POINT_LOG_COLUMNS, F.date_from_unix_date(F.floor(F.col("timestamp") / 86_400_000).cast("int")).alias("date")) \
        .write.partitionBy("date").parquet(out)
    points = streams.read_market_points(spark, out, 1_704_067_200_000, 1_704_070_800_000)
    plan = _plan(points)
    assert "PartitionFilters: [isnotnull(date" in plan and "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
    assert points.count() == 8


def test_charts_read_the_stored_points(spark, sf001, tmp_path):
    """The same rows as from the log, and only the days and times in question are read."""
    from tickforge.plans import market, series
    from tickforge.plans.ingest import valid

    streams.write_points(valid(spark, sf001), str(tmp_path / "market_points.parquet"))
    for query in (series.price_history, series.latest_price, series.series_merge, market.market_overview, market.coin_detail):
        stored, derived = (sorted(map(repr, query(spark, base).collect())) for base in (str(tmp_path), sf001))
        assert stored == derived, query.__name__
    for query in (series.latest_price, market.market_overview):
        plan = _plan(query(spark, str(tmp_path)))
        assert "PartitionFilters: [isnotnull(date" in plan and "GreaterThanOrEqual(timestamp" in plan


def test_kafka_options_split_and_bound_the_reading():
    from tickforge.sources.log import kafka_log_options

    batch = kafka_log_options("b:1", "t", True, None, 64, 10)
    assert batch["minPartitions"] == "64" and batch["startingOffsets"] == "earliest" and "maxOffsetsPerTrigger" not in batch
    assert kafka_log_options("b:1", "t", False, None, None, 10)["maxOffsetsPerTrigger"] == "10"


def test_appended_records_keep_positions_apart(spark, tmp_path):
    from tickforge.sources.log import append_records

    ticks = ingest.decode_ticks(tick_log(spark))
    path = str(tmp_path / "log")
    append_records(ingest.encode_ticks(ticks), path)
    log = append_records(ingest.encode_ticks(ticks), path)
    assert log.count() == 2 * ticks.count() == log.select("partition", "offset").distinct().count()
    fields = ["symbol", "price", "volume", "timestamp"]
    assert ingest.decode_ticks(log).select(fields).exceptAll(ticks.union(ticks).select(ticks.columns).select(fields)).count() == 0
