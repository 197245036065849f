"""The batch layer: full backfill, incremental refresh and run counts.

A backfill decodes the log once: the valid ticks are written as the raw
lake dataset and every aggregate then reads that columnar copy, pruned to
the columns it needs. The bar aggregate for both widths and the per-symbol
totals are written once to a work folder under spark.checkpoint.dir and read
back, so the serving tables, lake datasets and report reuse them without
recomputing, and a lost executor costs a stage, not the run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge import defaults
from tickforge.functions.columns import MS_PER_MINUTE, ms_to_ts, to_epoch_ms, utc_date
from tickforge.operators import alerts, bars, ingest, storage
from tickforge.plans.ingest import decoded, valid
from tickforge.plans import alerts as alerts_plans
from tickforge.plans import bars as bars_plans
from tickforge.plans import storage as storage_plans
from tickforge.plans.storage import candle_table, dataset_rows, upsert_dates, write_bars, write_lake, write_profiles
from tickforge.sources import tables
from tickforge.sources.dated import DatedTable
from tickforge.sources.sinks import ServingTable, materialize, read_lake_dataset, read_written, write_lake_dataset
from tickforge.workdir import new_run_dir

STATS_TABLE_SCHEMA = (
    "symbol string, window_label string, window_start timestamp, window_end timestamp, vwap double, avg_price double, "
    "max_price double, min_price double, total_volume double, trade_count long, volatility double, first_in int, written_in int"
)
RESULT_CANDLE_COLUMNS = storage.CANDLE_SERVING_COLUMNS + ["origin"]
RAW_TICKS = "raw/kafka_prices"
RAW_TICK_SCHEMA = (
    "partition int, offset long, symbol string, price double, volume double, "
    "timestamp long, event_time timestamp, log_ts timestamp, date date"
)


@dataclass
class ServingStores:
    """The three serving tables a batch run merges into: two by date, and one row per symbol."""

    candles: DatedTable
    stats: DatedTable
    profiles: ServingTable

    @classmethod
    def seeded(cls, spark: SparkSession, location: str, candles: DataFrame | None, profiles: DataFrame | None) -> "ServingStores":
        return cls(
            candle_table(spark, f"{location}/candles", candles),
            DatedTable(spark, f"{location}/market_stats", STATS_TABLE_SCHEMA, "window_start"),
            ServingTable(spark, f"{location}/profiles", profiles),
        )


@dataclass
class BatchResult:
    candles: DataFrame
    stats: DataFrame
    profiles: DataFrame
    report: DataFrame
    lake: DataFrame
    counts: dict


def _stored(spark: SparkSession, table: ServingTable, schema: str) -> DataFrame:
    """The table's current rows, or an empty table of the stored schema before its first write."""
    current = table.read()
    return current if current is not None else spark.createDataFrame([], schema)


def _merge_bars(stores: ServingStores, aggs: DataFrame, as_of_ms: int) -> tuple[DataFrame, DataFrame]:
    """Merge candles and statistics into their tables; returns both tables."""
    candles = bars.candles_from(aggs).withColumn("created_at", ms_to_ts(as_of_ms))
    return upsert_dates(stores.candles, candles, storage.CANDLE_KEY), upsert_dates(stores.stats, bars.stats_from(aggs), storage.STATS_KEY)


def _lake_counts(lake_rows: DataFrame) -> dict:
    return {r["dataset"]: r["rows"] for r in lake_rows.collect()}


def backfill(
    spark: SparkSession, log: DataFrame, stores: ServingStores, lake: str, as_of_ms: int,
    rules: DataFrame | None = None, show_report: bool = True,
) -> BatchResult:
    """Rebuild candles, statistics and profiles from the whole log and merge them."""
    work = new_run_dir(spark, "backfill-work")
    raw = ingest.valid_ticks(ingest.decode_ticks(log))
    raw_rows = write_lake_dataset(raw, f"{lake}/{RAW_TICKS}", "event_time")
    ticks = read_lake_dataset(spark, f"{lake}/{RAW_TICKS}")
    aggs = materialize(bars.bar_aggregates(ticks, defaults.BAR_WIDTHS), f"{work}/bar_aggregates")
    totals = materialize(bars.symbol_totals(ticks), f"{work}/symbol_totals")
    stored_profiles = _stored(spark, stores.profiles, tables.PROFILE_STORE_SCHEMA)
    profiles = bars.profiles_from_totals(totals, stored_profiles, as_of_ms)
    candles, stats = bars.candles_from(aggs), bars.stats_from(aggs)
    merged_candles, merged_stats = _merge_bars(stores, aggs, as_of_ms)
    merged_profiles = stores.profiles.replace(storage.upsert_profiles(stored_profiles, profiles))
    lake_rows = write_lake(spark, lake, candles, stats, profiles, raw_rows=raw_rows)
    report = bars.report_from_totals(totals)
    rows = _lake_counts(lake_rows)
    counts = {
        "valid_ticks": raw_rows,
        "candles_1h": rows["processed/ohlcv_1h"],
        "candles_4h": rows["processed/ohlcv_4h"],
        "stats_1h": rows["processed/market_stats_1h"],
        "stats_4h": rows["processed/market_stats_4h"],
        "profiles": rows["processed/symbol_profiles"],
    }
    if rules is not None:
        # Large-trade rules also match ticks without a usable price, which the lake does not hold.
        counts["alerts_matched"] = alerts.match_alerts(ingest.decode_ticks(log), rules).count()
    if show_report:
        print("Trade report, top symbols by volume")
        bars.top_symbols(report, defaults.TOP_SYMBOLS).show(defaults.TOP_SYMBOLS, truncate=False)
        print("Run counts", counts)
    return BatchResult(merged_candles, merged_stats, merged_profiles, report, lake_rows, counts)


def refresh_cutoff(as_of_ms: int, lookback_minutes: int, align_minutes: int = max(defaults.BAR_WIDTHS)) -> int:
    """as_of - lookback floored to a multiple of the widest bar, so no bar is cut."""
    align = align_minutes * MS_PER_MINUTE
    start = as_of_ms - lookback_minutes * MS_PER_MINUTE
    return start - start % align


def unread(log: DataFrame, raw: DataFrame) -> DataFrame:
    """The log records after the last one of each partition that the raw dataset holds."""
    # One row per topic partition.
    seen = raw.groupBy("partition").agg(F.max("offset").alias("_last"))
    fresh = log.join(F.broadcast(seen), "partition", "left").where(F.col("_last").isNull() | (F.col("offset") > F.col("_last")))
    return fresh.select(*log.columns)


def resume_time(spark: SparkSession, lake: str) -> int | None:
    """Log time in epoch ms from which unread records may exist; None without a lake, to read from the earliest."""
    raw = read_written(spark, f"{lake}/{RAW_TICKS}", RAW_TICK_SCHEMA)
    last = raw.groupBy("partition").agg(F.max("log_ts").alias("last"))
    return last.agg(F.unix_millis(F.min("last"))).first()[0]


def refresh(
    spark: SparkSession, log: DataFrame, stores: ServingStores, lake: str, as_of_ms: int,
    lookback_minutes: int = defaults.LOOKBACK_MINUTES,
) -> BatchResult:
    """Add the unread part of the log to the lake and bring all results up to date.

    ``log`` may be the whole log or start anywhere up to ``resume_time``. Only
    unread records are decoded. Bars are recomputed from the raw lake ticks of the
    days that the new ticks fall on, however late or early those are, and of the
    days from the cutoff on. The lake then equals a backfill's. In the serving
    tables buckets from the cutoff on are replaced and earlier rows stay. Profiles
    are taken from the lake's hourly candles, which hold every timed tick.

    The raw ticks are appended last: a run that fails before has marked nothing
    as read, and the next one does its work again.
    """
    cutoff = refresh_cutoff(as_of_ms, lookback_minutes)
    work = new_run_dir(spark, "refresh-work")
    raw_path = f"{lake}/{RAW_TICKS}"
    raw = read_written(spark, raw_path, RAW_TICK_SCHEMA)
    new = materialize(ingest.valid_ticks(ingest.decode_ticks(unread(log, raw))), f"{work}/new_ticks")
    dated = new.withColumn("date", utc_date("timestamp"))
    days = dated.where("date is not null").select("date").distinct()
    # One row per day, in practice a few.
    touched = [r["date"] for r in days.collect()]
    due = F.col("date").isin(touched) | (F.col("date") >= utc_date(F.lit(cutoff))) if touched else F.col("date") >= utc_date(F.lit(cutoff))
    ticks = raw.where(due).unionByName(dated.select(raw.columns).where(due))
    aggs = materialize(bars.bar_aggregates(ticks, defaults.BAR_WIDTHS), f"{work}/bar_aggregates")

    merged_candles, merged_stats = _merge_bars(stores, aggs.where(F.col("bucket_ms") >= F.lit(cutoff)), as_of_ms)
    rows = write_bars(lake, bars.candles_from(aggs), bars.stats_from(aggs), dynamic=True)
    hourly = read_written(spark, f"{lake}/processed/ohlcv_1h", bars.candles_from(aggs).schema)
    totals = hourly.groupBy("symbol").agg(F.max_by("close", "open_time").alias("last_price"), F.sum("volume").alias("volume_total"))
    stored_profiles = _stored(spark, stores.profiles, tables.PROFILE_STORE_SCHEMA)
    profiles = materialize(bars.profile_change(totals, stored_profiles).select(
        "symbol", "last_price", "volume_total", "price_change_pct", ms_to_ts(as_of_ms).alias("updated_at")
    ), f"{work}/profiles")
    merged_profiles = stores.profiles.replace(storage.upsert_profiles(stored_profiles, profiles))
    rows["processed/symbol_profiles"] = write_profiles(lake, profiles)

    report = bars.report_from_totals(bars.symbol_totals(materialize(ticks.where(F.col("timestamp") >= F.lit(cutoff)), f"{work}/recent")))
    rows[RAW_TICKS] = write_lake_dataset(new, raw_path, "event_time", append=True)
    lake_rows = dataset_rows(spark, rows)
    return BatchResult(merged_candles, merged_stats, merged_profiles, report, lake_rows, rows)


def _run_stores(spark: SparkSession, base: str, name: str) -> tuple[ServingStores, str]:
    run = new_run_dir(spark, name)
    stores = ServingStores.seeded(spark, f"{run}/serving", tables.candle_store(spark, base), tables.profile_store(spark, base))
    return stores, f"{run}/lake"


def batch_backfill(spark: SparkSession, base: str, as_of=defaults.AS_OF) -> DataFrame:
    """Full backfill over the table folder, with its report and counts; returns the candle serving table after the run."""
    stores, lake = _run_stores(spark, base, "backfill")
    result = backfill(spark, tables.tick_log(spark, base), stores, lake, to_epoch_ms(as_of), tables.alert_rules(spark, base))
    return result.candles.select(*RESULT_CANDLE_COLUMNS)


def batch_incremental(spark: SparkSession, base: str, as_of=defaults.AS_OF, lookback_minutes: int = defaults.LOOKBACK_MINUTES) -> DataFrame:
    """Incremental refresh into the stored candle table; returns it after the run."""
    stores, lake = _run_stores(spark, base, "refresh")
    result = refresh(spark, tables.tick_log(spark, base), stores, lake, to_epoch_ms(as_of), lookback_minutes)
    return result.candles.select(*RESULT_CANDLE_COLUMNS)


def run_counts(spark: SparkSession, base: str) -> DataFrame:
    """One row of the counts a backfill reports, without touching the serving tables.

    Alert matches are counted over all decoded ticks, as the alert job makes
    them. The log is decoded once into a work table; the counts then read
    that columnar copy. The seven numbers come back to the driver as one row.
    """
    work = new_run_dir(spark, "counts-work")
    ticks = materialize(decoded(spark, base), f"{work}/decoded")
    good = ingest.valid_ticks(ticks)
    by_width = bars.bar_aggregates(good, defaults.BAR_WIDTHS).groupBy("width_min").count()
    per_width = {r["width_min"]: r["count"] for r in by_width.collect()}
    tick_counts = good.agg(
        F.count(F.lit(1)).alias("valid_ticks"),
        F.count_distinct(F.when(F.col("timestamp").isNotNull(), F.col("symbol"))).alias("profiles"),
    ).first()
    matched = alerts.match_alerts(ticks, tables.alert_rules(spark, base)).count()
    c1, c4 = per_width.get(60, 0), per_width.get(240, 0)
    row = (tick_counts["valid_ticks"], c1, c4, c1, c4, tick_counts["profiles"], matched)
    schema = "valid_ticks long, candles_1h long, candles_4h long, stats_1h long, stats_4h long, profiles long, alerts_matched long"
    return spark.createDataFrame([row], schema)


# Reference SQL (DuckDB) for the batch jobs, with the default as_of and lookback:
# the refresh cutoff is 2026-03-30 20:00 UTC (22:00 floored to 4 hours).

BATCH_BACKFILL_SQL = storage_plans.KEYED_UPSERT_SQL

_SINCE_CUTOFF = '"timestamp" >= 1774900800000'
BATCH_INCREMENTAL_SQL = storage_plans.upsert_sql(
    f"SELECT * FROM ({bars_plans.candles_sql(3_600_000, '1h', _SINCE_CUTOFF)})\nUNION ALL\n"
    f"SELECT * FROM ({bars_plans.candles_sql(14_400_000, '4h', _SINCE_CUTOFF)})"
)

RUN_COUNTS_SQL = f"""SELECT
  (WITH {bars_plans.VALID_TICKS_CTE} SELECT count(*) FROM valid) AS valid_ticks,
  (SELECT count(*) FROM ({bars_plans.OHLCV_1H_SQL})) AS candles_1h,
  (SELECT count(*) FROM ({bars_plans.OHLCV_4H_SQL})) AS candles_4h,
  (SELECT count(*) FROM ({bars_plans.OHLCV_1H_SQL})) AS stats_1h,
  (SELECT count(*) FROM ({bars_plans.OHLCV_4H_SQL})) AS stats_4h,
  (SELECT count(*) FROM ({bars_plans.SYMBOL_PROFILES_SQL})) AS profiles,
  (SELECT count(*) FROM ({alerts_plans.ALERTS_MATCH_SQL})) AS alerts_matched"""
