"""Serving-table merges, appends, checks and the lake write, over a table folder.

Jobs that change a table write the new version under the session's
checkpoint folder (a fresh run folder each call) and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge import defaults
from tickforge.functions.columns import ms_to_ts, to_epoch_ms, ts_to_ms, utc_date
from tickforge.operators import bars, definitions, storage
from tickforge.plans import bars as bars_plans
from tickforge.plans.ingest import valid
from tickforge.sources import tables
from tickforge.sources.dated import KEPT_VERSIONS, DatedTable
from tickforge.sources.sinks import ServingTable, exists, materialize, read_lake_dataset, write_lake_dataset
from tickforge.streaming import streams
from tickforge.workdir import new_run_dir


CANDLE_TABLE_SCHEMA = (
    "id long, symbol string, interval string, open_time timestamp, close_time timestamp, open double, high double, low double, "
    "close double, volume double, trade_count long, avg_price double, created_at timestamp, first_in int, written_in int"
)


def candle_table(spark: SparkSession, location: str, stored: DataFrame | None = None, keep: int = KEPT_VERSIONS) -> DatedTable:
    """The candle serving table; ``stored`` holds what an earlier system left and becomes its first version."""
    table = DatedTable(spark, location, CANDLE_TABLE_SCHEMA, "open_time", keep)
    if stored is not None and not table.versions():
        table.publish(storage.latest_stored(stored, storage.CANDLE_KEY))
    return table


def upsert_dates(table: DatedTable, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge ``new`` into a dated table, of which only the dates that occur in ``new`` are read and written.

    Returns the whole table after the merge; ``origin`` is 'new' for the merged rows, else 'stored'.
    ``new`` is computed twice, so it should be a written table.
    """
    # One row per day.
    dates = [row[0] for row in new.select(utc_date(ts_to_ms(table.time))).distinct().collect()]
    version = table.publish(storage.merge_rows(table.read(dates=dates), new, key))
    return table.read(version).withColumn("origin", F.when(F.col("written_in") == version, "new").otherwise("stored"))


def keyed_upsert(spark: SparkSession, base: str, as_of=defaults.AS_OF) -> DataFrame:
    """Merge fresh 1h and 4h candles into the stored candle table and write the dates they fall on."""
    run = new_run_dir(spark, "candles")
    aggs = materialize(bars.bar_aggregates(valid(spark, base), defaults.BAR_WIDTHS), f"{run}/bar_aggregates")
    new = bars.candles_from(aggs).withColumn("created_at", ms_to_ts(to_epoch_ms(as_of)))
    merged = upsert_dates(candle_table(spark, f"{run}/table", tables.candle_store(spark, base)), new, storage.CANDLE_KEY)
    return merged.select(*storage.CANDLE_SERVING_COLUMNS, "origin")


def profile_upsert(spark: SparkSession, base: str, as_of=defaults.AS_OF) -> DataFrame:
    stored = tables.profile_store(spark, base)
    fresh = bars.symbol_profiles(valid(spark, base), stored, to_epoch_ms(as_of))
    table = ServingTable(spark, new_run_dir(spark, "profiles"), seed=stored)
    merged = table.replace(storage.upsert_profiles(table.read(), fresh))
    return merged.select("symbol", "last_price", "volume_total", "price_change_pct", "updated_at", "origin")


def append_candles(spark: SparkSession, new: DataFrame, location: str, stored: DataFrame | None = None) -> DataFrame:
    """Append candles to the table at ``location``, creating it when missing; returns the whole table.

    No key is checked and nothing is rewritten. ``stored`` holds rows that an
    earlier table left elsewhere.
    """
    columns = ["symbol", "interval", "open_time", "open", "high", "low", "close", "volume", "trade_count"]
    if stored is None:
        stored = spark.createDataFrame([], tables.CANDLE_STORE_SCHEMA)
    rows = storage.append_rows(stored.limit(0), new, columns)
    rows.write.mode("append").parquet(location)
    old = storage.append_rows(stored, new.limit(0), columns)
    return old.unionByName(spark.read.schema(rows.schema).parquet(location))


def serving_append(spark: SparkSession, base: str) -> DataFrame:
    """Append fresh candles to the candle table as they are (no key check)."""
    new = bars.candles_from(bars.bar_aggregates(valid(spark, base), defaults.BAR_WIDTHS))
    stored = tables.candle_store(spark, base) if exists(spark, tables.table_path(base, "candle_store")) else None
    return append_candles(spark, new, f"{new_run_dir(spark, 'candles')}/appended", stored)


def merge_points(table: DatedTable) -> DataFrame:
    """Merge a point table's small files and remove those that were replaced.

    Live ingest may go on meanwhile, and readers see every point once at any time. Returns one
    row per date with points: their number and times, and its files before and after.
    """
    spark, before = table.spark, table.files()
    version = table.merge(["symbol", "timestamp"], everything=True)
    table.remove_old(keep=1)
    after = table.files(version)
    counts = [(date, count, after[date][0]) for date, (count, _) in before.items()]
    files = spark.createDataFrame(counts, "day string, files_before long, files_after long")
    points = streams.read_points(spark, table.location).groupBy(utc_date("event_ms").alias("date")).agg(
        F.count(F.lit(1)).alias("points"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")
    )
    return points.join(F.broadcast(files), F.col("date").cast("string") == F.col("day")).drop("day")


class Conformed(NamedTuple):
    valid: DataFrame
    rejected: DataFrame


def conform(spark: SparkSession, base: str, as_of=defaults.AS_OF) -> Conformed:
    checked = storage.conform_candles(tables.candle_store(spark, base), to_epoch_ms(as_of))
    return Conformed(checked.where("valid"), checked.where("not valid"))


def table_conform(spark: SparkSession, base: str, as_of=defaults.AS_OF) -> DataFrame:
    return storage.conform_candles(tables.candle_store(spark, base), to_epoch_ms(as_of))


def serving_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The rows of the four serving tables; the statistics are those of the whole log."""
    stats = bars.stats_from(bars.bar_aggregates(valid(spark, base), defaults.BAR_WIDTHS))
    return {"candles": tables.candle_store(spark, base), "stats": stats, "profiles": tables.profile_store(spark, base), "alerts": tables.alert_rules(spark, base)}


def deliver_conforming(spark: SparkSession, base: str, as_of=defaults.AS_OF) -> dict[str, Conformed]:
    """The valid and the rejected rows of each serving table, with defaults filled."""
    return {name: Conformed(*definitions.conform_rows(rows, definitions.SERVING_TABLES[name], to_epoch_ms(as_of))) for name, rows in serving_tables(spark, base).items()}


def definition_checks(spark: SparkSession, base: str) -> DataFrame:
    """How many rows of each serving table break each rule of its definition."""
    checked = [
        definitions.check_rows(rows, definitions.SERVING_TABLES[name]).select(F.lit(name).alias("table_name"), "*")
        for name, rows in serving_tables(spark, base).items()
    ]
    return reduce(DataFrame.unionByName, checked)


LAKE_DATASETS = (
    "raw/kafka_prices",
    "processed/ohlcv_1h",
    "processed/ohlcv_4h",
    "processed/market_stats_1h",
    "processed/market_stats_4h",
    "processed/symbol_profiles",
)


def write_bars(lake: str, candles: DataFrame, stats: DataFrame, dynamic: bool = False) -> dict[str, int]:
    """Write the candle and statistics datasets; ``dynamic`` replaces only the days present. Returns their row counts."""
    rows = {}
    for label in ("1h", "4h"):
        for name, df, time in (("ohlcv", candles.where(F.col("interval") == label), "open_time"), ("market_stats", stats.where(F.col("window_label") == label), "window_start")):
            rows[f"processed/{name}_{label}"] = write_lake_dataset(df, f"{lake}/processed/{name}_{label}", time, dynamic=dynamic, cluster=True)
    return rows


def write_profiles(lake: str, profiles: DataFrame) -> int:
    """Replace the profile dataset, which holds the current profile of every symbol."""
    return write_lake_dataset(profiles, f"{lake}/processed/symbol_profiles", "updated_at", cluster=True)


def dataset_rows(spark: SparkSession, rows: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(name, rows[name]) for name in LAKE_DATASETS], "dataset string, rows long")


def write_lake(spark: SparkSession, lake: str, candles: DataFrame, stats: DataFrame, profiles: DataFrame, raw_rows: int) -> DataFrame:
    """Write the datasets made from the raw ticks, of which ``raw_rows`` were written already; one row per dataset."""
    rows = {"raw/kafka_prices": raw_rows, **write_bars(lake, candles, stats)}
    rows["processed/symbol_profiles"] = write_profiles(lake, profiles)
    return dataset_rows(spark, rows)


def lake_write(spark: SparkSession, base: str, as_of=defaults.AS_OF) -> DataFrame:
    """Write the six lake datasets; the log is decoded once, into the raw dataset."""
    lake = new_run_dir(spark, "lake")
    raw_rows = write_lake_dataset(valid(spark, base), f"{lake}/raw/kafka_prices", "event_time")
    ticks = read_lake_dataset(spark, f"{lake}/raw/kafka_prices")
    work = new_run_dir(spark, "lake-work")
    aggs = materialize(bars.bar_aggregates(ticks, defaults.BAR_WIDTHS), f"{work}/bar_aggregates")
    profiles = bars.symbol_profiles(ticks, tables.profile_store(spark, base), to_epoch_ms(as_of))
    return write_lake(spark, lake, bars.candles_from(aggs), bars.stats_from(aggs), profiles, raw_rows=raw_rows)


# Reference SQL (DuckDB) for the serving-table queries.

TABLE_CONFORM_SQL = """SELECT id, symbol, "interval", open_time,
  coalesce(created_at, TIMESTAMPTZ '2026-03-31 00:00:00+00') AS created_at, reason IS NULL AS valid, reason
FROM (
  SELECT *, CASE
    WHEN symbol IS NULL OR "interval" IS NULL OR open_time IS NULL THEN 'null_key'
    WHEN length(symbol) > 20 OR length("interval") > 5 THEN 'too_long'
    WHEN count(*) OVER (PARTITION BY symbol, "interval", open_time) > 1 THEN 'duplicate_key' END AS reason
  FROM candle_store)"""


def upsert_sql(new_sql: str) -> str:
    cols = 'symbol, "interval", open_time, close_time, "open", high, low, "close", volume, trade_count, avg_price'
    return f"""WITH new AS ({new_sql}),
stored AS (
  SELECT * FROM candle_store
  QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY created_at DESC NULLS LAST, id DESC) = 1
)
SELECT {cols}, 'new' AS origin FROM new
UNION ALL
SELECT {cols}, 'stored' AS origin FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.symbol = s.symbol AND n."interval" = s."interval" AND n.open_time = s.open_time)"""


KEYED_UPSERT_SQL = upsert_sql(bars_plans.BARS_MULTI_INTERVAL_SQL)
SERVING_APPEND_SQL = f"""SELECT id, symbol, "interval", open_time, "open", high, low, "close", volume, trade_count, 'stored' AS origin
FROM candle_store
UNION ALL
SELECT NULL::BIGINT, symbol, "interval", open_time, "open", high, low, "close", volume, trade_count, 'new'
FROM ({bars_plans.BARS_MULTI_INTERVAL_SQL})"""
PROFILE_UPSERT_SQL = f"""WITH new AS ({bars_plans.SYMBOL_PROFILES_SQL})
SELECT symbol, last_price, volume_total, price_change_pct, updated_at, 'new' AS origin FROM new
UNION ALL
SELECT symbol, last_price, volume_total, price_change_pct, updated_at, 'stored' FROM profile_store
WHERE symbol NOT IN (SELECT symbol FROM new)"""
LAKE_WRITE_SQL = f"""SELECT 'raw/kafka_prices' AS dataset, (WITH {bars_plans.VALID_TICKS_CTE} SELECT count(*) FROM valid) AS rows
UNION ALL SELECT 'processed/ohlcv_1h', (SELECT count(*) FROM ({bars_plans.OHLCV_1H_SQL}))
UNION ALL SELECT 'processed/ohlcv_4h', (SELECT count(*) FROM ({bars_plans.OHLCV_4H_SQL}))
UNION ALL SELECT 'processed/market_stats_1h', (SELECT count(*) FROM ({bars_plans.OHLCV_1H_SQL}))
UNION ALL SELECT 'processed/market_stats_4h', (SELECT count(*) FROM ({bars_plans.OHLCV_4H_SQL}))
UNION ALL SELECT 'processed/symbol_profiles', (SELECT count(*) FROM ({bars_plans.SYMBOL_PROFILES_SQL}))"""


def _definition_sql(table: str, source: str, required: tuple, lengths: dict, key: tuple = ()) -> str:
    quoted = ", ".join(f'"{name}"' for name in key)
    rows = [("not_null", name, f'"{name}" IS NULL') for name in required]
    rows += [("max_length", name, f'length("{name}") > {longest}') for name, longest in lengths.items()]
    rows += [("unique", ", ".join(key), f"repeats > 1 AND ({quoted}) IS NOT NULL AND " + " AND ".join(f'"{name}" IS NOT NULL' for name in key))] if key else []
    counted = f"SELECT *, count(*) OVER (PARTITION BY {quoted}) AS repeats FROM {source}" if key else f"SELECT * FROM {source}"
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, '{name}' AS column_name, count(*) AS rows_checked, count(*) FILTER ({failed}) AS violations FROM ({counted})"
        for rule, name, failed in rows
    )


DEFINITION_CHECKS_SQL = "\nUNION ALL\n".join((
    _definition_sql("candles", "candle_store", ("symbol", "interval", "open_time"), {"symbol": 20, "interval": 5}, ("symbol", "interval", "open_time")),
    _definition_sql("stats", f"({bars_plans.STATS_MULTI_INTERVAL_SQL})", ("symbol", "window_label", "window_start"), {"symbol": 20, "window_label": 5}, ("symbol", "window_label", "window_start")),
    _definition_sql("profiles", "profile_store", ("symbol",), {"symbol": 20}, ("symbol",)),
    _definition_sql("alerts", "alert_rules", ("symbol", "alert_type", "condition"), {"symbol": 20, "alert_type": 20, "condition": 10}),
))
