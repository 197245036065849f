"""Candles, statistics, profiles and the trade report over the whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge import defaults
from tickforge.functions.columns import to_epoch_ms
from tickforge.operators import bars
from tickforge.plans.ingest import VALID_TICKS_CTE, valid
from tickforge.sources import tables
from tickforge.sources.sinks import materialize
from tickforge.workdir import new_run_dir


def ohlcv_1h(spark: SparkSession, base: str) -> DataFrame:
    return bars.candles(valid(spark, base), 60)


def ohlcv_4h(spark: SparkSession, base: str) -> DataFrame:
    return bars.candles(valid(spark, base), 240)


def candle_changes(spark: SparkSession, base: str, width_minutes: int = 60) -> DataFrame:
    return bars.candle_changes(bars.candles(valid(spark, base), width_minutes))


def market_stats_1h(spark: SparkSession, base: str) -> DataFrame:
    return bars.market_stats(valid(spark, base), 60)


def market_stats_4h(spark: SparkSession, base: str) -> DataFrame:
    return bars.market_stats(valid(spark, base), 240)


def vwap(spark: SparkSession, base: str, width_minutes: int = 60) -> DataFrame:
    return bars.vwap(valid(spark, base), width_minutes)


def volatility(spark: SparkSession, base: str, width_minutes: int = 60) -> DataFrame:
    return bars.volatility(valid(spark, base), width_minutes)


def bars_multi_interval(spark: SparkSession, base: str, widths=defaults.BAR_WIDTHS) -> DataFrame:
    """1h and 4h candles in one table, from one shared aggregate."""
    return bars.candles_from(bars.bar_aggregates(valid(spark, base), widths))


def stats_multi_interval(spark: SparkSession, base: str, widths=defaults.BAR_WIDTHS) -> DataFrame:
    return bars.stats_from(bars.bar_aggregates(valid(spark, base), widths))


def bars_sorted(spark: SparkSession, base: str) -> DataFrame:
    # The candles are counted and then ranked; written once, the log is decoded once.
    candles = materialize(bars.candles(valid(spark, base), 60), f"{new_run_dir(spark, 'sorted')}/candles")
    return bars.bars_sorted(candles)


def symbol_profiles(spark: SparkSession, base: str, as_of=defaults.AS_OF) -> DataFrame:
    return bars.symbol_profiles(valid(spark, base), tables.profile_store(spark, base), to_epoch_ms(as_of))


def profile_change(spark: SparkSession, base: str) -> DataFrame:
    totals = bars.symbol_totals(valid(spark, base))
    current = totals.where("timed_ticks > 0").select("symbol", "last_price")
    return bars.profile_change(current, tables.profile_store(spark, base)).select(
        "symbol", "last_price", "old_price", "price_change_pct"
    )


def symbol_report(spark: SparkSession, base: str) -> DataFrame:
    return bars.symbol_report(valid(spark, base))


def top_symbols(spark: SparkSession, base: str, n: int = defaults.TOP_SYMBOLS) -> DataFrame:
    return bars.top_symbols(bars.symbol_report(valid(spark, base)), n)


# Reference SQL (DuckDB) for the bar queries. Rounding goes through a decimal
# so that halves round away from zero on the decimal value, as in Spark.


def _bars_cte(width_ms: int, tick_filter: str = "TRUE") -> str:
    return VALID_TICKS_CTE + f""",
bars AS (
  SELECT symbol, ("timestamp" // {width_ms}) * {width_ms} AS b,
    arg_min(price, ("timestamp", "partition", "offset")) AS "open",
    arg_max(price, ("timestamp", "partition", "offset")) AS "close",
    max(price) AS high, min(price) AS low, sum(volume) AS volume, count(*) AS trade_count,
    avg(price) AS avg_price, sum(price * volume) AS pv, stddev_samp(price) AS sd
  FROM valid WHERE "timestamp" IS NOT NULL AND {tick_filter} GROUP BY 1, 2
)"""


def _round(expr: str, scale: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 12)), {scale}) AS DOUBLE)"


def candles_sql(width_ms: int, label: str, tick_filter: str = "TRUE") -> str:
    return f"""WITH {_bars_cte(width_ms, tick_filter)}
SELECT symbol, '{label}' AS "interval", epoch_ms(b) AS open_time, epoch_ms(b + {width_ms}) AS close_time,
  "open", high, low, "close", volume, trade_count, avg_price,
  {_round('(high - low) / nullif(low, 0) * 100', 4)} AS high_low_pct,
  {_round('("close" - "open") / nullif("open", 0) * 100', 4)} AS close_change_pct
FROM bars"""


def _stats_sql(width_ms: int, label: str) -> str:
    return f"""WITH {_bars_cte(width_ms)}
SELECT symbol, '{label}' AS window_label, epoch_ms(b) AS window_start, epoch_ms(b + {width_ms}) AS window_end,
  {_round('pv / nullif(volume, 0)', 4)} AS vwap, avg_price, high AS max_price, low AS min_price,
  volume AS total_volume, trade_count,
  {_round('sd / nullif(avg_price, 0) * 100', 4)} AS volatility
FROM bars"""


OHLCV_1H_SQL = candles_sql(3_600_000, "1h")
OHLCV_4H_SQL = candles_sql(14_400_000, "4h")
MARKET_STATS_1H_SQL = _stats_sql(3_600_000, "1h")
MARKET_STATS_4H_SQL = _stats_sql(14_400_000, "4h")
BARS_MULTI_INTERVAL_SQL = f"SELECT * FROM ({OHLCV_1H_SQL})\nUNION ALL\nSELECT * FROM ({OHLCV_4H_SQL})"
STATS_MULTI_INTERVAL_SQL = f"SELECT * FROM ({MARKET_STATS_1H_SQL})\nUNION ALL\nSELECT * FROM ({MARKET_STATS_4H_SQL})"
CANDLE_CHANGES_SQL = f"""SELECT symbol, "interval", open_time, high_low_pct, close_change_pct FROM ({OHLCV_1H_SQL})"""
VWAP_SQL = f"""SELECT symbol, window_start AS bucket_start, vwap FROM ({MARKET_STATS_1H_SQL})"""
VOLATILITY_SQL = f"""SELECT symbol, window_start AS bucket_start, volatility FROM ({MARKET_STATS_1H_SQL})"""
BARS_SORTED_SQL = f"""SELECT row_number() OVER (ORDER BY symbol COLLATE "C", open_time) AS position,
  symbol, open_time, "open", high, low, "close", volume, trade_count FROM ({OHLCV_1H_SQL})"""

SYMBOL_REPORT_SQL = f"""WITH {VALID_TICKS_CTE}
SELECT symbol, count(*) AS total_trades, {_round('avg(price)', 4)} AS avg_price,
  {_round('sum(volume)', 2)} AS total_volume, min(event_time) AS earliest_record, max(event_time) AS latest_record
FROM valid GROUP BY symbol"""

TOP_SYMBOLS_SQL = f"""SELECT row_number() OVER (ORDER BY total_volume DESC NULLS LAST, symbol COLLATE "C") AS position,
  symbol, total_trades, avg_price, total_volume
FROM ({SYMBOL_REPORT_SQL}) ORDER BY position LIMIT 20"""

PROFILE_CHANGE_SQL = f"""WITH {VALID_TICKS_CTE},
last AS (
  SELECT symbol, arg_max(price, ("timestamp", "partition", "offset")) AS last_price, sum(volume) AS volume_total
  FROM valid WHERE "timestamp" IS NOT NULL GROUP BY symbol
)
SELECT l.symbol, l.last_price, p.last_price AS old_price,
  CASE WHEN p.last_price IS NULL OR p.last_price = 0 THEN 0.0
       ELSE {_round('(l.last_price - p.last_price) / p.last_price * 100', 4)} END AS price_change_pct
FROM last l LEFT JOIN profile_store p ON l.symbol = p.symbol"""

SYMBOL_PROFILES_SQL = f"""WITH {VALID_TICKS_CTE},
last AS (
  SELECT symbol, arg_max(price, ("timestamp", "partition", "offset")) AS last_price, sum(volume) AS volume_total
  FROM valid WHERE "timestamp" IS NOT NULL GROUP BY symbol
)
SELECT l.symbol, l.last_price, l.volume_total,
  CASE WHEN p.last_price IS NULL OR p.last_price = 0 THEN 0.0
       ELSE {_round('(l.last_price - p.last_price) / p.last_price * 100', 4)} END AS price_change_pct,
  TIMESTAMP '2026-03-31 00:00:00' AS updated_at
FROM last l LEFT JOIN profile_store p ON l.symbol = p.symbol"""
