"""Market points and the chart series read from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge import defaults
from tickforge.functions.columns import MS_PER_MINUTE, to_epoch_ms
from tickforge.operators import series
from tickforge.plans.ingest import VALID_TICKS_CTE, valid
from tickforge.sources.sinks import exists, materialize
from tickforge.sources.tables import table_path
from tickforge.streaming import streams
from tickforge.workdir import new_run_dir


def market_points_of(ticks: DataFrame) -> DataFrame:
    return series.dedup_points(ticks)


def points_between(spark: SparkSession, base: str, start_ms: int, end_ms: int) -> DataFrame:
    """The market points of [start_ms, end_ms).

    They come from the point table ``market_points`` of the folder, of which only
    the days and row groups in question are read. A folder without one has
    them derived from the tick log.
    """
    stored = table_path(base, "market_points")
    if exists(spark, stored):
        return streams.read_points(spark, stored, start_ms, end_ms)
    points = market_points_of(valid(spark, base))
    return points.where((F.col("event_ms") >= F.lit(start_ms)) & (F.col("event_ms") < F.lit(end_ms)))


def _recent(spark: SparkSession, base: str, as_of, lookback_ms: int) -> DataFrame:
    return points_between(spark, base, to_epoch_ms(as_of) - lookback_ms, to_epoch_ms(as_of))


def _stored_minutes(spark: SparkSession, base: str, as_of, lookback_ms: int, step_ms: int = defaults.SERIES_STEP_MS) -> DataFrame | None:
    """The folder's minute history, if it has one and it can answer for these limits."""
    end, stored = to_epoch_ms(as_of), table_path(base, "market_minutes")
    if step_ms != MS_PER_MINUTE or end % MS_PER_MINUTE or lookback_ms % MS_PER_MINUTE or not exists(spark, stored):
        return None
    return streams.read_minutes(spark, stored, end - lookback_ms, end)


def points_dedup(spark: SparkSession, base: str) -> DataFrame:
    return market_points_of(valid(spark, base)).select("symbol", "event_time", "price", "volume")


def market_points(spark: SparkSession, base: str) -> DataFrame:
    """Write the valid ticks of the log to a new point table and return its points."""
    table = f"{new_run_dir(spark, 'points')}/market_points.parquet"
    streams.write_points(valid(spark, base), table)
    return streams.read_market_points(spark, table)


def series_scan(spark, base, as_of=defaults.AS_OF, lookback_ms=defaults.SERIES_LOOKBACK_MS, field="price", symbol=None) -> DataFrame:
    return series.series_scan(_recent(spark, base, as_of, lookback_ms), to_epoch_ms(as_of), lookback_ms, field, symbol)


def downsample_last(spark, base, as_of=defaults.AS_OF, lookback_ms=defaults.SERIES_LOOKBACK_MS, step_ms=defaults.SERIES_STEP_MS) -> DataFrame:
    minutes = _stored_minutes(spark, base, as_of, lookback_ms, step_ms)
    if minutes is not None:
        return series.last_of_minutes(minutes, to_epoch_ms(as_of), lookback_ms)
    return series.downsample_last(_recent(spark, base, as_of, lookback_ms), to_epoch_ms(as_of), lookback_ms, step_ms)


def price_history(spark, base, as_of=defaults.AS_OF, lookback_ms=defaults.SERIES_LOOKBACK_MS, symbol=None) -> DataFrame:
    minutes = _stored_minutes(spark, base, as_of, lookback_ms)
    if minutes is not None:
        return series.history_of_minutes(minutes, to_epoch_ms(as_of), lookback_ms, symbol)
    return series.price_history(_recent(spark, base, as_of, lookback_ms), to_epoch_ms(as_of), lookback_ms, defaults.SERIES_STEP_MS, symbol)


def sparkline(spark, base, as_of=defaults.AS_OF, lookback_ms=defaults.SERIES_LOOKBACK_MS) -> DataFrame:
    return series.sparkline(downsample_last(spark, base, as_of, lookback_ms))


def latest_price(spark, base, as_of=defaults.AS_OF, lookback_ms=defaults.LATEST_LOOKBACK_MS, symbol=None) -> DataFrame:
    return series.latest_price(_recent(spark, base, as_of, lookback_ms), to_epoch_ms(as_of), lookback_ms, symbol)


def active_symbols(spark, base, as_of=defaults.AS_OF, lookback_ms=defaults.SERIES_LOOKBACK_MS) -> DataFrame:
    return series.active_symbols(_recent(spark, base, as_of, lookback_ms), to_epoch_ms(as_of), lookback_ms)


def series_index(spark, base, as_of=defaults.AS_OF) -> DataFrame:
    return series.series_index(price_history(spark, base, as_of)).select("symbol", "bucket_time", "real_price", "idx")


def series_tail(spark, base, n: int = defaults.CHART_BUFFER, as_of=defaults.AS_OF) -> DataFrame:
    return series.series_tail(series_index(spark, base, as_of), n)


def series_scrub(spark, base, i: int = 0, as_of=defaults.AS_OF) -> DataFrame:
    return series.series_scrub(series_index(spark, base, as_of), i, defaults.SCRUB_SPAN)


def range_stats(spark, base, minutes: int = defaults.CHART_RANGE_MINUTES, as_of=defaults.AS_OF) -> DataFrame:
    tail = series.series_tail(series_index(spark, base, as_of), minutes * defaults.POINTS_PER_MINUTE)
    return series.range_stats(tail)


def default_live_until(as_of) -> int:
    """One minute of live polling after as_of unless a caller says otherwise."""
    return to_epoch_ms(as_of) + 60_000


def series_merge(spark, base, as_of=defaults.AS_OF, live_until=None, symbol=None, buffer: int = defaults.CHART_BUFFER) -> DataFrame:
    as_of_ms = to_epoch_ms(as_of)
    until_ms = default_live_until(as_of) if live_until is None else to_epoch_ms(live_until)
    # History and live updates both read these points, so they are computed once.
    recent = points_between(spark, base, as_of_ms - defaults.SERIES_LOOKBACK_MS, max(as_of_ms, until_ms) + 1)
    points = materialize(recent, f"{new_run_dir(spark, 'chart')}/points")
    history = series.price_history(points, as_of_ms, defaults.SERIES_LOOKBACK_MS, defaults.SERIES_STEP_MS, symbol)
    if symbol is not None:
        points = points.where(F.col("symbol") == F.upper(F.lit(symbol)))
    live = series.live_updates(points, as_of_ms, until_ms, defaults.POLL_MS, defaults.LATEST_LOOKBACK_MS)
    return series.series_merge(history, live, buffer)


# Reference SQL (DuckDB) for the series queries, with the default as_of
# (2026-03-31 00:00 UTC, epoch ms 1774915200000) and windows.

_AS_OF_MS = 1_774_915_200_000

POINTS_CTE = VALID_TICKS_CTE + """,
points AS (
  SELECT symbol, "timestamp" AS ms, event_time,
    arg_max_null(price, ("partition", "offset")) AS price, arg_max_null(volume, ("partition", "offset")) AS volume
  FROM valid WHERE "timestamp" IS NOT NULL GROUP BY symbol, "timestamp", event_time
)"""


def _window_cte(lookback_ms: int, step_ms: int = 60_000) -> str:
    return POINTS_CTE + f""",
win AS (
  SELECT *, (ms // {step_ms}) * {step_ms} AS b, least((ms // {step_ms}) * {step_ms} + {step_ms}, {_AS_OF_MS}) AS label
  FROM points WHERE ms >= {_AS_OF_MS - lookback_ms} AND ms < {_AS_OF_MS}
)"""


def _round(expr: str, scale: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 12)), {scale}) AS DOUBLE)"


POINTS_DEDUP_SQL = f"WITH {POINTS_CTE} SELECT symbol, event_time, price, volume FROM points"
MARKET_POINTS_SQL = f"WITH {POINTS_CTE} SELECT 'market_data' AS measurement, symbol, event_time, price, volume FROM points"
STREAM_MINUTES_SQL = f"""WITH {POINTS_CTE}
SELECT symbol, epoch_ms((ms // 60000) * 60000) AS minute, count(*) AS points, arg_max(price, ms) AS last_price, max(price) AS high,
  min(price) AS low, avg(price) AS mean_price, sum(volume) AS volume
FROM points GROUP BY symbol, ms // 60000"""
SERIES_SCAN_SQL = f"""WITH {_window_cte(7_200_000)}
SELECT symbol, event_time, 'price' AS field, price AS value FROM win WHERE price IS NOT NULL"""
ACTIVE_SYMBOLS_SQL = f"WITH {_window_cte(7_200_000)} SELECT DISTINCT symbol FROM win"
DOWNSAMPLE_LAST_SQL = f"""WITH {_window_cte(7_200_000)}
SELECT symbol, epoch_ms(label) AS time, arg_max(price, ms) AS price FROM win GROUP BY symbol, b, label"""
PRICE_HISTORY_SQL = f"""WITH {_window_cte(7_200_000)}
SELECT symbol, epoch_ms(label) AS bucket_time, strftime(epoch_ms(label), '%H:%M:%S') AS time,
  {_round('avg(price)', 2)} AS real_price, {_round('avg(price)', 2)} AS predicted_price
FROM win GROUP BY symbol, b, label"""
SPARKLINE_SQL = f"""SELECT symbol, list(price ORDER BY time) AS sparkline FROM ({DOWNSAMPLE_LAST_SQL}) GROUP BY symbol"""
LATEST_PRICE_SQL = f"""WITH {_window_cte(10_000)}
SELECT symbol, epoch_ms(max(ms)) AS event_time, strftime(epoch_ms(max(ms)), '%H:%M:%S') AS time,
  {_round('arg_max(price, ms)', 2)} AS real_price, {_round('arg_max(price, ms)', 2)} AS predicted_price
FROM win GROUP BY symbol"""
SERIES_INDEX_SQL = f"""SELECT symbol, bucket_time, real_price,
  row_number() OVER (PARTITION BY symbol ORDER BY bucket_time) - 1 AS idx FROM ({PRICE_HISTORY_SQL})"""
SERIES_TAIL_SQL = f"""SELECT symbol, bucket_time, real_price, idx FROM ({SERIES_INDEX_SQL})
QUALIFY idx >= count(*) OVER (PARTITION BY symbol) - 2000"""
SERIES_SCRUB_SQL = f"""SELECT symbol, bucket_time, idx, real_price,
  max(CASE WHEN idx = 0 THEN real_price END) OVER (PARTITION BY symbol) AS price_at_i
FROM ({SERIES_INDEX_SQL}) WHERE idx BETWEEN 0 AND 0"""
RANGE_STATS_SQL = f"""WITH t AS (
  SELECT * FROM ({SERIES_INDEX_SQL}) QUALIFY idx >= count(*) OVER (PARTITION BY symbol) - 1800
)
SELECT symbol, max(nullif(real_price, 0)) AS high, min(nullif(real_price, 0)) AS low,
  arg_max(real_price, idx) AS current_price, count(*) AS point_count,
  CASE WHEN count(*) < 2 THEN 0.0
       ELSE (arg_max(real_price, idx) - arg_min(real_price, idx)) / nullif(arg_min(real_price, idx), 0) * 100 END AS change_pct
FROM t GROUP BY symbol"""
FORECAST_SERIES_SQL = f"SELECT symbol, bucket_time, real_price, predicted_price FROM ({PRICE_HISTORY_SQL})"
STREAM_LATEST_PRICE_SQL = f"""WITH {POINTS_CTE}
SELECT symbol, epoch_ms(max(ms)) AS event_time, strftime(epoch_ms(max(ms)), '%H:%M:%S') AS time,
  {_round('arg_max(price, ms)', 2)} AS real_price, {_round('arg_max(price, ms)', 2)} AS predicted_price
FROM points GROUP BY symbol"""
