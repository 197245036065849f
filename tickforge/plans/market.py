"""The market board and coin detail views over the tick log."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge import defaults
from tickforge.operators import ingest, market, series
from tickforge.plans import series as series_plans
from tickforge.sources import tables
from tickforge.sources.log import append_records
from tickforge.streaming import streams
from tickforge.workdir import new_run_dir


def market_summary(spark, base, as_of=defaults.AS_OF, lookback_ms=defaults.SERIES_LOOKBACK_MS) -> DataFrame:
    return market.summary(series_plans.sparkline(spark, base, as_of, lookback_ms))


def market_breadth(spark, base, as_of=defaults.AS_OF, lookback_ms=defaults.SERIES_LOOKBACK_MS) -> DataFrame:
    return market.breadth(market_summary(spark, base, as_of, lookback_ms))


def market_search(spark, base, text: str = "", as_of=defaults.AS_OF) -> DataFrame:
    return market.search(market_summary(spark, base, as_of), text).select("id", "name", "symbol", "current_price", "price_change_pct")


def market_sorted(spark, base, column: str = "current_price", direction: str = "desc", as_of=defaults.AS_OF) -> DataFrame:
    return market.sort(market_summary(spark, base, as_of), column, direction)


def market_page(spark, base, text: str = "", column: str = "current_price", direction: str = "desc", page: int = 0, as_of=defaults.AS_OF) -> DataFrame:
    return market.page(market_summary(spark, base, as_of), text, column, direction, page, defaults.BOARD_PAGE_SIZE)


def market_labels(spark, base, as_of=defaults.AS_OF) -> DataFrame:
    return market.labels(market_summary(spark, base, as_of)).select("id", "price_text", "change_text", "initial", "direction")


def market_board(spark, base, text: str = "", column: str = "current_price", direction: str = "desc", page: int = 0, as_of=defaults.AS_OF) -> DataFrame:
    rows = market_page(spark, base, text, column, direction, page, as_of)
    return market.labels(rows).select(
        "position", "id", "name", "current_price", "price_change_pct", "price_text", "change_text", "initial", "direction"
    )


class Overview(NamedTuple):
    board: DataFrame
    breadth: DataFrame


def overview(spark, base, as_of=defaults.AS_OF, lookback_ms=defaults.SERIES_LOOKBACK_MS) -> Overview:
    """The home page: board rows with sparklines and the breadth over the same rows."""
    board = market_summary(spark, base, as_of, lookback_ms)
    return Overview(board, market.breadth(board))


def market_overview(spark, base, as_of=defaults.AS_OF, lookback_ms=defaults.SERIES_LOOKBACK_MS) -> DataFrame:
    return overview(spark, base, as_of, lookback_ms).board


def board_from_frames(spark, log: DataFrame, frames: DataFrame, watch: DataFrame, location: str, as_of, lookback_ms: int) -> Overview:
    """Take exchange frames through the log and the point table to the board.

    The tracked trades of ``frames`` are appended to a log under ``location``, in
    partitions after those of ``log`` and in order of arrival (then price), so that
    they count as written later. The points of both logs are stored, and the board
    reads the stored points only.
    """
    trades = ingest.encode_ticks(ingest.watchlist(ingest.normalize_trades(frames), watch), "received_at", "price")
    last = log.agg(F.max("partition")).first()[0]
    appended = append_records(
        trades.orderBy("received_at", "price"), f"{location}/appended_log.parquet", time="received_at", first_partition=0 if last is None else last + 1,
    )
    for part in (log, appended):
        streams.write_points(ingest.valid_ticks(ingest.decode_ticks(part)), f"{location}/market_points.parquet")
    return overview(spark, location, as_of, lookback_ms)


def frames_to_board(spark, base, as_of="2026-03-30T16:00:00Z", lookback_ms=defaults.SERIES_LOOKBACK_MS) -> DataFrame:
    """The market board after the raw exchange frames have been taken in."""
    log, frames, watch = tables.tick_log(spark, base), tables.trade_frames(spark, base), tables.symbol_watch(spark, base)
    result = board_from_frames(spark, log, frames, watch, new_run_dir(spark, "frames"), as_of, lookback_ms)
    print("Market breadth", result.breadth.first().asDict())
    return result.board


class CoinDetail(NamedTuple):
    points: DataFrame
    range_stats: DataFrame
    latest: DataFrame


# The hot symbol of the tick log, used when the caller names no coin.
DEFAULT_COIN = "ORBXUSDT"


def detail(spark, base, symbol: str = DEFAULT_COIN, as_of=defaults.AS_OF, live_until=None, minutes: int = defaults.CHART_RANGE_MINUTES) -> CoinDetail:
    """One coin's chart: history plus live points, trimmed to the range, with statistics."""
    merged = series_plans.series_merge(spark, base, as_of, live_until, symbol)
    shown = series.series_tail(merged, minutes * defaults.POINTS_PER_MINUTE)
    stats = series.range_stats(shown)
    latest = series_plans.latest_price(spark, base, as_of, defaults.LATEST_LOOKBACK_MS, symbol)
    return CoinDetail(shown, stats, latest)


def coin_detail(spark, base, symbol: str = DEFAULT_COIN, as_of=defaults.AS_OF, live_until=None, minutes: int = defaults.CHART_RANGE_MINUTES) -> DataFrame:
    return detail(spark, base, symbol, as_of, live_until, minutes).points


# Reference SQL (DuckDB) for the board queries, with the default window,
# an empty search text and the default order (current_price, descending).

MARKET_SUMMARY_SQL = f"""SELECT symbol AS id, replace(symbol, 'USDT', '') AS name, lower(symbol) AS symbol,
  CAST(round(CAST(sparkline[-1] AS DECIMAL(38, 12)), 2) AS DOUBLE) AS current_price,
  CASE WHEN sparkline[1] > 0 THEN (sparkline[-1] - sparkline[1]) / sparkline[1] * 100 ELSE 0.0 END AS price_change_pct,
  sparkline
FROM ({series_plans.SPARKLINE_SQL})"""
MARKET_OVERVIEW_SQL = MARKET_SUMMARY_SQL
MARKET_BREADTH_SQL = f"""SELECT count(*) AS symbols, count(*) FILTER (WHERE price_change_pct > 0) AS gainers,
  count(*) FILTER (WHERE price_change_pct < 0) AS losers, coalesce(avg(price_change_pct), 0.0) AS mean_change
FROM ({MARKET_SUMMARY_SQL})"""
MARKET_SEARCH_SQL = f"SELECT id, name, symbol, current_price, price_change_pct FROM ({MARKET_SUMMARY_SQL})"
MARKET_SORTED_SQL = f"""SELECT row_number() OVER (ORDER BY current_price DESC, id COLLATE "C") AS position,
  id, name, current_price, price_change_pct FROM ({MARKET_SUMMARY_SQL})"""
MARKET_PAGE_SQL = f"SELECT * FROM ({MARKET_SORTED_SQL}) WHERE position BETWEEN 1 AND 10"
