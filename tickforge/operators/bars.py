"""Per-symbol bars, statistics, profiles and the trade report.

All bar outputs come from one aggregate, ``bar_aggregates``: a single hash
aggregation (partial, then final after one shuffle) keyed by
``(width, symbol, bucket)``. Several widths share that one shuffle: each tick
is repeated once per width before the map-side partial aggregation, which
folds the copies back to one row per key and task. Open and close use
``min_by``/``max_by`` over a packed decimal order key, which keeps hash
aggregation; a hot symbol is spread over its many buckets and pre-aggregated
on the map side, so no task sees all of its ticks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.columns import (
    MS_PER_MINUTE,
    floor_ms,
    ms_to_ts,
    order_key,
    pct_change,
    round_half_away,
    width_label,
)

CANDLE_COLUMNS = [
    "symbol", "interval", "open_time", "close_time", "open", "high", "low", "close",
    "volume", "trade_count", "avg_price", "high_low_pct", "close_change_pct",
]
STATS_COLUMNS = [
    "symbol", "window_label", "window_start", "window_end", "vwap", "avg_price",
    "max_price", "min_price", "total_volume", "trade_count", "volatility",
]


def bar_aggregates(ticks: DataFrame, widths: Sequence[int] = (60,)) -> DataFrame:
    """One row per (width_min, symbol, bucket_ms) holding every bar measure.

    Input: valid ticks. Ticks without an event time are left out. Columns:
    width_min, symbol, bucket_ms, open, close, high, low, volume, trade_count,
    avg_price, pv_sum, vol_sum, price_sd.
    """
    timed = ticks.where(F.col("timestamp").isNotNull()).select(
        "symbol", "price", "volume", "timestamp", order_key().alias("_key")
    )
    if len(widths) == 1:
        timed = timed.withColumn("width_min", F.lit(int(widths[0])))
    else:
        timed = timed.withColumn("width_min", F.explode(F.array(*[F.lit(int(w)) for w in widths])))
    width_ms = F.col("width_min").cast("long") * F.lit(MS_PER_MINUTE)
    bucketed = timed.withColumn("bucket_ms", F.col("timestamp") - F.pmod(F.col("timestamp"), width_ms))
    return bucketed.groupBy("width_min", "symbol", "bucket_ms").agg(
        F.min_by("price", "_key").alias("open"),
        F.max_by("price", "_key").alias("close"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
        F.avg("price").alias("avg_price"),
        F.sum(F.col("price") * F.col("volume")).alias("pv_sum"),
        F.sum("volume").alias("vol_sum"),
        F.stddev_samp("price").alias("price_sd"),
    )


def candle_parts(ticks: DataFrame, widths: Sequence[int], *by: str) -> DataFrame:
    """What each group of ``by`` adds to each candle, in a form that ``merge_parts`` can sum up."""
    key = order_key()
    timed = ticks.where(F.col("timestamp").isNotNull()).select(
        *by, "symbol", "price", "volume", "timestamp", key.alias("_key"), F.explode(F.array(*[F.lit(int(w)) for w in widths])).alias("width_min")
    )
    bucket = floor_ms("timestamp", F.col("width_min").cast("long") * F.lit(MS_PER_MINUTE))
    return timed.groupBy(*by, "width_min", "symbol", bucket.alias("bucket_ms")).agg(
        F.min("_key").alias("first_key"), F.min_by("price", "_key").alias("open"),
        F.max("_key").alias("last_key"), F.max_by("price", "_key").alias("close"),
        F.max("price").alias("high"), F.min("price").alias("low"), F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"), F.sum("price").alias("price_sum"),
    )


def merge_parts(parts: DataFrame) -> DataFrame:
    """The candles' aggregates from all their parts, as ``candles_from`` takes them."""
    return parts.groupBy("width_min", "symbol", "bucket_ms").agg(
        F.min_by("open", "first_key").alias("open"), F.max_by("close", "last_key").alias("close"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("volume").alias("volume"),
        F.sum("trade_count").alias("trade_count"), (F.sum("price_sum") / F.sum("trade_count")).alias("avg_price"),
    )


def _bucket_times(aggs: DataFrame):
    start = F.col("bucket_ms")
    end = start + F.col("width_min").cast("long") * F.lit(MS_PER_MINUTE)
    return ms_to_ts(start), ms_to_ts(end)


def _label():
    return F.when(F.pmod("width_min", F.lit(60)) == 0, F.concat((F.col("width_min") / 60).cast("int").cast("string"), F.lit("h"))).otherwise(
        F.concat(F.col("width_min").cast("string"), F.lit("m"))
    )


def candles_from(aggs: DataFrame) -> DataFrame:
    """OHLCV candles from bar aggregates; open_time is the bucket start."""
    start, end = _bucket_times(aggs)
    return aggs.select(
        "symbol",
        _label().alias("interval"),
        start.alias("open_time"),
        end.alias("close_time"),
        "open", "high", "low", "close", "volume", "trade_count", "avg_price",
        round_half_away(pct_change("high", "low"), 4).alias("high_low_pct"),
        round_half_away(pct_change("close", "open"), 4).alias("close_change_pct"),
    )


def vwap_expr():
    return round_half_away(F.try_divide(F.col("pv_sum"), F.col("vol_sum")), 4)


def volatility_expr():
    return round_half_away(F.try_divide(F.col("price_sd"), F.col("avg_price")) * F.lit(100.0), 4)


def stats_from(aggs: DataFrame) -> DataFrame:
    """Market statistics from bar aggregates."""
    start, end = _bucket_times(aggs)
    return aggs.select(
        "symbol",
        _label().alias("window_label"),
        start.alias("window_start"),
        end.alias("window_end"),
        vwap_expr().alias("vwap"),
        "avg_price",
        F.col("high").alias("max_price"),
        F.col("low").alias("min_price"),
        F.col("volume").alias("total_volume"),
        "trade_count",
        volatility_expr().alias("volatility"),
    )


def candles(ticks: DataFrame, width_minutes: int = 60) -> DataFrame:
    """OHLCV candles of one width."""
    return candles_from(bar_aggregates(ticks, [width_minutes]))


def market_stats(ticks: DataFrame, width_minutes: int = 60) -> DataFrame:
    """VWAP, mean, extremes, volume, count and dispersion of one width."""
    return stats_from(bar_aggregates(ticks, [width_minutes]))


def candle_changes(candle_rows: DataFrame) -> DataFrame:
    return candle_rows.select("symbol", "interval", "open_time", "high_low_pct", "close_change_pct")


def vwap(ticks: DataFrame, width_minutes: int = 60) -> DataFrame:
    """Volume-weighted average price per symbol and bucket."""
    aggs = bar_aggregates(ticks, [width_minutes])
    return aggs.select("symbol", ms_to_ts("bucket_ms").alias("bucket_start"), vwap_expr().alias("vwap"))


def volatility(ticks: DataFrame, width_minutes: int = 60) -> DataFrame:
    """Sample standard deviation of price as a percent of the mean price."""
    aggs = bar_aggregates(ticks, [width_minutes])
    return aggs.select("symbol", ms_to_ts("bucket_ms").alias("bucket_start"), volatility_expr().alias("volatility"))


def sorted_positions(df: DataFrame, group: str, order: str) -> DataFrame:
    """Add a 1-based global ``position`` in order (group, order) without one-task sorting.

    Each group is numbered within itself (a window partitioned by group), and
    groups are offset by the row counts of the groups before them, computed on
    the small per-group count table. No task ever holds all rows. The offset
    table joins on the group key the window already partitioned by, so only
    it moves; adaptive execution broadcasts it instead when its measured size
    is under the broadcast threshold.
    """
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    # One row per group: the running total runs over the group count table only.
    before = counts.select(
        group, (F.sum("_n").over(Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1))).alias("_before")
    ).fillna(0, ["_before"])
    local = F.row_number().over(Window.partitionBy(group).orderBy(order))
    return df.withColumn("_local", local).join(before, group).select(
        (F.col("_before") + F.col("_local")).cast("long").alias("position"), *df.columns
    )


def bars_sorted(candle_rows: DataFrame) -> DataFrame:
    """Candles with their 1-based position in (symbol, open_time) order."""
    ranked = sorted_positions(candle_rows, "symbol", "open_time")
    return ranked.select("position", "symbol", "open_time", "open", "high", "low", "close", "volume", "trade_count")


def symbol_totals(ticks: DataFrame) -> DataFrame:
    """Per-symbol totals shared by profiles and the trade report (one aggregate).

    Columns: symbol, last_price, volume_total, timed_ticks (ticks with an event
    time), total_trades, avg_price, sum_volume, earliest_ms, latest_ms.
    """
    timed = F.col("timestamp").isNotNull()
    return ticks.select("symbol", "price", "volume", "timestamp", order_key().alias("_key")).groupBy("symbol").agg(
        F.max_by("price", "_key").alias("last_price"),
        F.sum(F.when(timed, F.col("volume"))).alias("volume_total"),
        F.count_if(timed).alias("timed_ticks"),
        F.count(F.lit(1)).alias("total_trades"),
        F.avg("price").alias("avg_price"),
        F.sum("volume").alias("sum_volume"),
        F.min("timestamp").alias("earliest_ms"),
        F.max("timestamp").alias("latest_ms"),
    )


def profile_change(profiles: DataFrame, previous: DataFrame) -> DataFrame:
    """Percent change of last_price against the previous stored profile.

    ``previous`` is small (one row per symbol); Catalyst broadcasts it from its
    size statistics. 0.0 when there is no usable old price.
    """
    old = previous.select("symbol", F.col("last_price").alias("old_price"))
    joined = profiles.join(old, "symbol", "left")
    change = F.when(
        F.col("old_price").isNull() | (F.col("old_price") == 0), F.lit(0.0)
    ).otherwise(F.coalesce(round_half_away(pct_change("last_price", "old_price"), 4), F.lit(0.0)))
    return joined.withColumn("price_change_pct", change)


def symbol_profiles(ticks: DataFrame, previous: DataFrame, as_of_ms: int) -> DataFrame:
    """One profile per symbol with a timed tick: last price, volume, change, refresh time."""
    return profiles_from_totals(symbol_totals(ticks), previous, as_of_ms)


def profiles_from_totals(totals: DataFrame, previous: DataFrame, as_of_ms: int) -> DataFrame:
    current = totals.where(F.col("timed_ticks") > 0).select("symbol", "last_price", "volume_total")
    return profile_change(current, previous).select(
        "symbol", "last_price", "volume_total", "price_change_pct", ms_to_ts(as_of_ms).alias("updated_at")
    )


def report_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "symbol",
        "total_trades",
        round_half_away("avg_price", 4).alias("avg_price"),
        round_half_away("sum_volume", 2).alias("total_volume"),
        ms_to_ts("earliest_ms").alias("earliest_record"),
        ms_to_ts("latest_ms").alias("latest_record"),
    )


def symbol_report(ticks: DataFrame) -> DataFrame:
    """Per-symbol trades, mean price, total volume, first and last trade time."""
    return report_from_totals(symbol_totals(ticks))


def top_symbols(report: DataFrame, n: int = 20) -> DataFrame:
    """The n symbols with the largest rounded total volume (ties by symbol)."""
    top = report.orderBy(F.col("total_volume").desc_nulls_last(), F.col("symbol").asc()).limit(n)
    # At most n rows remain, so numbering them in one window is cheap.
    position = F.row_number().over(Window.orderBy(F.col("total_volume").desc_nulls_last(), F.col("symbol").asc()))
    return top.select(position.cast("long").alias("position"), "symbol", "total_trades", "avg_price", "total_volume")
