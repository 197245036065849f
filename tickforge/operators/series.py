"""Time-series points and the chart and summary series read from them.

A market point is one (symbol, millisecond): ticks of one symbol in one
millisecond collapse to the one with the greatest log position, as a point
store overwrites them. Bars use every tick; series use points.

Every series query starts with a time-range filter on the point time, which
Catalyst pushes below the dedup aggregate (it filters a grouping key) and,
on a stored point table, into the Parquet scan; so only the window's points
are ever shuffled. Per-symbol windows then run over at most
lookback / step rows per symbol.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.columns import MS_PER_MINUTE, floor_ms, ms_to_ts, position_key, round_half_away, ts_to_ms, utc_hms
from tickforge.operators.forecast import last_value


# About how many bytes of rows, as stored, one task aggregates by point, in at most POINT_TASKS tasks.
POINT_BYTES = 16 << 20
POINT_TASKS = 10_000
# Spark gives rows that lie in no table a size near the largest long.
UNKNOWN_SIZE = 1 << 60


def deal_points(keyed: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows of a large table by their point over as many tasks as its size needs.

    Nearly every row is a point of its own, so aggregating them before the shuffle saves
    nothing, and takes memory in proportion to a task's rows. Small tables, and rows of
    unknown size, stay as they are.
    """
    size = int(keyed._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    tasks = min(size // POINT_BYTES, POINT_TASKS)
    large = size < UNKNOWN_SIZE and tasks > keyed.sparkSession.sparkContext.defaultParallelism
    return keyed.repartition(tasks, *keys) if large else keyed


def dedup_points(ticks: DataFrame) -> DataFrame:
    """One point per (symbol, millisecond); the greatest (partition, offset) wins.

    Output: symbol, event_ms, event_time, price, volume. Ticks without an
    event time are left out.
    """
    keyed = ticks.where(F.col("timestamp").isNotNull()).select(
        "symbol", F.col("timestamp").alias("event_ms"), "price", "volume", position_key().alias("_pos")
    )
    return deal_points(keyed, "symbol", "event_ms").groupBy("symbol", "event_ms").agg(
        F.max_by("price", "_pos").alias("price"), F.max_by("volume", "_pos").alias("volume")
    ).select("symbol", "event_ms", ms_to_ts("event_ms").alias("event_time"), "price", "volume")


def to_market_points(points: DataFrame) -> DataFrame:
    """Points as the market_data measurement: tag symbol, fields price and volume."""
    return points.select(F.lit("market_data").alias("measurement"), "symbol", "event_time", "price", "volume")


def long_points(points: DataFrame, fields=("price", "volume")) -> DataFrame:
    """One row per point and non-NULL field: (measurement, symbol, event_time, field, value)."""
    return points.unpivot(["measurement", "symbol", "event_time"], list(fields), "field", "value").where(
        F.col("value").isNotNull()
    )


def in_window(points: DataFrame, as_of_ms: int, lookback_ms: int, symbol: str | None = None) -> DataFrame:
    """Points with as_of - lookback <= event_time < as_of, optionally of one symbol.

    The symbol is upper-cased and must then match exactly.
    """
    cond = (F.col("event_time") >= ms_to_ts(as_of_ms - lookback_ms)) & (F.col("event_time") < ms_to_ts(as_of_ms))
    if symbol is not None:
        cond = cond & (F.col("symbol") == F.upper(F.lit(symbol)))
    return points.where(cond)


def _event_ms(points: DataFrame) -> Column:
    return F.col("event_ms") if "event_ms" in points.columns else ts_to_ms("event_time")


def series_scan(points, as_of_ms, lookback_ms, field="price", symbol=None) -> DataFrame:
    if field not in ("price", "volume"):
        raise ValueError("field is 'price' or 'volume'")
    kept = in_window(points, as_of_ms, lookback_ms, symbol).where(F.col(field).isNotNull())
    return kept.select("symbol", "event_time", F.lit(field).alias("field"), F.col(field).alias("value"))


def _bucketed(points: DataFrame, as_of_ms: int, lookback_ms: int, step_ms: int, symbol=None) -> DataFrame:
    window = in_window(points, as_of_ms, lookback_ms, symbol)
    ms = _event_ms(window)
    return window.select("symbol", ms.alias("_ms"), "price").withColumn("_bucket", floor_ms("_ms", step_ms))


def _bucket_label(step_ms: int, as_of_ms: int) -> Column:
    """A bucket is labelled by its end, or by as_of when that is earlier."""
    return ms_to_ts(F.least(F.col("_bucket") + F.lit(step_ms), F.lit(as_of_ms)))


def downsample_last(points, as_of_ms, lookback_ms, step_ms) -> DataFrame:
    """Last price per symbol and step bucket; empty buckets are not filled."""
    b = _bucketed(points, as_of_ms, lookback_ms, step_ms)
    agg = b.groupBy("symbol", "_bucket").agg(F.max_by("price", "_ms").alias("price"))
    return agg.select("symbol", _bucket_label(step_ms, as_of_ms).alias("time"), "price")


def price_history(
    points, as_of_ms, lookback_ms, step_ms, symbol=None, predictor: Callable[[Column], Column] = last_value
) -> DataFrame:
    """Mean price per symbol and minute, labelled by the minute's end, with a forecast."""
    b = _bucketed(points, as_of_ms, lookback_ms, step_ms, symbol)
    agg = b.groupBy("symbol", "_bucket").agg(F.avg("price").alias("_mean"))
    label = F.least(F.col("_bucket") + F.lit(step_ms), F.lit(as_of_ms))
    return agg.select(
        "symbol",
        ms_to_ts(label).alias("bucket_time"),
        utc_hms(label).alias("time"),
        round_half_away("_mean", 2).alias("real_price"),
        predictor(F.col("_mean")).alias("predicted_price"),
    )


def minute_rows(points: DataFrame) -> DataFrame:
    """One row per symbol and minute with points: their number, last, highest, lowest and mean price, and volume."""
    start = floor_ms("event_ms", MS_PER_MINUTE)
    agg = points.groupBy("symbol", start.alias("_start")).agg(
        F.count(F.lit(1)).alias("points"), F.max_by("price", "event_ms").alias("last_price"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.avg("price").alias("mean_price"), F.sum("volume").alias("volume"),
    )
    return agg.select("symbol", ms_to_ts("_start").alias("minute"), "points", "last_price", "high", "low", "mean_price", "volume")


def history_of_minutes(minutes: DataFrame, as_of_ms: int, lookback_ms: int, symbol=None, predictor: Callable[[Column], Column] = last_value) -> DataFrame:
    """``price_history`` from stored minutes, for limits on whole minutes."""
    near = minutes.where((F.col("minute") >= ms_to_ts(as_of_ms - lookback_ms)) & (F.col("minute") < ms_to_ts(as_of_ms)))
    if symbol is not None:
        near = near.where(F.col("symbol") == F.upper(F.lit(symbol)))
    end = ts_to_ms("minute") + MS_PER_MINUTE
    return near.select(
        "symbol", ms_to_ts(end).alias("bucket_time"), utc_hms(end).alias("time"),
        round_half_away("mean_price", 2).alias("real_price"), predictor(F.col("mean_price")).alias("predicted_price"),
    )


def last_of_minutes(minutes: DataFrame, as_of_ms: int, lookback_ms: int) -> DataFrame:
    """``downsample_last`` at one-minute steps from stored minutes, for limits on whole minutes."""
    near = minutes.where((F.col("minute") >= ms_to_ts(as_of_ms - lookback_ms)) & (F.col("minute") < ms_to_ts(as_of_ms)))
    return near.select("symbol", ms_to_ts(ts_to_ms("minute") + MS_PER_MINUTE).alias("time"), F.col("last_price").alias("price"))


def sparkline(downsampled: DataFrame) -> DataFrame:
    """Each symbol's prices as one array in time order (bounded by lookback / step)."""
    ordered = F.array_sort(F.collect_list(F.struct("time", "price")))
    return downsampled.groupBy("symbol").agg(F.transform(ordered, lambda s: s["price"]).alias("sparkline"))


def latest_price(points, as_of_ms, lookback_ms, symbol=None) -> DataFrame:
    """Each symbol's newest point in [as_of - lookback, as_of); stale symbols drop out."""
    window = in_window(points, as_of_ms, lookback_ms, symbol)
    agg = window.select("symbol", _event_ms(window).alias("_ms"), "price").groupBy("symbol").agg(
        F.max("_ms").alias("_ms"), F.max_by("price", "_ms").alias("_price")
    )
    return agg.select(
        "symbol",
        ms_to_ts("_ms").alias("event_time"),
        utc_hms("_ms").alias("time"),
        round_half_away("_price", 2).alias("real_price"),
        round_half_away("_price", 2).alias("predicted_price"),
    )


def active_symbols(points, as_of_ms, lookback_ms) -> DataFrame:
    return in_window(points, as_of_ms, lookback_ms).select("symbol").distinct()


def series_index(history: DataFrame, time_col: str = "bucket_time") -> DataFrame:
    """0-based position of each row among its symbol's rows in time order."""
    w = Window.partitionBy("symbol").orderBy(time_col)
    return history.withColumn("idx", (F.row_number().over(w) - 1).cast("long"))


def series_tail(indexed: DataFrame, n: int) -> DataFrame:
    """Each symbol's rows with idx >= count - n; idx keeps its value."""
    count = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    return indexed.withColumn("_n", count).where(F.col("idx") >= F.col("_n") - F.lit(n)).drop("_n")


def series_scrub(indexed: DataFrame, i: int, span: int = 300) -> DataFrame:
    """The up to span + 1 rows ending at idx = i, with the price at i, per symbol."""
    near = indexed.where(F.col("idx").between(max(0, i - span), i))
    w = Window.partitionBy("symbol")
    return (
        near.withColumn("_has_i", F.max((F.col("idx") == i).cast("int")).over(w))
        .withColumn("price_at_i", F.max(F.when(F.col("idx") == i, F.col("real_price"))).over(w))
        .where(F.col("_has_i") == 1)
        .select("symbol", "bucket_time", "idx", "real_price", "price_at_i")
    )


def range_stats(indexed_tail: DataFrame, price: str = "real_price", order: str = "idx") -> DataFrame:
    """High and low (ignoring NULL and 0), current price, count and first-to-last change."""
    nonzero = F.when(F.col(price) != 0, F.col(price))
    agg = indexed_tail.groupBy("symbol").agg(
        F.max(nonzero).alias("high"),
        F.min(nonzero).alias("low"),
        F.max_by(price, order).alias("current_price"),
        F.min_by(price, order).alias("_first"),
        F.count(F.lit(1)).alias("point_count"),
    )
    change = F.when(F.col("point_count") < 2, F.lit(0.0)).otherwise(
        F.try_divide(F.col("current_price") - F.col("_first"), F.col("_first")) * F.lit(100.0)
    )
    return agg.select("symbol", "high", "low", "current_price", "point_count", change.alias("change_pct"))


def live_updates(points, as_of_ms: int, live_until_ms: int, poll_ms: int, lookback_ms: int) -> DataFrame:
    """What a client polling every poll_ms after as_of receives, per symbol.

    At each poll t = as_of + k * poll_ms (k >= 1, t <= live_until) the newest
    point in [t - lookback, t) is sent if it is newer than the last one sent.
    A point q at e is therefore sent exactly when the first poll after e comes
    no later than e + lookback, the next point of its symbol, and live_until;
    that is a lead() over each symbol's few points near the window.
    """
    near = points.where(
        (F.col("event_time") >= ms_to_ts(as_of_ms + poll_ms - lookback_ms)) & (F.col("event_time") < ms_to_ts(live_until_ms))
    )
    ms = _event_ms(near)
    near = near.select("symbol", "event_time", "price", ms.alias("_ms"))
    nxt = F.lead("_ms").over(Window.partitionBy("symbol").orderBy("_ms"))
    k0 = F.greatest(F.lit(1), F.floor((F.col("_ms") - F.lit(as_of_ms)) / F.lit(poll_ms)) + 1)
    first_poll = F.lit(as_of_ms) + k0 * F.lit(poll_ms)
    deadline = F.least(F.col("_ms") + F.lit(lookback_ms), F.coalesce(F.col("_next"), F.col("_ms") + F.lit(lookback_ms)), F.lit(live_until_ms))
    return (
        near.withColumn("_next", nxt)
        .where(first_poll <= deadline)
        .select("symbol", "event_time", round_half_away("price", 2).alias("real_price"))
    )


def series_merge(history: DataFrame, live: DataFrame, buffer: int) -> DataFrame:
    """History rows, then live rows, per symbol; the last ``buffer`` rows, re-indexed from 0."""
    rows = history.select(
        "symbol", F.col("bucket_time").alias("point_time"), "real_price", F.lit("history").alias("source"), F.lit(0).alias("_part")
    ).unionByName(
        live.select("symbol", F.col("event_time").alias("point_time"), "real_price", F.lit("live").alias("source"), F.lit(1).alias("_part"))
    )
    w = Window.partitionBy("symbol")
    pos = F.row_number().over(w.orderBy("_part", "point_time")) - 1
    n = F.count(F.lit(1)).over(w)
    first_kept = F.greatest(F.col("_n") - F.lit(buffer), F.lit(0))
    return (
        rows.withColumn("_pos", pos)
        .withColumn("_n", n)
        .where(F.col("_pos") >= first_kept)
        .select("symbol", (F.col("_pos") - first_kept).cast("long").alias("idx"), "point_time", "real_price", "source")
    )
