"""Chart indicators of candles, and how symbols move together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.columns import MS_PER_MINUTE, ms_to_ts, ts_to_ms

BAND_CANDLES, RSI_STEPS, FAST, SLOW = 20, 14, 12, 26
MIN_BUCKETS = 3
EQUAL = 1e-9                # returns this close count as equal


def _indicators(candles: pd.DataFrame) -> pd.DataFrame:
    """Indicators of one symbol's candles; NaN, which Spark reads as NULL, where there are too few."""
    candles = candles.sort_values("open_ms").reset_index(drop=True)
    close = candles["close"]
    mean, spread, strength = (np.full(len(close), np.nan) for _ in range(3))
    if len(close) >= BAND_CANDLES:
        recent = sliding_window_view(close.to_numpy(), BAND_CANDLES)
        mean[BAND_CANDLES - 1:], spread[BAND_CANDLES - 1:] = recent.mean(axis=1), recent.std(axis=1)
    if len(close) > RSI_STEPS:
        steps = sliding_window_view(np.diff(close.to_numpy()), RSI_STEPS)
        rises, moves = np.maximum(steps, 0).sum(axis=1), np.abs(steps).sum(axis=1)
        strength[RSI_STEPS:] = np.divide(100 * rises, moves, out=np.full(len(moves), np.nan), where=moves > 0)
    trend = lambda span: close.ewm(span=span, adjust=False).mean()
    return candles.assign(
        sma_20=mean, band_upper=mean + 2 * spread, band_lower=mean - 2 * spread, rsi_14=strength, macd=trend(FAST) - trend(SLOW),
    )


def candle_indicators(candles: DataFrame) -> DataFrame:
    """Moving average, Bollinger bands, RSI and MACD beside each candle's close.

    Steps and spans count the candles there are. A symbol's candles are worked on
    in one task: one row per hour, however many trades it had.
    """
    rows = candles.select("symbol", ts_to_ms("open_time").alias("open_ms"), "close")
    schema = "symbol string, open_ms long, close double, sma_20 double, band_upper double, band_lower double, rsi_14 double, macd double"
    found = rows.groupBy("symbol").applyInPandas(_indicators, schema)
    return found.select("symbol", ms_to_ts("open_ms").alias("open_time"), "close", "sma_20", "band_upper", "band_lower", "rsi_14", "macd")


def candle_returns(candles: DataFrame, width_minutes: int) -> DataFrame:
    """(symbol, open_time, return): the change of close since the candle just before, if there is one."""
    order = Window.partitionBy("symbol").orderBy("open_time")
    before = candles.select("symbol", "open_time", "close", F.lag("close").over(order).alias("old"), F.lag("open_time").over(order).alias("old_time"))
    adjacent = ts_to_ms("open_time") - ts_to_ms("old_time") == width_minutes * MS_PER_MINUTE
    return before.where(adjacent & (F.col("old") != 0)).select("symbol", "open_time", (F.col("close") / F.col("old") - 1).alias("return"))


def return_correlation(returns: DataFrame) -> DataFrame:
    """Pearson correlation of every two symbols over the buckets in which both have a return.

    The join makes one row per bucket and pair of symbols, which the partial
    aggregation folds at once.
    """
    a = returns.select("open_time", F.col("symbol").alias("symbol_a"), F.col("return").alias("x"))
    b = returns.select("open_time", F.col("symbol").alias("symbol_b"), F.col("return").alias("y"))
    both = a.join(b, "open_time").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("buckets"), F.covar_pop("x", "y").alias("together"), F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"),
        *[(F.max(c) - F.min(c)).alias(f"range_{c}") for c in ("x", "y")],
    )
    moving = (F.col("range_x") > EQUAL) & (F.col("range_y") > EQUAL)
    correlation = F.try_divide("together", F.col("sx") * F.col("sy"))
    bounded = F.when(moving, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)))
    return both.where(F.col("buckets") >= MIN_BUCKETS).select("symbol_a", "symbol_b", "buckets", bounded.alias("correlation"))


SPIKE_CANDLES = 24
SPIKE_SCORE = 3.0


def spikes(candles: DataFrame, before: int = SPIKE_CANDLES, least_score: float = SPIKE_SCORE) -> DataFrame:
    """Candles whose volume or price move lies far above the symbol's own recent habit.

    Each candle is held against the ``before`` existing ones ahead of it: the score is
    its distance from their mean in population standard deviations. A symbol's first
    candles and measures that didn't vary are never flagged, nor are small values.
    """
    ordered = Window.partitionBy("symbol").orderBy("open_time")
    recent = ordered.rowsBetween(-before, -1)
    move = F.try_divide(F.abs(F.col("close") - F.col("open")), F.col("open"))
    measured = candles.select("symbol", "open_time", F.coalesce("volume", F.lit(0.0)).alias("volume"), move.alias("move"), F.row_number().over(ordered).alias("_place"))
    measures = ("volume", "move")
    habits = {f"_{kind}_{name}": function(name).over(recent) for name in measures for kind, function in (("mean", F.avg), ("sd", F.stddev_pop))}
    facts = [F.struct(F.lit(name).alias("measure"), F.col(name).alias("value"), F.col(f"_mean_{name}").alias("usual"), F.col(f"_sd_{name}").alias("_sd")) for name in measures]
    long = measured.withColumns(habits).where(F.col("_place") > before).select("symbol", "open_time", F.inline(F.array(*facts)))
    score = F.when(F.col("_sd") > 0, (F.col("value") - F.col("usual")) / F.col("_sd"))
    return long.withColumn("score", score).where(F.col("score") >= least_score).select("symbol", "open_time", "measure", "value", "usual", "score")
