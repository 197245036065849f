"""Tick forecasts and forecast points over the whole tick log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge import defaults
from tickforge.functions.columns import to_epoch_ms
from tickforge.operators import forecast
from tickforge.operators.series import deal_points, dedup_points, minute_rows, price_history
from tickforge.plans.ingest import VALID_TICKS_CTE, decoded, valid
from tickforge.streaming import streams
from tickforge.workdir import new_run_dir
from tickforge.plans.series import points_between
from tickforge.functions.columns import is_finite, ms_to_ts, position_key, round_half_away, ts_to_ms
from tickforge.sources.sinks import exists, materialize
from tickforge.sources.tables import table_path

SCORED_COLUMNS = ["partition", "offset", "symbol", "price", "volume", "event_time", "predicted_price", "trend", "confidence_score"]


def forecast_ticks(spark: SparkSession, base: str) -> DataFrame:
    return forecast.score(valid(spark, base)).select(*SCORED_COLUMNS)


def forecast_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Ticks that cannot be scored: a symbol but no price, or a valid tick without volume."""
    d = decoded(spark, base)
    no_price = F.col("price").isNull()
    no_volume = is_finite("price") & ~is_finite("volume")
    unscorable = d.where(F.col("symbol").isNotNull() & (no_price | no_volume)).withColumn(
        # Valid ticks carry the validated (NULL) volume; price-less ticks keep theirs.
        "volume", F.when(no_price, F.col("volume"))
    )
    return forecast.score(unscorable, forecast.fallback(F.col("price"))).select(
        "partition", "offset", "symbol", "price", "volume", "predicted_price", "trend", "confidence_score"
    )


def forecast_custom_model(spark: SparkSession, base: str, model=forecast.momentum_model) -> DataFrame:
    """Valid ticks scored by a caller's pandas model (Arrow-batched UDF)."""
    return forecast.score(valid(spark, base), forecast.model_forecast(model)()).select(*SCORED_COLUMNS)


def forecast_points_of(scored: DataFrame) -> DataFrame:
    """Scored ticks as ml_predictions points, one per (symbol, trend, millisecond)."""
    keyed = scored.where(F.col("timestamp").isNotNull()).select(
        "symbol", "trend", F.col("timestamp").alias("_ms"), "price", "predicted_price", "confidence_score",
        position_key().alias("_pos"),
    )
    agg = deal_points(keyed, "symbol", "trend", "_ms").groupBy("symbol", "trend", "_ms").agg(
        F.max_by("price", "_pos").alias("current_price"),
        F.max_by("predicted_price", "_pos").alias("predicted_price"),
        F.max_by("confidence_score", "_pos").alias("confidence"),
    )
    return agg.select(
        F.lit("ml_predictions").alias("measurement"), "symbol", F.col("trend").alias("trend_direction"),
        ms_to_ts("_ms").alias("event_time"), "current_price", "predicted_price", "confidence",
    )


def forecast_points(spark: SparkSession, base: str) -> DataFrame:
    """Write the scored ticks of the log to a new forecast log and return its points."""
    log = f"{new_run_dir(spark, 'forecasts')}/forecast_log.parquet"
    streams.write_forecasts(forecast.score(valid(spark, base)), log)
    return streams.read_forecast_points(spark, log)


def forecast_series(spark: SparkSession, base: str, as_of=defaults.AS_OF, lookback_ms=defaults.SERIES_LOOKBACK_MS, predictor=forecast.last_value) -> DataFrame:
    history = price_history(points_between(spark, base, to_epoch_ms(as_of) - lookback_ms, to_epoch_ms(as_of)), to_epoch_ms(as_of), lookback_ms, defaults.SERIES_STEP_MS, None, predictor)
    return history.select("symbol", "bucket_time", "real_price", "predicted_price")


def _smoothed(spark: SparkSession, base: str, end_ms: int | None = None) -> DataFrame:
    """The smoothed forecast over the folder's minute history, or over the minutes of its log."""
    stored = table_path(base, "market_minutes")
    minutes = streams.read_minutes(spark, stored, None, end_ms) if exists(spark, stored) else minute_rows(dedup_points(valid(spark, base)))
    if end_ms is not None:
        minutes = minutes.where(F.col("minute") < ms_to_ts(end_ms))
    return forecast.smoothed_forecast(minutes.select("symbol", "minute", F.col("mean_price").alias("price")))


def forecast_smoothed(spark: SparkSession, base: str) -> DataFrame:
    """Each minute's price forecast from the minutes before; prints every symbol's error beside the baseline's."""
    forecasts = materialize(_smoothed(spark, base), f"{new_run_dir(spark, 'smoothed')}/forecasts")
    # One row per symbol.
    print("Mean absolute error of smoothed forecasts")
    forecast.forecast_errors(forecasts).orderBy("symbol").show(100, truncate=False)
    return forecasts


def smoothed_series(spark: SparkSession, base: str, as_of=defaults.AS_OF, lookback_ms=defaults.SERIES_LOOKBACK_MS) -> DataFrame:
    """``forecast_series`` with the smoothed forecast as its predictor, for limits on whole minutes.

    A symbol's first minute has no forecast of its own and shows its price.
    """
    history = forecast_series(spark, base, as_of, lookback_ms)
    end = ms_to_ts(ts_to_ms("minute") + defaults.SERIES_STEP_MS)
    smoothed = _smoothed(spark, base, to_epoch_ms(as_of)).select("symbol", end.alias("bucket_time"), round_half_away("predicted_price", 2).alias("_smoothed"))
    joined = history.join(smoothed, ["symbol", "bucket_time"], "left")
    return joined.select("symbol", "bucket_time", "real_price", F.coalesce("_smoothed", "predicted_price").alias("predicted_price"))


# Reference SQL (DuckDB) for the forecast queries.

def _round(expr: str, scale: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 12)), {scale}) AS DOUBLE)"


_SCORED_CTE = VALID_TICKS_CTE + """,
scored AS (
  SELECT *, price * (1.0::DOUBLE + volume / 10000.0::DOUBLE) AS p FROM valid
)"""

FORECAST_TICKS_SQL = f"""WITH {_SCORED_CTE}
SELECT "partition", "offset", symbol, price, volume, event_time,
  CASE WHEN volume IS NULL THEN price ELSE {_round('p', 4)} END AS predicted_price,
  CASE WHEN volume IS NULL THEN 'UNKNOWN' WHEN p > price * 1.0001::DOUBLE THEN 'STRONG UP'
       WHEN p > price THEN 'UP' ELSE 'DOWN' END AS trend,
  CASE WHEN volume IS NULL THEN 0.0 ELSE least(0.99::DOUBLE, 0.5::DOUBLE + volume * 0.00001::DOUBLE) END AS confidence_score
FROM scored"""

FORECAST_FALLBACK_SQL = f"""WITH {VALID_TICKS_CTE}
SELECT "partition", "offset", symbol, price, volume, price AS predicted_price, 'UNKNOWN' AS trend, 0.0 AS confidence_score
FROM decoded_t WHERE symbol IS NOT NULL AND price IS NULL
UNION ALL
SELECT "partition", "offset", symbol, price, volume, price, 'UNKNOWN', 0.0 FROM valid WHERE volume IS NULL"""

FORECAST_POINTS_SQL = f"""WITH f AS ({FORECAST_TICKS_SQL})
SELECT 'ml_predictions' AS measurement, symbol, trend AS trend_direction, event_time,
  arg_max(price, ("partition", "offset")) AS current_price,
  arg_max(predicted_price, ("partition", "offset")) AS predicted_price,
  arg_max(confidence_score, ("partition", "offset")) AS confidence
FROM f WHERE event_time IS NOT NULL GROUP BY symbol, trend, event_time"""
