"""Catching up on what the live jobs missed in an outage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.columns import ms_to_ts, to_epoch_ms
from tickforge.operators import alerts, forecast, ingest, series
from tickforge.plans.alerts import ALERTS_MATCH_SQL
from tickforge.plans.forecast import FORECAST_POINTS_SQL, forecast_points_of
from tickforge.plans.series import MARKET_POINTS_SQL
from tickforge.sources import tables
from tickforge.sources.sinks import materialize
from tickforge.streaming import streams
from tickforge.workdir import new_run_dir


def _written(output: str, items: DataFrame, time: Column) -> DataFrame:
    return items.groupBy("symbol").agg(F.count(F.lit(1)).alias("items"), F.min(time).alias("first_time"), F.max(time).alias("last_time")).select(
        F.lit(output).alias("output"), "symbol", "items", "first_time", "last_time"
    )


def replay(
    spark: SparkSession, log: DataFrame, rules: DataFrame, points: str, forecasts: str, publish: streams.Publisher, start_ms: int | None = None, end_ms: int | None = None,
) -> DataFrame:
    """Write the points, forecasts and alert messages of the records logged in [start, end).

    Points and forecasts are added to the tables at ``points`` and ``forecasts``,
    whose readers keep one row per point, so a second replay changes nothing.
    Messages go out under a negative batch id made from the start, which no stream
    uses. Returns what was written per output and symbol.
    """
    period = log
    if start_ms is not None:
        period = period.where(F.col("timestamp") >= ms_to_ts(start_ms))
    if end_ms is not None:
        period = period.where(F.col("timestamp") < ms_to_ts(end_ms))
    ticks = materialize(ingest.decode_ticks(period), f"{new_run_dir(spark, 'replay')}/ticks")
    good = ingest.valid_ticks(ticks)
    scored, matches = forecast.score(good), alerts.match_alerts(ticks, rules)
    streams.write_points(good, points)
    streams.write_forecasts(scored, forecasts)
    publish(alerts.alert_messages(matches), -1 - (start_ms or 0))
    tick_time = F.when(F.abs("timestamp") <= ingest.MAX_EVENT_MS, ms_to_ts("timestamp"))
    return (
        _written("market_data", series.dedup_points(good), F.col("event_time"))
        .unionByName(_written("ml_predictions", forecast_points_of(scored), F.col("event_time")))
        .unionByName(_written("alerts", matches, tick_time))
    )


def live_replay(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Replay a period of the log, by default all of it, into new tables."""
    run = new_run_dir(spark, "replayed")
    bounds = [None if t is None else to_epoch_ms(t) for t in (start, end)]
    publish = streams.file_publisher(f"{run}/alerts")
    return replay(spark, tables.tick_log(spark, base), tables.alert_rules(spark, base), f"{run}/market_points.parquet", f"{run}/forecast_log.parquet", publish, *bounds)


def _written_sql(output: str, items: str, time: str) -> str:
    return f"SELECT '{output}' AS output, symbol, count(*) AS items, min({time}) AS first_time, max({time}) AS last_time FROM ({items}) GROUP BY symbol"


# Reference SQL (DuckDB) for a replay of the whole log.
LIVE_REPLAY_SQL = "\nUNION ALL\n".join((
    _written_sql("market_data", MARKET_POINTS_SQL, "event_time"), _written_sql("ml_predictions", FORECAST_POINTS_SQL, "event_time"),
    _written_sql("alerts", ALERTS_MATCH_SQL, 'epoch_ms("timestamp")'),
))
