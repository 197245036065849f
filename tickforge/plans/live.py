"""The live jobs run to completion over a table folder's tick log.

Each call streams the log (every stored record counts as new) with an
``availableNow`` trigger into a fresh run folder under the checkpoint
folder, then returns what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.plans.alerts import ALERTS_MATCH_SQL
from tickforge.plans.ingest import DECODED_TICKS_CTE, VALID_TICKS_CTE
from tickforge.sources.log import stream_file_log
from tickforge.sources.sinks import is_folder, read_written
from tickforge.sources.tables import LOG_SCHEMA, RuleLoader, read_table, table_path, tasks_needed
from tickforge.streaming import streams
from tickforge.streaming.counts import BatchCounter, read_counts
from tickforge.workdir import new_run_dir


def _log(spark: SparkSession, base: str) -> DataFrame:
    """The stored log as a stream: a folder is streamed file by file, a single file as one arrival."""
    path, tasks = table_path(base, "tick_log"), tasks_needed(read_table(spark, base, "tick_log", LOG_SCHEMA))
    if is_folder(spark, path):
        return stream_file_log(spark, path, spread_to=tasks)
    return stream_file_log(spark, base, glob="tick_log.parquet", spread_to=tasks)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def log_stream(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "log_tail")
    _run(streams.start_log_tail(_log(spark, base), f"{run}/out", f"{run}/checkpoint", streams.CATCH_UP_TRIGGER))
    return read_written(spark, f"{run}/out", streams.RECORD_SCHEMA)


def stream_ticks(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "tick_feed")
    _run(streams.start_tick_feed(_log(spark, base), f"{run}/checkpoint", f"{run}/out", streams.CATCH_UP_TRIGGER))
    return streams.live_table(spark, f"{run}/out", streams.TICK_SCHEMA).read().drop("date")


def stream_points(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "points")
    _run(streams.start_point_ingest(_log(spark, base), f"{run}/points", f"{run}/checkpoint", streams.CATCH_UP_TRIGGER))
    return streams.read_market_points(spark, f"{run}/points")


def stream_minutes(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "minutes")
    _run(streams.start_minutes(_log(spark, base), f"{run}/points", f"{run}/minutes", f"{run}/checkpoint", streams.CATCH_UP_TRIGGER))
    return streams.read_minutes(spark, f"{run}/minutes")


def stream_forecasts(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "forecasts")
    _run(streams.start_forecasts(_log(spark, base), f"{run}/forecasts", f"{run}/checkpoint", streams.CATCH_UP_TRIGGER))
    return streams.read_forecast_points(spark, f"{run}/forecasts")


def stream_alerts(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "alerts")
    rules = RuleLoader(spark, table_path(base, "alert_rules"))
    publish = streams.file_publisher(f"{run}/messages")
    _run(streams.start_alerts(_log(spark, base), rules, publish, f"{run}/checkpoint", streams.CATCH_UP_TRIGGER))
    return streams.read_alert_messages(spark, f"{run}/messages")


def stream_latest_price(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "latest")
    _run(streams.start_latest_price(_log(spark, base), f"{run}/updates", f"{run}/checkpoint", streams.CATCH_UP_TRIGGER))
    return streams.read_latest_prices(spark, f"{run}/updates")


def live_counts(spark: SparkSession, base: str) -> DataFrame:
    """Run the point, forecast and alert jobs over the log and return what they counted per log date."""
    run = new_run_dir(spark, "counted")
    checkpoint, counter = f"{run}/checkpoint", lambda job: BatchCounter(spark, f"{run}/counts", job)
    rules = RuleLoader(spark, table_path(base, "alert_rules"))
    jobs = [
        streams.point_job(spark, f"{run}/points", checkpoint, counter=counter("points")),
        streams.forecast_job(spark, f"{run}/forecasts", checkpoint, counter=counter("forecasts")),
        streams.alert_job(spark, rules, streams.file_publisher(f"{run}/alerts"), checkpoint, counter("alerts")),
    ]
    _run(streams.start_together(_log(spark, base), jobs, checkpoint, streams.CATCH_UP_TRIGGER))
    return read_counts(spark, f"{run}/counts")


LIVE_COUNTS_SQL = f"""WITH {VALID_TICKS_CTE},
read AS (SELECT CAST(epoch_ms(epoch_ms("timestamp")) AS DATE) AS log_date, count(*) AS n FROM tick_log GROUP BY 1),
made AS (
  SELECT job, CAST(epoch_ms(epoch_ms(log_ts)) AS DATE) AS log_date, count(*) AS n, count(*) AS items
  FROM valid, (VALUES ('points'), ('forecasts')) j(job) WHERE "timestamp" IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'alerts', CAST(epoch_ms(epoch_ms(l."timestamp")) AS DATE), count(DISTINCT (l."partition", l."offset")), count(*)
  FROM ({ALERTS_MATCH_SQL}) m JOIN (SELECT DISTINCT "partition", "offset", "timestamp" FROM tick_log) l ON l."partition" = m."partition" AND l."offset" = m."offset"
  GROUP BY ALL
)
SELECT j.job, read.log_date, read.n AS records_read, coalesce(made.n, 0) AS records_used, coalesce(made.items, 0) AS items
FROM read CROSS JOIN (VALUES ('points'), ('forecasts'), ('alerts')) j(job)
LEFT JOIN made ON made.job = j.job AND made.log_date = read.log_date"""


# Reference SQL (DuckDB): the tick feed after the whole log has streamed.

STREAM_TICKS_SQL = f"""WITH {DECODED_TICKS_CTE}
SELECT "partition", "offset", symbol, price, volume, "timestamp" FROM decoded"""
