"""The log audit and the feed report over the whole tick log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge import defaults
from tickforge.functions.columns import MS_PER_DAY, ms_to_ts, to_epoch_ms
from tickforge.operators import feed, ingest
from tickforge.plans.ingest import VALID_TICKS_CTE, valid
from tickforge.sources import tables
from tickforge.sources.sinks import materialize, read_written
from tickforge.sources.tables import LOG_SCHEMA, read_table
from tickforge.workdir import new_run_dir

CHECKED_SCHEMA = (
    "partition int, offset long, symbol string, price double, volume double, timestamp long, "
    "event_time timestamp, log_ts timestamp, value binary, reason string, state string"
)


def audit_log(spark: SparkSession, log: DataFrame, location: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a tick log into clean ticks and quarantined records under ``location``.

    Both are written in one pass, as the folders ``state=clean`` and
    ``state=quarantine`` of one table; only the latter keeps payloads. Returns the
    clean ticks, the quarantined records and their number per day and reason,
    which is written too.
    """
    read = materialize(feed.find_defects(ingest.decode_ticks(log, "value")), f"{location}/decoded")
    bad = F.col("reason").isNotNull()
    marked = feed.find_repeats(read).withColumn("value", F.when(bad, F.col("value"))).withColumn("state", F.when(bad, "quarantine").otherwise("clean"))
    marked.write.option("compression", "zstd").partitionBy("state").parquet(f"{location}/checked")
    checked = read_written(spark, f"{location}/checked", CHECKED_SCHEMA)
    clean = checked.where("state = 'clean'").drop("value", "reason", "state")
    quarantined = checked.where("state = 'quarantine'").drop("state")
    return clean, quarantined, materialize(feed.defects_per_day(quarantined), f"{location}/defects_per_day")


def tick_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The unusable and repeated records of the log, each with the reason."""
    _, quarantined, _ = audit_log(spark, tables.tick_log(spark, base), new_run_dir(spark, "audit"))
    return quarantined.select("partition", "offset", "log_ts", "reason")


def log_loss(
    spark: SparkSession, base: str, stopped_at="2026-03-20T00:00:00Z", restarted_at=defaults.AS_OF, retention_ms: int = 7 * MS_PER_DAY,
) -> DataFrame:
    """What a live job lost that was down from ``stopped_at`` to ``restarted_at`` while the log expired.

    The job itself goes on with the readable records (``failOnDataLoss`` is off in
    ``sources.log``); this report says what it skipped.
    """
    log = read_table(spark, base, "tick_log", LOG_SCHEMA)
    before = lambda ms: F.col("timestamp") < ms_to_ts(ms)
    return feed.lost_offsets(log, before(to_epoch_ms(stopped_at)), ~before(to_epoch_ms(restarted_at) - retention_ms))


def feed_health(spark: SparkSession, base: str) -> DataFrame:
    return feed.feed_health(valid(spark, base))


# Reference SQL (DuckDB) for the audit queries.

TICK_QUARANTINE_SQL = f"""WITH {VALID_TICKS_CTE},
judged AS (
  SELECT t."partition", t."offset", t."timestamp" AS log_ts, t.value,
    CASE WHEN t.value IS NULL THEN 'no_value'
         WHEN s.j IS NULL OR json_type(s.j) <> 'OBJECT' THEN 'not_object'
         WHEN d.symbol IS NULL THEN 'no_symbol'
         WHEN d.price IS NULL OR NOT isfinite(d.price) THEN 'bad_price'
         WHEN d."timestamp" IS NULL THEN 'no_time' END AS reason
  FROM tick_log t JOIN src s ON t."partition" = s."partition" AND t."offset" = s."offset" AND t."timestamp" = s.log_ts
  JOIN decoded d ON t."partition" = d."partition" AND t."offset" = d."offset" AND t."timestamp" = d.log_ts
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY value, reason ORDER BY log_ts, "partition", "offset") AS nth FROM judged
)
SELECT "partition", "offset", log_ts, coalesce(reason, 'repeat') AS reason FROM placed WHERE reason IS NOT NULL OR nth > 1"""

FEED_HEALTH_SQL = f"""WITH {VALID_TICKS_CTE},
timed AS (
  SELECT symbol, epoch_ms(log_ts) AS log_ms, epoch_ms(log_ts) - "timestamp" AS delay,
    epoch_ms(log_ts) - lag(epoch_ms(log_ts)) OVER (PARTITION BY symbol ORDER BY log_ts) AS silence
  FROM valid WHERE "timestamp" IS NOT NULL
)
SELECT symbol, CAST(epoch_ms(log_ms) AS DATE) AS log_date, count(*) AS ticks,
  quantile_disc(delay, 0.5) AS median_delay_ms, quantile_disc(delay, 0.99) AS p99_delay_ms, max(silence) AS longest_silence_ms
FROM timed GROUP BY 1, 2"""


LOG_LOSS_SQL = """WITH ends AS (
  SELECT "partition", coalesce(max("offset") FILTER ("timestamp" < TIMESTAMPTZ '2026-03-20 00:00:00+00'), -1) + 1 AS start, max("offset") AS stop
  FROM tick_log GROUP BY 1
),
held AS (
  SELECT DISTINCT "partition", "offset", "timestamp" FROM tick_log JOIN ends USING ("partition")
  WHERE "timestamp" >= TIMESTAMPTZ '2026-03-24 00:00:00+00' AND "offset" >= start
  UNION ALL SELECT "partition", stop + 1, NULL FROM ends
),
gap AS (
  SELECT "partition", coalesce(lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") + 1, start) AS first_offset, "offset" - 1 AS last_offset, "timestamp" AS resumes_at
  FROM held JOIN ends USING ("partition")
)
SELECT "partition", first_offset, last_offset, last_offset - first_offset + 1 AS lost, resumes_at FROM gap WHERE first_offset <= last_offset"""
