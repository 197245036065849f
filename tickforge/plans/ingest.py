"""Log scan, tick decoding and validation, and exchange frame ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge import defaults
from tickforge.functions.columns import to_epoch_ms
from tickforge.operators import ingest
from tickforge.sources import tables
from tickforge.sources.log import append_records
from tickforge.workdir import new_run_dir


def decoded(spark: SparkSession, base: str) -> DataFrame:
    return ingest.decode_ticks(tables.tick_log(spark, base))


def valid(spark: SparkSession, base: str) -> DataFrame:
    return ingest.valid_ticks(decoded(spark, base))


def log_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every log record with key and payload as text; nothing filtered."""
    return ingest.log_records(tables.tick_log(spark, base))


def tick_decode(spark: SparkSession, base: str) -> DataFrame:
    return decoded(spark, base)


def tick_event_time(spark: SparkSession, base: str) -> DataFrame:
    return decoded(spark, base).select("partition", "offset", "timestamp", "event_time")


def tick_valid(spark: SparkSession, base: str) -> DataFrame:
    return ingest.usable_ticks(decoded(spark, base))


def tick_lookback(spark: SparkSession, base: str, as_of=defaults.AS_OF, minutes: int = defaults.LOOKBACK_MINUTES) -> DataFrame:
    recent = ingest.lookback(valid(spark, base), to_epoch_ms(as_of), minutes)
    return recent.select("partition", "offset", "symbol", "price", "volume", "event_time", "log_ts")


def time_bucket(spark: SparkSession, base: str, width_minutes: int = 60) -> DataFrame:
    tagged = ingest.time_buckets(valid(spark, base), width_minutes)
    return tagged.select("partition", "offset", "symbol", "event_time", "bucket_start", "bucket_end")


def watchlist_filter(spark: SparkSession, base: str) -> DataFrame:
    kept = ingest.watchlist(valid(spark, base), tables.symbol_watch(spark, base))
    return kept.select("partition", "offset", "symbol", "price", "volume", "event_time")


def trade_normalize(spark: SparkSession, base: str) -> DataFrame:
    return ingest.normalize_trades(tables.trade_frames(spark, base))


def tick_publish(spark: SparkSession, base: str) -> DataFrame:
    """Append the ticks of all usable frames to a new tick log; returns its records."""
    records = ingest.encode_ticks(trade_normalize(spark, base))
    return append_records(records, f"{new_run_dir(spark, 'publish')}/tick_log.parquet").select("key", "value")


def trade_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Append the tracked ticks of the frames to a new tick log, at the time the frames came in."""
    records = ingest.ingest_trades(tables.trade_frames(spark, base), tables.symbol_watch(spark, base))
    log = append_records(records, f"{new_run_dir(spark, 'ingest')}/tick_log.parquet", time="received_at")
    return log.select(F.col("timestamp").alias("received_at"), "key", "value")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what each query returns; the tests compare the Spark results with it.

DECODED_TICKS_CTE = """
src AS (
  SELECT "partition", "offset", "timestamp" AS log_ts,
         CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS j
  FROM tick_log
),
decoded AS (
  SELECT "partition", "offset",
    CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
    CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract_string(j, '$.price') AS DOUBLE) END AS price,
    CASE WHEN json_type(j, '$.volume') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract_string(j, '$.volume') AS DOUBLE) END AS volume,
    CASE WHEN json_type(j, '$.timestamp') IN ('UBIGINT', 'BIGINT')
         THEN CAST(json_extract_string(j, '$.timestamp') AS BIGINT) END AS "timestamp",
    log_ts
  FROM src
),
decoded_t AS (
  SELECT *, epoch_ms("timestamp") AS event_time FROM decoded
)"""

VALID_TICKS_CTE = DECODED_TICKS_CTE + """,
valid AS (
  SELECT "partition", "offset", symbol, price,
         CASE WHEN isfinite(volume) THEN volume END AS volume, "timestamp", event_time, log_ts
  FROM decoded_t
  WHERE symbol IS NOT NULL AND isfinite(price)
)"""

TICK_DECODE_SQL = f"""WITH {DECODED_TICKS_CTE}
SELECT "partition", "offset", symbol, price, volume, "timestamp", event_time, log_ts FROM decoded_t"""

TICK_EVENT_TIME_SQL = f"""WITH {DECODED_TICKS_CTE}
SELECT "partition", "offset", "timestamp", event_time FROM decoded_t"""

TICK_VALID_SQL = f"""WITH {VALID_TICKS_CTE}
SELECT * FROM valid"""

TICK_LOOKBACK_SQL = f"""WITH {VALID_TICKS_CTE}
SELECT "partition", "offset", symbol, price, volume, event_time, log_ts FROM valid
WHERE event_time >= TIMESTAMP '2026-03-31 00:00:00' - INTERVAL 120 MINUTE"""

TIME_BUCKET_SQL = f"""WITH {VALID_TICKS_CTE}
SELECT "partition", "offset", symbol, event_time,
       epoch_ms(("timestamp" // 3600000) * 3600000) AS bucket_start,
       epoch_ms(("timestamp" // 3600000) * 3600000 + 3600000) AS bucket_end
FROM valid WHERE "timestamp" IS NOT NULL"""

WATCHLIST_FILTER_SQL = f"""WITH {VALID_TICKS_CTE}
SELECT "partition", "offset", symbol, price, volume, event_time FROM valid
WHERE lower(symbol) IN (SELECT lower(symbol) FROM symbol_watch)"""

TRADE_NORMALIZE_SQL = r"""WITH f AS (
  SELECT received_at, CASE WHEN json_valid(message) THEN json_extract(message, '$.data') END AS d
  FROM trade_frames
),
nums AS (
  SELECT received_at, d,
    CASE WHEN json_type(d, '$.p') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(d, '$.p') AS DOUBLE)
         WHEN json_type(d, '$.p') = 'VARCHAR'
          AND regexp_full_match(regexp_replace(json_extract_string(d, '$.p'), '^\s+|\s+$', '', 'g'),
              '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
         THEN CAST(regexp_replace(json_extract_string(d, '$.p'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS price,
    CASE WHEN json_type(d, '$.q') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract_string(d, '$.q') AS DOUBLE)
         WHEN json_type(d, '$.q') = 'VARCHAR'
          AND regexp_full_match(regexp_replace(json_extract_string(d, '$.q'), '^\s+|\s+$', '', 'g'),
              '[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))')
         THEN CAST(regexp_replace(json_extract_string(d, '$.q'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS volume
  FROM f
  WHERE json_type(d) = 'OBJECT' AND CAST(d AS VARCHAR) <> '{}'
)
SELECT received_at,
       CASE WHEN json_type(d, '$.s') = 'VARCHAR' THEN json_extract_string(d, '$.s') END AS symbol,
       price, volume,
       CASE WHEN json_type(d, '$.E') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(d, '$.E') AS BIGINT) END AS "timestamp"
FROM nums WHERE price IS NOT NULL AND volume IS NOT NULL"""
