"""Publishing the candle table anew after each day, in versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge import defaults
from tickforge.functions.columns import MS_PER_DAY, floor_ms, ms_to_ts, ts_to_ms
from tickforge.operators import bars, ingest, storage
from tickforge.plans.bars import VALID_TICKS_CTE
from tickforge.plans.storage import candle_table
from tickforge.sources import tables
from tickforge.sources.dated import DatedTable
from tickforge.sources.sinks import materialize
from tickforge.workdir import new_run_dir

PUBLISHED_SCHEMA = "version_time timestamp, date date, added long, changed long, candles long"


def publish_days(log: DataFrame, table: DatedTable, work: str) -> DataFrame:
    """Run the daily refresh for each day of ``log``: one published version per midnight that ends a day with records.

    A run knows the records that reached the log before its midnight. It merges the
    candles of its new ticks, late ones included, into the version before, and writes
    only the dates on which they fall. The log is decoded once, into what each day adds
    to each candle. Returns one row per run and written date: how many candles it
    added and changed, and how many the date has in the new version.
    """
    spark = log.sparkSession
    night = floor_ms(ts_to_ms("log_ts"), MS_PER_DAY) + MS_PER_DAY
    ticks = ingest.valid_ticks(ingest.decode_ticks(log)).withColumn("night", night)
    parts = materialize(bars.candle_parts(ticks, defaults.BAR_WIDTHS, "night"), f"{work}/parts")
    # One row per run and date that it touches.
    touched: dict[int, list] = {row[0]: [] for row in log.select(ts_to_ms("timestamp").alias("log_ms")).select((floor_ms("log_ms", MS_PER_DAY) + MS_PER_DAY)).distinct().collect()}
    date = F.date_from_unix_date(F.floor(F.col("bucket_ms") / MS_PER_DAY).cast("int"))
    for row in parts.select("night", date.alias("date")).distinct().collect():
        touched[row["night"]].append(row["date"])
    keys, done = ["width_min", "symbol", "bucket_ms"], []
    for midnight, dates in sorted(touched.items()):
        known = parts.where((F.col("night") <= midnight) & date.isin(dates))
        due = known.join(parts.where(F.col("night") == midnight).select(*keys), keys, "left_semi")
        candles = bars.candles_from(bars.merge_parts(due)).withColumn("created_at", ms_to_ts(midnight))
        version = table.publish(storage.merge_rows(table.read(dates=dates), candles, storage.CANDLE_KEY))
        counts = table.read(version, dates).groupBy("date").agg(
            F.count_if(F.col("first_in") == version).alias("added"),
            F.count_if((F.col("written_in") == version) & (F.col("first_in") < version)).alias("changed"),
            F.count(F.lit(1)).alias("candles"),
        )
        # Read now, as later runs may remove this version: one row per date.
        done.append(spark.createDataFrame(counts.collect(), counts.schema).select(ms_to_ts(midnight).alias("version_time"), "date", "added", "changed", "candles"))
    return reduce(DataFrame.unionByName, done) if done else spark.createDataFrame([], PUBLISHED_SCHEMA)


def candle_publish(spark: SparkSession, base: str, keep: int = 7) -> DataFrame:
    """Replay the daily refreshes of the whole log into a new candle table that starts as the stored one."""
    run = new_run_dir(spark, "published")
    table = candle_table(spark, f"{run}/candles", tables.candle_store(spark, base), keep)
    return publish_days(tables.tick_log(spark, base), table, run)


# Reference SQL (DuckDB): a candle is added by the first run that knows a tick of it, unless it was stored
# before, and changed by each later run with a tick of it.
CANDLE_PUBLISH_SQL = f"""WITH {VALID_TICKS_CTE},
part AS (
  SELECT DISTINCT (epoch_ms(log_ts) // 86400000 + 1) * 86400000 AS night, symbol, width, ("timestamp" // width) * width AS open_ms
  FROM valid, (VALUES (3600000), (14400000)) w(width) WHERE "timestamp" IS NOT NULL
),
stored AS (
  SELECT DISTINCT symbol, CASE "interval" WHEN '1h' THEN 3600000 WHEN '4h' THEN 14400000 END AS width, "interval", epoch_ms(open_time) AS open_ms FROM candle_store
),
seen AS (
  SELECT p.*, min(night) OVER (PARTITION BY p.symbol, p.width, p.open_ms) = night AND s.symbol IS NULL AS is_new
  FROM part p LEFT JOIN stored s ON s.symbol = p.symbol AND s.width = p.width AND s.open_ms = p.open_ms
),
run AS (
  SELECT night, open_ms // 86400000 AS day, count(*) FILTER (is_new) AS added, count(*) FILTER (NOT is_new) AS changed FROM seen GROUP BY ALL
),
birth AS (
  SELECT open_ms // 86400000 AS day, night FROM seen WHERE is_new
  UNION ALL SELECT open_ms // 86400000, 0 FROM stored
)
SELECT epoch_ms(CAST(r.night AS BIGINT)) AS version_time, CAST(epoch_ms(CAST(r.day * 86400000 AS BIGINT)) AS DATE) AS date, r.added, r.changed,
  (SELECT count(*) FROM birth b WHERE b.day = r.day AND b.night <= r.night) AS candles
FROM run r"""
