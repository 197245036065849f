"""Reading the named input tables of a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory). Paths may be any Hadoop URI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, "
    "timestamp timestamp, timestampType int"
)
FRAME_SCHEMA = "received_at timestamp, message string"
RULE_SCHEMA = (
    "id long, user_id long, symbol string, alert_type string, condition string, "
    "target_value double, is_active boolean, created_at timestamp"
)
CANDLE_STORE_SCHEMA = (
    "id long, symbol string, interval string, open_time timestamp, close_time timestamp, "
    "open double, high double, low double, close double, volume double, trade_count long, "
    "avg_price double, high_low_pct double, close_change_pct double, created_at timestamp"
)
PROFILE_STORE_SCHEMA = (
    "id long, symbol string, last_price double, volume_total double, "
    "price_change_pct double, updated_at timestamp"
)
WATCH_SCHEMA = "symbol string"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


# A task decodes at least SMALL_SPLIT bytes; above LARGE_SPLIT bytes per core a log's own splits suffice.
SMALL_SPLIT = 256 << 10
LARGE_SPLIT = 64 << 20


def tasks_needed(df: DataFrame, min_partitions: int | None = None) -> int | None:
    """Over how many tasks to deal a scan before decoding, or None if its own splits suffice.

    A log of many files, or of more than LARGE_SPLIT bytes per core, is left
    alone: its shuffle would cost more than idle cores.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size > target * LARGE_SPLIT:
        return None
    tasks = min(target, -(-size // SMALL_SPLIT))
    return tasks if len(df.inputFiles()) < tasks else None


def spread(df: DataFrame, order: tuple[str, ...], min_partitions: int | None = None) -> DataFrame:
    """Split a small scan over all cores.

    JSON decoding is the costliest step per record, and a small log is often
    one file with one row group, which a single task would decode whatever number
    of splits Spark plans. Rows are range partitioned in log order, so each
    task still holds a contiguous stretch of time: bucketed aggregates
    pre-aggregate better on the map side and date-partitioned writes produce few
    files per task.
    """
    tasks = tasks_needed(df, min_partitions)
    return df.repartitionByRange(tasks, *order) if tasks else df


def tick_log(spark: SparkSession, base: str) -> DataFrame:
    """The tick topic as a bounded table of log records (Kafka source columns)."""
    return spread(read_table(spark, base, "tick_log", LOG_SCHEMA), ("partition", "offset"))


def trade_frames(spark: SparkSession, base: str) -> DataFrame:
    return spread(read_table(spark, base, "trade_frames", FRAME_SCHEMA), ("received_at",))


def candle_store(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "candle_store", CANDLE_STORE_SCHEMA)


def profile_store(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "profile_store", PROFILE_STORE_SCHEMA)


def symbol_watch(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "symbol_watch", WATCH_SCHEMA)


class RuleLoader:
    """Loads the alert rule table afresh on every call.

    Streaming jobs call it once per micro-batch so that rule edits apply from
    the next batch without a restart. ``source`` is a Parquet location or a
    JDBC spec ``{"url": ..., "dbtable": ..., <connection options>}``.
    """

    def __init__(self, spark: SparkSession, source: str | dict):
        self.spark = spark
        self.source = source

    def __call__(self) -> DataFrame:
        if isinstance(self.source, dict):
            options = dict(self.source)
            return self.spark.read.format("jdbc").options(**options).load().selectExpr(
                "cast(id as long) id", "cast(user_id as long) user_id", "symbol", "alert_type",
                "`condition`", "cast(target_value as double) target_value", "is_active", "created_at",
            )
        return self.spark.read.schema(RULE_SCHEMA).parquet(self.source)


def alert_rules(spark: SparkSession, base: str) -> DataFrame:
    return RuleLoader(spark, table_path(base, "alert_rules"))()
