"""Counts of what each live job reads and makes, taken while it runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.columns import ts_to_ms, utc_date
from tickforge.sources.dated import DatedTable

COUNT_SCHEMA = "job string, log_date date, records_read long, records_used long, items long"


class BatchCounter:
    """Adds one row per UTC log date of each micro-batch to the table of counts at ``location``, and prints it.

    A batch that is repeated after a failure counts once.
    """

    def __init__(self, spark: SparkSession, location: str, job: str):
        self.job, self.table = job, DatedTable(spark, location, COUNT_SCHEMA)

    def __call__(self, batch: DataFrame, made: DataFrame, writer: str, batch_id: int) -> None:
        """``batch`` holds the records read, ``made`` one row per item with its record's partition, offset and log_ts."""
        day = utc_date(ts_to_ms("log_ts")).alias("log_date")
        read = batch.groupBy(day).agg(F.count(F.lit(1)).alias("records_read"))
        used = made.groupBy(day, "partition", "offset").agg(F.count(F.lit(1)).alias("n")).groupBy("log_date").agg(
            F.count(F.lit(1)).alias("records_used"), F.sum("n").alias("items")
        )
        counted = read.join(used, "log_date", "left").fillna(0).select(F.lit(self.job).alias("job"), "log_date", "records_read", "records_used", "items")
        # One row per day.
        rows = counted.orderBy("log_date").collect()
        for row in rows:
            print(f"{self.job}, batch {batch_id}, {row.log_date}: {row.records_read} records read, {row.records_used} used, {row['items']} items")
        # Jobs that run as one query share its id.
        self.table.append(self.table.spark.createDataFrame(rows, COUNT_SCHEMA).coalesce(1), f"{writer} {self.job}", batch_id)


def read_counts(spark: SparkSession, location: str) -> DataFrame:
    """The counts of every job and log date so far."""
    sums = [F.sum(name).alias(name) for name in ("records_read", "records_used", "items")]
    return DatedTable(spark, location, COUNT_SCHEMA).read().groupBy("job", "log_date").agg(*sums)
