"""Writers: the Parquet lake, serving tables, and JDBC serving tables.

Lake datasets are partitioned by the UTC date of their event or bucket
time and sorted by (symbol, time) inside each file, so a date predicate
prunes directories and Parquet min/max statistics skip row groups.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.columns import ts_to_ms, utc_date

LAKE_PARTITION = "date"


def write_lake_dataset(df: DataFrame, path: str, time_col: str, sort_cols=("symbol",), dynamic: bool = False, cluster: bool = False, append: bool = False) -> int:
    """Write one lake dataset partitioned by UTC date of ``time_col``; return its row count.

    Tick-sized data is written by the tasks that produced it, with no
    shuffle: a log split covers a short stretch of time, so each task writes
    one or two date folders, its rows sorted by (symbol, time). ``cluster``
    gathers each date into one task first, for aggregated datasets whose
    days are small (symbols x buckets), so each date folder holds one file.
    ``dynamic`` rewrites only the dates present in ``df``, ``append`` adds to
    what is there; otherwise the whole dataset is replaced. The row count is observed during the write.
    """
    obs = Observation(f"rows_{abs(hash(path))}")
    dated = df.withColumn(LAKE_PARTITION, utc_date(ts_to_ms(time_col)))
    if cluster:
        dated = dated.repartition(LAKE_PARTITION)
    ordered = dated.sortWithinPartitions(LAKE_PARTITION, *sort_cols, time_col)
    writer = ordered.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append" if append else "overwrite").partitionBy(LAKE_PARTITION)
    writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static").parquet(path)
    return int(obs.get["rows"])


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and read it back: computed once, lineage cut.

    ``path`` must be on shared storage (a run folder under spark.checkpoint.dir),
    so the result outlives any executor.
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_lake_dataset(spark: SparkSession, path: str) -> DataFrame:
    """A lake dataset with exactly the columns written (the date partition dropped)."""
    return spark.read.parquet(path).drop(LAKE_PARTITION)


def file_system(spark: SparkSession, location: str):
    """A Hadoop path and the file system it lies on."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_text(spark: SparkSession, location: str) -> str:
    """A small text file, read by the driver."""
    path, fs = file_system(spark, location)
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def is_folder(spark: SparkSession, location: str) -> bool:
    path, fs = file_system(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def exists(spark: SparkSession, location: str) -> bool:
    path, fs = file_system(spark, location)
    return fs.exists(path)


def read_written(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """A table that jobs write to; empty, with its columns, before the first write."""
    if not exists(spark, location):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(location)


class ServingTable:
    """A serving table kept as Parquet, rewritten whole on each change.

    Each rewrite goes to a new ``version=N`` folder, so a merge can read the
    current version while writing the next; readers take the newest version
    that finished (has Spark's ``_SUCCESS`` marker). Before the first write the
    table reads as ``seed`` (for instance the table an earlier system left).
    """

    def __init__(self, spark: SparkSession, location: str, seed: DataFrame | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.seed = seed

    def _versions(self) -> list[int]:
        path, fs = file_system(self.spark, self.location)
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("version=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def read(self) -> DataFrame | None:
        versions = self._versions()
        if not versions:
            return self.seed
        return self.spark.read.parquet(f"{self.location}/version={versions[-1]}")

    def replace(self, df: DataFrame) -> DataFrame:
        versions = self._versions()
        target = f"{self.location}/version={(versions[-1] + 1) if versions else 1}"
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)


def jdbc_append(df: DataFrame, url: str, table: str, options: Mapping[str, str]) -> None:
    """Append rows to a JDBC table, creating it when missing (Spark's append mode)."""
    df.write.format("jdbc").options(url=url, dbtable=table, **options).mode("append").save()


def jdbc_upsert(df: DataFrame, url: str, table: str, key: list[str], options: Mapping[str, str]) -> None:
    """Keyed upsert into a JDBC table: stage the rows, then one MERGE in one transaction.

    The staging table is written by the executors through Spark's JDBC
    writer; the MERGE runs once, on the driver, through the JDBC driver.
    """
    staging = f"{table}_staging"
    df.write.format("jdbc").options(url=url, dbtable=staging, **options).mode("overwrite").save()
    jvm = df.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k in ("user", "password"):
        if k in options:
            props.setProperty(k, options[k])
    if "driver" in options:
        jvm.java.lang.Class.forName(options["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(jdbc_upsert_statement(table, staging, key, df.columns))
        conn.commit()
        stmt.close()
    finally:
        conn.close()


def jdbc_upsert_statement(table: str, staging: str, key: list[str], columns: list[str]) -> str:
    """A standard SQL MERGE from a staging table into ``table`` on ``key``.

    The batch job writes new rows to the staging table with Spark's JDBC
    writer (overwrite), then runs this one statement, so the serving table
    changes in one transaction. Identifiers are quoted because serving tables
    use names such as "interval", "open" and "close".
    """
    q = lambda c: f'"{c}"'
    on = " AND ".join(f"t.{q(k)} = s.{q(k)}" for k in key)
    updates = ", ".join(f"{q(c)} = s.{q(c)}" for c in columns if c not in key)
    cols = ", ".join(q(c) for c in columns)
    vals = ", ".join(f"s.{q(c)}" for c in columns)
    return (
        f"MERGE INTO {table} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )

