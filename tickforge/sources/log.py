"""The tick log as a bounded table or an unbounded stream.

In production the log is a Kafka topic; the same columns can come from Parquet
files holding log records (``key, value, topic, partition, offset, timestamp,
timestampType``), which is what the file-based readers accept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.sources.sinks import read_written
from tickforge.sources.tables import LOG_SCHEMA


def kafka_log_options(
    servers: str, topic: str, bounded: bool, start_timestamp_ms: int | None = None,
    min_partitions: int | None = None, max_offsets_per_trigger: int | None = None,
) -> dict:
    """Kafka source options for reading the tick topic.

    ``min_partitions`` splits the offset ranges over more tasks than the topic
    has partitions; ``max_offsets_per_trigger`` bounds a stream's micro-batches.

    A bounded read starts at the earliest retained offsets (or at a start
    time) and tolerates offsets that expired: a start at ``latest`` is
    meaningless for a batch. A stream resumes from its checkpoint and starts
    at ``latest`` only on its very first run.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic, "failOnDataLoss": "false"}
    if start_timestamp_ms is not None:
        options["startingTimestamp"] = str(start_timestamp_ms)
    else:
        options["startingOffsets"] = "earliest" if bounded else "latest"
    if bounded:
        options["endingOffsets"] = "latest"
    elif max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def read_kafka_log(spark: SparkSession, servers: str, topic: str, start_timestamp_ms: int | None = None, min_partitions: int | None = None) -> DataFrame:
    return spark.read.format("kafka").options(**kafka_log_options(servers, topic, True, start_timestamp_ms, min_partitions)).load()


def stream_kafka_log(spark: SparkSession, servers: str, topic: str, min_partitions: int | None = None, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The tick topic as a stream (options as in ``kafka_log_options``)."""
    options = kafka_log_options(servers, topic, False, None, min_partitions, max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**options).load()


def append_records(records: DataFrame, location: str, topic: str = "trade_ticks", time: str | None = None, first_partition: int = 0) -> DataFrame:
    """Append keyed records (key, value) to a log kept as Parquet files; returns the log.

    Every writing task fills a partition of its own, from ``first_partition`` on;
    sorted records keep their order in (partition, offset). Offsets continue after the
    largest one in the log, so a position is never used twice. The log time is
    the column ``time``, or now. For a Kafka topic, write key and value with
    Spark's Kafka sink instead, which assigns the positions itself.
    """
    spark = records.sparkSession
    last = read_written(spark, location, LOG_SCHEMA).agg(F.max("offset")).first()[0]
    position = F.monotonically_increasing_id()
    placed = records.select(
        "key", "value", F.lit(topic).alias("topic"), (F.shiftright(position, 33) + first_partition).cast("int").alias("partition"),
        (position.bitwiseAND(F.lit((1 << 33) - 1)) + F.lit(0 if last is None else last + 1)).alias("offset"),
        (F.col(time) if time else F.current_timestamp()).alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    placed.write.mode("append").parquet(location)
    return spark.read.schema(LOG_SCHEMA).parquet(location)


def stream_file_log(
    spark: SparkSession, directory: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None, spread_to: int | None = None
) -> DataFrame:
    """Log records from Parquet files landing in ``directory``, as a stream.

    Every file already there counts as new on the first run; progress is kept
    in the query's checkpoint, so a restart neither repeats nor skips files.
    ``spread_to`` round-robins each micro-batch over that many tasks before
    decoding, for logs landing as a few large files (a Kafka source gets the
    same from its ``minPartitions`` option).
    """
    reader = spark.readStream.schema(LOG_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(directory)
    return stream.repartition(spread_to) if spread_to else stream
