"""Audits of the tick log: unusable and repeated records, and the health of the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.columns import MS_PER_MINUTE, floor_ms, is_finite, ts_to_ms, utc_date
from tickforge.functions.json import read_object


def find_defects(decoded: DataFrame) -> DataFrame:
    """Add ``reason``: the first thing that makes a record unusable, NULL for a good one.

    ``decoded`` is what ``decode_ticks`` gives, with the log's ``value``. Zero and
    negative prices and missing volumes are no defects.
    """
    # Only records without a symbol are read again, to tell a missing member from a broken payload.
    not_object = F.col("symbol").isNull() & read_object(F.col("value").cast("string"), "symbol").isNull()
    return decoded.withColumn(
        "reason",
        F.when(F.col("value").isNull(), "no_value").when(not_object, "not_object").when(F.col("symbol").isNull(), "no_symbol")
        .when(~is_finite("price"), "bad_price").when(F.col("event_time").isNull(), "no_time"),
    )


def find_repeats(records: DataFrame) -> DataFrame:
    """Give good records the reason 'repeat' if an earlier one has the same value.

    Earlier is the order (log time, partition, offset). Values are compared by
    SHA-256, in bytes, as every record's digest is shuffled. Only values that occur more than once take part in the join.
    """
    place, digest = F.struct("log_ts", "partition", "offset"), F.when(F.col("reason").isNull(), F.unhex(F.sha2("value", 256)))
    seen = records.where("reason is null").groupBy(digest.alias("_digest")).agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("_n"))
    marked = records.withColumn("_value_digest", digest).join(seen.where("_n > 1"), F.col("_value_digest") == F.col("_digest"), "left")
    repeat = F.when(F.col("_first").isNotNull() & (place != F.col("_first")), "repeat")
    return marked.withColumn("reason", F.coalesce("reason", repeat)).select(records.columns)


def defects_per_day(defects: DataFrame) -> DataFrame:
    """Records per UTC log date and reason."""
    return defects.groupBy(utc_date(ts_to_ms("log_ts")).alias("log_date"), "reason").agg(F.count(F.lit(1)).alias("records"))


def feed_health(ticks: DataFrame) -> DataFrame:
    """Trades, delays and the longest silence per symbol and UTC log date, from valid ticks.

    A tick's delay is its log time minus its trade time. The percentiles are the
    smallest delays that half and 99% of the ticks don't exceed. A silence ends
    with a tick and belongs to that tick's date, wherever it began.

    No task sees all ticks of a symbol: delays are counted before they are
    ranked, and silences are found within minutes, then between them.
    """
    timed = ticks.where(F.col("timestamp").isNotNull()).select("symbol", ts_to_ms("log_ts").alias("log_ms"), "timestamp")
    day = ["symbol", "log_date"]
    delays = timed.groupBy("symbol", utc_date("log_ms").alias("log_date"), (F.col("log_ms") - F.col("timestamp")).alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*day)
    ranked = delays.withColumns({"upto": F.sum("n").over(whole.orderBy("delay")), "all": F.sum("n").over(whole)})
    percentile = lambda percent: F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("delay")))
    counted = ranked.groupBy(*day).agg(F.sum("n").alias("ticks"), percentile(50).alias("median_delay_ms"), percentile(99).alias("p99_delay_ms"))

    # A minute has at most 60,000 different milliseconds.
    minutes = timed.groupBy("symbol", floor_ms("log_ms", MS_PER_MINUTE).alias("minute")).agg(F.sort_array(F.collect_set("log_ms")).alias("times"))
    later = F.slice("times", F.lit(2), F.size("times"))
    inside = F.array_max(F.transform(later, lambda t, i: t - F.get("times", i)))
    gaps = minutes.select("symbol", "minute", inside.alias("inside"), F.get("times", F.lit(0)).alias("start"), F.array_max("times").alias("end"))
    before = F.lag("end").over(Window.partitionBy("symbol").orderBy("minute"))
    silent = gaps.withColumn("silence", F.greatest("inside", F.col("start") - before))
    longest = silent.groupBy("symbol", utc_date("minute").alias("log_date")).agg(F.max("silence").alias("longest"))
    # Ticks of one millisecond only have silences of 0 between them.
    silence = F.coalesce("longest", F.when(F.col("ticks") > 1, F.lit(0).cast("long")))
    return counted.join(longest, day).select(*day, "ticks", "median_delay_ms", "p99_delay_ms", silence.alias("longest_silence_ms"))


# Offsets are looked at in blocks, so that no task holds a whole log partition.
OFFSET_BLOCK = 1_000_000


def lost_offsets(log: DataFrame, stopped: Column, readable: Column) -> DataFrame:
    """The offset ranges that a job can't read any more when it restarts, one row per unbroken range.

    ``stopped`` tells which records the job had read when it stopped, ``readable`` which
    the log still holds at the restart. A partition is resumed after its greatest
    read offset, or at 0. From there to its greatest offset, every offset without a readable
    record is lost, whether it expired or never existed. ``resumes_at`` is the log time
    of the first record after the range, NULL at the end of a partition.
    """
    ends = log.groupBy("partition").agg(
        (F.coalesce(F.max(F.when(stopped, F.col("offset"))), F.lit(-1)) + 1).alias("start"), F.max("offset").alias("end")
    )
    # One row per log partition.
    left = log.where(readable).select("partition", "offset", "timestamp").join(F.broadcast(ends), "partition").where("offset >= start")
    block = F.floor(F.col("offset") / OFFSET_BLOCK)
    run = F.col("offset") - F.dense_rank().over(Window.partitionBy("partition", block).orderBy("offset"))
    runs = left.select("partition", block.alias("block"), run.alias("run"), "offset", "timestamp").groupBy("partition", "block", "run").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"), F.min_by("timestamp", "offset").alias("resumes_at")
    )
    after = F.col("end") + 1
    marks = runs.select("partition", "first", "last", "resumes_at").unionByName(
        ends.select("partition", after.alias("first"), after.alias("last"), F.lit(None).cast("timestamp").alias("resumes_at"))
    ).join(F.broadcast(ends.select("partition", "start")), "partition")
    before = F.coalesce(F.lag("last").over(Window.partitionBy("partition").orderBy("first")), F.col("start") - 1)
    lost = marks.withColumn("first_offset", before + 1).where("first_offset < first")
    return lost.select("partition", "first_offset", (F.col("first") - 1).alias("last_offset"), (F.col("first") - F.col("first_offset")).alias("lost"), "resumes_at")
