"""Live jobs over the tick log, as Structured Streaming queries.

Each job needs a checkpoint location: progress (and, for the latest-price
job, aggregation state) lives there, so a restart resumes after the last
committed micro-batch, losing and repeating nothing. Sinks are idempotent
per micro-batch: file sinks commit through their own log, dated tables know the
last batch of each writer, and message folders are named by the batch id, so a
batch replayed after a failure adds nothing.

Point tables keep every valid tick's log position; readers collapse a
symbol's ticks in one millisecond to the greatest position, as a point
store overwrites them. That keeps the writers stateless.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickforge.functions.columns import MS_PER_DAY, MS_PER_MINUTE, event_ms_of_key, floor_ms, ms_to_ts, order_key, round_half_away, utc_date, utc_hms
from tickforge.operators import alerts, forecast, ingest
from tickforge.operators.series import dedup_points, minute_rows, to_market_points
from tickforge.sources.dated import DatedTable
from tickforge.sources.sinks import exists, read_text, read_written
from tickforge.streaming.counts import BatchCounter

LIVE_TRIGGER = {"processingTime": "2 seconds"}
CATCH_UP_TRIGGER = {"availableNow": True}
RECORD_SCHEMA = "partition int, offset long, log_ts timestamp, key_text string, value_text string"
TICK_SCHEMA = "partition int, offset long, symbol string, price double, volume double, timestamp long"
POINT_LOG_SCHEMA = "partition int, offset long, symbol string, timestamp long, price double, volume double"
FORECAST_LOG_SCHEMA = (
    "partition int, offset long, symbol string, timestamp long, price double, "
    "predicted_price double, trend string, confidence_score double"
)
MESSAGE_SCHEMA = "key string, value string"
LATEST_SCHEMA = "symbol string, _key decimal(38,0), price double"
MINUTE_SCHEMA = (
    "symbol string, minute timestamp, points long, last_price double, high double, low double, mean_price double, "
    "volume double, written long"
)
# Live tables change every few seconds: few old versions are kept, and small files are merged every MERGE_BATCHES batches.
LIVE_VERSIONS = 10
MERGE_BATCHES = 64


def _require(checkpoint: str | None) -> str:
    if not checkpoint:
        raise ValueError("a streaming job needs a checkpoint location")
    return checkpoint


def _start(writer, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", _require(checkpoint)).queryName(name)
    return writer.trigger(**(trigger or LIVE_TRIGGER)).start()


# -- log tail and tick feed ---------------------------------------------------

def start_log_tail(log_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Every record, key and value as text, appended to a Parquet table."""
    records = ingest.log_records(log_stream)
    return _start(records.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, trigger, "log_tail")


def print_rows(parts: Iterator[pa.RecordBatch], batch_id: int) -> Iterator[pa.RecordBatch]:
    """Print each row in full and pass it on. Tasks share an output, so every line is written in one piece."""
    for part in parts:
        for row in zip(*(column.to_pylist() for column in part.columns)):
            print("\t".join(map(str, (batch_id, *row))) + "\n", end="", flush=True)
        yield part


def show_all(batch: DataFrame, batch_id: int) -> DataFrame:
    """The same rows, printed by the tasks that make them: all are shown, and none passes through the driver."""
    return batch.mapInArrow(lambda parts: print_rows(parts, batch_id), batch.schema)


def start_tick_feed(log_stream: DataFrame, checkpoint: str, out: str | None = None, trigger: dict | None = None, show: Callable[[DataFrame, int], DataFrame] = show_all) -> StreamingQuery:
    """Decoded ticks, unfiltered, shown row by row as they arrive; with ``out`` also appended to a table there.

    ``show`` gets each batch and returns its rows, which it shows when they are read. They
    are read once, on their way to the table. The default prints on the executors.
    """
    ticks = ingest.decode_ticks(log_stream).select("partition", "offset", "symbol", "price", "volume", "timestamp")
    table = None if out is None else live_table(log_stream.sparkSession, out, TICK_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        shown = show(batch, batch_id)
        if table is None:
            shown.write.format("noop").mode("overwrite").save()
        else:
            table.append(shown, query_id(table.spark, checkpoint), batch_id)

    return _start(ticks.writeStream.foreachBatch(handle), _require(checkpoint), trigger, "tick_feed")


# -- point ingest ----------------------------------------------------------------

POINT_LOG_COLUMNS = ["partition", "offset", "symbol", "timestamp", "price", "volume"]


def live_table(spark: SparkSession, location: str, schema: str, time: str | None = None) -> DatedTable:
    return DatedTable(spark, location, schema, time, LIVE_VERSIONS)


def _timed(decoded: DataFrame) -> DataFrame:
    return ingest.valid_ticks(decoded).where(F.col("timestamp").isNotNull())


def point_log(ticks: DataFrame) -> DataFrame:
    """Timed ticks as rows of the point table, which lies by date."""
    return ticks.where(F.col("timestamp").isNotNull()).select(*POINT_LOG_COLUMNS)


def write_points(ticks: DataFrame, out: str) -> None:
    """Append valid ticks to the point table in one batch, for a backfill of what the stream missed."""
    live_table(ticks.sparkSession, out, POINT_LOG_SCHEMA, "timestamp").append(point_log(ticks))


def _append_batches(
    table: DatedTable, checkpoint: str, order: list[str], rows: Callable[[DataFrame], DataFrame], merge_every: int, counter: BatchCounter | None,
):
    """A ``foreachBatch`` handler that adds what ``rows`` makes of each batch once, and merges small files now and then."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        writer = query_id(table.spark, checkpoint)
        # A batch that several jobs share is kept by whoever deals it out.
        own = counter is not None and not batch.is_cached
        if own:
            batch = batch.persist()
        table.append(rows(batch).select(table.columns), writer, batch_id)
        if counter is not None:
            counter(batch, rows(batch), writer, batch_id)
        if own:
            batch.unpersist()
        if batch_id % merge_every == merge_every - 1:
            table.merge(order)

    return handle


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a streaming query keeps as long as its checkpoint; batches are counted per id."""
    return json.loads(read_text(spark, f"{checkpoint}/metadata"))["id"]


Job = Callable[[DataFrame, int], None]


def start_together(log_stream: DataFrame, jobs: list[Job], checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run several jobs over the decoded log as one query, which reads and decodes each batch once for all.

    ``jobs`` are made by ``point_job``, ``forecast_job`` and ``alert_job`` with the same
    checkpoint. If one fails, the batch is given to all of them again.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for job in jobs:
                job(batch, batch_id)
        finally:
            batch.unpersist()

    return _start(ingest.decode_ticks(log_stream).writeStream.foreachBatch(handle), _require(checkpoint), trigger, "jobs")


def point_job(spark: SparkSession, out: str, checkpoint: str, merge_every: int = MERGE_BATCHES, counter: BatchCounter | None = None) -> Job:
    """Adds the valid, timed ticks of each decoded batch to the point log."""
    return _append_batches(live_table(spark, out, POINT_LOG_SCHEMA, "timestamp"), _require(checkpoint), ["symbol", "timestamp"], _timed, merge_every, counter)


def start_point_ingest(log_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, merge_every: int = MERGE_BATCHES, counter: BatchCounter | None = None) -> StreamingQuery:
    """Valid, timed ticks appended to the point log; malformed records are dropped, not fatal."""
    job = point_job(log_stream.sparkSession, out, checkpoint, merge_every, counter)
    return _start(ingest.decode_ticks(log_stream).writeStream.foreachBatch(job), checkpoint, trigger, "point_ingest")


def _stored(spark: SparkSession, location: str, schema: str, time: str, start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
    """A live table's rows in [start_ms, end_ms); tables that earlier releases wrote as plain folders by date are read too."""
    days = [None if ms is None else str(dt.date(1970, 1, 1) + dt.timedelta(ms // MS_PER_DAY)) for ms in (start_ms, end_ms)]
    table = live_table(spark, location, schema, time)
    if table.versions() or not exists(spark, location):
        log = table.read(first=days[0], last=days[1])
    else:
        log = spark.read.schema(f"{schema}, date date").parquet(location)
    at = F.col(time)
    literal = (lambda ms: ms_to_ts(ms)) if log.schema[time].dataType.typeName() == "timestamp" else F.lit
    if start_ms is not None:
        log = log.where((F.col("date") >= F.lit(days[0]).cast("date")) & (at >= literal(start_ms)))
    if end_ms is not None:
        log = log.where((F.col("date") <= F.lit(days[1]).cast("date")) & (at < literal(end_ms)))
    return log


def read_points(spark: SparkSession, location: str, start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
    """Stored points, one row per (symbol, millisecond), last write wins.

    With a time range [start_ms, end_ms), the date partitions outside it are
    pruned and the millisecond filter is pushed into the Parquet scan, so a
    chart over two hours reads two hours of points, not the whole table.
    """
    return dedup_points(_stored(spark, location, POINT_LOG_SCHEMA, "timestamp", start_ms, end_ms).select(*POINT_LOG_COLUMNS))


def read_market_points(spark: SparkSession, location: str, start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
    """Stored points as the market_data measurement."""
    return to_market_points(read_points(spark, location, start_ms, end_ms))


# -- minute history ----------------------------------------------------------------

def start_minutes(log_stream: DataFrame, points: str, minutes: str, checkpoint: str, trigger: dict | None = None, merge_every: int = MERGE_BATCHES) -> StreamingQuery:
    """Keep one row per symbol and minute up to date beside the point table.

    Each batch is added to the points first. The minutes on which its ticks fall are
    then computed anew from the stored points, so a late tick corrects its minute and
    a replaced point no longer counts. Only those minutes are written; readers take the
    newest row of each. A batch that failed in between is done again without repeating
    its points.
    """
    spark, checkpoint = log_stream.sparkSession, _require(checkpoint)
    point_table = live_table(spark, points, POINT_LOG_SCHEMA, "timestamp")
    minute_table = live_table(spark, minutes, MINUTE_SCHEMA, "minute")

    def handle(batch: DataFrame, batch_id: int) -> None:
        writer = query_id(spark, checkpoint)
        batch = batch.persist()
        try:
            point_table.append(batch, writer, batch_id)
            start = floor_ms("timestamp", MS_PER_MINUTE)
            low, high = batch.agg(F.min(start), F.max(start) + MS_PER_MINUTE).first()
            if low is None:
                return
            touched = batch.select("symbol", start.alias("_start")).distinct()
            # One row per day.
            days = [row[0] for row in batch.select(utc_date("timestamp")).distinct().collect()]
            near = point_table.read(dates=days).where(F.col("timestamp").between(low, high - 1))
            due = near.withColumn("_start", start).join(touched, ["symbol", "_start"], "left_semi")
            rows = minute_rows(dedup_points(due.select(*POINT_LOG_COLUMNS)))
            minute_table.append(rows.withColumn("written", F.lit(max(minute_table.versions(), default=0)).cast("long")), writer, batch_id)
        finally:
            batch.unpersist()
        if batch_id % merge_every == merge_every - 1:
            point_table.merge(["symbol", "timestamp"])
            minute_table.merge(["symbol", "minute"])

    ticks = point_log(ingest.valid_ticks(ingest.decode_ticks(log_stream)))
    return _start(ticks.writeStream.foreachBatch(handle), checkpoint, trigger, "minutes")


def read_minutes(spark: SparkSession, location: str, start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
    """The stored minutes that start in [start_ms, end_ms), one row per symbol and minute."""
    rows = _stored(spark, location, MINUTE_SCHEMA, "minute", start_ms, end_ms)
    values = [field for field in rows.columns if field not in ("symbol", "minute", "written", "date")]
    newest = rows.groupBy("symbol", "minute").agg(F.max_by(F.struct(*values), "written").alias("_row"))
    return newest.select("symbol", "minute", "_row.*")


# -- forecasts -------------------------------------------------------------------

FORECAST_LOG_COLUMNS = ["partition", "offset", "symbol", "timestamp", "price", "predicted_price", "trend", "confidence_score"]


def forecast_job(spark: SparkSession, out: str, checkpoint: str, forecast_col=None, merge_every: int = MERGE_BATCHES, counter: BatchCounter | None = None) -> Job:
    """Adds the scored ticks of each decoded batch to the forecast log."""
    score = lambda decoded: forecast.score(_timed(decoded), forecast_col)
    return _append_batches(live_table(spark, out, FORECAST_LOG_SCHEMA, "timestamp"), _require(checkpoint), ["symbol", "timestamp"], score, merge_every, counter)


def start_forecasts(log_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, forecast_col=None, merge_every: int = MERGE_BATCHES, counter: BatchCounter | None = None) -> StreamingQuery:
    """Valid, timed ticks scored by the volume forecast (or another) into the forecast log."""
    job = forecast_job(log_stream.sparkSession, out, checkpoint, forecast_col, merge_every, counter)
    return _start(ingest.decode_ticks(log_stream).writeStream.foreachBatch(job), checkpoint, trigger, "forecasts")


def write_forecasts(scored: DataFrame, out: str) -> None:
    """Append scored, timed ticks to the forecast log in one batch."""
    rows = scored.where(F.col("timestamp").isNotNull()).select(*FORECAST_LOG_COLUMNS)
    live_table(scored.sparkSession, out, FORECAST_LOG_SCHEMA, "timestamp").append(rows)


def read_forecast_points(spark: SparkSession, forecast_log: str, start_ms: int | None = None, end_ms: int | None = None) -> DataFrame:
    """Stored forecast points; with a time range only its days and row groups are read."""
    from tickforge.plans.forecast import forecast_points_of

    return forecast_points_of(_stored(spark, forecast_log, FORECAST_LOG_SCHEMA, "timestamp", start_ms, end_ms))


# -- alerts ----------------------------------------------------------------------

Publisher = Callable[[DataFrame, int], None]


def file_publisher(directory: str) -> Publisher:
    """Writes each batch's messages to ``directory/batch_id=N``; a replay overwrites its own batch."""

    def publish(messages: DataFrame, batch_id: int) -> None:
        messages.write.mode("overwrite").parquet(f"{directory}/batch_id={batch_id}")

    return publish


def kafka_publisher(servers: str, topic: str, options: dict | None = None) -> Publisher:
    """Publishes messages to the alerts topic; a failed send fails the batch, which is then replayed."""

    def publish(messages: DataFrame, batch_id: int) -> None:
        messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).options(**(options or {})).save()

    return publish


def alert_batch_handler(
    load_rules: Callable[[], DataFrame], publish: Publisher, include_inactive: bool = False, count: Callable[[DataFrame, DataFrame, int], None] | None = None,
):
    """The per-micro-batch alert step: reload rules, match, publish if anything matched.

    Errors are not swallowed: a failing batch stops the query, and it is
    replayed from the checkpoint on restart (consumers tolerate repeats).
    ``count`` gets each batch with its matches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        # One reading of the rules serves the size check and the match, so an edit can't fall in between.
        rules = load_rules().persist()
        matches = alerts.pair_rules(batch, rules, include_inactive).persist()
        try:
            if not matches.isEmpty():
                publish(alerts.alert_messages(matches), batch_id)
            if count is not None:
                count(batch, matches, batch_id)
        finally:
            matches.unpersist()
            rules.unpersist()

    return handle


def alert_job(spark: SparkSession, load_rules: Callable[[], DataFrame], publish: Publisher, checkpoint: str, counter: BatchCounter | None = None) -> Job:
    """Matches each decoded batch against the current rules and publishes the messages."""
    count = None if counter is None else lambda batch, matches, batch_id: counter(batch, matches, query_id(spark, checkpoint), batch_id)
    return alert_batch_handler(load_rules, publish, count=count)


def start_alerts(
    log_stream: DataFrame, load_rules: Callable[[], DataFrame], publish: Publisher, checkpoint: str, trigger: dict | None = None, counter: BatchCounter | None = None,
) -> StreamingQuery:
    job = alert_job(log_stream.sparkSession, load_rules, publish, checkpoint, counter)
    return _start(ingest.decode_ticks(log_stream).writeStream.foreachBatch(job), checkpoint, trigger, "alerts")


def read_alert_messages(spark: SparkSession, directory: str) -> DataFrame:
    """All published messages; none if no batch matched anything."""
    return read_written(spark, directory, MESSAGE_SCHEMA).select("key", "value")


# -- latest price ------------------------------------------------------------------

def latest_state(log_stream: DataFrame) -> DataFrame:
    """Per-symbol streaming aggregate of the newest tick (state: one row per symbol)."""
    ticks = ingest.valid_ticks(ingest.decode_ticks(log_stream)).where(F.col("timestamp").isNotNull())
    return ticks.select("symbol", "price", order_key().alias("_key")).groupBy("symbol").agg(
        F.max("_key").alias("_key"), F.max_by("price", "_key").alias("price")
    )


def newest_prices(rows: DataFrame) -> DataFrame:
    """One row per symbol: its newest price."""
    newest = rows.groupBy("symbol").agg(F.max("_key").alias("_key"), F.max_by("price", "_key").alias("price"))
    return newest.withColumn("date", F.date_from_unix_date(F.lit(0)))


def start_latest_price(log_stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, merge_every: int = MERGE_BATCHES) -> StreamingQuery:
    """Write the newest price of the symbols that a batch holds ticks of, and of no others.

    The rows of a symbol are merged into one every ``merge_every`` batches, so the
    table stays one small folder and a few recent ones. The state keeps every symbol, as
    a late tick must not replace a newer price; readers drop idle symbols by their clock.
    """
    table = live_table(log_stream.sparkSession, out, LATEST_SCHEMA)

    def write(prices: DataFrame, batch_id: int) -> None:
        # One file, yet a task for each part of the state: a coalesce would have one task hold them all.
        table.append(prices.repartition(1), query_id(table.spark, checkpoint), batch_id)
        if batch_id % merge_every == merge_every - 1:
            table.merge(["symbol"], everything=True, reduce=newest_prices)

    writer = latest_state(log_stream).writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, trigger, "latest_price")


def read_latest_prices(spark: SparkSession, out: str, now_ms: int | None = None, stale_ms: int = 10_000) -> DataFrame:
    """Latest price per symbol; with a clock, stale symbols drop out."""
    newest = newest_prices(live_table(spark, out, LATEST_SCHEMA).read())
    ms = event_ms_of_key(F.col("_key"))
    rows = newest.select(
        "symbol",
        ms_to_ts(ms).alias("event_time"),
        utc_hms(ms).alias("time"),
        round_half_away("price", 2).alias("real_price"),
        round_half_away("price", 2).alias("predicted_price"),
        ms.alias("_ms"),
    )
    if now_ms is not None:
        rows = rows.where(F.col("_ms") > F.lit(now_ms - stale_ms))
    return rows.drop("_ms")
