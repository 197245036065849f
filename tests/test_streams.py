import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import TICKS, rules, tick_json, tick_log
from tickforge.operators import ingest, series
from tickforge.sources.log import stream_file_log
from tickforge.streaming import streams

ARROW_LOG = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                       ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])


def _write_log(directory, name, ticks):
    rows = [(None, tick_json(sym, p, v, t), "trade_ticks", 0, seq, (t + 100) * 1000, 0) for seq, sym, p, v, t in ticks]
    table = pa.Table.from_pylist([dict(zip(ARROW_LOG.names, r)) for r in rows], schema=ARROW_LOG)
    pq.write_table(table, f"{directory}/{name}")


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_points_survive_a_restart(spark, tmp_path):
    logdir = tmp_path / "log"
    logdir.mkdir()
    out, ckpt = str(tmp_path / "points"), str(tmp_path / "ckpt")
    _write_log(logdir, "a.parquet", TICKS[:6])
    _run(streams.start_point_ingest(stream_file_log(spark, str(logdir)), out, ckpt, streams.CATCH_UP_TRIGGER))
    _write_log(logdir, "b.parquet", TICKS[6:])
    _run(streams.start_point_ingest(stream_file_log(spark, str(logdir)), out, ckpt, streams.CATCH_UP_TRIGGER))
    got = streams.read_market_points(spark, out)
    assert got.count() == 9
    raw = spark.read.parquet(out)
    assert raw.count() == 10  # each valid tick written once, none repeated
    batch = series.to_market_points(series.dedup_points(ingest.valid_ticks(ingest.decode_ticks(tick_log(spark)))))
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_rule_edits_apply_from_the_next_batch(spark, tmp_path):
    logdir, rulesdir = tmp_path / "log", str(tmp_path / "rules")
    logdir.mkdir()
    rule_1 = (1, 1, "BTCUSDT", "PRICE", "UP", 110.0, True)
    rule_2 = (2, 1, "BTCUSDT", "PRICE", "DOWN", 90.0, True)
    ticks = {t[0]: t for t in TICKS}
    rules(spark, [rule_2]).write.parquet(rulesdir)
    out, ckpt = str(tmp_path / "alerts"), str(tmp_path / "ckpt")

    def load():
        return spark.read.parquet(rulesdir)

    _write_log(logdir, "a.parquet", [ticks[1], ticks[2]])
    _run(streams.start_alerts(stream_file_log(spark, str(logdir)), load, streams.file_publisher(out), ckpt, streams.CATCH_UP_TRIGGER))
    rules(spark, [rule_1, rule_2]).write.mode("overwrite").parquet(rulesdir)
    _write_log(logdir, "b.parquet", [ticks[3], ticks[4], ticks[5]])
    _run(streams.start_alerts(stream_file_log(spark, str(logdir)), load, streams.file_publisher(out), ckpt, streams.CATCH_UP_TRIGGER))
    got = sorted(r.key for r in streams.read_alert_messages(spark, out).collect())
    assert got == ["1", "2"]  # rule 2 on tick 3, rule 1 on tick 5; tick 2 is not matched afterwards


def test_stream_equals_batch_for_ticks_and_latest_price(spark, tmp_path):
    logdir = tmp_path / "log"
    logdir.mkdir()
    _write_log(logdir, "a.parquet", TICKS)
    feed, latest = str(tmp_path / "feed"), str(tmp_path / "latest")
    _run(streams.start_tick_feed(stream_file_log(spark, str(logdir)), str(tmp_path / "c1"), feed, streams.CATCH_UP_TRIGGER))
    assert spark.read.parquet(feed).count() == len(TICKS)
    _run(streams.start_latest_price(stream_file_log(spark, str(logdir)), latest, str(tmp_path / "c2"), streams.CATCH_UP_TRIGGER))
    got = {r.symbol: (r.real_price, r.time) for r in streams.read_latest_prices(spark, latest).collect()}
    assert got == {"BTCUSDT": (120.0, "01:00:00"), "ETHUSDT": (6.0, "00:40:00"), "SHIBUSDT": (0.0, "00:30:00"), "XRPUSDT": (0.0, "00:45:00")}


def test_alert_stream_publishes_exactly_the_batch_messages(spark, odd):
    from collections import Counter

    from tickforge.plans import alerts as alert_plans
    from tickforge.plans import live

    streamed = Counter((r.key, r.value) for r in live.stream_alerts(spark, odd).collect())
    batch = Counter((r.key, r.value) for r in alert_plans.alert_messages(spark, odd).collect())
    assert streamed == batch


def test_streams_read_a_log_stored_as_a_folder(spark, tmp_path):
    """A folder of files and a single file give the same rows; rules that never match give an empty table."""
    from tickforge.plans import live

    one, many = tmp_path / "one", tmp_path / "many"
    (many / "tick_log.parquet").mkdir(parents=True)
    one.mkdir()
    _write_log(one, "tick_log.parquet", TICKS)
    _write_log(many / "tick_log.parquet", "part-0.parquet", TICKS[:5])
    _write_log(many / "tick_log.parquet", "part-1.parquet", TICKS[5:])
    for base in (one, many):
        rules(spark, [(1, 1, "BTCUSDT", "PRICE", "UP", 1e9, True)]).write.parquet(str(base / "alert_rules.parquet"))
    for job in (live.log_stream, live.stream_ticks, live.stream_points, live.stream_forecasts, live.stream_alerts, live.stream_latest_price):
        a, b = (sorted(map(repr, job(spark, str(base)).drop("offset", "log_ts").collect())) for base in (one, many))
        assert a == b, job.__name__
    assert live.stream_alerts(spark, str(one)).columns == ["key", "value"] and a


def test_log_tail_resumes_after_a_restart(spark, tmp_path):
    logdir, out, ckpt = tmp_path / "log", str(tmp_path / "out"), str(tmp_path / "ckpt")
    logdir.mkdir()
    for name, ticks in (("a.parquet", TICKS[:6]), ("b.parquet", TICKS[6:])):
        _write_log(logdir, name, ticks)
        _run(streams.start_log_tail(stream_file_log(spark, str(logdir)), out, ckpt, streams.CATCH_UP_TRIGGER))
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == sorted(t[0] for t in TICKS)


def _catch_up(spark, start, logdir, name, ticks, *places):
    """Add a file of ticks to the log and let a job read it from where it stopped."""
    _write_log(logdir, name, ticks)
    _run(start(stream_file_log(spark, str(logdir)), *places, streams.CATCH_UP_TRIGGER))


def test_late_ticks_correct_their_minute_and_write_no_other(spark, tmp_path):
    logdir, places = tmp_path / "log", [str(tmp_path / name) for name in ("points", "minutes", "ckpt")]
    logdir.mkdir()
    _catch_up(spark, streams.start_minutes, logdir, "a.parquet", TICKS, *places)
    rows = lambda: {(r.symbol, r.minute.hour, r.minute.minute): (r.points, r.last_price, r.mean_price, r.volume) for r in streams.read_minutes(spark, places[1]).collect()}
    first = rows()
    assert first[("BTCUSDT", 0, 0)] == (2, 110.0, 105.0, 3.0) and first[("ETHUSDT", 0, 10)] == (1, 8.0, 8.0, 1.0)
    # One tick replaces the first point of its millisecond, the other is late for its minute.
    late = [(50, "BTCUSDT", 200.0, 5.0, TICKS[0][4]), (51, "BTCUSDT", 90.0, None, TICKS[0][4] + 1000)]
    _catch_up(spark, streams.start_minutes, logdir, "b.parquet", late, *places)
    assert rows() == {**first, ("BTCUSDT", 0, 0): (3, 110.0, 400.0 / 3, 7.0)}
    assert spark.read.parquet(places[1]).count() == len(first) + 1


def test_charts_from_minutes_equal_charts_from_ticks(spark, odd, tmp_path):
    from tickforge.plans import live, series

    live.stream_minutes(spark, odd).withColumn("written", F.lit(0).cast("long")).createOrReplaceTempView("minutes_now")
    streams.live_table(spark, str(tmp_path / "market_minutes.parquet"), streams.MINUTE_SCHEMA, "minute").append(spark.table("minutes_now"))
    for query in (series.price_history, series.downsample_last, series.sparkline):
        stored, derived = ([[round(v, 6) if isinstance(v, float) else v for v in row] for row in sorted(query(spark, base).collect(), key=repr)] for base in (str(tmp_path), odd))
        assert stored == derived and derived, query.__name__


def test_latest_price_writes_only_the_symbols_of_a_batch(spark, tmp_path):
    logdir, places = tmp_path / "log", [str(tmp_path / name) for name in ("latest", "ckpt")]
    logdir.mkdir()
    _catch_up(spark, streams.start_latest_price, logdir, "a.parquet", TICKS, *places)
    before = spark.read.parquet(places[0]).count()
    prices = lambda: {r.symbol: r.real_price for r in streams.read_latest_prices(spark, places[0]).collect()}
    known = prices()
    _catch_up(spark, streams.start_latest_price, logdir, "b.parquet", [(60, "ETHUSDT", 9.5, 1.0, TICKS[4][4])], *places)
    assert spark.read.parquet(places[0]).count() == before + 1 and prices() == {**known, "ETHUSDT": 9.5}
    _catch_up(spark, streams.start_latest_price, logdir, "c.parquet", [(61, "ETHUSDT", 1.0, 1.0, TICKS[0][4])], *places)
    assert prices() == {**known, "ETHUSDT": 9.5}  # a late tick changes nothing


def test_live_ingest_merges_its_small_files(spark, tmp_path):
    logdir, out = tmp_path / "log", str(tmp_path / "points")
    logdir.mkdir()
    for k, tick in enumerate(TICKS[:6]):
        _write_log(logdir, f"{k}.parquet", [tick])
    log = stream_file_log(spark, str(logdir), max_files_per_trigger=1)
    _run(streams.start_point_ingest(log, out, str(tmp_path / "ckpt"), streams.CATCH_UP_TRIGGER, merge_every=3))
    table = streams.live_table(spark, out, streams.POINT_LOG_SCHEMA, "timestamp")
    assert table.files()["2024-01-01"][0] < 6 and streams.read_points(spark, out).count() == 6


def test_ticks_are_shown_in_full_on_their_way_to_the_table(spark, tmp_path, capfd):
    part = pa.RecordBatch.from_pylist([{"symbol": "X" * 5000, "price": 1.5}, {"symbol": None, "price": None}])
    assert list(streams.print_rows(iter([part]), 7)) == [part]
    assert capfd.readouterr().out == f"7\t{'X' * 5000}\t1.5\n7\tNone\tNone\n"
    logdir, out = tmp_path / "log", str(tmp_path / "out")
    logdir.mkdir()
    _write_log(logdir, "a.parquet", TICKS)
    # What the display passes on is what the table gets, so the log is read once.
    show = lambda batch, batch_id: streams.show_all(batch, batch_id).where("offset > 5")
    _run(streams.start_tick_feed(stream_file_log(spark, str(logdir)), str(tmp_path / "ckpt"), out, streams.CATCH_UP_TRIGGER, show))
    assert spark.read.parquet(out).count() == len(TICKS) - 5


def test_latest_price_reads_its_state_in_separate_tasks(spark, tmp_path, monkeypatch):
    logdir, plans, append = tmp_path / "log", [], streams.DatedTable.append
    logdir.mkdir()

    def noted(table, rows, *batch):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return append(table, rows, *batch)

    monkeypatch.setattr(streams.DatedTable, "append", noted)
    _catch_up(spark, streams.start_latest_price, logdir, "a.parquet", TICKS, str(tmp_path / "latest"), str(tmp_path / "ckpt"))
    assert plans and not any("Repartition 1, false" in plan for plan in plans)


def test_jobs_that_share_a_log_count_as_they_do_alone(spark, tmp_path):
    from tickforge.streaming.counts import BatchCounter, read_counts

    logdir, ckpt, counts, cached = tmp_path / "log", str(tmp_path / "ckpt"), str(tmp_path / "counts"), []
    logdir.mkdir()
    rule = rules(spark, [(1, 1, "BTCUSDT", "PRICE", "UP", 110.0, True), (2, 1, "BTCUSDT", "PRICE", "UP", 120.0, True)])
    counter = lambda job: BatchCounter(spark, counts, job)
    jobs = [
        streams.point_job(spark, str(tmp_path / "points"), ckpt, counter=counter("points")),
        lambda batch, batch_id: cached.append(batch.storageLevel.useMemory),
        streams.forecast_job(spark, str(tmp_path / "forecasts"), ckpt, counter=counter("forecasts")),
        lambda batch, batch_id: cached.append(batch.storageLevel.useMemory),
        streams.alert_job(spark, lambda: rule, streams.file_publisher(str(tmp_path / "messages")), ckpt, counter("alerts")),
    ]
    for name, ticks in (("a.parquet", TICKS[:4]), ("b.parquet", TICKS[4:])):
        _write_log(logdir, name, ticks)
        _run(streams.start_together(stream_file_log(spark, str(logdir)), jobs, ckpt, streams.CATCH_UP_TRIGGER))
    assert {row.job: tuple(row)[2:] for row in read_counts(spark, counts).collect()} == {"points": (12, 10, 10), "forecasts": (12, 10, 10), "alerts": (12, 2, 3)}
    assert cached == [True] * 4  # decoded once for all jobs
    assert streams.read_points(spark, str(tmp_path / "points")).count() == 9
