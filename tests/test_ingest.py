import datetime as dt
import json

from pyspark.sql import functions as F

from tests.helpers import is_nan, log_frame, ms
from tickforge.operators import ingest


def _decode(spark, payloads):
    rows = ingest.decode_ticks(log_frame(spark, payloads)).orderBy("offset").collect()
    return [(r.symbol, r.price, r.volume, r.timestamp) for r in rows]


def test_decode_keeps_only_members_of_the_right_json_type(spark):
    got = _decode(spark, [
        '{"symbol": "ORBXUSDT", "price": 41250.37, "volume": 0.013, "timestamp": 1772323200123}',
        '{"timestamp": 5, "volume": 2, "price": 9.19e-06, "symbol": " orbxusdt"}',   # reordered, spaces kept
        '{"symbol": "A", "price": "1.5", "volume": null, "timestamp": 5.0}',          # quoted number, float time
        '{"symbol": 7, "price": 1, "volume": 1, "timestamp": 1}',                      # numeric symbol
        '{"symbol": "A", "price": NaN, "volume": Infinity, "timestamp": 1}',           # bare tokens
        '{"symbol": "A", "price": "NaN", "volume": 1, "timestamp": 1}',                # quoted NaN is a string
        '{"symbol": "A", "price": 1',                                                  # truncated
        "ping", "[1, 2, 3]", "{}", "",
        '{"symbol": "B", "price": 2.5, "volume": 1, "timestamp": 3, "note": "' + "x" * 6000 + '"}',
        None,                                                                            # tombstone
    ])
    assert got[0] == ("ORBXUSDT", 41250.37, 0.013, 1772323200123)
    assert got[1] == (" orbxusdt", 9.19e-06, 2.0, 5)
    assert got[2] == ("A", None, None, None)
    assert got[3] == (None, 1.0, 1.0, 1)
    assert got[4][0] == "A" and is_nan(got[4][1]) and got[4][2] == float("inf") and got[4][3] == 1
    assert got[5] == ("A", None, 1.0, 1)
    for row in got[6:11]:
        assert row == (None, None, None, None)
    assert got[11] == ("B", 2.5, 1.0, 3)
    assert got[12] == (None, None, None, None)


# Payloads made up for the test: the awkward spellings a producer could emit.
# Payloads made up for the test, with the (symbol, price, volume, timestamp) they stand for.
_NOTHING = (None, None, None, None)
_AWKWARD_PAYLOADS = [
    ('{"symbol": "A", "price": NaN, "volume": 2, "timestamp": 3}', ("A", "nan", 2.0, 3)),
    ('{"symbol": "A", "price": "NaN", "volume": NaN, "timestamp": 3}', ("A", None, "nan", 3)),
    ('{"symbol": 7, "price": NaN, "volume": 2, "timestamp": 3}', (None, "nan", 2.0, 3)),
    ('{"symbol": "A", "x": 1, "x": 2, "price": 1, "volume": 2, "timestamp": 3}', ("A", 1.0, 2.0, 3)),
    ('{"symbol": "A", "price": "1", "volume": {"v": 2}, "timestamp": "3"}', ("A", None, None, None)),
    ('{"symbol": "A", "price": 1, "volume": 2, "timestamp": 3.5}', ("A", 1.0, 2.0, None)),
    ('{"symbol": "A\\nB", "price": -1.5e-7, "volume": 0, "timestamp": 0}', ("A\nB", -1.5e-7, 0.0, 0)),
    ("{'symbol': 'A', 'price': 1, 'volume': 2, 'timestamp': 3}", _NOTHING),
    ('{"symbol": "A", "price": 1, "volume": 2, "timestamp": 3} trailing', _NOTHING),
    ('{"symbol": "A", "price": 1, "volume": 2, "timestamp": 3}, {"symbol": "B"}', _NOTHING),
    ('[{"symbol": "A", "price": 1, "volume": 2, "timestamp": 3}]', _NOTHING),
    ('{"symbol": "A", "price": 1', _NOTHING), ("null", _NOTHING), ("5", _NOTHING), ("", _NOTHING), ("{}", _NOTHING), (None, _NOTHING),
]


def test_payloads_are_read_strictly(spark):
    log = log_frame(spark, [payload for payload, _ in _AWKWARD_PAYLOADS])
    rows = ingest.decode_ticks(log).orderBy("offset").select("symbol", "price", "volume", "timestamp").collect()
    plain = lambda row: tuple("nan" if isinstance(v, float) and v != v else v for v in row)
    assert [plain(r) for r in rows] == [fields for _, fields in _AWKWARD_PAYLOADS]


def test_frames_must_be_whole_json_objects(spark):
    data = '{"s": "A", "p": "1.5", "q": 2, "E": 3}'
    frames = spark.createDataFrame(
        [(f'{{"data": {data}}}',), (f'{{"data": {data}}} trailing',), (f"{{'data': {data}}}",), (f'{{"x": 1, "x": 2, "data": {data}}}',)], "message string"
    ).withColumn("received_at", F.lit(None).cast("timestamp"))
    assert [(r.symbol, r.price, r.volume, r.timestamp) for r in ingest.normalize_trades(frames).collect()] == [("A", 1.5, 2.0, 3)] * 2


def test_a_timestamp_beyond_spark_has_no_event_time(spark):
    log = log_frame(spark, [
        '{"symbol": "A", "price": 1, "volume": 1, "timestamp": 9223372036854775807}',
        '{"symbol": "A", "price": 1, "volume": 1, "timestamp": 9223372036854775}',
    ])
    decoded = ingest.decode_ticks(log).orderBy("offset")
    rows = decoded.select("timestamp", F.unix_millis("event_time").alias("ms")).collect()
    assert [tuple(r) for r in rows] == [(9223372036854775807, None), (9223372036854775, 9223372036854775)]
    assert [r.timestamp for r in ingest.valid_ticks(decoded).select("timestamp").collect()] == [None, 9223372036854775]
    assert [r.timestamp for r in ingest.usable_ticks(decoded).select("timestamp").collect()] == [r.timestamp for r in decoded.select("timestamp").collect()]


def test_event_time_keeps_milliseconds_in_any_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = ingest.decode_ticks(log_frame(spark, ['{"symbol": "A", "price": 1, "volume": 1, "timestamp": 1704067200123}'])).select(
            F.unix_millis("event_time").alias("ms")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.ms == 1704067200123


def test_valid_ticks_need_symbol_and_finite_price(spark):
    payloads = [
        '{"symbol": "A", "price": 0, "volume": NaN, "timestamp": 1}',
        '{"symbol": "A", "price": -2, "volume": null, "timestamp": null}',
        '{"symbol": "A", "price": NaN, "volume": 1, "timestamp": 1}',
        '{"symbol": "A", "price": -Infinity, "volume": 1, "timestamp": 1}',
        '{"symbol": null, "price": 5, "volume": 1, "timestamp": 1}',
        '{"symbol": "A", "volume": 1, "timestamp": 1}',
    ]
    rows = ingest.valid_ticks(ingest.decode_ticks(log_frame(spark, payloads))).orderBy("offset").collect()
    assert [(r.offset, r.price, r.volume, r.timestamp) for r in rows] == [(0, 0.0, None, 1), (1, -2.0, None, None)]


def test_published_records_decode_back_to_the_ticks(spark):
    ticks = spark.createDataFrame(
        [("ORBXUSDT", 41250.37, 0.013, 1772323200123), ("PUPIUSDT", 9.19e-06, 65321237.0, 1), (None, float("nan"), None, None),
         ('quote"back\\slash', float("inf"), float("-inf"), -5)],
        "symbol string, price double, volume double, timestamp long",
    )
    records = ingest.encode_ticks(ticks).collect()
    first = json.loads(bytes(records[0].value))
    assert list(first) == ["symbol", "price", "volume", "timestamp"]
    assert bytes(records[0].key) == b"ORBXUSDT" and records[2].key is None
    back = _decode(spark, [bytes(r.value) for r in records])
    assert back[0] == ("ORBXUSDT", 41250.37, 0.013, 1772323200123)
    assert back[1] == ("PUPIUSDT", 9.19e-06, 65321237.0, 1)
    assert back[2][0] is None and is_nan(back[2][1]) and back[2][2:] == (None, None)
    assert back[3] == ('quote"back\\slash', float("inf"), float("-inf"), -5)


def _frames(spark, messages):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(at, m) for m in messages], "received_at timestamp, message string")


def test_normalize_trades_drops_frames_without_a_usable_trade(spark):
    msgs = [
        '{"stream":"btcusdt@trade","data":{"e":"trade","E":1704067200000,"s":"BTCUSDT","p":"100.50","q":"0.25"}}',
        '{"data":{"p":"2","q":"1"}}',
        '{"data":{"s":"A","p":"abc","q":"1","E":1}}',
        '{"data":{}}', '{"result":null,"id":3}', "nope", '{"data":null}',
        '{"data":{"s":"btcusdt","p":" 1.5e2 ","q":7,"E":1.5}}',
        '{"data":{"s":"X","p":"1,5","q":"1","E":1}}',
        '{"data":{"s":"X","p":"","q":"1","E":1}}',
        '{"data":{"s":"X","p":"2","E":1}}',
        '{"data":{"s":"X","p":"-Infinity","q":"nan","E":2}}',
        '{"e":"trade","E":1,"s":"BARE","p":"1","q":"1"}',
        "<html><body>" + "busy " * 1500 + "</body></html>",
    ]
    rows = ingest.normalize_trades(_frames(spark, msgs)).collect()
    got = [(r.symbol, r.price, r.volume, r.timestamp) for r in rows]
    assert got[:3] == [("BTCUSDT", 100.5, 0.25, 1704067200000), (None, 2.0, 1.0, None), ("btcusdt", 150.0, 7.0, None)]
    assert got[3][0] == "X" and got[3][1] == float("-inf") and is_nan(got[3][2]) and got[3][3] == 2
    assert len(got) == 4


def test_watchlist_ignores_case_but_not_spaces(spark):
    ticks = spark.createDataFrame(
        [(1, "ORBXUSDT"), (2, "orbxusdt"), (3, " ORBXUSDT"), (4, "OTHERUSDT"), (5, None)], "offset long, symbol string"
    )
    watch = spark.createDataFrame([("orbxusdt",), ("ORBXUSDT",)], "symbol string")
    kept = ingest.watchlist(ticks, watch).orderBy("offset").collect()
    assert [(r.offset, r.symbol) for r in kept] == [(1, "ORBXUSDT"), (2, "orbxusdt")]


def test_log_records_replace_invalid_utf8(spark):
    rows = ingest.log_records(log_frame(spark, [b"A\xffB", None])).orderBy("offset").collect()
    assert rows[0].value_text == "A�B" and rows[1].value_text is None and rows[0].key_text is None


def test_lookback_and_buckets(spark):
    payloads = [json.dumps({"symbol": "A", "price": 1, "volume": 1, "timestamp": t}) for t in (ms(0, 59, 59, 999), ms(1), ms(2, 30))]
    payloads.append('{"symbol": "A", "price": 1, "volume": 1, "timestamp": null}')
    ticks = ingest.valid_ticks(ingest.decode_ticks(log_frame(spark, payloads)))
    kept = ingest.lookback(ticks, ms(3), 120).orderBy("offset").collect()
    assert [r.offset for r in kept] == [1, 2]
    buckets = ingest.time_buckets(ticks, 60).orderBy("offset").select(
        F.unix_millis("bucket_start").alias("s"), F.unix_millis("bucket_end").alias("e")).collect()
    assert [(r.s, r.e) for r in buckets] == [(ms(0), ms(1)), (ms(1), ms(2)), (ms(2), ms(3))]


def test_ingested_records_decode_to_the_tracked_ticks(spark, odd):
    from tickforge.plans import ingest as ingest_plans

    kept = ingest_plans.trade_ingest(spark, odd)
    ticks = ingest.watchlist(ingest_plans.trade_normalize(spark, odd), spark.read.parquet(f"{odd}/symbol_watch.parquet"))
    as_log = kept.select(
        F.lit("trade_ticks").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.col("received_at").alias("timestamp"), F.lit(0).alias("timestampType"), "key", "value")
    back = ingest.decode_ticks(as_log).select("symbol", "price", "volume", "timestamp")
    want = ticks.select("symbol", "price", "volume", "timestamp")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    assert kept.where(F.col("key").cast("string") != F.get_json_object(F.col("value").cast("string"), "$.symbol")).count() == 0
