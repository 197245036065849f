import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import ms, tick_log
from tickforge.operators import ingest, market, series

AS_OF = ms(1, 0, 5)
TWO_HOURS = 7_200_000
MINUTE = 60_000


@pytest.fixture(scope="module")
def points(spark):
    return series.dedup_points(ingest.valid_ticks(ingest.decode_ticks(tick_log(spark)))).cache()


def test_points_keep_the_last_written_tick_per_millisecond(points):
    eth = points.where("symbol = 'ETHUSDT'").orderBy("event_ms").collect()
    assert [(r.event_ms, r.price) for r in eth] == [(ms(0, 10), 8.0), (ms(0, 40), 6.0)]


def test_downsample_sparkline_and_summary(points):
    down = series.downsample_last(points, AS_OF, TWO_HOURS, MINUTE)
    btc = down.where("symbol = 'BTCUSDT'").orderBy("time").select(F.unix_millis("time").alias("t"), "price").collect()
    assert [(r.t, r.price) for r in btc] == [(ms(0, 1), 110.0), (ms(0, 21), 105.0), (ms(1), 90.0), (AS_OF, 120.0)]
    board = {r.id: r for r in market.summary(series.sparkline(down)).collect()}
    assert board["BTCUSDT"].sparkline == [110.0, 105.0, 90.0, 120.0]
    assert board["BTCUSDT"].price_change_pct == pytest.approx(9.090909, abs=1e-6)
    assert (board["BTCUSDT"].name, board["BTCUSDT"].symbol) == ("BTC", "btcusdt")
    assert board["ETHUSDT"].price_change_pct == pytest.approx(-25.0)
    assert (board["SHIBUSDT"].current_price, board["SHIBUSDT"].price_change_pct) == (0.0, 0.0)
    assert board["XRPUSDT"].price_change_pct == 0.0
    b = market.breadth(market.summary(series.sparkline(down))).first()
    assert (b.symbols, b.gainers, b.losers) == (4, 1, 1) and b.mean_change == pytest.approx(-3.977273, abs=1e-6)


def test_history_range_and_latest(points):
    hist = series.price_history(points, AS_OF, TWO_HOURS, MINUTE)
    btc = hist.where("symbol = 'BTCUSDT'").orderBy("bucket_time").collect()
    assert [r.real_price for r in btc] == [105.0, 105.0, 90.0, 120.0]
    assert [r.time for r in btc] == ["00:01:00", "00:21:00", "01:00:00", "01:00:05"]
    stats = {r.symbol: r for r in series.range_stats(series.series_tail(series.series_index(hist), 1800)).collect()}
    assert (stats["BTCUSDT"].high, stats["BTCUSDT"].low) == (120.0, 90.0)
    assert stats["BTCUSDT"].change_pct == pytest.approx(14.285714, abs=1e-6)
    assert (stats["SHIBUSDT"].high, stats["SHIBUSDT"].low, stats["SHIBUSDT"].change_pct) == (None, None, 0.0)
    latest = series.latest_price(points, AS_OF, 10_000).collect()
    assert [(r.symbol, r.real_price, r.time) for r in latest] == [("BTCUSDT", 120.0, "01:00:00")]
    one = series.price_history(points, AS_OF, TWO_HOURS, MINUTE, symbol="btcusdt").count()
    assert one == 4


def test_index_tail_and_scrub(spark):
    rows = [("A", i, float(i)) for i in range(10)] + [("B", i, float(100 + i)) for i in range(3)]
    hist = spark.createDataFrame(rows, "symbol string, m int, real_price double").withColumn(
        "bucket_time", F.timestamp_millis(F.col("m").cast("long") * 60_000))
    indexed = series.series_index(hist)
    tail = series.series_tail(indexed, 4).collect()
    assert sorted((r.symbol, r.idx) for r in tail) == [("A", 6), ("A", 7), ("A", 8), ("A", 9), ("B", 0), ("B", 1), ("B", 2)]
    scrub = series.series_scrub(indexed, 5, span=3).collect()
    assert sorted((r.symbol, r.idx, r.price_at_i) for r in scrub) == [("A", 2, 5.0), ("A", 3, 5.0), ("A", 4, 5.0), ("A", 5, 5.0)]


def _poll(points_by_symbol, as_of, until, poll=2000, look=10_000):
    """What a polling client receives: the brute-force definition."""
    out = []
    for sym, pts in points_by_symbol.items():
        last = None
        t = as_of + poll
        while t <= until:
            window = [p for p in pts if t - look <= p[0] < t]
            if window:
                newest = max(window)
                if last is None or newest[0] > last:
                    out.append((sym, newest[0], round(newest[1], 2)))
                    last = newest[0]
            t += poll
    return sorted(out)


def test_live_updates_match_a_polling_client(spark):
    rng = random.Random(5)
    as_of, until = ms(1), ms(1, 1)
    pts = {s: sorted({(as_of + rng.randint(-15_000, 62_000), rng.uniform(1, 100)) for _ in range(n)}) for s, n in (("A", 40), ("B", 3), ("C", 200))}
    # Points are unique per millisecond: keep one price per time.
    pts = {s: sorted(dict(p).items()) for s, p in pts.items()}
    rows = [(s, t, p) for s, ps in pts.items() for t, p in ps]
    df = spark.createDataFrame(rows, "symbol string, event_ms long, price double").withColumn("event_time", F.timestamp_millis("event_ms"))
    got = sorted((r.symbol, r.t, r.real_price) for r in series.live_updates(df, as_of, until, 2000, 10_000).select(
        "symbol", F.unix_millis("event_time").alias("t"), "real_price").collect())
    assert got == _poll(pts, as_of, until)


def test_merge_keeps_the_last_points(spark):
    hist = spark.createDataFrame([("A", i, float(i)) for i in range(5)], "symbol string, m long, real_price double").withColumn(
        "bucket_time", F.timestamp_millis(F.col("m") * 60_000))
    live = spark.createDataFrame([("A", 400_000, 9.0), ("Z", 400_000, 1.0)], "symbol string, e long, real_price double").withColumn(
        "event_time", F.timestamp_millis("e"))
    merged = series.series_merge(hist, live, buffer=3).orderBy("symbol", "idx").collect()
    assert [(r.symbol, r.idx, r.real_price, r.source) for r in merged] == [
        ("A", 0, 3.0, "history"), ("A", 1, 4.0, "history"), ("A", 2, 9.0, "live"), ("Z", 0, 1.0, "live")]


def test_board_search_sort_page_and_labels(spark):
    rows = [("BTCUSDT", "BTC", "btcusdt", 41250.37, 1.234), ("ETHUSDT", "ETH", "ethusdt", 2000.0, -0.001),
            ("A%BUSDT", "A%B", "a%busdt", None, 0.0), ("USDT", "", "usdt", 0.0, 0.0)]
    board = spark.createDataFrame(rows, "id string, name string, symbol string, current_price double, price_change_pct double")
    assert {r.id for r in market.search(board, "Eth").collect()} == {"ETHUSDT"}
    assert {r.id for r in market.search(board, "%").collect()} == {"A%BUSDT"}
    assert market.search(board, "").count() == 4 and market.search(board, "b_").count() == 0
    ranked = market.sort(board, "price_change_pct", "desc").collect()
    assert [r.id for r in ranked] == ["BTCUSDT", "A%BUSDT", "USDT", "ETHUSDT"]
    assert [r.position for r in market.page(board, "usdt", "price_change_pct", "asc", 1, size=3).collect()] == [4]
    labels = {r.id: r for r in market.labels(board).collect()}
    assert (labels["BTCUSDT"].price_text, labels["BTCUSDT"].change_text, labels["BTCUSDT"].initial) == ("$41,250.37", "+1.23%", "B")
    assert labels["A%BUSDT"].price_text == "–" and labels["USDT"].initial == "?" and labels["USDT"].change_text == "+0.00%"
    assert labels["ETHUSDT"].direction == "down" and labels["USDT"].price_text == "$0.00"
