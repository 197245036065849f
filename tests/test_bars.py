import pytest
from pyspark.sql import functions as F

from tests.helpers import ms, tick_log
from tickforge.operators import bars, ingest


@pytest.fixture(scope="module")
def ticks(spark):
    return ingest.valid_ticks(ingest.decode_ticks(tick_log(spark)))


def _by_key(df, *key):
    if len(key) == 1:
        return {r[key[0]]: r for r in df.collect()}
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_hourly_and_four_hour_candles(ticks):
    c1 = _by_key(bars.candles(ticks, 60).withColumn("t", F.unix_millis("open_time")), "symbol", "t")
    btc = c1[("BTCUSDT", ms(0))]
    assert (btc.open, btc.high, btc.low, btc.close, btc.volume, btc.trade_count) == (100, 110, 90, 90, 8, 4)
    assert btc.avg_price == pytest.approx(101.25) and btc.high_low_pct == 22.2222 and btc.close_change_pct == -10.0
    assert btc.interval == "1h" and btc.close_time.timestamp() * 1000 == ms(1)
    assert c1[("BTCUSDT", ms(1))].close_change_pct == 0.0
    eth = c1[("ETHUSDT", ms(0))]
    assert (eth.open, eth.close) == (10, 6)  # same millisecond: log order decides
    xrp = c1[("XRPUSDT", ms(0))]
    assert xrp.high_low_pct is None and xrp.close_change_pct is None
    c4 = _by_key(bars.candles(ticks, 240), "symbol")
    assert (c4["BTCUSDT"].open, c4["BTCUSDT"].close, c4["BTCUSDT"].trade_count, c4["BTCUSDT"].high_low_pct) == (100, 120, 5, 33.3333)
    assert c4["BTCUSDT"].close_change_pct == 20.0 and c4["BTCUSDT"].interval == "4h"


def test_statistics(ticks):
    s1 = _by_key(bars.market_stats(ticks, 60).withColumn("t", F.unix_millis("window_start")), "symbol", "t")
    btc = s1[("BTCUSDT", ms(0))]
    assert (btc.vwap, btc.volatility, btc.total_volume, btc.trade_count) == (103.75, 8.4337, 8.0, 4)
    assert s1[("BTCUSDT", ms(1))].volatility is None
    assert (s1[("ETHUSDT", ms(0))].vwap, s1[("ETHUSDT", ms(0))].volatility) == (8.8, 25.0)
    assert s1[("SHIBUSDT", ms(0))].vwap == 0.0
    assert s1[("XRPUSDT", ms(0))].vwap is None and s1[("XRPUSDT", ms(0))].volatility is None
    s4 = _by_key(bars.market_stats(ticks, 240), "symbol")
    assert (s4["BTCUSDT"].vwap, s4["BTCUSDT"].volatility) == (104.7059, 10.6479)


def test_profiles_report_and_top(spark, ticks):
    previous = spark.createDataFrame([("BTCUSDT", 100.0), ("ETHUSDT", 0.0)], "symbol string, last_price double")
    prof = _by_key(bars.symbol_profiles(ticks, previous, ms(2)), "symbol")
    assert prof["BTCUSDT"].last_price == 120 and prof["BTCUSDT"].price_change_pct == 20.0
    assert prof["ETHUSDT"].price_change_pct == 0.0 and prof["XRPUSDT"].price_change_pct == 0.0
    top = bars.top_symbols(bars.symbol_report(ticks)).collect()
    assert [(r.position, r.symbol, r.total_volume) for r in top] == [
        (1, "SHIBUSDT", 60000.0), (2, "BTCUSDT", 8.5), (3, "ETHUSDT", 5.0), (4, "XRPUSDT", 0.0)]


def test_bars_do_not_depend_on_partitioning(spark, sf001):
    from tickforge.plans.ingest import valid

    t = valid(spark, sf001)
    a = bars.bar_aggregates(t, (60, 240))
    b = bars.bar_aggregates(t.repartition(13, "price").sortWithinPartitions(F.rand(7)), (60, 240))
    cols = ["width_min", "symbol", "bucket_ms", "open", "close", "high", "low", "trade_count"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0 and a.count() == b.count()


def test_four_hour_bars_roll_up_hourly_bars(spark, sf001):
    from tickforge.plans.ingest import valid

    aggs = bars.bar_aggregates(valid(spark, sf001), (60, 240))
    hourly = aggs.where("width_min = 60").withColumn("b4", F.col("bucket_ms") - F.col("bucket_ms") % 14_400_000)
    rolled = hourly.groupBy("symbol", "b4").agg(
        F.sum("trade_count").alias("n"), F.max("high").alias("hi"), F.min("low").alias("lo"), F.sum("volume").alias("v"))
    four = aggs.where("width_min = 240").select("symbol", F.col("bucket_ms").alias("b4"), "trade_count", "high", "low", "volume")
    joined = four.join(rolled, ["symbol", "b4"], "full")
    bad = joined.where(
        (F.col("n") != F.col("trade_count")) | (F.col("hi") != F.col("high")) | (F.col("lo") != F.col("low"))
        | (F.abs(F.col("v") - F.col("volume")) > 1e-6 * F.abs(F.col("volume"))) | F.col("n").isNull() | F.col("trade_count").isNull()
    )
    assert bad.count() == 0
    laws = aggs.where((F.col("low") > F.col("open")) | (F.col("open") > F.col("high")) | (F.col("low") > F.col("close")) | (F.col("close") > F.col("high")))
    assert laws.count() == 0


def test_bars_sorted_positions_are_dense(spark, ticks):
    ranked = bars.bars_sorted(bars.candles(ticks, 60)).orderBy("position").collect()
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(r.symbol, r.open_time) for r in ranked]
    assert keys == sorted(keys)
