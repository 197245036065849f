import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import TICKS, ms, tick_log
from tickforge.operators import bars, ingest, storage
from tickforge.plans.batch import ServingStores, backfill, refresh, resume_time
from tickforge.plans.storage import append_candles
from tickforge.sources.sinks import ServingTable, read_lake_dataset
from tickforge.sources.tables import CANDLE_STORE_SCHEMA


def test_keyed_upsert_replaces_and_keeps(spark):
    stored = spark.createDataFrame([("A", 1, 1, None), ("B", 2, 2, None)], "symbol string, v long, id long, created_at timestamp")
    new = spark.createDataFrame([("B", 3), ("C", 4)], "symbol string, v long")
    once = storage.keyed_upsert(stored, new, ["symbol"], ["symbol", "v"])
    twice = storage.keyed_upsert(once.withColumn("id", F.lit(0)).withColumn("created_at", F.lit(None).cast("timestamp")), new, ["symbol"], ["symbol", "v"])
    for result in (once, twice):
        assert sorted((r.symbol, r.v, r.origin) for r in result.collect()) == [("A", 1, "stored"), ("B", 3, "new"), ("C", 4, "new")]


def test_stored_duplicates_keep_the_latest_write(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    stored = spark.createDataFrame(
        [("A", 1, 1, t), ("A", 2, 2, t + dt.timedelta(hours=1)), ("B", 3, 3, None), ("B", 4, 4, t), ("C", 5, 5, t), ("C", 6, 6, t)],
        "symbol string, v long, id long, created_at timestamp")
    none_new = spark.createDataFrame([], "symbol string, v long")
    got = sorted((r.symbol, r.v) for r in storage.keyed_upsert(stored, none_new, ["symbol"], ["symbol", "v"]).collect())
    assert got == [("A", 2), ("B", 4), ("C", 6)]


def test_conform_flags_in_order(spark):
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, None, "1h", t), (2, "X" * 21, "1h", t), (3, "A", "1h", t), (4, "A", "1h", t), (5, "B", "1h", t), (6, "B", "interval", t)]
    stored = spark.createDataFrame(rows, "id long, symbol string, interval string, open_time timestamp").withColumn(
        "created_at", F.lit(None).cast("timestamp"))
    got = {r.id: (r.valid, r.reason) for r in storage.conform_candles(stored, ms(0)).collect()}
    assert got == {1: (False, "null_key"), 2: (False, "too_long"), 3: (False, "duplicate_key"), 4: (False, "duplicate_key"),
                   5: (True, None), 6: (False, "too_long")}


def test_serving_table_versions(spark, tmp_path):
    seed = spark.createDataFrame([(1,)], "v long")
    table = ServingTable(spark, str(tmp_path / "t"), seed)
    assert table.read().count() == 1
    table.replace(table.read().union(spark.createDataFrame([(2,)], "v long")))
    table.replace(table.read().union(spark.createDataFrame([(3,)], "v long")))
    assert sorted(r.v for r in table.read().collect()) == [1, 2, 3]


def _candles(df):
    cols = ["symbol", "interval", "open_time", "open", "high", "low", "close", "volume", "trade_count"]
    return sorted(tuple(r) for r in df.select(cols).collect())


LAKE = ["raw/kafka_prices", "processed/ohlcv_1h", "processed/ohlcv_4h", "processed/market_stats_1h", "processed/market_stats_4h", "processed/symbol_profiles"]


def _lake(spark, path):
    """Every lake dataset as sorted rows, without the time of the run."""
    datasets = {name: read_lake_dataset(spark, f"{path}/{name}") for name in LAKE}
    return {name: sorted(map(repr, df.drop("updated_at", "price_change_pct").collect())) for name, df in datasets.items()}


def _stored_candles(spark):
    """A candle that an earlier system left, from before the log begins."""
    row = ("BTCUSDT", "1h", dt.datetime(2023, 12, 1, tzinfo=dt.timezone.utc), 1000.0)
    return spark.createDataFrame([row], "symbol string, interval string, open_time timestamp, volume double").select(
        *[F.col(f.name) if f.name in ("symbol", "interval", "open_time", "volume") else F.lit(None).cast(f.dataType).alias(f.name)
          for f in spark.createDataFrame([], CANDLE_STORE_SCHEMA).schema])


def test_refresh_leaves_what_a_backfill_would(spark, tmp_path):
    """New records: a late trade, one far ahead of its log time, and one on the next day. XRPUSDT doesn't trade again."""
    base, first = str(tmp_path), [t for t in TICKS if t[0] != 5]
    later = [TICKS[4], (90, "BTCUSDT", 500.0, 2.0, ms(9)), (91, "ETHUSDT", 7.0, 1.0, ms(25))]
    start = tick_log(spark, first)
    # The log keeps its order: what comes later has larger offsets.
    more = tick_log(spark, later).withColumn("offset", F.col("offset") + 1000).withColumn("timestamp", F.lit(dt.datetime(2024, 1, 1, 2, tzinfo=dt.timezone.utc)))
    full = start.unionByName(more)
    reference = backfill(spark, full, ServingStores.seeded(spark, f"{base}/a", _stored_candles(spark), None), f"{base}/lake_a", ms(26), show_report=False)
    stores = ServingStores.seeded(spark, f"{base}/b", _stored_candles(spark), None)
    backfill(spark, start, stores, f"{base}/lake_b", ms(2), show_report=False)
    resumed = resume_time(spark, f"{base}/lake_b")
    recent = full.where(F.unix_millis("timestamp") >= resumed)
    refreshed = refresh(spark, recent, stores, f"{base}/lake_b", ms(26), lookback_minutes=26 * 60)
    assert _candles(refreshed.candles) == _candles(reference.candles)
    assert _lake(spark, f"{base}/lake_b") == _lake(spark, f"{base}/lake_a")
    volumes = lambda result: {r.symbol: (r.last_price, r.volume_total) for r in result.profiles.collect()}
    assert volumes(refreshed) == volumes(reference)
    again = refresh(spark, full, stores, f"{base}/lake_b", ms(26), lookback_minutes=60)
    assert _lake(spark, f"{base}/lake_b") == _lake(spark, f"{base}/lake_a") and _candles(again.candles) == _candles(reference.candles)


def test_refresh_without_a_lake_reads_the_whole_log(spark, tmp_path):
    base = str(tmp_path)
    assert resume_time(spark, f"{base}/lake") is None
    refresh(spark, tick_log(spark), ServingStores.seeded(spark, f"{base}/s", None, None), f"{base}/lake", ms(2))
    backfill(spark, tick_log(spark), ServingStores.seeded(spark, f"{base}/t", None, None), f"{base}/other", ms(2), show_report=False)
    assert _lake(spark, f"{base}/lake") == _lake(spark, f"{base}/other")


def test_append_creates_the_table_and_rewrites_nothing(spark, tmp_path):
    new = bars.candles_from(bars.bar_aggregates(ingest.valid_ticks(ingest.decode_ticks(tick_log(spark))), (60,)))
    path = tmp_path / "candles"
    assert append_candles(spark, new, str(path)).count() == new.count()
    before = set(path.glob("*.parquet"))
    assert append_candles(spark, new, str(path), _stored_candles(spark)).count() == 2 * new.count() + 1
    assert before < set(path.glob("*.parquet"))


def test_backfill_is_repeatable(spark, tmp_path):
    log = tick_log(spark)
    stores = ServingStores.seeded(spark, str(tmp_path / "s"), None, None)
    first = _candles(backfill(spark, log, stores, str(tmp_path / "lake"), ms(2), show_report=False).candles)
    second = backfill(spark, log, stores, str(tmp_path / "lake"), ms(2), show_report=False)
    assert _candles(second.candles) == first
    assert read_lake_dataset(spark, str(tmp_path / "lake/processed/ohlcv_1h")).count() == 5
    assert second.counts["valid_ticks"] == 10 and second.counts["candles_4h"] == 4
