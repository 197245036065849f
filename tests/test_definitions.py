import datetime as dt

from tests.helpers import ms, rules
from tickforge.operators import feed, forecast
from tickforge.operators.definitions import SERVING_TABLES, Definition, check_rows, conform_rows
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def test_rows_are_checked_and_delivered_apart(spark):
    rows = spark.createDataFrame([("A", 1), ("A", 1), ("B", 2), (None, 2), (None, 2), ("é" * 4, None)], "symbol string, n int")
    definition = Definition(("symbol",), {"symbol": 3}, ("symbol", "n"), {"active": True})
    counts = {(r.rule, r.column_name): (r.rows_checked, r.violations) for r in check_rows(rows, definition).collect()}
    assert counts == {("not_null", "symbol"): (6, 2), ("max_length", "symbol"): (6, 1), ("unique", "symbol, n"): (6, 2)}
    valid, rejected = conform_rows(rows, definition, ms(0))
    assert [tuple(row) for row in valid.collect()] == [("B", 2, True)]
    assert sorted(row.violations[0] for row in rejected.collect()) == ["max_length: symbol", "not_null: symbol", "not_null: symbol", "unique: symbol, n", "unique: symbol, n"]


def test_missing_defaults_are_filled(spark):
    stored = rules(spark, [(1, 1, "BTCUSDT", "PRICE", "UP", 1.0, None), (2, 1, "BTCUSDT", "PRICE", "UP", 1.0, False)]).withColumn("created_at", F.lit(None).cast("timestamp"))
    valid, rejected = conform_rows(stored, SERVING_TABLES["alerts"], ms(1))
    assert {row.id: (row.is_active, row.created_at is not None) for row in valid.collect()} == {1: (True, True), 2: (False, True)}
    assert rejected.count() == 0


def test_lost_offsets(spark, monkeypatch):
    """Times are offsets in seconds. Partition 0 was read to 2 and has lost 3, 4 and 7; partition 1 is new and lost its end."""
    monkeypatch.setattr(feed, "OFFSET_BLOCK", 2)
    at = lambda second: dt.datetime(2024, 1, 1, 0, 0, second, tzinfo=UTC)
    rows = [(0, k, at(k)) for k in (0, 1, 2, 3, 5, 6, 6, 8)] + [(1, 0, at(9)), (1, 1, at(9)), (1, 2, at(1))] + [(2, 0, at(1))]
    log = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp")
    stopped = (F.col("partition") == 0) & (F.col("offset") <= 2)
    lost = feed.lost_offsets(log, stopped, F.col("timestamp") >= F.lit(at(5)))
    found = sorted((r.partition, r.first_offset, r.last_offset, r.lost, r.resumes_at and r.resumes_at.second) for r in lost.collect())
    assert found == [(0, 3, 4, 2, 5), (0, 7, 7, 1, 8), (1, 2, 2, 1, None), (2, 0, 0, 1, None)]


def test_smoothed_forecast_uses_earlier_minutes_only(spark):
    prices = [10.0, 12.0, 11.0, 15.0]
    rows = [("A", dt.datetime(2024, 1, 1, 0, k * k, tzinfo=UTC), price) for k, price in enumerate(prices)] + [("B", dt.datetime(2024, 1, 1, tzinfo=UTC), 1.0)]
    minutes = spark.createDataFrame(rows, "symbol string, minute timestamp, price double")
    found = [(r.price, round(r.predicted_price, 9), r.baseline_price) for r in forecast.smoothed_forecast(minutes).orderBy("minute").collect()]
    # Levels 10, 11, 11.05 and trends 0, 0.1, 0.095 by hand.
    assert found == [(12.0, 10.0, 10.0), (11.0, 11.1, 12.0), (15.0, 11.145, 11.0)]
    earlier = forecast.smoothed_forecast(minutes.where("price < 15")).count()
    assert earlier == 2
    assert forecast.forecast_errors(forecast.smoothed_forecast(minutes)).first().baseline_error == 7 / 3
