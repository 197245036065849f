"""Versions of dated tables: what is written, what readers see, what is removed."""

import datetime as dt

import pytest

from tests.helpers import TICKS, tick_log
from tickforge.plans.publish import publish_days
from tickforge.plans.storage import candle_table, upsert_dates
from tickforge.sources.dated import DatedTable, worth_merging

UTC = dt.timezone.utc
SCHEMA = "symbol string, at timestamp, price double"
MARKED = SCHEMA + ", first_in int, written_in int"


def _rows(spark, *rows):
    return spark.createDataFrame([(symbol, dt.datetime(2024, 1, day, 5, tzinfo=UTC), price) for symbol, day, price in rows], SCHEMA)


def _prices(table, version=None):
    return sorted((row.symbol, row.at.day, row.price) for row in table.read(version).collect())


def test_only_the_dates_of_new_rows_are_written(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), MARKED, "at")
    assert table.read().count() == 0 and table.versions() == []
    table.publish(_rows(spark, ("A", 1, 1.0), ("B", 1, 2.0), ("A", 2, 3.0), ("A", 3, 4.0)))
    before = set(tmp_path.glob("data/*/*/*.parquet"))
    merged = upsert_dates(table, _rows(spark, ("A", 2, 30.0), ("C", 2, 5.0)), ["symbol", "at"])
    assert {row.symbol: row.origin for row in merged.where("date = '2024-01-02'").collect()} == {"A": "new", "C": "new"}
    written = set(tmp_path.glob("data/*/*/*.parquet")) - before
    assert len(written) == 1 and written.pop().parent.name == "date=2024-01-02"
    assert _prices(table) == [("A", 1, 1.0), ("A", 2, 30.0), ("A", 3, 4.0), ("B", 1, 2.0), ("C", 2, 5.0)]
    assert _prices(table, 1) == [("A", 1, 1.0), ("A", 2, 3.0), ("A", 3, 4.0), ("B", 1, 2.0)]
    assert {row.symbol: (row.first_in, row.written_in) for row in table.read(dates=["2024-01-02"]).collect()} == {"A": (1, 2), "C": (2, 2)}


def test_a_run_that_fails_while_writing_changes_nothing(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), SCHEMA, "at")
    table.publish(_rows(spark, ("A", 1, 1.0)))
    with pytest.raises(Exception):
        table.publish(_rows(spark, ("A", 1, 9.0), ("A", 2, 9.0)).selectExpr("symbol", "at", "IF(day(at) = 2, raise_error('broken'), price) AS price"))
    assert table.versions() == [1] and _prices(table) == [("A", 1, 1.0)]
    with pytest.raises(RuntimeError, match="published by another job"):
        table._commit(dict, version=1)
    assert _prices(table) == [("A", 1, 1.0)]


def test_old_versions_go_with_the_files_that_only_they_need(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), SCHEMA, "at", keep=2)
    table.publish(_rows(spark, ("A", 1, 1.0), ("B", 2, 0.0)))
    for price in (2.0, 3.0, 4.0):
        table.publish(_rows(spark, ("A", 1, price)))
    assert table.versions() == [3, 4]
    assert _prices(table, 3) == [("A", 1, 3.0), ("B", 2, 0.0)] and _prices(table, 4) == [("A", 1, 4.0), ("B", 2, 0.0)]
    assert len(list(tmp_path.glob("data/*/date=*"))) == 3
    # Another object didn't write these files, so it leaves them.
    other = DatedTable(spark, str(tmp_path), SCHEMA, "at", keep=1)
    other.publish(_rows(spark, ("A", 1, 5.0)))
    assert other.versions() == [3, 4, 5] and _prices(other, 3) == [("A", 1, 3.0), ("B", 2, 0.0)]


def test_a_repeated_batch_adds_nothing(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path), SCHEMA, "at")
    assert table.append(_rows(spark, ("A", 1, 1.0)), "feed", 0)
    assert not DatedTable(spark, str(tmp_path), SCHEMA, "at").append(_rows(spark, ("A", 1, 1.0)), "feed", 0)
    assert table.append(_rows(spark, ("A", 1, 2.0)), "other feed", 0) and table.append(_rows(spark, ("B", 2, 3.0)), "feed", 1)
    assert _prices(table) == [("A", 1, 1.0), ("A", 1, 2.0), ("B", 2, 3.0)]


def test_merging_keeps_what_is_appended_meanwhile(spark, tmp_path):
    table, feed = (DatedTable(spark, str(tmp_path), SCHEMA, "at") for _ in range(2))
    for batch in range(6):
        table.append(_rows(spark, ("A", 1, float(batch)), ("B", 2, float(batch))), "feed", batch)

    def late(rows):
        feed.append(_rows(spark, ("A", 1, 99.0)))
        return rows

    before = table.versions()[-1]
    table.merge(["symbol", "at"], everything=True, reduce=late)
    assert table.files() == {"2024-01-01": (2, table.files()["2024-01-01"][1]), "2024-01-02": (1, table.files()["2024-01-02"][1])}
    assert _prices(table) == sorted(_prices(table, before) + [("A", 1, 99.0)])
    assert table.merge(["symbol", "at"], everything=True) and table.merge(["symbol", "at"], everything=True) is None
    feed.remove_old(1)
    table.remove_old(1)
    assert len(_prices(table)) == 13 and len(list(tmp_path.glob("data/*/date=*/*.parquet"))) == 2 + 1  # the other writer's file stays


def test_rows_are_rewritten_only_when_their_folder_doubles():
    assert worth_merging({"a": 1, "b": 1, "c": 2, "d": 100}) == ["a", "b", "c"]
    assert worth_merging({"a": 5}) == ["a"] and worth_merging({"a": 1, "b": 5}) == ["a"]


def test_late_ticks_change_earlier_dates_in_later_versions_only(spark, tmp_path):
    """The hand-made ticks, and one of them again a day later: that run changes one candle of each width."""
    late = tick_log(spark, [TICKS[0]]).selectExpr("key", "value", "topic", "partition", "offset + 1000 AS offset", "timestamp + INTERVAL 1 DAY AS timestamp", "timestampType")
    table = candle_table(spark, str(tmp_path / "candles"))
    runs = publish_days(tick_log(spark).unionByName(late), table, str(tmp_path)).collect()
    assert [(row.version_time.day, row.date.day, row.added, row.changed, row.candles) for row in runs] == [(2, 1, 9, 0, 9), (3, 1, 0, 2, 9)]
    volume = lambda version: table.read(version).where("symbol = 'BTCUSDT' and interval = '4h'").first().volume
    assert volume(2) == volume(1) + 1.0
