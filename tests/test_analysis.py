"""Jobs that go beyond one query: the price model, frames to the board, and replays."""

import datetime as dt

from tests.helpers import UTC, log_frame, ms, rules, tick_json, tick_log
from tickforge.plans import analysis, market, replay
from tickforge.operators import price_model
from tickforge.sources import tables
from tickforge.streaming import streams
from tickforge.workdir import new_run_dir


def test_price_model_is_no_worse_than_the_last_close(spark, sf001):
    forecasts = analysis.forecast_train(spark, sf001)
    error = price_model.errors(forecasts).first()
    assert error["model_error"] <= 1.1 * error["baseline_error"]
    assert forecasts.count() > 1_000
    assert forecasts.where("predicted_close is null or isnan(predicted_close) or abs(predicted_close) = double('inf')").isEmpty()


def test_board_without_frames_equals_the_overview(spark, odd):
    as_of, lookback = "2026-03-30T16:00:00Z", 7_200_000
    frames = tables.trade_frames(spark, odd).limit(0)
    board = market.board_from_frames(spark, tables.tick_log(spark, odd), frames, tables.symbol_watch(spark, odd), new_run_dir(spark, "t"), as_of, lookback).board
    expected = market.market_overview(spark, odd, as_of, lookback)
    assert sorted(map(str, board.collect())) == sorted(map(str, expected.collect())) != []


def test_frames_count_as_written_after_the_log(spark):
    at, received = ms(0, 30), dt.datetime(2024, 1, 1, 0, 31, tzinfo=UTC)
    # Made-up exchange frames: two trades of one millisecond, received together.
    frame = '{"data": {"s": "BTCUSDT", "p": "%s", "q": "1", "E": %d}}'
    frames = spark.createDataFrame([(received, frame % (p, at)) for p in (130, 120)], "received_at timestamp, message string")
    log = log_frame(spark, [tick_json("BTCUSDT", 100.0, 1.0, at)], partition=5)
    watch = spark.createDataFrame([("btcusdt",)], "symbol string")
    board = market.board_from_frames(spark, log, frames, watch, new_run_dir(spark, "t"), ms(1), 3_600_000).board
    assert [(r["id"], r["sparkline"]) for r in board.collect()] == [("BTCUSDT", [130.0])]


def test_second_replay_changes_no_point(spark):
    run = new_run_dir(spark, "t")
    points, forecasts, alerts = (f"{run}/{name}" for name in ("points", "forecasts", "alerts"))
    rule = rules(spark, [(1, 1, "BTCUSDT", "PRICE", "UP", 110.0, True)])
    stored = lambda: [sorted(map(str, read(spark, at).collect())) for read, at in (
        (streams.read_market_points, points), (streams.read_forecast_points, forecasts), (streams.read_alert_messages, alerts))]
    streams.write_points(spark.createDataFrame([(9, 9, "OLDUSDT", 1.0, 1.0, ms(5))], streams.TICK_SCHEMA.replace("timestamp long", "t long")).withColumnRenamed("t", "timestamp"), points)
    run_once = lambda: replay.replay(spark, tick_log(spark), rule, points, forecasts, streams.file_publisher(alerts), ms(0, 20), ms(2)).collect()
    first = run_once()
    once = stored()
    assert run_once() and stored() == once
    assert any("OLDUSDT" in row for row in once[0]) and len(once[2]) == 1
    assert {(r["output"], r["symbol"]): r["items"] for r in first}[("alerts", "BTCUSDT")] == 1
