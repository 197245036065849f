import pandas as pd
import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import rules, tick_log
from tickforge.operators import alerts, forecast, ingest

RULES = [
    (1, 1, "BTCUSDT", "PRICE", "UP", 110.0, True),
    (2, 1, "BTCUSDT", "PRICE", "DOWN", 90.0, True),
    (3, 2, "ETHUSDT", "VOLUME", "UP", 3.0, True),
    (4, 2, "ETHUSDT", "VOLUME", "DOWN", 5.0, True),
    (5, 3, "ETHUSDT", "PRICE", "DOWN", 8.0, False),
    (6, 3, "BTCUSDT", "PRICE", "UP", None, True),
    (7, 4, "SOLUSDT", "PRICE", "UP", 1.0, True),
    (8, 4, "BTCUSDT", "VOLUME", "UP", 1.0, True),
    (9, 5, "BTCUSDT", "price", "UP", 1.0, None),
    (10, 5, "BTCUSDT", "PRICE", "DOWN", 95.0, None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    return ingest.decode_ticks(tick_log(spark))


def _pairs(df):
    return sorted((r.rule_id, r.offset) for r in df.select("rule_id", "offset").collect())


def test_rules_fire_level_triggered(spark, decoded):
    got = _pairs(alerts.match_alerts(decoded, rules(spark, RULES)))
    assert got == [(1, 2), (1, 5), (2, 3), (3, 6), (8, 1), (8, 2), (8, 3), (8, 4), (8, 12), (10, 3)]
    with_inactive = _pairs(alerts.match_alerts(decoded, rules(spark, RULES), include_inactive=True))
    assert (5, 7) in with_inactive and (5, 8) in with_inactive


def test_salted_shuffle_join_matches_broadcast(spark, decoded):
    r = rules(spark, RULES)
    broadcast = _pairs(alerts.match_alerts(decoded, r))
    salted = alerts.match_alerts(decoded, r, broadcast_limit=0, salt_buckets=4)
    assert _pairs(salted) == broadcast


def test_broadcast_plan_keeps_ticks_unshuffled(spark, decoded):
    plan = alerts.match_alerts(decoded, rules(spark, RULES))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_messages_carry_tick_and_rule(spark, decoded):
    m = alerts.match_alerts(decoded, rules(spark, RULES))
    msgs = {r.key: json.loads(r.value) for r in alerts.alert_messages(m.where("rule_id = 10")).collect()}
    value = msgs["10"]
    assert list(value) == ["symbol", "price", "volume", "timestamp", "id", "user_id", "alert_type", "condition", "target_value", "created_at"]
    assert value["price"] == 90.0 and value["id"] == 10 and "is_active" not in value
    assert value["created_at"] == "2023-12-01T00:00:00.000Z"


def test_volume_forecast_and_fallback(spark, decoded):
    scored = {r.offset: r for r in forecast.score(decoded.where("symbol is not null")).collect()}
    assert (scored[1].predicted_price, scored[1].trend, scored[1].confidence_score) == (100.01, "UP", pytest.approx(0.50001))
    assert (scored[2].predicted_price, scored[2].trend) == (110.022, "STRONG UP")
    assert (scored[9].predicted_price, scored[9].trend, scored[9].confidence_score) == (0.0001, "STRONG UP", 0.99)
    assert (scored[10].predicted_price, scored[10].trend, scored[10].confidence_score) == (0.0, "DOWN", 0.5)
    assert (scored[12].predicted_price, scored[12].trend, scored[12].confidence_score) == (None, "UNKNOWN", 0.0)


def test_native_forecast_runs_without_python(spark, decoded):
    plan = forecast.score(decoded)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_pandas_model_agrees_with_native_forecast(spark, sf001):
    from tickforge.plans.ingest import valid

    t = valid(spark, sf001)
    native = forecast.score(t).select("partition", "offset", "predicted_price", "trend", "confidence_score")
    custom = forecast.score(t, forecast.model_forecast(forecast.momentum_model)()).select(
        "partition", "offset", F.col("predicted_price").alias("p2"), F.col("trend").alias("t2"), F.col("confidence_score").alias("c2"))
    joined = native.join(custom, ["partition", "offset"])
    assert joined.count() == t.count()
    bad = joined.where(
        (F.col("trend") != F.col("t2")) | (F.abs(F.col("confidence_score") - F.col("c2")) > 1e-12)
        | (F.abs(F.col("predicted_price") - F.col("p2")) > 1.0001e-4 + 1e-9 * F.abs(F.col("p2")))
    )
    assert bad.count() == 0


def test_nan_target_never_fires(spark, decoded):
    r = rules(spark, [(1, 1, "BTCUSDT", "PRICE", "DOWN", float("nan"), True), (2, 1, "BTCUSDT", "VOLUME", "UP", float("nan"), True)])
    assert alerts.match_alerts(decoded, r).count() == 0


def test_messages_decode_to_their_matches(spark, odd):
    from tickforge.plans import alerts as alert_plans

    matches = alert_plans.alerts_match(spark, odd).collect()
    messages = alert_plans.alert_messages(spark, odd).collect()
    assert len(messages) == len(matches)

    def from_match(m):
        d = m.asDict()
        d["id"] = d.pop("rule_id")
        d["created_at"] = None if d["created_at"] is None else d["created_at"].strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
        for k in ("partition", "offset"):
            d.pop(k)
        return tuple(sorted((k, "NaN" if isinstance(v, float) and v != v else v) for k, v in d.items() if v is not None))

    def from_message(msg):
        d = json.loads(msg.value)
        assert msg.key == str(d["id"])
        return tuple(sorted((k, "NaN" if isinstance(v, float) and v != v else v) for k, v in d.items()))

    from collections import Counter

    assert Counter(from_match(m) for m in matches) == Counter(from_message(m) for m in messages)


def test_a_custom_model_never_sees_missing_values(spark):
    def strict(price, volume):
        assert price.notna().all() and volume.notna().all()
        return pd.DataFrame({"predicted_price": price + 1, "trend": "UP", "confidence_score": 1.0})

    ticks = spark.createDataFrame([(1.0, 2.0), (None, 2.0), (3.0, None), (4.0, 1.0)], "price double, volume double")
    rows = forecast.score(ticks, forecast.model_forecast(strict)()).collect()
    assert [(r.predicted_price, r.trend) for r in rows] == [(2.0, "UP"), (None, "UNKNOWN"), (3.0, "UNKNOWN"), (5.0, "UP")]


def test_each_worker_loads_a_model_once(spark, tmp_path):
    """Many small batches in many tasks, run twice: as many loads as worker processes."""
    import os
    import uuid

    log = tmp_path / "loads"
    log.mkdir()

    def load():
        (log / uuid.uuid4().hex).write_text(str(os.getpid()))
        return forecast.momentum_model

    ticks = spark.range(4000).selectExpr("id", "id + 1.0D AS price", "IF(id % 10 = 0, NULL, 2.0D) AS volume").repartition(16)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        column = forecast.loaded_forecast("counted model", load)
        for _ in range(2):
            rows = {r.id: r for r in forecast.score(ticks, column()).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {r.id: r for r in forecast.score(ticks, forecast.model_forecast(forecast.momentum_model)()).collect()}
    assert rows == expected and rows[0].trend == "UNKNOWN"
    workers = [path.read_text() for path in log.iterdir()]
    assert 0 < len(workers) == len(set(workers))
