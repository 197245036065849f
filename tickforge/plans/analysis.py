"""Indicators, correlations and backtests over the whole tick log."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.columns import MS_PER_MINUTE, ms_to_ts, to_epoch_ms
from tickforge.operators import backtest, bars, flow, indicators, price_model, series
from tickforge.plans.bars import OHLCV_1H_SQL, OHLCV_4H_SQL
from tickforge.plans.ingest import VALID_TICKS_CTE, valid
from tickforge.plans.series import POINTS_CTE
from tickforge.sources import tables
from tickforge.sources.sinks import materialize
from tickforge.workdir import new_run_dir


def candle_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Moving average, Bollinger bands, RSI and MACD of the hourly candles."""
    return indicators.candle_indicators(bars.candles(valid(spark, base), 60))


def market_spikes(spark: SparkSession, base: str) -> DataFrame:
    """The hours in which a symbol's volume or price moved far beyond its own recent habit."""
    return indicators.spikes(bars.candles(valid(spark, base), 60))


def order_flow(spark: SparkSession, base: str) -> DataFrame:
    """What eager buyers and eager sellers spent per symbol and hour."""
    return flow.order_flow(tables.trade_frames(spark, base))


def return_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Which symbols move together, by their four-hour returns."""
    returns = indicators.candle_returns(bars.candles(valid(spark, base), 240), 240)
    # Both sides of the pairing read the returns; written once, the log is decoded once.
    return indicators.return_correlation(materialize(returns, f"{new_run_dir(spark, 'correlation')}/returns"))


def _timed_ticks(spark: SparkSession, base: str, run: str) -> DataFrame:
    """The valid ticks with a time, decoded once into a work table."""
    ticks = valid(spark, base).where("timestamp is not null").select("partition", "offset", "symbol", "price", "volume", "timestamp")
    return materialize(ticks, f"{new_run_dir(spark, run)}/ticks")


def alert_backtest(spark: SparkSession, base: str) -> DataFrame:
    """How often each alert rule would have fired, once per crossing."""
    return backtest.backtest_alerts(_timed_ticks(spark, base, "alert-backtest"), tables.alert_rules(spark, base))


def forecast_backtest(spark: SparkSession, base: str, horizon_ms: int = MS_PER_MINUTE, patience_ms: int = 60 * MS_PER_MINUTE) -> DataFrame:
    """The volume forecast held against the prices that followed."""
    ticks = _timed_ticks(spark, base, "forecast-backtest")
    return backtest.backtest_forecasts(ticks, series.dedup_points(ticks), horizon_ms, patience_ms)


def forecast_train(spark: SparkSession, base: str, split="2026-03-25T00:00:00Z") -> DataFrame:
    """Train a price model on the candles before ``split`` and forecast the next close of those after.

    The model is saved, read back for the forecasts, and its error printed beside the baseline's.
    """
    run, start = new_run_dir(spark, "price-model"), ms_to_ts(to_epoch_ms(split))
    rows = materialize(price_model.training_rows(bars.candles(valid(spark, base), 60)), f"{run}/candles")
    price_model.train(rows.where(F.col("next_time") < start)).save(f"{run}/model")
    forecasts = price_model.predict(PipelineModel.load(f"{run}/model"), rows.where(F.col("open_time") >= start))
    print("Price model", price_model.errors(forecasts).first().asDict())
    return forecasts


# Reference SQL (DuckDB) for these queries.

CANDLE_INDICATORS_SQL = f"""WITH c AS ({OHLCV_1H_SQL}),
steps AS (
  SELECT symbol, open_time, "close", row_number() OVER s AS n, "close" - lag("close") OVER s AS step,
    array_agg("close") OVER (PARTITION BY symbol ORDER BY open_time ROWS UNBOUNDED PRECEDING) AS closes
  FROM c WINDOW s AS (PARTITION BY symbol ORDER BY open_time)
),
sums AS (
  SELECT *, avg("close") OVER band AS mean, stddev_pop("close") OVER band AS sd,
    sum(greatest(step, 0)) OVER recent AS g, sum(greatest(-step, 0)) OVER recent AS l
  FROM steps WINDOW band AS (PARTITION BY symbol ORDER BY open_time ROWS 19 PRECEDING),
    recent AS (PARTITION BY symbol ORDER BY open_time ROWS 13 PRECEDING)
)
SELECT symbol, open_time, "close", CASE WHEN n >= 20 THEN mean END AS sma_20,
  CASE WHEN n >= 20 THEN mean + 2 * sd END AS band_upper, CASE WHEN n >= 20 THEN mean - 2 * sd END AS band_lower,
  CASE WHEN n > 14 AND g + l > 0 THEN 100 * g / (g + l) END AS rsi_14,
  list_reduce(closes, lambda e, x: e + 2.0::DOUBLE / 13 * (x - e)) - list_reduce(closes, lambda e, x: e + 2.0::DOUBLE / 27 * (x - e)) AS macd
FROM sums"""

MARKET_SPIKES_SQL = f"""WITH c AS (
  SELECT symbol, open_time, coalesce(volume, 0) AS volume, CASE WHEN "open" <> 0 THEN abs("close" - "open") / "open" END AS move FROM ({OHLCV_1H_SQL})
),
m AS (
  SELECT symbol, open_time, 'volume' AS measure, volume AS value FROM c UNION ALL SELECT symbol, open_time, 'move', move FROM c
),
h AS (
  SELECT *, avg(value) OVER recent AS usual, stddev_pop(value) OVER recent AS sd, row_number() OVER (PARTITION BY symbol, measure ORDER BY open_time) AS n
  FROM m WINDOW recent AS (PARTITION BY symbol, measure ORDER BY open_time ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT symbol, open_time, measure, value, usual, (value - usual) / sd AS score FROM h WHERE n > 24 AND sd > 0 AND (value - usual) / sd >= 3"""

ORDER_FLOW_SQL = """WITH f AS (SELECT received_at, message, CASE WHEN json_valid(message) THEN message::JSON END AS j FROM trade_frames),
d AS (
  SELECT received_at, message, j->'$.data' AS d, TRY_CAST(trim(j->>'$.data.p') AS DOUBLE) AS price, TRY_CAST(trim(j->>'$.data.q') AS DOUBLE) AS volume FROM f
),
t AS (
  SELECT received_at, message, d->>'$.s' AS symbol, CAST(d->>'$.t' AS BIGINT) AS trade, CAST(d->>'$.E' AS BIGINT) AS ms, d->>'$.m' = 'true' AS seller, price * volume AS worth
  FROM d WHERE isfinite(price) AND isfinite(volume) AND json_type(d, '$.s') = 'VARCHAR' AND json_type(d, '$.t') IN ('UBIGINT', 'BIGINT')
    AND json_type(d, '$.E') IN ('UBIGINT', 'BIGINT') AND json_type(d, '$.m') = 'BOOLEAN'
),
once AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY symbol, trade ORDER BY received_at, message) = 1)
SELECT symbol, epoch_ms((ms // 3600000) * 3600000) AS hour, count(*) AS trades, coalesce(sum(worth) FILTER (NOT seller), 0) AS bought,
  coalesce(sum(worth) FILTER (seller), 0) AS sold, bought / nullif(bought + sold, 0) AS buy_share
FROM once GROUP BY symbol, ms // 3600000"""

RETURN_CORRELATION_SQL = f"""WITH c AS ({OHLCV_4H_SQL}),
r AS (
  SELECT c.symbol, c.open_time, c."close" / p."close" - 1 AS r
  FROM c JOIN c p ON c.symbol = p.symbol AND p.open_time = c.open_time - INTERVAL 4 HOUR WHERE p."close" <> 0
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS buckets,
  CASE WHEN max(a.r) - min(a.r) > 1e-9 AND max(b.r) - min(b.r) > 1e-9 THEN corr(a.r, b.r) END AS correlation
FROM r a JOIN r b ON a.open_time = b.open_time AND a.symbol < b.symbol GROUP BY 1, 2 HAVING count(*) >= 3"""

ALERT_BACKTEST_SQL = f"""WITH {VALID_TICKS_CTE},
watched AS (
  SELECT r.id, v.event_time, v."partition", v."offset", coalesce(NOT isnan(r.target_value) AND (
       (r.alert_type = 'PRICE' AND r."condition" = 'UP' AND v.price >= r.target_value)
    OR (r.alert_type = 'PRICE' AND r."condition" = 'DOWN' AND v.price <= r.target_value)
    OR (r.alert_type = 'VOLUME' AND r."condition" = 'UP' AND v.volume >= r.target_value)), false) AS met
  FROM alert_rules r JOIN valid v ON v.symbol = r.symbol
  WHERE v.event_time IS NOT NULL AND (r.created_at IS NULL OR v.event_time >= r.created_at)
),
crossed AS (
  SELECT *, met AND NOT coalesce(lag(met) OVER (PARTITION BY id ORDER BY event_time, "partition", "offset"), false) AS fired FROM watched
)
SELECT r.id AS rule_id, r.user_id, r.symbol, count(*) FILTER (c.met) AS ticks_matched, count(*) FILTER (c.fired) AS times_fired,
  min(c.event_time) FILTER (c.fired) AS first_fired, max(c.event_time) FILTER (c.fired) AS last_fired
FROM alert_rules r LEFT JOIN crossed c ON c.id = r.id WHERE coalesce(r.is_active, true) GROUP BY 1, 2, 3"""

FORECAST_BACKTEST_SQL = f"""WITH {POINTS_CTE},
f AS (
  SELECT symbol, price, price * (1 + volume / 10000) AS p, "timestamp" + 60000 AS due,
    CASE WHEN p > price * 1.0001::DOUBLE THEN 'STRONG UP' WHEN p > price THEN 'UP' ELSE 'DOWN' END AS trend
  FROM valid WHERE "timestamp" IS NOT NULL AND volume IS NOT NULL
),
held AS (
  SELECT f.*, CASE WHEN n.ms <= f.due + 3600000 THEN n.price END AS actual
  FROM f ASOF LEFT JOIN points n ON f.symbol = n.symbol AND f.due <= n.ms
)
SELECT symbol, trend, count(*) AS forecasts, count(actual) AS scored, avg(abs(p - actual)) AS forecast_error,
  avg(abs(price - actual)) AS baseline_error,
  avg(CASE WHEN actual IS NULL THEN NULL WHEN (trend = 'DOWN') = (actual <= price) THEN 1.0 ELSE 0.0 END) AS hit_rate
FROM held GROUP BY 1, 2"""
