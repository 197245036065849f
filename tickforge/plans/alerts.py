"""Alert matching over the whole tick log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.operators import alerts
from tickforge.plans.ingest import DECODED_TICKS_CTE, decoded
from tickforge.sources import tables
from tickforge.streaming import streams
from tickforge.workdir import new_run_dir


def rules_scan(spark: SparkSession, base: str) -> DataFrame:
    """The alert rule table as stored, read afresh on each call."""
    return tables.alert_rules(spark, base)


def alerts_match(spark: SparkSession, base: str, include_inactive: bool = False) -> DataFrame:
    # Rules match decoded ticks as they are; invalid ticks simply never fire a price rule.
    return alerts.match_alerts(decoded(spark, base), tables.alert_rules(spark, base), include_inactive)


def alerts_price_up(spark: SparkSession, base: str) -> DataFrame:
    return alerts.matches_of(alerts_match(spark, base), "PRICE", "UP", "price")


def alerts_price_down(spark: SparkSession, base: str) -> DataFrame:
    return alerts.matches_of(alerts_match(spark, base), "PRICE", "DOWN", "price")


def alerts_volume_up(spark: SparkSession, base: str) -> DataFrame:
    return alerts.matches_of(alerts_match(spark, base), "VOLUME", "UP", "volume")


def alert_messages(spark: SparkSession, base: str) -> DataFrame:
    """Publish one message per match to a new folder and return the messages."""
    out = f"{new_run_dir(spark, 'alerts')}/messages"
    streams.file_publisher(out)(alerts.alert_messages(alerts_match(spark, base)), 0)
    return streams.read_alert_messages(spark, out)


def rules_audit(spark: SparkSession, base: str) -> DataFrame:
    """The alert rules that can never fire or only repeat another, with the reason."""
    return alerts.faulty_rules(tables.alert_rules(spark, base), tables.symbol_watch(spark, base))


# Reference SQL (DuckDB) for the alert queries.

RULES_SCAN_SQL = "SELECT id, user_id, symbol, alert_type, \"condition\", target_value, is_active, created_at FROM alert_rules"

def alerts_match_sql(ticks_cte: str, ticks: str) -> str:
    """Rule matches over the tick relation ``ticks`` defined in ``ticks_cte``."""
    return f"""WITH {ticks_cte}
SELECT d."partition", d."offset", r.id AS rule_id, d.symbol, d.price, d.volume, d."timestamp",
  r.user_id, r.alert_type, r."condition", r.target_value, r.is_active, r.created_at
FROM {ticks} d JOIN alert_rules r ON d.symbol = r.symbol
WHERE coalesce(r.is_active, true) AND NOT isnan(r.target_value) AND (
     (r.alert_type = 'PRICE' AND r."condition" = 'UP' AND NOT isnan(d.price) AND d.price >= r.target_value)
  OR (r.alert_type = 'PRICE' AND r."condition" = 'DOWN' AND NOT isnan(d.price) AND d.price <= r.target_value)
  OR (r.alert_type = 'VOLUME' AND r."condition" = 'UP' AND NOT isnan(d.volume) AND d.volume >= r.target_value))"""


ALERTS_MATCH_SQL = alerts_match_sql(DECODED_TICKS_CTE, "decoded")

ALERTS_PRICE_UP_SQL = f"""SELECT "partition", "offset", rule_id, symbol, price, target_value FROM ({ALERTS_MATCH_SQL})
WHERE alert_type = 'PRICE' AND "condition" = 'UP'"""
ALERTS_PRICE_DOWN_SQL = f"""SELECT "partition", "offset", rule_id, symbol, price, target_value FROM ({ALERTS_MATCH_SQL})
WHERE alert_type = 'PRICE' AND "condition" = 'DOWN'"""
ALERTS_VOLUME_UP_SQL = f"""SELECT "partition", "offset", rule_id, symbol, volume, target_value FROM ({ALERTS_MATCH_SQL})
WHERE alert_type = 'VOLUME' AND "condition" = 'UP'"""


RULES_AUDIT_SQL = """WITH tracked AS (SELECT DISTINCT upper(symbol) AS s FROM symbol_watch),
r AS (SELECT * FROM alert_rules WHERE coalesce(is_active, true)),
judged AS (
  SELECT r.id AS rule_id, r.user_id, r.symbol, CASE
    WHEN (r.alert_type, r."condition") NOT IN (('PRICE', 'UP'), ('PRICE', 'DOWN'), ('VOLUME', 'UP')) THEN 'no_such_alert'
    WHEN r.target_value IS NULL OR isnan(r.target_value) THEN 'no_target'
    WHEN r.symbol NOT IN (SELECT s FROM tracked) AND upper(trim(r.symbol)) IN (SELECT s FROM tracked) THEN 'spelling'
    WHEN r.symbol NOT IN (SELECT s FROM tracked) THEN 'untracked'
    WHEN EXISTS (SELECT 1 FROM r o WHERE o.id < r.id AND o.user_id = r.user_id AND o.symbol = r.symbol AND o.alert_type = r.alert_type
      AND o."condition" = r."condition" AND o.target_value = r.target_value) THEN 'repeat' END AS reason
  FROM r
)
SELECT *, CASE WHEN reason = 'spelling' THEN upper(trim(symbol)) END AS suggested_symbol FROM judged WHERE reason IS NOT NULL"""
