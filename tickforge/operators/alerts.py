"""Matching ticks against users' alert rules, and alert messages.

The rule table is small next to the tick stream (a few rules per user), so
the match is a broadcast hash join on symbol with the rule predicates as the
join's residual condition: ticks are never shuffled. The broadcast is used
only after counting the rules; past ``broadcast_limit`` rules the join is a
shuffle join salted on the tick side, so one hot symbol is split over
``salt_buckets`` tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.json import json_object

MATCH_COLUMNS = [
    "partition", "offset", "rule_id", "symbol", "price", "volume", "timestamp",
    "user_id", "alert_type", "condition", "target_value", "is_active", "created_at",
]
# A broadcast rule row is about 100 bytes, so the limit keeps the copy sent to
# every executor near 20 MB.
DEFAULT_BROADCAST_LIMIT = 200_000
DEFAULT_SALT_BUCKETS = 64


def active_rules(rules: DataFrame, include_inactive: bool = False) -> DataFrame:
    """Rules taking part: all of them, or those whose is_active is not false."""
    if include_inactive:
        return rules
    return rules.where(F.coalesce(F.col("is_active"), F.lit(True)))


def rule_fires(price: Column, volume: Column, alert_type: Column, condition: Column, target: Column) -> Column:
    """The three rule kinds; NULL and NaN operands never fire (NaN sorts high in Spark)."""
    price_ok = price.isNotNull() & ~F.isnan(price)
    volume_ok = volume.isNotNull() & ~F.isnan(volume)
    target_ok = ~F.isnan(target)
    return target_ok & (
        ((alert_type == "PRICE") & (condition == "UP") & price_ok & (price >= target))
        | ((alert_type == "PRICE") & (condition == "DOWN") & price_ok & (price <= target))
        | ((alert_type == "VOLUME") & (condition == "UP") & volume_ok & (volume >= target))
    )


def pair_rules(
    ticks: DataFrame,
    rules: DataFrame,
    include_inactive: bool = False,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Each tick beside each rule of its symbol that it meets, with the columns of both.

    Symbols compare exactly. ``ticks`` needs partition, offset, symbol, price and volume.
    """
    r = active_rules(rules, include_inactive).select(
        F.col("id").alias("rule_id"),
        F.col("symbol").alias("_rule_symbol"),
        "user_id", "alert_type", "condition", "target_value", "is_active", "created_at",
    )
    small = r.count() <= broadcast_limit
    if not small:
        r = r.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        ticks = ticks.withColumn("_tick_salt", F.pmod(F.xxhash64("partition", "offset"), F.lit(salt_buckets)).cast("int"))
    fires = rule_fires(ticks["price"], ticks["volume"], r["alert_type"], r["condition"], r["target_value"])
    same = ticks["symbol"] == r["_rule_symbol"]
    if small:
        return ticks.join(F.broadcast(r), same & fires).drop("_rule_symbol")
    return ticks.join(r, same & (ticks["_tick_salt"] == r["_salt"]) & fires).drop("_rule_symbol", "_salt", "_tick_salt")


def match_alerts(ticks: DataFrame, rules: DataFrame, include_inactive: bool = False, **limits: int) -> DataFrame:
    """One row per (tick, rule) with equal symbols where the rule fires.

    Level-triggered: each qualifying tick fires each qualifying rule again.
    ``limits`` are those of ``pair_rules``.
    """
    t = ticks.select("partition", "offset", "symbol", "price", "volume", "timestamp")
    return pair_rules(t, rules, include_inactive, **limits).select(*MATCH_COLUMNS)


def alert_messages(matches: DataFrame) -> DataFrame:
    """One keyed message per match: key = rule id text, value = JSON of tick and rule.

    NULL members are left out; created_at is ISO-8601 UTC text.
    """
    value = json_object(
        [
            ("symbol", F.col("symbol"), "string"),
            ("price", F.col("price"), "double"),
            ("volume", F.col("volume"), "double"),
            ("timestamp", F.col("timestamp"), "long"),
            ("id", F.col("rule_id"), "long"),
            ("user_id", F.col("user_id"), "long"),
            ("alert_type", F.col("alert_type"), "string"),
            ("condition", F.col("condition"), "string"),
            ("target_value", F.col("target_value"), "double"),
            ("is_active", F.col("is_active"), "boolean"),
            ("created_at", F.col("created_at"), "timestamp"),
        ],
        keep_nulls=False,
    )
    return matches.select(F.col("rule_id").cast("string").alias("key"), value.alias("value"))


def matches_of(matches: DataFrame, alert_type: str, condition: str, measure: str) -> DataFrame:
    return matches.where((F.col("alert_type") == alert_type) & (F.col("condition") == condition)).select(
        "partition", "offset", "rule_id", "symbol", measure, "target_value"
    )


def faulty_rules(rules: DataFrame, watch: DataFrame) -> DataFrame:
    """Rules that can never fire or only repeat another: (rule_id, user_id, symbol, reason, suggested_symbol).

    ``reason`` is the first that holds: 'no_such_alert' (an unknown type and condition),
    'no_target', 'spelling' (the symbol is tracked once trimmed and upper-cased, see
    ``suggested_symbol``), 'untracked', or 'repeat' (the user has the same rule with a
    smaller id). Inactive rules are left out.
    """
    kind = F.concat_ws(" ", "alert_type", "condition")
    # The tracked symbols are a short list, joined once for each way to spell the rule's.
    tracked = watch.select(F.upper("symbol").alias("_tracked")).distinct()
    meant = F.upper(F.trim("symbol"))
    same = Window.partitionBy("user_id", "symbol", "alert_type", "condition", "target_value")
    judged = active_rules(rules).withColumn("_first", F.min("id").over(same)).join(tracked, meant == F.col("_tracked"), "left")
    reason = (
        F.when(~kind.isin("PRICE UP", "PRICE DOWN", "VOLUME UP"), "no_such_alert")
        .when(F.col("target_value").isNull() | F.isnan("target_value"), "no_target")
        .when(F.col("_tracked").isNull(), "untracked")
        .when(F.col("symbol") != F.col("_tracked"), "spelling")
        .when(F.col("user_id").isNotNull() & (F.col("_first") < F.col("id")), "repeat")
    )
    found = judged.withColumn("reason", reason).where("reason is not null")
    return found.select(F.col("id").alias("rule_id"), "user_id", "symbol", "reason", F.when(F.col("reason") == "spelling", F.col("_tracked")).alias("suggested_symbol"))
