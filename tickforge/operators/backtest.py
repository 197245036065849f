"""Alert rules and forecasts replayed over the price history.

Both need a tick's neighbour in time. Neighbours are sought within a symbol's
hours, and between hours through one row per hour, so that no task holds all
ticks of a busy symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.columns import MS_PER_MINUTE, floor_ms, ms_to_ts, order_key
from tickforge.operators.alerts import active_rules, pair_rules, rule_fires
from tickforge.operators.forecast import volume_forecast, volume_price

HOUR_MS = 60 * MS_PER_MINUTE


def with_previous(ticks: DataFrame) -> DataFrame:
    """Timed ticks with ``previous``: price, volume and timestamp of the symbol's tick just before."""
    timed = ticks.where(F.col("timestamp").isNotNull()).withColumn("hour", floor_ms("timestamp", HOUR_MS))
    last = timed.withColumn("_key", order_key()).groupBy("symbol", "hour").agg(
        F.max_by("price", "_key").alias("price"), F.max_by("volume", "_key").alias("volume"), F.max("timestamp").alias("timestamp")
    )
    tick = F.struct("price", "volume", "timestamp")
    carried = last.select("symbol", "hour", F.lag(tick).over(Window.partitionBy("symbol").orderBy("hour")).alias("carried"))
    within = F.lag(tick).over(Window.partitionBy("symbol", "hour").orderBy("timestamp", "partition", "offset"))
    joined = timed.withColumn("within", within).join(carried, ["symbol", "hour"])
    return joined.withColumn("previous", F.coalesce("within", "carried")).drop("hour", "within", "carried")


def backtest_alerts(ticks: DataFrame, rules: DataFrame) -> DataFrame:
    """How often each active rule would have fired if it alerted once per crossing.

    A rule watches its symbol's ticks from its creation on. It fires at a tick that
    meets it when the watched tick before does not, or does not exist. Rules that
    never fire are in the result too.
    """
    met = pair_rules(with_previous(ticks), rules)
    watched = lambda ms: F.col("created_at").isNull() | (ms_to_ts(ms) >= F.col("created_at"))
    before = rule_fires(F.col("previous.price"), F.col("previous.volume"), F.col("alert_type"), F.col("condition"), F.col("target_value"))
    crossing = ~F.coalesce(before & watched(F.col("previous.timestamp")), F.lit(False))
    fired_at = F.when(crossing, F.col("timestamp"))
    counts = met.where(watched(F.col("timestamp"))).groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("matched"), F.count(fired_at).alias("fired"), F.min(fired_at).alias("first"), F.max(fired_at).alias("last")
    )
    watching = active_rules(rules).select(F.col("id").alias("rule_id"), "user_id", "symbol")
    number = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    return watching.join(counts, "rule_id", "left").select(
        "rule_id", "user_id", "symbol", number("matched").alias("ticks_matched"), number("fired").alias("times_fired"),
        ms_to_ts("first").alias("first_fired"), ms_to_ts("last").alias("last_fired"),
    )


def backtest_forecasts(ticks: DataFrame, points: DataFrame, horizon_ms: int, patience_ms: int) -> DataFrame:
    """Error and direction hits of the volume forecast per symbol and trend.

    A forecast is held against the symbol's first point at least ``horizon_ms``
    later. Without one in the ``patience_ms`` after that it stays unscored. The
    baseline forecasts the tick's own price.
    """
    price, volume = F.col("price"), F.col("volume")
    forecast = ticks.where(F.col("timestamp").isNotNull() & volume.isNotNull()).select(
        "symbol", (F.col("timestamp") + horizon_ms).alias("at"), volume_forecast()["trend"].alias("trend"), "price", volume_price(price, volume).alias("predicted")
    )
    offered = points.select("symbol", F.col("event_ms").alias("at"), F.struct(F.col("event_ms").alias("ms"), price.alias("actual")).alias("point"))
    both = forecast.unionByName(offered, allowMissingColumns=True).withColumn("hour", floor_ms("at", HOUR_MS))
    # From late to early, the least point so far is the next one in time.
    within = F.min("point").over(Window.partitionBy("symbol", "hour").orderBy(F.col("at").desc()))
    first = both.groupBy("symbol", "hour").agg(F.min("point.ms").alias("ms"), F.min_by("point.actual", "point.ms").alias("actual"))
    point = F.when(F.col("ms").isNotNull(), F.struct("ms", "actual"))
    later = first.select("symbol", "hour", F.min(point).over(Window.partitionBy("symbol").orderBy(F.col("hour").desc()).rowsBetween(Window.unboundedPreceding, -1)).alias("later"))
    asked = both.withColumn("within", within).where("trend is not null").join(later, ["symbol", "hour"]).withColumn("next", F.coalesce("within", "later"))
    actual = F.when(F.col("next.ms") <= F.col("at") + patience_ms, F.col("next.actual"))
    hit = F.when(F.col("trend") == "DOWN", F.col("actual") <= price).otherwise(F.col("actual") > price)
    return asked.withColumn("actual", actual).groupBy("symbol", "trend").agg(
        F.count(F.lit(1)).alias("forecasts"), F.count("actual").alias("scored"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(price - F.col("actual"))).alias("baseline_error"), F.avg(hit.cast("double")).alias("hit_rate"),
    )
