"""Who drives the market: the money of eager buyers against that of eager sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.columns import MS_PER_MINUTE, floor_ms, is_finite, ms_to_ts
from tickforge.operators.ingest import normalize_trades


def order_flow(frames: DataFrame) -> DataFrame:
    """Money spent per symbol and hour, by the side that didn't wait: (symbol, hour, trades, bought, sold, buy_share).

    Exchange frames name each trade (``t``) and say whether the buyer's order was waiting
    (``m``), in which case the seller drove the trade. A trade that was received again after a
    reconnect counts once, as it first came in. Frames without these members are ignored.
    """
    trades = normalize_trades(frames, "message", members={"t": "integer", "m": "boolean"})
    named = trades.where(is_finite("price") & is_finite("volume") & F.col("symbol").isNotNull() & F.col("timestamp").isNotNull() & F.col("t").isNotNull() & F.col("m").isNotNull())
    first = F.struct("received_at", "message")
    once = named.select("symbol", "t", first.alias("_first"), F.struct("timestamp", "m", (F.col("price") * F.col("volume")).alias("worth")).alias("_trade"))
    once = once.groupBy("symbol", "t").agg(F.min_by("_trade", "_first").alias("_trade")).select("symbol", "_trade.*")
    worth = lambda seller: F.coalesce(F.sum(F.when(F.col("m") == seller, F.col("worth"))), F.lit(0.0))
    hours = once.groupBy("symbol", floor_ms("timestamp", 60 * MS_PER_MINUTE).alias("_hour")).agg(
        F.count(F.lit(1)).alias("trades"), worth(False).alias("bought"), worth(True).alias("sold")
    )
    return hours.select("symbol", ms_to_ts("_hour").alias("hour"), "trades", "bought", "sold", F.try_divide("bought", F.col("bought") + F.col("sold")).alias("buy_share"))
