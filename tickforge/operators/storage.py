"""Merging fresh results into serving tables, and checking stored tables.

A keyed upsert is one shuffle on the key: new and stored rows are unioned
with a priority and the best row per key is kept with a window. Serving
tables are sized by symbols x buckets, not by ticks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.columns import ms_to_ts

CANDLE_KEY = ["symbol", "interval", "open_time"]
STATS_KEY = ["symbol", "window_label", "window_start"]
PROFILE_KEY = ["symbol"]
CANDLE_SERVING_COLUMNS = [
    "symbol", "interval", "open_time", "close_time", "open", "high", "low", "close",
    "volume", "trade_count", "avg_price",
]


def latest_stored(stored: DataFrame, key: Sequence[str], written: str = "created_at", tie: str = "id") -> DataFrame:
    """One stored row per key: the latest ``written`` (NULL earliest), then greatest ``tie``."""
    order = [F.col(written).desc_nulls_last()]
    if tie in stored.columns:
        order.append(F.col(tie).desc_nulls_last())
    w = Window.partitionBy(*key).orderBy(*order)
    return stored.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def keyed_upsert(
    stored: DataFrame, new: DataFrame, key: Sequence[str], columns: Sequence[str],
    written: str | None = "created_at", written_at_ms: int | None = None,
) -> DataFrame:
    """New rows replace stored rows with the same key; other stored rows stay.

    Stored rows are first reduced to one per key (latest ``written``, then
    greatest id). Result: ``columns`` + origin ('new' or 'stored'), one row
    per key in either input, plus the stored table's ``id`` and ``written``
    columns so the next merge can still pick among repeats: stored rows keep
    theirs, new rows get a NULL id and ``written_at_ms`` (NULL if not given).
    Upserting the same new rows again changes nothing.
    """
    old = stored if written is None else latest_stored(stored, key, written)
    kept = [c for c in ("id", written) if c is not None and c in stored.columns and c not in columns]
    fresh = {"id": F.lit(None).cast("long")}
    if written is not None:
        fresh[written] = ms_to_ts(written_at_ms) if written_at_ms is not None else F.lit(None).cast("timestamp")
    both = new.select(*columns, *[fresh[c].alias(c) for c in kept], F.lit("new").alias("origin"), F.lit(0).alias("_prio")).unionByName(
        old.select(*columns, *kept, F.lit("stored").alias("origin"), F.lit(1).alias("_prio"))
    )
    w = Window.partitionBy(*key).orderBy("_prio")
    return both.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank", "_prio")


def merge_rows(stored: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """``new`` over the rows of a dated table: equal keys are replaced, other stored rows stay.

    ``stored`` needs one row per key. Replaced rows keep their ``first_in``; ``written_in``
    is NULL where a new row was taken, for the table to fill.
    """
    values = [c for c in stored.columns if c not in (*key, "first_in", "written_in", "date")]
    types = {field.name: field.dataType for field in stored.schema}
    given = [(F.col(c) if c in new.columns else F.lit(None)).cast(types[c]).alias(c) for c in values]
    old = stored.select(*key, F.struct(*values).alias("_old"), "first_in", "written_in")
    both = old.join(new.select(*key, F.struct(*given).alias("_new")), list(key), "full_outer")
    kept = F.when(F.col("_new").isNull(), F.col("written_in")).alias("written_in")
    return both.select(*key, F.coalesce("_new", "_old").alias("_row"), "first_in", kept).select(*key, "_row.*", "first_in", "written_in")


def upsert_candles(stored: DataFrame, new: DataFrame, written_at_ms: int | None = None) -> DataFrame:
    return keyed_upsert(stored, new, CANDLE_KEY, CANDLE_SERVING_COLUMNS, "created_at", written_at_ms)


def upsert_profiles(stored: DataFrame, new: DataFrame) -> DataFrame:
    columns = ["symbol", "last_price", "volume_total", "price_change_pct", "updated_at"]
    return keyed_upsert(stored, new, PROFILE_KEY, columns, written="updated_at")


def append_rows(stored: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every stored row unchanged plus every new row; no key check.

    Stored rows keep their id, new rows get a NULL id.
    """
    return stored.select("id", *columns, F.lit("stored").alias("origin")).unionByName(
        new.select(F.lit(None).cast("long").alias("id"), *columns, F.lit("new").alias("origin"))
    )


def conform_candles(stored: DataFrame, as_of_ms: int, symbol_max: int = 20, interval_max: int = 5) -> DataFrame:
    """Check stored candles against the table definition.

    Fills a NULL created_at with as_of and gives each row the first failing
    check: 'null_key', 'too_long' (code points) or 'duplicate_key' (every row
    of a key that occurs more than once); ``valid`` is true when none fails.
    """
    null_key = F.col("symbol").isNull() | F.col("interval").isNull() | F.col("open_time").isNull()
    too_long = (F.char_length("symbol") > symbol_max) | (F.char_length("interval") > interval_max)
    repeats = F.count(F.lit(1)).over(Window.partitionBy(*CANDLE_KEY))
    reason = (
        F.when(null_key, F.lit("null_key"))
        .when(too_long, F.lit("too_long"))
        .when(F.col("_repeats") > 1, F.lit("duplicate_key"))
    )
    return stored.withColumn("_repeats", F.when(~null_key, repeats)).select(
        "id", "symbol", "interval", "open_time",
        F.coalesce(F.col("created_at"), ms_to_ts(as_of_ms)).alias("created_at"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )
