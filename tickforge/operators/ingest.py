"""From raw log records and exchange frames to clean ticks, and back.

A tick is one trade: ``symbol string, price double, volume double,
timestamp long`` (epoch milliseconds). Ticks are identified by their log
position ``(partition, offset)``; "first" and "last" always mean the order
``(event time, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.functions.columns import floor_ms, is_finite, ms_to_ts, MS_PER_MINUTE
from tickforge.functions.json import json_object, kind, member, read_object, typed

# Spark timestamps hold microseconds in a long, so event milliseconds beyond
# this magnitude (about 292,000 years) have no event time.
MAX_EVENT_MS = (2**63 - 1) // 1_000

DECODED_COLUMNS = ["partition", "offset", "symbol", "price", "volume", "timestamp", "event_time", "log_ts"]


def log_records(log: DataFrame) -> DataFrame:
    """Each log record with its key and payload as UTF-8 text.

    Invalid UTF-8 byte sequences become U+FFFD; NULL bytes stay NULL.
    """
    return log.select(
        "partition",
        "offset",
        F.col("timestamp").alias("log_ts"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"),
    )


def decode_ticks(log: DataFrame, *keep: str) -> DataFrame:
    """Decode every log record's JSON payload into the four tick fields.

    A member counts only with the right JSON type: ``symbol`` a string,
    ``price`` and ``volume`` numbers (the bare tokens NaN and Infinity
    included), ``timestamp`` an integer. Anything else, or a payload that is
    not one JSON object, gives NULL. ``event_time`` is NULL for a timestamp
    beyond what Spark can hold. Every record yields one row. ``keep`` names log
    columns to carry along.
    """
    tick = read_object(F.col("value").cast("string"), "symbol", "price", "volume", "timestamp")
    read = log.select("partition", "offset", F.col("timestamp").alias("log_ts"), *keep, tick.alias("_tick"))
    fields = F.struct(
        typed(F.col("_tick.symbol"), "string").alias("symbol"),
        typed(F.col("_tick.price"), "number").alias("price"),
        typed(F.col("_tick.volume"), "number").alias("volume"),
        typed(F.col("_tick.timestamp"), "integer").alias("timestamp"),
    )
    # The fields come out of a one-element inline(): filters on them cannot be
    # pushed below it, so no payload is read again per predicate.
    decoded = read.select("partition", "offset", "log_ts", *keep, F.inline(F.array(fields)))
    event_ms = F.when(F.col("timestamp").between(-MAX_EVENT_MS, MAX_EVENT_MS), F.col("timestamp"))
    return decoded.select("partition", "offset", "symbol", "price", "volume", "timestamp", ms_to_ts(event_ms).alias("event_time"), "log_ts", *keep)


def usable_ticks(decoded: DataFrame) -> DataFrame:
    """Ticks usable for analytics: a symbol and a finite price.

    Zero and negative prices pass. A NaN or infinite volume becomes NULL. All else
    stays as it was decoded.
    """
    return decoded.where(F.col("symbol").isNotNull() & is_finite("price")).withColumn("volume", F.when(is_finite("volume"), F.col("volume")))


def valid_ticks(decoded: DataFrame) -> DataFrame:
    """Usable ticks whose timestamp is NULL unless it has an event time.

    Ticks without a time pass; time-keyed operators drop them, and need to look
    at the timestamp only.
    """
    return usable_ticks(decoded).withColumn("timestamp", F.when(F.col("event_time").isNotNull(), F.col("timestamp")))


def lookback(ticks: DataFrame, as_of_ms: int, minutes: int) -> DataFrame:
    """Ticks with event time at or after ``as_of - minutes``; no upper bound."""
    return ticks.where(F.col("timestamp") >= F.lit(as_of_ms - minutes * MS_PER_MINUTE))


def time_buckets(ticks: DataFrame, width_minutes: int = 60) -> DataFrame:
    """Tag each tick with its epoch-aligned tumbling bucket ``[start, end)``."""
    width_ms = width_minutes * MS_PER_MINUTE
    start = floor_ms("timestamp", width_ms)
    return ticks.where(F.col("timestamp").isNotNull()).select(
        "*",
        ms_to_ts(start).alias("bucket_start"),
        ms_to_ts(start + F.lit(width_ms)).alias("bucket_end"),
    )


def watchlist(ticks: DataFrame, watch: DataFrame) -> DataFrame:
    """Ticks whose symbol, lower-cased, is on the watch list (lower-cased).

    A semi join: a tick appears at most once however often the list repeats an
    entry. White space is not trimmed.
    """
    tracked = watch.select(F.lower("symbol").alias("_tracked"))
    return ticks.join(tracked, F.lower(ticks["symbol"]) == tracked["_tracked"], "left_semi")


# A decimal number as an exchange spells it in a string: optional sign,
# digits, optional point and exponent; or nan / inf / infinity in any case.
_DECIMAL_TEXT = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"


def _member_facts(data: Column, name: str) -> list[Column]:
    """JSON type, number value and white-space-stripped text of one member."""
    value = member(data, name)
    return [
        kind(value).alias(f"{name}_kind"),
        F.try_variant_get(value, "$", "double").alias(f"{name}_num"),
        F.regexp_replace(F.try_variant_get(value, "$", "string"), r"^\s+|\s+$", "").alias(f"{name}_text"),
    ]


def _trade_number(name: str) -> Column:
    """A JSON number, or a string holding a decimal number, as a double; else NULL."""
    k, num, text = F.col(f"{name}_kind"), F.col(f"{name}_num"), F.col(f"{name}_text")
    bare = F.lower(F.regexp_replace(text, r"^[+-]", ""))
    from_text = (
        F.when(bare == "nan", F.lit(float("nan")))
        .when(bare.isin("inf", "infinity"), F.when(text.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(text.try_cast("double"))
    )
    is_num = k.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | k.startswith("DECIMAL")
    return F.when(is_num, num).when((k == "STRING") & text.rlike(_DECIMAL_TEXT), from_text)


def normalize_trades(frames: DataFrame, *keep: str, members: dict[str, str] | None = None) -> DataFrame:
    """Exchange trade frames to ticks, dropping frames with no usable trade.

    The frame must be a JSON object whose ``data`` member is a non-empty
    object with a parsable price ``p`` and quantity ``q``. ``s`` becomes the
    symbol (NULL unless a string) and ``E`` the epoch-ms time (NULL unless an
    integer). Replayed frames stay. ``keep`` names columns to carry along, ``members``
    further members of ``data`` to read, with their JSON types.
    """
    members = members or {}
    staged = frames.select("received_at", *keep, read_object("message", "data")["data"].alias("_data"))
    data = F.col("_data")
    # Facts come out of a one-element inline(), so the filter below cannot be
    # pushed under it and re-parse each frame once per predicate.
    facts = F.struct(
        kind(data).alias("data_kind"),
        typed(member(data, "s"), "string").alias("symbol"),
        typed(member(data, "E"), "integer").alias("timestamp"),
        *_member_facts(data, "p"),
        *_member_facts(data, "q"),
        *[typed(member(data, name), json_type).alias(name) for name, json_type in members.items()],
    )
    exploded = staged.select("received_at", *keep, F.inline(F.array(facts)))
    trades = exploded.where(F.col("data_kind").startswith("OBJECT<") & (F.col("data_kind") != "OBJECT<>")).select(
        "received_at", "symbol", _trade_number("p").alias("price"), _trade_number("q").alias("volume"), "timestamp", *keep, *members
    )
    return trades.where(F.col("price").isNotNull() & F.col("volume").isNotNull())


def encode_ticks(ticks: DataFrame, *keep: str) -> DataFrame:
    """Ticks as log records: key = symbol bytes, value = four-member JSON.

    The JSON has exactly symbol, price, volume and timestamp in that order,
    with NULL as null and NaN/Infinity as bare tokens, so decode_ticks gives
    the tick back.
    """
    value = json_object(
        [
            ("symbol", F.col("symbol"), "string"),
            ("price", F.col("price"), "double"),
            ("volume", F.col("volume"), "double"),
            ("timestamp", F.col("timestamp"), "long"),
        ],
        keep_nulls=True,
    )
    return ticks.select(*keep, F.col("symbol").cast("binary").alias("key"), value.cast("binary").alias("value"))


def ingest_trades(frames: DataFrame, watch: DataFrame) -> DataFrame:
    """Frames -> ticks of tracked symbols -> keyed log records."""
    return encode_ticks(watchlist(normalize_trades(frames), watch), "received_at")
