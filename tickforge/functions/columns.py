"""Column expressions shared by the tick operators.

Times are handled as epoch milliseconds wherever arithmetic is needed, so no
result depends on the session or machine time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000
MS_PER_DAY = 86_400_000

# A log position (partition, offset) packs into partition * 10**14 + offset,
# and a tick's order (event ms, partition, offset) into ms * 10**20 + that.
# Both fit a decimal(38,0), which keeps min_by/max_by in hash aggregation.
_POSITION_SCALE = Decimal(10**14)
_ORDER_SCALE = Decimal(10**20)
_KEY_TYPE = "decimal(38,0)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def position_key(partition: str | Column = "partition", offset: str | Column = "offset") -> Column:
    """Orderable key of a log position: partition first, then offset."""
    return col_of(partition).cast(_KEY_TYPE) * F.lit(_POSITION_SCALE).cast(_KEY_TYPE) + col_of(offset).cast(_KEY_TYPE)


def order_key(
    event_ms: str | Column = "timestamp",
    partition: str | Column = "partition",
    offset: str | Column = "offset",
) -> Column:
    """Orderable key of a tick: event millisecond, then partition, then offset.

    NULL when the event time is NULL, so min_by/max_by skip such ticks.
    """
    return col_of(event_ms).cast(_KEY_TYPE) * F.lit(_ORDER_SCALE).cast(_KEY_TYPE) + position_key(partition, offset)


def event_ms_of_key(key: Column) -> Column:
    """The event millisecond packed into an ``order_key``."""
    return F.floor(key / F.lit(_ORDER_SCALE).cast(_KEY_TYPE)).cast("long")


def round_half_away(c: str | Column, scale: int) -> Column:
    """Round half away from zero on the value's shortest decimal spelling.

    Spark's ``round`` is HALF_UP on a BigDecimal, which is exactly that, and
    never yields a negative zero.
    """
    return F.round(col_of(c), scale)


def pct_change(new: str | Column, old: str | Column) -> Column:
    """(new - old) / old * 100; NULL when old is 0 or NULL."""
    new, old = col_of(new), col_of(old)
    return F.try_divide(new - old, old) * F.lit(100.0)


def is_finite(c: str | Column) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def floor_ms(ms: str | Column, width_ms: int | Column) -> Column:
    """Largest multiple of width_ms since the epoch that is <= ms."""
    ms = col_of(ms)
    return ms - F.pmod(ms, width_ms if isinstance(width_ms, Column) else F.lit(width_ms))


def ms_to_ts(ms: str | Column | int) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    if isinstance(ms, int):
        return F.timestamp_millis(F.lit(ms))
    return F.timestamp_millis(col_of(ms))


def ts_to_ms(ts: str | Column) -> Column:
    return F.unix_millis(col_of(ts))


def utc_hms(ms: str | Column) -> Column:
    """'HH:mm:ss' of an epoch-millisecond instant in UTC."""
    sec = F.floor(F.pmod(col_of(ms), F.lit(MS_PER_DAY)) / MS_PER_SECOND)
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(sec / 3600).cast("int"),
        F.floor(F.pmod(sec, F.lit(3600)) / 60).cast("int"),
        F.pmod(sec, F.lit(60)).cast("int"),
    )


def utc_date(ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(F.floor(col_of(ms) / MS_PER_DAY).cast("int"))


def to_epoch_ms(value: str | datetime | int) -> int:
    """Epoch milliseconds of a UTC instant given as text, datetime or number.

    Text and naive datetimes are read as UTC.
    """
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000 + delta.microseconds // 1_000


def width_label(minutes: int) -> str:
    """'1h', '4h' for whole hours, else '<n>m'."""
    return f"{minutes // 60}h" if minutes % 60 == 0 else f"{minutes}m"
