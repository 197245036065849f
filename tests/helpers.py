"""Small inputs built by the tests."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import DataFrame, SparkSession

from tickforge.sources.tables import LOG_SCHEMA, RULE_SCHEMA

MIDNIGHT_MS = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC
UTC = dt.timezone.utc


def ms(h=0, m=0, s=0, milli=0) -> int:
    return MIDNIGHT_MS + ((h * 60 + m) * 60 + s) * 1000 + milli


def tick_json(symbol, price, volume, timestamp) -> bytes:
    """A producer-style payload; NaN and infinities stay bare tokens as Python writes them."""
    return json.dumps({"symbol": symbol, "price": price, "volume": volume, "timestamp": timestamp}).encode()


def log_frame(spark: SparkSession, payloads: list, partition: int = 0, log_ms: int = MIDNIGHT_MS) -> DataFrame:
    """Log records, one per payload (bytes, str or None), at consecutive offsets."""
    rows = []
    for offset, p in enumerate(payloads):
        value = p.encode() if isinstance(p, str) else p
        rows.append((None, value, "trade_ticks", partition, offset, dt.datetime.fromtimestamp((log_ms + offset) / 1000, UTC), 0))
    return spark.createDataFrame(rows, LOG_SCHEMA)


# The hand-made ticks: (seq, symbol, price, volume, time in ms).
TICKS = [
    (1, "BTCUSDT", 100.0, 1.0, ms(0, 0, 0)),
    (2, "BTCUSDT", 110.0, 2.0, ms(0, 0, 30)),
    (3, "BTCUSDT", 90.0, 1.0, ms(0, 59, 59, 999)),
    (4, "BTCUSDT", 105.0, 4.0, ms(0, 20)),
    (5, "BTCUSDT", 120.0, 0.5, ms(1, 0)),
    (6, "ETHUSDT", 10.0, 3.0, ms(0, 10)),
    (7, "ETHUSDT", 8.0, 1.0, ms(0, 10)),
    (8, "ETHUSDT", 6.0, 1.0, ms(0, 40)),
    (9, "SHIBUSDT", 0.00001, 60000.0, ms(0, 30)),
    (10, "XRPUSDT", 0.0, 0.0, ms(0, 45)),
    (11, None, 1.0, 1.0, ms(0, 5)),
    (12, "BTCUSDT", None, 1.0, ms(0, 6)),
]


def tick_log(spark: SparkSession, ticks=TICKS) -> DataFrame:
    """The hand-made ticks as log records; offset = seq keeps their log order."""
    rows = [
        (None, tick_json(sym, p, v, t), "trade_ticks", 0, seq, dt.datetime.fromtimestamp((t + 100) / 1000, UTC), 0)
        for seq, sym, p, v, t in ticks
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def rules(spark: SparkSession, rows) -> DataFrame:
    created = dt.datetime(2023, 12, 1, tzinfo=UTC)
    return spark.createDataFrame([(*r[:7], created) for r in rows], RULE_SCHEMA)


def is_nan(v) -> bool:
    return isinstance(v, float) and math.isnan(v)
