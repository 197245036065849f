"""Results do not depend on the session time zone."""

import pytest

from tests.oracle import close, norm
from tickforge.plans import bars, ingest, series


@pytest.mark.parametrize("fn", [bars.ohlcv_4h, series.price_history, ingest.time_bucket, series.latest_price])
def test_same_rows_in_any_session_zone(spark, odd, fn):
    def rows():
        return sorted(tuple(norm(v) for v in r) for r in fn(spark, odd).collect())

    utc = rows()
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    # Sums may differ in the last bit with task order; times and keys must not.
    assert len(shifted) == len(utc) and all(close(a, b) for x, y in zip(shifted, utc) for a, b in zip(x, y))
