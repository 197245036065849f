"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A comparable form: timestamps as epoch ms (naive ones are UTC), NaN as a marker."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - _EPOCH) // dt.timedelta(milliseconds=1)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def close(a, b, rel: float = 1e-9, abs_: float = 1e-9, unit: float | None = None) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(close(x, y, rel, abs_, unit) for x, y in zip(a, b))
    if not (isinstance(a, (int, float)) and isinstance(b, (int, float))) or isinstance(a, bool) or isinstance(b, bool):
        return False
    if math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_):
        return True
    # A value within 1e-9 of a rounding tie may round either way: one unit apart.
    return unit is not None and abs(float(a) - float(b)) <= unit * (1 + 1e-6)


def compare(result, sql: str, tables_dir: str, key: list[str], rounded: dict[str, int] | None = None,
            rel: float = 1e-9, abs_: float = 1e-9, max_report: int = 5) -> list[str]:
    """Mismatches between a Spark DataFrame and the SQL result, matched on key."""
    rounded = rounded or {}
    rel_ = duck(tables_dir).sql(sql)
    expected_cols = list(rel_.columns)
    expected = [tuple(norm(v) for v in r) for r in rel_.fetchall()]
    cols = result.columns
    actual = [tuple(norm(v) for v in r) for r in result.collect()]
    problems = []
    if cols != expected_cols:
        problems.append(f"columns {cols} != {expected_cols}")
        return problems
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != {len(expected)}")
    if not key:
        from collections import Counter

        a_sorted, e_sorted = sorted(actual, key=repr), sorted(expected, key=repr)
        if len(a_sorted) == len(e_sorted) and all(
            close(x, y, rel, abs_) for a, e in zip(a_sorted, e_sorted) for x, y in zip(a, e)
        ):
            return problems
        missing = Counter(expected) - Counter(actual)
        extra = Counter(actual) - Counter(expected)
        if missing:
            problems.append(f"{sum(missing.values())} rows missing, e.g. {list(missing)[:max_report]}")
        if extra:
            problems.append(f"{sum(extra.values())} extra rows, e.g. {list(extra)[:max_report]}")
        return problems
    idx = [cols.index(k) for k in key]
    a_rows = {tuple(r[i] for i in idx): r for r in actual}
    e_rows = {tuple(r[i] for i in idx): r for r in expected}
    if len(a_rows) != len(actual):
        problems.append("result repeats a key")
    missing = [k for k in e_rows if k not in a_rows]
    extra = [k for k in a_rows if k not in e_rows]
    if missing:
        problems.append(f"{len(missing)} keys missing, e.g. {missing[:max_report]}")
    if extra:
        problems.append(f"{len(extra)} extra keys, e.g. {extra[:max_report]}")
    units = [10.0 ** -rounded[c] if c in rounded else None for c in cols]
    bad = 0
    for k, e in e_rows.items():
        a = a_rows.get(k)
        if a is None:
            continue
        diffs = [(cols[i], a[i], e[i]) for i in range(len(cols)) if not close(a[i], e[i], rel, abs_, units[i])]
        if diffs:
            bad += 1
            if bad <= max_report:
                problems.append(f"key {k}: {diffs}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
