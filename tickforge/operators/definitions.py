"""Definitions of the serving tables, and checks of stored rows against them."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.columns import ms_to_ts

NOW = "now"


@dataclass(frozen=True)
class Definition:
    """What a table promises: required columns, longest texts in code points, a unique key, and defaults.

    The default NOW stands for the time of the check.
    """

    required: tuple[str, ...]
    lengths: dict[str, int]
    key: tuple[str, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)


SERVING_TABLES = {
    "candles": Definition(
        ("symbol", "interval", "open_time"), {"symbol": 20, "interval": 5}, ("symbol", "interval", "open_time"), {"created_at": NOW}
    ),
    "stats": Definition(
        ("symbol", "window_label", "window_start"), {"symbol": 20, "window_label": 5}, ("symbol", "window_label", "window_start"), {"created_at": NOW}
    ),
    "profiles": Definition(("symbol",), {"symbol": 20}, ("symbol",), {"updated_at": NOW}),
    "alerts": Definition(
        ("symbol", "alert_type", "condition"), {"symbol": 20, "alert_type": 20, "condition": 10}, (), {"is_active": True, "created_at": NOW}
    ),
}


def _checks(definition: Definition) -> list[tuple[str, str, Column]]:
    """(rule, column or columns, whether a row fails) of each check."""
    checks = [("not_null", name, F.col(name).isNull()) for name in definition.required]
    checks += [("max_length", name, F.coalesce(F.char_length(name) > longest, F.lit(False))) for name, longest in definition.lengths.items()]
    if definition.key:
        known = reduce(lambda a, b: a & b, [F.col(name).isNotNull() for name in definition.key])
        # A key of which a part is NULL equals no other.
        checks.append(("unique", ", ".join(definition.key), known & (F.count(F.lit(1)).over(Window.partitionBy(*definition.key)) > 1)))
    return checks


def check_rows(rows: DataFrame, definition: Definition) -> DataFrame:
    """One row per check: (rule, column_name, rows_checked, violations)."""
    checks = _checks(definition)
    flags = rows.select(*[failed.alias(f"_{k}") for k, (_, _, failed) in enumerate(checks)])
    counts = flags.agg(F.count(F.lit(1)).alias("rows_checked"), *[F.count_if(f"_{k}").alias(f"_{k}") for k in range(len(checks))])
    found = [F.struct(F.lit(rule).alias("rule"), F.lit(name).alias("column_name"), F.col("rows_checked"), F.col(f"_{k}").alias("violations")) for k, (rule, name, _) in enumerate(checks)]
    return counts.select(F.inline(F.array(*found)))


def conform_rows(rows: DataFrame, definition: Definition, as_of_ms: int) -> tuple[DataFrame, DataFrame]:
    """The valid and the rejected rows, with missing defaults filled.

    Rejected rows have a column ``violations`` with the checks that they fail, such as
    'not_null: symbol'. Columns with a default that the table lacks are added.
    """
    value = lambda default: ms_to_ts(as_of_ms) if default == NOW else F.lit(default)
    filled = {name: F.coalesce(F.col(name), value(default)) if name in rows.columns else value(default) for name, default in definition.defaults.items()}
    failed = [F.when(failed, F.lit(f"{rule}: {name}")) for rule, name, failed in _checks(definition)]
    checked = rows.withColumns(filled).withColumn("violations", F.array_compact(F.array(*failed)))
    return checked.where("size(violations) = 0").drop("violations"), checked.where("size(violations) > 0")
