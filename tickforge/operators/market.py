"""The market board: per-symbol summary rows, breadth, search, sort, paging, labels.

Board tables hold one row per listed symbol. Ranking them uses a window
over the whole board, which is sized by the number of symbols, not by the
number of ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.columns import round_half_away

SORT_COLUMNS = ("current_price", "price_change_pct")
BOARD_COLUMNS = ["id", "name", "current_price", "price_change_pct"]


def summary(sparklines: DataFrame) -> DataFrame:
    """One board row per symbol from its sparkline."""
    first = F.element_at("sparkline", 1)
    last = F.element_at("sparkline", -1)
    change = F.when(first > 0, F.try_divide(last - first, first) * F.lit(100.0)).otherwise(F.lit(0.0))
    return sparklines.select(
        F.col("symbol").alias("id"),
        F.replace(F.col("symbol"), F.lit("USDT"), F.lit("")).alias("name"),
        F.lower("symbol").alias("symbol"),
        round_half_away(last, 2).alias("current_price"),
        change.alias("price_change_pct"),
        "sparkline",
    )


def breadth(board: DataFrame) -> DataFrame:
    """Exactly one row: symbols, gainers (> 0), losers (< 0), mean change (0 if empty)."""
    pct = F.col("price_change_pct")
    return board.agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if(pct > 0).alias("gainers"),
        F.count_if(pct < 0).alias("losers"),
        F.coalesce(F.avg(pct), F.lit(0.0)).alias("mean_change"),
    )


def search(board: DataFrame, text: str = "") -> DataFrame:
    """Rows whose lower-cased name or symbol contains the lower-cased text literally."""
    needle = F.lower(F.lit(text))
    return board.where(F.lower("name").contains(needle) | F.lower("symbol").contains(needle))


def _order(column: str, direction: str):
    if column not in SORT_COLUMNS:
        raise ValueError(f"sort column must be one of {SORT_COLUMNS}")
    if direction not in ("asc", "desc"):
        raise ValueError("direction is 'asc' or 'desc'")
    key = F.col(column).asc() if direction == "asc" else F.col(column).desc()
    return [key, F.col("id").asc()]


def sort(board: DataFrame, column: str = "current_price", direction: str = "desc") -> DataFrame:
    """Board rows with their 1-based position; ties by id in both directions."""
    position = F.row_number().over(Window.orderBy(*_order(column, direction))).cast("long")
    return board.select(position.alias("position"), *BOARD_COLUMNS)


def page(board: DataFrame, text: str = "", column: str = "current_price", direction: str = "desc", number: int = 0, size: int = 10) -> DataFrame:
    """Ranks size * number + 1 .. size * (number + 1) of the searched, sorted board."""
    ranked = sort(search(board, text), column, direction)
    return ranked.where(F.col("position").between(size * number + 1, size * (number + 1)))


def labels(board: DataFrame) -> DataFrame:
    """Display texts: '$41,250.37', '+1.23%', the name's initial and a direction."""
    price = F.col("current_price")
    pct = F.col("price_change_pct")
    return board.select(
        *[c for c in board.columns],
        F.when(price.isNull(), F.lit("–")).otherwise(F.concat(F.lit("$"), F.format_number(price, 2))).alias("price_text"),
        F.concat(F.when(pct >= 0, F.lit("+")).otherwise(F.lit("")), F.format_string("%.2f", pct + F.lit(0.0)), F.lit("%")).alias("change_text"),
        F.when(F.length("name") == 0, F.lit("?")).otherwise(F.substring("name", 1, 1)).alias("initial"),
        F.when(pct >= 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )
