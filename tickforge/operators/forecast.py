"""Price forecasts for ticks and price series.

The built-in volume forecast is plain column arithmetic, so it stays inside
whole-stage code generation. A caller's own model runs as a struct-returning
pandas UDF: Arrow batches in, one (predicted_price, trend, confidence_score)
row per tick out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tickforge.functions.columns import col_of, round_half_away

# (price, volume) -> predicted_price, trend and confidence_score of each row.
PriceModel = Callable[[pd.Series, pd.Series], pd.DataFrame]
FORECAST_TYPE = "predicted_price double, trend string, confidence_score double"


def fallback(price: Column) -> Column:
    """The forecast of a tick that cannot be scored: its own price, UNKNOWN, 0."""
    return F.struct(
        price.alias("predicted_price"), F.lit("UNKNOWN").alias("trend"), F.lit(0.0).alias("confidence_score")
    )


def volume_price(price: Column, volume: Column) -> Column:
    """The volume forecast's price before rounding."""
    return price * (F.lit(1.0) + volume / F.lit(10000.0))


def volume_forecast(price: str | Column = "price", volume: str | Column = "volume") -> Column:
    """p = price * (1 + volume / 10000); STRONG UP / UP / DOWN on the unrounded p.

    predicted_price is p to 4 decimals; confidence_score = min(0.99, 0.5 +
    volume * 0.00001). A NULL price or volume gets the fallback.
    """
    price, volume = col_of(price), col_of(volume)
    p = volume_price(price, volume)
    trend = F.when(p > price * F.lit(1.0001), "STRONG UP").when(p > price, "UP").otherwise("DOWN")
    scored = F.struct(
        round_half_away(p, 4).alias("predicted_price"),
        trend.alias("trend"),
        F.least(F.lit(0.99), F.lit(0.5) + volume * F.lit(0.00001)).alias("confidence_score"),
    )
    return F.when(price.isNull() | volume.isNull(), fallback(price)).otherwise(scored)


def score(ticks: DataFrame, forecast: Column | None = None) -> DataFrame:
    """Ticks with predicted_price, trend and confidence_score beside them."""
    forecast = volume_forecast() if forecast is None else forecast
    return ticks.withColumn("_f", forecast).select("*", "_f.*").drop("_f")


def _known_rows_scored(model: PriceModel, price: pd.Series, volume: pd.Series) -> pd.DataFrame:
    """The model's rows, and NULLs where price or volume is NULL: Spark runs a UDF on every row, also on those whose result a condition discards."""
    columns = ["predicted_price", "trend", "confidence_score"]
    known = (price.notna() & volume.notna()).to_numpy()
    out = pd.DataFrame(None, index=range(len(price)), columns=columns).astype({"predicted_price": float, "trend": object, "confidence_score": float})
    if known.any():
        scored = model(price[known].reset_index(drop=True), volume[known].reset_index(drop=True))
        for column in columns:
            out.loc[known, column] = scored[column].to_numpy()
    return out


def _or_fallback(apply) -> Callable[[Column, Column], Column]:
    def forecast(price: str | Column = "price", volume: str | Column = "volume") -> Column:
        price, volume = col_of(price), col_of(volume)
        return F.when(price.isNull() | volume.isNull(), fallback(price)).otherwise(apply(price, volume))

    return forecast


def model_forecast(model: PriceModel) -> Callable[[Column, Column], Column]:
    """Wrap a pandas model ``model(price, volume) -> DataFrame`` as a forecast column.

    The model returns predicted_price, trend and confidence_score per row.
    Rows with a NULL price or volume get the fallback without calling it. The model
    travels with each task; see ``loaded_forecast`` for a large one.
    """

    @pandas_udf(FORECAST_TYPE)
    def apply(price: pd.Series, volume: pd.Series) -> pd.DataFrame:
        return _known_rows_scored(model, price, volume)

    return _or_fallback(apply)


# The models that this Python worker has loaded, by name.
_LOADED: dict[str, PriceModel] = {}


def _loaded(name: str, load: Callable[[], PriceModel]) -> PriceModel:
    if name not in _LOADED:
        _LOADED[name] = load()
    return _LOADED[name]


def loaded_forecast(name: str, load: Callable[[], PriceModel]) -> Callable[[Column, Column], Column]:
    """Like ``model_forecast``, for a model that each Python worker loads once, with ``load()``.

    A worker keeps the model for all batches and tasks that it runs, under ``name``;
    a new version of a model needs a new name.
    """

    @pandas_udf(FORECAST_TYPE)
    def apply(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        model = _loaded(name, load)
        for price, volume in batches:
            yield _known_rows_scored(model, price, volume)

    return _or_fallback(apply)


def momentum_model(price: pd.Series, volume: pd.Series) -> pd.DataFrame:
    """Example model for ``model_forecast``: the volume formula in numpy.

    Gives the same numbers as ``volume_forecast`` up to rounding ties, which
    makes it a reference for checking the pandas path end to end.
    """
    p = price * (1.0 + volume / 10000.0)
    trend = pd.Series("DOWN", index=price.index)
    trend[p > price] = "UP"
    trend[p > price * 1.0001] = "STRONG UP"
    scaled = (p * 10_000).abs() + 0.5
    predicted = (scaled // 1) / 10_000 * np.copysign(1.0, p)
    confidence = (0.5 + volume * 0.00001).clip(upper=0.99)
    return pd.DataFrame({"predicted_price": predicted, "trend": trend, "confidence_score": confidence})


def last_value(mean_price: Column) -> Column:
    """Series predictor baseline: the minute's own mean price, to 2 decimals."""
    return round_half_away(mean_price, 2)


SMOOTHED_TYPE = "symbol string, minute timestamp, price double, predicted_price double, baseline_price double"


def smoothed_forecast(minutes: DataFrame, level_weight: float = 0.5, trend_weight: float = 0.1) -> DataFrame:
    """Forecast each minute's price from the minutes before it, by exponential smoothing with a trend.

    ``minutes`` has symbol, minute and price, one row per symbol and minute; missing
    minutes are skipped. A series starts with its first price and no trend, and that
    minute has no forecast. ``baseline_price`` is the price of the minute before. A symbol's
    minutes, half a million a year, are walked through in order by one task.
    """

    def walk(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("minute", ignore_index=True)
        price = series["price"].tolist()
        level, trend, predicted = price[0], 0.0, []
        for now in price[1:]:
            predicted.append(level + trend)
            before, level = level, level_weight * now + (1 - level_weight) * predicted[-1]
            trend = trend_weight * (level - before) + (1 - trend_weight) * trend
        return series.iloc[1:].assign(predicted_price=predicted, baseline_price=price[:-1])

    return minutes.select("symbol", "minute", "price").groupBy("symbol").applyInPandas(walk, SMOOTHED_TYPE)


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Each symbol's mean absolute error, of the forecast and of the baseline."""
    error = lambda column: F.avg(F.abs(F.col(column) - F.col("price")))
    return forecasts.groupBy("symbol").agg(error("predicted_price").alias("forecast_error"), error("baseline_price").alias("baseline_error"))
