"""A trained model of the next hourly close.

A linear regression forecasts the change to the next close from how far the
close strays from the hour's mean price and from the close before. Both are
ratios, so one model serves coins of any price.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LARGEST_CHANGE = 0.05       # larger changes count as this, so that a stray price can't bend the model
FEATURES = ["from_mean", "from_before"]


def _change(new: str, old: str) -> Column:
    """new / old - 1 within LARGEST_CHANGE; 0 without a usable old value."""
    change = F.coalesce(F.try_divide(F.col(new), F.col(old)) - 1, F.lit(0.0))
    return F.greatest(F.lit(-LARGEST_CHANGE), F.least(F.lit(LARGEST_CHANGE), change))


def training_rows(candles: DataFrame) -> DataFrame:
    """Each candle that has a next one, with its features, the next close and when that candle opens."""
    order = Window.partitionBy("symbol").orderBy("open_time")
    placed = candles.select(
        "symbol", "open_time", "close", "avg_price", F.lag("close").over(order).alias("before"),
        F.lead("close").over(order).alias("next_close"), F.lead("open_time").over(order).alias("next_time"),
    )
    return placed.where("next_time is not null").select(
        "symbol", "open_time", "close", "next_close", "next_time",
        _change("close", "avg_price").alias("from_mean"), _change("close", "before").alias("from_before"),
        _change("next_close", "close").alias("change"),
    )


def train(rows: DataFrame) -> PipelineModel:
    regression = LinearRegression(featuresCol="features", labelCol="change", predictionCol="predicted_change", solver="normal")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(rows)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(symbol, open_time, close, next_close, predicted_close)."""
    predicted = F.col("close") * (1 + F.col("predicted_change"))
    return model.transform(rows).select("symbol", "open_time", "close", "next_close", predicted.alias("predicted_close"))


def errors(forecasts: DataFrame) -> DataFrame:
    """One row: mean relative error of the model and of the baseline, which forecasts the close itself."""
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("next_close")) / F.col("next_close"))
    return forecasts.where("next_close > 0").agg(error("predicted_close").alias("model_error"), error("close").alias("baseline_error"))
