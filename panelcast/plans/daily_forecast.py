"""Forecast of whether a ticker's price rises on its next trading day, by one saved model for all tickers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.indicators import price_indicators
from panelcast.operators.models import positive_probability
from panelcast.operators.trading_days import direction_table, trading_days
from panelcast.plans import sentiment as S
from panelcast.session import materialize, new_work_path
from panelcast.sources.tables import read_table

#: The model's inputs and what each is taken to be where it is missing. Prices count relative to the day's own.
INPUTS = {"change": 0.0, "sentiment": 1.0, "n_scores": 0.0, "sma_20": 0.0, "boll_upper": 0.0, "boll_lower": 0.0,
          "ema_12": 0.0, "ema_26": 0.0, "rsi_14": 50.0}


def daily_inputs(prices: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ticker and trading day with ``INPUTS``, all known that day, and ``target``."""
    days = direction_table(prices, labels).join(price_indicators(prices), ["ticker", "day"])
    relative = {c: F.when(F.col("price") != 0, F.col(c) / F.col("price") - 1) for c in ("sma_20", "boll_upper", "boll_lower", "ema_12", "ema_26")}
    return days.withColumns(relative).select("ticker", "day", *INPUTS, "target")


def _vector(inputs: Mapping[str, float]) -> F.Column:
    return array_to_vector(F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(missing)) for c, missing in inputs.items()]))


def fit_direction_model(days: DataFrame, until: dt.date, path: str, inputs: Mapping[str, float] = INPUTS) -> None:
    """Fit on the days whose next trading day lies before ``until``, so that their target was known by then, and save the model."""
    known = days.withColumn("_next", F.lead("day").over(Window.partitionBy("ticker").orderBy("day"))).where(F.col("_next") < F.lit(until))
    rows = known.where(F.col("target").isNotNull()).select(_vector(inputs).alias("features"), F.col("target").cast("double").alias("label"))
    LogisticRegression(regParam=1e-4, maxIter=50).fit(rows).save(path)


def forecast_days(days: DataFrame, path: str, inputs: Mapping[str, float] = INPUTS) -> DataFrame:
    """Forecasts (``ticker``, ``day``, ``p``, ``predicted``, ``actual``) of every given day by the model saved at ``path``."""
    scored = LogisticRegressionModel.load(path).transform(days.select("ticker", "day", "target", _vector(inputs).alias("features")))
    return (scored.select("ticker", "day", positive_probability().alias("p"), F.col("target").alias("actual"))
            .select("ticker", "day", "p", F.when(F.col("p") > 0.5, 1).otherwise(0).alias("predicted"), "actual"))


def daily_direction_forecast(spark: SparkSession, base_dir: str, since: dt.date = dt.date(2022, 1, 1)) -> DataFrame:
    """Forecast every ticker's next trading day from ``since`` on, by a model fitted on what was known before."""
    prices = trading_days(read_table(spark, base_dir, "price_bars"), read_table(spark, base_dir, "instruments"))
    days, _ = materialize(daily_inputs(prices, S.latest_labels(read_table(spark, base_dir, "scores"), "chat")), spark, "daily-inputs")
    path = new_work_path(spark, "direction-model")
    fit_direction_model(days, since, path)
    return forecast_days(days.where(F.col("day") >= F.lit(since)), path)
