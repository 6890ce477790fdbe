"""Dated values placed on the trading days of their ticker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.functions.numeric import round_half_even
from panelcast.sources.prices import daily_prices


def _by_day() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("day")


def trading_days(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """(ticker, day, price): the days on which a ticker has a price."""
    return daily_prices(bars, instruments).where(F.col("price").isNotNull()).select("ticker", "day", "price")


def sums_on_trading_days(prices: DataFrame, values: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Every trading day with the sums of ``measures`` that count on it (null if none do).

    A value of (ticker, day, measures...) counts on its ticker's first trading day on or
    after its own day, so weekend news counts on Monday. Values before a ticker's first
    trading day or after its last are left out. Values are summed per day first; days
    and prices then meet in one ordered pass per ticker over a calendar of rows, so
    there is no range join and a busy ticker costs no more than a quiet one.
    """
    daily = values.groupBy("ticker", "day").agg(*[F.sum(m).alias(m) for m in measures])
    both = prices.unionByName(daily, allowMissingColumns=True)
    priced = F.when(F.col("price").isNotNull(), F.col("day"))
    ahead = Window.partitionBy("ticker").orderBy(F.desc("day"))  # the running minimum is the nearest day still to come
    placed = both.withColumns({"_on": F.min(priced).over(ahead), "_first": F.min(priced).over(Window.partitionBy("ticker"))})
    return (placed.where(F.col("day") >= F.col("_first")).where(F.col("_on").isNotNull())
            .groupBy("ticker", F.col("_on").alias("day"))
            .agg(F.max("price").alias("price"), *[F.sum(m).alias(m) for m in measures]))


def placed_on_trading_days(prices: DataFrame, dated: DataFrame) -> DataFrame:
    """The distinct (ticker, day) of ``dated`` with ``trading_day``, the ticker's first trading day on or after it.

    Days before a ticker's first trading day or after its last are left out.
    """
    days = prices.select("ticker", "day", F.col("day").alias("_priced"))
    both = days.unionByName(dated.select("ticker", "day").distinct(), allowMissingColumns=True)
    ahead, whole = Window.partitionBy("ticker").orderBy(F.desc("day")), Window.partitionBy("ticker")
    placed = both.withColumns({"trading_day": F.min("_priced").over(ahead), "_first": F.min("_priced").over(whole)})
    return (placed.where(F.col("_priced").isNull() & (F.col("day") >= F.col("_first")) & F.col("trading_day").isNotNull())
            .select("ticker", "day", "trading_day"))


def direction_table(prices: DataFrame, labels: DataFrame) -> DataFrame:
    """Per trading day: change since the day before, mean label of the news, and whether the next day's price is higher.

    ``labels`` has (ticker, created, label). Only ``target`` looks ahead.
    """
    news = labels.select("ticker", F.col("created").alias("day"), F.col("label").cast("long").alias("total"), F.lit(1).cast("long").alias("n"))
    days = sums_on_trading_days(prices, news, ["total", "n"])
    before, after = F.lag("price").over(_by_day()), F.lead("price").over(_by_day())
    return (days.withColumns({"_before": before, "_after": after})
            .select("ticker", "day", "price",
                    F.when(F.col("_before") != 0, F.col("price") / F.col("_before") - 1).alias("change"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n_scores"),
                    F.when(F.col("n") > 0, round_half_even(F.col("total") / F.col("n"), 4)).alias("sentiment"),
                    F.when(F.col("_after").isNotNull(), F.when(F.col("_after") > F.col("price"), 1).otherwise(0)).alias("target")))


def sentiment_return_correlation(prices: DataFrame, values: DataFrame, sources: Sequence[str],
                                 horizons: Sequence[int] = (1, 5, 21)) -> DataFrame:
    """Correlation of each source's daily mean sentiment with the return over each horizon: ``source``, ``horizon``, ``n``, ``r``.

    ``values`` has (source, ticker, day, value). All sources and horizons share one
    ordered pass over the trading days and one aggregate of mergeable moments. There is
    always one row per source and horizon; ``r`` is null without two pairs or if either side is constant.
    """
    wide = values.select("ticker", "day", *[
        F.when(F.col("source") == s, v).alias(f"{m}_{i}") for i, s in enumerate(sources) for m, v in (("total", F.col("value")), ("n", F.lit(1)))])
    days = sums_on_trading_days(prices, wide, [f"{m}_{i}" for i in range(len(sources)) for m in ("total", "n")])
    later = {f"_in{h}": F.lead("price", h).over(_by_day()) for h in horizons}
    days = days.withColumns(later).where(F.col("price") != 0)
    moments, rows = [], []
    for i, source in enumerate(sources):
        for h in horizons:
            gain = F.col(f"_in{h}") / F.col("price") - 1
            known = F.col(f"_in{h}").isNotNull() & (F.col(f"n_{i}") > 0)
            x, y, name = F.when(known, F.col(f"total_{i}") / F.col(f"n_{i}")), F.when(known, gain), f"{i}_{h}"
            moments += [F.count(x).alias(f"n_{name}"), F.covar_pop(x, y).alias(f"xy_{name}"),
                        F.stddev_pop(x).alias(f"x_{name}"), F.stddev_pop(y).alias(f"y_{name}")]
            spread = F.col(f"x_{name}") * F.col(f"y_{name}")
            r = F.when((F.col(f"n_{name}") > 1) & (spread > 0), F.col(f"xy_{name}") / spread)
            rows.append(F.struct(F.lit(source).alias("source"), F.lit(h).alias("horizon"), F.col(f"n_{name}").alias("n"), r.alias("r")))
    return days.agg(*moments).select(F.inline(F.array(*rows)))
