"""Technical indicators of daily prices, and how prices move around company events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.trading_days import placed_on_trading_days
from panelcast.session import ship_package


def price_indicators(prices: DataFrame) -> DataFrame:
    """Moving averages, Bollinger bands and relative strength per ticker and trading day.

    ``prices`` has (ticker, day, price), one row per trading day. A row depends only on its
    ticker's prices up to that day. The 20-day figures are null before the 20th day; ``rsi_14`` is
    null while the price has never moved. The exponential averages weigh all days so far, which no
    window frame can state, so they run in pandas on one ticker's calendar at a time.
    """
    ship_package(prices.sparkSession)
    last_20 = Window.partitionBy("ticker").orderBy("day").rowsBetween(-19, 0)
    full = F.count("price").over(last_20) == 20
    mean, spread = F.avg("price").over(last_20), F.stddev_samp("price").over(last_20)
    banded = prices.select("ticker", "day", "price", F.when(full, mean).alias("sma_20"),
                           F.when(full, mean + 2 * spread).alias("boll_upper"), F.when(full, mean - 2 * spread).alias("boll_lower"))

    def averages(days):
        days = days.sort_values("day")
        price, step = days["price"], days["price"].diff().fillna(0.0)
        rises, falls = (side.clip(lower=0).ewm(alpha=1 / 14).mean() for side in (step, -step))
        moved = rises + falls
        return days.drop(columns="price").assign(
            ema_12=price.ewm(span=12).mean(), ema_26=price.ewm(span=26).mean(), rsi_14=(100 * rises / moved).where(moved > 0))

    return banded.groupBy("ticker").applyInPandas(
        averages, "ticker string, day date, sma_20 double, boll_upper double, boll_lower double, ema_12 double, ema_26 double, rsi_14 double")


def event_reaction(prices: DataFrame, events: DataFrame, reach: int = 5) -> DataFrame:
    """Mean price change in excess of the market on the trading days around each type of event.

    ``events`` has (event_type, ticker, day). Day 0 is the ticker's first trading day on or after
    the event; events outside the ticker's trading days are left out. Returns ``event_type``, ``offset``
    (-reach to reach), ``n``, ``mean_excess`` and its ``t`` value, null if n < 2 or all are equal. Each day's neighbours
    are gathered in one ordered pass per ticker, so events meet a single row each.
    """
    by_day = Window.partitionBy("ticker").orderBy("day")
    before = F.lag("price").over(by_day)
    changes = prices.withColumn("_before", before).select(
        "ticker", "day", F.when(F.col("_before") != 0, F.col("price") / F.col("_before") - 1).alias("change"))
    market = changes.groupBy("day").agg(F.avg("change").alias("market"))
    excess = changes.join(market, "day").select("ticker", "day", (F.col("change") - F.col("market")).alias("excess"))
    around = excess.select("ticker", F.col("day").alias("trading_day"), F.array(
        *[F.lag("excess", -k).over(by_day) if k < 0 else F.lead("excess", k).over(by_day) for k in range(-reach, reach + 1)]).alias("around"))
    placed = events.join(placed_on_trading_days(prices, events), ["ticker", "day"]).join(around, ["ticker", "trading_day"])
    x = F.col("x")
    found = (placed.select("event_type", F.posexplode("around").alias("at", "x")).where(x.isNotNull())
             .groupBy("event_type", (F.col("at") - reach).alias("offset"))
             .agg(F.count(x).alias("n"), F.avg(x).alias("mean_excess"), F.stddev_samp(x).alias("sd"), (F.min(x) < F.max(x)).alias("differ")))
    return found.select("event_type", "offset", "n", "mean_excess",
                        F.when(F.col("differ"), F.col("mean_excess") / (F.col("sd") / F.sqrt("n"))).alias("t"))
