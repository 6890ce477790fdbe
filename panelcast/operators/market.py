"""Market screens over company records, calendars and daily prices."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import finite_or_null
from panelcast.operators.relational import global_row_number


def current_events(events: DataFrame) -> DataFrame:
    """Latest revision of each calendar event (largest ``updated``)."""
    cols = [c for c in events.columns if c != "event_id"]
    return (events.groupBy("event_id").agg(F.max_by(F.struct(*cols), F.col("updated")).alias("e"))
                  .select("event_id", "e.*"))


def filter_events(events: DataFrame, kinds: Sequence[str] | None = None,
                  date_from: dt.date | None = None, date_to: dt.date | None = None,
                  tickers: Sequence[str] | None = None, importance: int | None = None,
                  updated_since: int | None = None) -> DataFrame:
    """Current events passing every given filter; a NULL importance never equals a value."""
    cond = F.lit(True)
    if kinds is not None:
        cond &= F.col("kind").isin(list(kinds))
    if date_from is not None:
        cond &= F.col("event_date") >= F.lit(date_from)
    if date_to is not None:
        cond &= F.col("event_date") <= F.lit(date_to)
    if tickers is not None:
        cond &= F.col("ticker").isin(list(tickers))
    if importance is not None:
        cond &= F.col("importance") == F.lit(importance)
    if updated_since is not None:
        cond &= F.col("updated") >= F.lit(updated_since)
    return (current_events(events).where(F.coalesce(cond, F.lit(False)))
            .select("event_id", "kind", "event_date", "ticker", "importance", "updated", "value"))


def records_as_of(snapshots: DataFrame, as_of: dt.date, fill: Sequence[str] = ()) -> DataFrame:
    """Each ticker's latest record on or before ``as_of`` (ties: largest snapshot_id).

    Columns in ``fill`` that are NULL in that record take the latest non-null value
    among the ticker's earlier records.
    """
    order = F.struct("record_date", "snapshot_id")
    cols = [c for c in snapshots.columns if c != "ticker"]
    aggs = [F.max_by(F.struct(*cols), order).alias("r")]
    aggs += [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias("fill_" + c) for c in fill]
    rows = snapshots.where(F.col("record_date") <= F.lit(as_of)).groupBy("ticker").agg(*aggs)
    out = rows.select("ticker", "r.*", *[f"fill_{c}" for c in fill])
    for c in fill:
        out = out.withColumn(c, F.col("fill_" + c)).drop("fill_" + c)
    return out


def instrument_screen(snapshots: DataFrame, instruments: DataFrame, as_of: dt.date = dt.date(2024, 12, 31),
                      cap_gt: float | None = None, cap_lt: float | None = None,
                      close_gt: float | None = None, sector: str | None = None) -> DataFrame:
    """Instruments whose as-of record is inside the market-cap bounds, above the minimum
    close and in the sector, ranked by market cap (largest first), then ticker."""
    rec = records_as_of(snapshots, as_of).select("ticker", "market_cap", "close")
    df = rec.join(instruments.select("ticker", "sector"), "ticker")
    cond = F.lit(True)
    if cap_gt is not None:
        cond &= F.col("market_cap") > F.lit(cap_gt)
    if cap_lt is not None:
        cond &= F.col("market_cap") < F.lit(cap_lt)
    if close_gt is not None:
        cond &= F.col("close") > F.lit(close_gt)
    if sector is not None:
        cond &= F.col("sector") == F.lit(sector)
    kept = df.where(F.coalesce(cond, F.lit(False)))
    ranked = global_row_number(kept.select("ticker", "market_cap", "close", "sector"),
                               [F.col("market_cap").desc_nulls_last(), F.col("ticker")])
    return ranked.select("ticker", "market_cap", "close", "sector", "rank")


def period_change(prices: DataFrame, period_from: dt.date, period_to: dt.date) -> DataFrame:
    """last / first - 1 of each ticker's non-null daily price in the period."""
    p = prices.where(F.col("price").isNotNull() & F.col("day").between(F.lit(period_from), F.lit(period_to)))
    agg = (p.groupBy("ticker")
            .agg(F.min_by("price", "day").alias("first"), F.max_by("price", "day").alias("last"),
                 F.count("*").alias("n")))
    return (agg.where((F.col("n") >= 2) & (F.col("first") != 0))
               .select("ticker", (F.col("last") / F.col("first") - 1).alias("change")))


def top_movers(changes: DataFrame, k: int = 10) -> DataFrame:
    """The k largest and k smallest changes, ties by ticker; a ticker may be in both lists.

    Each side is a distributed top-k (every partition keeps its own best k before
    they are merged), so only 2k rows are ever numbered in one place.
    """
    def side(name: str, order: list) -> DataFrame:
        top = changes.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return top.select(F.lit(name).alias("side"), F.row_number().over(w).cast("int").alias("rank"),
                          "ticker", "change")

    return (side("gainers", [F.col("change").desc(), F.col("ticker")])
            .unionByName(side("losers", [F.col("change").asc(), F.col("ticker")])))


def ohlcv_bars(bars: DataFrame, interval: str = "month") -> DataFrame:
    """Open, high, low, close, volume and day count per ticker and week (Monday) or month.

    Exact duplicate bars count once; when distinct bars share a day, the smaller open
    and the larger close of that day are used.
    """
    unit = {"month": "month", "week": "week"}[interval]
    clean = bars.distinct().select(
        "ticker", "day", F.trunc("day", unit).alias("period_start"),
        *[finite_or_null(F.col(c)).alias(c) for c in ("open", "high", "low", "close")], "volume")
    return (clean.groupBy("ticker", "period_start")
                 .agg(F.min_by("open", F.when(F.col("open").isNotNull(), F.struct("day", "open"))).alias("open"),
                      F.max("high").alias("high"), F.min("low").alias("low"),
                      F.max_by("close", F.when(F.col("close").isNotNull(), F.struct("day", "close"))).alias("close"),
                      F.sum("volume").alias("volume"),
                      F.count_distinct("day").cast("int").alias("days")))
