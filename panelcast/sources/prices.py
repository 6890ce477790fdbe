"""Price bar ingest: one daily price per ticker, validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import finite_or_null

CHECKED = ["open", "high", "low", "close", "adj_close"]


def daily_prices(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row per (ticker, day): plain close for funds, adjusted close for shares.

    NaN and infinities become NULL; repeated (ticker, day) rows keep the largest
    price and volume. Tickers missing from ``instruments`` count as shares. The
    instrument table is small and is broadcast by the planner's size check.
    """
    funds = instruments.select("ticker", "is_fund")
    price = F.when(F.coalesce(F.col("is_fund"), F.lit(False)), F.col("close")).otherwise(F.col("adj_close"))
    return (bars.select("ticker", "day", "close", "adj_close", "volume")
                .join(funds, "ticker", "left")
                .groupBy("ticker", "day")
                .agg(F.max(finite_or_null(price)).alias("price"), F.max("volume").alias("volume")))


def _invalid_reason(first_days: DataFrame, bars: DataFrame) -> DataFrame:
    broken = F.exists(F.array(*[F.col(c) for c in CHECKED]),
                      lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    zero = F.exists(F.array(*[F.col(c) for c in CHECKED]), lambda v: v == 0)
    joined = bars.join(first_days, "ticker", "left")
    reason = (F.when(broken, F.lit("broken_price"))
               .when(zero & (F.col("day") <= F.col("cutoff")), F.lit("zero_at_start")))
    return joined.withColumn("reason", reason).drop("cutoff")


def validate_bars(bars: DataFrame, head_days: int = 10) -> tuple[DataFrame, DataFrame]:
    """Split distinct bars into valid rows and quarantined rows with a reason.

    A bar is broken when a checked price is NULL, NaN or infinite; a zero price is
    invalid among a ticker's first ``head_days`` distinct days. The cut-off day is
    found on the distinct (ticker, day) table, at most one calendar per ticker.
    """
    distinct = bars.distinct()
    w = Window.partitionBy("ticker").orderBy("day")
    first_days = (bars.select("ticker", "day").distinct()
                      .withColumn("n", F.row_number().over(w))
                      .where(F.col("n") <= head_days)
                      .groupBy("ticker").agg(F.max("day").alias("cutoff")))
    tagged = _invalid_reason(first_days, distinct)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine
