"""What a monthly choice of tickers would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_fifth_backtest(prices: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each month hold the fifth of tickers with the best score for one month, against holding all.

    ``prices`` has (ticker, month_end, price) with every calendar month for each ticker, ``ranks``
    (ticker, month_end, score). A ticker can be bought with a score and a price above 0; without a price a month
    later its return is 0. Ties go to the first ticker in order. The calendar's last month gives no row.
    """
    month = Window.partitionBy("ticker").orderBy("month_end")
    held = (prices.withColumns({"_next": F.lead("price").over(month), "_later": F.lead("month_end").over(month)})
            .where(F.col("_later").isNotNull() & (F.col("price") > 0))
            .select("ticker", "month_end", F.coalesce(F.col("_next") / F.col("price") - 1, F.lit(0.0)).alias("gain"))
            .join(ranks.where(F.col("score").isNotNull()), ["ticker", "month_end"]))
    best = Window.partitionBy("month_end").orderBy(F.desc("score"), "ticker")
    ranked = held.withColumns({"_n": F.count("*").over(Window.partitionBy("month_end")), "_rank": F.row_number().over(best)})
    picked = F.col("_rank") <= F.ceil(F.col("_n") / 5)
    monthly = ranked.groupBy("month_end").agg(
        F.count("*").cast("int").alias("n"), F.sort_array(F.collect_list(F.when(picked, F.col("ticker")))).alias("picks"),
        F.avg(F.when(picked, F.col("gain"))).alias("pick_return"), F.avg("gain").alias("all_return"))
    so_far = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar month
    grown = monthly.withColumns({f"{side}_wealth": F.product(1 + F.col(f"{side}_return")).over(so_far) for side in ("pick", "all")})
    peak = F.greatest(F.lit(1.0), F.max("pick_wealth").over(so_far))
    return grown.withColumn("drawdown", F.col("pick_wealth") / peak - 1)
