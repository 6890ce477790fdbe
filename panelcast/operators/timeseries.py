"""Time-series operators on the long form (keys..., date, value).

Every window here is partitioned by the series key and runs over at most one
row per series and period (daily or monthly), so a hot key costs one calendar
of rows, never a share of the raw table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.dates import month_ends_between
from panelcast.functions.numeric import round_half_even


def last_non_null(value: Column, order: Column) -> Column:
    """Aggregate: the value at the largest ``order`` among rows where the value is not NULL."""
    return F.max_by(value, F.when(value.isNotNull(), order))


def resample_last(df: DataFrame, keys: Sequence[str], date_col: str, value_col: str,
                  out_col: str = "value") -> DataFrame:
    """Last non-missing value per key and month, labelled by month-end, on a gap-free
    spine from each key's first to last month (months without a value are NULL)."""
    keys = list(keys)
    per_month = (df.groupBy(*keys, F.last_day(date_col).alias("month_end"))
                   .agg(last_non_null(F.col(value_col), F.col(date_col)).alias(out_col)))
    return spine_fill(per_month, keys, [out_col])


def spine_fill(per_month: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
               col: str = "month_end") -> DataFrame:
    """Put per-month rows on a gap-free month spine per key, in one aggregation.

    Each key's months are gathered into a month -> values map (at most one entry per
    calendar month, so its size is bounded by the key's date span), and the spine
    from the first to the last month is exploded with a lookup into that map. This
    avoids joining the per-month rows back onto a separately built spine, which
    would compute them twice.
    """
    keys, value_cols = list(keys), list(value_cols)
    agg = per_month.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(col), F.struct(*value_cols)))).alias("_m"),
        F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    exploded = agg.select(*keys, "_m", F.explode(month_ends_between(F.col("_lo"), F.col("_hi"))).alias(col))
    v = F.try_element_at(F.col("_m"), F.col(col))
    return exploded.select(*keys, col, *[v[c].alias(c) for c in value_cols])


def key_month_spine(per_month: DataFrame, keys: Sequence[str], col: str = "month_end") -> DataFrame:
    """Every month-end from each key's first to last month present in ``per_month``."""
    keys = list(keys)
    return (per_month.groupBy(*keys).agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
                     .select(*keys, F.explode(month_ends_between(F.col("lo"), F.col("hi"))).alias(col)))


def forward_fill(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str) -> DataFrame:
    """Carry the last non-null value forward along ``order_col`` within each key."""
    w = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(value_col, F.last(value_col, ignorenulls=True).over(w))


def pct_change(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
               out_col: str = "ret") -> DataFrame:
    """Previous row's value and (x - prev) / prev per key; NULL for the first row or a
    NULL or zero previous value."""
    w = Window.partitionBy(*keys).orderBy(order_col)
    prev = F.lag(value_col).over(w)
    return (df.withColumn("prev_" + value_col, prev)
              .withColumn(out_col, F.when(F.col("prev_" + value_col) != 0,
                                          F.col(value_col) / F.col("prev_" + value_col) - 1)))


def composite_index(returns: DataFrame, date_col: str, ret_col: str, n_members: int,
                    digits: int = 4) -> DataFrame:
    """Per date: sum of member returns / configured member count; missing returns count as 0."""
    return (returns.groupBy(date_col)
                   .agg((F.coalesce(F.sum(ret_col), F.lit(0.0)) / F.lit(float(n_members))).alias("raw"))
                   .select(date_col, round_half_even(F.col("raw"), digits).alias("index")))


def date_spine(spark, start: str, end: str, freq: str = "month") -> DataFrame:
    """Every month-end (``freq='month'``) or day (``freq='day'``) from start to end."""
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    if freq == "day":
        arr = F.sequence(s, e, F.expr("INTERVAL 1 DAY"))
        return spark.range(1).select(F.explode(arr).alias("day"))
    return spark.range(1).select(F.explode(month_ends_between(s, e)).alias("month_end"))
