"""Monthly panel builders: the target index and the feature blocks of the flagship panel.

Each block reduces a large raw input to (key, month_end, value) in one shuffle;
blocks are then aligned on the target months, still in long form. Pivoting to
one column per feature is optional and happens last.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.dates import month_end_from_parts, month_ends_between
from panelcast.functions.numeric import parse_decimal, round_half_even
from panelcast.functions.text import slugify_key, trim_space
from panelcast.operators.timeseries import forward_fill, last_non_null, resample_last
from panelcast.sources.observations import current_observations
from panelcast.sources.prices import daily_prices

MACRO_GROUPS = ["ferrous", "non_ferrous", "macro"]
DEFAULT_CATEGORY = 8.0


def unpivot_month_columns(sheet: DataFrame, id_cols: Sequence[str] = ("series_id",),
                          prefix: str = "m_") -> DataFrame:
    """Cross-tab with one column per month-end (``m_yyyy_MM_dd``) -> (ids..., month_end, price).

    Missing cells are kept as NULL rows.
    """
    month_cols = [c for c in sheet.columns if c.startswith(prefix)]
    long = sheet.unpivot(list(id_cols), month_cols, "month_col", "price")
    return long.select(*id_cols, F.to_date(F.substring("month_col", len(prefix) + 1, 10),
                                           "yyyy_MM_dd").alias("month_end"), "price")


def smallest_series(sheet: DataFrame, n: int = 3) -> list:
    """The ``n`` smallest series ids (the default index members)."""
    return [r[0] for r in sheet.select("series_id").orderBy("series_id").limit(n).collect()]


def target_table(sheet: DataFrame, members: Sequence | None = None,
                 start: dt.date = dt.date(2016, 1, 31)) -> DataFrame:
    """Monthly scrap price index of ``members`` and the up-or-down target.

    Prices are forward-filled within each series, the start filter is applied,
    then each member's monthly return is taken; the index is the sum of returns
    over the configured member count (missing returns count as 0), and the target
    is 1 when the index rose.
    """
    if members is None:
        members = smallest_series(sheet)
    members = list(members)
    order = F.array_position(F.array(*[F.lit(m) for m in members]), F.col("series_id"))
    sheet = sheet.withColumn("cat_id", F.coalesce(F.col("cat_id"), F.lit(DEFAULT_CATEGORY)))
    long = (unpivot_month_columns(sheet.where(F.col("series_id").isin(members)))
            .withColumn("member", order))
    filled = forward_fill(long, ["series_id"], "month_end", "price").where(F.col("month_end") >= F.lit(start))
    w = Window.partitionBy("series_id").orderBy("month_end")
    prev = F.lag("price").over(w)
    rets = filled.withColumn("ret", F.when(prev != 0, F.col("price") / prev - 1))
    n = float(len(members))
    return (rets.groupBy("month_end")
                .agg((F.coalesce(F.sum("ret"), F.lit(0.0)) / F.lit(n)).alias("raw"),
                     F.array_sort(F.collect_list(F.struct("member", "price"))).alias("mp"))
                .select("month_end",
                        round_half_even(F.col("raw"), 4).alias("index"),
                        F.when(round_half_even(F.col("raw"), 4) > 0, 1).otherwise(0).alias("target"),
                        F.transform("mp", lambda s: s["price"]).alias("member_prices")))


def market_panel(bars: DataFrame, instruments: DataFrame, max_null_share: float = 0.2) -> DataFrame:
    """Month-end price per ticker on one shared calendar; sparse tickers dropped.

    The calendar spans the earliest to the latest month with any bar. A ticker is
    dropped when its share of NULL months is strictly above ``max_null_share``.
    """
    prices = daily_prices(bars, instruments)
    per_month = (prices.groupBy("ticker", F.last_day("day").alias("month_end"))
                       .agg(last_non_null(F.col("price"), F.col("day")).alias("price")))
    # One row per ticker: its month -> price map (bounded by the calendar) and its span.
    per_ticker = per_month.groupBy("ticker").agg(
        F.map_from_entries(F.collect_list(F.struct("month_end", "price"))).alias("m"),
        F.min("month_end").alias("lo"), F.max("month_end").alias("hi"))
    # The shared calendar spans all tickers: its two ends are one partial aggregate
    # over the bars' day column alone (every bar day is a price day), read back as scalars.
    first_day, last_day = bars.agg(F.min("day"), F.max("day")).first()
    if first_day is None:
        return per_month.select("ticker", "month_end", F.col("price").cast("double").alias("price")).limit(0)
    cal = month_ends_between(F.last_day(F.lit(first_day)), F.last_day(F.lit(last_day)))
    t = per_ticker.select("ticker", "m", cal.alias("cal"))
    n_null = F.size(F.filter("cal", lambda d: F.try_element_at(F.col("m"), d).isNull()))
    kept = t.where(n_null / F.size("cal") <= F.lit(max_null_share))
    return (kept.select("ticker", "m", F.explode("cal").alias("month_end"))
                .select("ticker", "month_end",
                        round_half_even(F.try_element_at(F.col("m"), F.col("month_end")), 3).alias("price")))


def macro_panel(observations: DataFrame, catalog: DataFrame,
                groups: Sequence[str] = MACRO_GROUPS) -> DataFrame:
    """Last non-null value per series and month-end, 3 decimals, for the metal and macro groups."""
    cat = (catalog.where(F.col("series_group").isin(list(groups)))
                  .select("series_id", F.lower(F.concat_ws("_", "series_group", "measure")).alias("name")))
    obs = current_observations(observations).join(cat.select("series_id"), "series_id", "left_semi")
    monthly = resample_last(obs, ["series_id"], "obs_date", "value")
    return (monthly.join(cat, "series_id")
                   .select("series_id", "month_end", "name", round_half_even(F.col("value"), 3).alias("value")))


def weather_panel(readings: DataFrame) -> DataFrame:
    """Mean monthly temperature per safe station key; stations with no reading dropped."""
    rows = (readings.where(~F.col("period").eqNullSafe("Annual"))
                    .select(slugify_key(F.col("station")).alias("station_key"),
                            month_end_from_parts(trim_space(F.col("year")), trim_space(F.col("period")))
                            .alias("month_end"),
                            parse_decimal(F.col("reading")).alias("reading"))
                    .where(F.col("month_end").isNotNull()))
    per_month = rows.groupBy("station_key", "month_end").agg(F.avg("reading").alias("temperature"))
    # One row per station and month goes into the window, so a station costs a calendar.
    n = F.count("temperature").over(Window.partitionBy("station_key"))
    return per_month.withColumn("_n", n).where(F.col("_n") > 0).drop("_n")


def feature_rows(market: DataFrame, macro: DataFrame, sentiment: DataFrame, weather: DataFrame) -> DataFrame:
    """All feature blocks as one long (feature, month_end, value) table."""
    return (market.select(F.concat(F.lit("px_"), "ticker").alias("feature"), "month_end",
                          F.col("price").alias("value"))
            .unionByName(macro.select(F.concat(F.lit("ec_"), "series_id").alias("feature"), "month_end", "value"))
            .unionByName(sentiment.select(F.concat(F.lit("st_"), "ticker").alias("feature"), "month_end",
                                          F.col("sentiment").alias("value")))
            .unionByName(weather.select(F.concat(F.lit("wx_"), "station_key").alias("feature"), "month_end",
                                        F.col("temperature").alias("value"))))


def align_features(features: DataFrame, target: DataFrame, max_null_share: float = 0.2) -> DataFrame:
    """Align feature series on the target months and drop sparse features.

    Every feature gets one row per target month (NULL where it has no value);
    a feature is dropped when its NULL share over the target months is strictly
    above ``max_null_share``. The target table has one row per month (12 per
    year), so its (month, target) pairs are collected as a parameter: the feature
    rows are filtered to those months at the scan side, reduced to one value per
    (feature, month), then gathered per feature into a month -> value map (at most
    one entry per target month) whose size gives the NULL share. The feature rows
    are therefore read once, with no join back onto them.
    """
    pairs = sorted((r[0], r[1]) for r in target.select("month_end", "target").distinct().collect())
    months = [m for m, _ in pairs]
    n = len(months)
    if n == 0:
        return features.select("month_end", "feature", "value", F.lit(None).cast(target.schema["target"].dataType).alias("target")).limit(0)
    target_type = target.schema["target"].dataType
    target_of = F.create_map(*[x for m, t in pairs for x in (F.lit(m), F.lit(t))])
    values = (features.where(F.col("month_end").isin(months))
                      .groupBy("feature", "month_end").agg(F.max("value").alias("value")))
    per_feature = values.groupBy("feature").agg(
        F.map_from_entries(F.collect_list(F.struct("month_end", "value"))).alias("m"),
        F.count("value").alias("n_values"))
    # Features with no row on any target month are entirely NULL there and never kept.
    kept = per_feature.where((F.lit(n) - F.col("n_values")) / F.lit(n) <= max_null_share)
    spine = kept.select("feature", "m", F.explode(F.array(*[F.lit(m) for m in months])).alias("month_end"))
    return spine.select("month_end", "feature", F.try_element_at(F.col("m"), F.col("month_end")).alias("value"),
                        F.try_element_at(target_of, F.col("month_end")).cast(target_type).alias("target"))


def to_wide(panel: DataFrame) -> DataFrame:
    """One row per month, one column per feature (explicit pivot values), plus the target."""
    names = sorted(r[0] for r in panel.select("feature").distinct().collect())
    wide = panel.groupBy("month_end", "target").pivot("feature", names).agg(F.first("value"))
    return wide.orderBy("month_end")
