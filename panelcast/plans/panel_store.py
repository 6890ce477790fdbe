"""The monthly feature panel as a stored table that new data brings up to date.

Two tables are kept. ``months`` holds one value per feature and month, before sparse
features are dropped; ``panel`` is the feature table made from it. A refresh reads raw
rows only for the tickers, series and stations that new rows name. The rest, including which
features are now too sparse, follows from the small monthly table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.dates import ntz_literal
from panelcast.functions.numeric import round_half_even
from panelcast.functions.text import slugify_key, trim_space
from panelcast.operators.timeseries import last_non_null
from panelcast.plans import panels as P
from panelcast.plans import sentiment as S
from panelcast.session import materialize, new_work_path
from panelcast.sources.prices import daily_prices
from panelcast.sources.tables import read_table

MONTHS_SCHEMA = "feature string, month_end date, value double, bucket int"
PANEL_SCHEMA = "feature string, value double, target int, month_end date"

#: The raw tables that grow, each with the prefix of its features and the column expression that names them.
GROWING = {
    "price_bars": ("px_", lambda: F.col("ticker")),
    "observations": ("ec_", lambda: F.col("series_id")),
    "scores": ("st_", lambda: F.upper(trim_space(F.col("ticker")))),
    "weather_readings": ("wx_", lambda: slugify_key(F.col("station"))),
}


def monthly_values(tables: dict[str, DataFrame]) -> DataFrame:
    """(feature, month_end, value) of all blocks; market prices of sparse tickers included."""
    prices = (daily_prices(tables["price_bars"], tables["instruments"])
              .groupBy("ticker", F.last_day("day").alias("month_end"))
              .agg(round_half_even(last_non_null(F.col("price"), F.col("day")), 3).alias("price")))
    return P.feature_rows(prices, P.macro_panel(tables["observations"], tables["series_catalog"]),
                          S.monthly_sentiment(tables["scores"], "chat"), P.weather_panel(tables["weather_readings"]))


def drop_sparse_prices(months: DataFrame, max_null_share: float = 0.2) -> DataFrame:
    """Leave out the tickers without a price in too many months of the shared market calendar."""
    is_price = F.startswith(F.col("feature"), F.lit("px_"))
    prices = months.where(is_price)
    lo, hi = prices.agg(F.min("month_end"), F.max("month_end")).first()
    if lo is None:
        return months
    n = F.lit((hi.year - lo.year) * 12 + hi.month - lo.month + 1)
    sparse = prices.groupBy("feature").agg(F.count("value").alias("n")).where((n - F.col("n")) / n > max_null_share)
    return months.join(sparse, "feature", "left_anti")


class PanelStore:
    """The stored panel under ``path``. A refresh that was interrupted can simply be run again."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32):
        self.spark, self.buckets = spark, buckets
        self.months_path, self.panel_path = f"{path}/months", f"{path}/panel"

    def panel(self) -> DataFrame:
        return self.spark.read.schema(PANEL_SCHEMA).parquet(self.panel_path).select("month_end", "feature", "value", "target")

    def build(self, tables: dict[str, DataFrame]) -> None:
        """Store the panel of these tables, replacing what was stored."""
        self._write(self._bucketed(monthly_values(tables)), self.months_path, "bucket", "static")
        self._write(self._aligned(tables), self.panel_path, "month_end", "static")

    def refresh(self, tables: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
        """Bring the panel up to date and return its rows with their ``status``: added, changed or same.

        ``tables`` are the whole raw tables, ``new`` those of their rows that landed
        since the last refresh, for any of the growing tables. Only the buckets of features that
        new rows name, and only the months in which a row differs, are written anew.
        Features that have become too sparse leave the panel.
        """
        named = [rows.select(F.concat(F.lit(GROWING[t][0]), GROWING[t][1]()).alias("feature")) for t, rows in new.items()]
        if named:
            touched = named[0]
            for other in named[1:]:
                touched = touched.unionByName(other)
            self._replace_features(tables, materialize(touched.dropna().distinct(), self.spark, "touched")[0])
        current, _ = materialize(self._aligned(tables), self.spark, "current")
        report, _ = materialize(_compared(current, self.panel()), self.spark, "report")
        changed = [r[0] for r in report.where("status <> 'same'").select("month_end").distinct().collect()]  # a calendar of months
        if report.where("status = 'dropped'").isEmpty() or not current.isEmpty():
            self._write(current.where(F.col("month_end").isin(changed)), self.panel_path, "month_end", "dynamic")
        else:
            self._write(current, self.panel_path, "month_end", "static")
        return report.where("status <> 'dropped'")

    def _aligned(self, tables: dict[str, DataFrame]) -> DataFrame:
        months = self.spark.read.schema(MONTHS_SCHEMA).parquet(self.months_path)
        return P.align_features(drop_sparse_prices(months), P.target_table(tables["price_sheet"]))

    def _replace_features(self, tables: dict[str, DataFrame], touched: DataFrame) -> None:
        own = dict(tables)
        for name, (prefix, key) in GROWING.items():
            keys = touched.where(F.startswith(F.col("feature"), F.lit(prefix))).select(
                F.substring("feature", len(prefix) + 1, 1 << 30).alias("_touched"))
            own[name] = tables[name].join(keys, key() == F.col("_touched"), "left_semi")
        buckets = [r[0] for r in touched.select(self._bucket()).distinct().collect()]
        stored = self.spark.read.schema(MONTHS_SCHEMA).parquet(self.months_path).where(F.col("bucket").isin(buckets))
        kept = stored.join(touched, "feature", "left_anti").select("feature", "month_end", "value", "bucket")
        fresh, _ = materialize(kept.unionByName(self._bucketed(monthly_values(own))), self.spark, "months")
        self._write(fresh, self.months_path, "bucket", "dynamic")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("feature"), F.lit(self.buckets)).cast("int").alias("bucket")

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.select("feature", "month_end", "value", self._bucket())

    @staticmethod
    def _write(rows: DataFrame, path: str, by: str, replaced: str) -> None:
        (rows.repartition(by).write.mode("overwrite").option("partitionOverwriteMode", replaced).partitionBy(by).parquet(path))


def _compared(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of either panel with their status; values within 1e-9 of one another are the same."""
    old = stored.select("month_end", "feature", F.col("value").alias("_value"), F.col("target").alias("_target"), F.lit(True).alias("_old"))
    near = F.abs(F.col("value") - F.col("_value")) <= 1e-9 * F.greatest(F.abs("value"), F.abs("_value"))
    same = (F.col("value").eqNullSafe(F.col("_value")) | F.coalesce(near, F.lit(False))) & F.col("target").eqNullSafe(F.col("_target"))
    status = (F.when(F.col("_new").isNull(), "dropped").when(F.col("_old").isNull(), "added").when(same, "same").otherwise("changed"))
    return (current.withColumn("_new", F.lit(True)).join(old, ["month_end", "feature"], "full")
            .select("month_end", "feature", "value", "target", status.alias("status")))


def landed_before(tables: dict[str, DataFrame], cutoff: dt.date) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """(the tables as they stood at ``cutoff``, the rows of the growing tables that landed since)."""
    year = F.expr("try_cast(trim(year) AS int)")
    since = {"price_bars": F.col("day") >= F.lit(cutoff), "observations": F.col("realtime_start") >= F.lit(cutoff),
             "scores": F.col("scored_at") >= ntz_literal(dt.datetime.combine(cutoff, dt.time())),
             "weather_readings": F.coalesce(year >= cutoff.year, F.lit(False))}
    late = [c for c in tables["price_sheet"].columns if c.startswith("m_") and c[2:] >= cutoff.strftime("%Y_%m_%d")]
    before = tables | {name: tables[name].where(~is_new) for name, is_new in since.items()}
    before["price_sheet"] = tables["price_sheet"].drop(*late)
    return before, {name: tables[name].where(is_new) for name, is_new in since.items()}


def panel_refresh(spark: SparkSession, base_dir: str, cutoff: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Store the panel as of ``cutoff``, bring it up to date with what landed since, and report each row's status."""
    names = ["price_sheet", "price_bars", "instruments", "observations", "series_catalog", "scores", "weather_readings"]
    tables = {name: read_table(spark, base_dir, name) for name in names}
    before, new = landed_before(tables, cutoff)
    store = PanelStore(spark, new_work_path(spark, "stored-panel"))
    store.build(before)
    return store.refresh(tables, new)
