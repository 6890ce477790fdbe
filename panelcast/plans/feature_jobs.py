"""Statistics and feature-engineering jobs over the flagship panel.

Every job rebuilds the panel from the raw tables (written once to the shared
folder and read back), then works in long form: one row per (feature, month).
``*_SQL`` constants state the same results in DuckDB SQL; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numeric import round_half_even
from panelcast.operators import features as FE
from panelcast.operators.metrics import top_k
from panelcast.operators import splits as SP
from panelcast.operators import stats as ST
from panelcast.plans import panels as P
from panelcast.plans.panel_jobs import FEATURE_TABLE_SQL, TARGET_TABLE_SQL, _DAILY_PRICES_SQL, build_feature_table
from panelcast.session import new_work_path
from panelcast.sources.prices import daily_prices
from panelcast.sources.tables import read_table


def panel_with_splits(spark: SparkSession, base_dir: str, test_size: float = 0.2, val: bool = False) -> DataFrame:
    """The panel with each month's chronological split attached."""
    panel = build_feature_table(spark, base_dir)
    splits = SP.chronological_split(panel, "month_end", test_size, val)
    return panel.join(splits, "month_end")


_PANEL_SPLIT_SQL = f"""
  WITH ft AS ({FEATURE_TABLE_SQL}),
  mo AS (SELECT month_end, row_number() OVER (ORDER BY month_end) AS i, count(*) OVER () AS n
         FROM (SELECT DISTINCT month_end FROM ft))
  SELECT ft.*, CASE WHEN i <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
  FROM ft JOIN mo USING (month_end)
"""


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.column_profile(build_feature_table(spark, base_dir))


COLUMN_PROFILE_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL})
SELECT feature, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE value IS NULL) / count(*) AS null_share,
       count(DISTINCT value + 0.0) AS n_distinct, count(DISTINCT value + 0.0) > 2 AS continuous
FROM ft GROUP BY feature
"""


def quantiles(spark: SparkSession, base_dir: str, qs=(0.25, 0.5, 0.75)) -> DataFrame:
    prices = daily_prices(read_table(spark, base_dir, "price_bars"), read_table(spark, base_dir, "instruments"))
    return ST.quantiles(prices, ["ticker"], "price", qs)


QUANTILES_SQL = f"""
WITH d AS ({_DAILY_PRICES_SQL}),
q AS (SELECT ticker, quantile_cont(price, [0.25, 0.5, 0.75]) AS v FROM d WHERE price IS NOT NULL GROUP BY ticker)
SELECT ticker, unnest([0.25, 0.5, 0.75]) AS q, unnest(v) AS value FROM q
"""


def quantile_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    prices = daily_prices(read_table(spark, base_dir, "price_bars"), read_table(spark, base_dir, "instruments"))
    return ST.quantile_classes(prices, ["ticker"], "price").select("ticker", "day", "price", "class")


QUANTILE_CLASSES_SQL = f"""
WITH d AS ({_DAILY_PRICES_SQL}),
q AS (SELECT ticker, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
      FROM d WHERE price IS NOT NULL GROUP BY ticker)
SELECT ticker, day, price,
       CAST(CASE WHEN price <= q1 THEN 0 WHEN price <= q3 THEN 1 ELSE 2 END AS INTEGER) AS class
FROM d JOIN q USING (ticker) WHERE price IS NOT NULL
"""


def value_distribution(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    target = read_table(spark, base_dir, "price_sheet")
    t = P.target_table(target)
    path = new_work_path(spark, "target")
    t.write.mode("overwrite").parquet(path)
    t = spark.read.parquet(path)
    return ST.histogram(t, "index", bins).unionByName(ST.class_counts(t, "target"))


VALUE_DISTRIBUTION_SQL = f"""
WITH t AS ({TARGET_TABLE_SQL}),
s AS (SELECT min(index) AS lo, max(index) AS hi FROM t),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 0
                  ELSE least(CAST(floor((index - s.lo) / ((s.hi - s.lo) / 50)) AS INTEGER), 49) END AS bin
      FROM t, s),
e AS (SELECT CAST(g AS INTEGER) AS bin, s.lo + g * (s.hi - s.lo) / 50 AS lower, s.lo + (g + 1) * (s.hi - s.lo) / 50 AS upper
      FROM range(50) r(g), s)
SELECT 'bin' AS kind, e.bin, lower, upper, CAST(count(b.bin) AS BIGINT) AS count
FROM e LEFT JOIN b USING (bin) GROUP BY ALL
UNION ALL
SELECT 'class', target, CAST(target AS DOUBLE), CAST(target AS DOUBLE), count(*) FROM t GROUP BY target
"""


def correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.pairwise_correlations(build_feature_table(spark, base_dir))


_CORRELATIONS_SQL = f"""
  WITH ft AS ({FEATURE_TABLE_SQL}),
  x AS (SELECT x.feature AS a, y.feature AS b, x.value AS va, y.value AS vb
        FROM ft x JOIN ft y ON x.month_end = y.month_end AND x.feature < y.feature
        WHERE x.value IS NOT NULL AND y.value IS NOT NULL
        UNION ALL
        SELECT feature, 'target', value, CAST(target AS DOUBLE) FROM ft WHERE value IS NOT NULL AND target IS NOT NULL)
  SELECT a, b, count(*) AS n,
         CASE WHEN count(*) < 2 OR min(va) = max(va) OR min(vb) = max(vb) THEN NULL
              ELSE covar_pop(va, vb) / (stddev_pop(va) * stddev_pop(vb)) END AS r
  FROM x GROUP BY a, b
"""

CORRELATIONS_SQL = _CORRELATIONS_SQL


def top_k_scores(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k features most correlated with the target (|r| to 12 decimals), ties by name."""
    c = correlations(spark, base_dir).where((F.col("b") == "target") & F.col("r").isNotNull())
    scored = c.select(F.col("a").alias("feature"), round_half_even(F.abs("r"), 12).alias("score"))
    return top_k(scored, "score", "feature", k).select("rank", "feature", "score")


TOP_K_SCORES_SQL = f"""
WITH c AS ({_CORRELATIONS_SQL})
SELECT CAST(rank AS INTEGER) AS rank, feature, score FROM (
  SELECT a AS feature, round_even(abs(r) * 1e12, 0) / 1e12 AS score,
         row_number() OVER (ORDER BY round_even(abs(r) * 1e12, 0) / 1e12 DESC, a) AS rank
  FROM c WHERE b = 'target' AND r IS NOT NULL) WHERE rank <= 10
"""


def chronological_split(spark: SparkSession, base_dir: str, test_size: float = 0.2, val: bool = False) -> DataFrame:
    return SP.chronological_split(build_feature_table(spark, base_dir), "month_end", test_size, val)


CHRONOLOGICAL_SPLIT_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL}),
mo AS (SELECT month_end, row_number() OVER (ORDER BY month_end) AS i, count(*) OVER () AS n
       FROM (SELECT DISTINCT month_end FROM ft))
SELECT month_end, CASE WHEN i <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM mo
"""


def kfold_assign(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    splits = chronological_split(spark, base_dir)
    return SP.contiguous_folds(splits.where(F.col("split") == "train"), "month_end", k)


KFOLD_ASSIGN_SQL = f"""
WITH s AS ({CHRONOLOGICAL_SPLIT_SQL}),
t AS (SELECT month_end, row_number() OVER (ORDER BY month_end) - 1 AS i, count(*) OVER () AS n
      FROM s WHERE split = 'train'),
f AS (SELECT *, n // 5 AS base, n % 5 AS extra FROM t)
SELECT month_end,
       CAST(CASE WHEN i < extra * (base + 1) THEN i // (base + 1)
                 ELSE extra + (i - extra * (base + 1)) // base END AS INTEGER) AS fold
FROM f
"""


def l2_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    long = P.unpivot_month_columns(read_table(spark, base_dir, "price_sheet"))
    return ST.l2_normalize(long, ["series_id"], "price").select("series_id", "month_end", "value")


L2_NORMALIZE_SQL = """
WITH l AS (SELECT series_id, CAST(strptime(substr(month_col, 3), '%Y_%m_%d') AS DATE) AS month_end, price
           FROM (FROM (SELECT series_id, COLUMNS('^m_') FROM price_sheet)
                 UNPIVOT INCLUDE NULLS (price FOR month_col IN (COLUMNS('^m_'))))),
n AS (SELECT series_id, sqrt(sum(price * price)) AS norm FROM l GROUP BY series_id)
SELECT series_id, month_end, CASE WHEN norm <> 0 THEN price / norm END AS value FROM l JOIN n USING (series_id)
"""


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.minmax_scale(panel_with_splits(spark, base_dir)).select("month_end", "feature", "scaled")


MINMAX_SCALE_SQL = f"""
WITH p AS ({_PANEL_SPLIT_SQL}),
s AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM p WHERE split = 'train' AND value IS NOT NULL GROUP BY 1)
SELECT month_end, feature,
       CASE WHEN hi = lo THEN CASE WHEN value IS NOT NULL THEN 0.0 END ELSE (value - lo) / (hi - lo) END AS scaled
FROM p LEFT JOIN s USING (feature)
"""


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.standard_scale(panel_with_splits(spark, base_dir)).select("month_end", "feature", "scaled")


STANDARD_SCALE_SQL = f"""
WITH p AS ({_PANEL_SPLIT_SQL}),
s AS (SELECT feature, avg(value) AS mu, stddev_pop(value) AS sd FROM p
      WHERE split = 'train' AND value IS NOT NULL GROUP BY 1)
SELECT month_end, feature, (value - mu) / CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS scaled
FROM p LEFT JOIN s USING (feature)
"""


def transform_bank(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.transform_bank(panel_with_splits(spark, base_dir)).select("month_end", "feature", "transform", "value")


TRANSFORM_BANK_SQL = f"""
WITH p AS ({_PANEL_SPLIT_SQL}),
s AS (SELECT feature, min(value) AS m FROM p WHERE split = 'train' AND value IS NOT NULL GROUP BY 1),
x AS (SELECT month_end, feature, value AS x, value + 1 - m AS sh FROM p LEFT JOIN s USING (feature)),
t AS (SELECT month_end, feature, unnest(['log1p', 'sqrt', 'log1p_sqrt', 'pow_0.25', 'pow_2']) AS transform,
             unnest([CASE WHEN x > -1 THEN ln(1 + x) END, CASE WHEN x >= 0 THEN sqrt(x) END,
                     CASE WHEN x >= 0 THEN ln(1 + sqrt(x)) END, CASE WHEN sh >= 0 THEN pow(sh, 0.25) END,
                     pow(sh, 2)]) AS value
      FROM x)
SELECT month_end, feature, transform, CASE WHEN isfinite(value) THEN value END AS value FROM t
"""


def box_cox(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.power_transform(panel_with_splits(spark, base_dir), "box_cox")


def yeo_johnson(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.power_transform(panel_with_splits(spark, base_dir), "yeo_johnson")


def rank1_projection(spark: SparkSession, base_dir: str, prefix: str = "px_") -> DataFrame:
    p = panel_with_splits(spark, base_dir)
    names = [r[0] for r in p.select("feature").where(F.col("feature").startswith(prefix)).distinct().collect()]
    return FE.rank1_projection(p, names)[0]


def pairwise_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.pairwise_features(build_feature_table(spark, base_dir))


PAIRWISE_FEATURES_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL}),
x AS (SELECT x.month_end, x.feature AS a, y.feature AS b, x.value AS va, y.value AS vb
      FROM ft x JOIN ft y ON x.month_end = y.month_end AND x.feature < y.feature),
o AS (SELECT month_end, unnest([a || '*' || b, a || '/' || b, b || '/' || a, a || '-' || b, a || '+' || b]) AS name,
             unnest(['mul', 'div', 'rdiv', 'sub', 'add']) AS op,
             unnest([va * vb, CASE WHEN vb + 1e-5 <> 0 THEN va / (vb + 1e-5) END,
                     CASE WHEN va + 1e-5 <> 0 THEN vb / (va + 1e-5) END, va - vb, va + vb]) AS value
      FROM x)
SELECT month_end, name, op, CASE WHEN isfinite(value) THEN value END AS value FROM o
"""


def apply_recipes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay three saved formulas on the first three price features (one with an absent operand)."""
    panel = build_feature_table(spark, base_dir)
    px = sorted(r[0] for r in panel.select("feature").where(F.col("feature").startswith("px_")).distinct().collect())
    if len(px) < 3:
        return spark.createDataFrame([], "month_end date, name string, value double")
    p1, p2, p3 = px[:3]
    recipes = [(p1, "mul", p2), (p2, "div", p3), (p1, "sub", "px_absent")]
    return FE.apply_recipes(panel, recipes)


APPLY_RECIPES_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL}),
px AS (SELECT feature, row_number() OVER (ORDER BY feature) AS i
       FROM (SELECT DISTINCT feature FROM ft WHERE starts_with(feature, 'px_'))),
v AS (SELECT ft.month_end, px.i, ft.feature, ft.value FROM ft JOIN px USING (feature) WHERE px.i <= 3),
r AS (SELECT a.month_end, a.feature || '*' || b.feature AS name, a.value * b.value AS value
      FROM v a JOIN v b ON a.month_end = b.month_end AND a.i = 1 AND b.i = 2
      UNION ALL
      SELECT a.month_end, a.feature || '/' || b.feature,
             CASE WHEN b.value + 1e-5 <> 0 THEN a.value / (b.value + 1e-5) END
      FROM v a JOIN v b ON a.month_end = b.month_end AND a.i = 2 AND b.i = 3)
SELECT month_end, name, CASE WHEN isfinite(value) THEN value END AS value
FROM r WHERE (SELECT count(*) FROM px) >= 3
"""


def drop_duplicate_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.duplicate_features(panel_with_splits(spark, base_dir))


DROP_DUPLICATE_COLUMNS_SQL = f"""
WITH p AS ({_PANEL_SPLIT_SQL}),
t AS (SELECT feature, month_end, value + 0.0 AS v FROM p
      WHERE split = 'train' AND NOT starts_with(feature, 'st_') AND feature <> 'target'),
pairs AS (SELECT x.feature AS a, y.feature AS b FROM t x JOIN t y ON x.month_end = y.month_end AND y.feature < x.feature
          GROUP BY 1, 2 HAVING count(*) FILTER (WHERE x.v IS DISTINCT FROM y.v) = 0
             AND count(*) = (SELECT count(DISTINCT month_end) FROM t))
SELECT a AS feature, min(b) AS same_as FROM pairs GROUP BY a
"""
