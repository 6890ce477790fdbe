"""Panel jobs: series ingest, the feature blocks and the flagship feature table.

Each job takes ``(spark, base_dir)``. The ``*_SQL`` constants state the same
results in DuckDB SQL over views named like the tables; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans import panels as P
from panelcast.plans import sentiment as S
from panelcast.session import new_work_path
from panelcast.sources.observations import current_observations
from panelcast.sources.prices import daily_prices, validate_bars
from panelcast.sources.tables import read_table


def observation_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current numeric value per series and date, written as the cleaned series table."""
    out = new_work_path(spark, "series")
    current_observations(read_table(spark, base_dir, "observations")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


_CLEAN_OBS_SQL = """
  SELECT series_id, obs_date,
         arg_max_null(num, (realtime_start, num)) AS value,
         max(realtime_start) AS realtime_start
  FROM (SELECT series_id, obs_date, realtime_start,
               CASE WHEN regexp_matches(trim(value), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                    THEN CAST(trim(value) AS DOUBLE) END AS num
        FROM observations)
  GROUP BY 1, 2
"""

OBSERVATION_INGEST_SQL = _CLEAN_OBS_SQL


def macro_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.macro_panel(read_table(spark, base_dir, "observations"), read_table(spark, base_dir, "series_catalog"))


MACRO_PANEL_SQL = f"""
WITH o AS ({_CLEAN_OBS_SQL}),
c AS (SELECT series_id, lower(series_group || '_' || measure) AS name FROM series_catalog
      WHERE series_group IN ('ferrous', 'non_ferrous', 'macro')),
m AS (SELECT series_id, last_day(obs_date) AS month_end,
             arg_max(value, obs_date) FILTER (WHERE value IS NOT NULL) AS value
      FROM o WHERE series_id IN (SELECT series_id FROM c) GROUP BY 1, 2),
spine AS (
  SELECT series_id, CAST(last_day(unnest(generate_series(date_trunc('month', min(month_end)),
                   date_trunc('month', max(month_end)), INTERVAL 1 MONTH))) AS DATE) AS month_end
  FROM m GROUP BY series_id)
SELECT spine.series_id, spine.month_end, c.name, round_even(m.value * 1000, 0) / 1000 AS value
FROM spine JOIN c USING (series_id) LEFT JOIN m USING (series_id, month_end)
"""


def price_history_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_prices(read_table(spark, base_dir, "price_bars"), read_table(spark, base_dir, "instruments"))


_DAILY_PRICES_SQL = """
  SELECT b.ticker, b.day,
         max(CASE WHEN isfinite(p) THEN p END) AS price,
         max(b.volume) AS volume
  FROM (SELECT b.*, CASE WHEN coalesce(i.is_fund, false) THEN b.close ELSE b.adj_close END AS p
        FROM price_bars b LEFT JOIN instruments i USING (ticker)) b
  GROUP BY 1, 2
"""

PRICE_HISTORY_INGEST_SQL = _DAILY_PRICES_SQL


def market_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.market_panel(read_table(spark, base_dir, "price_bars"), read_table(spark, base_dir, "instruments"))


MARKET_PANEL_SQL = f"""
WITH d AS ({_DAILY_PRICES_SQL}),
m AS (SELECT ticker, last_day(day) AS month_end,
             arg_max(price, day) FILTER (WHERE price IS NOT NULL) AS price
      FROM d GROUP BY 1, 2),
cal AS (SELECT CAST(last_day(unnest(generate_series(date_trunc('month', min(month_end)),
               date_trunc('month', max(month_end)), INTERVAL 1 MONTH))) AS DATE) AS month_end FROM m),
grid AS (SELECT t.ticker, cal.month_end, m.price
         FROM (SELECT DISTINCT ticker FROM m) t CROSS JOIN cal LEFT JOIN m USING (ticker, month_end)),
kept AS (SELECT ticker FROM grid GROUP BY ticker
         HAVING count(*) FILTER (WHERE price IS NULL) / count(*) <= 0.2)
SELECT ticker, month_end, round_even(price * 1000, 0) / 1000 AS price
FROM grid WHERE ticker IN (SELECT ticker FROM kept)
"""


def drop_invalid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid distinct bars; removed rows go to a quarantine table with their reason."""
    valid, quarantine = validate_bars(read_table(spark, base_dir, "price_bars"))
    quarantine.write.mode("overwrite").parquet(new_work_path(spark, "bars_quarantine"))
    return valid


DROP_INVALID_ROWS_SQL = """
WITH days AS (SELECT DISTINCT ticker, day FROM price_bars),
cut AS (SELECT ticker, max(day) AS cutoff FROM
        (SELECT ticker, day, row_number() OVER (PARTITION BY ticker ORDER BY day) AS n FROM days)
        WHERE n <= 10 GROUP BY ticker)
SELECT DISTINCT b.ticker, b.day, b.open, b.high, b.low, b.close, b.adj_close, b.volume
FROM price_bars b JOIN cut USING (ticker)
WHERE NOT list_bool_or(list_transform([b.open, b.high, b.low, b.close, b.adj_close],
                                      lambda v: v IS NULL OR isnan(v) OR isinf(v)))
  AND NOT (b.day <= cut.cutoff AND list_bool_or(list_transform([b.open, b.high, b.low, b.close, b.adj_close], lambda v: v = 0)))
"""


def target_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly scrap price index and target, written as the target table."""
    out = new_work_path(spark, "target")
    P.target_table(read_table(spark, base_dir, "price_sheet")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def weather_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.weather_panel(read_table(spark, base_dir, "weather_readings"))


WEATHER_PANEL_SQL = """
WITH r AS (
  SELECT regexp_replace(trim(station), '[^[:alnum:]_]+', '_', 'g') AS station_key,
         CASE WHEN regexp_matches(trim(year), '^[0-9]{4}$')
                   AND list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], trim(period)) > 0
              THEN last_day(make_date(CAST(trim(year) AS INTEGER),
                   list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], trim(period)), 1)) END AS month_end,
         CASE WHEN regexp_matches(trim(reading), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(reading) AS DOUBLE) END AS reading
  FROM weather_readings WHERE period <> 'Annual'
),
m AS (SELECT station_key, month_end, avg(reading) AS temperature FROM r WHERE month_end IS NOT NULL GROUP BY 1, 2)
SELECT * FROM m WHERE station_key IN (SELECT station_key FROM m GROUP BY 1 HAVING count(temperature) > 0)
"""


def feature_blocks(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(long feature rows, target table) from the raw tables."""
    def t(name: str) -> DataFrame:
        return read_table(spark, base_dir, name)

    target = P.target_table(t("price_sheet"))
    rows = P.feature_rows(
        P.market_panel(t("price_bars"), t("instruments")),
        P.macro_panel(t("observations"), t("series_catalog")),
        S.monthly_sentiment(t("scores"), "chat"),
        P.weather_panel(t("weather_readings")),
    )
    return rows, target


def build_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship panel, written to the shared folder and read back (cuts the lineage
    for the many jobs that start from it)."""
    rows, target = feature_blocks(spark, base_dir)
    target_path = new_work_path(spark, "target")
    target.write.mode("overwrite").parquet(target_path)
    panel = P.align_features(rows, spark.read.parquet(target_path))
    out = new_work_path(spark, "panel")
    panel.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_feature_table(spark, base_dir)


TARGET_TABLE_SQL = """
WITH members AS (
  SELECT series_id, row_number() OVER (ORDER BY series_id) AS member
  FROM price_sheet ORDER BY series_id LIMIT 3
),
sheet AS (
  SELECT series_id, COLUMNS('^m_') FROM price_sheet WHERE series_id IN (SELECT series_id FROM members)
),
long AS (
  SELECT series_id, CAST(strptime(substr(month_col, 3), '%Y_%m_%d') AS DATE) AS month_end, price
  FROM (FROM sheet UNPIVOT INCLUDE NULLS (price FOR month_col IN (COLUMNS('^m_'))))
),
filled AS (
  SELECT series_id, month_end,
         last_value(price IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY month_end
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
  FROM long
),
kept AS (SELECT * FROM filled WHERE month_end >= DATE '2016-01-31'),
r AS (
  SELECT series_id, month_end, price,
         CASE WHEN lag(price) OVER (PARTITION BY series_id ORDER BY month_end) <> 0
              THEN price / lag(price) OVER (PARTITION BY series_id ORDER BY month_end) - 1 END AS ret
  FROM kept
),
idx AS (
  SELECT month_end, round_even(coalesce(sum(ret), 0) / 3 * 10000, 0) / 10000 + 0.0 AS index,
         list(price ORDER BY m.member) AS member_prices
  FROM r JOIN members m USING (series_id) GROUP BY month_end
)
SELECT month_end, index, CAST(CASE WHEN index > 0 THEN 1 ELSE 0 END AS INTEGER) AS target, member_prices FROM idx
"""

_MONTHLY_SENTIMENT_SQL = """
  WITH v AS (
    SELECT story_id, upper(trim(ticker)) AS ticker, created, scored_at,
           CASE WHEN regexp_matches(trim(reply, ' ' || chr(9) || chr(10) || chr(13)), '^0*[0-2]$')
                THEN CAST(trim(reply, ' ' || chr(9) || chr(10) || chr(13)) AS INTEGER) END AS label
    FROM scores WHERE model = 'chat'),
  pick AS (SELECT story_id, ticker, arg_max(label, (scored_at, -label)) AS label,
                  arg_max(created, (scored_at, -label)) AS created
           FROM v WHERE label IS NOT NULL GROUP BY 1, 2),
  m AS (SELECT ticker, last_day(created) AS month_end, sum(label) AS s, count(label) AS n FROM pick GROUP BY 1, 2),
  spine AS (SELECT ticker, CAST(last_day(unnest(generate_series(date_trunc('month', min(month_end)),
                   date_trunc('month', max(month_end)), INTERVAL 1 MONTH))) AS DATE) AS month_end
            FROM m GROUP BY ticker)
  SELECT spine.ticker, spine.month_end, round_even(m.s / m.n * 10000, 0) / 10000 AS sentiment
  FROM spine LEFT JOIN m USING (ticker, month_end)
"""

FEATURE_TABLE_SQL = f"""
WITH tgt AS ({TARGET_TABLE_SQL}),
feats AS (
  SELECT 'px_' || ticker AS feature, month_end, price AS value FROM ({MARKET_PANEL_SQL})
  UNION ALL SELECT 'ec_' || series_id, month_end, value FROM ({MACRO_PANEL_SQL})
  UNION ALL SELECT 'st_' || ticker, month_end, sentiment FROM ({_MONTHLY_SENTIMENT_SQL})
  UNION ALL SELECT 'wx_' || station_key, month_end, temperature FROM ({WEATHER_PANEL_SQL})
),
grid AS (
  SELECT f.feature, t.month_end, t.target, v.value
  FROM (SELECT DISTINCT feature FROM feats) f CROSS JOIN tgt t
  LEFT JOIN feats v ON v.feature = f.feature AND v.month_end = t.month_end
),
kept AS (SELECT feature FROM grid GROUP BY feature
         HAVING count(*) FILTER (WHERE value IS NULL) / count(*) <= 0.2)
SELECT month_end, feature, value, target FROM grid WHERE feature IN (SELECT feature FROM kept)
"""
