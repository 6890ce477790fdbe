"""Daily tables per ticker, and series as they were known at the time.

Each job takes ``(spark, base_dir)``; the ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numeric import finite_or_null
from panelcast.functions.text import trim_space
from panelcast.operators import trading_days as T
from panelcast.operators.releases import known_at_month_ends
from panelcast.plans import sentiment as S
from panelcast.plans.market_jobs import FEED_SENTIMENT_FLATTEN_SQL
from panelcast.plans.news_jobs import _VALID_SCORES_SQL
from panelcast.plans.panel_jobs import _DAILY_PRICES_SQL
from panelcast.plans.panels import MACRO_GROUPS
from panelcast.session import new_work_path
from panelcast.sources.feeds import flatten_feed
from panelcast.sources.tables import read_table


def _trading_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.trading_days(read_table(spark, base_dir, "price_bars"), read_table(spark, base_dir, "instruments"))


def daily_direction_table(spark: SparkSession, base_dir: str, model: str = "chat") -> DataFrame:
    """Training table for daily forecasts, written to the shared folder: price change, news
    sentiment and whether the next trading day's price is higher."""
    labels = S.latest_labels(read_table(spark, base_dir, "scores"), model)
    out = new_work_path(spark, "daily_direction")
    T.direction_table(_trading_days(spark, base_dir), labels).write.parquet(out)
    return spark.read.parquet(out)


_TRADING_DAYS_SQL = f"SELECT ticker, day, price FROM ({_DAILY_PRICES_SQL}) WHERE price IS NOT NULL"

_PICKED_LABELS_SQL = f"""
  SELECT model, story_id, ticker, arg_max(label, (scored_at, -label)) AS label, arg_max(created, (scored_at, -label)) AS created
  FROM ({_VALID_SCORES_SQL}) WHERE label IS NOT NULL GROUP BY ALL
"""

DAILY_DIRECTION_TABLE_SQL = f"""
WITH d AS ({_TRADING_DAYS_SQL}),
l AS (SELECT ticker, created, label FROM ({_PICKED_LABELS_SQL}) WHERE model = 'chat'),
placed AS (SELECT l.ticker, d.day, l.label FROM l ASOF JOIN d ON l.ticker = d.ticker AND l.created <= d.day
           WHERE l.created >= (SELECT min(day) FROM d f WHERE f.ticker = l.ticker)),
news AS (SELECT ticker, day, sum(label) AS s, count(*) AS n FROM placed GROUP BY ALL)
SELECT ticker, day, price,
       CASE WHEN lag(price) OVER w <> 0 THEN price / lag(price) OVER w - 1 END AS change,
       coalesce(n, 0) AS n_scores, round_even(s / n * 10000, 0) / 10000 AS sentiment,
       CASE WHEN lead(price) OVER w IS NOT NULL THEN CAST(lead(price) OVER w > price AS INTEGER) END AS target
FROM d LEFT JOIN news USING (ticker, day) WINDOW w AS (PARTITION BY ticker ORDER BY day)
"""


def sentiment_vs_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which sentiment source foretells prices: correlation with the return 1, 5 and 21 trading days later.

    Labels are read from -1 (negative) to 1 (positive): the chat model's 0, 1, 2 in that
    order, the classifier's as neutral, positive, negative.
    """
    scores, label = read_table(spark, base_dir, "scores"), F.col("label")
    meaning = {"chat": label - 1, "classifier": F.when(label == 2, -1).otherwise(label)}
    parts = [S.latest_labels(scores, model).select(F.lit(model).alias("source"), "ticker", F.col("created").alias("day"), value.cast("double").alias("value"))
             for model, value in meaning.items()]
    feed = flatten_feed(read_table(spark, base_dir, "feed_items")).select(
        F.lit("feed").alias("source"), F.upper(trim_space(F.col("ticker"))).alias("ticker"), F.to_date("published").alias("day"),
        finite_or_null(F.col("score")).alias("value")).dropna()
    values = parts[0].unionByName(parts[1]).unionByName(feed)
    return T.sentiment_return_correlation(_trading_days(spark, base_dir), values, ["chat", "classifier", "feed"])


SENTIMENT_VS_RETURNS_SQL = f"""
WITH d AS ({_TRADING_DAYS_SQL}),
v AS (
  SELECT model AS source, ticker, created AS day,
         CAST(CASE WHEN model = 'chat' THEN label - 1 WHEN label = 2 THEN -1 ELSE label END AS DOUBLE) AS value
  FROM ({_PICKED_LABELS_SQL})
  UNION ALL
  SELECT 'feed', upper(trim(ticker)), CAST(published AS DATE), score FROM ({FEED_SENTIMENT_FLATTEN_SQL})
  WHERE published IS NOT NULL AND isfinite(score)),
placed AS (SELECT source, v.ticker, d.day, avg(value) AS sentiment FROM v ASOF JOIN d ON v.ticker = d.ticker AND v.day <= d.day
           WHERE v.day >= (SELECT min(day) FROM d f WHERE f.ticker = v.ticker) GROUP BY ALL),
p AS (SELECT ticker, day, price, unnest([1, 5, 21]) AS horizon,
             unnest([lead(price, 1) OVER w, lead(price, 5) OVER w, lead(price, 21) OVER w]) AS later
      FROM d WINDOW w AS (PARTITION BY ticker ORDER BY day)),
pairs AS (SELECT source, horizon, sentiment, later / price - 1 AS gain FROM placed JOIN p USING (ticker, day)
          WHERE price <> 0 AND later IS NOT NULL)
SELECT source, CAST(horizon AS INTEGER) AS horizon, count(gain) AS n,
       CASE WHEN stddev_pop(sentiment) > 0 AND stddev_pop(gain) > 0 THEN corr(sentiment, gain) END AS r
FROM (SELECT unnest(['chat', 'classifier', 'feed']) AS source) CROSS JOIN (SELECT unnest([1, 5, 21]) AS horizon)
LEFT JOIN pairs USING (source, horizon) GROUP BY ALL
"""


def macro_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """The metal and macro series as known at each month-end, before later releases and revisions."""
    catalog = read_table(spark, base_dir, "series_catalog").where(F.col("series_group").isin(MACRO_GROUPS)).select("series_id")
    return known_at_month_ends(read_table(spark, base_dir, "observations").join(catalog, "series_id", "left_semi"))


MACRO_AS_KNOWN_SQL = """
WITH o AS (
  SELECT series_id, obs_date, realtime_start,
         CASE WHEN regexp_matches(trim(value), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(value) AS DOUBLE) END AS num
  FROM observations JOIN series_catalog USING (series_id) WHERE series_group IN ('ferrous', 'non_ferrous', 'macro')),
spine AS (
  SELECT series_id, CAST(last_day(unnest(generate_series(date_trunc('month', min(realtime_start)),
                   date_trunc('month', max(realtime_start)), INTERVAL 1 MONTH))) AS DATE) AS month_end
  FROM o GROUP BY series_id),
known AS (
  SELECT s.series_id, s.month_end, o.obs_date, arg_max_null(num, (realtime_start, num)) AS value
  FROM spine s JOIN o ON o.series_id = s.series_id AND o.realtime_start <= s.month_end GROUP BY ALL)
SELECT series_id, month_end, max(obs_date) FILTER (WHERE value IS NOT NULL) AS obs_date,
       round_even(arg_max(value, obs_date) FILTER (WHERE value IS NOT NULL) * 1000, 0) / 1000 + 0.0 AS value
FROM spine LEFT JOIN known USING (series_id, month_end) GROUP BY ALL
"""
