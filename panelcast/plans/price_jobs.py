"""Price studies: daily indicators, reactions to company events, and trading on the news.

Each job takes ``(spark, base_dir)``; the ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import indicators as I
from panelcast.operators.backtest import best_fifth_backtest
from panelcast.operators.market import current_events
from panelcast.operators.relational import drop_sparse_series
from panelcast.operators.trading_days import trading_days
from panelcast.plans import panels as P
from panelcast.plans import sentiment as S
from panelcast.plans.daily_jobs import _TRADING_DAYS_SQL
from panelcast.plans.news_jobs import MONTHLY_SENTIMENT_SQL
from panelcast.plans.panel_jobs import _DAILY_PRICES_SQL
from panelcast.sources.prices import daily_prices
from panelcast.sources.tables import read_table


def price_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Technical indicators per ticker and trading day, as inputs for daily forecasts."""
    return I.price_indicators(trading_days(read_table(spark, base_dir, "price_bars"), read_table(spark, base_dir, "instruments")))


PRICE_INDICATORS_SQL = f"""
WITH d AS (SELECT *, row_number() OVER w AS i, coalesce(price - lag(price) OVER w, 0) AS step
           FROM ({_TRADING_DAYS_SQL}) WINDOW w AS (PARTITION BY ticker ORDER BY day)),
m AS (SELECT *, sum(greatest(step, 0) * pow(14 / 13, i)) OVER w AS u, sum(greatest(-step, 0) * pow(14 / 13, i)) OVER w AS f
      FROM d WINDOW w AS (PARTITION BY ticker ORDER BY day))
SELECT ticker, day, CASE WHEN i >= 20 THEN avg(price) OVER l END AS sma_20,
       CASE WHEN i >= 20 THEN avg(price) OVER l + 2 * stddev_samp(price) OVER l END AS boll_upper,
       CASE WHEN i >= 20 THEN avg(price) OVER l - 2 * stddev_samp(price) OVER l END AS boll_lower,
       sum(price * pow(13 / 11, i)) OVER w / sum(pow(13 / 11, i)) OVER w AS ema_12,
       sum(price * pow(27 / 25, i)) OVER w / sum(pow(27 / 25, i)) OVER w AS ema_26,
       CASE WHEN u + f > 0 THEN 100 * u / (u + f) END AS rsi_14
FROM m WINDOW w AS (PARTITION BY ticker ORDER BY day), l AS (PARTITION BY ticker ORDER BY day ROWS 19 PRECEDING)
"""


def event_price_reaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share prices around earnings, rating changes and other company events, compared with the market."""
    prices = trading_days(read_table(spark, base_dir, "price_bars"), read_table(spark, base_dir, "instruments"))
    rating = F.when(F.col("kind") == "rating", F.col("action"))
    events = current_events(read_table(spark, base_dir, "calendar_events")).where(F.col("ticker").isNotNull())
    return I.event_reaction(prices, events.select(F.coalesce(rating, F.col("kind")).alias("event_type"), "ticker", F.col("event_date").alias("day")))


EVENT_PRICE_REACTION_SQL = f"""
WITH d AS (SELECT ticker, day, row_number() OVER w AS i, CASE WHEN lag(price) OVER w <> 0 THEN price / lag(price) OVER w - 1 END AS change
           FROM ({_TRADING_DAYS_SQL}) WINDOW w AS (PARTITION BY ticker ORDER BY day)),
x AS (SELECT ticker, day, i, change - avg(change) OVER (PARTITION BY day) AS excess FROM d),
e AS (SELECT arg_max_null(kind, updated) AS kind, arg_max_null(action, updated) AS action,
             arg_max_null(ticker, updated) AS ticker, arg_max_null(event_date, updated) AS event_date
      FROM calendar_events GROUP BY event_id),
placed AS (SELECT CASE WHEN kind = 'rating' AND action IS NOT NULL THEN action ELSE kind END AS event_type, e.ticker, d.i
           FROM e ASOF JOIN d ON e.ticker = d.ticker AND e.event_date <= d.day
           WHERE e.event_date >= (SELECT min(day) FROM d f WHERE f.ticker = e.ticker))
SELECT event_type, CAST(x.i - p.i AS INTEGER) AS "offset", count(*) AS n, avg(excess) AS mean_excess,
       CASE WHEN min(excess) < max(excess) THEN avg(excess) / (stddev_samp(excess) / sqrt(count(*))) END AS t
FROM placed p JOIN x ON x.ticker = p.ticker AND x.i BETWEEN p.i - 5 AND p.i + 5
WHERE excess IS NOT NULL GROUP BY ALL
"""


def sentiment_backtest(spark: SparkSession, base_dir: str, model: str = "chat") -> DataFrame:
    """What holding each month's tickers with the best news sentiment would have earned, compared with holding all."""
    prices = P.market_panel(read_table(spark, base_dir, "price_bars"), read_table(spark, base_dir, "instruments"), max_null_share=1.0)
    moods = S.monthly_sentiment(read_table(spark, base_dir, "scores"), model)
    return best_fifth_backtest(prices, moods.select("ticker", "month_end", F.col("sentiment").alias("score")))


SENTIMENT_BACKTEST_SQL = f"""
WITH d AS ({_DAILY_PRICES_SQL}),
m AS (SELECT ticker, last_day(day) AS month_end, round_even(arg_max(price, day) FILTER (WHERE price IS NOT NULL) * 1000, 0) / 1000 AS price
      FROM d GROUP BY ALL),
b AS (SELECT m.ticker, m.month_end, coalesce(n.price / m.price - 1, 0) AS gain, s.sentiment
      FROM m JOIN ({MONTHLY_SENTIMENT_SQL}) s ON s.ticker = m.ticker AND s.month_end = m.month_end AND s.sentiment IS NOT NULL
      LEFT JOIN m n ON n.ticker = m.ticker AND n.month_end = last_day(m.month_end + 1)
      WHERE m.price > 0 AND m.month_end < (SELECT max(month_end) FROM m)),
r AS (SELECT *, row_number() OVER (PARTITION BY month_end ORDER BY sentiment DESC, ticker) <= ceil(count(*) OVER (PARTITION BY month_end) / 5) AS picked FROM b),
g AS (SELECT month_end, CAST(count(*) AS INTEGER) AS n, list(ticker ORDER BY ticker) FILTER (WHERE picked) AS picks,
             avg(gain) FILTER (WHERE picked) AS pick_return, avg(gain) AS all_return FROM r GROUP BY ALL),
w AS (SELECT *, product(1 + pick_return) OVER o AS pick_wealth, product(1 + all_return) OVER o AS all_wealth FROM g WINDOW o AS (ORDER BY month_end))
SELECT *, pick_wealth / greatest(1, max(pick_wealth) OVER (ORDER BY month_end)) - 1 AS drawdown FROM w
"""


def drop_sparse_columns(spark: SparkSession, base_dir: str, threshold: float = 0.2) -> DataFrame:
    """Daily prices without the tickers that have no price on more than ``threshold`` of all days."""
    prices = daily_prices(read_table(spark, base_dir, "price_bars"), read_table(spark, base_dir, "instruments"))
    return drop_sparse_series(prices, "ticker", "day", "price", threshold)


DROP_SPARSE_COLUMNS_SQL = f"""
WITH d AS (SELECT * FROM ({_DAILY_PRICES_SQL}) WHERE ticker IS NOT NULL AND day IS NOT NULL)
SELECT * FROM d WHERE ticker IN (
  SELECT ticker FROM d GROUP BY ticker
  HAVING 1 - count(DISTINCT day) FILTER (WHERE price IS NOT NULL) / (SELECT count(DISTINCT day) FROM d) <= 0.2)
"""
