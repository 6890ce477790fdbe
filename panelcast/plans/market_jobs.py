"""Market and vendor-feed jobs: calendar filters, screens, as-of records, movers, bars, feeds.

Each job takes ``(spark, base_dir)``; ``*_SQL`` constants state the same results
in DuckDB SQL over views named like the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import market as M
from panelcast.sources.feeds import flatten_feed
from panelcast.sources.prices import daily_prices
from panelcast.sources.tables import read_table


def calendar_event_filter(spark: SparkSession, base_dir: str, kinds=None, date_from=None, date_to=None,
                          tickers=None, importance=None, updated_since=None) -> DataFrame:
    return M.filter_events(read_table(spark, base_dir, "calendar_events"), kinds, date_from, date_to,
                           tickers, importance, updated_since)


CALENDAR_EVENT_FILTER_SQL = """
SELECT event_id, arg_max_null(kind, updated) AS kind, arg_max_null(event_date, updated) AS event_date,
       arg_max_null(ticker, updated) AS ticker, arg_max_null(importance, updated) AS importance,
       max(updated) AS updated, arg_max_null(value, updated) AS value
FROM calendar_events GROUP BY event_id
"""


def instrument_screen(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2024, 12, 31),
                      cap_gt=None, cap_lt=None, close_gt=None, sector=None) -> DataFrame:
    return M.instrument_screen(read_table(spark, base_dir, "company_snapshots"),
                               read_table(spark, base_dir, "instruments"), as_of, cap_gt, cap_lt, close_gt, sector)


INSTRUMENT_SCREEN_SQL = """
WITH r AS (SELECT ticker, arg_max_null(market_cap, (record_date, snapshot_id)) AS market_cap,
                  arg_max_null(close, (record_date, snapshot_id)) AS close
           FROM company_snapshots WHERE record_date <= DATE '2024-12-31' GROUP BY ticker)
SELECT ticker, market_cap, close, i.sector,
       CAST(row_number() OVER (ORDER BY market_cap DESC NULLS LAST, ticker) AS INTEGER) AS rank
FROM r JOIN instruments i USING (ticker)
"""


def snapshot_asof(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2020, 6, 30)) -> DataFrame:
    recs = M.records_as_of(read_table(spark, base_dir, "company_snapshots"), as_of,
                           fill=("market_cap", "pe_ratio", "sector"))
    return recs.select("ticker", "record_date", "snapshot_id", "market_cap", "pe_ratio", "sector")


SNAPSHOT_ASOF_SQL = """
SELECT ticker, max(record_date) AS record_date, arg_max(snapshot_id, (record_date, snapshot_id)) AS snapshot_id,
       arg_max(market_cap, (record_date, snapshot_id)) FILTER (WHERE market_cap IS NOT NULL) AS market_cap,
       arg_max(pe_ratio, (record_date, snapshot_id)) FILTER (WHERE pe_ratio IS NOT NULL) AS pe_ratio,
       arg_max(sector, (record_date, snapshot_id)) FILTER (WHERE sector IS NOT NULL) AS sector
FROM company_snapshots WHERE record_date <= DATE '2020-06-30' GROUP BY ticker
"""


def top_movers(spark: SparkSession, base_dir: str, period_from: dt.date = dt.date(2024, 1, 1),
               period_to: dt.date = dt.date(2024, 12, 31), k: int = 10) -> DataFrame:
    prices = daily_prices(read_table(spark, base_dir, "price_bars"), read_table(spark, base_dir, "instruments"))
    return M.top_movers(M.period_change(prices, period_from, period_to), k)


_DAILY = """
  SELECT b.ticker, b.day, max(CASE WHEN isfinite(p) THEN p END) AS price
  FROM (SELECT b.*, CASE WHEN coalesce(i.is_fund, false) THEN b.close ELSE b.adj_close END AS p
        FROM price_bars b LEFT JOIN instruments i USING (ticker)) b
  GROUP BY 1, 2
"""

TOP_MOVERS_SQL = f"""
WITH d AS ({_DAILY}),
c AS (SELECT ticker, arg_max(price, day) / arg_min(price, day) - 1 AS change
      FROM d WHERE price IS NOT NULL AND day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
      GROUP BY ticker HAVING count(*) >= 2 AND arg_min(price, day) <> 0),
g AS (SELECT 'gainers' AS side, CAST(row_number() OVER (ORDER BY change DESC, ticker) AS INTEGER) AS rank, ticker, change FROM c),
l AS (SELECT 'losers' AS side, CAST(row_number() OVER (ORDER BY change ASC, ticker) AS INTEGER) AS rank, ticker, change FROM c)
SELECT * FROM g WHERE rank <= 10 UNION ALL SELECT * FROM l WHERE rank <= 10
"""


def ohlcv_bars(spark: SparkSession, base_dir: str, interval: str = "month") -> DataFrame:
    return M.ohlcv_bars(read_table(spark, base_dir, "price_bars"), interval)


OHLCV_BARS_SQL = """
WITH b AS (SELECT DISTINCT * FROM price_bars),
c AS (SELECT ticker, day, CAST(date_trunc('month', day) AS DATE) AS period_start,
             CASE WHEN isfinite(open) THEN open END AS open, CASE WHEN isfinite(high) THEN high END AS high,
             CASE WHEN isfinite(low) THEN low END AS low, CASE WHEN isfinite(close) THEN close END AS close, volume
      FROM b)
SELECT ticker, period_start,
       arg_min(open, (day, open)) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, (day, close)) FILTER (WHERE close IS NOT NULL) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, CAST(count(DISTINCT day) AS INTEGER) AS days
FROM c GROUP BY 1, 2
"""


def feed_sentiment_flatten(spark: SparkSession, base_dir: str, tickers=None) -> DataFrame:
    return flatten_feed(read_table(spark, base_dir, "feed_items"), tickers)


FEED_SENTIMENT_FLATTEN_SQL = """
WITH d AS (SELECT DISTINCT * FROM feed_items WHERE len(ticker_sentiment) > 0),
f AS (SELECT item_id,
             arg_min_null(time_published, (coalesce(time_published, ''), source, title, summary, url)) AS time_published,
             arg_min_null(source, (coalesce(time_published, ''), source, title, summary, url)) AS source,
             arg_min_null(title, (coalesce(time_published, ''), source, title, summary, url)) AS title,
             arg_min_null(ticker_sentiment[1], (coalesce(time_published, ''), source, title, summary, url)) AS e
      FROM d GROUP BY item_id)
SELECT item_id,
       CASE WHEN regexp_matches(time_published, '^[0-9]{8}T[0-9]{6}$')
            THEN try_strptime(time_published, '%Y%m%dT%H%M%S') END AS published,
       source, title, e.ticker AS ticker,
       CASE WHEN regexp_matches(trim(e.relevance_score), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
            THEN CAST(trim(e.relevance_score) AS DOUBLE) END AS relevance,
       e.ticker_sentiment_label AS label,
       CASE WHEN regexp_matches(trim(e.ticker_sentiment_score), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
            THEN CAST(trim(e.ticker_sentiment_score) AS DOUBLE) END AS score
FROM f
"""
