"""Declared schemas of the landed raw tables and a scan helper.

Reading with a declared schema avoids inference over the files and fails fast
when a feed changes shape; Parquet still prunes columns and pushes filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "instruments": "ticker string, name string, sector string, exchange string, "
                   "is_fund boolean, listed_on date",
    "stories": "story_id bigint, created string, updated_at timestamp_ntz, fetched_at timestamp_ntz, "
               "title string, teaser string, body string, stocks array<struct<name:string>>, "
               "channels array<string>, author string",
    "scores": "story_id bigint, ticker string, created date, model string, logits array<double>, "
              "reply string, scored_at timestamp_ntz",
    "price_bars": "ticker string, day date, open double, high double, low double, close double, "
                  "adj_close double, volume bigint",
    "series_catalog": "series_id string, title string, series_group string, measure string, "
                      "frequency string, units string, seasonally_adjusted boolean",
    "observations": "series_id string, obs_date date, value string, realtime_start date",
    "weather_readings": "station string, period string, reading string, year string",
    "feed_items": "item_id bigint, time_published string, source string, title string, summary string, "
                  "url string, ticker_sentiment array<struct<ticker:string, relevance_score:string, "
                  "ticker_sentiment_label:string, ticker_sentiment_score:string>>",
    "calendar_events": "event_id string, kind string, event_date date, event_time string, ticker string, "
                       "country string, importance int, updated bigint, action string, value double, "
                       "prior double, currency string",
    "company_snapshots": "snapshot_id bigint, ticker string, record_date date, market_cap double, "
                         "close double, shares_out bigint, pe_ratio double, sector string",
    "site_pages": "page_id bigint, url string, kind string, fetched_at timestamp_ntz, html string",
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet``.

    ``price_sheet`` has one column per month, so its schema is taken from the file
    footer; every other table is read with its declared schema.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
