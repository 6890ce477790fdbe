"""Vendor payloads: sentiment feed items and named arrays of flat records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.dates import parse_compact_timestamp
from panelcast.functions.numeric import parse_decimal

BULLISH_LABELS = ["Somewhat-Bullish", "Bullish"]
# Sentiment labels from most bearish to most bullish; the class index is the position.
SENTIMENT_SCALE = ["Bearish", "Somewhat-Bearish", "Neutral", "Somewhat-Bullish", "Bullish"]


def flatten_feed(items: DataFrame, tickers: Sequence[str] | None = None) -> DataFrame:
    """First ticker-sentiment entry of each distinct feed item, as typed columns.

    Exact duplicate rows count once; items with an empty list are dropped; an id
    that still repeats keeps its copy with the smallest (time_published, source,
    title, summary, url). With
    ``tickers``, only items whose first entry's ticker is listed (exact match) stay.
    """
    cols = [c for c in items.columns if c != "item_id"]
    order = F.struct(F.coalesce(F.col("time_published"), F.lit("")).alias("t"), "source", "title", "summary", "url")
    one = (items.where(F.size("ticker_sentiment") > 0).distinct()
                .groupBy("item_id").agg(F.min_by(F.struct(*cols), order).alias("r"))
                .select("item_id", "r.*"))
    first = F.get(F.col("ticker_sentiment"), 0)
    out = one.select(
        "item_id",
        parse_compact_timestamp(F.col("time_published")).alias("published"),
        "source", "title",
        first["ticker"].alias("ticker"),
        parse_decimal(first["relevance_score"]).alias("relevance"),
        first["ticker_sentiment_label"].alias("label"),
        parse_decimal(first["ticker_sentiment_score"]).alias("score"))
    if tickers is not None:
        out = out.where(F.col("ticker").isin(list(tickers)))
    return out


def flatten_records(payloads: DataFrame, payload_col: str, field: str, record_schema: str,
                    keep: Sequence[str] = ()) -> DataFrame:
    """JSON payloads holding ``{field: [record, ...]}`` -> one row per record.

    ``record_schema`` is the DDL of one record; ``keep`` names payload columns
    (such as a ticker) carried onto every record. Payloads without the field or
    with an empty list give no rows.
    """
    schema = f"struct<{field}: array<struct<{record_schema}>>>"
    parsed = payloads.select(*keep, F.from_json(F.col(payload_col), schema)[field].alias("records"))
    return parsed.select(*keep, F.inline("records"))
