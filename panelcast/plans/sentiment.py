"""Sentiment bookkeeping over stored model scores.

Scores are kept per (story, ticker, model). These jobs validate raw model
outputs into labels, find what still needs scoring, merge new batches and roll
labels up to the monthly sentiment feature.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.dates import month_ends_between, ntz_literal
from panelcast.functions.numeric import argmax_label, reply_label, round_half_even
from panelcast.functions.text import trim_space
from panelcast.operators.timeseries import spine_fill

SCORE_KEY = ["story_id", "ticker", "model"]


def label_expr(model: str | None = None) -> F.Column:
    """Label of one score row: argmax of the logits for the classifier, the validated
    reply for the chat model. With ``model`` known, only that model's column is read."""
    if model == "classifier":
        return argmax_label(F.col("logits"))
    if model == "chat":
        return reply_label(F.col("reply"))
    return (F.when(F.col("model") == "classifier", argmax_label(F.col("logits")))
             .when(F.col("model") == "chat", reply_label(F.col("reply"))))


def score_labels(scores: DataFrame) -> DataFrame:
    """Every stored score row with its validated label; identical keys numbered by row_n."""
    key = ["story_id", "ticker", "model", "scored_at"]
    w = Window.partitionBy(*key).orderBy(F.col("label").asc_nulls_first(), F.col("reply"), F.col("created"))
    return (scores.select(*key, "created", "reply", label_expr().alias("label"))
                  .withColumn("row_n", F.row_number().over(w))
                  .select(*key, "row_n", "label", F.col("label").isNotNull().alias("valid")))


def valid_scores(scores: DataFrame, model: str | None = None) -> DataFrame:
    """Rows with a valid label, ticker trimmed and upper-cased."""
    df = scores if model is None else scores.where(F.col("model") == model)
    return (df.select("story_id", F.upper(trim_space(F.col("ticker"))).alias("ticker"), "model",
                      "created", "scored_at", label_expr(model).alias("label"))
              .where(F.col("label").isNotNull()))


def latest_labels(scores: DataFrame, model: str) -> DataFrame:
    """One label per (story_id, ticker): the latest valid score, ties to the smaller label."""
    v = valid_scores(scores, model)
    pick = F.max_by(F.struct("label", "created"), F.struct("scored_at", (-F.col("label")).alias("neg")))
    return (v.groupBy("story_id", "ticker").agg(pick.alias("p"))
             .select("story_id", "ticker", "p.label", "p.created"))


def monthly_mean(labels: DataFrame, date_col: str = "created") -> DataFrame:
    """Mean label per ticker and month-end on a gap-free month spine per ticker.

    Months with no label get a NULL mean (never 0). Aggregation happens before
    the spine is built, so the spine only joins small per-month rows.
    """
    per_month = (labels.groupBy("ticker", F.last_day(date_col).alias("month_end"))
                       .agg(F.sum("label").alias("s"), F.count("label").alias("n_scores")))
    return monthly_from_sums(per_month)


def monthly_from_sums(per_month: DataFrame) -> DataFrame:
    """(ticker, month_end, s, n_scores) label sums -> mean per month on each ticker's spine."""
    return (spine_fill(per_month, ["ticker"], ["s", "n_scores"])
                 .select("ticker", "month_end",
                         round_half_even(F.col("s") / F.col("n_scores"), 4).alias("sentiment"),
                         F.coalesce(F.col("n_scores"), F.lit(0)).cast("bigint").alias("n_scores")))


def monthly_sentiment(scores: DataFrame, model: str = "chat") -> DataFrame:
    """Mean sentiment label per ticker and calendar month (the feature table's news block)."""
    return monthly_mean(latest_labels(scores, model))


def monthly_last_text(articles: DataFrame) -> DataFrame:
    """Body of the last article (largest created, then article_id) per ticker and month."""
    per_month = (articles.groupBy("ticker", F.last_day("created").alias("month_end"))
                         .agg(F.max_by(F.struct("article_id", "body"),
                                       F.struct("created", "article_id")).alias("p")))
    spine = (per_month.groupBy("ticker")
                      .agg(F.min("month_end").alias("lo"), F.max("month_end").alias("hi"))
                      .select("ticker", F.explode(month_ends_between(F.col("lo"), F.col("hi"))).alias("month_end")))
    return (spine.join(per_month, ["ticker", "month_end"], "left")
                 .select("ticker", "month_end", F.col("p.article_id").alias("article_id"),
                         F.col("p.body").alias("body")))


def high_water_mark(scores: DataFrame) -> DataFrame:
    """Latest stored created date and scoring time per ticker and model."""
    return (scores.groupBy(F.upper(trim_space(F.col("ticker"))).alias("ticker"), "model")
                  .agg(F.max("created").alias("last_created"),
                       F.max("scored_at").alias("last_scored_at"),
                       F.count("*").alias("n_rows")))


def scoring_backlog(articles: DataFrame, scores: DataFrame, model: str = "chat") -> DataFrame:
    """Article-ticker pairs with no valid label from ``model``: the work left to score."""
    done = valid_scores(scores, model).select(F.col("story_id").alias("article_id"), "ticker").distinct()
    return (articles.select("ticker", "article_id", "created")
                    .join(done, ["article_id", "ticker"], "left_anti")
                    .select("ticker", "article_id", "created"))


def rows_since_mark(articles: DataFrame, scores: DataFrame, model: str = "classifier") -> DataFrame:
    """Articles dated on or after their ticker's last scored date (all, if never scored)."""
    marks = (scores.where(F.col("model") == model)
                   .groupBy(F.upper(trim_space(F.col("ticker"))).alias("ticker"))
                   .agg(F.max("created").alias("mark")))
    return (articles.select("ticker", "article_id", "created")
                    .join(marks, "ticker", "left")
                    .where(F.col("mark").isNull() | (F.col("created") >= F.col("mark")))
                    .select("ticker", "article_id", "created", "mark"))


def _stored_form(df: DataFrame, origin: str) -> DataFrame:
    return (df.select(*SCORE_KEY, label_expr().alias("label"), "scored_at")
              .where(F.col("label").isNotNull())
              .withColumn("origin", F.lit(origin)))


def resolve_scores(table: DataFrame) -> DataFrame:
    """One row per key: stored rows win over new ones, then earliest scored_at, then smaller label."""
    rank = F.when(F.col("origin") == "stored", 0).otherwise(1)
    pick = F.min_by(F.struct("label", "scored_at", "origin"), F.struct(rank.alias("o"), "scored_at", "label"))
    return table.groupBy(*SCORE_KEY).agg(pick.alias("p")).select(*SCORE_KEY, "p.label", "p.scored_at", "p.origin")


def append_new_scores(spark, table_path: str, batch: DataFrame) -> None:
    """Append the batch's valid scores whose key is not yet in the table; stored rows are untouched.

    Appending the same batch twice adds nothing the second time.
    """
    candidates = _stored_form(batch, "new")
    # The stored keys grow with the table and the batch's keys do not: find the batch's
    # keys in the table with a semi-join whose small side is the batch (broadcast once
    # measured), so the table is scanned but never shuffled, then drop those hits.
    hits = (spark.read.parquet(table_path).select(*SCORE_KEY)
                 .join(candidates.select(*SCORE_KEY), SCORE_KEY, "left_semi").distinct())
    fresh = candidates.join(hits, SCORE_KEY, "left_anti")
    fresh.write.mode("append").parquet(table_path)


def merge_scores(spark, scores: DataFrame, table_path: str,
                 cutoff: dt.datetime = dt.datetime(2023, 1, 1)) -> DataFrame:
    """Store the scores before ``cutoff``, merge the later ones in as a new batch, and
    return one resolved score per key from the stored table."""
    before = F.col("scored_at") < ntz_literal(cutoff)
    _stored_form(scores.where(before), "stored").write.mode("overwrite").parquet(table_path)
    append_new_scores(spark, table_path, scores.where(~before))
    return resolve_scores(spark.read.parquet(table_path))
