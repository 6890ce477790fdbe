"""Streaming sentiment: score stories as they land and keep monthly sentiment current.

Stories are read as a file stream. Each micro-batch, in ``foreachBatch``:

1. keeps the earliest fetched copy of each story id in the batch and drops ids
   already seen in earlier batches (the batch's ids are looked up in the seen-id
   table with a semi-join built on the batch side);
2. cleans the new stories into articles and scores them with the caller's scorer;
3. writes the seen ids, the scores and the batch's per-(month, ticker) label sums
   into partitions keyed by the batch id, so a batch replayed after a failure
   overwrites its own output instead of adding to it;
4. re-adds the stored per-batch sums of just the months the batch touched (a pair
   is scored in one batch only, so sums add up across batches; the raw scores are
   never re-read) and overwrites those month partitions of the monthly table.

Progress lives in the checkpoint; stopping and restarting at any point gives the
same final table, and no (story, ticker) pair is counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.plans.sentiment import monthly_from_sums
from panelcast.sources.news import articles, first_fetch
from panelcast.sources.tables import SCHEMAS

Scorer = Callable[[DataFrame], DataFrame]
"""Takes articles (ticker, article_id, created, title, body); returns
(ticker, article_id, created, label) with label 0, 1, 2 or NULL when unscored."""


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-file glob."""
    if os.path.isdir(path) or "://" in path:
        return path
    head, tail = os.path.split(path)
    return os.path.join(head, f"[{tail[0]}]{tail[1:]}")


def read_story_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["stories"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class SentimentStream:
    """State folders: ``checkpoint``; ``seen``, ``scores`` and ``batch_sums`` (by batch); ``monthly`` (by month)."""

    def __init__(self, spark: SparkSession, state_dir: str, scorer: Scorer):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.scorer = scorer
        self.seen = f"{self.state_dir}/seen"
        self.scores = f"{self.state_dir}/scores"
        self.sums = f"{self.state_dir}/batch_sums"
        self.monthly = f"{self.state_dir}/monthly"
        self.checkpoint = f"{self.state_dir}/checkpoint"

    def _read_other_batches(self, path: str, schema: str, batch_id: int) -> DataFrame:
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path).where(F.col("batch_id") != batch_id).drop("batch_id")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        first = first_fetch(batch).persist()
        seen = self._read_other_batches(self.seen, "story_id bigint", batch_id)
        # The seen ids grow with the history and the batch's ids do not: find the batch's
        # ids among the seen ones with a semi-join whose small side is the batch (adaptive
        # execution broadcasts it once measured, so the history is scanned, not shuffled),
        # then drop those hits from the batch.
        hits = seen.join(first.select("story_id"), "story_id", "left_semi")
        new = first.join(hits, "story_id", "left_anti")
        (new.select("story_id").withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(self.seen))
        scored = (self.scorer(articles(new))
                  .where(F.col("label").isNotNull())
                  .select("ticker", "article_id", "created", F.col("label").cast("int").alias("label"),
                          F.last_day("created").alias("month_end"), F.lit(batch_id).alias("batch_id")))
        (scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("batch_id").parquet(self.scores))
        first.unpersist()
        # Each (story, ticker) pair is scored in exactly one batch, so label sums add up
        # across batches: store this batch's (month, ticker) sums, then re-add the stored
        # sums of just the months it touched.
        mine = (spark.read.schema(scored.schema).parquet(self.scores).where(F.col("batch_id") == batch_id)
                     .groupBy("month_end", "ticker")
                     .agg(F.sum("label").alias("s"), F.count("label").alias("n_scores"))
                     .withColumn("batch_id", F.lit(batch_id)))
        (mine.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(self.sums))
        stored = spark.read.schema(mine.schema).parquet(self.sums)
        # The months of one batch: a calendar-bounded list.
        months = [r[0] for r in stored.where(F.col("batch_id") == batch_id).select("month_end").distinct().collect()]
        if not months:
            return
        sums = (stored.where(F.col("month_end").isin(months))
                      .groupBy("month_end", "ticker")
                      .agg(F.sum("s").alias("s"), F.sum("n_scores").alias("n_scores")))
        (sums.repartitionByRange("month_end").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month_end").parquet(self.monthly))

    def start(self, source: DataFrame, available_now: bool = True):
        writer = (source.writeStream.foreachBatch(self.process_batch)
                        .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def monthly_sentiment(self) -> DataFrame:
        """Current monthly sentiment: mean label per ticker and month on a gap-free spine."""
        if not _exists(self.spark, self.monthly):
            return self.spark.createDataFrame([], "ticker string, month_end date, sentiment double, n_scores bigint")
        return monthly_from_sums(self.spark.read.parquet(self.monthly))


def stored_label_scorer(labels: DataFrame) -> Scorer:
    """A scorer that looks labels up in an existing score table.

    ``labels`` holds (story_id, ticker, label, created) — one label per pair; the
    looked-up row's own date is kept so months match the score table.
    """
    lab = labels.select(F.col("story_id").alias("article_id"), "ticker", "label", F.col("created").alias("scored_day"))

    def score(arts: DataFrame) -> DataFrame:
        j = arts.select("ticker", "article_id", "created").join(lab, ["article_id", "ticker"], "left")
        return j.select("ticker", "article_id", F.coalesce("scored_day", "created").alias("created"), "label")
    return score
