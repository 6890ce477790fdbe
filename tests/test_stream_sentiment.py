"""The streaming scorer equals the batch result, across restarts and replayed batches."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from panelcast.plans import sentiment
from panelcast.sources.tables import read_table
from panelcast.streaming.sentiment_stream import SentimentStream, stored_label_scorer


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _stage(spark, base, n_files):
    """Split stories into n files in fetched_at order, as a landing folder would hold them."""
    stories = read_table(spark, base, "stories")
    ranked = stories.withColumn("part", F.ntile(n_files).over(Window.orderBy("fetched_at", "story_id")))
    parts = []
    root = tempfile.mkdtemp(prefix="stories-stage-")
    for i in range(1, n_files + 1):
        p = os.path.join(root, f"part{i}")
        ranked.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(p)
        parts.append(p)
    return parts


def _copy_into(spark, src, landing):
    spark.read.parquet(src).write.mode("append").parquet(landing)


def test_replayed_batch_counts_once(spark, sf_dir):
    state = tempfile.mkdtemp(prefix="stream-state-")
    labels = sentiment.latest_labels(read_table(spark, sf_dir, "scores"), "chat")
    job = SentimentStream(spark, state, stored_label_scorer(labels))
    batch = read_table(spark, sf_dir, "stories")
    job.process_batch(batch, 0)
    once = _rows(job.monthly_sentiment())
    job.process_batch(batch, 0)
    assert _rows(job.monthly_sentiment()) == once
    job.process_batch(batch, 1)  # the same stories again in a later batch add nothing
    assert _rows(job.monthly_sentiment()) == once
