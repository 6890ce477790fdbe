"""Appending score batches: new keys only, stored rows win, and a repeated batch adds nothing."""

import datetime as dt
import tempfile

from panelcast.plans.sentiment import append_new_scores, resolve_scores

SCHEMA = ("story_id bigint, ticker string, created date, model string, logits array<double>, "
          "reply string, scored_at timestamp_ntz")


def _row(story, ticker, model, reply, day):
    logits = [0.1, 0.7, 0.2] if model == "classifier" else None
    return (story, ticker, dt.date(2023, 1, day), model, logits, reply, dt.datetime(2023, 1, day, 12))


def test_append_twice_adds_once(spark):
    path = tempfile.mkdtemp(prefix="score-table-") + "/t"
    stored = spark.createDataFrame([_row(1, "AL", "chat", "2", 1), _row(2, "AL", "chat", "0", 1),
                                    _row(2, "AL", "chat", "0", 1)], SCHEMA)  # a repeated stored key
    stored.selectExpr("story_id", "ticker", "model", "2 AS label", "scored_at", "'stored' AS origin") \
          .write.parquet(path)
    batch = spark.createDataFrame([_row(1, "AL", "chat", "0", 5),        # key already stored: ignored
                                   _row(3, "AL", "chat", "1", 5),        # new key
                                   _row(3, "AL", "classifier", None, 5),  # new key, other model
                                   _row(4, "GRX", "chat", "maybe", 5)],   # invalid reply: never stored
                                  SCHEMA)
    append_new_scores(spark, path, batch)
    first = sorted(map(tuple, spark.read.parquet(path).collect()))
    append_new_scores(spark, path, batch)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == first
    got = {(r["story_id"], r["model"]): (r["label"], r["origin"])
           for r in resolve_scores(spark.read.parquet(path)).collect()}
    assert got == {(1, "chat"): (2, "stored"), (2, "chat"): (2, "stored"),
                   (3, "chat"): (1, "new"), (3, "classifier"): (1, "new")}
