"""Word-weight sentiment against a plain count, and the panel that carries texts."""

import re

from panelcast.operators.scoring import fit_text_classifier
from panelcast.plans import text_jobs as J
from panelcast.plans.panel_jobs import feature_table
from panelcast.session import new_work_path


def test_a_saved_model_works_in_place_of_the_table(spark, sf_dir):
    path = new_work_path(spark, "model")
    fit_text_classifier(spark.createDataFrame([("prices rose", 1), ("prices fell", 2), ("an index", 0)] * 3, "text string, label int"), path)
    got = J.word_weight_sentiment(spark, sf_dir, "title", model_path=path)
    assert got.columns == ["article_id", "logits", "label"] and {len(r["logits"]) for r in got.collect()} == {3}


def test_wide_tables_hold_every_cell(spark):
    rows = [(m, f, None if f[0] == "t" else float(m), "body" if f[0] == "t" else None, m % 2) for m in range(3) for f in ("a", "b", "t1", "t2", "c")]
    panel = spark.createDataFrame(rows, "month_end int, feature string, value double, text string, target int")
    paths = J.write_wide(panel, new_work_path(spark, "wide"), columns=2)
    tables = [spark.read.parquet(p) for p in paths]
    assert [t.columns[2:] for t in tables] == [["a", "b"], ["c", "t1"], ["t2"]]
    assert [tuple(r) for r in tables[1].orderBy("month_end").collect()] == [(m, m % 2, float(m), "body") for m in range(3)]


def test_words_meet_the_default_model_without_a_shuffle(spark, sf_dir):
    plan = J.word_weight_sentiment(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [word" in plan and "SortMergeJoin [word" not in plan
