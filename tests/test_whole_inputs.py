"""Jobs keep every row and read every text to its end."""

import pytest
from pyspark.sql import functions as F

from panelcast.functions.numeric import parse_decimal
from panelcast.functions.text import decode_entities
from panelcast.operators.relational import global_row_number
from panelcast.operators.scoring import fit_text_classifier, classify_texts, keyword_responder, prompted_scores
from panelcast.session import new_work_path
from panelcast.sources.files import read_csv, write_table


def test_every_rank_occurs_once_in_two_million_rows(spark):
    rows = spark.range(2_000_000).select(F.xxhash64("id").alias("value"), "id").repartition(16)
    ranked = global_row_number(rows, ["value", "id"])
    assert ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (
        2_000_000, 2_000_000, 1, 2_000_000)


def test_last_word_of_a_long_text_decides_the_prompted_score(spark):
    pairs = spark.createDataFrame([("T", 1, "filler " * 3000 + "upgrade"), ("T", 2, "filler " * 3000 + "fell")],
                                  "ticker string, article_id bigint, text string")
    got = {r["article_id"]: r["label"] for r in prompted_scores(pairs, keyword_responder).collect()}
    assert got == {1: 2, 2: 0}


def test_last_word_of_a_long_text_decides_the_classifier(spark):
    texts = [(w, float(label)) for label, w in enumerate(["awful", "plain", "superb"]) for _ in range(8)]
    rows = spark.createDataFrame([("filler " * 400 + w, label) for w, label in texts], "text string, label double")
    path = new_work_path(spark, "classifier")
    fit_text_classifier(rows.union(spark.createDataFrame([("other words", 1.0)], rows.schema)), path)
    assert classify_texts(rows.drop("label"), path).filter("label = 0").count() == 8


def test_character_references(spark):
    text = "&rsquo;&#8217;&#x2019; &eacute; &amp;lt; &#38;gt; &lt; &unknown; &#0; &#9999999; &#128512;"
    got = spark.createDataFrame([(text,), (None,)], "t string").select(decode_entities(F.col("t"))).collect()
    assert [r[0] for r in got] == ["’’’ é &lt; &gt; < &unknown; &#0; &#9999999; 😀", None]


def test_numbers_with_exponents(spark):
    rows = spark.createDataFrame([("5e-05",), (" 1.5 ",), (".",), ("e5",), ("NaN",)], "t string")
    assert [r[0] for r in rows.select(parse_decimal(F.col("t"))).collect()] == [5e-05, 1.5, None, None, None]


def test_csv_keeps_outer_spaces(spark):
    rows = spark.createDataFrame([("  a ", 1), ("b", 2)], "name string, n int")
    path = new_work_path(spark, "csv")
    write_table(rows, path, "csv")
    assert sorted(r["name"] for r in read_csv(spark, path, "name string, n int").collect()) == ["  a ", "b"]
