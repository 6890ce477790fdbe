"""Sentiment from a ready model that is a table of word weights."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import argmax_label

#: Classes in the order of the logits.
CLASSES = ["neutral", "positive", "negative"]

#: Words of the default model, each with weight 1 for its class.
DEFAULT_WORDS = {
    "neutral": ["index", "inventory"],
    "positive": ["rose", "upgrade", "buyback", "dividend"],
    "negative": ["fell", "downgrade", "tariff"],
}


def default_weights(spark) -> DataFrame:
    """The default model as a table: ``word`` and a weight per class."""
    rows = [(word, *[float(c == own) for c in CLASSES]) for own, words in DEFAULT_WORDS.items() for word in words]
    return spark.createDataFrame(rows, "word string, " + ", ".join(f"{c} double" for c in CLASSES))


def word_weight_logits(texts: DataFrame, weights: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``logits`` and ``label`` of every text: per class, the summed weights of all its words.

    ``key`` identifies a row. Words are unbroken runs of Unicode letters, lower-cased;
    each occurrence counts, and words without a weight add nothing. Words meet the table in a join, so
    the model may have any size and only known words are shuffled. A text without
    known words, a null one included, has zeros and label 0.
    """
    words = texts.select(key, F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    sums = words.join(weights, "word").groupBy(key).agg(*[F.sum(c).alias(c) for c in CLASSES])
    logits = F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in CLASSES])
    return texts.select(key).join(sums, key, "left").select(key, logits.alias("logits")).withColumn("label", argmax_label(F.col("logits")))


def saved_model_logits(texts: DataFrame, path: str, key: str, text: str) -> DataFrame:
    """The same columns from a saved text pipeline, such as ``fit_text_classifier`` writes; nothing is fitted."""
    rows = texts.select(key, F.coalesce(text, F.lit("")).alias("text"))
    return PipelineModel.load(path).transform(rows).select(
        key, vector_to_array("rawPrediction").alias("logits"), F.col("prediction").cast("int").alias("label"))
