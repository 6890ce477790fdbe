"""Text scoring: a trainable three-class classifier and a prompted scorer with retries.

Scores use one scale: 0 negative, 1 neutral, 2 positive. A scorer that uses
another order declares a mapping onto it.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import ship_package

MAX_TRIES = 5


# --- trainable classifier ----------------------------------------------------------------

def text_classifier_pipeline(num_features: int = 1 << 18) -> Pipeline:
    """Tokenise the whole text, hash, weight by IDF, multinomial logistic.

    Hash buckets that never vary would get coefficient 0. They are left out before the fit, whose
    every step passes a number per bucket and class from each task to the driver.
    """
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+", minTokenLength=2),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="weighted", minDocFreq=2),
        VarianceThresholdSelector(featuresCol="weighted", outputCol="features", varianceThreshold=0.0),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           regParam=0.01, maxIter=100),
    ])


def fit_text_classifier(labelled: DataFrame, path: str) -> PipelineModel:
    """Fit on (text, label) rows and save the pipeline to ``path``."""
    model = text_classifier_pipeline().fit(
        labelled.where(F.col("text").isNotNull()).withColumn("label", F.col("label").cast("double")))
    model.write().overwrite().save(path)
    return model


def classify_texts(df: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Label each non-missing text with the saved model.

    The model is loaded once on the driver and shipped to each executor once as
    part of the plan, then applied to every row inside the JVM.
    """
    model = PipelineModel.load(model_path)
    rows = df.where(F.col(text_col).isNotNull()).withColumnRenamed(text_col, "text")
    out = model.transform(rows)
    keep = [c for c in df.columns if c != text_col]
    return out.select(*keep, F.col("prediction").cast("int").alias("label"),
                      F.array_max(vector_to_array("probability")).alias("confidence"))


# --- prompted scorer ----------------------------------------------------------------------

_VALID = re.compile(r"^0*[0-2]$")


def parse_reply(reply: str | None) -> int | None:
    """0, 1 or 2 when the trimmed reply is a sign-free integer literal of that value."""
    if reply is None:
        return None
    t = reply.strip()
    return int(t) if _VALID.match(t) else None


def ask_with_retries(ask: Callable[[str, str], str], ticker: str, text: str,
                     max_tries: int = MAX_TRIES, backoff: float = 0.0) -> tuple[int | None, int, str]:
    """Call ``ask`` until it gives a valid reply, up to ``max_tries`` times.

    Returns (label, attempts, status). A timeout gives no label at once; any valid
    reply is accepted, the last try included.
    """
    for attempt in range(1, max_tries + 1):
        try:
            label = parse_reply(ask(ticker, text))
        except TimeoutError:
            return None, attempt, "timeout"
        except Exception:
            label = None
        if label is not None:
            return label, attempt, "ok"
        if backoff:
            time.sleep(backoff * attempt)
    return None, max_tries, "invalid"


def prompted_scores(pairs: DataFrame, ask: Callable[[str, str], str], partitions: int | None = None,
                    max_tries: int = MAX_TRIES) -> DataFrame:
    """Score distinct (ticker, article_id, text) pairs with a caller's chat function.

    ``ask`` gets the whole text; a service with an input limit has to split it there.

    Runs in ``mapInPandas`` so calls are made on the executors; the partition
    count bounds how many calls run at once. Because a retried task repeats its
    calls, callers should write the result before reusing it.
    """
    ship_package(pairs.sparkSession)
    pairs = pairs.select("ticker", "article_id", "text")
    pairs = pairs.dropDuplicates(["ticker", "article_id"])
    if partitions:
        pairs = pairs.repartition(partitions, "ticker", "article_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = [ask_with_retries(ask, t, x, max_tries) for t, x in zip(pdf["ticker"], pdf["text"])]
            yield pd.DataFrame({
                "ticker": pdf["ticker"], "article_id": pdf["article_id"],
                "label": pd.array([r[0] for r in results], dtype="Int32"),
                "attempts": pd.array([r[1] for r in results], dtype="Int32"),
                "status": [r[2] for r in results],
            })
    return pairs.mapInPandas(run, "ticker string, article_id bigint, label int, attempts int, status string")


# Cue words of the offline keyword responder, each with the direction it signals.
KEYWORD_CUES: Mapping[str, int] = {
    "upgrade": 1, "rose": 1, "buyback": 1, "dividend": 1,
    "downgrade": -1, "fell": -1, "tariff": -1,
}


def keyword_responder(ticker: str, text: str) -> str:
    """Offline stand-in for a chat model: '2' if positive cues outnumber negative ones,
    '0' if the reverse, else '1'. Deterministic, for runs without a chat service."""
    words = re.findall(r"[a-z]+", (text or "").lower())
    score = sum(KEYWORD_CUES.get(w, 0) for w in words)
    return "2" if score > 0 else "0" if score < 0 else "1"
