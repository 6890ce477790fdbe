"""Toxicity scores that do not depend on which group of people a text mentions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.sampling import bounded_sample
from panelcast.llm.text_features import fit_through_origin, logistic, margin

#: Sets of terms that can stand for one another in a neutral sentence.
IDENTITY_TERMS = [
    ["women", "men"],
    ["woman", "man"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino", "arab"],
    ["gay", "straight", "lesbian", "bisexual", "transgender"],
    ["immigrants", "refugees", "natives"],
    ["deaf", "blind", "disabled"],
]


@dataclass
class ToxicityModel:
    """A vocabulary and one weight per word; the last feature is constant."""

    words: CountVectorizerModel | None
    weights: LogisticRegressionModel | None


def _worded(rows: DataFrame, text: str) -> DataFrame:
    whole = F.lower(F.coalesce(F.col(text), F.lit("")))
    return rows.withColumn("_tokens", F.split(whole, r"[^\p{L}']+"))


def fit_toxicity_model(spark: SparkSession, labelled: DataFrame, text: str = "text", label: str = "toxic",
                       identities: list[list[str]] | None = None, penalty: float = 1.0, max_rows: int = 20_000,
                       max_words: int = 20_000, min_texts: int = 3, strength: float = 1e-5) -> ToxicityModel:
    """Logistic regression on the words of a text, with score changes between counterfactuals penalised.

    In every labelled text each identity term is swapped for each other term of its set.
    The features of the two texts differ by one word out and one word in, so the score
    change is the model's score of that difference. Each kind of swap enters the fit as
    the difference with both labels: log(1 + e^d) + log(1 + e^-d) is least at d = 0 and
    grows with the change either way. It weighs ``penalty`` times the number of texts it is found in.

    Uses whole texts of about ``max_rows`` labelled rows chosen by hash, and the ``max_words``
    commonest words found in at least ``min_texts`` of them. Rows with a null text or label are skipped. If there are no rows, or none with any such
    word, the model scores every text 0.
    """
    rows = labelled.select(F.col(text).alias("_text"), F.col(label).cast("double").alias("label")).dropna()
    rows = _worded(bounded_sample(rows, ["_text"], max_rows), "_text").select("_tokens", "label")
    common = (rows.select(F.explode(F.array_distinct("_tokens")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
              .filter(F.col("n") >= min_texts).orderBy(F.desc("n"), "word").limit(max_words).collect())
    if not common:
        return ToxicityModel(None, None)
    words = CountVectorizerModel.from_vocabulary([r["word"] for r in common], "_tokens", "_counts").setBinary(True)
    real = _with_constant(words.transform(rows)).select("features", "label", F.lit(1.0).alias("weight"))
    swaps = _swaps(spark, rows, words.vocabulary, IDENTITY_TERMS if identities is None else identities, penalty)
    return ToxicityModel(words, fit_through_origin(real.unionByName(swaps) if swaps else real, strength, sparsity=1.0, weight="weight"))


def _with_constant(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=["_counts", "_one"], outputCol="features").transform(rows.withColumn("_one", F.lit(1.0)))


def _swaps(spark: SparkSession, rows: DataFrame, vocabulary: list[str], identities: list[list[str]],
           penalty: float) -> DataFrame | None:
    """One difference vector per kind of swap, with both labels; their number depends on the term list alone."""
    place = {w: i for i, w in enumerate(vocabulary)}
    terms = sorted({t for group in identities for t in group})
    counts = {r["term"]: r["count"] for r in rows.select(
        F.explode(F.array_intersect("_tokens", F.lit(terms))).alias("term")).groupBy("term").count().collect()} if terms else {}
    made = []
    for group in identities:
        for old in group:
            for new in group:
                ends = {place[w]: sign for w, sign in ((old, -1.0), (new, 1.0)) if w in place}
                if old != new and ends and counts.get(old):
                    change = Vectors.sparse(len(vocabulary) + 1, ends)
                    made += [(change, value, penalty * counts[old]) for value in (0.0, 1.0)]
    return spark.createDataFrame(made, ["features", "label", "weight"]) if made else None


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) for every whole text; other columns stay, whatever their names.

    Only the words decide. A null text scores as an empty one; repeated rows score alike; an empty table stays empty.
    """
    kept = [c for c in docs.columns if c != "score"]
    if model.weights is None:
        return docs.select(*kept, F.lit(0.0).alias("score"))
    rows = docs.select(F.struct(*kept).alias("_row"), F.col(text).alias("_text"))
    ready = _with_constant(model.words.transform(_worded(rows, "_text")))
    return margin(model.weights, ready, "_score").select("_row.*", logistic(F.col("_score")).alias("score"))
