"""Text quality by ordinal regression on graded ratings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.sampling import bounded_sample
from panelcast.llm.text_features import fit_through_origin, logistic, margin

#: Patterns and their replacements that turn a text into word shapes, in this order.
SHAPES = [
    (r"(?<!\S)(\S++)(?:\s+\1){4}(?!\S)", "$1 =="),
    (r"\p{Lu}{2,}", "A"),
    (r"\p{Ll}{5,}", "a"),
    (r"[0-9]+", "9"),
    (r"([^\p{L}\p{N}\s]+)", " $1 "),
]


@dataclass
class QualityModel:
    """Shared hashed-text weights and one threshold per step between grades, in rising order."""

    weights: LogisticRegressionModel | None
    thresholds: list[float]
    buckets: int


def _hashed(docs: DataFrame, text: str, buckets: int) -> DataFrame:
    """Add ``_text_vector``: which hashed word shapes and signs the whole text holds.

    A shape keeps words of up to four small letters and abbreviates longer ones, runs of
    capitals and runs of digits. Runs of other signs are tokens of their own, and so is
    the mark ``==`` for a word that stands five times in a row.
    """
    shaped = F.coalesce(F.col(text), F.lit(""))
    for run, sign in SHAPES:
        shaped = F.regexp_replace(shaped, run, sign)
    shapes = docs.withColumn("_shapes", F.split(shaped, r"\s+"))
    return HashingTF(inputCol="_shapes", outputCol="_text_vector", numFeatures=buckets, binary=True).transform(shapes).drop("_shapes")


def fit_quality_model(rated: DataFrame, grades: int, text: str = "text", grade: str = "grade", max_rows: int = 20_000,
                      buckets: int = 1 << 13, strength: float = 1e-4) -> QualityModel:
    """Fit P(grade > k) = logistic(weights . text - threshold k) for every step k at once.

    Each rated text gives one row per step, labelled by whether its grade lies above it;
    the text weights are shared and only a step indicator tells the rows apart, so one
    logistic regression fits the weights and all thresholds. Uses whole texts of about
    ``max_rows`` rated rows, chosen by hash; rows with a null text or grade are skipped. With no
    rated rows every text gets the middle of the scale.
    """
    rows = rated.select(F.col(text).alias("_text"), F.col(grade).cast("int").alias("_grade")).dropna()
    rows = bounded_sample(rows, ["_text"], max_rows)
    steps = grades - 1
    if rows.isEmpty():
        return QualityModel(None, [0.0] * steps, buckets)
    step = F.explode(F.sequence(F.lit(0), F.lit(steps - 1)))
    stacked = _hashed(rows, "_text", buckets).select("_text_vector", "_grade", step.alias("_step"))
    marks = [F.when(F.col("_step") == k, 1.0).otherwise(0.0).alias(f"_at{k}") for k in range(steps)]
    stacked = stacked.select("_text_vector", (F.col("_grade") > F.col("_step")).cast("double").alias("label"), *marks)
    joined = VectorAssembler(inputCols=["_text_vector", *[f"_at{k}" for k in range(steps)]], outputCol="features")
    fitted = fit_through_origin(joined.transform(stacked).select("features", "label"), strength, sparsity=1.0)
    return QualityModel(fitted, sorted(-float(x) for x in fitted.coefficients.toArray()[buckets:]), buckets)


def rate_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``tail_1`` .. ``tail_n``, the probability of each grade or a better one.

    All rows and columns of ``docs`` stay, whatever their names (columns of these names are replaced). A null text is
    rated as an empty one; repeated rows are all rated; an empty table stays empty.
    """
    steps = len(model.thresholds)
    added = ["expected_grade", *[f"tail_{k}" for k in range(1, steps + 1)]]
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(F.struct(*kept).alias("_row"), F.col(text).alias("_text"))
    if model.weights is None:
        scored = rows.select("_row", F.lit(0.0).alias("_score"))
    else:
        marked = _hashed(rows, "_text", model.buckets).withColumns({f"_at{k}": F.lit(0.0) for k in range(steps)})
        joined = VectorAssembler(inputCols=["_text_vector", *[f"_at{k}" for k in range(steps)]], outputCol="features")
        scored = margin(model.weights, joined.transform(marked), "_score").select("_row", "_score")
    tails = [logistic(F.col("_score") - t) for t in model.thresholds]
    return scored.select("_row.*", sum(tails, F.lit(0.0)).alias(added[0]), *[t.alias(n) for t, n in zip(tails, added[1:])])
