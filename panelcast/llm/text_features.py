"""Shared pieces of the linear text classifiers."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def fit_through_origin(rows: DataFrame, strength: float, sparsity: float = 0.0,
                       weight: str | None = None, rounds: int = 40) -> LogisticRegressionModel:
    """Logistic regression of ``label`` on ``features`` without a free intercept.

    ``sparsity`` is the share of the penalty that sets weak weights to zero.
    Constant terms are features of their own, so some rows can leave them out. ``rows``
    is a bounded sample: four partitions hold it and keep every round a single stage.
    """
    model = LogisticRegression(featuresCol="features", labelCol="label", fitIntercept=False, standardization=False,
                               regParam=strength, elasticNetParam=sparsity, maxIter=rounds, tol=1e-5)
    return (model.setWeightCol(weight) if weight else model).fit(rows.coalesce(4))


def margin(model: LogisticRegressionModel, rows: DataFrame, name: str) -> DataFrame:
    """Add the linear score of ``features`` as column ``name``."""
    model = model.copy().setPredictionCol("").setProbabilityCol("").setRawPredictionCol("_raw")
    return model.transform(rows).withColumn(name, F.element_at(vector_to_array("_raw"), 2)).drop("_raw")


def logistic(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))
