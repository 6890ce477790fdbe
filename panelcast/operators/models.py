"""Model fitting on DataFrames with MLlib, plus closed-form models as aggregates.

Estimators run their passes on the executors; only fitted parameters reach the
driver. Probabilities are returned in long form (key, p) so that models can be
blended, scored and compared with grouped aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import (GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, RandomForestClassifier)
from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assembler(cols: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep")


def positive_probability(col: str = "probability") -> Column:
    """Class-1 probability from an MLlib probability vector."""
    return vector_to_array(F.col(col))[1]


def boosted_classifier(seed: int = 42, max_iter: int = 50, max_depth: int = 4, step: float = 0.1,
                       subsample: float = 1.0, feature_subset: str = "all",
                       validation_col: str | None = None) -> GBTClassifier:
    gbt = GBTClassifier(featuresCol="features", labelCol="label", seed=seed, maxIter=max_iter,
                        maxDepth=max_depth, stepSize=step, subsamplingRate=subsample,
                        featureSubsetStrategy=feature_subset)
    if validation_col:
        gbt.setValidationIndicatorCol(validation_col)
    return gbt


def forest_classifier(seed: int = 42, trees: int = 500, depth: int = 9, min_leaf: int = 4) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="features", labelCol="label", seed=seed, numTrees=trees,
                                  maxDepth=depth, minInstancesPerNode=min_leaf)


def logistic_classifier(n_train: int, c: float = 1.0, l1_ratio: float = 0.0,
                        weight_col: str | None = None) -> LogisticRegression:
    """Logistic regression with the penalty of inverse strength C on the summed loss:
    MLlib averages the loss, so regParam = 1 / (C * n). Features are not standardised."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / (c * max(n_train, 1)),
                            elasticNetParam=l1_ratio, standardization=False, maxIter=200, tol=1e-9)
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Per-row weight n / (2 * n_class), as for balanced class weights."""
    counts = df.groupBy(label).agg(F.count("*").alias("nc"))
    total = df.count()
    return df.join(counts, label).withColumn("weight", F.lit(total) / (2 * F.col("nc"))).drop("nc")


def svm_features(df: DataFrame, cols: Sequence[str], kernel: str = "linear", degree: int = 3,
                 gamma: float | None = None, components: int = 200, seed: int = 42) -> tuple[DataFrame, list[str]]:
    """Kernel feature map: the raw columns (linear), their polynomial expansion, or
    random Fourier features (RBF) / random tanh features (sigmoid), Rahimi and Recht (2007).

    The random projection is a small fixed matrix (components x features) drawn from
    the seed, applied as column expressions.
    """
    cols = list(cols)
    if kernel in ("linear", "poly"):
        return df, cols
    rng = np.random.default_rng(seed)
    g = gamma if gamma is not None else 1.0 / len(cols)
    if kernel == "rbf":
        w = rng.normal(0.0, math.sqrt(2 * g), size=(components, len(cols)))
        b = rng.uniform(0, 2 * math.pi, size=components)
        feats = [F.lit(math.sqrt(2.0 / components)) *
                 F.cos(sum(F.lit(float(w[i, j])) * F.col(c) for j, c in enumerate(cols)) + F.lit(float(b[i])))
                 for i in range(components)]
    elif kernel == "sigmoid":
        w = rng.normal(0.0, math.sqrt(g), size=(components, len(cols)))
        feats = [F.tanh(sum(F.lit(float(w[i, j])) * F.col(c) for j, c in enumerate(cols)))
                 for i in range(components)]
    else:
        raise ValueError(kernel)
    names = [f"k{i}" for i in range(components)]
    return df.select("*", *[f.alias(n) for f, n in zip(feats, names)]), names


def svm_pipeline(cols: Sequence[str], kernel: str = "linear", degree: int = 3, reg: float = 0.01) -> Pipeline:
    stages = [assembler(cols, "raw")]
    if kernel == "poly":
        stages.append(PolynomialExpansion(inputCol="raw", outputCol="poly", degree=degree))
        stages.append(StandardScaler(inputCol="poly", outputCol="features", withMean=True, withStd=True))
    else:
        stages.append(StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True))
    stages.append(LinearSVC(featuresCol="features", labelCol="label", regParam=reg, maxIter=200))
    return Pipeline(stages=stages)


def neural_classifier(n_features: int, hidden: int = 64, seed: int = 42, max_iter: int = 300) -> Pipeline:
    """One hidden layer and a two-way softmax output (equivalent to one sigmoid unit),
    trained on standardised features."""
    return Pipeline(stages=[
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        MultilayerPerceptronClassifier(featuresCol="features", labelCol="label",
                                       layers=[n_features, hidden, 2], seed=seed, maxIter=max_iter),
    ])


def tree_regressor(kind: str = "boosted", seed: int = 42):
    if kind == "boosted":
        return GBTRegressor(featuresCol="features", labelCol="target", seed=seed, maxIter=100, maxDepth=4)
    if kind == "forest":
        return RandomForestRegressor(featuresCol="features", labelCol="target", seed=seed, numTrees=200, maxDepth=8)
    raise ValueError(kind)


# --- Gaussian naive Bayes as aggregates -------------------------------------------------

def gaussian_nb_fit(train: DataFrame, cols: Sequence[str], label: str = "label",
                    smoothing: float = 1e-9) -> dict:
    """Class priors, per-class means and population variances, each variance plus
    ``smoothing`` times the largest feature variance over all training rows."""
    cols = list(cols)
    overall = train.agg(*[F.var_pop(c).alias(c) for c in cols]).first()
    eps = smoothing * max(float(overall[c] or 0.0) for c in cols)
    rows = (train.groupBy(label)
                 .agg(F.count("*").alias("n"), *[F.avg(c).alias("mu_" + c) for c in cols],
                      *[F.var_pop(c).alias("var_" + c) for c in cols]).collect())
    total = sum(r["n"] for r in rows)
    params = {}
    for r in rows:
        params[int(r[label])] = {
            "prior": r["n"] / total,
            "mu": [float(r["mu_" + c]) for c in cols],
            "var": [float(r["var_" + c]) + eps for c in cols],
        }
    return params


def gaussian_nb_probability(params: dict, cols: Sequence[str]) -> Column:
    """Posterior probability of class 1 under independent normal features."""
    def loglik(k: int) -> Column:
        p = params[k]
        out = F.lit(math.log(p["prior"]))
        for c, mu, var in zip(cols, p["mu"], p["var"]):
            out = out - F.lit(0.5 * math.log(2 * math.pi * var)) - (F.col(c) - F.lit(mu)) ** 2 / F.lit(2 * var)
        return out
    if 1 not in params:
        return F.lit(0.0)
    if 0 not in params:
        return F.lit(1.0)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(loglik(0) - loglik(1)))

