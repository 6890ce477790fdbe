"""Models and metrics on the vendor feed matrix.

The matrix has one row per feed item with a publish time, relevance and score:
features score, relevance and hour of day; label 1 for bullish entries; items
published before 2022 train, later ones test. Each job takes ``(spark, base_dir)``.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.dates import ntz_literal
from panelcast.operators import metrics as ME
from panelcast.operators import models as MO
from panelcast.operators.splits import hashed_folds
from panelcast.session import materialize, new_work_path
from panelcast.sources.feeds import BULLISH_LABELS, SENTIMENT_SCALE, flatten_feed
from panelcast.sources.tables import read_table

FEATURES = ["score", "relevance", "hour"]
TRAIN_BEFORE = dt.datetime(2022, 1, 1)


def feed_matrix(items: DataFrame) -> DataFrame:
    """Model rows from the flattened feed: features, bullish label, split and class index."""
    f = flatten_feed(items).where(F.col("published").isNotNull() & F.col("relevance").isNotNull()
                                  & F.col("score").isNotNull())
    return f.select(
        "item_id", "published", "source", "score", "relevance",
        F.hour("published").cast("double").alias("hour"),
        F.when(F.col("label").isin(BULLISH_LABELS), 1.0).otherwise(0.0).alias("label"),
        (F.array_position(F.array(*[F.lit(x) for x in SENTIMENT_SCALE]), F.col("label")) - 1)
        .cast("double").alias("label_class"),
        F.when(F.col("published") < ntz_literal(TRAIN_BEFORE), "train").otherwise("test").alias("split"))


def _matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    m, _ = materialize(feed_matrix(read_table(spark, base_dir, "feed_items")), spark, "feed_matrix")
    return MO.assembler(FEATURES).transform(m)


def _scored(model, test: DataFrame) -> DataFrame:
    out = model.transform(test).select("item_id", MO.positive_probability().alias("p"))
    return out.select("item_id", "p", F.when(F.col("p") > 0.5, 1).otherwise(0).alias("predicted"))


def feed_direction_classifier(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Boosted trees predicting a bullish entry; class-1 probabilities of the test items."""
    m = _matrix(spark, base_dir)
    model = MO.boosted_classifier(seed=seed).fit(m.where(F.col("split") == "train"))
    return _scored(model, m.where(F.col("split") == "test"))


def forest_classifier(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    m = _matrix(spark, base_dir)
    model = MO.forest_classifier(seed=seed).fit(m.where(F.col("split") == "train"))
    return _scored(model, m.where(F.col("split") == "test"))


def logistic_classifier(spark: SparkSession, base_dir: str, c: float = 1.0) -> DataFrame:
    m = _matrix(spark, base_dir)
    train = m.where(F.col("split") == "train")
    model = MO.logistic_classifier(train.count(), c=c).fit(train)
    return _scored(model, m.where(F.col("split") == "test"))


def svm_classifier(spark: SparkSession, base_dir: str, kernel: str = "linear") -> DataFrame:
    """Linear SVM on the raw, polynomial or random-feature map; margin is the decision value."""
    m, _ = materialize(feed_matrix(read_table(spark, base_dir, "feed_items")), spark, "feed_matrix")
    mapped, cols = MO.svm_features(m, FEATURES, kernel)
    model = MO.svm_pipeline(cols, kernel).fit(mapped.where(F.col("split") == "train"))
    out = model.transform(mapped.where(F.col("split") == "test"))
    return (out.select("item_id", vector_to_array(F.col("rawPrediction"))[1].alias("margin"))
               .select("item_id", "margin", F.when(F.col("margin") > 0, 1).otherwise(0).alias("predicted")))


def gaussian_nb(spark: SparkSession, base_dir: str) -> DataFrame:
    m = feed_matrix(read_table(spark, base_dir, "feed_items"))
    params = MO.gaussian_nb_fit(m.where(F.col("split") == "train"), FEATURES)
    p = MO.gaussian_nb_probability(params, FEATURES)
    return (m.where(F.col("split") == "test")
             .select("item_id", p.alias("p"))
             .select("item_id", "p", F.when(F.col("p") > 0.5, 1).otherwise(0).alias("predicted")))


def tree_regressors(spark: SparkSession, base_dir: str, model: str = "boosted") -> DataFrame:
    """Regress the sentiment score on relevance, hour and the label's class index."""
    m, _ = materialize(feed_matrix(read_table(spark, base_dir, "feed_items")), spark, "feed_matrix")
    m = MO.assembler(["relevance", "hour", "label_class"]).transform(m.withColumn("target", F.col("score")))
    fitted = MO.tree_regressor(model).fit(m.where(F.col("split") == "train"))
    return fitted.transform(m.where(F.col("split") == "test")).select("item_id", "prediction")


def neural_classifier(spark: SparkSession, base_dir: str, hidden: int = 64, seed: int = 42) -> DataFrame:
    m, _ = materialize(feed_matrix(read_table(spark, base_dir, "feed_items")), spark, "feed_matrix")
    m = MO.assembler(FEATURES, "raw").transform(m)
    model = MO.neural_classifier(len(FEATURES), hidden, seed).fit(m.where(F.col("split") == "train"))
    return _scored(model, m.where(F.col("split") == "test"))


def hyperparameter_search(spark: SparkSession, base_dir: str, draws: int | None = None,
                          seed: int = 42, k: int = 5) -> DataFrame:
    """Five-fold cross-validated AUC of forest settings over a grid (or ``draws`` random
    picks from it), the best refitted on all training rows and scored on test.

    Folds come from a seeded hash of the item id, so they are repeatable.
    """
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
    m = _matrix(spark, base_dir)
    train = hashed_folds(m.where(F.col("split") == "train"), "item_id", k, seed)
    rf = MO.forest_classifier(seed=seed, trees=50)
    grid = (ParamGridBuilder().addGrid(rf.maxDepth, [3, 5, 9]).addGrid(rf.numTrees, [20, 50])
            .addGrid(rf.minInstancesPerNode, [1, 4]).build())
    if draws is not None and draws < len(grid):
        grid = random.Random(seed).sample(grid, draws)
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    cv = CrossValidator(estimator=rf, estimatorParamMaps=grid, evaluator=ev, foldCol="fold", numFolds=k, parallelism=4,
                        seed=seed)
    fitted = cv.fit(train)
    best = int(max(range(len(grid)), key=lambda i: (fitted.avgMetrics[i], -i)))
    test_auc = ev.evaluate(fitted.bestModel.transform(m.where(F.col("split") == "test")))
    rows = []
    for i, pm in enumerate(grid):
        desc = ", ".join(f"{p.name}={v}" for p, v in sorted(pm.items(), key=lambda kv: kv[0].name))
        rows.append((i, desc, float(fitted.avgMetrics[i]), i == best, float(test_auc) if i == best else None))
    return spark.createDataFrame(rows, "candidate int, params string, cv_auc double, chosen boolean, test_auc double")


def model_roundtrip(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Fit the forest, save it, load it in a new session and score the test items with both."""
    m, mpath = materialize(feed_matrix(read_table(spark, base_dir, "feed_items")), spark, "feed_matrix")
    m = MO.assembler(FEATURES).transform(m)
    model = MO.forest_classifier(seed=seed).fit(m.where(F.col("split") == "train"))
    path = new_work_path(spark, "forest_model")
    model.write().overwrite().save(path)
    fresh = spark.newSession()
    loaded = RandomForestClassificationModel.read().session(fresh).load(path)
    test_fresh = MO.assembler(FEATURES).transform(fresh.read.parquet(mpath).where(F.col("split") == "test"))
    a = model.transform(m.where(F.col("split") == "test")).select("item_id", MO.positive_probability().alias("p_saved"))
    b = loaded.transform(test_fresh).select("item_id", MO.positive_probability().alias("p_loaded"))
    return a.join(b, "item_id")


def learning_curve(spark: SparkSession, base_dir: str, iterations: int = 60, seed: int = 42) -> DataFrame:
    """Training and validation log loss after each boosting iteration, and the best iteration.

    The last fifth of the training period (by publish time) is the validation set.
    """
    m = _matrix(spark, base_dir)
    train_all = m.where(F.col("split") == "train")
    ts = train_all.select(F.unix_micros(F.col("published").cast("timestamp")).alias("u"))
    c = ts.agg(F.percentile("u", 0.8)).first()[0]
    is_val = F.unix_micros(F.col("published").cast("timestamp")) > F.lit(c)
    tr = train_all.where(~is_val)
    va = train_all.where(is_val)
    model = MO.boosted_classifier(seed=seed, max_iter=iterations).fit(tr)
    tl = model.evaluateEachIteration(tr)
    vl = model.evaluateEachIteration(va)
    best = min(range(len(vl)), key=lambda i: (vl[i], i))
    rows = [(i + 1, float(tl[i]), float(vl[i]), i == best) for i in range(len(tl))]
    return spark.createDataFrame(rows, "iteration int, train_loss double, validation_loss double, best boolean")


# --- metrics on fixed scorers ------------------------------------------------------------

def _scored_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    f = flatten_feed(read_table(spark, base_dir, "feed_items"))
    return f.where(F.col("relevance").isNotNull() & F.col("score").isNotNull())


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: AUC of relevance against the label score > 0."""
    rows = _scored_rows(spark, base_dir).withColumn("y", F.when(F.col("score") > 0, 1).otherwise(0))
    return ME.roc_auc(rows, "relevance", "y", ["source"])


ROC_AUC_SQL = """
WITH d AS (SELECT DISTINCT * FROM feed_items WHERE len(ticker_sentiment) > 0),
f AS (SELECT item_id, arg_min_null(source, (coalesce(time_published, ''), source, title, summary, url)) AS source,
             arg_min_null(ticker_sentiment[1], (coalesce(time_published, ''), source, title, summary, url)) AS e
      FROM d GROUP BY item_id),
r AS (SELECT source,
             CASE WHEN regexp_matches(trim(e.relevance_score), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                  THEN CAST(trim(e.relevance_score) AS DOUBLE) END AS x,
             CASE WHEN regexp_matches(trim(e.ticker_sentiment_score), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
                  THEN CAST(trim(e.ticker_sentiment_score) AS DOUBLE) END AS s
      FROM f),
l AS (SELECT source, x, CASE WHEN s > 0 THEN 1 ELSE 0 END AS y FROM r WHERE x IS NOT NULL AND s IS NOT NULL),
pairs AS (SELECT p.source, sum(CASE WHEN p.x > n.x THEN 1.0 WHEN p.x = n.x THEN 0.5 ELSE 0.0 END) AS u
          FROM l p JOIN l n ON p.source = n.source AND p.y = 1 AND n.y = 0 GROUP BY 1),
c AS (SELECT source, sum(y) AS n_pos, count(*) - sum(y) AS n_neg FROM l GROUP BY 1)
SELECT source, CASE WHEN n_pos > 0 AND n_neg > 0 THEN u / (n_pos * n_neg) END AS auc,
       CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg
FROM c LEFT JOIN pairs USING (source)
"""


def prediction_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _scored_rows(spark, base_dir).select(
        "source", ((F.col("score") + 1) / 2).alias("p"),
        F.when(F.col("label").isin(BULLISH_LABELS), 1).otherwise(0).alias("y"))
    return ME.prediction_metrics(rows, "p", "y", ["source"]).select("source", "accuracy", "log_loss", "mse", "rmse")


_FLAT_SQL = """
  WITH d AS (SELECT DISTINCT * FROM feed_items WHERE len(ticker_sentiment) > 0),
  f AS (SELECT item_id,
               arg_min_null(time_published, (coalesce(time_published, ''), source, title, summary, url)) AS time_published,
               arg_min_null(source, (coalesce(time_published, ''), source, title, summary, url)) AS source,
               arg_min_null(ticker_sentiment[1], (coalesce(time_published, ''), source, title, summary, url)) AS e
        FROM d GROUP BY item_id)
  SELECT item_id, source,
         CASE WHEN regexp_matches(time_published, '^[0-9]{8}T[0-9]{6}$')
              THEN try_strptime(time_published, '%Y%m%dT%H%M%S') END AS published,
         CASE WHEN regexp_matches(trim(e.relevance_score), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
              THEN CAST(trim(e.relevance_score) AS DOUBLE) END AS relevance,
         CASE WHEN regexp_matches(trim(e.ticker_sentiment_score), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
              THEN CAST(trim(e.ticker_sentiment_score) AS DOUBLE) END AS score,
         e.ticker_sentiment_label AS label
  FROM f
"""

PREDICTION_METRICS_SQL = f"""
WITH f AS ({_FLAT_SQL}),
r AS (SELECT source, (score + 1) / 2 AS p, CASE WHEN label IN ('Somewhat-Bullish', 'Bullish') THEN 1 ELSE 0 END AS y
      FROM f WHERE relevance IS NOT NULL AND score IS NOT NULL)
SELECT source, avg(CASE WHEN (CASE WHEN p > 0.5 THEN 1 ELSE 0 END) = y THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(-(y * ln(least(greatest(p, 1e-15), 1 - 1e-15)) + (1 - y) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) AS log_loss,
       avg((p - y) * (p - y)) AS mse, sqrt(avg((p - y) * (p - y))) AS rmse
FROM r GROUP BY source
"""

BLEND_WEIGHTS = {"a": 3.0, "b": -2.0, "c": 1.0}


def fixed_scorer_predictions(rows: DataFrame) -> DataFrame:
    """Long predictions of three fixed scorers: a = relevance, b = (score + 1) / 2, c = 0.5."""
    arr = F.array(F.struct(F.lit("a").alias("model"), F.col("relevance").alias("p")),
                  F.struct(F.lit("b").alias("model"), ((F.col("score") + 1) / 2).alias("p")),
                  F.struct(F.lit("c").alias("model"), F.lit(0.5).alias("p")))
    keep = [c for c in rows.columns]
    return rows.select(*keep, F.explode(arr).alias("m")).select(*keep, "m.model", "m.p")


def weighted_blend(spark: SparkSession, base_dir: str) -> DataFrame:
    preds = fixed_scorer_predictions(_scored_rows(spark, base_dir).select("item_id", "relevance", "score"))
    return ME.weighted_blend(preds, BLEND_WEIGHTS)


WEIGHTED_BLEND_SQL = f"""
WITH f AS ({_FLAT_SQL})
SELECT item_id, (3 * relevance - 2 * ((score + 1) / 2) + 1 * 0.5) / 2.0 AS blend
FROM f WHERE relevance IS NOT NULL AND score IS NOT NULL
"""


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    m = feed_matrix(read_table(spark, base_dir, "feed_items"))
    preds = fixed_scorer_predictions(m.select("item_id", "relevance", "score", "label", "split"))
    return ME.leaderboard(preds.withColumn("label", F.col("label").cast("int")))


MODEL_LEADERBOARD_SQL = f"""
WITH f AS ({_FLAT_SQL}),
m AS (SELECT item_id, relevance, score, CASE WHEN label IN ('Somewhat-Bullish', 'Bullish') THEN 1 ELSE 0 END AS y,
             CASE WHEN published < TIMESTAMP '2022-01-01' THEN 'train' ELSE 'test' END AS split
      FROM f WHERE published IS NOT NULL AND relevance IS NOT NULL AND score IS NOT NULL),
p AS (SELECT item_id, y, split, unnest(['a', 'b', 'c']) AS model, unnest([relevance, (score + 1) / 2, 0.5]) AS p FROM m),
acc AS (SELECT model, avg(CASE WHEN split = 'train' THEN CASE WHEN (p > 0.5)::INT = y THEN 1.0 ELSE 0.0 END END) AS train_acc,
               avg(CASE WHEN split = 'test' THEN CASE WHEN (p > 0.5)::INT = y THEN 1.0 ELSE 0.0 END END) AS test_acc
        FROM p GROUP BY model),
t AS (SELECT * FROM p WHERE split = 'test'),
u AS (SELECT a.model, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS u
      FROM t a JOIN t b ON a.model = b.model AND a.y = 1 AND b.y = 0 GROUP BY 1),
c AS (SELECT model, sum(y) AS np, count(*) - sum(y) AS nn FROM t GROUP BY 1),
auc AS (SELECT model, CASE WHEN np > 0 AND nn > 0 THEN u / (np * nn) END AS test_auc FROM c LEFT JOIN u USING (model))
SELECT model, train_acc, test_acc, test_auc,
       CAST(row_number() OVER (ORDER BY test_acc DESC NULLS LAST, test_auc DESC NULLS LAST, model) AS INTEGER) AS rank
FROM acc LEFT JOIN auc USING (model)
"""

GAUSSIAN_NB_SQL = f"""
WITH f AS ({_FLAT_SQL}),
m AS (SELECT item_id, score, relevance, CAST(hour(published) AS DOUBLE) AS hour,
             CASE WHEN label IN ('Somewhat-Bullish', 'Bullish') THEN 1 ELSE 0 END AS y,
             published < TIMESTAMP '2022-01-01' AS is_train
      FROM f WHERE published IS NOT NULL AND relevance IS NOT NULL AND score IS NOT NULL),
tr AS (SELECT * FROM m WHERE is_train),
e AS (SELECT 1e-9 * greatest(var_pop(score), var_pop(relevance), var_pop(hour)) AS eps FROM tr),
k AS (SELECT y, count(*) / (SELECT count(*) FROM tr) AS prior,
             avg(score) AS ms, var_pop(score) + (SELECT eps FROM e) AS vs,
             avg(relevance) AS mr, var_pop(relevance) + (SELECT eps FROM e) AS vr,
             avg(hour) AS mh, var_pop(hour) + (SELECT eps FROM e) AS vh
      FROM tr GROUP BY y),
ll AS (SELECT item_id, k.y,
              ln(prior) - 0.5 * ln(2 * pi() * vs) - (score - ms) ^ 2 / (2 * vs)
                        - 0.5 * ln(2 * pi() * vr) - (relevance - mr) ^ 2 / (2 * vr)
                        - 0.5 * ln(2 * pi() * vh) - (hour - mh) ^ 2 / (2 * vh) AS l
       FROM m, k WHERE NOT m.is_train),
p AS (SELECT item_id, 1 / (1 + exp(max(l) FILTER (WHERE y = 0) - max(l) FILTER (WHERE y = 1))) AS p FROM ll GROUP BY 1)
SELECT item_id, p, CAST(CASE WHEN p > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted FROM p
"""

