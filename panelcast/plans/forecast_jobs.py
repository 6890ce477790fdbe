"""Monthly direction forecast: candidate scoring, selection, the model matrix, the model
roster, blending and the run log.

The panel has one row per (feature, month). Features are scored as rows of
candidate tables; the chosen features are assembled into vectors only at the end.
Each job takes ``(spark, base_dir)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import (GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators import ensemble as EN
from panelcast.operators import features as FE
from panelcast.operators import impute as IM
from panelcast.operators import selection as SE
from panelcast.operators.metrics import leaderboard, top_k, weighted_blend
from panelcast.operators.splits import chronological_split, contiguous_folds
from panelcast.operators.stats import column_profile, pairwise_correlations
from panelcast.plans.feature_jobs import panel_with_splits
from panelcast.plans.feed_model_jobs import feed_matrix, fixed_scorer_predictions
from panelcast.session import materialize, new_work_path, shared_dir, side_by_side
from panelcast.sources.tables import read_table

TRANSFORM_ORDER = ["raw", "log1p", "sqrt", "log1p_sqrt", "pow_0.25", "pow_2", "box_cox", "yeo_johnson", "combined"]


def _train_folds(panel: DataFrame, k: int = 5) -> DataFrame:
    train = panel.where(F.col("split") == "train")
    folds = contiguous_folds(train, "month_end", k)
    return train.join(folds, "month_end")


def univariate_cv_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-fold AUC of a one-feature classifier of the target, for every panel feature."""
    rows = _train_folds(panel_with_splits(spark, base_dir)).select(
        F.col("feature").alias("candidate"), "value", F.col("target").alias("label"), "fold")
    return SE.univariate_cv_auc(rows).withColumnRenamed("candidate", "feature")


def best_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature, the variant that tells rising from falling months best, see ``transform_scores``."""
    return transform_scores(spark, panel_with_splits(spark, base_dir))


def transform_scores(spark: SparkSession, panel: DataFrame) -> DataFrame:
    """Cross-validated AUC of nine variants of each feature: raw, five closed-form transforms, Box-Cox, Yeo-Johnson
    and the first singular direction of those eight. The best is marked, the others are unimportant.
    Features that never change while training have no Box-Cox or Yeo-Johnson variant."""
    named = lambda df, name: df.select("feature", "month_end", name.alias("variant"), "value")
    parts = [named(panel, F.lit("raw")), named(FE.transform_bank(panel), F.col("transform")),
             *[named(FE.power_transform(panel, family), F.lit(family)) for family in ("box_cox", "yeo_johnson")]]
    single, _ = materialize(reduce(DataFrame.unionByName, parts), spark, "variants")
    months = panel.select("month_end", "split").distinct()
    combined = FE.combined_variant(single.join(months, "month_end")).select("feature", "month_end", F.lit("combined").alias("variant"), "value")
    labels = _train_folds(panel).select("month_end", "target", "fold").distinct()
    rows = single.unionByName(combined).join(labels, "month_end").select(
        F.struct("feature", "variant").alias("candidate"), "value", F.col("target").alias("label"), "fold")
    ids = rows.withColumn("candidate", F.to_json("candidate"))
    fields = F.from_json("candidate", "feature string, variant string")
    scored = SE.gaussian_cv_auc(ids).select(fields.alias("c"), "cv_auc").select("c.*", "cv_auc")
    order = F.array_position(F.array(*[F.lit(v) for v in TRANSFORM_ORDER]), F.col("variant"))
    best = SE.best_per_group(scored.withColumn("o", order), "feature", "cv_auc", "o")
    return best.select("feature", "variant", "cv_auc", "best", (~F.col("best")).alias("unimportant"))


def interaction_search(spark: SparkSession, base_dir: str, best_score: float | None = None,
                       max_corr: float = 0.9) -> DataFrame:
    """The gated pairwise formula of each continuous feature, see ``gated_pairs``."""
    return gated_pairs(spark, panel_with_splits(spark, base_dir), best_score, max_corr)[0]


def gated_pairs(spark: SparkSession, panel: DataFrame, best_score: float | None = None,
                max_corr: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """For each continuous feature, the best pairwise formula with a later feature by
    cross-validated AUC, accepted when its largest |r| with the base features is below
    ``max_corr`` or its AUC beats ``best_score`` (by default the best AUC of a single
    feature), and never when |r| = 1. Also returns the values (name, month_end, value) of all formulas."""
    if best_score is None:
        single = _train_folds(panel).select(F.col("feature").alias("candidate"), "value", F.col("target").alias("label"), "fold")
        best_score = SE.univariate_cv_auc(single).agg(F.max("cv_auc")).first()[0] or 0.0
    continuous = column_profile(panel.where(F.col("split") == "train")).where("continuous").select("feature")
    pairs = FE.pairwise_candidates(panel).join(continuous.withColumnRenamed("feature", "a"), "a", "left_semi")
    pairs, _ = materialize(pairs, spark, "pairs")
    labels = _train_folds(panel).select("month_end", "target", "fold").distinct()
    rows = pairs.join(labels, "month_end").select(
        F.struct("name", "a", "op").alias("candidate"), "value", F.col("target").alias("label"), "fold")
    scored = SE.univariate_cv_auc(rows).select(F.col("candidate.name").alias("candidate"), "candidate.a", "candidate.op", "cv_auc")
    scored, _ = materialize(scored, spark, "pair-scores")
    best = SE.best_per_group(scored, "a", "cv_auc", "candidate").where("best").drop("best")
    train_months = panel.where(F.col("split") == "train").select("month_end").distinct()
    cand_series = (pairs.join(best.select(F.col("candidate").alias("name")), "name", "left_semi")
                        .join(train_months, "month_end", "left_semi")
                        .select(F.col("name").alias("candidate"), "month_end", "value"))
    base = panel.where(F.col("split") == "train").select("feature", "month_end", "value")
    corr = SE.max_abs_correlation(cand_series, base)
    out = best.join(corr, "candidate", "left")
    r = F.coalesce(F.col("max_abs_corr"), F.lit(0.0))
    accept = ((r < max_corr) | (F.col("cv_auc") > best_score)) & (F.round(r, 12) != 1.0)
    return out.select(F.col("a").alias("feature"), F.col("candidate").alias("name"), "op", "cv_auc",
                      "max_abs_corr", accept.alias("accepted")), pairs.select("name", "month_end", "value")


def correlated_family_reduce(spark: SparkSession, base_dir: str, threshold: float = 0.95) -> DataFrame:
    """In each feature family (name prefix) of more than two members, the members correlated
    above ``threshold`` with an earlier member; when there are two or more, a rank-1
    projection and a cluster label of them are built and the best of the two by CV AUC
    is chosen. Returns (family, feature, role, cv_auc, chosen)."""
    return family_choices(spark, panel_with_splits(spark, base_dir), threshold)[0]


def reduce_families(spark: SparkSession, panel: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``panel`` with the correlated members of each family replaced by the chosen, scaled feature."""
    choices, values = family_choices(spark, panel, threshold)
    choices, _ = materialize(choices, spark, "families")
    months = panel.select("month_end", "split", "target").distinct()
    added = (values.join(choices.where("chosen").select("feature"), "feature", "left_semi").join(months, "month_end")
             .select("month_end", "split", "target", "feature", "value"))
    added = FE.standard_scale(added).select("month_end", "split", "target", "feature", F.col("scaled").alias("value"))
    kept = panel.join(choices.where("role = 'member'").select("feature"), "feature", "left_anti")
    return kept.select(*added.columns).unionByName(added)


def family_choices(spark: SparkSession, panel: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The rows of ``correlated_family_reduce`` for ``panel``, and the values (feature, month_end, value) of the
    features built."""
    fam = F.regexp_extract("feature", r"^([^_]+)_", 1)
    train = panel.where(F.col("split") == "train").withColumn("family", fam)
    sizes = train.groupBy("family").agg(F.count_distinct("feature").alias("n")).where(F.col("n") > 2)
    corr = pairwise_correlations(train.join(sizes, "family", "left_semi"), target=None)
    corr = corr.where((F.regexp_extract("a", r"^([^_]+)_", 1) == F.regexp_extract("b", r"^([^_]+)_", 1))
                      & (F.abs("r") > threshold))
    members = corr.select(F.col("b").alias("feature")).distinct().withColumn("family", fam).collect()
    by_family: dict[str, list[str]] = {}
    for row in members:
        by_family.setdefault(row["family"], []).append(row["feature"])
    schema = "family string, feature string, role string, cv_auc double, chosen boolean"
    out = spark.createDataFrame([], schema)
    values = spark.createDataFrame([], "feature string, month_end date, value double")
    labels = _train_folds(panel).select("month_end", "target", "fold").distinct()
    for family, names in sorted(by_family.items()):
        if len(names) < 2:
            continue
        proj, _ = FE.rank1_projection(panel, names)
        clus = IM.cluster_feature(panel, names).select("month_end", F.col("cluster").cast("double").alias("value"))
        cands = (proj.select(F.lit(f"{family}_svd1").alias("candidate"), "month_end", "value")
                 .unionByName(clus.select(F.lit(f"{family}_cluster").alias("candidate"), "month_end", "value")))
        values = values.unionByName(cands.withColumnRenamed("candidate", "feature"))
        rows = cands.join(labels, "month_end").select("candidate", "value",
                                                                   F.col("target").alias("label"), "fold")
        sc = SE.univariate_cv_auc(rows)
        sc = SE.best_per_group(sc.withColumn("family", F.lit(family)), "family", "cv_auc", "candidate")
        added = sc.select("family", F.col("candidate").alias("feature"),
                          F.when(F.col("candidate").endswith("svd1"), "projection").otherwise("cluster").alias("role"),
                          "cv_auc", F.col("best").alias("chosen"))
        mem = spark.createDataFrame([(family, n, "member", None, False) for n in sorted(names)], schema)
        out = out.unionByName(mem).unionByName(added)
    return out, values


PRESETS = {
    "gbt_shallow": dict(maxDepth=3, stepSize=0.1, maxIter=50),
    "gbt_deep": dict(maxDepth=5, stepSize=0.05, maxIter=80, subsamplingRate=0.8),
    "gbt_stump": dict(maxDepth=2, stepSize=0.2, maxIter=40, featureSubsetStrategy="sqrt"),
}


def _filled(panel: DataFrame) -> DataFrame:
    """Missing cells replaced by the feature's training mean."""
    mu = panel.where((F.col("split") == "train") & F.col("value").isNotNull()).groupBy("feature").agg(
        F.avg("value").alias("mu"))
    return panel.join(mu, "feature", "left").withColumn("value", F.coalesce("value", "mu", F.lit(0.0))).drop("mu")


def importance_ranking(spark: SparkSession, panel: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """Top ``n`` features by boosted-tree importance for each preset (fitted on the first
    80% of training months, AUC on the rest) and their distinct union."""
    names = sorted(r[0] for r in panel.select("feature").distinct().collect())
    wide = SE.wide_vectors(_filled(panel), names, fill=0.0).withColumn("label", F.col("target").cast("double"))
    train = wide.where(F.col("split") == "train")
    fit_split = chronological_split(train, "month_end", 0.2)
    train = train.join(fit_split.withColumnRenamed("split", "part"), "month_end")
    train, _ = materialize(train, spark, "importance_train")
    fit, hold = train.where(F.col("part") == "train"), train.where(F.col("part") == "test")
    ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    rows = []
    presets = [GBTClassifier(featuresCol="features", labelCol="label", seed=seed, **params) for params in PRESETS.values()]
    for preset, model in zip(PRESETS, side_by_side(spark, lambda estimator: estimator.fit(fit), presets)):
        try:
            auc = float(ev.evaluate(model.transform(hold))) if not hold.isEmpty() else None
        except Exception:
            auc = None
        imp = model.featureImportances.toArray()
        for i, name in enumerate(names):
            rows.append((preset, name, float(imp[i]), auc))
    ranked = top_k(spark.createDataFrame(rows, "preset string, feature string, importance double, holdout_auc double"),
                   "importance", "feature", n, ["preset"])
    union = (ranked.groupBy("feature").agg(F.max("importance").alias("importance"))
                   .select(F.lit("union").alias("preset"), "feature", "importance",
                           F.lit(None).cast("double").alias("holdout_auc")))
    union = top_k(union, "importance", "feature", 3 * n)
    return ranked.unionByName(union).select("preset", "rank", "feature", "importance", "holdout_auc")


def importance_select(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return importance_ranking(spark, panel_with_splits(spark, base_dir), n)


def iterative_impute(spark: SparkSession, base_dir: str, rounds: int = 3) -> DataFrame:
    """Panel with missing cells filled by rounds of per-feature forest regression."""
    return IM.iterative_impute(spark, panel_with_splits(spark, base_dir), rounds=rounds)


def cluster_feature(spark: SparkSession, base_dir: str, prefix: str = "px_", k: int = 10) -> DataFrame:
    """k-means label (k = 10) of the standardised price features, per month."""
    panel = panel_with_splits(spark, base_dir)
    names = [r[0] for r in panel.select("feature").where(F.col("feature").startswith(prefix)).distinct().collect()]
    return IM.cluster_feature(panel, names, k)


def with_horizon(panel: DataFrame, horizon: int = 0) -> DataFrame:
    """Label each month with the target ``horizon`` months later (0: the same month, as the
    index is built from that month's prices). Months without a label are dropped; the
    window runs over the distinct months only."""
    if horizon == 0:
        return panel
    months = panel.select("month_end", "target").distinct()
    led = months.withColumn("target", F.lead("target", horizon).over(Window.orderBy("month_end")))
    return (panel.drop("target").join(led, "month_end")
                 .where(F.col("target").isNotNull()))


def build_model_matrix(spark: SparkSession, base_dir: str, val: bool = False, rounds: int = 2,
                       n_select: int = 10, horizon: int = 0) -> DataFrame:
    """Label, split, impute, generate, scale, reduce, de-duplicate and select: the long model matrix
    (month_end, split, label, feature, value)."""
    panel = panel_with_splits(spark, base_dir, val=val)
    panel = with_horizon(panel, horizon)
    labels = panel.select("month_end", "split", "target").distinct()
    imputed = IM.iterative_impute(spark, panel, rounds=rounds).join(labels, "month_end")
    imputed, _ = materialize(imputed.select("month_end", "split", "target", "feature", "value"), spark, "imputed")
    # Generate: the accepted pairwise formula of each continuous feature.
    found, values = gated_pairs(spark, imputed)
    found, _ = materialize(found, spark, "pair-choices")
    generated = (values.join(found.where("accepted").select("name"), "name", "left_semi").join(labels, "month_end")
                 .select("month_end", "split", "target", F.col("name").alias("feature"), "value"))
    allf = imputed.unionByName(generated)
    scaled = FE.standard_scale(allf).select("month_end", "split", "target", "feature", F.col("scaled").alias("value"))
    scaled, _ = materialize(scaled, spark, "scaled")
    scaled, _ = materialize(reduce_families(spark, scaled), spark, "reduced")
    dups = FE.duplicate_features(scaled)
    kept = scaled.join(dups.select("feature"), "feature", "left_anti")
    chosen = importance_ranking(spark, kept, n_select).where(F.col("preset") == "union").select("feature")
    out = kept.join(chosen, "feature", "left_semi").select(
        "month_end", "split", F.col("target").cast("int").alias("label"), "feature", "value")
    out, _ = materialize(out, spark, "model_matrix")
    return out


def model_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_model_matrix(spark, base_dir)


def roster(n_train: int, seed: int = 42) -> dict:
    """The named model roster: three boosted presets, a forest, logistic regression and a
    small neural network."""
    models = {name: GBTClassifier(featuresCol="features", labelCol="label", seed=seed, **p)
              for name, p in PRESETS.items()}
    models["forest"] = RandomForestClassifier(featuresCol="features", labelCol="label", seed=seed, numTrees=200,
                                              maxDepth=6, minInstancesPerNode=2)
    models["logistic"] = LogisticRegression(featuresCol="features", labelCol="label",
                                            regParam=1.0 / max(n_train, 1), standardization=True)
    return models


def predict_roster(spark: SparkSession, matrix: DataFrame, seed: int = 42) -> DataFrame:
    """Fit every roster model on the training months and collect class-1 probabilities
    for all months: (month_end, split, label, model, p)."""
    names = sorted(r[0] for r in matrix.select("feature").distinct().collect())
    wide = SE.wide_vectors(matrix.withColumnRenamed("label", "target"), names, fill=0.0) \
        .withColumn("label", F.col("target").cast("double"))
    wide, _ = materialize(wide, spark, "roster_input")
    train = wide.where(F.col("split") == "train")
    scaler = StandardScaler(inputCol="features", outputCol="z", withMean=True, withStd=True).fit(train)
    scaled = scaler.transform(wide).drop("features").withColumnRenamed("z", "features")
    neural = MultilayerPerceptronClassifier(featuresCol="features", labelCol="label", layers=[len(names), 16, 2],
                                            seed=seed, maxIter=200)
    members = [(name, est, wide) for name, est in roster(train.count(), seed).items()] + [("neural", neural, scaled)]

    def predict(member: tuple) -> DataFrame:
        name, estimator, rows = member
        return estimator.fit(rows.where(F.col("split") == "train")).transform(rows).select(
            "month_end", "split", F.col("label").cast("int").alias("label"), F.lit(name).alias("model"),
            vector_to_array("probability")[1].alias("p"))

    res = reduce(DataFrame.unionByName, side_by_side(spark, predict, members))
    res, _ = materialize(res, spark, "roster_predictions")
    return res


def roster_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return predict_roster(spark, build_model_matrix(spark, base_dir))


# --- blending on the feed -------------------------------------------------------------------

def _feed_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    m = feed_matrix(read_table(spark, base_dir, "feed_items"))
    return fixed_scorer_predictions(m.select("item_id", "relevance", "score", "label", "split")) \
        .withColumn("label", F.col("label").cast("int"))


def blend_weight_search(spark: SparkSession, base_dir: str, trials_per_round: int = 200, rounds: int = 4) -> DataFrame:
    """Weights of the three fixed feed scorers that maximise AUC on the training items."""
    preds = _feed_predictions(spark, base_dir).where(F.col("split") == "train")
    return EN.blend_weight_search(preds, ["a", "b", "c"], trials_per_round=trials_per_round, rounds=rounds)


def blend_member_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return EN.member_importance(blend_weight_search(spark, base_dir), ["a", "b", "c"])


def run_log_path(spark: SparkSession) -> str:
    """The run log of all runs that share this work folder."""
    return f"{shared_dir(spark)}/run-log"


def run_log_append(spark: SparkSession, base_dir: str, log_path: str | None = None) -> DataFrame:
    """Log the feed leaderboard as one run (models, metrics per split, features) and return the log.

    The log lasts from run to run, so each run gets the next id.
    """
    board = leaderboard(_feed_predictions(spark, base_dir))
    metrics = board.select("model", F.explode(F.array(
        F.struct(F.lit("train").alias("split"), F.lit("accuracy").alias("metric"), F.col("train_acc").alias("value")),
        F.struct(F.lit("test").alias("split"), F.lit("accuracy").alias("metric"), F.col("test_acc").alias("value")),
        F.struct(F.lit("test").alias("split"), F.lit("roc_auc").alias("metric"), F.col("test_auc").alias("value")))
    ).alias("m")).select("model", "m.*")
    path = log_path or run_log_path(spark)
    EN.append_run(spark, path, ["a", "b", "c"], metrics, ["score", "relevance", "hour"])
    return spark.read.schema(EN.RUN_LOG_SCHEMA).parquet(path)


def direction_forecast(spark: SparkSession, base_dir: str, trials_per_round: int = 100, rounds: int = 3) -> DataFrame:
    """End to end, from each month's features to the next month's target: model matrix with a validation split, roster fits, blend weights searched
    on validation months, blended test probabilities; the leaderboard and a run record are
    written to the shared folder. Returns (month_end, p, predicted, label) for test months."""
    matrix = build_model_matrix(spark, base_dir, val=True, horizon=1)
    preds = predict_roster(spark, matrix)
    models = sorted(r[0] for r in preds.select("model").distinct().collect())
    val = preds.where(F.col("split") == "validation").withColumnRenamed("month_end", "item_id")
    trials = EN.blend_weight_search(val, models, trials_per_round=trials_per_round, rounds=rounds)
    best = trials.where(F.col("auc").isNotNull()).orderBy(F.desc("auc"), "trial").first()
    weights = {m: (best[f"w_{m}"] if best else 1.0) for m in models}
    blend = weighted_blend(preds, weights, key="month_end").join(
        preds.select("month_end", "split", "label").distinct(), "month_end")
    board_in = preds.unionByName(blend.select("month_end", "split", "label", F.lit("blend").alias("model"),
                                              F.col("blend").alias("p")))
    board = leaderboard(board_in.where(F.col("split") != "validation"))
    board.write.mode("overwrite").parquet(new_work_path(spark, "leaderboard"))
    metrics = board.select("model", F.lit("test").alias("split"), F.lit("accuracy").alias("metric"),
                           F.col("test_acc").alias("value"))
    feats = sorted(r[0] for r in matrix.select("feature").distinct().collect())
    EN.append_run(spark, run_log_path(spark), models, metrics, feats)
    test = blend.where(F.col("split") == "test")
    return test.select("month_end", F.col("blend").alias("p"),
                       F.when(F.col("blend") > 0.5, 1).otherwise(0).alias("predicted"), "label")
