"""Walk-forward test of the monthly direction forecast: each model knows only what was known when it was fitted."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.models import positive_probability
from panelcast.operators.splits import split_counts
from panelcast.plans.panel_jobs import build_feature_table
from panelcast.session import materialize


def walk_forward(spark: SparkSession, panel: DataFrame, block: int = 3, test_size: float = 0.2, inputs: int = 10) -> DataFrame:
    """Forecast each test month's target from the month before, refitting every ``block`` months.

    ``panel`` has (month_end, feature, value, target). A block's model is fitted on the targets of all
    months before the block, from the panel's second month on. It uses the ``inputs`` features that
    correlate most with the target there, standardised with their past mean and deviation; a missing
    value counts as the past mean. The statistics of all features and blocks come from one grouped
    aggregate; only the chosen inputs of each block are laid out as vectors.

    Returns ``month_end``, ``train_to``, ``n_train``, ``p``, ``predicted``, ``actual``. No month without two
    months before it can be forecast; a panel without test months gives no rows.
    """
    months = sorted((r[0], r[1]) for r in panel.select("month_end", "target").distinct().collect())  # a calendar
    first_test = max(2, split_counts(len(months), test_size)[0])
    starts = list(range(first_test, len(months), block))
    if not starts:
        return spark.createDataFrame([], "month_end date, train_to date, n_train int, p double, predicted int, actual int")
    calendar = spark.createDataFrame([(i, months[i - 1][0], *months[i]) for i in range(1, len(months))],
                                     "i int, _before date, month_end date, actual int")
    rows = panel.select(F.col("month_end").alias("_before"), "feature", "value").join(F.broadcast(calendar), "_before")
    in_block = F.explode(F.filter(F.array(*[F.lit(s) for s in starts]), lambda s: F.col("i") < s + block))
    rows, _ = materialize(rows.select("i", "feature", "value", "actual", in_block.alias("block")), spark, "walk-forward")
    chosen = _best_inputs(rows.where(F.col("i") < F.col("block")), inputs)
    place = F.map_from_entries(F.collect_list(F.struct("place", "z")))
    scaled = rows.join(F.broadcast(chosen), ["block", "feature"]).withColumn("z", F.coalesce((F.col("value") - F.col("mean")) / F.col("sd"), F.lit(0.0)))
    laid_out = scaled.groupBy("block", "i", F.col("actual").cast("double").alias("label")).agg(place.alias("z"))
    vector = F.array(*[F.coalesce(F.try_element_at("z", F.lit(k)), F.lit(0.0)) for k in range(1, inputs + 1)])
    vectors, _ = materialize(laid_out.select("block", "i", "label", array_to_vector(vector).alias("features")), spark, "walk-vectors")
    forecasts = None
    for start in starts:  # a model for each few months of the calendar
        own = vectors.where(F.col("block") == start)
        model = LogisticRegression(regParam=0.02, elasticNetParam=0.5).fit(own.where(F.col("i") < start).orderBy("i").coalesce(1))
        p = model.transform(own.where(F.col("i") >= start)).select("i", F.lit(start).alias("block"), positive_probability().alias("p"))
        forecasts = p if forecasts is None else forecasts.unionByName(p)
    ends = F.element_at(F.array(*[F.lit(m) for m, _ in months]), F.col("block"))
    return forecasts.join(F.broadcast(calendar), "i").select(
        "month_end", ends.alias("train_to"), (F.col("block") - 1).alias("n_train"), "p",
        F.when(F.col("p") > 0.5, 1).otherwise(0).alias("predicted"), "actual")


def _best_inputs(past: DataFrame, inputs: int) -> DataFrame:
    """Per block, the features that correlate most with the target in its past, numbered from 1 (ties by name)."""
    known = F.when(F.col("value").isNotNull(), F.col("actual").cast("double"))
    stats = past.groupBy("block", "feature").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"), F.stddev_pop(known).alias("_y"),
        F.covar_pop("value", known).alias("_xy"), F.count("value").alias("_n"), F.count("*").alias("_all"))
    strength = F.abs(F.col("_xy")) / (F.col("sd") * F.col("_y")) * F.sqrt(F.col("_n") / F.col("_all"))
    usable = stats.where((F.col("sd") > 1e-12 * F.greatest(F.abs("mean"), F.lit(1e-300))) & (F.col("_y") > 0)).withColumn("r", F.round(strength, 9))
    ranked = usable.withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy(F.desc("r"), "feature")))
    return ranked.where(F.col("place") <= inputs).select("block", "feature", "mean", "sd", "place")


def walk_forward_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly direction forecast as it would have run: refit every three months on the past only."""
    return walk_forward(spark, build_feature_table(spark, base_dir))
