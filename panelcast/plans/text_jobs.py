"""Jobs over whole article texts: sentiment from a supplied model, and a panel that carries the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.word_weights import default_weights, saved_model_logits, word_weight_logits
from panelcast.plans import panels as P
from panelcast.plans import sentiment as S
from panelcast.session import materialize, new_work_path
from panelcast.sources import news
from panelcast.sources.tables import read_table


def word_weight_sentiment(spark: SparkSession, base_dir: str, column: str = "body", weights: DataFrame | None = None,
                          model_path: str | None = None) -> DataFrame:
    """Label every article with a ready three-class model: a table of word weights, or a saved pipeline.

    Stories with several tickers are one article; their text is cleaned and read once.
    """
    articles = news.tagged_articles(read_table(spark, base_dir, "stories")).where(F.size("tickers") > 0)
    texts, _ = materialize(articles.select("article_id", F.col(column).alias("text")), spark, "texts")
    if model_path:
        return saved_model_logits(texts, model_path, "article_id", "text")
    # Written, the table has a known size: a small one is sent to the words, which then need no shuffle.
    weights, _ = materialize(default_weights(spark) if weights is None else weights, spark, "word-weights")
    return word_weight_logits(texts, weights, "article_id", "text")


def align_texts(texts: DataFrame, target: DataFrame, max_null_share: float = 0.2) -> DataFrame:
    """(month_end, feature, text, target) on the target months, without features whose texts are too sparse.

    ``texts`` has one row per feature and month. Empty texts count as missing. Features
    are chosen from counts alone, and each text is then shuffled once.
    """
    months = target.select("month_end", "target").distinct()
    n = months.count()
    held = texts.where(F.col("text") != "").join(F.broadcast(months.select("month_end")), "month_end")
    kept = held.groupBy("feature").agg(F.count("*").alias("n")).where((n - F.col("n")) / F.lit(n) <= max_null_share)
    calendar = F.array(*[F.struct(F.lit(r[0]).alias("month_end"), F.lit(r[1]).alias("target")) for r in months.collect()])
    spine = kept.select("feature", F.explode(calendar).alias("m")).select("feature", "m.*")
    return spine.join(held, ["feature", "month_end"], "left").select("month_end", "feature", "text", "target")


def text_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly panel with each ticker's latest article text in place of its sentiment, in long form.

    Written twice: long, which is returned, and wide in blocks of columns.
    """
    def t(name: str) -> DataFrame:
        return read_table(spark, base_dir, name)

    target, _ = materialize(P.target_table(t("price_sheet")), spark, "target")
    no_sentiment = spark.createDataFrame([], "ticker string, month_end date, sentiment double")
    numbers = P.feature_rows(P.market_panel(t("price_bars"), t("instruments")), P.macro_panel(t("observations"), t("series_catalog")),
                             no_sentiment, P.weather_panel(t("weather_readings")))
    last = S.monthly_last_text(news.articles(t("stories")))
    texts, _ = materialize(last.select(F.concat(F.lit("tx_"), "ticker").alias("feature"), "month_end", F.col("body").alias("text")), spark, "texts")
    panel = (P.align_features(numbers, target).withColumn("text", F.lit(None).cast("string"))
             .unionByName(align_texts(texts, target).withColumn("value", F.lit(None).cast("double"))))
    panel, _ = materialize(panel.select("month_end", "feature", "value", "text", "target"), spark, "text-panel")
    write_wide(panel, new_work_path(spark, "text-panel-wide"))
    return panel


def write_wide(panel: DataFrame, path: str, columns: int = 200) -> list[str]:
    """Write the panel with one row per month and one column per feature; returns the tables' paths.

    Number features become doubles and text features strings. A table holds at most
    ``columns`` features beside ``month_end`` and ``target``, so a panel may have any number of
    features; tables join on ``month_end``. A panel without a ``text`` column has numbers only.
    """
    is_text = F.max(F.col("text").isNotNull()) if "text" in panel.columns else F.lit(False)
    features = sorted((bool(r["is_text"]), r["feature"]) for r in panel.groupBy("feature").agg(is_text.alias("is_text")).collect())
    paths = []
    for at in range(0, len(features), columns):
        own = features[at:at + columns]
        cells = [F.max(F.when(F.col("feature") == name, F.col("text" if text else "value"))).alias(name) for text, name in own]
        paths.append(f"{path}/block-{at // columns:05d}")
        (panel.where(F.col("feature").isin([name for _, name in own])).groupBy("month_end", "target").agg(*cells)
         .orderBy("month_end").write.parquet(paths[-1]))
    return paths
