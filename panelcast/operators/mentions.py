"""Company names found in running text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Legal forms that texts leave out after a company's name.
LEGAL_FORMS = ["inc", "corp", "holdings", "group", "ltd", "s a"]


def words(text: Column) -> Column:
    """The runs of Unicode letters and decimal digits, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def company_names(instruments: DataFrame) -> DataFrame:
    """(ticker, name): each company's name as an array of words, without the legal forms at its end."""
    spaced = F.concat(F.lit(" "), F.array_join(words(F.col("name")), " "))
    short = F.regexp_replace(spaced, "(?:" + "|".join(f" {form}" for form in LEGAL_FORMS) + ")+$", "")
    return (instruments.where(F.col("ticker").isNotNull() & (short != ""))
            .select("ticker", F.split(F.ltrim(short), " ").alias("name")).distinct())


def name_mentions(articles: DataFrame, names: DataFrame) -> DataFrame:
    """How often each company's name occurs in the title and the body of each article.

    ``articles`` has (article_id, created, title, body), ``names`` is from ``company_names``. An occurrence inside that
    of a longer name does not count; tickers with equal names each get a row. Every position of a text is
    looked up by its word among the names' first words, so the work grows with the text, not with the number of names.
    """
    longest = names.agg(F.max(F.size("name"))).first()[0]
    known = names.select("name").distinct().withColumn("first", F.col("name")[0])
    parts = F.array(*[F.struct(F.lit(part).alias("part"), words(F.col(part)).alias("words")) for part in ("title", "body")])
    texts = articles.select("article_id", "created", F.inline(parts))
    starts = texts.select("article_id", "created", "part", F.inline(F.transform(
        "words", lambda word, at: F.struct(word.alias("first"), at.alias("at"), F.slice("words", at + 1, F.lit(longest or 1)).alias("next")))))
    found = (starts.join(known, "first").where(F.slice("next", F.lit(1), F.size("name")) == F.col("name"))
             .withColumn("end", F.col("at") + F.size("name")))
    earlier = Window.partitionBy("article_id", "part").orderBy("at", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    outer = found.withColumn("_reach", F.max("end").over(earlier)).where(F.col("_reach").isNull() | (F.col("_reach") < F.col("end")))
    counts = outer.groupBy("article_id", "created", "name").agg(
        *[F.count_if(F.col("part") == part).cast("int").alias(f"n_{part}") for part in ("title", "body")])
    return counts.join(names, "name").select("article_id", "ticker", "created", "n_title", "n_body")
