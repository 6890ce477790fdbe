"""Corpus jobs: each takes ``(spark, base_dir)`` with the landed tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import (binary_codes, decontamination, jaccard_join, language_id, packing, quality_classifier, quality_rules,
                           secret_scan, sharding, toxicity, url_templates)
from panelcast.llm.sampling import broadcast_if_small, labelled_texts
from panelcast.session import materialize

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Rated documents that the classifiers learn from, at most about so many.
LABELLED = 20_000
END_OF_TEXT = 2


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _part(key: str, parts: int) -> Column:
    """Which of ``parts`` folds a row is in, by the checksum of its key."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(parts)), F.lit(0))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule measures and verdict of every document."""
    return quality_rules.quality_verdicts(_table(spark, base_dir, "documents"))


def url_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every crawled URL."""
    return url_templates.url_verdicts(_table(spark, base_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = _table(spark, base_dir, "documents")
    held_out = _part("doc_id", 3) == 1
    model = language_id.fit_language_model(docs.filter(~held_out))
    return language_id.predict_language(spark, docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every credential found in a document, with its neighbouring words and probability."""
    return _secrets(spark, _table(spark, base_dir, "documents"), "doc_id")


def _secrets(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    found, _ = materialize(secret_scan.secret_candidates(docs, key), spark, "candidates")
    forest = secret_scan.fit_secret_forest(secret_scan.label_by_evidence(found))
    return secret_scan.confirmed_secrets(found, forest)


def document_shards(spark: SparkSession, base_dir: str, shards: int = 8) -> DataFrame:
    """Balanced contiguous shards of all documents by bytes."""
    placed = sharding.balanced_shards(spark, _table(spark, base_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, up to small edits."""
    return decontamination.benchmark_hits(spark, _table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def _graded(labels: DataFrame) -> DataFrame:
    """Grades for training use: 0 poor text, 1 good text with toxic language, 2 good and civil text."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade")).dropna()


def _rated(docs: DataFrame, labels: DataFrame) -> DataFrame:
    model = quality_classifier.fit_quality_model(labelled_texts(docs, _graded(labels), LABELLED), grades=3)
    return quality_classifier.rate_quality(docs, model)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade of every document, the probability of each grade or better, and whether to keep it."""
    rated = _rated(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))
    return rated.select("doc_id", "expected_grade", "tail_1", "tail_2", (F.col("tail_1") >= 0.5).alias("kept"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_mixture(spark, _table(spark, base_dir, "documents"), tokenizer_file(), end_id=END_OF_TEXT).drop("ids")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out from learning."""
    docs = _table(spark, base_dir, "documents")
    held_out = _part("doc_id", 5) == 0
    labels = _table(spark, base_dir, "labels").select("doc_id", "toxic").dropna().filter(~held_out)
    model = toxicity.fit_toxicity_model(spark, labelled_texts(docs, labels, LABELLED))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return jaccard_join.near_duplicate_groups(spark, _table(spark, base_dir, "documents"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return binary_codes.nearest_vectors(spark, _table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def keep_good_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the classifier rates as poor text."""
    return _rated(docs, _table(spark, base_dir, "labels")).filter("tail_1 >= 0.5").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that repeat an id are one document if their texts are equal. Rows without an id stay.
    """
    groups, _ = materialize(jaccard_join.near_duplicate_groups(spark, docs), spark, "groups")
    later = groups.filter("component_id < doc_id").select("doc_id").distinct()
    kept = docs.join(broadcast_if_small(later), "doc_id", "left_anti")
    repeated = groups.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id")
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    repeated = broadcast_if_small(repeated)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_benchmarks(spark, docs, _table(spark, base_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays.

    Findings are joined back by a hash of the text, so null and repeated ids do no harm. Other columns stay,
    whatever their names.
    """
    own = F.xxhash64("text")
    found = _secrets(spark, docs.select(own.alias("_text_hash"), "text"), "_text_hash")
    secrets, _ = materialize(found.groupBy("_text_hash").agg(F.collect_set("candidate").alias("_secrets")), spark, "secrets")
    secrets = broadcast_if_small(secrets, 20_000_000, F.length(F.concat_ws(" ", "_secrets")) + 16)
    rows = docs.select(F.struct("*").alias("_row"), own.alias("_text_hash")).join(secrets, "_text_hash", "left")
    unchanged = F.col("_secrets").isNull()
    clean = F.when(unchanged, F.col("_row.text")).otherwise(secret_scan.redact(F.col("_row.text"), F.col("_secrets")))
    columns = {c: F.col("_row")[c] for c in docs.columns} | {"text": clean}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(unchanged, F.col("_row.n_chars")).otherwise(F.length(clean).cast("long"))
    return rows.select(*[column.alias(name) for name, column in columns.items()])


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences, token ids included."""
    return packing.pack_mixture(spark, docs, tokenizer_file(), end_id=END_OF_TEXT)
