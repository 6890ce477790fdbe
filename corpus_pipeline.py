"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import jobs
from panelcast.session import new_work_path

STAGES = [
    ("quality", jobs.keep_good_text),
    ("near_duplicates", jobs.keep_one_copy),
    ("decontamination", jobs.drop_benchmark_leaks),
    ("secrets", jobs.redact_secrets),
    ("packing", jobs.pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_path(spark, f"corpus-{name}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
