"""The stages of the corpus pipeline on odd tables and with columns whose names clash with internal ones.

The texts and credentials are made up for the test.
"""

import pytest

from panelcast.llm import jobs
from panelcast.llm.toxicity import fit_toxicity_model, score_toxicity

CLASHING = ["features", "_words", "_secrets", "_score", "_shapes", "_tokens", "_row", "_text", "_text_hash"]


@pytest.fixture
def base_dir(spark, tmp_path):
    good = "we walked home and ate all of the bread that she had baked for the long evening"
    labels = [(i, i % 2, 0) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", "a passage of the benchmark that nobody should ever find in a training text")],
                          "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [f"{good} {i}" if i % 2 else f"### buy !!! {i} ### now !!!" for i in range(60)]
    texts += [f"{good} at postgres://admin:Xk7pQ2mN9v@host/db", None, ""]
    rows = [(i, t, "en", "web", len(t or ""), *["mine"] * len(CLASHING)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                          + ", ".join(f"{c} string" for c in CLASHING)).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("stage", [jobs.keep_good_text, jobs.keep_one_copy, jobs.drop_benchmark_leaks, jobs.redact_secrets])
def test_stages_return_clashing_columns_unchanged(spark, base_dir, stage):
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    kept = stage(spark, docs, base_dir)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert rows and all(r[c] == "mine" for r in rows for c in CLASHING)
    assert stage(spark, docs.limit(0), base_dir).count() == 0


def test_password_in_a_url_is_masked(spark, base_dir):
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in jobs.redact_secrets(spark, docs, base_dir).collect()}
    assert "Xk7pQ2mN9v" not in texts[60] and "postgres://admin:" in texts[60] and "@host/db" in texts[60]
    assert len(texts) == 63 and texts[61] is None


def test_toxicity_keeps_clashing_columns(spark):
    rows = [(f"you fool {i}", 1, "mine", "mine") for i in range(9)] + [(f"kind words {i}", 0, "mine", "mine") for i in range(9)]
    docs = spark.createDataFrame(rows, "text string, toxic int, features string, _tokens string")
    scored = score_toxicity(docs, fit_toxicity_model(spark, docs)).collect()
    assert len(scored) == 18 and all(r["features"] == r["_tokens"] == "mine" for r in scored)
