"""Feed-matrix models recover the planted bullish signal and survive save and load."""

import pytest
from pyspark.sql import functions as F
from panelcast.plans import feed_model_jobs as J
from panelcast.sources.tables import read_table


@pytest.fixture(scope="module")
def truth(spark, sf_dir):
    m = J.feed_matrix(read_table(spark, sf_dir, "feed_items"))
    return m.where(F.col("split") == "test").select("item_id", "label", "score")


def test_tree_regressors(spark, sf_dir, truth):
    for kind in ("boosted", "forest"):
        j = J.tree_regressors(spark, sf_dir, kind).join(truth, "item_id")
        rmse, sd = j.select(F.sqrt(F.avg((F.col("prediction") - F.col("score")) ** 2)), F.stddev_pop("score")).first()
        assert rmse < 0.6 * sd


def test_roundtrip_exact(spark, sf_dir, truth):
    out = J.model_roundtrip(spark, sf_dir)
    assert out.count() == truth.count()
    assert out.where(F.col("p_saved") != F.col("p_loaded")).count() == 0


def test_learning_curve_best_is_min(spark, sf_dir):
    rows = J.learning_curve(spark, sf_dir, iterations=20).orderBy("iteration").collect()
    assert len(rows) == 20
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["validation_loss"] == min(r["validation_loss"] for r in rows)
