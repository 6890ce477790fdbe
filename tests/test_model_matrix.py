"""Steps of the model matrix on a small panel."""

import datetime
import random
import threading

import numpy as np
from pyspark.ml.classification import GBTClassifier
from panelcast.plans.forecast_jobs import PRESETS, gated_pairs, importance_ranking, predict_roster, reduce_families


def _panel(spark, features):
    months = [datetime.date(2000 + i // 12, i % 12 + 1, 28) for i in range(60)]
    rows = [(m, "train" if i < 50 else "test", i % 2, name, float(value(i))) for i, m in enumerate(months) for name, value in features.items()]
    return spark.createDataFrame(rows, "month_end date, split string, target int, feature string, value double")


def test_correlated_members_are_replaced_by_one_feature(spark):
    rng = random.Random(3)
    base, other = [rng.gauss(0, 1) for _ in range(60)], [rng.gauss(0, 1) for _ in range(60)]
    panel = _panel(spark, {"px_a": lambda i: base[i], "px_b": lambda i: 2 * base[i] + 0.01 * other[i],
                           "px_c": lambda i: -base[i] + 0.01 * other[i], "wx_a": lambda i: other[i]})
    reduced = reduce_families(spark, panel)
    names = {r[0] for r in reduced.select("feature").distinct().collect()}
    assert {"px_a", "wx_a"} < names and len(names) == 3 and names - {"px_a", "wx_a"} <= {"px_svd1", "px_cluster"}
    assert reduced.count() == 3 * 60


def test_a_formula_that_repeats_a_feature_and_adds_no_score_is_not_accepted(spark):
    rng = random.Random(4)
    noise = [rng.gauss(0, 1) for _ in range(60)]
    panel = _panel(spark, {"a": lambda i: i % 2 + 0.001 * noise[i], "b": lambda i: 0.001 * noise[-i]})
    found = gated_pairs(spark, panel)[0].collect()
    assert found and all(r["accepted"] == (r["max_abs_corr"] < 0.9) for r in found)


def _meet(monkeypatch, parties):
    """Boosted fits wait for each other, so they end only if ``parties`` of them run at the same time."""
    gate, fit = threading.Barrier(parties, timeout=60), GBTClassifier.fit

    def waiting(self, rows):
        gate.wait()
        return fit(self.setMaxIter(1), rows)

    monkeypatch.setattr(GBTClassifier, "fit", waiting)


def test_boosted_presets_are_fitted_side_by_side(spark, monkeypatch):
    _meet(monkeypatch, len(PRESETS))
    ranked = importance_ranking(spark, _panel(spark, {"a": lambda i: i % 2, "b": lambda i: i % 7}), n=1)
    assert {(r["preset"], r["feature"]) for r in ranked.collect()} == {(p, "a") for p in [*PRESETS, "union"]}


def test_roster_members_are_fitted_side_by_side(spark, monkeypatch):
    _meet(monkeypatch, len(PRESETS))
    matrix = _panel(spark, {"a": lambda i: i % 2, "b": lambda i: i % 7}).withColumnRenamed("target", "label")
    found = {(r["model"], r["month_end"]): r for r in predict_roster(spark, matrix).collect()}
    assert len(found) == 60 * 6 and all(0 <= r["p"] <= 1 for r in found.values())
