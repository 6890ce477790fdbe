"""The transform that separates the classes wins, on values made for the test."""

import datetime as dt

import numpy as np

from panelcast.plans.forecast_jobs import transform_scores


def test_the_only_separating_transform_wins(spark):
    rng = np.random.default_rng(5)
    rows = []
    for n in range(120):
        rises = int(rng.integers(0, 2))
        log = rng.uniform(0, 0.95) if rises else rng.uniform(1.05, 2)
        month = dt.date(2010 + n // 12, n % 12 + 1, 28)
        rows += [("even", month, float(np.exp(log * rng.choice([-1, 1]))), "train", rises), ("flat", month, 3.0, "train", rises)]
    rows.append(("none", rows[0][1], None, "train", rows[0][4]))
    panel = spark.createDataFrame(rows, "feature string, month_end date, value double, split string, target int")
    got = {(r["feature"], r["variant"]): r for r in transform_scores(spark, panel).collect()}
    even = {v: r["cv_auc"] for (f, v), r in got.items() if f == "even"}
    assert len(even) == 9 and even["box_cox"] > 0.98
    assert all(auc < even["box_cox"] for v, auc in even.items() if v != "box_cox"), even
    assert got["even", "box_cox"]["best"] and sum(r["best"] for (f, _), r in got.items() if f == "even") == 1
    assert got["flat", "raw"]["cv_auc"] == 0.5 and got["flat", "raw"]["best"]
