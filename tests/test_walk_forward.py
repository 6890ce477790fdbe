"""Forecasts that find a planted signal and never look ahead. The panels are made up for the test."""

import datetime as dt
import random

from panelcast.plans.walk_forward import walk_forward


def panel(spark, months=60, seed=1, changed_from=None):
    rng, other = random.Random(seed), random.Random(9)
    ends = [dt.date(2015 + (m + 1) // 12, (m + 1) % 12 + 1, 1) - dt.timedelta(1) for m in range(months)]
    targets = [rng.randrange(2) for _ in ends]
    rows = []
    for i, end in enumerate(ends):
        values = {f"noise{k}": rng.gauss(5, 2) if rng.random() > 0.05 else None for k in range(40)} | {"flat": 3.0}
        values["planted"] = float(targets[i + 1]) if i + 1 < months else 0.0
        if changed_from is not None and i >= changed_from:
            values = {k: v if v is None else other.gauss(0, 100) for k, v in values.items()}
        target = targets[i] if changed_from is None or i < changed_from else 1 - targets[i]
        rows += [(end, f, v, target) for f, v in values.items()]
    return spark.createDataFrame(rows, "month_end date, feature string, value double, target int")


def test_planted_signal_and_blocks(spark):
    got = sorted(tuple(r) for r in walk_forward(spark, panel(spark)).collect())
    assert len(got) == 12 and [r[2] for r in got] == [n for n in (47, 50, 53, 56) for _ in range(3)]
    assert sum(predicted == actual for *_, predicted, actual in got) >= 11
    assert all(train_to < month for month, train_to, *_ in got)


def test_the_future_changes_no_forecast(spark):
    before = {r["month_end"]: r["p"] for r in walk_forward(spark, panel(spark)).collect()}
    after = {r["month_end"]: r["p"] for r in walk_forward(spark, panel(spark, changed_from=51)).collect()}
    known = sorted(before)[:4]  # the fourth is forecast from the month before the first changed one
    assert [round(before[m], 9) for m in known] == [round(after[m], 9) for m in known]
    assert walk_forward(spark, panel(spark, months=1)).count() == 0
