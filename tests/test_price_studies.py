"""Indicators, event reactions, the monthly backtest and sparse series, on small rows made for the test."""

import datetime as dt

from panelcast.operators import indicators as I
from panelcast.operators.backtest import best_fifth_backtest
from panelcast.operators.relational import drop_sparse_series

FIRST = dt.date(2024, 1, 1)
PRICES = "ticker string, day date, price double"


def test_indicators_read_only_the_past(spark):
    rows = [("A", FIRST + dt.timedelta(n), float(n * n % 7 + 1)) for n in range(30)] + [("B", FIRST, 5.0), ("B", FIRST + dt.timedelta(1), 5.0)]
    changed = [r if r[1] < FIRST + dt.timedelta(25) else (*r[:2], 99.0) for r in rows]
    until = lambda some: sorted(tuple(r) for r in I.price_indicators(spark.createDataFrame(some, PRICES)).where(f"day < '{FIRST + dt.timedelta(25)}'")
                                .fillna(-1.0).collect())
    got = until(rows)
    assert got == until(changed)
    assert got[-1] == ("B", FIRST + dt.timedelta(1), -1.0, -1.0, -1.0, 5.0, 5.0, -1.0)  # null, not NaN: nothing moved yet
    assert [r[2] > 0 for r in got if r[0] == "A"] == [False] * 19 + [True] * 6


def test_events_on_closed_days_count_on_the_next_one(spark):
    days = [("A", FIRST, 1.0), ("A", FIRST + dt.timedelta(3), 2.0), ("B", FIRST, 1.0), ("B", FIRST + dt.timedelta(3), 1.0)]
    events = [("split", "A", FIRST + dt.timedelta(1)), ("split", "A", FIRST + dt.timedelta(9)), ("split", "C", FIRST), ("split", "B", FIRST + dt.timedelta(3))]
    got = I.event_reaction(spark.createDataFrame(days, PRICES), spark.createDataFrame(events, "event_type string, ticker string, day date"))
    assert [tuple(r) for r in got.collect()] == [("split", 0, 2, 0.0, 0.0)]


def test_backtest_holds_the_best_fifth(spark):
    ends = [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    paths = {"A": [1.0, 2.0, 1.0], "B": [1.0, None, 3.0], "C": [0.0, 1.0, 1.0]}
    prices = [(t, m, p) for t, path in paths.items() for m, p in zip(ends, path)]
    scores = [(t, m, 1.0) for t in "ABC" for m in ends[:2]]
    got = best_fifth_backtest(spark.createDataFrame(prices, "ticker string, month_end date, price double"),
                              spark.createDataFrame(scores, "ticker string, month_end date, score double")).orderBy("month_end").collect()
    assert [tuple(r) for r in got] == [(ends[0], 2, ["A"], 1.0, 0.5, 2.0, 1.5, 0.0), (ends[1], 2, ["A"], -0.5, -0.25, 1.0, 1.125, -0.5)]


def test_sparse_series_go_whole(spark):
    rows = [("full", 1, 1.0), ("full", 2, 2.0), ("full", 2, None), ("half", 1, 1.0), ("half", 1, 1.0), ("half", 2, float("nan")), (None, 3, 1.0), ("full", None, 1.0)]
    long = spark.createDataFrame(rows, "s string, p int, v double")
    assert sorted(map(str, drop_sparse_series(long, "s", "p", "v", 0.4).collect())) == sorted(map(str, long.where("s = 'full' and p is not null").collect()))
    assert drop_sparse_series(long, "s", "p", "v", 0.5).count() == 6
    assert drop_sparse_series(long.limit(0), "s", "p", "v").count() == 0
