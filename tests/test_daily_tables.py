"""Values placed on trading days, and series as known at the time, on small rows made for the test."""

import datetime as dt

import numpy as np

from panelcast.operators import trading_days as T
from panelcast.operators.releases import known_at_month_ends


def day(n):
    return dt.date(2024, 1, n)


def prices(spark, rows):
    return spark.createDataFrame(rows, "ticker string, day date, price double")


def test_weekend_news_counts_on_monday(spark):
    days = prices(spark, [("A", day(5), 10.0), ("A", day(8), 11.0), ("A", day(9), 0.0), ("A", day(10), 5.0), ("B", day(8), 1.0)])
    labels = [("A", day(6), 2), ("A", day(7), 1), ("A", day(8), 0), ("A", day(4), 2), ("A", day(11), 2), ("C", day(8), 2), ("B", day(8), 1)]
    got = T.direction_table(days, spark.createDataFrame(labels, "ticker string, created date, label int"))
    rows = {(r["ticker"], r["day"]): (r["change"] and round(r["change"], 9), r["n_scores"], r["sentiment"], r["target"]) for r in got.collect()}
    assert rows == {("A", day(5)): (None, 0, None, 1), ("A", day(8)): (0.1, 3, 1.0, 0), ("A", day(9)): (-1.0, 0, None, 1),
                    ("A", day(10)): (None, 0, None, None), ("B", day(8)): (None, 1, 1.0, None)}


def test_later_days_change_only_the_target(spark):
    rows = [("A", day(n), float(n * n % 7 + 1)) for n in range(1, 20)]
    labels = spark.createDataFrame([("A", day(n), n % 3) for n in range(1, 20)], "ticker string, created date, label int")
    past = lambda days: sorted(tuple(r)[:-1] for r in T.direction_table(prices(spark, days), labels).where(f"day <= '{day(9)}'").collect())
    assert past(rows) == past([r if r[1] <= day(9) else (*r[:2], 99.0) for r in rows])


def test_correlations_match_numpy(spark):
    rng = np.random.default_rng(0)
    series = {t: rng.random(40) + 1 for t in "AB"}
    first = dt.date(2024, 1, 1)
    days = [(t, first + dt.timedelta(i), float(p)) for t, own in series.items() for i, p in enumerate(own)]
    values = [("x", t, first + dt.timedelta(int(i)), float(rng.standard_normal())) for t in "AB" for i in rng.integers(0, 40, 50)]
    values += [("flat", "A", first + dt.timedelta(i), 1.0) for i in range(9)]
    got = T.sentiment_return_correlation(prices(spark, days), spark.createDataFrame(values, "source string, ticker string, day date, value double"),
                                         ["x", "flat", "none"], [1, 5]).collect()
    expected = {}
    for h in (1, 5):
        pairs = []
        for t in "AB":
            for i in range(40 - h):
                own = [v for s, u, d, v in values if (s, u, d) == ("x", t, first + dt.timedelta(i))]
                if own:
                    pairs.append((np.mean(own), series[t][i + h] / series[t][i] - 1))
        expected |= {("x", h): (len(pairs), round(float(np.corrcoef(np.array(pairs).T)[0, 1]), 9)), ("flat", h): (9, None), ("none", h): (0, None)}
    assert {(r["source"], r["horizon"]): (r["n"], r["r"] and round(r["r"], 9)) for r in got} == expected


def test_releases_never_change_earlier_months(spark):
    month = lambda m, d=1: dt.date(2024, m, d)
    rows = [("s", month(1), "1.0", month(2)), ("s", month(2), "2.0", month(3)), ("s", month(2), ".", month(5)),
            ("s", month(1), "1.5", month(4)), ("s", month(2), "2.5", month(7)), ("e", month(1), ".", month(2))]
    got = known_at_month_ends(spark.createDataFrame(rows, "series_id string, obs_date date, value string, realtime_start date"))
    known = {(r["series_id"], r["month_end"].month): (r["obs_date"] and r["obs_date"].month, r["value"]) for r in got.collect()}
    assert known == {("s", 2): (1, 1.0), ("s", 3): (2, 2.0), ("s", 4): (2, 2.0), ("s", 5): (1, 1.5), ("s", 6): (1, 1.5), ("s", 7): (2, 2.5),
                     ("e", 2): (None, None)}
