"""The daily forecast finds a planted signal and never looks ahead. Prices and labels are made up for the test."""

import datetime as dt
import random

from pyspark.sql import functions as F

from panelcast.plans import daily_forecast as D

FIRST, UNTIL = dt.date(2021, 9, 1), dt.date(2022, 1, 1)


def inputs(spark, changed_from=None):
    rng, rows = random.Random(4), []
    for ticker in "ABC":
        for n in range(200):
            day, price = FIRST + dt.timedelta(n), rng.uniform(5, 15)
            rows.append((ticker, day, price if changed_from is None or day < changed_from else 20 - price))
    labels = [(t, FIRST + dt.timedelta(n), n % 3) for t in "AB" for n in range(0, 200, 2)]
    return D.daily_inputs(spark.createDataFrame(rows, "ticker string, day date, price double"),
                          spark.createDataFrame(labels, "ticker string, created date, label int")).cache()


def test_planted_signal_and_no_look_ahead(spark, tmp_path):
    days = inputs(spark)
    planted = days.withColumn("planted", F.col("target"))
    wider = D.INPUTS | {"planted": 0.0}
    D.fit_direction_model(planted, UNTIL, f"{tmp_path}/planted", wider)
    got = D.forecast_days(planted.where(F.col("day") >= UNTIL), f"{tmp_path}/planted", wider).collect()
    assert len(got) == days.where(F.col("day") >= UNTIL).count() and sum(r["actual"] is None for r in got) == 3
    hits = [r["predicted"] == r["actual"] for r in got if r["actual"] is not None]
    assert sum(hits) >= 0.95 * len(hits) and all(0 <= r["p"] <= 1 for r in got)

    later = UNTIL + dt.timedelta(30)
    past = []
    for name, some in (("a", days), ("b", inputs(spark, later))):
        D.fit_direction_model(some, UNTIL, f"{tmp_path}/{name}")
        past.append({(r["ticker"], r["day"]): round(r["p"], 9) for r in D.forecast_days(some.where(F.col("day") >= UNTIL), f"{tmp_path}/{name}").collect()
                     if r["day"] < later})
    assert past[0] == past[1] and len(past[0]) == 90
