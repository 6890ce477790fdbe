"""Hand-made edge cases for the operators (all rows are made up for the tests)."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.dates import parse_mixed_date
from panelcast.functions.numeric import reply_label, round_half_even
from panelcast.functions.text import html_to_text, slugify_key
from panelcast.operators.splits import contiguous_folds, split_counts
from panelcast.operators.timeseries import forward_fill, resample_last
from panelcast.plans import panels as P
from panelcast.plans import sentiment as S

D = dt.date


def test_resample_last_keeps_empty_months(spark):
    df = spark.createDataFrame([("s", D(2020, 1, 1), 1.0), ("s", D(2020, 1, 5), None), ("s", D(2020, 3, 1), 3.0)],
                               "k string, d date, v double")
    got = sorted((r.month_end, r.value) for r in resample_last(df, ["k"], "d", "v").collect())
    assert got == [(D(2020, 1, 31), 1.0), (D(2020, 2, 29), None), (D(2020, 3, 31), 3.0)]


def test_monthly_mean_null_for_empty_month(spark):
    df = spark.createDataFrame([("T", D(2020, 1, 3), 0), ("T", D(2020, 1, 9), 2), ("T", D(2020, 1, 20), 2),
                                ("T", D(2020, 3, 2), 1)], "ticker string, created date, label int")
    got = sorted((r.month_end, r.sentiment, r.n_scores) for r in S.monthly_mean(df).collect())
    assert got == [(D(2020, 1, 31), 1.3333, 3), (D(2020, 2, 29), None, 0), (D(2020, 3, 31), 1.0, 1)]


def test_composite_index_and_target(spark):
    sheet = spark.createDataFrame([(1, None, 100.0, 110.0, 99.0), (2, 3.0, 50.0, 50.0, 55.0),
                                   (3, 1.0, 20.0, 21.0, None)],
                                  "series_id bigint, cat_id double, m_2020_01_31 double, m_2020_02_29 double, "
                                  "m_2020_03_31 double")
    got = sorted((r["month_end"], r["index"], r["target"], tuple(r["member_prices"]))
                 for r in P.target_table(sheet, start=D(2020, 1, 31)).collect())
    assert [(g[1], g[2]) for g in got] == [(0.0, 0), (0.05, 1), (0.0, 0)]
    assert got[2][3] == (99.0, 55.0, 21.0)


def test_forward_fill(spark):
    df = spark.createDataFrame([("k", 1, None), ("k", 2, 4.0), ("k", 3, None), ("k", 4, 6.0)],
                               "k string, t int, v double")
    assert [r.v for r in forward_fill(df, ["k"], "t", "v").orderBy("t").collect()] == [None, 4.0, 4.0, 6.0]


def test_split_counts():
    assert split_counts(162, 0.2) == (129, 0, 33)
    assert split_counts(162, 0.2, val=True) == (129, 26, 7)


def test_contiguous_folds(spark):
    df = spark.createDataFrame([(D(2020, 1, 1) + dt.timedelta(days=i),) for i in range(12)], "month_end date")
    folds = [r.fold for r in contiguous_folds(df).orderBy("month_end").collect()]
    assert folds == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3, 4, 4]


def test_align_features_null_share(spark):
    target = spark.createDataFrame([(D(2020, m, 1), 0) for m in range(1, 6)], "month_end date, target int")
    rows = [("keep", D(2020, m, 1), None if m == 1 else 1.0) for m in range(1, 6)]
    rows += [("drop", D(2020, m, 1), None if m <= 2 else 1.0) for m in range(1, 6)]
    feats = spark.createDataFrame(rows, "feature string, month_end date, value double")
    assert {r.feature for r in P.align_features(feats, target).collect()} == {"keep"}


def _panel(spark, rows):
    return spark.createDataFrame(rows, "feature string, month_end date, value double, split string")


def test_text_functions(spark):
    df = spark.createDataFrame([('<p>Ore &amp; "coke"</p><p>up</p>', " St. Mary's, XY ")], "h string, s string")
    r = df.select(html_to_text(F.col("h")).alias("t"), slugify_key(F.col("s")).alias("k")).first()
    assert (r.t, r.k) == ("Ore & cokeup", "St_Mary_s_XY")


def test_html_scripts_and_comments(spark):
    df = spark.createDataFrame([("<p>a</p><script>var x='</p>';</script><!-- <b>c</b> --><p>\tb&nbsp; c</p>",)], "h string")
    assert df.select(html_to_text(F.col("h"))).first()[0] == "a b c"


@pytest.mark.parametrize("s,expected", [
    ("Tue, 14 Mar 2023 10:15:00 -0400", D(2023, 3, 14)), ("2023-03-14T10:15:00Z", D(2023, 3, 14)),
    ("2023-03-14 10:15:00", D(2023, 3, 14)), ("2023-02-30 10:15:00", None), ("0000-00-00", None),
    ("N/A", None), ("", None), (None, None)])
def test_parse_mixed_date(spark, s, expected):
    df = spark.createDataFrame([(s,)], "s string")
    assert df.select(parse_mixed_date(F.col("s"))).first()[0] == expected


def test_reply_label_column(spark):
    df = spark.createDataFrame([(x,) for x in ["2", " 1", "3", "1.0", "up", "02", None]], "r string")
    assert [r[0] for r in df.select(reply_label(F.col("r"))).collect()] == [2, 1, None, None, None, 2, None]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.00125,), (2.5,), (-0.00005,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 4)).collect()]
    assert got == [float(np.round(0.00125, 4)), 2.5, 0.0]


def test_rows_since_mark(spark):
    arts = spark.createDataFrame([("T", i, D(2020, 5, d)) for i, d in enumerate([9, 10, 11])],
                                 "ticker string, article_id bigint, created date")
    scores = spark.createDataFrame([(99, "T", D(2020, 5, 10), "classifier")],
                                   "story_id bigint, ticker string, created date, model string")
    got = sorted(r.created for r in S.rows_since_mark(arts, scores).collect())
    assert got == [D(2020, 5, 10), D(2020, 5, 11)]


def _loglik_boxcox(y, lam):
    t = np.log(y) if abs(lam) < 1e-12 else (y ** lam - 1) / lam
    return -len(y) / 2 * np.log(t.var()) + (lam - 1) * np.log(y).sum()


def _loglik_yj(x, lam):
    pos, neg = x >= 0, x < 0
    t = np.empty_like(x)
    t[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
    t[neg] = -np.log1p(-x[neg]) if abs(lam - 2) < 1e-12 else -((1 - x[neg]) ** (2 - lam) - 1) / (2 - lam)
    return -len(x) / 2 * np.log(t.var()) + (lam - 1) * (np.sign(x) * np.log1p(np.abs(x))).sum()
