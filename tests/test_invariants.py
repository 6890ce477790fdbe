"""Invariants: partitioning changes no result; test rows change no fitted parameter."""

import datetime as dt
from panelcast.operators.relational import dedup_keep_first
from panelcast.plans import panels as P
from panelcast.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_market_panel_ignores_partitioning(spark, sf_dir):
    bars = read_table(spark, sf_dir, "price_bars")
    inst = read_table(spark, sf_dir, "instruments")
    a = P.market_panel(bars, inst)
    b = P.market_panel(bars.repartition(13, "day"), inst.repartition(3))
    assert _rows(a) == _rows(b)


def test_dedup_keep_first(spark):
    df = spark.createDataFrame([(1, "2020-01-02", "b"), (1, "2020-01-01", "a"), (2, "2020-01-01", "c")],
                               "k int, d string, v string")
    assert _rows(dedup_keep_first(df, ["k"], ["d", "v"])) == [(1, "2020-01-01", "a"), (2, "2020-01-01", "c")]
