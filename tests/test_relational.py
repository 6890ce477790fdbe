"""Generic operators on small made-up tables."""

import datetime as dt
import os
import tempfile

from panelcast.operators import relational as R
from panelcast.sources.files import read_csv, read_keyed_files, write_table

D = dt.date


def test_csv_scan_quotes_and_empty(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w") as f:
        f.write('date,title,price\n2020-01-31,"Ore, ""coke"" and scrap",1.5\n2020-02-29,plain,\n')
    rows = read_csv(spark, path, "date date, title string, price double").orderBy("date").collect()
    assert [tuple(r) for r in rows] == [(D(2020, 1, 31), 'Ore, "coke" and scrap', 1.5), (D(2020, 2, 29), "plain", None)]


def test_keyed_files(spark):
    folder = tempfile.mkdtemp(prefix="keyed-")
    with open(os.path.join(folder, "AL.csv"), "w") as f:
        f.write("created,sentiment\n2020-01-01,2\n")
    with open(os.path.join(folder, "GRX.csv"), "w") as f:
        f.write("created,title,sentiment\n2020-01-02,t,1\n")
    layouts = {"created date, sentiment int": ["AL"], "created date, title string, sentiment int": ["GRX"]}
    df = read_keyed_files(spark, folder, ["AL", "GRX", "ABSENT"], layouts)
    got = sorted((r.ticker, r.created, r.sentiment, r.title) for r in df.collect())
    assert got == [("AL", D(2020, 1, 1), 2, None), ("GRX", D(2020, 1, 2), 1, "t")]


def test_table_sink_dynamic_overwrite(spark):
    path = tempfile.mkdtemp(prefix="sink-") + "/t"
    write_table(spark.createDataFrame([("A", 1), ("B", 2)], "k string, v int"), path, partition_by=["k"])
    write_table(spark.createDataFrame([("B", 3)], "k string, v int"), path, partition_by=["k"])
    assert sorted((r.k, r.v) for r in spark.read.parquet(path).collect()) == [("A", 1), ("B", 3)]


def test_select_filter_fill(spark):
    df = spark.createDataFrame([(1, "Jan", None), (2, "Annual", 3.0), (3, None, 4.0)], "id int, p string, c double")
    out = R.key_set_filter(df, "p", exclude=["Annual"])
    assert sorted(r.id for r in out.collect()) == [1, 3]
    out = R.fill_constant(R.select_rename(out, rename={"c": "cat"}, drop=["zz"]), 8.0, ["cat"])
    assert sorted((r.id, r.cat) for r in out.collect()) == [(1, 8.0), (3, 4.0)]
    assert R.drop_null_rows(df, ["p"]).count() == 2


def test_sparse_and_empty_columns(spark):
    df = spark.createDataFrame([(1, None, None), (2, 1.0, None), (3, 1.0, None), (4, None, None), (5, 1.0, None)],
                               "a int, b double, c double")
    assert R.drop_sparse_columns(df, ["b", "c"], 0.2).columns == ["a"]
    assert R.drop_sparse_columns(df, ["b", "c"], 0.4).columns == ["a", "b"]
    assert R.drop_empty_columns(df).columns == ["a", "b"]


def test_align_joins(spark):
    a = spark.createDataFrame([(1, 10.0), (2, 20.0)], "d int, price double")
    b = spark.createDataFrame([(2, 5.0), (3, 6.0)], "d int, price double")
    left = R.left_align([a, b], ["d"]).orderBy("d").collect()
    assert [tuple(r) for r in left] == [(1, 10.0, None), (2, 20.0, 5.0)]
    assert sorted(r.d for r in R.outer_align([a, b], ["d"]).collect()) == [1, 2, 3]
    assert [r.d for r in R.label_join(a, b.select("d"), ["d"]).collect()] == [2]


def test_pivot_unpivot_round_trip(spark):
    long = spark.createDataFrame([(1, "x", 1.0), (1, "y", None), (2, "x", 3.0)], "d int, key string, value double")
    wide = R.pivot_wide(long, ["d"], "key", "value", ["x", "y"])
    back = R.unpivot_long(wide, ["d"])
    assert sorted((r.d, r.key, r.value) for r in back.collect()) == [(1, "x", 1.0), (1, "y", None),
                                                                     (2, "x", 3.0), (2, "y", None)]


def test_sort_limit_and_union(spark):
    df = spark.createDataFrame([(3,), (None,), (1,)], "v int")
    assert [r.v for r in R.sort_limit(df, ["v"]).collect()] == [1, 3, None]
    b1 = spark.createDataFrame([(1, "old")], "k int, s string")
    b2 = spark.createDataFrame([(1, "new"), (2, "new")], "k int, s string")
    assert sorted(tuple(r) for r in R.union_batches([b1, b2], ["k"]).collect()) == [(1, "old"), (2, "new")]
    assert R.union_batches([b1, b2]).count() == 3


def test_feature_set_union(spark):
    ranked = spark.createDataFrame([("p1", 1, "a"), ("p1", 2, "b"), ("p2", 1, "b"), ("p2", 2, "c")],
                                   "preset string, rank int, feature string")
    assert R.feature_set_union(ranked, extra=["text"]) == ["a", "b", "c", "text"]


def test_global_row_number_matches_sorted_order(spark):
    import random

    from pyspark.sql import functions as F

    from panelcast.operators.relational import global_row_number

    rng = random.Random(11)
    rows = [(f"t{i:05d}", None if i % 37 == 0 else float(rng.randint(0, 50))) for i in range(5000)]
    df = spark.createDataFrame(rows, "ticker string, cap double").repartition(7)
    got = global_row_number(df, [F.col("cap").desc_nulls_last(), F.col("ticker")]).collect()
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert sorted((r["rank"], r["ticker"]) for r in got) == [(i + 1, r[0]) for i, r in enumerate(want)]
    assert global_row_number(df.limit(0), ["ticker"]).count() == 0
