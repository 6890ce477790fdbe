"""Nearest vectors against exact distances to all rows."""

import numpy as np
from pyspark.sql import functions as F

from panelcast.llm.binary_codes import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(rows, k):
    usable = {i: np.array(v, dtype="f4").astype("f8") for i, v, _ in rows
              if i is not None and v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 16}
    found = {}
    for q in (i for i in usable if i % 10 == 0):
        near = sorted((float(np.sqrt(((usable[q] - v) ** 2).sum())), i) for i, v in usable.items() if i != q)[:k]
        found |= {(q, rank): (i, round(d, 9)) for rank, (d, i) in enumerate(near, 1)}
    return found


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((8, 16))
    rows = [(i, [float(x) for x in centres[i % 8] + 0.4 * rng.standard_normal(16)], "x") for i in range(3000)]
    rows += [(5000 + i, [1.0] * 16, "x") for i in range(400)]  # one vector many times
    rows += [(6000, None, "x"), (6010, [], "x"), (6020, [0.0] * 16, "x"), (6030, [float("nan")] * 16, "x"),
             (6040, [1.0] * 15 + [None], "x"), (6050, [float("inf")] * 16, "x"), (6060, [1.0, 2.0], "x"), (None, [1.0] * 16, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], round(r["score"], 9)) for r in
           nearest_vectors(spark, table, F.col("vec_id") % 10 == 0).collect()}
    expected = exact(rows, 10)
    assert got.keys() == expected.keys()
    assert sum(got[x] == expected[x] for x in got) >= 0.98 * len(expected)
    assert all(got[(5000 + i, r)] == expected[(5000 + i, r)] for i in range(0, 400, 10) for r in range(1, 11))


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [0.0, 1.0], "x"), (2, [1.0, 0.0], "x")], SCHEMA)
    got = [(r["vec_id"], r["score"]) for r in nearest_vectors(spark, table, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert got == [(2, 0.0), (1, 2 ** 0.5)]
    assert nearest_vectors(spark, table.limit(0), F.col("vec_id") == 0).count() == 0
    assert nearest_vectors(spark, table, F.col("vec_id") == 9).count() == 0
