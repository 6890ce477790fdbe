"""Nearest vectors by randomly rotated one-bit codes with error bounds."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.sampling import bounded_sample
from panelcast.session import materialize, ship_package

#: Vectors whose mean is the centre of the codes, at most about so many.
CENTRED_ON = 10_000
#: Query vectors searched in one pass over the index; they are broadcast.
QUERIES_AT_ONCE = 4096
#: Pairs of a row and a query estimated at once in a task.
PAIRS_AT_ONCE = 1 << 20


def nearest_vectors(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id",
                    vector: str = "embedding", width: float = 3.0, seed: int = 7) -> DataFrame:
    """The ``k`` nearest other rows of each row that fulfils ``is_query``, by Euclidean distance.

    Every vector is centred, rotated by one random orthogonal matrix and kept as one sign
    bit per dimension with two scalars: its length and how well the signs align with it. Those give
    an unbiased estimate of its inner product with a query, whose error shrinks with
    the dimensions. A vector is compared exactly only if its estimate less ``width``
    standard errors reaches the best ``k`` found so far.

    All queries meet all rows, in blocks of ``QUERIES_AT_ONCE``. Of rows with equal vectors only
    the ``k + 1`` smallest keys can ever be returned, and equal queries are searched once, so
    repeated vectors cost nothing more.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's ``vec_id`` and ``score`` (the distance in double precision), ties
    to the smaller key; all others if there are fewer than ``k``. Vectors take no part if they are null, all
    zero, hold a null or non-finite number, have no key, or are not as long as most.
    """
    import numpy as np

    ship_package(spark)
    rows = _usable(vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    sizes = rows.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("vector") == sizes["d"])
    dims = sizes["d"]
    sample = bounded_sample(rows, ["vec_id"], CENTRED_ON).select(F.posexplode("vector"))
    means = {r["pos"]: r["m"] for r in sample.groupBy("pos").agg(F.avg("col").alias("m")).collect()}
    centre = np.array([means.get(i, 0.0) for i in range(dims)])
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))[0]

    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    distinct = rows.withColumn("_copy", F.row_number().over(same)).filter(F.col("_copy") <= k + 1).select("vec_id", "vector")
    index, _ = materialize(_encoded(distinct, centre, rotation), spark, "codes")
    asked, _ = materialize(rows.filter("asks").select("vec_id", "vector"), spark, "queries")
    alike = asked.groupBy("vector").agg(F.min("vec_id").alias("asked_by"))
    alike, _ = materialize(alike, spark, "distinct-queries")

    blocks = -(-alike.count() // QUERIES_AT_ONCE)
    found = None
    for block in range(blocks):
        mine = alike.filter(F.pmod(F.xxhash64("asked_by"), F.lit(blocks)) == block).collect()
        hits = _search(spark, index, [r["asked_by"] for r in mine], np.array([r["vector"] for r in mine], dtype="f8"),
                       centre, rotation, k + 1, width)
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    best = Window.partitionBy("asked_by").orderBy("score", "vec_id")
    nearest = (found.withColumn("_n", F.row_number().over(best)).filter(F.col("_n") <= k + 1)
               .groupBy("asked_by").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("near")))
    asking = asked.join(alike, "vector").select(F.col("vec_id").alias("query_id"), "asked_by")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (asking.join(nearest, "asked_by").select("query_id", F.posexplode(others).alias("_at", "_x"))
            .select("query_id", (F.col("_at") + 1).alias("rank"), "_x.vec_id", "_x.score"))


def _usable(rows: DataFrame) -> DataFrame:
    """Rows with a key and a vector of finite numbers, not all zero; numbers as doubles."""
    numbers = F.col("vector").cast("array<double>")
    finite = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.filter(F.col("vec_id").isNotNull() & finite & F.exists(numbers, lambda x: x != 0)).withColumn("vector", numbers)


def _matrix(column):
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _encoded(rows: DataFrame, centre, rotation) -> DataFrame:
    """Add each vector's packed sign bits ``code``, its ``norm`` from the centre and its ``alignment`` with the bits."""
    def encode(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            if not batch.num_rows:
                continue
            turned = (_matrix(batch.column(1)) - centre) @ rotation
            norm = np.linalg.norm(turned, axis=1)
            aligned = np.where(norm > 0, np.abs(turned).sum(axis=1) / np.maximum(norm, 1e-300) / np.sqrt(len(centre)), 1.0)
            codes = np.packbits(turned > 0, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(norm), pa.array(aligned)],
                names=["vec_id", "vector", "code", "norm", "alignment"])

    return rows.mapInArrow(encode, "vec_id long, vector array<double>, code binary, norm double, alignment double")


def _search(spark: SparkSession, index: DataFrame, names: list, queries, centre, rotation, keep: int, width: float) -> DataFrame:
    """The ``keep`` nearest rows of each partition to each query: ``asked_by``, ``vec_id``, ``score``."""
    import numpy as np

    shared = spark.sparkContext.broadcast((np.array(names), queries, (queries - centre) @ rotation))

    def search(batches: Iterator):
        import pyarrow as pa

        names, queries, turned = shared.value
        nearest = _Nearest(queries, turned, keep, width)
        for batch in batches:
            step = max(keep, PAIRS_AT_ONCE // len(names))
            for at in range(0, batch.num_rows, step):
                nearest.add(batch.slice(at, step))
        query, key, score = nearest.found
        yield pa.RecordBatch.from_arrays([pa.array(names[query]), pa.array(key), pa.array(score)], names=["asked_by", "vec_id", "score"])

    return index.mapInArrow(search, "asked_by long, vec_id long, score double")


class _Nearest:
    """The nearest rows so far to each query; ``found`` holds query positions, keys and distances."""

    def __init__(self, queries, turned, keep: int, width: float):
        import numpy as np

        self.np, self.queries, self.keep = np, queries, keep
        self.turned = (turned / np.sqrt(queries.shape[1])).astype("f4")
        self.norms = np.linalg.norm(turned, axis=1)
        self.error = width / np.sqrt(max(1, queries.shape[1] - 1))
        self.limits = np.full(len(queries), np.inf)
        self.found = np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0)

    def add(self, batch) -> None:
        np = self.np
        keys, norm, aligned = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 3, 4))
        vectors, dims = _matrix(batch.column(1)), self.queries.shape[1]
        packed = np.frombuffer(b"".join(batch.column(2).to_pylist()), "u1").reshape(len(keys), -1)
        signs = np.unpackbits(packed, axis=1, count=dims).astype("f4") * 2 - 1
        inner = (signs @ self.turned.T) * (norm / aligned)[:, None]
        squares = norm[:, None] ** 2 + self.norms ** 2 - 2 * inner
        slack = 2 * np.outer(norm * np.sqrt(np.maximum(0, 1 - aligned ** 2)) / aligned, self.norms) * self.error + 1e-5 * (norm[:, None] + self.norms) ** 2
        if len(keys) > self.keep:
            likely = np.argpartition(squares, self.keep - 1, axis=0)[:self.keep]
            first = self._exact(vectors, likely.ravel(), np.tile(np.arange(len(self.queries)), self.keep)).reshape(likely.shape)
            self.limits = np.minimum(self.limits, first.max(axis=0))
        row, query = np.nonzero(squares - slack <= self.limits ** 2)
        for at in range(0, len(row), 100_000):
            r, q = row[at:at + 100_000], query[at:at + 100_000]
            score = self._exact(vectors, r, q)
            near = score <= self.limits[q]
            self._merge(q[near], keys[r[near]], score[near])

    def _exact(self, vectors, row, query):
        np, parts = self.np, []
        for at in range(0, len(row), 100_000):
            parts.append(np.sqrt(((vectors[row[at:at + 100_000]] - self.queries[query[at:at + 100_000]]) ** 2).sum(axis=1)))
        return np.concatenate(parts)

    def _merge(self, query, key, score) -> None:
        np = self.np
        query, key, score = (np.concatenate(x) for x in zip(self.found, (query, key, score)))
        order = np.lexsort((key, score, query))
        query, key, score = query[order], key[order], score[order]
        starts = np.searchsorted(query, query)
        place = np.arange(len(query)) - starts
        full = place == self.keep - 1
        self.limits[query[full]] = np.minimum(self.limits[query[full]], score[full])
        self.found = tuple(x[place < self.keep] for x in (query, key, score))
