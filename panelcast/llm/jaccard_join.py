"""Near-duplicate groups: an exact-verified Jaccard join over word shingles, indexed by count vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.sampling import broadcast_if_small
from panelcast.session import materialize, ship_package

GROUPS = 256
LEAF = 32
CACHED_WORDS = 200_000


class _WordHashes(dict):
    """64-bit hashes of words, remembered while a Python worker lives."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def shingle_sets(texts: list[bytes | None], words: int = 5) -> list:
    """Sorted distinct 48-bit hashes of each text's runs of ``words`` lower-cased (A-Z) words.

    Words are separated by ASCII white space. A text of fewer words has its whole
    sequence as one shingle; a null text or one without words has none.
    """
    import numpy as np

    found = []
    for text in texts:
        tokens = (text or b"").lower().split()
        if not tokens:
            found.append(np.empty(0, "uint64"))
            continue
        h = np.fromiter(map(_HASHES.__getitem__, tokens), "uint64", len(tokens))
        k = min(words, len(h))
        runs = h[:len(h) - k + 1] + np.uint64(k)
        for i in range(1, k):
            runs = runs * np.uint64(0x9E3779B97F4A7C15) + h[i:len(h) - k + 1 + i]
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        found.append(np.unique(runs >> np.uint64(16)))
    return found


def bucket_keys(sets: list, bands: int) -> list:
    """For each set of mixed hashes, ``bands`` keys made of two minimum hashes each; none for an empty set."""
    import numpy as np

    held = [i for i, s in enumerate(sets) if len(s)]
    keys = [np.empty(0, "int64")] * len(sets)
    if held:
        every = np.concatenate([sets[i] for i in held])
        starts = np.cumsum([0, *[len(sets[i]) for i in held[:-1]]])
        turns = np.random.default_rng(5).integers(1 << 62, 1 << 63, 2 * bands, dtype="uint64") | np.uint64(1)
        least = np.stack([np.minimum.reduceat(every * turn, starts) for turn in turns], axis=1)
        pairs = (least[:, ::2] ^ (least[:, ::2] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + least[:, 1::2]
        for row, i in enumerate(held):
            keys[i] = (pairs[row] + np.arange(bands, dtype="uint64")).view("int64")
    return keys


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text",
                          words: int = 5, similarity: float = 0.75, bands: int = 24, block: int = 1024) -> DataFrame:
    """Group documents whose shingle sets reach ``similarity`` (Jaccard), directly or through others.

    1. Shingles are hashed into ``GROUPS`` groups; the counts per group make a document a point.
       Documents with equal sets are one point from here on.
    2. Points meet in buckets, one for each of ``bands`` pairs of minimum hashes. Two sets of
       similarity s share no bucket with probability ``(1 - s * s) ** bands`` or less (2e-9 at the defaults),
       while texts that only have a passage in common seldom meet.
    3. Each point is first checked against the smallest point of its buckets, which joins
       groups of copies by a few links per copy instead of a link per pair.
    4. In buckets that still hold points of different groups, an R-tree over the points
       bounds the overlap of whole branches by the summed minima of their corners, and skips branches that are
       already one group. Large buckets are joined in pairs of blocks of about ``block`` points.
    5. All surviving pairs are verified on the full sets; links give the components.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest ``key`` of the
    group. Documents without words have no shingles and stay alone, as do rows with a null ``key`` unless
    their text is linked. Repeated rows are all returned. An empty table gives an empty result.
    """
    signed = _signatures(spark, docs, key, text, words, bands)
    points = signed.filter("n_shingles > 0").select("_point", "n_shingles", "_bands", "_counts").dropDuplicates(["_point"])
    buckets = points.select(F.explode("_bands").alias("bucket"), "_point", "n_shingles")
    sizes = buckets.groupBy("bucket").agg(F.min("_point").alias("first"), F.count("*").alias("held")).filter("held > 1")
    shared, _ = materialize(buckets.join(sizes, "bucket"), spark, "buckets")

    to_first = shared.filter("_point > first").select(F.col("_point").alias("a"), F.col("first").alias("b")).distinct()
    links, _ = materialize(_verified(spark, signed, to_first, similarity), spark, "links")
    groups = connected_components(spark, links)

    grouped = (shared.join(groups, F.col("_point") == F.col("node"), "left")
               .select("bucket", "_point", "held", F.coalesce("component", "_point").alias("_group")))
    mixed = grouped.groupBy(F.col("bucket").alias("_bucket")).agg(
        F.min("_group").alias("low"), F.max("_group").alias("high")).filter("low < high")
    open_points = grouped.join(mixed, F.col("bucket") == F.col("_bucket"), "left_semi")
    pairs = _tree_pairs(open_points, points.select(F.col("_point").alias("_p"), "n_shingles", "_counts", "_bands"), similarity, block)
    more = _verified(spark, signed, pairs, similarity)
    every = connected_components(spark, links.unionByName(more))

    member = signed.select(F.col("_key"), "n_shingles", "_point")
    named = (member.join(every, F.col("_point") == F.col("node"), "left")
             .withColumn("_group", F.coalesce("component", "_point")))
    least = (named.filter("n_shingles > 0").groupBy(F.col("_group").alias("_g")).agg(F.min("_key").alias("_least")))
    alone = F.when(F.col("n_shingles") > 0, F.col("_group"))
    return (named.join(least, alone == F.col("_g"), "left")
            .select(F.col("_key").alias(key), "n_shingles", F.coalesce("_least", "_key").alias("component_id")))


def _signatures(spark: SparkSession, docs: DataFrame, key: str, text: str, words: int, bands: int) -> DataFrame:
    """Per document: set size, point id, bucket keys, counts per group and the packed set, stored once."""
    ship_package(spark)

    def sign(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sets = shingle_sets(part.column(1).to_pylist(), words)
                mixed = [(s * np.uint64(0xD6E8FEB86659FD93)) ^ (s >> np.uint64(13)) for s in sets]
                counts = [np.bincount((s & np.uint64(GROUPS - 1)).astype("int64"), minlength=GROUPS) for s in sets]
                prints = [((m ^ (m >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)).sum(dtype="uint64") for m in mixed]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array(prints, "uint64").view("int64")),
                    pa.array(bucket_keys(mixed, bands), pa.list_(pa.int64())),
                    pa.array([np.minimum(c, 255).astype("u1").tobytes() for c in counts], pa.binary()),
                    pa.array([s.view("uint8").reshape(-1, 8)[:, :6].tobytes() for s in sets], pa.binary()),
                ], names=["_key", "n_shingles", "_point", "_bands", "_counts", "_set"])

    rows = docs.select(F.col(key).alias("_key"), F.col(text).cast("binary").alias("_text"))
    kind = rows.schema["_key"].dataType.simpleString()
    signed = rows.mapInArrow(sign, f"_key {kind}, n_shingles long, _point long, _bands array<long>, "
                                   "_counts binary, _set binary")
    return materialize(signed, spark, "shingles")[0]


def _tree_pairs(open_points: DataFrame, points: DataFrame, similarity: float, block: int) -> DataFrame:
    """Pairs of points in one bucket, of different groups, whose overlap bound reaches the similarity.

    A pair that shares several buckets is returned by the first of them only.
    """
    blocks = F.ceil(F.col("held") / block).cast("int")
    own = F.pmod(F.xxhash64("_point"), blocks).cast("int")
    spread = (open_points.join(points, F.col("_point") == F.col("_p"))
              .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    tasks = (spread.groupBy("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .agg(F.collect_list(F.struct("_point", "_group", "n_shingles", "_counts", "own", "_bands")).alias("held")))
    flat = tasks.select("i", "j", *[F.col(f"held.{c}").alias(c) for c in ("_point", "_group", "n_shingles", "_counts", "own", "_bands")],
                        "bucket")

    def join(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            left, right = [], []
            for row in range(batch.num_rows):
                i, j = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                ids, group, n = (batch.column(c)[row].values.to_numpy() for c in (2, 3, 4))
                counts = np.frombuffer(b"".join(batch.column(5)[row].as_py()), "u1").reshape(-1, GROUPS)
                side = batch.column(6)[row].values.to_numpy()
                x, y = tree_join(n, counts, group, similarity)
                across = (i == j) | (side[x] != side[y])
                x, y = x[across], y[across]
                bands = batch.column(7)[row].values.flatten().to_numpy().reshape(len(ids), -1)
                shared = (bands[x] == bands[y]).argmax(1)
                here = bands[x, shared] == batch.column(8)[row].as_py()
                left.append(np.maximum(ids[x], ids[y])[here])
                right.append(np.minimum(ids[x], ids[y])[here])
            a, b = np.concatenate(left or [[]]), np.concatenate(right or [[]])
            yield pa.RecordBatch.from_arrays([pa.array(a.astype("int64")), pa.array(b.astype("int64"))], names=["a", "b"])

    return flat.mapInArrow(join, "a long, b long")


def tree_join(sizes, counts, groups, similarity: float):
    """Index pairs of points whose overlap bound allows ``similarity``, found by an R-tree joined with itself.

    Points are packed into leaves of ``LEAF`` by size and then by their largest coordinates;
    a node keeps the upper corner of its counts, its smallest size and its group if all its points share one.
    Counts are stored up to 255; what a set holds beyond them can only add to the bound.
    """
    import numpy as np

    share = similarity / (1 + similarity)

    def may_meet(low, top, more, one, x, y):
        keep = (one[x] != one[y]) | (one[x] == -1)
        x, y = x[keep], y[keep]
        bound = np.concatenate([np.minimum(top[x[k:k + 65536]], top[y[k:k + 65536]]).sum(1, dtype="int64")
                                for k in range(0, len(x), 65536)] or [np.empty(0, "int64")])
        bound += np.minimum(more[x], more[y])
        keep = bound >= share * (low[x] + low[y]) - 1e-6
        return x[keep], y[keep]

    order = np.lexsort((counts.argmax(1), groups, sizes)) if len(sizes) > LEAF else np.arange(len(sizes))
    known = np.unique(groups, return_inverse=True)[1][order]
    beyond = sizes - counts.sum(1, dtype="int64")
    levels = [(sizes[order], counts[order], beyond[order], known)]
    while len(levels[-1][0]) > LEAF:
        low, top, more, one = levels[-1]
        starts = np.arange(0, len(low), LEAF)
        first, last = np.minimum.reduceat(one, starts), np.maximum.reduceat(one, starts)
        levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(top, starts),
                       np.maximum.reduceat(more, starts), np.where(first == last, first, -1)))
    x, y = np.triu_indices(len(levels[-1][0]))
    for depth in range(len(levels) - 1, 0, -1):
        x, y = may_meet(*levels[depth], x, y)
        below, step = len(levels[depth - 1][0]), np.arange(LEAF)
        left = (x[:, None, None] * LEAF + step[None, :, None] + 0 * step).ravel()
        right = (y[:, None, None] * LEAF + step + 0 * step[None, :, None]).ravel()
        inside = (left <= right) & (left < below) & (right < below)
        x, y = left[inside], right[inside]
    apart = x < y
    x, y = may_meet(*levels[0], x[apart], y[apart])
    return order[x], order[y]


def _verified(spark: SparkSession, signed: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (``a``, ``b``) of points whose whole sets reach ``similarity``."""
    pairs, _ = materialize(pairs, spark, "pairs")
    wanted = pairs.select(F.col("a").alias("_point")).unionByName(pairs.select(F.col("b").alias("_point"))).distinct()
    sets = signed.join(broadcast_if_small(wanted), "_point", "left_semi").select("_point", "_set").dropDuplicates(["_point"])
    first = sets.select(F.col("_point").alias("a"), F.col("_set").alias("_a"))
    second = sets.select(F.col("_point").alias("b"), F.col("_set").alias("_b"))

    def check(batches):
        import numpy as np
        import pyarrow as pa

        def unpack(data):
            wide = np.zeros((len(data) // 6, 8), "uint8")
            wide[:, :6] = np.frombuffer(data, "uint8").reshape(-1, 6)
            return wide.view("<u8").ravel()

        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = unpack(a.as_buffer()), unpack(b.as_buffer())
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(both >= similarity * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(first, "a").join(second, "b").select("a", "b", "_a", "_b").mapInArrow(check, "a long, b long")
