"""Balanced shards from global byte-size prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.prefix_sums import with_totals_before


def balanced_shards(spark: SparkSession, docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                    slack: float = 0.01) -> DataFrame:
    """Assign every row to one of ``shards`` contiguous shards of nearly equal bytes.

    Rows are ordered by a fingerprint of the text, then by ``key``, so copies of one
    text are neighbours and sources mix. The order is cut at equal shares of the total
    size. A cut that would separate copies moves to the nearer edge of their run when
    the run is at most ``slack`` of a shard; a larger run is cut where the target falls,
    so no group of copies can unbalance the shards.

    Returns ``key``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot``
    (position in the shard, gapless from 0). Only these narrow columns are shuffled.
    A null text counts as empty and is kept, as are null and repeated keys; an empty
    table gives an empty result; other columns of ``docs`` are not read.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("_key"),
        (F.octet_length(whole) + 1).cast("long").alias("size"),
        F.crc32(F.encode(whole, "UTF-8")).alias("text_crc32"),
        F.xxhash64(whole).alias("_print"),
        F.lit(1).cast("long").alias("_one"))
    placed = with_totals_before(spark, rows, ["_print", "_key", "size", "text_crc32"],
                                {"size": "_before", "_one": "_index"})
    total = placed.agg(F.max(F.col("_before") + F.col("size"))).first()[0] or 0
    cuts = _cuts(placed, total, shards, slack)
    shard = sum((F.when(F.col("_before") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0)).cast("int")
    numbered = placed.withColumn("shard", shard)
    first = numbered.groupBy(F.col("shard").alias("_shard")).agg(F.min("_index").alias("_first"))
    return (numbered.join(first, F.col("shard") == F.col("_shard"))
            .select(F.col("_key").alias(key), "size", "text_crc32", "shard",
                    (F.col("_index") - F.col("_first")).alias("slot")))


def _cuts(placed: DataFrame, total: int, shards: int, slack: float) -> list[int]:
    """The ``shards - 1`` byte offsets at which a new shard starts.

    At most one row, hence one run of copies, lies across each target, so what is
    collected here is bounded by the number of shards.
    """
    targets = [total * k // shards for k in range(1, shards)]
    if not total or not targets:
        return targets
    across = F.lit(False)
    for target in targets:
        across = across | ((F.col("_before") < target) & (F.col("_before") + F.col("size") >= target))
    at_cut = placed.filter(across).select("_print").distinct()
    runs = (placed.join(at_cut, "_print", "left_semi").groupBy("_print")
            .agg(F.min("_before").alias("start"), F.max(F.col("_before") + F.col("size")).alias("end")).collect())
    cuts = []
    for target in targets:
        run = next((r for r in runs if r["start"] < target <= r["end"]), None)
        if run and run["end"] - run["start"] <= slack * total / shards:
            target = run["start"] if target - run["start"] < run["end"] - target else run["end"]
        cuts.append(target)
    return cuts
