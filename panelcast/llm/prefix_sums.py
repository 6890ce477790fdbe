"""Global prefix sums over an ordered table, without one task holding the order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.session import materialize


def with_totals_before(spark: SparkSession, rows: DataFrame, order: list[str], values: dict[str, str],
                       group: str | None = None) -> DataFrame:
    """Add, for each ``values`` item ``total column: new column``, the sum over all earlier rows.

    Rows are range partitioned by ``order`` and written once together with their
    partition number, so every later step sees the same partitions even if executors
    are lost. The sums before a row are the totals of the earlier partitions plus a
    running sum inside its own. With ``group`` (which must be the first of ``order``)
    sums restart for each of its values; a group may span many partitions.

    ``order`` should identify a row: rows equal in all of it share one partition.
    Null values of ``group`` form a group of their own. An empty table stays empty.
    """
    ranged = (rows.repartitionByRange(*order)
              .withColumn("_part", F.spark_partition_id()))
    stored, _ = materialize(ranged, spark, "ordered")
    keys = ["_part"] + ([group] if group else [])
    totals = stored.groupBy(*keys).agg(*[F.sum(v).alias(f"_sum_{v}") for v in values])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    if group:
        earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"_of{k}") for k in keys],
                            *[F.coalesce(F.sum(f"_sum_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}") for v in values])
    same = [stored[k].eqNullSafe(offsets[f"_of{k}"]) for k in keys]
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = stored.join(offsets, same)
    return joined.select(
        *[stored[c] for c in rows.columns],
        *[(F.col(f"_off_{v}") + F.sum(v).over(within) - F.col(v)).alias(name) for v, name in values.items()])
