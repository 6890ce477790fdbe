"""Connected components of a link table, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import materialize


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it reaches: ``node``, ``component``.

    ``links`` has two columns of one ordered type; direction, repeats and self links do
    not matter, and links with a null end are ignored. Each step points every node's larger, then its
    smaller neighbours at its smallest neighbour, until every component is a star;
    steps are written to the shared folder, so nothing is gathered on the driver and a
    lost executor costs one step. No links give an empty result.
    """
    a, b = links.columns
    stars, _ = materialize(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct(), spark, "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return (stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = _point(both, F.col("v") > F.col("u")).distinct()
        stars, _ = materialize(_point(stars, F.lit(True)).distinct(), spark, "links")


def _point(links: DataFrame, moved) -> DataFrame:
    """Link the ``moved`` neighbours of each node, and the node, to its smallest neighbour or itself."""
    least = links.groupBy(F.col("u").alias("_u")).agg(F.least(F.min("v"), F.min("u")).alias("_least"))
    joined = links.join(least, F.col("u") == F.col("_u"))
    ends = F.explode(F.array(F.struct(F.when(moved, F.col("v")).alias("u")), F.struct(F.col("u").alias("u"))))
    return (joined.select(ends.alias("_end"), "_least").select(F.col("_end.u").alias("u"), F.col("_least").alias("v"))
            .filter(F.col("u") > F.col("v")))
