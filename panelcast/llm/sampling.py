"""Bounded samples for fitting models, and broadcasts of checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.session import materialize


def bounded_sample(rows: DataFrame, columns: list[str], most: int, held: int | None = None) -> DataFrame:
    """About ``most`` of the rows, chosen by a hash of ``columns``; all rows if there are no more.

    ``held`` is the number of rows, counted here if it is not known. The choice does not
    depend on partitioning, so it is the same after a lost task.
    """
    held = rows.count() if held is None else held
    if held <= most:
        return rows
    return rows.filter(F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) < int((1 << 30) * most / held))


def bounded_sample_by(rows: DataFrame, group: str, columns: list[str], most: int, held: DataFrame) -> DataFrame:
    """About ``most`` rows of each value of ``group``, chosen as in ``bounded_sample``; small groups are whole.

    ``held`` has a row with the column ``group`` for every row, and the values are few enough to broadcast.
    """
    share = held.groupBy(group).agg((F.lit(float(most)) / F.count("*")).alias("_share"))
    return rows.join(F.broadcast(share), group).filter(
        F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) < F.col("_share") * (1 << 30)).drop("_share")


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts of about ``most`` labelled documents with the other columns of ``labels``, stored once.

    The sample is drawn from the labels, so it is small enough to broadcast and the
    documents are read without a shuffle.
    """
    chosen = bounded_sample(labels.dropna(subset=[key]), [key], most)
    texts = docs.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(chosen), key).drop(key)
    return materialize(texts, docs.sparkSession, "labelled")[0]


def broadcast_if_small(rows: DataFrame, most: int = 1_000_000, size: Column | None = None) -> DataFrame:
    """Mark ``rows`` for broadcast if there are at most ``most``, else the join shuffles.

    Rows of varying width give their ``size`` (such as a text length); its sum is then what counts.
    """
    held = rows.agg(F.sum(F.lit(1) if size is None else size)).first()[0] or 0
    return F.broadcast(rows) if held <= most else rows
