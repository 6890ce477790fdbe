"""Generic table operators: projection, filters, null handling, sparse-column pruning,
alignment joins, reshaping, ordering and batch unions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import materialize


def select_rename(df: DataFrame, columns: Sequence[str] | None = None, rename: Mapping[str, str] | None = None,
                  drop: Sequence[str] = ()) -> DataFrame:
    """Select (and order) columns, rename by a map, and drop columns if present."""
    out = df.select(*columns) if columns else df
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    present = [c for c in drop if c in out.columns]
    return out.drop(*present) if present else out


def date_range_filter(df: DataFrame, col: str, start: dt.date, end: dt.date | None = None) -> DataFrame:
    """Rows on or after ``start`` (and on or before ``end``)."""
    cond = F.col(col) >= F.lit(start)
    if end is not None:
        cond &= F.col(col) <= F.lit(end)
    return df.where(cond)


def key_set_filter(df: DataFrame, col: str, keep: Sequence | None = None, exclude: Sequence = ()) -> DataFrame:
    """Keep listed keys and/or exclude listed values; rows with a NULL key survive an
    exclusion (as a plain inequality in pandas keeps missing values)."""
    out = df
    if keep is not None:
        out = out.where(F.col(col).isin(list(keep)))
    for v in exclude:
        out = out.where(~F.col(col).eqNullSafe(F.lit(v)))
    return out


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None, how: str = "any") -> DataFrame:
    return df.na.drop(how=how, subset=list(subset) if subset else None)


def fill_constant(df: DataFrame, value, subset: Sequence[str]) -> DataFrame:
    return df.na.fill(value, subset=list(subset))


def sparse_columns(df: DataFrame, columns: Sequence[str], threshold: float = 0.2) -> list[str]:
    """Columns whose missing share is strictly above ``threshold`` (one aggregate)."""
    cols = list(columns)
    row = df.agg(F.count("*").alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    n = row["_n"] or 1
    return [c for c in cols if row[c] / n > threshold]


def drop_sparse_columns(df: DataFrame, columns: Sequence[str] | None = None, threshold: float = 0.2) -> DataFrame:
    """Drop the columns whose missing share is strictly above ``threshold``."""
    cols = list(columns) if columns else df.columns
    return df.drop(*sparse_columns(df, cols, threshold))


def drop_empty_columns(df: DataFrame, columns: Sequence[str] | None = None, min_count: int = 1) -> DataFrame:
    """Keep the columns with at least ``min_count`` values."""
    cols = list(columns) if columns else df.columns
    row = df.agg(*[F.count(c).alias(c) for c in cols]).first()
    return df.drop(*[c for c in cols if row[c] < min_count])


def drop_sparse_keys(long: DataFrame, key: str, value: str = "value", threshold: float = 0.2) -> DataFrame:
    """Long-form sparse pruning: drop every key whose share of NULL values is strictly
    above ``threshold``, with one grouped aggregate and a semi join."""
    share = long.groupBy(key).agg((F.count_if(F.col(value).isNull()) / F.count("*")).alias("s"))
    return long.join(share.where(F.col("s") <= threshold).select(key), key, "left_semi")


def drop_sparse_series(long: DataFrame, series: str, period: str, value: str, threshold: float = 0.2) -> DataFrame:
    """Drop whole series that are missing in more than ``threshold`` of all periods of the table.

    The periods are those of all series together. A series is missing where it has no row or
    only null or NaN values, so repeated rows count once. Rows without a series or period are left out; all
    other rows and columns of the series that stay are returned unchanged.
    """
    rows = long.where(F.col(series).isNotNull() & F.col(period).isNotNull())
    known = F.col(value).isNotNull()
    if dict(rows.dtypes)[value] in ("double", "float"):
        known &= ~F.isnan(value)
    per_cell = rows.groupBy(series, period).agg(F.max(known).alias("_known"))
    periods = per_cell.select(period).distinct().count()
    kept = per_cell.groupBy(series).agg(F.count_if("_known").alias("_n")).where(1 - F.col("_n") / F.lit(periods) <= threshold)
    return rows.join(kept.select(series), series, "left_semi").select(*long.columns)


def left_align(frames: Sequence[DataFrame], on: Sequence[str], suffixes: Sequence[str] | None = None) -> DataFrame:
    """Chain of left joins: the first frame sets the rows; only clashing columns get a suffix
    (``_1``, ``_2``... or the given ones)."""
    on = list(on)
    out = frames[0]
    for i, f in enumerate(frames[1:], start=1):
        suffix = suffixes[i - 1] if suffixes else f"_{i}"
        clash = [c for c in f.columns if c not in on and c in out.columns]
        f = f.withColumnsRenamed({c: c + suffix for c in clash}) if clash else f
        out = out.join(f, on, "left")
    return out


def outer_align(frames: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """N-way full outer join on the keys (key columns coalesced by the join)."""
    on = list(on)
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, on, "full")
    return out


def label_join(df: DataFrame, labels: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep the rows that have a label."""
    return df.join(labels, list(on), "inner")


def pivot_wide(long: DataFrame, index: Sequence[str], key: str, value: str, keys: Sequence | None = None) -> DataFrame:
    """Long -> one column per key value; pass ``keys`` to fix the columns (no extra job)."""
    g = long.groupBy(*index)
    p = g.pivot(key, list(keys)) if keys is not None else g.pivot(key)
    return p.agg(F.first(value))


def unpivot_long(wide: DataFrame, ids: Sequence[str], values: Sequence[str] | None = None,
                 key: str = "key", value: str = "value") -> DataFrame:
    """Columns -> rows, keeping missing cells."""
    vals = list(values) if values else [c for c in wide.columns if c not in ids]
    return wide.unpivot(list(ids), vals, key, value)


def sort_limit(df: DataFrame, by: Sequence[str], n: int | None = None, ascending: bool = True) -> DataFrame:
    """Order by the columns (NULLs last); with ``n``, the first n rows (a top-k, not a full sort)."""
    order = [F.col(c).asc_nulls_last() if ascending else F.col(c).desc_nulls_last() for c in by]
    out = df.orderBy(*order)
    return out.limit(n) if n is not None else out


def union_batches(batches: Sequence[DataFrame], key: Sequence[str] | None = None) -> DataFrame:
    """Stack batches by column name; with ``key``, one row per key, the earliest batch winning."""
    out = None
    for i, b in enumerate(batches):
        b = b.withColumn("_batch", F.lit(i))
        out = b if out is None else out.unionByName(b, allowMissingColumns=True)
    if key is None:
        return out.drop("_batch")
    cols = [c for c in out.columns if c not in key and c != "_batch"]
    picked = out.groupBy(*key).agg(F.min_by(F.struct(*cols), F.col("_batch")).alias("_r"))
    return picked.select(*key, "_r.*")


def feature_set_union(ranked: DataFrame, feature: str = "feature", extra: Sequence[str] = ()) -> list[str]:
    """Distinct union of several rankings' features (first appearance order), plus ``extra``."""
    rows = ranked.groupBy(feature).agg(F.min("rank").alias("r")).orderBy("r", feature).collect()
    out = [r[feature] for r in rows]
    return out + [e for e in extra if e not in out]


def running_rank(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """1-based position of each row within its group."""
    return df.withColumn("pos", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))


def global_row_number(df: DataFrame, order: Sequence, out: str = "rank") -> DataFrame:
    """1-based position of every row in one total order, without one task holding all rows.

    Rows are range partitioned on the order (Spark samples the bounds, so a partition
    holds a contiguous, size-balanced slice), numbered inside their partition, and
    shifted by the row counts of the partitions before theirs; those counts are one
    small row per partition. The partitioned rows are written once with their partition
    number, so numbering and counts rest on the same partitions. Ties in ``order`` are numbered in an arbitrary order.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged, _ = materialize(df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()), df.sparkSession, "ordered")
    local = ranged.withColumn("_i", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    # One row per partition: the offsets are numbered in a single small window.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_pid").agg(F.count("*").alias("_n"))
                     .select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    return (local.join(offsets, "_pid")
                 .withColumn(out, (F.col("_i") + F.col("_off")).cast("int"))
                 .drop("_pid", "_i", "_off"))


def dedup_keep_first(df: DataFrame, subset: Sequence[str], order: Sequence[str]) -> DataFrame:
    """First row per ``subset`` key by ``order`` (which must end in a unique tie-breaker),
    as a grouped ``min_by`` so the reduction is partial on the map side."""
    cols = [c for c in df.columns if c not in subset]
    picked = df.groupBy(*subset).agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    return picked.select(*subset, "_r.*")
