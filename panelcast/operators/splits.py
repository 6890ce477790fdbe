"""Time-ordered splits and contiguous folds over distinct periods.

The split is decided on the distinct periods (one row per month), never on raw
rows, and then joined back; the period table is calendar-bounded.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_counts(n: int, test_size: float = 0.2, val: bool = False) -> tuple[int, int, int]:
    """(train, validation, test) sizes: the first floor((1-t)*n) rows train; with ``val``
    the last ceil(t*m) of the m held-out rows test and the rest validation."""
    n_train = int(math.floor((1 - test_size) * n))
    held = n - n_train
    if not val:
        return n_train, 0, held
    n_test = int(math.ceil(test_size * held))
    return n_train, held - n_test, n_test


def chronological_split(periods: DataFrame, date_col: str = "month_end", test_size: float = 0.2,
                        val: bool = False) -> DataFrame:
    """Label each distinct period 'train', 'validation' or 'test' in time order."""
    p = periods.select(date_col).distinct()
    n = p.count()
    n_train, n_val, _ = split_counts(n, test_size, val)
    # Distinct periods only (a calendar: 12 a year for months), numbered in one window.
    w = Window.orderBy(date_col)
    ranked = p.withColumn("i", F.row_number().over(w))
    split = (F.when(F.col("i") <= n_train, "train")
              .when(F.col("i") <= n_train + n_val, "validation")
              .otherwise("test"))
    return ranked.select(date_col, split.alias("split"))


def contiguous_folds(periods: DataFrame, date_col: str = "month_end", k: int = 5) -> DataFrame:
    """Assign ``k`` consecutive folds in date order; the first n mod k folds get one extra row."""
    p = periods.select(date_col).distinct()
    n = p.count()
    base, extra = divmod(n, k)
    # Fold f starts at f*base + min(f, extra); store the (0-based) start of every fold.
    starts = [f * base + min(f, extra) for f in range(k)]
    # Distinct periods only (a calendar), numbered in one window.
    w = Window.orderBy(date_col)
    ranked = p.withColumn("i", F.row_number().over(w) - 1)
    fold = F.lit(0)
    for f, s in enumerate(starts[1:], start=1):
        fold = F.when(F.col("i") >= s, F.lit(f)).otherwise(fold)
    return ranked.select(date_col, fold.cast("int").alias("fold"))


def hashed_folds(df: DataFrame, id_col: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Shuffled folds: a seeded hash of the row id, repeatable across engines (MD5)."""
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(id_col).cast("string"))), 1, 8), 16, 10)
    return df.withColumn("fold", (h.cast("bigint") % k).cast("int"))
