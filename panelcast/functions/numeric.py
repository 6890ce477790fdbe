"""Numeric expressions: NaN guards, NumPy-compatible rounding, text to number, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def finite_or_null(col: Column) -> Column:
    """NaN and +/-inf become NULL."""
    return F.when(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), col)


def round_half_even(col: Column, digits: int) -> Column:
    """Round half to even the way NumPy does: rint(x * 10^d) / 10^d (adds 0.0 to clear -0.0)."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def parse_decimal(col: Column) -> Column:
    """Trimmed text -> double when it is a decimal number (5e-05 too), else NULL ('.', '#N/A', 'M')."""
    t = F.trim(col)
    return F.when(t.rlike(_DECIMAL), t.cast("double"))


def argmax_label(col: Column) -> Column:
    """0-based position of the first largest value; NULL for a NULL or empty array."""
    return F.when(F.size(col) > 0, F.array_position(col, F.array_max(col)).cast("int") - 1)


def reply_label(col: Column) -> Column:
    """Label of a chat reply: after trimming white space, a sign-free integer literal
    whose value is 0, 1 or 2; otherwise NULL."""
    t = F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
    return F.when(t.rlike(r"^0*[0-2]$"), t.cast("int"))


def binarize(col: Column, threshold: float = 0.0) -> Column:
    """1 if value > threshold else 0 (missing values too)."""
    return F.when(col > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))
