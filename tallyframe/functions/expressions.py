"""Small column expressions shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_lit(value: Column | str) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def round_half_away(value: Column | str, places: int) -> Column:
    """Round to ``places`` decimals with halves away from zero.

    Written as ``sign(x) * floor(|x| * 10^p + 0.5) / 10^p`` so the same double
    arithmetic gives the same answer in any SQL engine. Values so large that a
    double holds no such decimals are returned as they are.
    """
    x = col_or_lit(value)
    scale = float(10**places)
    rounded = F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    return F.when(F.abs(x) < F.lit(2.0**53 / scale), rounded).otherwise(x.cast("double"))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that is null for a zero or null divisor instead of failing or infinity."""
    return F.try_divide(col_or_lit(numerator).cast("double"), col_or_lit(denominator).cast("double"))


def strip_ws(value: Column | str) -> Column:
    """Remove leading and trailing white space of every kind (tabs and newlines too)."""
    return F.regexp_replace(col_or_lit(value), r"^\s+|\s+$", "")


def log1p_clipped(value: Column | str) -> Column:
    """ln(1 + max(x, 0)); null stays null."""
    x = col_or_lit(value)
    return F.log1p(F.when(x < 0, F.lit(0.0)).otherwise(x.cast("double")))


def sigmoid(linear: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear))
