"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals.

    Spark's ``round`` rounds the shortest decimal form of a double HALF_UP, which
    is half away from zero on the value as written (1.005 -> 1.01).
    """
    return F.round(col, digits)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, or 0 where it is undefined."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator), F.lit(0.0))
