"""Null-safe arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Small constant added to a ratio's divisor, as the forecast features define it.
RATIO_EPSILON = 0.000001


def nan_to_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def ratio(numerator: Column, denominator: Column, epsilon: float = RATIO_EPSILON) -> Column:
    """numerator / (denominator + epsilon); null for a null input or a zero divisor."""
    return F.try_divide(numerator, denominator + F.lit(epsilon))
