"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    """NaN, the missing-value marker of pandas-written files, becomes null."""
    return F.when(~F.isnan(col), col)


def round_half_even(col: Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimals, ties to even, on the scaled double.

    ``round`` rounds ties away from zero and ``bround`` works on the exact
    decimal value; scaling and ``rint`` gives the banker's rounding of the
    scaled double, e.g. 0.25 -> 0.2 at one decimal.
    """
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)
