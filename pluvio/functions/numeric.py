"""Rounding and number formatting that match NumPy / Python semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int = 3) -> Column:
    """Scale, round half to even, unscale, as NumPy's ``round`` does.

    Spark's ``round`` and ``bround`` work on the decimal expansion, so they
    give 0.502 for 0.5015 where NumPy gives 0.501.
    """
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def fixed_decimals(x: Column, decimals: int) -> Column:
    """``x`` printed with exactly ``decimals`` decimals, no grouping separator.

    ``format_number`` rounds the exact binary value half to even, like
    Python's ``format(x, '.1f')``; the grouping commas it adds are removed.
    """
    return F.regexp_replace(F.format_number(x, decimals), ",", "")


def grouped_integer(x: Column) -> Column:
    """Whole number with ',' between groups of three digits (12345 -> '12,345')."""
    return F.format_number(x, 0)
