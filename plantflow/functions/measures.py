"""Arithmetic on daily measures: loads, ratios, strict means, unit conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mass_load(conc: Column, flow: Column) -> Column:
    """kg/day from mg/l and m3/day: ``conc * flow / 1000``; NULL if either is NULL."""
    return conc * flow / F.lit(1000.0)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when either is NULL or the divisor is 0."""
    return F.try_divide(num, den)


def strict_mean(*cols: Column) -> Column:
    """Mean of the columns, NULL when any of them is NULL."""
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total / F.lit(float(len(cols)))


def truncate_scaled(c: Column, factor: float) -> Column:
    """``c * factor`` in double precision, truncated toward zero to an int."""
    return (c * F.lit(float(factor))).cast("int")


def rescale(c: Column, lo: float, hi: float) -> Column:
    """``(c - lo) / (hi - lo)`` without clamping; NULL when ``hi == lo``."""
    return F.try_divide(c - F.lit(float(lo)), F.lit(float(hi) - float(lo)))


def round_half_even(c: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves to the even last digit.

    The last bits of a mean depend on the order of its sum; rounding them away
    first makes a half look the same in every run.
    """
    return F.bround(F.round(c, 10), places)
