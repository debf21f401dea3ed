"""Exact percentages and integer rounding rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_of(part: str | Column, whole: str | Column, scale: int = 2) -> Column:
    """``part * 100 / whole`` in exact decimals, rounded half up to ``scale`` places.

    Doubles would round 23 of 160 (14.375) down to 14.37; decimals give 14.38.
    A zero ``whole`` gives NULL instead of failing.
    """
    p = (F.col(part) if isinstance(part, str) else part).cast("decimal(20,0)")
    w = (F.col(whole) if isinstance(whole, str) else whole).cast("decimal(20,0)")
    return F.round(F.try_divide(p * F.lit(100), w), scale).cast(f"decimal(10,{scale})")


def round_half_away_int(c: Column) -> Column:
    """Round to a whole number with halves away from zero, as an int."""
    return F.round(c, 0).cast("int")


def round_half_even_int(c: Column) -> Column:
    """Round to a whole number with halves to even, as an int."""
    return F.bround(c, 0).cast("int")
