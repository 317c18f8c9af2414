"""Arithmetic that returns null instead of NaN, infinity or an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TIE_DECIMALS = 9


def finite(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    # x % inf is x for finite x and NaN otherwise, and evaluates an expensive x only once.
    return F.nanvl(value % math.inf, F.lit(None))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null on a missing operand, division by zero or overflow."""
    return finite(F.try_divide(numerator, denominator))


def months_since(season_year: Column, as_of: Column | int) -> Column:
    """Return the number of months from the start of a season to the start of season `as_of`."""
    return (as_of - season_year) * 12


def without_noise(value: Column) -> Column:
    """Round to nine decimals so that results differing only by summation order compare equal."""
    # round() converts every value to a decimal string first; rint() avoids that cost.
    scale = 10.0**TIE_DECIMALS
    return F.when(
        F.abs(value) < 2**53 / scale, F.rint(value * scale) / scale
    ).otherwise(value)
