"""Rounding to one decimal place using the exact binary value of a double.

Spark's ``round`` and ``bround`` use the decimal string representation, so they treat 7.35 as a tie although the double
is slightly below 7.35. Published ratings use the binary value: 7.35 rounds to 7.3, 7.45 rounds to 7.5, and only
exactly representable values such as 7.25 are ties.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when


def round_half_even(value: Column) -> Column:
    """Round to one decimal place, with exact ties rounded to even (7.25 becomes 7.2)."""
    return _round_to_tenths(value, ties_up=False)


def round_half_up(value: Column) -> Column:
    """Round to one decimal place, with exact ties rounded up (7.25 becomes 7.3)."""
    return _round_to_tenths(value, ties_up=True)


def _round_to_tenths(value: Column, ties_up: bool) -> Column:
    scaled = value * 10
    nearest = rint(scaled)
    # 8x and 2x are exact, so this recovers the exact rounding error from multiplying by ten.
    error = value * 2 - (scaled - value * 8)
    upper, lower = scaled + 0.5, scaled - 0.5
    tie_result = (
        when(error > 0, upper)
        .when(error < 0, lower)
        .otherwise(upper if ties_up else nearest)
    )
    return when(F.abs(scaled - nearest) == 0.5, tie_result).otherwise(nearest) / 10
