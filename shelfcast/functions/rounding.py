"""The two rounding rules of the published numbers.

Suggested quantities round the exact binary value of the prediction to one
decimal (0.15 is stored as 0.1499... and gives 0.1). Forecast rain is scaled by
ten first and the scaled value rounds half to even (0.15 * 10 gives 1.5, then 2,
so 0.2). Whole-degree temperatures round half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_exact(value: Column, digits: int) -> Column:
    """Nearest ``digits``-decimal value to the exact binary value, ties to even."""
    # format_number renders the exact binary value with HALF_EVEN rounding;
    # group separators are removed before casting back.
    text = F.regexp_replace(F.format_number(value, digits), ",", "")
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(text.cast("double"))


def round_exact_1dp(value: Column) -> Column:
    return round_exact(value, 1)


def publish_quantity(value: Column) -> Column:
    """One decimal, floored at 0; negative zero becomes 0."""
    rounded = round_exact_1dp(value)
    return F.when(rounded <= 0, F.lit(0.0)).otherwise(rounded)


def whole_half_even(value: Column) -> Column:
    """Round half to even to an integer."""
    return F.rint(value).cast("int")


def scaled_tenths(value: Column) -> Column:
    """Times ten, rounded half to even, divided by ten."""
    return F.rint(value * 10) / 10
