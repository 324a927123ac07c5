"""Ratios, means and standard deviations with deterministic rounding.

A floating-point mean can round to either side of a tie depending on the order in which partitions are summed.
These functions use exact integer or decimal sums, so results are reproducible on any cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    lit,
    nullifzero,
    sqrt,
    try_divide,
    when,
)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded percentage, or null if the denominator is zero."""
    return try_divide(numerator * 100.0, denominator)


def to_wide_decimal(value: Column) -> Column:
    """Cast an integer to a 38-digit decimal so that products of counts stay exact."""
    return value.cast("decimal(38,0)")


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient truncated toward zero, or null if the denominator is zero."""
    return call_function("div", numerator, nullifzero(denominator))


def rounded_ratio(
    numerator: Column, denominator: Column, places: int = 0, half_even: bool = False
) -> Column:
    """Round the exact quotient of integers or two-decimal amounts, to a bigint if ``places`` is 0, else a double.

    Ties round away from zero, or to even if ``half_even`` is set. One guard digit determines the rounding, and the
    remainder distinguishes an exact tie from a value just above it.
    """
    scale = 10 ** (places + 1)
    scaled = numerator.cast("decimal(33,2)") * scale
    quotient = integer_divide(scaled, denominator)
    rounded = F.round(quotient, -1)
    if half_even:
        rounded = when(
            to_wide_decimal(quotient) * denominator == scaled, bround(quotient, -1)
        ).otherwise(rounded)
    return rounded / scale if places else integer_divide(rounded, lit(scale))


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return the percentage rounded to one decimal place, or null if the denominator is zero."""
    return rounded_ratio(to_wide_decimal(numerator) * 100, denominator, places=1)


def truncated_mean(value: Column | str) -> Column:
    """Aggregate integers to their mean truncated toward zero, or null if there are no values."""
    return integer_divide(F.sum(value), F.count(value)).cast("int")


def rounded_mean(value: Column | str, places: int = 0) -> Column:
    """Aggregate integers or two-decimal amounts to their rounded mean, or null if there are no values."""
    return rounded_ratio(F.sum(value), F.count(value), places)


def rounded_stdev(
    count: Column, total: Column, sum_of_squares: Column, places: int = 0
) -> Column:
    """Compute the rounded sample standard deviation of integers from their sums, or null for fewer than two values."""
    count = to_wide_decimal(count)
    total = to_wide_decimal(total)
    # Scale before taking the square root so that a rounding tie is an exactly representable half.
    variance_numerator = (count * sum_of_squares - total * total) * 100**places
    return F.round(sqrt(ratio(variance_numerator, count * (count - 1)))) / 10**places
