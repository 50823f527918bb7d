"""Column expressions for counts, ratios and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions.text import as_column


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide two non-negative integers, rounding half up without floating-point error."""
    return F.call_function("div", dividend * 2 + divisor, divisor * 2)


def percent(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded half up; null if ``denominator`` is 0."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    scale = 10**decimals
    return F.when(
        denominator > 0, divide_half_up(numerator * (100 * scale), denominator) / scale
    )


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` unrounded, or 0 if ``denominator`` is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def pairs_among(count: Column | str) -> Column:
    """Return the number of unordered pairs among ``count`` items (n choose 2)."""
    count = as_column(count)
    return F.shiftright(count, 1) * (count - 1 + count % 2)


def total(column: Column | str) -> Column:
    """Sum an integer column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))
