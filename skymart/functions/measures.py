"""Ratios computed from sums and counts, so partial aggregates can be merged before dividing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skymart.functions.numbers import integer_divide


def mean(total_col: str, count_col: str, exact: bool = False) -> Column:
    """Return total / count, or null if the count is 0.

    Unless `exact` is set, the result is truncated toward zero, so -3.7 becomes -3.
    """
    divisor = F.nullif(F.col(count_col), F.lit(0))
    return (
        F.col(total_col) / divisor
        if exact
        else integer_divide(F.col(total_col), divisor)
    )


def percentage(numerator_col: str, denominator_col: str) -> Column:
    """Return 100 * numerator / denominator, unrounded, or null if the denominator is 0."""
    return F.try_divide(F.col(numerator_col) * 100.0, F.col(denominator_col))
