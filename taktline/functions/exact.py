"""Metrics computed from exact integer sums and rounded half up to two decimals.

Floating-point sums depend on the order in which partitions are added, so a value on a rounding tie
can change between runs. Integer sums merge exactly, so results are the same regardless of
partitioning and whether they are aggregated from cycles or from daily subtotals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    floor,
    lit,
    rint,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from taktline.functions.columns import ColumnOrName, as_column


def wide(value: ColumnOrName) -> Column:
    """Cast an integer to ``decimal(38, 0)`` to avoid overflow in products and sums of squares."""
    return as_column(value).cast("decimal(38, 0)")


def squared(value: ColumnOrName) -> Column:
    """Return the exact square of an integer."""
    return wide(value) * wide(value)


def integer_divide(numerator: ColumnOrName, denominator: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", as_column(numerator), lit(denominator))


def to_hundredths(value: ColumnOrName) -> Column:
    """Convert a value with two decimals to an integer number of hundredths."""
    return rint(as_column(value) * 100).cast("bigint")


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of two non-negative integers to two decimals, or 0 if undefined."""
    num, denom = wide(numerator), wide(denominator)
    return (
        zeroifnull(when(denom > 0, integer_divide(num * 200 + denom, denom * 2))) / 100
    )


def scaled_variance(
    count: ColumnOrName, total: ColumnOrName, sum_squares: ColumnOrName
) -> Column:
    """Return the population variance of integers times ``count`` squared, an exact integer."""
    return wide(count) * wide(sum_squares) - squared(total)


def rounded_stddev(
    count: ColumnOrName,
    total: ColumnOrName,
    sum_squares: ColumnOrName,
    *,
    per_unit: int = 1,
) -> Column:
    """Return the population standard deviation to two decimals, or 0 if there are no values.

    The values are integers in units of ``1 / per_unit`` of the result's unit. A floating-point
    square root gives two candidate hundredths, and an exact integer comparison with their midpoint
    decides the rounding direction.
    """
    scaled_var = scaled_variance(count, total, sum_squares)
    divisor = as_column(count) * per_unit
    lower = floor(try_divide(sqrt(scaled_var) * 100, divisor))
    should_round_up = scaled_var * 200**2 >= squared(wide(lower * 2 + 1) * divisor)
    return zeroifnull(lower + should_round_up.cast("int")) / 100
