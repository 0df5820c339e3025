"""Exact arithmetic on monetary amounts, stored as decimals with scale 9.

Spark reduces the scale whenever a result's precision would exceed 38, so a plain ``a + b`` on two
amounts silently loses the ninth decimal place. These functions reserve precision to avoid that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, pmod, try_divide, when

from tripmill.functions.columns import ColumnOrName, to_column

NUMERIC = "decimal(38,9)"
_ADDEND_TYPE = "decimal(37,9)"


def to_numeric(value: ColumnOrName) -> Column:
    """Cast to a decimal amount, rounding ties away from zero; NaN and infinity become null."""
    return to_column(value).cast(NUMERIC)


def or_zero(amount: ColumnOrName) -> Column:
    """Coalesce a null amount to 0."""
    return coalesce(amount, lit(0).cast(NUMERIC))


def add(*amounts: ColumnOrName) -> Column:
    """Return the exact row-wise sum of the amounts; null if any is null."""
    return reduce(
        lambda a, b: a.cast(_ADDEND_TYPE) + b.cast(_ADDEND_TYPE),
        map(to_column, amounts),
    )


def subtract(amount: ColumnOrName, deduction: ColumnOrName) -> Column:
    """Return the exact difference of two amounts."""
    return to_column(amount).cast(_ADDEND_TYPE) - to_column(deduction).cast(
        _ADDEND_TYPE
    )


def multiply(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the exact product of an amount and an integer."""
    amount = to_column(amount)
    count = to_column(count)
    integer_part = floor(amount)
    fractional_part = pmod(amount, lit(1)).cast("decimal(10,9)")
    return when(count == 1, amount).otherwise(
        add(integer_part * count, fractional_part * count)
    )


def divide(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide an amount by an integer, to nine decimal places; null if the divisor is 0."""
    return try_divide(amount, count).cast(NUMERIC)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of two numbers as a double; null if the denominator is 0."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def total(amount: ColumnOrName) -> Column:
    """Aggregate: return the exact sum, or 0 if there are no non-null values."""
    return or_zero(F.sum(amount))


def mean(amount: ColumnOrName) -> Column:
    """Aggregate: return the mean to nine decimal places, or null if there are no non-null values.

    ``avg`` would round to 13 places first, and double rounding can change the last digit.
    """
    return divide(F.sum(amount), F.count(amount))
