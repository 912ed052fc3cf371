"""Exact integer arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(numerator, denominator) -> Column:
    """Exact integer quotient truncated toward zero (SQL ``div``); NULL for a zero divisor."""
    a = _col(numerator).cast("long")
    b = _col(denominator).cast("long")
    return F.when(b != 0, F.call_function("div", a, b))


def integer_mean(column) -> Column:
    """Aggregate: mean of an integer column truncated toward zero, NULL on no values."""
    c = _col(column)
    return int_div(F.sum(c), F.count(c))


def exact_mean(column) -> Column:
    """Aggregate: sum of the non-NULL values divided by their number, as a double."""
    c = _col(column)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
