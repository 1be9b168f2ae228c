"""Exact decimal arithmetic on money columns.

Money is ``decimal(10,2)``.  Sums stay exact decimals and are widened to
``decimal(38,2)``.  Means are never taken with ``avg``, whose decimal result
is already rounded to 6 places: a comparison against a mean is done by
cross-multiplying (``x * n > s`` instead of ``x > s / n``), and a mean
rounded to cents is computed from whole cents with integer arithmetic, so
it is rounded exactly once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM_MONEY = T.DecimalType(38, 2)


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """``quantity * price`` as an exact decimal; null if either is null."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q.cast(T.DecimalType(10, 0)) * p


def money_sum(col: Column | str) -> Column:
    """Exact sum as ``decimal(38,2)``; null when every input is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(SUM_MONEY)


def mean_as_double(total: Column, count: Column) -> Column:
    """``total / count`` as the nearest double; null when ``count`` is 0.

    ``total`` is an exact decimal sum, so the only rounding is the final one
    of a double division.
    """
    return F.try_divide(total.cast(T.DoubleType()), count.cast(T.DoubleType()))


def greater_than_mean(value: Column, total: Column, count: Column) -> Column:
    """``value > total / count`` decided exactly, by ``value * count > total``."""
    return (count > 0) & (value * count.cast(T.DecimalType(20, 0)) > total)


def round_mean_half_away(total: Column, count: Column, scale: int = 2) -> Column:
    """``round(total / count, scale)`` with halves away from zero, rounded once.

    ``total`` holds at most ``scale`` decimal places.  With ``u`` the total in
    units of ``10**-scale`` and ``n`` the count, the rounded quotient in those
    units is ``sign(u) * floor((2|u| + n) / (2n))``, computed on integers.
    """
    unit = Decimal(1).scaleb(-scale)
    units = (total * F.lit(10 ** scale)).cast(T.DecimalType(38, 0))
    n = count.cast(T.DecimalType(20, 0))
    a = F.abs(units) * 2 + n
    b = n * 2
    # floor(a / b) without a rounded intermediate: a - (a mod b) is a multiple of b.
    rounded = ((a - F.pmod(a, b)) / b).cast(T.DecimalType(38, 0))
    signed = F.when(units < 0, -rounded).otherwise(rounded)
    return F.when(count > 0, (signed * F.lit(unit)).cast(T.DecimalType(38, scale)))
