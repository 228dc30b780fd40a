"""Exact decimal arithmetic for order amounts and window averages."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(amount: Column) -> Column:
    """Round a decimal to cents, ties away from zero (``ROUND_HALF_UP`` on decimals)."""
    return F.round(amount, 2)


def average_cents(revenue: Column, orders: Column) -> Column:
    """``revenue / orders`` rounded once to cents, ties away from zero.

    The quotient of ``decimal(22,2)`` by a count keeps 18 fractional digits,
    so the single rounding step is exact; ``avg`` would round to 6 digits
    first and could round twice.
    """
    return round_cents(revenue / orders.cast("decimal(20,0)"))


def fits_abs(value: Column, limit: str) -> Column:
    """True when ``|value| <= limit``; ``limit`` is a decimal literal such as ``'99999999.99'``."""
    return F.abs(value) <= F.lit(Decimal(limit))
