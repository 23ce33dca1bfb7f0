"""Exact decimal sums, means and percentages."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when

from tillroll.model import AMOUNT, PERCENT

CENT = Decimal("0.01")


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def to_amount(value: Column | str) -> Column:
    """Cast the value to ``AMOUNT``, replacing null with 0."""
    return or_zero(value).cast(AMOUNT)


def money_sum(value: Column | str) -> Column:
    """Sum amounts, returning null if all are null. Uses integer cents, which sum faster than wide decimals."""
    amount = col(value) if isinstance(value, str) else value
    return (F.sum((amount * 100).cast("bigint")) * CENT).cast(AMOUNT)


def total(value: Column | str) -> Column:
    """Sum amounts, treating nulls as 0."""
    return to_amount(money_sum(value))


def rounded_ratio(
    numerator: Column, denominator: Column, result_type: str = AMOUNT
) -> Column:
    """Divide and round to two decimal places, half away from zero. Return null if the denominator is 0.

    Decimal division rounds its last digit, which can push a value just below a half over the boundary.
    Truncating the quotient to three decimal places avoids this double rounding.
    """
    thousandths = call_function(
        "div",
        numerator.cast("decimal(32,2)") * 1000,
        when(denominator != 0, denominator),
    )
    return F.round(thousandths * lit(Decimal("0.001")), 2).cast(result_type)


def percent(part: Column, whole: Column, result_type: str = PERCENT) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded as in ``rounded_ratio``."""
    return rounded_ratio(part * 100, whole, result_type)
