"""Shared business definitions, expressed over the standard column names."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from tillroll.functions.money import rounded_ratio
from tillroll.model import (
    COMPLETED_STATUSES,
    MAX_RATING,
    MEAN_RATING,
    MIN_RATING,
    TOTAL_TOLERANCE,
)


def any_null(columns: Iterable[str]) -> Column:
    return reduce(or_, map(isnull, columns), lit(False))


def is_completed() -> Column:
    """True if the order's status counts toward revenue. Statuses must match exactly."""
    return col("status").isin(*COMPLETED_STATUSES)


def is_returned() -> Column:
    return col("status") == "returned"


def is_dated() -> Column:
    return col("order_date").isNotNull()


def has_customer() -> Column:
    """True if ``customer_id`` is not null. Does not check that the customer exists."""
    return col("customer_id").isNotNull()


def is_delete() -> Column:
    """True if the change event deletes its order. All other operations carry the full order record."""
    return col("op") == "delete"


def has_valid_rating() -> Column:
    return col("rating").between(MIN_RATING, MAX_RATING)


def mean_rating() -> Column:
    """Compute the mean rating, rounded to two decimal places."""
    return rounded_ratio(F.sum("rating"), count("rating"), MEAN_RATING)


def review_words() -> Column:
    """Tokenize the full review text into lowercase words (runs of letters), preserving order."""
    return regexp_extract_all(lower("review_text"), lit(r"\p{L}+"), 0)


def line_revenue() -> Column:
    """Return the order line's revenue, or null if its quantity or unit price is null."""
    return col("quantity") * col("unit_price")


def has_wrong_total(tolerance: Decimal = TOTAL_TOLERANCE) -> Column:
    """True if ``total_amount`` is not null and differs from ``line_total`` (0 if null) by more than ``tolerance``."""
    abs_diff = F.abs(col("total_amount") - coalesce("line_total", lit(0)))
    return coalesce(abs_diff > lit(tolerance), lit(False))


def premium_flag() -> Column:
    """Parse the raw ``is_premium`` string as a boolean. Only the exact string ``True`` is true."""
    return col("is_premium").eqNullSafe("True")


def customer_segment() -> Column:
    return (
        when(col("is_premium"), "Premium")
        .otherwise("Regular")
        .alias("customer_segment")
    )
