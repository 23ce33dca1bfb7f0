"""Validate, derive and repair order totals using the order lines."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from tillroll.functions.dates import month_partition
from tillroll.functions.money import to_amount, or_zero
from tillroll.functions.terms import has_wrong_total, line_revenue
from tillroll.model import AMOUNT, TOTAL_TOLERANCE
from tillroll.plans import sales
from tillroll.sources.scratch import materialize, scratch_path
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.sources.store import TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairResult:
    """Counts of mismatched totals found by a repair and verified as fixed in the stored table."""

    found: int
    fixed: int


def dq_order_totals(
    spark: SparkSession, source: Source, *, tolerance: Decimal = TOTAL_TOLERANCE
) -> DataFrame:
    """Return the orders whose total differs from the sum of their lines by more than ``tolerance``.

    These are the totals a repair would change. An order without lines has a calculated total of 0.
    Null totals are reported by ``dq_not_null``.
    """
    orders = sales.orders_with_line_totals(open_shop(spark, source))
    return orders.filter(has_wrong_total(tolerance)).select(
        "order_id",
        col("total_amount").alias("current_total"),
        to_amount("line_total").alias("calculated_total"),
    )


def order_total_causes(
    spark: SparkSession, source: Source, *, tolerance: Decimal = TOTAL_TOLERANCE
) -> DataFrame:
    """Return each mismatched total with its likely ``cause``, so that the error can be fixed upstream.

    The first matching cause is used: the order has ``no_priced_lines``; its total is a ``placeholder``
    of 0, has the ``wrong_sign`` or is given ``in_cents``; the difference matches a ``line_left_out`` or a
    ``line_counted_twice``, or is less than 1 (``small_change``). Anything else is ``unexplained``.
    """
    shop = open_shop(spark, source)
    mismatches = materialize(
        sales.orders_with_line_totals(shop).filter(has_wrong_total(tolerance))
    )
    current_total = col("total_amount")
    calculated_total = col("line_total")
    line_error_flags = (
        sales.join_raw_order_lines(shop, mismatches)
        .groupBy("order_id")
        .agg(
            bool_or(current_total == calculated_total - line_revenue()).alias(
                "left_out"
            ),
            bool_or(current_total == calculated_total + line_revenue()).alias(
                "counted_twice"
            ),
        )
    )
    cause = (
        when(calculated_total.isNull(), "no_priced_lines")
        .when(current_total == 0, "placeholder")
        .when(current_total == -calculated_total, "wrong_sign")
        .when(current_total == 100 * calculated_total, "in_cents")
        .when(col("left_out"), "line_left_out")
        .when(col("counted_twice"), "line_counted_twice")
        .when(F.abs(current_total - calculated_total) < 1, "small_change")
        .otherwise("unexplained")
    )
    return mismatches.join(line_error_flags, "order_id", "left").select(
        "order_id",
        current_total.alias("current_total"),
        to_amount(calculated_total).alias("calculated_total"),
        cause.alias("cause"),
    )


def derive_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each order's total from its priced lines, falling back to the current total if it has none.

    This fills in placeholders and missing totals. Unlike a repair, it applies no tolerance and does not
    modify any stored table.
    """
    return sales.orders_with_line_totals(open_shop(spark, source)).select(
        "order_id",
        or_zero("priced_lines").alias("priced_lines"),
        coalesce("line_total", "total_amount").cast(AMOUNT).alias("total_amount"),
    )


def repair_order_totals(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    tolerance: Decimal = TOTAL_TOLERANCE,
) -> DataFrame:
    """Correct the mismatched totals in the stored orders table and return that table.

    If ``out_dir`` has no orders table yet, it is first initialised from the landed orders.
    """
    shop = open_shop(spark, source)
    store = TableStore(
        spark, out_dir or scratch_path(spark, "orders"), month_partition("order_date")
    )
    if not store.has("orders"):
        initial_columns = {
            "total_amount": col("total_amount").cast(AMOUNT),
            "was_fixed": lit(False),
        }
        store.publish({"orders": shop.unique("orders").withColumns(initial_columns)})
    result = repair_stored_totals(store, shop.order_items, tolerance)
    log.info("Order totals: %d found wrong, %d fixed", result.found, result.fixed)
    return store.read("orders")


def repair_stored_totals(
    store: TableStore, lines: DataFrame, tolerance: Decimal = TOTAL_TOLERANCE
) -> RepairResult:
    """Rewrite the order partitions that contain mismatched totals, flagging corrected orders with ``was_fixed``."""
    line_totals = sales.line_totals(Shop.of(order_items=lines))
    mismatches = materialize(
        store.read("orders")
        .join(line_totals, "order_id", "left")
        .filter(has_wrong_total(tolerance))
        .select(
            "order_id",
            to_amount("line_total").alias("worth"),
            store.partition.alias("partition"),
        )
    )
    counts_by_partition = dict(mismatches.groupBy("partition").count().collect())
    if not counts_by_partition:
        return RepairResult(found=0, fixed=0)

    orders = store.read("orders", counts_by_partition)
    corrections = {
        "total_amount": coalesce("worth", "total_amount"),
        "was_fixed": col("was_fixed") | col("worth").isNotNull(),
    }
    corrected = (
        orders.join(mismatches, "order_id", "left")
        .withColumns(corrections)
        .select(*orders.columns)
    )
    store.publish({"orders": corrected}, counts_by_partition)
    verified = (
        store.read("orders", counts_by_partition)
        .join(mismatches, "order_id")
        .filter(col("total_amount") == col("worth"))
    )
    return RepairResult(found=sum(counts_by_partition.values()), fixed=verified.count())
