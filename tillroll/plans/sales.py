"""Base views of orders and order lines shared by most jobs, with duplicate rows counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    monotonically_increasing_id,
)

from tillroll.functions.terms import (
    has_customer,
    has_valid_rating,
    is_completed,
    is_returned,
    line_revenue,
    mean_rating,
)
from tillroll.operators.joins import lookup_join, union_all
from tillroll.operators.pairs import top_pairs
from tillroll.operators.skew import deduplicate_for_keys, repartition_by_keys
from tillroll.session import tasks_for_table
from tillroll.sources.scratch import materialize, release
from tillroll.sources.shop import Shop


def completed_orders(
    shop: Shop,
    *columns: Column | str,
    where: Column | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Select ``order_id`` and ``columns`` for each completed order matching ``where``, from ``among`` if given."""
    condition = is_completed() if where is None else is_completed() & where
    orders = shop.orders if among is None else among
    filtered_orders = orders.filter(condition).select(shop.keyed("order_id", *columns))
    if not shop.has_copies:
        return filtered_orders
    shop.fit_tasks_to_lines()
    return repartition_by_keys(
        filtered_orders, shop.keyed("order_id"), hot_in=orders
    ).distinct()


def join_raw_order_lines(
    shop: Shop, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join order lines to the given orders without deduplicating them.

    Lines bucketed by order contain no hot keys and are joined in place. For the remaining lines, the task
    count is based on their size on disk, because each task also deduplicates and aggregates its lines.
    """
    order_key = shop.keyed("order_id")
    bucketed, remaining = (
        shop.lines_by_layout if how == "inner" else (None, shop.order_items)
    )
    joined_dfs = [] if bucketed is None else [bucketed.join(orders, order_key)]
    if remaining is not None:
        joined_dfs.append(
            lookup_join(
                remaining,
                orders,
                order_key,
                how,
                hot_in=remaining,
                tasks=tasks_for_table(remaining),
            )
        )
    return union_all(joined_dfs)


def join_distinct_order_lines(
    shop: Shop, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join order lines to the given orders and deduplicate the result.

    Deduplication runs after the join, which has already co-located the duplicates, so the largest table
    is shuffled once. A second shuffle is needed only if a hot order key was split across partitions.
    """
    return shop.without_copies(join_raw_order_lines(shop, orders, how))


def deduplicate_by_order(shop: Shop, df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Deduplicate ``df``, derived from ``source_df`` (orders or lines), ahead of a join or aggregation by order."""
    return (
        deduplicate_for_keys(df, shop.keyed("order_id"), hot_in=source_df)
        if shop.has_copies
        else df
    )


def with_product(
    shop: Shop, lines: DataFrame, *columns: Column | str, how: str = "inner"
) -> DataFrame:
    """Add product columns to order lines. By default, lines with unknown products are dropped."""
    products = shop.products.select(shop.keyed("product_id", *columns))
    num_tasks = tasks_for_table(shop.order_items)
    return lookup_join(
        lines,
        products,
        shop.keyed("product_id"),
        how,
        hot_in=shop.order_items,
        tasks=num_tasks,
    )


def enrich_product_totals(
    shop: Shop, totals: DataFrame, *columns: Column | str
) -> DataFrame:
    """Like ``with_product``, but for line aggregates with one row per product and therefore no hot keys."""
    products = shop.products.select(shop.keyed("product_id", *columns))
    num_tasks = tasks_for_table(shop.order_items)
    if num_tasks:
        # Recompute the join key, or Spark would keep the totals in the aggregation's coalesced partitions.
        totals = totals.withColumn("product_id", greatest("product_id", "product_id"))
    return lookup_join(totals, products, shop.keyed("product_id"), tasks=num_tasks)


def with_customer(
    shop: Shop, orders: DataFrame, *columns: Column | str, how: str = "inner"
) -> DataFrame:
    """Add customer columns to orders. By default, orders from unknown customers are dropped."""
    customers = shop.customers.select(shop.keyed("customer_id", *columns))
    return lookup_join(
        orders, customers, shop.keyed("customer_id"), how, hot_in=shop.orders
    )


def assign_buyer_ids(
    shop: Shop, *columns: Column | str, where: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return completed orders with a numeric ``buyer`` surrogate key, and the customer-to-buyer mapping.

    Like ``completed_orders``, but excludes orders without a customer. The surrogate key is a tenth of the
    size of a ``customer_id``, which matters when every line carries one. Keys differ between runs; the
    mapping is materialized to keep them stable within a run.
    """
    condition = is_completed() & has_customer()
    orders = shop.orders.filter(
        condition if where is None else condition & where
    ).select("order_id", "customer_id", *columns)
    # Materialize the customers before assigning IDs so that a retried task sees the same row order.
    customers = materialize(orders.select("customer_id").distinct())
    buyers = materialize(customers.withColumn("buyer", monotonically_increasing_id()))
    release(customers)
    return (
        shop.without_copies(
            lookup_join(orders, buyers, "customer_id", hot_in=shop.orders).drop(
                "customer_id"
            )
        ),
        buyers,
    )


def categorised_products(shop: Shop) -> DataFrame:
    """Return ``product_id`` and ``category`` for products with a non-null category."""
    return shop.products.select("product_id", "category").filter(
        col("category").isNotNull()
    )


def filter_categorised_lines(shop: Shop, lines: DataFrame) -> DataFrame:
    """Keep the lines that match ``categorised_products`` and add their ``category``."""
    products = categorised_products(shop)
    return lookup_join(
        lines,
        products,
        "product_id",
        hot_in=shop.order_items,
        tasks=tasks_for_table(shop.order_items),
    )


def baskets(shop: Shop) -> DataFrame:
    """Return the distinct known products (``item``) in each completed order (``basket``), materialized for reuse."""
    basket_items = (
        join_raw_order_lines(shop, completed_orders(shop))
        .select("order_id", "product_id")
        .distinct()
    )
    return materialize(with_product(shop, basket_items).toDF("basket", "item"))


def top_product_pairs(shop: Shop, k: int) -> DataFrame:
    """Return the ``k`` product pairs that co-occur in the most ``baskets``, with the count in ``together``.

    Only lines for products that could reach the top ``k`` are joined to their orders.
    """
    known_products = shop.products.select(shop.keyed(col("product_id").alias("item")))
    completed_baskets = completed_orders(shop).withColumnRenamed("order_id", "basket")
    lines = shop.order_items.select(
        shop.keyed(col("order_id").alias("basket"), col("product_id").alias("item"))
    )

    def filter_eligible_items(basket_items: DataFrame) -> DataFrame:
        basket_items = lookup_join(
            basket_items, known_products, shop.keyed("item"), "left_semi", hot_in=lines
        )
        return lookup_join(
            basket_items,
            completed_baskets,
            shop.keyed("basket"),
            "left_semi",
            hot_in=lines,
        )

    pairs = top_pairs(lines, k, shop.scope, eligible=filter_eligible_items)
    return pairs.withColumnsRenamed({"item1": "product1_id", "item2": "product2_id"})


def line_totals(shop: Shop) -> DataFrame:
    """Return the ``priced_lines`` count and ``line_total`` per ``order_id``, omitting orders with no priced lines."""
    order_key = shop.keyed("order_id")

    def aggregate_lines(lines: DataFrame) -> DataFrame:
        priced = deduplicate_by_order(
            shop,
            lines.select(
                *order_key, "order_item_id", "quantity", "unit_price"
            ).dropna(),
            lines,
        )
        return priced.groupBy(order_key).agg(
            count("*").alias("priced_lines"), F.sum(line_revenue()).alias("line_total")
        )

    return union_all(
        aggregate_lines(lines) for lines in shop.lines_by_layout if lines is not None
    )


def orders_with_line_totals(shop: Shop, *columns: str) -> DataFrame:
    """Join each order's ``total_amount`` and ``columns`` to its ``line_totals`` (null if it has no priced lines)."""
    order_key = shop.keyed("order_id")
    orders = deduplicate_by_order(
        shop, shop.orders.select(*order_key, "total_amount", *columns), shop.orders
    )
    return orders.join(line_totals(shop), order_key, "left")


def product_ratings(shop: Shop) -> DataFrame:
    """Compute ``review_count`` and ``avg_rating`` per ``product_id`` from reviews with a valid rating."""
    product_key = shop.keyed("product_id")
    reviews = shop.without_copies(
        shop.reviews.filter(has_valid_rating()).select(
            "review_id", *product_key, "rating"
        )
    )
    return reviews.groupBy(product_key).agg(
        count("*").alias("review_count"), mean_rating().alias("avg_rating")
    )


def product_returns(shop: Shop) -> DataFrame:
    """Count ``total_orders`` and ``returned_orders`` per ``product_id``, over the known orders that contain it."""
    orders = shop.without_copies(
        shop.orders.select(shop.keyed("order_id", is_returned().alias("returned")))
    )
    order_products = (
        join_raw_order_lines(shop, orders)
        .select(*orders.columns, "product_id")
        .distinct()
    )
    return order_products.groupBy(shop.keyed("product_id")).agg(
        count("*").alias("total_orders"), count_if("returned").alias("returned_orders")
    )
