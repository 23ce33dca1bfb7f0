"""Product and category performance metrics."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    lit,
    sqrt,
    struct,
    when,
)

from tillroll.functions.dates import month_label, month_start
from tillroll.functions.money import to_amount, or_zero, percent, total
from tillroll.functions.terms import is_completed, is_dated, is_returned, line_revenue
from tillroll.model import AMOUNT
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import top_per_group
from tillroll.operators.running import running_sum, with_running_aggregates
from tillroll.plans import sales
from tillroll.session import tasks_for_table
from tillroll.sources.scratch import materialize, materialize_and_measure
from tillroll.sources.shop import Source, open_shop


def top_categories(spark: SparkSession, source: Source, *, k: int = 3) -> DataFrame:
    """Return the top ``k`` categories by product count. Null is treated as a separate category."""
    counts = (
        open_shop(spark, source)
        .products.groupBy("category")
        .agg(count("*").alias("product_count"))
    )
    return counts.orderBy(desc("product_count"), asc_nulls_last("category")).limit(k)


def product_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, margin at catalogue cost, return rate and rating per product, including unsold ones.

    Intended for assortment planning. Units and revenue come from completed orders, the return rate
    from orders of any status, and the average rating from reviews with a valid rating.
    """
    shop = open_shop(spark, source)
    orders = shop.orders.select(
        "order_id", is_completed().alias("completed"), is_returned().alias("returned")
    )
    units_sold = when(col("completed") & col("unit_price").isNotNull(), col("quantity"))
    sales_metrics = (
        sales.join_distinct_order_lines(shop, shop.without_copies(orders))
        .groupBy("order_id", "product_id", "returned")
        .agg(
            F.sum(units_sold).alias("units"),
            total(units_sold * col("unit_price")).alias("revenue"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("units"),
            total("revenue").alias("revenue"),
            count("*").alias("total_orders"),
            percent(count_if("returned"), count("*")).alias("return_rate_pct"),
        )
    )
    scorecard = shop.products
    num_tasks = tasks_for_table(shop.order_items)
    for metrics in (sales_metrics, sales.product_ratings(shop)):
        scorecard = lookup_join(
            scorecard, metrics, "product_id", "left", tasks=num_tasks
        )
    units = or_zero("units")
    revenue = to_amount("revenue")
    return scorecard.select(
        "product_id",
        "category",
        units.alias("units"),
        revenue.alias("revenue"),
        (revenue - units * col("cost")).cast(AMOUNT).alias("gross_margin"),
        or_zero("total_orders").alias("total_orders"),
        "return_rate_pct",
        or_zero("review_count").alias("review_count"),
        "avg_rating",
    )


def product_excess_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Find products with a higher return rate than the rest of their category, with a z-score for each.

    A raw return rate would rank a product with a single, returned order first. ``z_score`` is the excess over
    ``expected_returns`` in standard deviations, so it accounts for sample size. The baseline rate uses Laplace
    smoothing (one extra return in two extra orders), so it is defined even for single-product categories.
    """
    shop = open_shop(spark, source)
    order_count = col("total_orders")
    return_count = col("returned_orders")
    product_counts = sales.enrich_product_totals(
        shop, sales.product_returns(shop), "category"
    )
    product_counts = materialize(
        product_counts.select("product_id", "category", order_count, return_count)
    )
    category_counts = product_counts.groupBy("category").agg(
        F.sum(order_count).alias("all_orders"), F.sum(return_count).alias("all_returns")
    )
    baseline_rate = (col("all_returns") - return_count + 1) / (
        col("all_orders") - order_count + 2
    )
    expected_returns = order_count * baseline_rate
    z_score = (return_count - expected_returns) / sqrt(
        expected_returns * (1 - baseline_rate)
    )
    return (
        lookup_join(
            product_counts, materialize(category_counts), "category", match_nulls=True
        )
        .filter(return_count > expected_returns)
        .select(
            *product_counts.columns,
            expected_returns.alias("expected_returns"),
            z_score.alias("z_score"),
        )
    )


def top_products_per_category(
    spark: SparkSession, source: Source, *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by revenue per category and month, with their previous month's rank.

    The previous rank can exceed ``k``. To avoid ranking whole categories, it is computed by counting
    the products that sort at or ahead of the given product.
    """
    shop = open_shop(spark, source)
    orders = sales.completed_orders(
        shop, month_start("order_date").alias("month"), where=is_dated()
    )
    monthly_revenue = (
        sales.join_distinct_order_lines(shop, orders)
        .groupBy("product_id", "month")
        .agg(total(line_revenue()).alias("revenue"))
    )
    monthly_revenue = materialize(
        monthly_revenue.join(
            shop.products.select("product_id", "category"), "product_id"
        )
    )
    group_keys = ["month", "category"]
    top_products = materialize(
        top_per_group(
            monthly_revenue,
            group_keys,
            [desc("revenue"), "product_id"],
            k,
            "sales_rank",
        )
    )

    previous_month_keys = top_products.select(
        "product_id", add_months("month", -1).alias("month")
    )
    sort_key = struct((-col("revenue")).alias("descending"), "product_id")
    previous_sort_keys = monthly_revenue.join(
        previous_month_keys, ["product_id", "month"]
    ).select(*group_keys, sort_key.alias("leader"))
    previous_ranks = (
        lookup_join(
            monthly_revenue,
            previous_sort_keys,
            group_keys,
            where=sort_key <= col("leader"),
            match_nulls=True,
        )
        .groupBy(
            col("leader.product_id").alias("product_id"),
            add_months("month", 1).alias("month"),
        )
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    return top_products.join(previous_ranks, ["product_id", "month"], "left").select(
        month_label("month").alias("month"),
        "category",
        "sales_rank",
        "product_id",
        "revenue",
        "previous_rank",
    )


def product_abc_classes(
    spark: SparkSession,
    source: Source,
    *,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Classify each product with revenue as A, B or C by the cumulative revenue share of higher-ranked products.

    By default, class A covers the first 80% of completed order revenue and B the next 15%, which helps
    prioritise inventory. The running total is exact and is never computed in a single task.
    """
    shop = open_shop(spark, source)
    lines = sales.join_distinct_order_lines(shop, sales.completed_orders(shop))
    product_revenue = (
        lines.groupBy("product_id")
        .agg(total(line_revenue()).alias("revenue"))
        .filter(col("revenue") > 0)
    )
    product_revenue, total_revenue = materialize_and_measure(
        sales.enrich_product_totals(shop, product_revenue).distinct(), total("revenue")
    )
    ranked = with_running_aggregates(
        product_revenue.withColumn("descending", -col("revenue")),
        [],
        ["descending", "product_id"],
        products_above=running_sum(lit(1)),
        revenue_above=running_sum(col("revenue")),
    )
    revenue_above = to_amount("revenue_above")
    return ranked.select(
        "product_id",
        "revenue",
        (col("products_above") + 1).alias("sales_rank"),
        to_amount(revenue_above + col("revenue")).alias("cumulative_revenue"),
        when(revenue_above < total_revenue * a_share, "A")
        .when(revenue_above < total_revenue * b_share, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
