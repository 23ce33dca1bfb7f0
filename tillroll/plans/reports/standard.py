"""The ten standard business reports.

Every ranking breaks all ties, so results are deterministic. When the tables contain multiple shops, a
report covers all of them in a single query plan and includes the ``scope`` columns in its output.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    when,
)

from tillroll.functions.dates import month_label, month_start, months_before
from tillroll.functions.money import money_sum, or_zero, percent, rounded_ratio
from tillroll.functions.terms import customer_segment, is_completed, line_revenue
from tillroll.model import AMOUNT, DEFAULT_AS_OF, TOTAL_TOLERANCE
from tillroll.operators.joins import lookup_join, union_all
from tillroll.operators.ranking import top_rows
from tillroll.plans import sales
from tillroll.sources.scratch import materialize, materialize_inline
from tillroll.sources.shop import Source, open_shops

# Size of the initial candidate shortlist in ``top_orders_detail``, as a multiple of ``k``.
SHORTLIST_FACTOR = 20


def standard_reports(
    as_of: date,
) -> dict[str, Callable[[SparkSession, Source], DataFrame]]:
    """Return the ten report functions by name, in their default order, with ``as_of`` bound where needed."""
    return {
        "top_customers_by_spend": partial(top_customers_by_spend, as_of=as_of),
        "monthly_category_revenue": partial(monthly_category_revenue, as_of=as_of),
        "product_pairs": product_pairs,
        "top_rated_products": top_rated_products,
        "cohort_repeat_rate": cohort_repeat_rate,
        "order_total_mismatches": order_total_mismatches,
        "product_return_rate": product_return_rate,
        "aov_by_segment": aov_by_segment,
        "category_yoy_growth": partial(category_yoy_growth, as_of=as_of),
        "top_orders_detail": top_orders_detail,
    }


def top_customers_by_spend(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    months: int = 12,
    k: int = 10,
) -> DataFrame:
    """Return the top ``k`` customers by spend on completed orders in the last ``months`` months.

    The period has no upper bound, so orders dated after ``as_of`` are included.
    """
    shop = open_shops(spark, source)
    recent_orders = shop.orders_from(months_before(as_of, months))
    spend = (
        sales.completed_orders(shop, "customer_id", "total_amount", among=recent_orders)
        .groupBy(shop.keyed("customer_id"))
        .agg(
            money_sum("total_amount").alias("total_spend"),
            count("*").alias("order_count"),
        )
    )
    customers = shop.customers.select(
        shop.keyed("customer_id", "name", "email", "country")
    )
    customer_spend = customers.join(spend, shop.keyed("customer_id"))
    return top_rows(customer_spend, shop.scope, [desc("total_spend"), "customer_id"], k)


def monthly_category_revenue(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF, months: int = 6
) -> DataFrame:
    """Return completed-order revenue by month and category, latest month and highest revenue first.

    The period is not aligned to a month boundary, so its first month is usually partial.
    """
    shop = open_shops(spark, source)
    recent_orders = shop.orders_from(months_before(as_of, months))
    orders = sales.completed_orders(
        shop, month_start("order_date").alias("month"), among=recent_orders
    )
    return (
        sales.with_product(
            shop, sales.join_distinct_order_lines(shop, orders), "category"
        )
        .groupBy(shop.keyed("month", "category"))
        .agg(money_sum(line_revenue()).alias("revenue"))
        .withColumn("month", month_label("month"))
        .orderBy(
            *shop.scope, desc("month"), desc("revenue"), asc_nulls_last("category")
        )
    )


def product_pairs(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """Return the product pairs most often bought in the same completed order, as cross-sell candidates.

    A pair counts once per order. Pairs are keyed by product ID, lower ID first, and reported by name.
    """
    shop = open_shops(spark, source)
    pairs = sales.top_product_pairs(shop, k)
    for side in "12":
        column_mapping = {
            "product_id": f"product{side}_id",
            "name": f"product{side}_name",
        }
        names = shop.products.select(shop.keyed(*column_mapping)).withColumnsRenamed(
            column_mapping
        )
        pairs = names.join(
            broadcast(pairs), shop.keyed(f"product{side}_id")
        )  # at most k rows per shop
    ranked = top_rows(
        pairs, shop.scope, [desc("together"), "product1_id", "product2_id"], k
    )
    return ranked.select(
        shop.keyed(
            "product1_name",
            "product2_name",
            col("together").alias("times_bought_together"),
        )
    )


def top_rated_products(
    spark: SparkSession, source: Source, *, min_reviews: int = 10, k: int = 10
) -> DataFrame:
    """Return the top products by rounded mean rating, among those with at least ``min_reviews`` valid reviews.

    Out-of-range ratings are ignored, and multiple reviews by the same customer all count. Ties go to the
    product with more reviews.
    """
    shop = open_shops(spark, source)
    rated_products = (
        shop.products.select(shop.keyed("product_id", "name", "category"))
        .join(sales.product_ratings(shop), shop.keyed("product_id"), "left")
        .withColumn("review_count", or_zero("review_count"))
        .filter(col("review_count") >= min_reviews)
    )
    return top_rows(
        rated_products,
        shop.scope,
        [desc("avg_rating"), desc("review_count"), "product_id"],
        k,
    )


def cohort_repeat_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of each monthly signup cohort with more than one completed order, latest cohort first.

    This compares how well cohorts convert into repeat buyers. Customers with no orders still count towards
    their cohort, and those with a null signup date form a separate cohort.
    """
    shop = open_shops(spark, source)
    order_counts = (
        sales.completed_orders(shop, "customer_id")
        .groupBy(shop.keyed("customer_id"))
        .count()
    )
    repeat_customers = count_if(col("count") > 1)
    return (
        shop.customers.join(order_counts, shop.keyed("customer_id"), "left")
        .groupBy(shop.keyed(month_start("signup_date").alias("cohort_month")))
        .agg(
            count("*").alias("total_customers"),
            repeat_customers.alias("repeat_customers"),
            percent(repeat_customers, count("*")).alias("repeat_rate_pct"),
        )
        .withColumn("cohort_month", month_label("cohort_month"))
        .orderBy(*shop.scope, desc("cohort_month"))
    )


def order_total_mismatches(
    spark: SparkSession, source: Source, *, tolerance: Decimal = TOTAL_TOLERANCE
) -> DataFrame:
    """Return orders whose total differs from their line total by more than ``tolerance``, largest difference first.

    Orders without priced lines cannot be reconciled and are excluded; ``dq_order_totals`` reports those.
    """
    shop = open_shops(spark, source)
    orders = sales.orders_with_line_totals(shop, "customer_id", "order_date")
    difference = F.abs(col("total_amount") - col("line_total"))
    return (
        orders.filter(difference > lit(tolerance))
        .select(
            *shop.keyed("order_id", "customer_id", "order_date"),
            col("total_amount").alias("order_total"),
            col("line_total").cast(AMOUNT).alias("calculated_total"),
            difference.cast(AMOUNT).alias("difference"),
        )
        # A global sort reads its input twice. Shuffle first to avoid recomputing the join over all orders.
        .hint("rebalance")
        .orderBy(*shop.scope, desc("difference"), "order_id")
    )


def product_return_rate(
    spark: SparkSession, source: Source, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by return rate, computed over orders of any status.

    Returns are recorded at order level, so a return counts against every product in the order. No
    minimum volume is applied; ``product_excess_returns`` accounts for sample size.
    """
    shop = open_shops(spark, source)
    return_rates = (
        sales.enrich_product_totals(
            shop,
            sales.product_returns(shop).filter(col("returned_orders") > 0),
            "name",
            "category",
        )
        .select(
            *shop.keyed("product_id"),
            "name",
            "category",
            "total_orders",
            "returned_orders",
        )
        .withColumn(
            "return_rate_pct", percent(col("returned_orders"), col("total_orders"))
        )
    )
    return top_rows(
        return_rates,
        shop.scope,
        [desc("return_rate_pct"), desc("returned_orders"), "product_id"],
        k,
    )


def aov_by_segment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average completed-order value for premium and regular customers, highest first.

    This shows whether premium membership correlates with larger orders. The mean excludes null totals,
    and ``unique_customers`` counts buyers only. Orders from unknown customers are excluded.
    """
    shop = open_shops(spark, source)
    customer_totals = (
        sales.completed_orders(shop, "customer_id", "total_amount")
        .groupBy(shop.keyed("customer_id"))
        .agg(
            count("*").alias("orders"),
            count("total_amount").alias("priced_orders"),
            money_sum("total_amount").alias("spend"),
        )
    )
    return (
        customer_totals.join(shop.customers, shop.keyed("customer_id"))
        .groupBy(shop.keyed(customer_segment()))
        .agg(
            F.sum("orders").alias("total_orders"),
            count("*").alias("unique_customers"),
            rounded_ratio(money_sum("spend"), F.sum("priced_orders")).alias(
                "avg_order_value"
            ),
            money_sum("spend").alias("total_revenue"),
        )
        .orderBy(*shop.scope, desc("avg_order_value"), "customer_segment")
    )


def category_yoy_growth(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF, k: int = 10
) -> DataFrame:
    """Rank categories by revenue growth in the ``as_of`` calendar year over the full previous year.

    A category with no sales in the current year has null growth and ranks last.
    """
    shop = open_shops(spark, source)
    orders_in_range = shop.orders_from(
        date(as_of.year - 1, 1, 1), date(as_of.year + 1, 1, 1)
    )
    orders = sales.completed_orders(
        shop, F.year("order_date").alias("year"), among=orders_in_range
    )
    years = {
        "current_year_revenue": as_of.year,
        "previous_year_revenue": as_of.year - 1,
    }
    product_totals = (
        sales.join_distinct_order_lines(shop, orders)
        .groupBy(shop.keyed("product_id"))
        .agg(
            *(
                money_sum(when(col("year") == year, line_revenue())).alias(name)
                for name, year in years.items()
            )
        )
    )
    current, previous = map(col, years)
    growth = (
        sales.enrich_product_totals(shop, product_totals, "category")
        .groupBy(shop.keyed("category"))
        .agg(*(money_sum(name).alias(name) for name in years))
        .filter(previous > 0)
        .withColumn("yoy_growth_pct", percent(current - previous, previous, AMOUNT))
    )
    return top_rows(
        growth, shop.scope, [desc("yoy_growth_pct"), asc_nulls_last("category")], k
    )


def top_orders_detail(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """Return the ``k`` largest completed orders with their customer details and product names.

    Eligible orders have a known customer and at least one line with a known product. A shortlist of the
    largest orders nearly always contains the top ``k``, in which case the lines are scanned once and no
    large table is shuffled. Only shops with too few eligible orders in their shortlist fall back to a full
    scan. Product names are aggregated for the top orders only.
    """
    shop = open_shops(spark, source)
    order_key = shop.keyed("order_id")
    sort_columns = [desc("total_amount"), "order_id"]
    completed = shop.orders.filter(is_completed())

    def get_product_lines(orders: DataFrame) -> DataFrame:
        lines = sales.join_raw_order_lines(shop, orders.select(order_key).distinct())
        return sales.with_product(shop, lines, "name").select(
            *order_key, "order_item_id", "product_id", "name"
        )

    def select_top_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
        orders_with_lines = orders.distinct().join(
            lines.select(order_key).distinct(), order_key, "left_semi"
        )
        eligible = sales.with_customer(
            shop, orders_with_lines, "name", "email", "country"
        )
        return materialize_inline(top_rows(eligible, shop.scope, sort_columns, k))

    shortlist = materialize_inline(
        top_rows(completed, shop.scope, sort_columns, SHORTLIST_FACTOR * k)
    )
    lines = materialize(get_product_lines(shortlist))
    top_orders = select_top_orders(shortlist, lines)

    grouped_by_shop = union_all(
        [shortlist, top_orders.withColumn("won", lit(True))]
    ).groupBy(*shop.scope)
    needs_fallback = (count("won") < k) & (
        count_if(isnull("won")) == SHORTLIST_FACTOR * k
    )
    fallback_shops = grouped_by_shop.agg(needs_fallback.alias("is_short")).filter(
        "is_short"
    )
    if not fallback_shops.isEmpty():

        def join_fallback_shops(df: DataFrame, how: str) -> DataFrame:
            return lookup_join(
                df.withColumn("is_short", lit(True)),
                fallback_shops,
                fallback_shops.columns,
                how,
            ).drop("is_short")

        fallback_orders = join_fallback_shops(completed, "left_semi")
        fallback_top_orders = select_top_orders(
            fallback_orders, get_product_lines(fallback_orders)
        )
        top_orders = join_fallback_shops(top_orders, "left_anti").unionByName(
            fallback_top_orders
        )
        lines = lines.unionByName(get_product_lines(fallback_top_orders))

    order_products = (
        lookup_join(lines, top_orders.select(order_key), order_key, "left_semi")
        .distinct()
        .groupBy(order_key)
        .agg(
            expr("listagg(name, ', ') WITHIN GROUP (ORDER BY order_item_id)").alias(
                "product_names"
            ),
            count_distinct("product_id").alias("product_count"),
        )
    )
    return top_rows(
        top_orders.join(order_products, order_key), shop.scope, sort_columns, k
    ).select(
        *order_key,
        *(col(name).alias(f"customer_{name}") for name in ("name", "email", "country")),
        "product_names",
        "product_count",
        "order_date",
        "status",
        col("total_amount").alias("order_total"),
    )
