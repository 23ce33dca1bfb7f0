"""Purchase verification and complaint term analysis for product reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, count, count_if, desc, explode

from tillroll.functions.dates import days_between
from tillroll.functions.money import percent
from tillroll.functions.terms import (
    has_valid_rating,
    is_completed,
    is_returned,
    review_words,
)
from tillroll.operators.as_of import as_of_join
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import top_per_group
from tillroll.plans import sales
from tillroll.sources.shop import Source, open_shop

# A review with this many stars or fewer is a complaint.
LOW_RATING = 2


def verified_purchase_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Match each review to the customer's latest prior purchase of the product, completed or returned.

    Unmatched reviews have ``is_verified`` set to false and are less reliable. One order can verify
    several reviews, and null join keys never match.
    """
    shop = open_shop(spark, source)
    join_keys = ["customer_id", "product_id"]
    reviews = shop.without_copies(
        shop.reviews.select("review_id", *join_keys, "created_at")
    )
    orders = shop.orders.filter(is_completed() | is_returned()).select(
        "order_id", "customer_id", "order_date"
    )
    lines = sales.join_raw_order_lines(shop, shop.without_copies(orders))
    purchases = lines.select(*join_keys, "order_date", "order_id").distinct()
    reviewed_purchases = lookup_join(
        purchases,
        shop.reviews.select(*join_keys).distinct(),
        join_keys,
        hot_in=shop.orders,
    )
    return as_of_join(
        reviews,
        reviewed_purchases,
        join_keys,
        at="created_at",
        since="order_date",
        tiebreak="order_id",
    ).select(
        "review_id",
        col("order_id").isNotNull().alias("is_verified"),
        "order_id",
        days_between("order_date", "created_at").alias("days_after_purchase"),
    )


def review_complaint_terms(
    spark: SparkSession, source: Source, *, min_complaints: int = 5, k: int = 20
) -> DataFrame:
    """Return the top ``k`` terms per category, ranked by the share of their reviews that are low-rated.

    Highlights common product issues. A term is a sequence of letters anywhere in the lower-cased text and
    counts once per review. It must appear in at least ``min_complaints`` one- or two-star reviews to be ranked.
    """
    shop = open_shop(spark, source)
    reviews = shop.reviews.filter(has_valid_rating()).select(
        "review_id", "product_id", "rating", "review_text"
    )
    term_stats = (
        lookup_join(
            reviews, sales.categorised_products(shop), "product_id", hot_in=shop.reviews
        )
        .transform(shop.without_copies)
        .withColumn("term", explode(array_distinct(review_words())))
        .groupBy("category", "term")
        .agg(
            count("*").alias("review_count"),
            count_if(col("rating") <= LOW_RATING).alias("low_count"),
        )
        .filter(col("low_count") >= min_complaints)
        .withColumn("low_pct", percent(col("low_count"), col("review_count")))
    )
    ranked = top_per_group(
        term_stats,
        ["category"],
        [desc("low_pct"), desc("low_count"), "term"],
        k,
        "term_rank",
    )
    return ranked.select(
        "category", "term_rank", "term", "review_count", "low_count", "low_pct"
    )
