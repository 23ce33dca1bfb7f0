"""Predict order returns from historical category, product and customer return rates."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
)

from tillroll.functions.dates import start_of_day
from tillroll.functions.money import or_zero
from tillroll.functions.terms import is_completed, is_dated, is_returned
from tillroll.model import DEFAULT_CUTOFF
from tillroll.operators.fitting import fit_classifier, with_probability
from tillroll.operators.joins import lookup_join
from tillroll.plans import sales
from tillroll.sources.scratch import materialize, materialize_and_measure, scratch_path
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.sources.store import TableStore

# For each return-rate key, the order count at which the observed rate and the prior have equal weight.
SMOOTHING_COUNTS = {"category": 50, "product_id": 50, "customer_id": 15}

FEATURES = (
    "category_risk",
    "product_risk",
    "worst_product_risk",
    "customer_risk",
    "breadth",
    "value",
    "premium",
)


def order_return_risk(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on orders before the cutoff date and predict the return probability of orders on or after it.

    A logistic regression combines the historical return rates of the order's categories, products and
    customer with its distinct product count and value. The model is saved to ``<out_dir>/return_model`` for
    ``score_return_risk``.
    """
    shop = open_shop(spark, source)
    model_dir = f"{out_dir or scratch_path(spark, 'models')}/return_model"
    orders = (
        shop.orders.filter(is_dated() & (is_completed() | is_returned()))
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "total_amount",
            is_returned().alias("was_returned"),
        )
        .transform(shop.without_copies)
    )
    before_cutoff = col("order_date") < start_of_day(cutoff)
    fit_return_model(shop, orders.filter(before_cutoff), model_dir)
    scored = score_return_risk(shop, orders.filter(~before_cutoff), model_dir)
    return scored.select("order_id", "was_returned", "return_probability")


def fit_return_model(shop: Shop, orders: DataFrame, model_dir: str) -> None:
    """Save return counts from distinct orders labelled with ``was_returned``, and a classifier fitted on them."""
    base_rate_expr = (count_if("was_returned") + 1) / (count("*") + 2)
    orders, base_rate = materialize_and_measure(orders, base_rate_expr)
    order_products = materialize(
        _get_order_products(shop, orders.select("order_id", "was_returned"))
    )
    counts = {
        key: (orders if key == "customer_id" else order_products)
        .groupBy(key)
        .agg(
            count("*").alias(f"{key}_orders"),
            count_if("was_returned").alias(f"{key}_returns"),
        )
        for key in SMOOTHING_COUNTS
    }
    history = TableStore(orders.sparkSession, f"{model_dir}/history")
    history.publish(counts, base_rate=base_rate)
    train_df = _with_features(
        shop,
        orders,
        order_products,
        history,
        own_outcome=col("was_returned").cast("int"),
    )
    train_df = materialize(
        train_df.select("features", col("was_returned").alias("label"))
    )
    fit_classifier(train_df, len(FEATURES), f"{model_dir}/classifier", penalty=0.001)


def score_return_risk(shop: Shop, orders: DataFrame, model_dir: str) -> DataFrame:
    """Add ``return_probability`` to distinct orders. Order status is not used."""
    history = TableStore(orders.sparkSession, f"{model_dir}/history")
    features_df = _with_features(
        shop,
        orders,
        _get_order_products(shop, orders.select("order_id")),
        history,
        own_outcome=None,
    )
    return with_probability(
        features_df, f"{model_dir}/classifier", "return_probability"
    )


def _get_order_products(shop: Shop, orders: DataFrame) -> DataFrame:
    """Return each order's distinct known products with their categories."""
    products = (
        sales.join_raw_order_lines(shop, orders)
        .select(*orders.columns, "product_id")
        .distinct()
    )
    return sales.with_product(shop, products, "category")


def _with_features(
    shop: Shop,
    orders: DataFrame,
    order_products: DataFrame,
    history: TableStore,
    own_outcome: Column | None,
) -> DataFrame:
    """Add the ``FEATURES`` vector to each order. Each risk is the log ratio of a return rate to the base rate.

    Training orders are part of the history, so each order's label (``own_outcome``) is excluded from
    its rates (leave-one-out encoding) to prevent target leakage.
    """
    base_rate = lit(history.note("base_rate"))

    def smoothed_rate(key: str, prior: Column) -> Column:
        order_count = col(f"{key}_orders")
        return_count = col(f"{key}_returns")
        if own_outcome is not None:
            order_count = order_count - 1
            return_count = return_count - own_outcome
        return (or_zero(return_count) + SMOOTHING_COUNTS[key] * prior) / (
            or_zero(order_count) + SMOOTHING_COUNTS[key]
        )

    order_products = lookup_join(
        order_products, history.read("category"), "category", "left"
    )
    order_products = lookup_join(
        order_products,
        history.read("product_id"),
        "product_id",
        "left",
        hot_in=shop.order_items,
    )
    category_rate = smoothed_rate("category", base_rate)
    product_rate = smoothed_rate("product_id", category_rate)
    basket_features = order_products.groupBy("order_id").agg(
        log(avg(category_rate) / base_rate).alias("category_risk"),
        log(avg(product_rate) / base_rate).alias("product_risk"),
        log(F.max(product_rate) / base_rate).alias("worst_product_risk"),
        log1p(count("*")).alias("breadth"),
    )
    buyers = shop.customers.select("customer_id", "is_premium").join(
        history.read("customer_id"), "customer_id", "full"
    )
    with_baskets = orders.join(basket_features, "order_id", "left")
    features_df = lookup_join(
        with_baskets, buyers, "customer_id", "left", hot_in=shop.orders
    ).withColumns(
        {
            "customer_risk": log(smoothed_rate("customer_id", base_rate) / base_rate),
            "value": log1p(greatest("total_amount", lit(0))),
            "premium": col("is_premium").cast("double"),
        }
    )
    return features_df.select(
        *orders.columns,
        array_to_vector(array(*map(or_zero, FEATURES))).alias("features"),
    )
