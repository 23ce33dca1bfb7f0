"""Predict which buyers will order again from their order recency and frequency."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, count_if, lit, log1p, when

from tillroll.functions.dates import days_between, start_of_day, months_before
from tillroll.model import DEFAULT_CUTOFF
from tillroll.operators.fitting import fit_classifier, with_probability
from tillroll.plans import sales
from tillroll.sources.scratch import materialize, scratch_path
from tillroll.sources.shop import Shop, Source, open_shop

FEATURES = (
    "recency",
    "tenure",
    "orders",
    "orders_90d",
    "orders_180d",
    "orders_365d",
    "is_premium",
)


def customer_repurchase_model(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    months: int = 3,
) -> DataFrame:
    """Return each buyer's probability of ordering in the ``months`` from the cutoff date, and the actual outcome.

    The model is trained on the preceding window of the same length, whose labels are all known
    by the cutoff date.
    """
    shop = open_shop(spark, source)
    model_dir = f"{out_dir or scratch_path(spark, 'models')}/repurchase_model"
    fit_repurchase_model(shop, months_before(cutoff, months), cutoff, model_dir)
    return score_repurchase(shop, cutoff, months_before(cutoff, -months), model_dir)


def fit_repurchase_model(shop: Shop, start: date, end: date, model_dir: str) -> None:
    """Fit and save a model of whether customers who ordered before ``start`` order again in ``[start, end)``."""
    train_df = _build_buyer_features(shop, start, end).select(
        "features", col("bought_again").alias("label")
    )
    fit_classifier(materialize(train_df), len(FEATURES), model_dir, penalty=0.001)


def score_repurchase(shop: Shop, start: date, end: date, model_dir: str) -> DataFrame:
    """Return ``repurchase_probability`` as of ``start``, with the ``bought_again`` outcome observed so far."""
    return with_probability(
        _build_buyer_features(shop, start, end), model_dir, "repurchase_probability"
    )


def _build_buyer_features(shop: Shop, start: date, end: date) -> DataFrame:
    """Build features and labels for known customers with orders before ``start``. Features exclude later orders."""
    days_ago = days_between("order_date", lit(start)).alias("days_ago")
    orders = sales.completed_orders(
        shop, "customer_id", days_ago, where=col("order_date") < start_of_day(end)
    )
    order_age = when(col("days_ago") > 0, col("days_ago"))
    history = orders.groupBy("customer_id").agg(
        bool_or(order_age.isNull()).alias("bought_again"),
        F.min(order_age).alias("recency"),
        F.max(order_age).alias("tenure"),
        count(order_age).alias("orders"),
        *(
            count_if(order_age <= days).alias(f"orders_{days}d")
            for days in (90, 180, 365)
        ),
    )
    features = array_to_vector(
        array(*(log1p(col(name).cast("double")) for name in FEATURES))
    )
    buyers = history.filter(col("orders") > 0).join(shop.customers, "customer_id")
    return buyers.select("customer_id", "bought_again", features.alias("features"))
