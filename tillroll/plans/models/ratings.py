"""Predict ratings from the global mean plus product and customer effects."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, greatest, least, lit

from tillroll.functions.dates import start_of_day
from tillroll.functions.money import or_zero
from tillroll.functions.terms import has_valid_rating
from tillroll.model import DEFAULT_CUTOFF, MAX_RATING, MIN_RATING
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import materialize_and_measure, scratch_path
from tillroll.sources.shop import Source, open_shop
from tillroll.sources.store import TableStore

# Pseudocounts, in reviews, that shrink each effect towards zero.
PRODUCT_SHRINKAGE, CUSTOMER_SHRINKAGE = 2, 4


def predict_review_ratings(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on ratings before the cutoff date and predict every rating on or after it."""
    model_dir = f"{out_dir or scratch_path(spark, 'models')}/rating_model"
    reviews = (
        open_shop(spark, source)
        .reviews.filter(has_valid_rating())
        .drop("review_text")
        .dropna()
        .distinct()
    )
    before_cutoff = col("created_at") < start_of_day(cutoff)
    fit_rating_model(reviews.filter(before_cutoff), model_dir)
    return score_ratings(reviews.filter(~before_cutoff), model_dir).select(
        "review_id", "rating", "predicted_rating"
    )


def fit_rating_model(reviews: DataFrame, model_dir: str) -> None:
    """Fit and save the mean rating, the product effects, and the customer effects on the remaining residuals."""
    reviews, mean = materialize_and_measure(
        reviews.select("product_id", "customer_id", "rating"),
        coalesce(avg("rating"), lit((MIN_RATING + MAX_RATING) / 2)),
    )
    residual = col("rating") - mean
    product_effects = reviews.groupBy("product_id").agg(
        _shrunk_mean(residual, PRODUCT_SHRINKAGE).alias("product_effect")
    )
    customer_effects = (
        lookup_join(reviews, product_effects, "product_id", hot_in=reviews)
        .groupBy("customer_id")
        .agg(
            _shrunk_mean(residual - col("product_effect"), CUSTOMER_SHRINKAGE).alias(
                "customer_effect"
            )
        )
    )
    TableStore(reviews.sparkSession, model_dir).publish(
        {"products": product_effects, "customers": customer_effects}, mean=mean
    )


def score_ratings(df: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_rating`` to rows with a ``customer_id`` and a ``product_id``, even if unseen in training."""
    model = TableStore(df.sparkSession, model_dir)
    with_effects = lookup_join(df, model.read("products"), "product_id", "left")
    with_effects = lookup_join(
        with_effects, model.read("customers"), "customer_id", "left"
    )
    prediction = (
        model.note("mean") + or_zero("product_effect") + or_zero("customer_effect")
    )
    clamped = least(greatest(prediction, lit(MIN_RATING)), lit(MAX_RATING))
    return with_effects.select(*df.columns, clamped.alias("predicted_rating"))


def _shrunk_mean(value: Column, shrinkage: int) -> Column:
    """Return the mean shrunk towards zero. The sum uses decimals so that it does not depend on row order."""
    return F.sum(value.cast("decimal(8,6)")).cast("double") / (count("*") + shrinkage)
