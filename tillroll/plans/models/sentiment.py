"""Classify review sentiment as positive or negative using only the review text."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat

from tillroll.functions.dates import start_of_day
from tillroll.functions.terms import has_valid_rating, review_words
from tillroll.model import DEFAULT_CUTOFF
from tillroll.operators.fitting import fit_classifier, with_probability
from tillroll.sources.scratch import materialize, scratch_path
from tillroll.sources.shop import Source, open_shop

NEUTRAL_RATING = 3

# Terms are hashed into this many features, so the model's size does not depend on the vocabulary.
TERM_FEATURES = 2**17


def review_sentiment_model(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on reviews before the cutoff date and predict the probability that each later review is positive.

    Ratings of 4 and 5 are positive, and 1 and 2 are negative. Reviews without text are excluded.
    """
    model_dir = f"{out_dir or scratch_path(spark, 'models')}/sentiment_model"
    is_non_neutral = has_valid_rating() & (col("rating") != NEUTRAL_RATING)
    reviews = (
        open_shop(spark, source)
        .reviews.filter(is_non_neutral & (col("review_text") != ""))
        .select(
            "review_id",
            (col("rating") > NEUTRAL_RATING).alias("is_positive"),
            "review_text",
            "created_at",
        )
        .distinct()
    )
    before_cutoff = col("created_at") < start_of_day(cutoff)
    fit_sentiment_model(reviews.filter(before_cutoff), model_dir)
    return score_sentiment(reviews.filter(~before_cutoff), model_dir).drop(
        "review_text", "created_at"
    )


def fit_sentiment_model(reviews: DataFrame, model_dir: str) -> None:
    """Fit and save a model that predicts ``is_positive`` from ``review_text``."""
    train_df = materialize(
        _with_features(reviews).select("features", col("is_positive").alias("label"))
    )
    fit_classifier(train_df, TERM_FEATURES, model_dir, penalty=0.05)


def score_sentiment(reviews: DataFrame, model_dir: str) -> DataFrame:
    """Add ``positive_probability`` to rows with a ``review_text``."""
    return with_probability(_with_features(reviews), model_dir, "positive_probability")


def _with_features(reviews: DataFrame) -> DataFrame:
    """Add hashed binary unigram and bigram features. Bigrams distinguish "not faulty" from "faulty"."""
    words = reviews.withColumn("words", coalesce(review_words(), array()))
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(words)
    terms = with_bigrams.withColumn("terms", concat("words", "pairs"))
    hashed = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=TERM_FEATURES, binary=True
    ).transform(terms)
    return hashed.select(*reviews.columns, "features")
