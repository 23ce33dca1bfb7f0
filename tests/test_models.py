"""Tests for holdout accuracy, temporal data leakage, model persistence, and edge-case or missing input."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, log

from tests.support.tables import line, make_order, query, review, collect_rows
from tillroll.model import DEFAULT_AS_OF, DEFAULT_CUTOFF
from tillroll.operators.fitting import maximise_likelihood
from tillroll.plans import models
from tillroll.plans.models.ratings import score_ratings
from tillroll.plans.models.sentiment import score_sentiment
from tillroll.sources.shop import Shop

PURCHASES = """
    SELECT DISTINCT customer_id, product_id, order_date < '2025-08-15'
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE status IN ('paid', 'shipped') AND customer_id IS NOT NULL AND order_date IS NOT NULL
"""


def collect_column_arrays(df):
    """Collect each column as a NumPy array, with rows sorted by the first column."""
    return [np.array(column) for column in zip(*sorted(collect_rows(df)))]


def auc(labels, scores):
    positives = labels.sum()
    return (
        (pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def shop_with_modified_table(spark, input_dir, table_name, transform):
    shop = Shop.landed(spark, input_dir)
    return Shop(
        lambda table: (
            transform(shop.table(table)) if table == table_name else shop.table(table)
        )
    )


def test_rating_model_beats_mean_baseline_without_leakage(spark, sample_dir, out_dir):
    _, actual, predicted = collect_column_arrays(
        models.predict_review_ratings(spark, sample_dir, out_dir)
    )
    cold_start_df = spark.sql("SELECT 'nobody' AS customer_id, -1L AS product_id")
    global_mean = (
        score_ratings(cold_start_df, f"{out_dir}/rating_model").first().predicted_rating
    )
    assert math.dist(actual, predicted) <= 0.92 * math.dist(
        actual, [global_mean] * len(actual)
    )

    flipped_rating = expr("if(created_at >= '2025-08-15', 6 - rating, rating)")
    shop = shop_with_modified_table(
        spark, sample_dir, "reviews", lambda df: df.withColumn("rating", flipped_rating)
    )
    assert collect_column_arrays(models.predict_review_ratings(spark, shop))[
        2
    ] == pytest.approx(predicted)


def test_sentiment_model_uses_full_text_and_is_case_insensitive(
    spark, land, sample_dir, out_dir
):
    _, positive, probability = collect_column_arrays(
        models.review_sentiment_model(spark, sample_dir, out_dir)
    )
    assert auc(positive, probability) >= 0.85

    # Synthetic review texts.
    padding = "parcel " * 5000
    texts = [
        "superb fit",
        "SUPERB Fit",
        f"{padding}superb fit",
        f"{padding}awful fit",
        "?!",
        None,
    ]
    reviews_df = Shop.landed(
        spark, land(reviews=[review(1, None, text=text) for text in texts])
    ).reviews
    reviews_df = score_sentiment(reviews_df, f"{out_dir}/sentiment_model")
    scores_by_text = dict(
        collect_rows(reviews_df, "review_text", "positive_probability")
    )
    assert scores_by_text[texts[0]] == scores_by_text[texts[1]]
    assert scores_by_text[texts[2]] > scores_by_text[texts[3]]
    assert 0 < scores_by_text["?!"] == scores_by_text[None] < 1


def test_return_risk_meets_auc_and_calibration_targets_without_leakage(
    spark, sample_dir
):
    _, returned, probability = collect_column_arrays(
        models.order_return_risk(spark, sample_dir)
    )
    assert auc(returned, probability) >= 0.7
    assert probability.mean() == pytest.approx(returned.mean(), abs=0.03)

    all_returned = expr(
        "if(order_date >= '2025-08-15' AND status IN ('paid', 'shipped'), 'returned', status)"
    )
    shop = shop_with_modified_table(
        spark, sample_dir, "orders", lambda df: df.withColumn("status", all_returned)
    )
    assert collect_column_arrays(models.order_return_risk(spark, shop))[
        2
    ] == pytest.approx(probability)


def test_repurchase_model_meets_auc_and_calibration_targets_without_leakage(
    spark, sample_dir
):
    _, repurchased, probability = collect_column_arrays(
        models.customer_repurchase_model(spark, sample_dir)
    )
    assert auc(repurchased, probability) >= 0.78
    assert probability.mean() == pytest.approx(repurchased.mean(), abs=0.05)

    shop = shop_with_modified_table(
        spark, sample_dir, "orders", lambda df: df.where("order_date < '2025-08-15'")
    )
    assert collect_column_arrays(models.customer_repurchase_model(spark, shop))[
        2
    ] == pytest.approx(probability)


def test_clusters_are_compact_and_sizes_are_persisted(spark, sample_dir, out_dir):
    _, *features, segment = collect_column_arrays(
        models.customer_behaviour_clusters(spark, sample_dir, out_dir)
    )
    points = np.log1p(np.array(features, float).T)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[segment == segment_id].mean(axis=0) for segment_id in range(1, 6)]
    )

    assert ((points - centroids[segment - 1]) ** 2).sum() <= 0.35 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segment - 1
    ).mean() >= 0.95
    assert dict(
        collect_rows(spark.read.parquet(f"{out_dir}/segments"), "segment", "customers")
    ) == Counter(segment)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample_dir):
    daily_sales = query(
        sample_dir,
        """SELECT (category, order_date::DATE), sum(quantity)
           FROM (SELECT DISTINCT * FROM shop_order_items JOIN shop_orders USING (order_id))
           JOIN shop_products USING (product_id)
           WHERE status IN ('paid', 'shipped') AND quantity > 0 GROUP BY ALL""",
    )
    units = Counter(dict(daily_sales))
    start = date(2025, 10, 18)
    category, day, actual, forecast = collect_column_arrays(
        models.category_demand_forecast(spark, sample_dir)
    )
    seasonal_naive = [
        units[c, start + timedelta((d - start).days % 7 - 7)]
        for c, d in zip(category, day)
    ]

    assert list(day) == [start + timedelta(offset) for offset in range(28)] * len(
        set(category)
    )
    assert list(actual) == [units[key] for key in zip(category, day)]
    assert np.abs(forecast - actual).sum() < np.abs(seasonal_naive - actual).sum()
    shop = shop_with_modified_table(
        spark, sample_dir, "orders", lambda df: df.where("order_date < '2025-10-18'")
    )
    assert list(
        collect_column_arrays(models.category_demand_forecast(spark, shop))[3]
    ) == list(forecast)


@pytest.mark.parametrize(
    ("folder", "least_gain"), [("sample_dir", 1.3), ("awkward_dir", 0)]
)
def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    request, spark, out_dir, folder, least_gain
):
    source = request.getfixturevalue(folder)
    past_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for customer, product, is_past in query(source, PURCHASES):
        (past_purchases if is_past else holdout_purchases)[customer].add(product)
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )[10:]
    recommendations = defaultdict(list)
    for customer, *recommendation in sorted(
        collect_rows(models.recommend_products(spark, source, out_dir))
    ):
        recommendations[customer].append(recommendation)

    hits = baseline_hits = 0
    assert recommendations.keys() <= past_purchases.keys()
    for customer, products in past_purchases.items():
        candidates = [product for product in ranked_products if product not in products]
        ranks, recommended_ids, scores = (
            [row[i] for row in recommendations[customer]] for i in range(3)
        )
        assert ranks == list(range(1, len(candidates[:10]) + 1))
        assert len(set(recommended_ids) & set(candidates)) == len(ranks)
        assert scores == sorted(scores, reverse=True)
        hits += len(holdout_purchases[customer] & set(recommended_ids))
        baseline_hits += len(holdout_purchases[customer] & set(candidates[:10]))
    assert hits >= least_gain * baseline_hits
    assert collect_rows(spark.read.parquet(f"{out_dir}/evaluation")) == [
        (hits, baseline_hits)
    ]


def test_lifetime_value_predicts_future_purchases(spark, sample_dir):
    ltv_pdf = models.customer_lifetime_value(
        spark, sample_dir, as_of=DEFAULT_CUTOFF
    ).toPandas()
    holdout_buyers = {
        customer for customer, _, is_past in query(sample_dir, PURCHASES) if not is_past
    }
    purchased = ltv_pdf.customer_id.isin(holdout_buyers).to_numpy()

    assert [(len(ltv_pdf),)] == query(sample_dir, "SELECT count(*) FROM shop_customers")
    assert auc(purchased, ltv_pdf.lifetime_value.astype(float)) >= 0.8
    assert ltv_pdf.lapse_probability.between(0, 1).all()


def test_lapsed_customer_has_lower_lifetime_value_at_equal_order_count(spark, land):
    days_ago = {
        "steady": range(5, 400, 20),
        "silent": range(300, 400, 5),
        "rare": [390, 100],
        "never": [],
    }
    purchases = [
        (name, str(DEFAULT_AS_OF - timedelta(days)))
        for name, offsets in days_ago.items()
        for days in offsets
    ]
    input_dir = land(
        customers=[
            {"customer_id": name, "signup_date": "2024-10-01"} for name in days_ago
        ],
        products=[{"product_id": 1, "cost": 4}],
        orders=[
            make_order(order_id, customer=name, date=day)
            for order_id, (name, day) in enumerate(purchases)
        ],
        order_items=[line(order_id, 1, 2, 10) for order_id in range(len(purchases))],
    )
    predictions = {
        row.customer_id: row
        for row in models.customer_lifetime_value(spark, input_dir).collect()
    }
    assert {row.margin_per_order for row in predictions.values()} == {12}
    assert (
        predictions["silent"].lapse_probability
        > 0.9
        > 0.1
        > predictions["steady"].lapse_probability
    )
    assert (
        predictions["steady"].lifetime_value
        > predictions["rare"].lifetime_value
        > predictions["silent"].lifetime_value
    )


def test_maximum_likelihood_recovers_normal_parameters(spark):
    observations_df = spark.range(1, 100).select(
        col("id").alias("value"), lit(50).alias("count")
    )
    log_likelihood = (
        -log("spread") - ((col("value") - col("centre")) / col("spread")) ** 2 / 2
    )
    fitted_params = maximise_likelihood(
        observations_df, log_likelihood, {"centre": 5.0, "spread": 200.0}
    )
    assert fitted_params == pytest.approx(
        {"centre": 50, "spread": np.arange(1, 100).std()}, rel=0.03
    )


@pytest.mark.parametrize("name", sorted(set(models.__all__) - {"recommend_products"}))
def test_edge_case_input_produces_finite_non_null_values(spark, awkward_dir, name):
    rows = collect_rows(getattr(models, name)(spark, awkward_dir))
    assert rows and len({row[:2] for row in rows}) == len(rows)
    assert all(
        math.isfinite(value) if isinstance(value, float) else value is not None
        for row in rows
        for value in row
    )


@pytest.mark.parametrize("name", models.__all__)
def test_models_handle_empty_training_data(spark, land, name):
    holdout_date = str(DEFAULT_AS_OF)
    input_dir = land(
        customers=[{"customer_id": "ann"}],
        orders=[make_order(1, date=holdout_date)],
        reviews=[review(1, 5, date=holdout_date, text="ok")],
    )
    rows = collect_rows(getattr(models, name)(spark, input_dir))
    scoring_jobs = (
        "customer_lifetime_value",
        "order_return_risk",
        "predict_review_ratings",
        "review_sentiment_model",
    )
    assert len(rows) == (name in scoring_jobs)
    assert all(math.isfinite(row[-1]) for row in rows)


def test_logs_convergence_warning_at_iteration_limit(
    spark, sample_dir, monkeypatch, caplog
):
    monkeypatch.setattr("tillroll.operators.fitting.MAX_ITERATIONS", 1)
    for job in (
        models.customer_behaviour_clusters,
        models.customer_repurchase_model,
        models.customer_lifetime_value,
    ):
        job(spark, sample_dir)
    assert all(
        f"The {model} did not converge" in caplog.text
        for model in ("segments", "classifier", "likelihood")
    )
