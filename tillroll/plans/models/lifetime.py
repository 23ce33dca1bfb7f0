"""Customer lifetime value under the modified BG/NBD model (Batislam, Denizel and Filiztekin, 2007).

Active customers purchase at an individual rate. At signup and after each purchase day they churn
with an individual probability. Rates follow a gamma distribution (``shape``, ``scale_days``) and churn
probabilities a beta distribution (``lapse``, ``stay``), both fitted to the whole customer base.
"""

from __future__ import annotations

import logging
import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    try_divide,
)

from tillroll.functions.dates import days_between, start_of_day
from tillroll.functions.money import to_amount, or_zero, total
from tillroll.model import DEFAULT_AS_OF
from tillroll.operators.fitting import maximise_likelihood
from tillroll.operators.joins import union_all
from tillroll.plans import sales
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Shop, Source, open_shop

log = logging.getLogger(__name__)

DAYS_PER_YEAR = 365
INITIAL_PARAMS = {"shape": 0.5, "scale_days": 60.0, "lapse": 0.5, "stay": 5.0}

# Prior weight, in purchase days, for smoothing a customer's per-day metrics towards the shop average.
SHOP_PRIOR_DAYS = 3


def customer_lifetime_value(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    discount_rate: float = 0.1,
) -> DataFrame:
    """Estimate each customer's future gross margin, discounted at an annual rate.

    ``lifetime_value`` is the expected number of future orders, each discounted to the as-of date,
    times ``margin_per_order``. ``lapse_probability`` is the probability that the customer has already
    churned, and ``orders_per_year`` is their order rate if still active. Margins use catalogue cost.
    """
    shop = open_shop(spark, source)
    buyers = materialize(_get_purchase_history(shop, as_of))
    per_visit_means = (
        try_divide(F.sum(name).cast("double"), F.sum("visits"))
        for name in ("orders", "margin")
    )
    avg_orders, avg_margin, history_days = buyers.agg(
        *per_visit_means, F.max("first_days_ago")
    ).first()

    # The observation period starts at the earlier of signup and first order, but not before the order history begins.
    tenure_days = greatest(days_between("signup_date", lit(as_of)), "first_days_ago")
    observed_days = greatest(least(tenure_days, lit(history_days or 0)), lit(0))
    customers = shop.customers.join(buyers, "customer_id", "left").select(
        "customer_id",
        *(or_zero(name).alias(name) for name in ("visits", "orders", "margin")),
        observed_days.alias("watched"),
        or_zero(observed_days - col("last_days_ago")).alias("last_visit"),
    )
    observation_counts = materialize(
        customers.groupBy("visits", "watched", "last_visit").count()
    )
    fitted_params = maximise_likelihood(
        observation_counts, _log_likelihood(), INITIAL_PARAMS
    )
    log.info("Lifetime model: %s", fitted_params)

    visits = col("visits")
    p_active = 1 / (1 + exp(_churn_log_odds()))
    purchase_rate = (col("shape") + visits) / (col("scale_days") + col("watched"))
    churn_rate = (
        purchase_rate * col("lapse") / (col("lapse") + col("stay") + visits + 1)
    )
    smoothed_orders = col("orders") + SHOP_PRIOR_DAYS * (avg_orders or 1.0)
    margin_per_order = (
        col("margin") + SHOP_PRIOR_DAYS * (avg_margin or 0.0)
    ) / smoothed_orders
    daily_orders = purchase_rate * smoothed_orders / (visits + SHOP_PRIOR_DAYS)
    next_year_orders = (
        p_active * daily_orders * -expm1(-churn_rate * DAYS_PER_YEAR) / churn_rate
    )
    discounted_orders = (
        p_active
        * daily_orders
        / (churn_rate + math.log1p(discount_rate) / DAYS_PER_YEAR)
    )
    return customers.withColumns(
        {name: lit(value) for name, value in fitted_params.items()}
    ).select(
        "customer_id",
        col("orders").alias("completed_orders"),
        to_amount(margin_per_order).alias("margin_per_order"),
        (daily_orders * DAYS_PER_YEAR).alias("orders_per_year"),
        (1 - p_active).alias("lapse_probability"),
        next_year_orders.alias("expected_orders_next_year"),
        to_amount(discounted_orders * margin_per_order).alias("lifetime_value"),
    )


def _get_purchase_history(shop: Shop, as_of: date) -> DataFrame:
    """Return each known buyer's purchase days (``visits``), orders, margin, and days since first and last order."""
    days_ago = days_between("order_date", lit(as_of)).alias("days_ago")
    orders = sales.completed_orders(
        shop, "customer_id", days_ago, where=col("order_date") < start_of_day(as_of)
    )
    lines = sales.with_product(
        shop, sales.join_distinct_order_lines(shop, orders), "cost"
    )
    margins = lines.select(
        "customer_id",
        (col("quantity") * (col("unit_price") - col("cost"))).alias("margin"),
    )
    visits = orders.groupBy("customer_id", "days_ago").count()
    return (
        union_all([visits, margins])
        .groupBy("customer_id")
        .agg(
            count("days_ago").alias("visits"),
            F.sum("count").alias("orders"),
            total("margin").alias("margin"),
            F.max("days_ago").alias("first_days_ago"),
            F.min("days_ago").alias("last_days_ago"),
        )
        .join(shop.customers, "customer_id", "left_semi")
    )


def _churn_log_odds() -> Column:
    """Return the log-odds that a customer churned after their last purchase, given their inactivity since."""
    shape, scale, lapse, stay = map(col, INITIAL_PARAMS)
    inactivity_term = F.log((scale + col("watched")) / (scale + col("last_visit")))
    return (
        F.log(lapse / (stay + col("visits")))
        + (shape + col("visits")) * inactivity_term
    )


def _log_likelihood() -> Column:
    shape, scale, lapse, stay = map(col, INITIAL_PARAMS)
    visits = col("visits")
    log_odds = _churn_log_odds()
    purchase_term = (
        _log_rising_factorial(shape, visits)
        + shape * F.log(scale)
        - (shape + visits) * F.log(scale + col("watched"))
    )
    retention_term = _log_rising_factorial(stay, visits + 1) - _log_rising_factorial(
        lapse + stay, visits + 1
    )
    return (
        purchase_term
        + retention_term
        + greatest(log_odds, lit(0))
        + log1p(exp(-F.abs(log_odds)))
    )


def _log_rising_factorial(base: Column, n: Column) -> Column:
    """Return the log of ``base * (base + 1) * ... * (base + n - 1)``."""
    return _log_gamma(base + n) - _log_gamma(base)


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma up to a constant with Stirling's series, shifted by 4 for eight-digit accuracy."""
    shifted = value + 4
    series = 1 / (12 * shifted) - 1 / (360 * shifted**3) + 1 / (1260 * shifted**5)
    return (
        (shifted - 0.5) * F.log(shifted)
        - shifted
        + series
        - F.log(value * (value + 1) * (value + 2) * (value + 3))
    )
