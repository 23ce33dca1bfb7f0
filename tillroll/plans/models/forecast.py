"""Forecast demand from the recent level, day-of-week seasonality and yearly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, least, lit, posexplode, when

from tillroll.functions.dates import days_between, start_of_day
from tillroll.functions.money import or_zero
from tillroll.model import DEFAULT_AS_OF
from tillroll.plans import sales
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import Source, open_shop

LEVEL_WEEKS = 8
YEAR_WEEKS = 52

# Pseudocounts, in units sold, that shrink each seasonal factor towards 1 (no effect).
WEEKDAY_SHRINKAGE, SEASON_SHRINKAGE = 100, 2000


def category_demand_forecast(
    spark: SparkSession,
    source: Source,
    *,
    start: date = DEFAULT_AS_OF - timedelta(weeks=4),
    weeks: int = 4,
) -> DataFrame:
    """Forecast each category's daily units from ``start`` onwards, alongside the actual units sold.

    The level is the category's daily mean over the last eight weeks. Day-of-week and yearly factors are
    estimated shop-wide, because small categories have too few sales for a reliable estimate.
    """
    if not 1 <= weeks <= YEAR_WEEKS:
        raise ValueError(f"Can forecast 1 to {YEAR_WEEKS} weeks, not {weeks}")
    shop = open_shop(spark, source)
    before_horizon_end = col("order_date") < start_of_day(
        start + timedelta(weeks=weeks)
    )
    orders = sales.completed_orders(
        shop,
        days_between(lit(start), "order_date").alias("day"),
        where=before_horizon_end,
    )
    lines = sales.filter_categorised_lines(
        shop, sales.join_distinct_order_lines(shop, orders).filter(col("quantity") > 0)
    )
    daily_units = materialize(
        lines.groupBy("category", "day").agg(F.sum("quantity").alias("units"))
    )

    day, level_days = col("day"), 7 * LEVEL_WEEKS
    history = daily_units.filter(day < 0)
    recent_units = or_zero(F.sum(when(day >= -level_days, col("units"))))
    days_on_sale = least(greatest(-F.min("day"), lit(7)), lit(level_days))
    levels = history.groupBy("category").agg(
        (recent_units / days_on_sale).alias("level")
    )
    return (
        levels.select(
            "*",
            posexplode(lit(_compute_seasonal_factors(history, weeks))).alias(
                "day", "pattern"
            ),
        )
        .join(daily_units, ["category", "day"], "left")
        .select(
            "category",
            date_add(lit(start), day).alias("order_day"),
            or_zero("units").alias("actual_units"),
            (col("level") * col("pattern")).alias("forecast_units"),
        )
    )


def _compute_seasonal_factors(history: DataFrame, weeks: int) -> list[float]:
    """Return the level multiplier for each forecast day, from the last 60 weeks of shop-wide daily totals."""
    units = np.zeros(7 * (LEVEL_WEEKS + YEAR_WEEKS))
    for day, units_sold in (
        history.filter(col("day") >= -len(units)).groupBy("day").sum("units").collect()
    ):
        units[day] = units_sold
    by_weekday = units.reshape(-1, 7).sum(axis=0)
    by_week = units.reshape(-1, 7).sum(axis=1)
    weekday_factors = (by_weekday + WEEKDAY_SHRINKAGE) / (
        by_weekday.mean() + WEEKDAY_SHRINKAGE
    )

    prior_year_level = by_week[:LEVEL_WEEKS]
    prior_year_horizon = by_week[LEVEL_WEEKS : LEVEL_WEEKS + weeks]
    yearly_factors = (prior_year_horizon + SEASON_SHRINKAGE) / (
        prior_year_level.mean() + SEASON_SHRINKAGE
    )
    has_prior_year_sales = prior_year_level.all()
    return (
        np.outer(
            yearly_factors if has_prior_year_sales else np.ones(weeks), weekday_factors
        )
        .ravel()
        .tolist()
    )
