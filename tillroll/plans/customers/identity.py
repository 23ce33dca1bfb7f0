"""Identity resolution: find the accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    explode,
    isnull,
    lit,
    lower,
    nullif,
    trim,
)

from tillroll.functions.money import total
from tillroll.operators.components import connected_components
from tillroll.operators.joins import lookup_join
from tillroll.plans import sales
from tillroll.sources.shop import Source, open_shop


def customer_identity_clusters(
    spark: SparkSession, source: Source, *, max_accounts_per_key: int = 10
) -> DataFrame:
    """Cluster accounts that match on email, or on name and country, directly or transitively.

    Each account gets its cluster's lowest id, account count and completed-order spend. Match keys shared
    by more than ``max_accounts_per_key`` accounts are treated as placeholders and ignored.
    """
    shop = open_shop(spark, source)
    email, name, country = map(_normalise_text, ("email", "name", "country"))
    match_keys = array(array(email), array(name, country))
    account_keys = shop.customers.select(
        "customer_id", explode(match_keys).alias("trait")
    ).filter(~exists("trait", isnull))
    # Linking each account to the lowest id with the same key gives the same components as linking all pairs.
    key_stats = account_keys.groupBy("trait").agg(
        count("*").alias("holders"), F.min("customer_id").alias("first_holder")
    )
    edges = lookup_join(
        account_keys,
        key_stats.filter(col("holders").between(2, max_accounts_per_key)),
        "trait",
    )
    components = connected_components(edges.select("customer_id", "first_holder")).toDF(
        "customer_id", "person_id"
    )

    accounts = shop.customers.join(components, "customer_id", "left").select(
        "customer_id", coalesce("person_id", "customer_id").alias("person_id")
    )
    orders = sales.completed_orders(shop, "customer_id", "total_amount")
    cluster_totals = (
        accounts.join(
            orders.groupBy("customer_id").agg(total("total_amount").alias("spend")),
            "customer_id",
            "left",
        )
        .groupBy("person_id")
        .agg(count("*").alias("account_count"), total("spend").alias("person_spend"))
    )
    return lookup_join(accounts, cluster_totals, "person_id")


def _normalise_text(column: str) -> Column:
    return nullif(lower(trim(column)), lit(""))
