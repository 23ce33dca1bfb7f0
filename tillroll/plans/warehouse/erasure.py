"""Erase dormant customer accounts while preserving the revenue from their orders."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit

from tillroll.functions.dates import start_of_day, months_before
from tillroll.functions.money import or_zero
from tillroll.model import CUSTOMERS, DEFAULT_AS_OF, ORDERS, REVIEWS, Table
from tillroll.operators.joins import lookup_join, union_all
from tillroll.session import run_concurrently
from tillroll.sources.files import Folder
from tillroll.sources.parquet import REPLACED, replacing
from tillroll.sources.scratch import materialize, scratch_path, short_lived_scratch
from tillroll.sources.shop import Shop, Source, open_shop

log = logging.getLogger(__name__)

# ID of the placeholder account that orders of erased accounts are reassigned to.
SHARED_ACCOUNT = "erased"

_PERSONAL_TABLES = (CUSTOMERS, ORDERS, REVIEWS)


def erase_dormant_customers(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    months: int = 12,
) -> DataFrame:
    """Write customers, orders and reviews without dormant accounts, and return each output row's key and customer ID.

    An account is dormant if its signup, orders and reviews are all more than ``months`` months old; accounts with
    no timestamps are retained. A dormant account's customer row and reviews are deleted, and its orders are
    reassigned to ``SHARED_ACCOUNT``, which always exists in the output. Rows with a null or unmatched customer ID
    are unchanged. The operation is idempotent.

    The full tables are only materialised in scratch space, which is cleaned up on success or failure. The output
    tables and a ``report`` of the counts are published together to ``<out_dir>/tables`` and can be read with
    ``Shop.stored``. The source and the output of earlier runs are not removed, so their owner must delete them to
    complete an erasure.
    """
    shop = open_shop(spark, source)
    out_dir = out_dir or scratch_path(spark, "erasure")
    with short_lived_scratch(spark), replacing(spark, out_dir) as staging_dir:
        inputs = run_concurrently(
            spark,
            materialize,
            (shop.without_copies(shop.table(t.name)) for t in _PERSONAL_TABLES),
        )
        dormant_accounts = materialize(
            _find_dormant_accounts(*inputs, active_from=months_before(as_of, months))
        )
        outputs = _erase_accounts(*inputs, dormant_accounts) | {
            "report": _build_erasure_report(dormant_accounts)
        }
        run_concurrently(
            spark,
            lambda name: outputs[name].write.parquet(f"{staging_dir}/tables/{name}"),
            outputs,
        )

    output_shop = Shop.stored(spark, f"{out_dir}/tables")
    log.info(
        "Erased %d accounts, removed %d reviews and passed on %d orders",
        *output_shop.table("report").first(),
    )
    if Folder(spark, f"{out_dir}/{REPLACED}").names():
        log.warning(
            "Earlier tables in %s/%s may still hold erased accounts", out_dir, REPLACED
        )
    return union_all(
        _select_keys_and_customer_id(output_shop, table) for table in _PERSONAL_TABLES
    )


def _find_dormant_accounts(
    customers: DataFrame, orders: DataFrame, reviews: DataFrame, active_from: date
) -> DataFrame:
    """Return each known ``customer_id`` last active before ``active_from``, with ``orders`` and ``reviews`` counts."""
    activity = union_all(
        [
            customers.selectExpr(
                "customer_id", "signup_date AS moment", "true AS is_account"
            ),
            orders.selectExpr("customer_id", "order_date AS moment", "order_id"),
            reviews.selectExpr("customer_id", "created_at AS moment", "review_id"),
        ]
    )
    is_dormant = bool_or("is_account") & (F.max("moment") < start_of_day(active_from))
    return (
        activity.filter(col("customer_id") != SHARED_ACCOUNT)
        .groupBy("customer_id")
        .agg(
            is_dormant.alias("is_dormant"),
            count("order_id").alias("orders"),
            count("review_id").alias("reviews"),
        )
        .filter("is_dormant")
        .drop("is_dormant")
    )


def _erase_accounts(
    customers: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    accounts_to_erase: DataFrame,
) -> dict[str, DataFrame]:
    id_mapping = accounts_to_erase.select(
        "customer_id", lit(SHARED_ACCOUNT).alias("_heir")
    )
    retained_customers = lookup_join(customers, id_mapping, "customer_id", "left_anti")
    if customers.filter(col("customer_id") == SHARED_ACCOUNT).isEmpty():
        placeholder_account = customers.sparkSession.range(1).select(
            lit(SHARED_ACCOUNT).alias("customer_id")
        )
        retained_customers = union_all([retained_customers, placeholder_account])
    joined_orders = lookup_join(
        orders, id_mapping, "customer_id", "left", hot_in=orders
    )
    return {
        CUSTOMERS.name: retained_customers,
        ORDERS.name: joined_orders.withColumn(
            "customer_id", coalesce("_heir", "customer_id")
        ).drop("_heir"),
        REVIEWS.name: lookup_join(
            reviews, id_mapping, "customer_id", "left_anti", hot_in=reviews
        ),
    }


def _build_erasure_report(dormant_accounts: DataFrame) -> DataFrame:
    return dormant_accounts.agg(
        count("*").alias("accounts_erased"),
        or_zero(F.sum("reviews")).alias("reviews_removed"),
        or_zero(F.sum("orders")).alias("orders_passed_on"),
    )


def _select_keys_and_customer_id(shop: Shop, table: Table) -> DataFrame:
    key_cols = lit(table.name).alias("table_name"), col(table.key).cast("string").alias(
        "key_value"
    )
    return shop.table(table.name).select(*key_cols, "customer_id")
