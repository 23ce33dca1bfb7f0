"""Merge the change feed into stored orders.

Orders are stored as *versions*: the order, the change that produced it (null for the snapshot), and a
soft-delete flag. Deleted orders remain as tombstones, so a late-arriving older change cannot restore them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_union, col, collect_set, lit, struct

from tillroll.functions.dates import month_partition
from tillroll.functions.terms import is_delete
from tillroll.model import ORDERS, TIMESTAMP
from tillroll.operators.joins import lookup_join, filter_by_keys
from tillroll.operators.ranking import latest_per_key
from tillroll.sources.scratch import materialize, materialize_and_measure, scratch_path
from tillroll.sources.shop import Source, open_shop
from tillroll.sources.store import TableStore


def orders_merge_changes(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored orders and return the non-deleted orders.

    If ``out_dir`` has no orders yet, it is seeded from the snapshot. Only affected month partitions
    are rewritten. Feeds can be replayed or applied out of order: the latest change always wins.
    """
    shop = open_shop(spark, source)
    store = open_order_store(spark, out_dir or scratch_path(spark, "orders"))
    if not store.has("orders"):
        store.publish({"orders": snapshot_versions(shop.orders)})
    if merge := plan_merge(store, shop.order_changes):
        store.publish({"orders": merge.versions}, merge.months)
    return filter_live_orders(store.read("orders")).select(
        *ORDERS.columns, col("change_id").alias("last_change_id")
    )


@dataclass(frozen=True)
class MergePlan:
    """The partitions affected by a feed (``months``) and their full contents after the merge (``versions``)."""

    months: set[str]
    versions: DataFrame


def open_order_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, root, month_partition("order_date"))


def snapshot_versions(orders: DataFrame) -> DataFrame:
    """Deduplicate snapshot orders and convert them to initial versions that any change supersedes."""
    null_change_cols = {
        "changed_at": lit(None).cast(TIMESTAMP),
        "change_id": lit(None).cast("bigint"),
    }
    return orders.distinct().withColumns({**null_change_cols, "is_deleted": lit(False)})


def change_versions(changes: DataFrame) -> DataFrame:
    """Return the latest version of each order in the change feed."""
    versions = changes.select(
        *ORDERS.columns, "changed_at", "change_id", is_delete().alias("is_deleted")
    )
    return latest_per_key(versions, ["order_id"], ["changed_at", "change_id"])


def version_sort_key() -> Column:
    """Return the sort key for an order's versions. The snapshot version sorts first."""
    return struct("changed_at", "change_id")


def filter_live_orders(versions: DataFrame) -> DataFrame:
    return versions.filter(~col("is_deleted"))


def plan_merge(store: TableStore, changes: DataFrame) -> MergePlan | None:
    """Plan a merge into the store's ``orders``, or return None if it already has these changes or newer ones.

    Unaffected partitions are read only to look up order ids and version sort keys.
    """
    incoming = materialize(change_versions(changes))
    existing = filter_by_keys(store.read("orders"), incoming, "order_id").select(
        "order_id",
        version_sort_key().alias("held_age"),
        store.partition.alias("held_month"),
    )
    upserts, months = materialize_and_measure(
        incoming.join(existing, "order_id", "left").filter(
            col("held_age").isNull() | (version_sort_key() > col("held_age"))
        ),
        array_union(collect_set("held_month"), collect_set(store.partition)),
    )
    if not months:
        return None
    unchanged = lookup_join(
        store.read("orders", months), upserts, "order_id", "left_anti"
    )
    return MergePlan(
        set(months), unchanged.unionByName(upserts.select(*incoming.columns))
    )
