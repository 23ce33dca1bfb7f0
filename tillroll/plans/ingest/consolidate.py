"""Consolidate storefronts into one set of tables, using surrogate keys to avoid id collisions."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tillroll.functions.terms import line_revenue
from tillroll.model import AMOUNT, CORE_TABLES, TABLES, Table
from tillroll.operators.joins import lookup_join
from tillroll.operators.running import running_sum, with_running_aggregates
from tillroll.plans.ingest.load import load_exports, open_storefront_store
from tillroll.session import run_concurrently
from tillroll.sources.csv_exports import CsvSource
from tillroll.sources.scratch import (
    materialize_and_measure,
    scratch_path,
    short_lived_scratch,
)
from tillroll.sources.shop import Shop
from tillroll.sources.store import TableStore

_KEY_NAMES = {
    "order_items": "line_key",
    "orders": "order_key",
    "products": "product_key",
    "customers": "customer_key",
}


def consolidate_storefronts(
    spark: SparkSession, source: CsvSource, out_dir: str | None = None
) -> DataFrame:
    """Load the exports, consolidate the accepted ones, and return their order lines with surrogate keys.

    In the five tables under ``<out_dir>/combined``, every id is replaced by a positive surrogate key, and each
    record keeps its ``storefront`` and ``source_id``. Keys are permanent, even while a record is missing from
    the exports. A load overwrites only the accepted storefronts' rows, atomically with their key mappings.
    """
    out_dir = out_dir or scratch_path(spark, "consolidated")
    combined_store = _open_combined_store(spark, out_dir)
    accepted = combined_store.partitions_of(
        load_exports(spark, source, out_dir).filter("loadable")
    )
    storefront_store = open_storefront_store(spark, out_dir)
    source_tables = {
        table.name: storefront_store.read(table.name, accepted) for table in CORE_TABLES
    }
    with short_lived_scratch(spark):
        assignments = run_concurrently(
            spark,
            lambda table: _assign_surrogate_keys(
                combined_store, table, source_tables[table.name], accepted
            ),
            CORE_TABLES,
        )
        key_maps, max_keys = (
            dict(zip(source_tables, values)) for values in zip(*assignments)
        )
        tables = {
            table.name: _with_surrogate_keys(source_tables[table.name], table, key_maps)
            for table in CORE_TABLES
        }
        combined_store.publish(
            tables | {f"{name}_keys": key_map for name, key_map in key_maps.items()},
            accepted,
            **max_keys,
        )
    return _lines_with_keys(combined_store, accepted)


def open_consolidated_shop(spark: SparkSession, out_dir: str) -> Shop:
    """Open the consolidated tables as a source for reports across all storefronts."""
    return Shop(_open_combined_store(spark, out_dir).read, has_copies=False)


def _open_combined_store(spark: SparkSession, out_dir: str) -> TableStore:
    return TableStore(spark, f"{out_dir}/combined", col("storefront"))


def _assign_surrogate_keys(
    store: TableStore, table: Table, df: DataFrame, storefronts: Collection[str]
) -> tuple[DataFrame, int]:
    """Return the storefronts' ``source_id`` to ``key`` mapping, including past ids, and the table's maximum key."""
    name = f"{table.name}_keys"
    max_key = store.note(table.name, 0)
    store.declare(
        name, f"source_id {table.columns[table.key]}, storefront string, key bigint"
    )
    existing_keys = store.read(name, storefronts)
    natural_key = ["source_id", "storefront"]
    new_ids = (
        df.select(table.key, "storefront")
        .toDF(*natural_key)
        .join(existing_keys, natural_key, "left_anti")
    )
    new_keys = with_running_aggregates(
        new_ids, [], natural_key[::-1], key=running_sum(lit(1))
    ).withColumn("key", col("key") + max_key + 1)
    return materialize_and_measure(
        existing_keys.unionByName(new_keys), greatest(F.max("key"), lit(max_key))
    )


def _with_surrogate_keys(
    df: DataFrame, table: Table, key_maps: Mapping[str, DataFrame]
) -> DataFrame:
    rekeyed = df.withColumn("source_id", col(table.key))
    for column, referenced_table in {table.key: table.name, **table.parents}.items():
        key_map = key_maps[referenced_table].withColumnRenamed("source_id", column)
        matched = lookup_join(rekeyed, key_map, [column, "storefront"], hot_in=df)
        rekeyed = matched.withColumn(column, col("key")).drop("key")
    return rekeyed.select(*table.columns, "storefront", "source_id")


def _lines_with_keys(store: TableStore, storefronts: Collection[str]) -> DataFrame:
    key_renames = {TABLES[name].key: key_name for name, key_name in _KEY_NAMES.items()}

    def read(name: str) -> DataFrame:
        df = store.read(name, storefronts).withColumnsRenamed(key_renames)
        return df.withColumnRenamed("source_id", TABLES[name].key)

    lines = read("order_items")
    orders = read("orders").select("order_key", "order_id", "customer_key")
    orders = lookup_join(
        orders,
        read("customers").select("customer_key", "customer_id"),
        "customer_key",
        hot_in=orders,
    )
    enriched_lines = lookup_join(
        lines,
        read("products").select("product_key", "product_id"),
        "product_key",
        hot_in=lines,
    )
    revenue = line_revenue().cast(AMOUNT).alias("line_revenue")
    return lookup_join(enriched_lines, orders, "order_key", hot_in=lines).select(
        "storefront", *key_renames, *key_renames.values(), revenue
    )
