"""Foreign key repair that inserts placeholder parents instead of dropping orphaned orders, lines or reviews."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillroll.functions.money import or_zero, total
from tillroll.functions.terms import line_revenue
from tillroll.model import CORE_TABLES, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Table
from tillroll.operators.joins import lookup_join, union_all
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize, scratch_path, short_lived_scratch
from tillroll.sources.shop import Shop, Source, open_shop
from tillroll.sources.store import TableStore

log = logging.getLogger(__name__)

# Per parent table: the placeholder column derived from child rows, and its alias in the result.
_DERIVED_COLUMNS = {
    CUSTOMERS.name: ("signup_date", "first_seen_at"),
    PRODUCTS.name: ("created_at", "first_seen_at"),
    ORDERS.name: ("total_amount", "total_amount"),
}

_FOREIGN_KEYS = [(table, key) for table in CORE_TABLES for key in table.parents]


def repair_foreign_keys(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the five core tables with a placeholder for every missing parent, and return the placeholders.

    A placeholder customer or product takes the timestamp of its earliest order or review, and a placeholder
    order's total is the sum of its lines. Placeholders are flagged with ``is_placeholder``, and null keys
    stay null. Rows from earlier runs are retained, and a late-arriving parent replaces its placeholder.
    The tables and the ``violations`` found and fixed per foreign key are published atomically; read the
    tables with ``open_repaired_shop``.
    """
    store = TableStore(spark, out_dir or scratch_path(spark, "repaired"))
    shop = open_shop(spark, source)
    with short_lived_scratch(spark):
        merged_tables = dict(
            run_concurrently(
                spark,
                lambda table: (
                    table.name,
                    _merge_source_with_stored(shop, store, table),
                ),
                CORE_TABLES,
            )
        )
        orphan_dfs = run_concurrently(
            spark,
            lambda foreign_key: materialize(_find_orphans(merged_tables, *foreign_key)),
            _FOREIGN_KEYS,
        )
        repaired_tables = {
            name: df.withColumn("is_placeholder", lit(False))
            for name, df in merged_tables.items()
        }
        for parent in (CUSTOMERS, PRODUCTS, ORDERS):
            orphans = union_all(
                df
                for df, (_, key) in zip(orphan_dfs, _FOREIGN_KEYS)
                if key == parent.key
            )
            repaired_tables[parent.name] = union_all(
                [repaired_tables[parent.name], _build_placeholders(orphans, parent)]
            )
        violation_counts = (
            _count_violations(df, *foreign_key)
            for df, foreign_key in zip(orphan_dfs, _FOREIGN_KEYS)
        )
        store.publish(repaired_tables | {"violations": union_all(violation_counts)})

    for fk_column, found, fixed in store.read(
        "violations"
    ).collect():  # Only five rows, one per foreign key
        log.info("%s: %d rows without a parent, %d fixed", fk_column, found, fixed)
    return union_all(
        _read_placeholders(store, parent) for parent in (CUSTOMERS, PRODUCTS, ORDERS)
    )


def open_repaired_shop(spark: SparkSession, out_dir: str) -> Shop:
    """Open the repaired tables as a source for other jobs."""
    return Shop(TableStore(spark, out_dir).read, has_copies=False)


def _merge_source_with_stored(shop: Shop, store: TableStore, table: Table) -> DataFrame:
    """Return the stored rows upserted with the deduplicated source rows, excluding placeholders.

    Every foreign key check and the final write reuse the result, so it is materialized if it needs a shuffle.
    """

    def drop_placeholders(df: DataFrame) -> DataFrame:
        return (
            df.filter(~col("is_placeholder")) if "is_placeholder" in df.columns else df
        )

    source_df = Shop(
        lambda name: drop_placeholders(shop.table(name)), has_copies=shop.has_copies
    ).unique(table.name)
    if not store.has(table.name):
        return (
            materialize(source_df)
            if shop.has_copies and table.redelivered
            else source_df
        )
    stored_only_df = drop_placeholders(store.read(table.name)).join(
        source_df, table.key, "left_anti"
    )
    return materialize(source_df.union(stored_only_df.select(*source_df.columns)))


def _find_orphans(tables: dict[str, DataFrame], child: Table, key: str) -> DataFrame:
    """Return each orphaned key value, including null, with its row count and earliest timestamp or line total."""
    parent = child.parents[key]
    orphans = lookup_join(
        tables[child.name],
        tables[parent].select(key),
        key,
        "left_anti",
        hot_in=tables[child.name],
    )
    if child is ORDER_ITEMS and parent == PRODUCTS.name:
        orphans = lookup_join(
            orphans,
            tables[ORDERS.name].select("order_id", "order_date"),
            "order_id",
            "left",
        )
    timestamp_column = "order_date" if "order_date" in orphans.columns else "created_at"
    derived_value = (
        total(line_revenue()) if parent == ORDERS.name else F.min(timestamp_column)
    )
    return orphans.groupBy(key).agg(
        count("*").alias("child_rows"), derived_value.alias("derived")
    )


def _build_placeholders(orphans: DataFrame, parent: Table) -> DataFrame:
    derived_column, _ = _DERIVED_COLUMNS[parent.name]
    grouped = orphans.filter(col(parent.key).isNotNull()).groupBy(parent.key)
    metadata_columns = lit(True).alias("is_placeholder"), F.sum("child_rows").alias(
        "child_rows"
    )
    return grouped.agg(F.min("derived").alias(derived_column), *metadata_columns)


def _count_violations(orphans: DataFrame, child: Table, key: str) -> DataFrame:
    row_count = col("child_rows")
    return orphans.agg(
        lit(f"{child.name}.{key}").alias("fk_column"),
        or_zero(F.sum(row_count)).alias("found"),
        or_zero(F.sum(when(col(key).isNotNull(), row_count))).alias("fixed"),
    )


def _read_placeholders(store: TableStore, parent: Table) -> DataFrame:
    derived_column, output_name = _DERIVED_COLUMNS[parent.name]
    key_columns = lit(parent.name).alias("table_name"), col(parent.key).cast(
        "string"
    ).alias("key_value")
    return (
        store.read(parent.name)
        .filter("is_placeholder")
        .select(*key_columns, "child_rows", col(derived_column).alias(output_name))
    )
