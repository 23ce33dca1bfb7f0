"""Table-level checks for the constraints that a database would enforce row by row.

Checks run on the tables as stored, so duplicate rows are counted unless noted otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tillroll.functions.money import or_zero
from tillroll.functions.terms import (
    any_null,
    has_valid_rating,
    has_wrong_total,
    line_revenue,
)
from tillroll.model import CORE_TABLES, ORDERS, TABLES, Table
from tillroll.operators.joins import union_all
from tillroll.sources.shop import Shop, Source, open_shop

# Columns needed by the order total check, in addition to ``order_id``.
_TOTAL_COLUMNS = {
    "orders": ("total_amount",),
    "order_items": ("order_item_id", "quantity", "unit_price"),
}


def dq_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows in each of the five core tables, as a cheap check after ingestion."""
    return _table_counts(open_shop(spark, source)).select("table_name", "row_count")


def dq_null_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows with any null foreign key, for each table that has foreign keys."""
    counts = _table_counts(open_shop(spark, source))
    return counts.select("table_name", col("null_keys").alias("null_rows")).filter(
        col("null_rows").isNotNull()
    )


def dq_fk_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Return orphaned foreign key values, including null, with the row count for each.

    The values identify the parent records to request from upstream. A parent counts as present even if
    it is an orphan itself.
    """
    shop = open_shop(spark, source)
    return union_all(
        _find_missing_parents(shop, table)
        for table in CORE_TABLES
        if _get_child_tables(table)
    )


def dq_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find primary key values and SKUs that occur in more than one row.

    Loaded tables have no duplicates. For landed tables this shows how much data was redelivered, since
    identical rows are counted separately. Nulls are never treated as duplicates.
    """
    shop = open_shop(spark, source)
    return union_all(
        shop.table(table.name)
        .groupBy(key)
        .agg(count(key).alias("occurrences"))
        .filter(col("occurrences") > 1)
        .select(
            _qualified_name(table, key).alias("key_column"),
            _key_as_string(key),
            "occurrences",
        )
        for table in CORE_TABLES
        for key in (table.key, *table.unique)
    )


def dq_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls in every column, since all columns are required. Each table is scanned once."""
    shop = open_shop(spark, source)
    return union_all(
        shop.table(table.name)
        .agg(*(count_if(isnull(name)).alias(name) for name in table.columns))
        .unpivot([], list(table.columns), "column", "violations")
        .select(
            concat(lit(f"{table.name}."), "column").alias("column_name"), "violations"
        )
        for table in CORE_TABLES
    )


def dq_rating_range(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct reviews with an out-of-range rating. Null ratings are reported by ``dq_not_null``."""
    return (
        open_shop(spark, source)
        .reviews.filter(~has_valid_rating())
        .select("review_id", "rating")
        .distinct()
    )


def dq_integrity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise row counts, null foreign keys, orphans and mismatched order totals in one report.

    Foreign keys without orphans are omitted. All metrics come from one aggregation per parent key, so no
    table is scanned more than twice.
    """
    shop = open_shop(spark, source)
    checks = union_all(
        _run_key_checks(shop, table)
        for table in CORE_TABLES
        if _get_child_tables(table)
    )
    return checks.filter((col("check_name") != "orphans") | (col("value") > 0))


def _run_key_checks(shop: Shop, parent: Table) -> DataFrame:
    """Run the integrity checks that group by the parent's primary key.

    Counts orphans in each child table and, for orders, mismatched totals. Row and null key counts cover
    the tables whose first foreign key (or primary key, if they have none) is this key.
    """
    key = parent.key
    children = _get_child_tables(parent)
    tables = [parent, *(TABLES[name] for name in children)]
    tables_to_count = [
        table for table in tables if next(iter(table.parents), table.key) == key
    ]

    def select_check_columns(table: Table) -> DataFrame:
        columns = [
            key,
            lit(True).alias(table.name),
            *(_TOTAL_COLUMNS[table.name] if parent is ORDERS else ()),
        ]
        if table in tables_to_count and table.parents:
            columns.append(any_null(table.parents).alias(f"{table.name}_nulls"))
        return shop.table(table.name).select(*columns)

    df, row_weight = union_all(map(select_check_columns, tables)), lit(1)
    flag_columns = [name for name, dtype in df.dtypes if dtype == "boolean"]
    amount_aggregates = []
    is_orphan = col(parent.name).isNull() | col(key).isNull()
    checks = {("row_count", table.name): col(table.name) for table in tables_to_count}
    checks |= {
        ("null_keys", table.name): col(f"{table.name}_nulls")
        for table in tables_to_count
        if table.parents
    }
    checks |= {
        ("orphans", f"{name}.{key}"): when(is_orphan, col(name)) for name in children
    }
    if parent is ORDERS:
        amount_aggregates = [
            F.max("total_amount").alias("total_amount"),
            F.sum(line_revenue()).alias("line_total"),
        ]
        checks["wrong_totals", ORDERS.name] = has_wrong_total().cast("int")
        if shop.has_copies:
            df, row_weight = df.groupBy(*df.columns).count(), col("count")

    key_stats = df.groupBy(key).agg(
        *(F.sum(when(col(name), row_weight)).alias(name) for name in flag_columns),
        *amount_aggregates,
    )
    results = array(
        *(
            struct(*map(lit, labels), or_zero(F.sum(value)))
            for labels, value in checks.items()
        )
    )
    return (
        key_stats.agg(results.alias("results"))
        .select(inline("results"))
        .toDF("check_name", "subject", "value")
    )


def _table_counts(shop: Shop) -> DataFrame:
    """Return ``row_count`` and ``null_keys`` per ``table_name``. The latter is null for tables without foreign keys."""
    return union_all(
        shop.table(table.name).select(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            (count_if(any_null(table.parents)) if table.parents else lit(None)).alias(
                "null_keys"
            ),
        )
        for table in CORE_TABLES
    )


def _get_child_tables(parent: Table) -> list[str]:
    return [
        table.name for table in CORE_TABLES if parent.name in table.parents.values()
    ]


def _find_missing_parents(shop: Shop, parent: Table) -> DataFrame:
    """Find foreign key values with no match in ``parent``.

    One aggregation counts each key across the parent and its children, so hot keys are partially
    aggregated before the shuffle.
    """
    key = parent.key
    children = _get_child_tables(parent)
    table_names = [parent.name, *children]
    return (
        union_all(
            shop.table(name).select(key, lit(True).alias(name)) for name in table_names
        )
        .groupBy(key)
        .agg(*(count(name).alias(name) for name in table_names))
        .filter((col(parent.name) == 0) | col(key).isNull())
        .unpivot(key, children, "child", "violations")
        .filter(col("violations") > 0)
        .select(
            concat("child", lit(f".{key}")).alias("fk_column"),
            _key_as_string(key),
            "violations",
        )
    )


def _qualified_name(table: Table, column: str) -> Column:
    return lit(f"{table.name}.{column}")


def _key_as_string(key: str) -> Column:
    return col(key).cast("string").alias("key_value")
