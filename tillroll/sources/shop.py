"""Access to a shop's tables, independent of the data source."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, timedelta
from functools import cache, cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.dates import start_of_day
from tillroll.functions.terms import premium_flag
from tillroll.model import TABLES
from tillroll.session import apply_defaults, tune_partitions_for
from tillroll.sources.parquet import read_table


class Shop:
    """A shop's five tables and two change feeds, each loaded lazily on first use.

    Customers and products have unique keys. All other rows are delivered at least once, so rows with
    the same key are duplicates, which jobs drop after selecting the columns they need. Ingested or
    rebuilt tables are already deduplicated; set ``has_copies=False`` to skip the deduplication shuffles.

    The tables may also contain multiple shops, each with its own ID space. In that case ``scope`` lists
    the columns that identify a shop, and the standard reports return results per shop.
    """

    def __init__(
        self,
        table_loader: Callable[[str], DataFrame],
        *,
        scope: Sequence[str] = (),
        has_copies: bool = True,
    ):
        self.scope = tuple(scope)
        self.has_copies = has_copies
        self._open_table = cache(lambda name: tune_partitions_for(table_loader(name)))
        self._typed = cache(self._with_standard_types)

    @classmethod
    def landed(cls, spark: SparkSession, folder: str) -> Shop:
        """Create a shop from unvalidated landing tables at ``<folder>/shop_<table>.parquet``."""
        return cls(
            lambda name: spark.read.schema(TABLES[name].schema).parquet(
                landed_path(folder, name)
            )
        )

    @classmethod
    def stored(cls, spark: SparkSession, folder: str) -> Shop:
        """Create a shop from deduplicated tables (rebuilt, bucketed or extracted) at ``<folder>/<table>``."""
        return StoredShop(spark, folder)

    @classmethod
    def of(cls, **frames: DataFrame) -> Shop:
        """Create a shop from DataFrames. Only the tables that a job reads are required."""
        return cls(frames.__getitem__)

    def keyed(self, *columns: Column | str) -> list[Column | str]:
        """Return ``columns`` plus the scope columns, to keep shops separate in selects, joins and aggregations."""
        return [*columns, *self.scope]

    def table(self, name: str) -> DataFrame:
        """Return the source table unmodified."""
        return self._open_table(name)

    def fit_tasks_to_lines(self) -> None:
        """Tune the session for the largest table before a step fixes its parallelism. No-op without ``order_items``."""
        with suppress(KeyError, AnalysisException):
            self.table("order_items")

    def typed(self, name: str) -> DataFrame:
        """Return the table's standard columns, with the premium flag as a boolean."""
        return self._typed(name)

    def unique(self, name: str) -> DataFrame:
        """Return the typed table without duplicates."""
        return (
            self.without_copies(self.typed(name))
            if TABLES[name].redelivered
            else self.typed(name)
        )

    def without_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows from one of the shop's tables. ``df`` must include the table's primary key."""
        return df.distinct() if self.has_copies else df

    def orders_from(self, start: date, end: date | None = None) -> DataFrame:
        """Return the orders from ``start`` (inclusive) to the optional ``end`` (exclusive).

        Spark cannot prune month partitions from a date filter, so ``order_month`` is also filtered when present.
        """
        orders = self.table("orders")
        month = col("order_month")
        date_filter = col("order_date") >= start_of_day(start)
        month_filter = month >= start.isoformat()[:7]
        if end is not None:
            date_filter &= col("order_date") < start_of_day(end)
            month_filter &= month <= (end - timedelta(days=1)).isoformat()[:7]
        else:
            # Partition values for years after 9999 start with a plus sign.
            month_filter |= month.startswith("+")
        return orders.filter(
            date_filter & month_filter
            if "order_month" in orders.columns
            else date_filter
        ).select(*self.orders.columns)

    @property
    def lines_by_layout(self) -> tuple[DataFrame | None, DataFrame | None]:
        """Order items with an order ID, split into those bucketed by order and the rest. None means no rows."""
        return None, self.order_items

    @property
    def customers(self) -> DataFrame:
        return self.typed("customers")

    @property
    def products(self) -> DataFrame:
        return self.typed("products")

    @property
    def orders(self) -> DataFrame:
        return self.typed("orders")

    @property
    def order_items(self) -> DataFrame:
        return self.typed("order_items")

    @property
    def reviews(self) -> DataFrame:
        return self.typed("reviews")

    @property
    def order_changes(self) -> DataFrame:
        return self.typed("order_changes")

    @property
    def price_changes(self) -> DataFrame:
        return self.typed("price_changes")

    def _with_standard_types(self, name: str) -> DataFrame:
        df = self.table(name).select(self.keyed(*TABLES[name].columns))
        if ("is_premium", "string") in df.dtypes:
            return df.withColumn("is_premium", premium_flag())
        return df


class StoredShop(Shop):
    """A shop backed by stored Parquet tables. Reuses existing bucketing by order where available."""

    def __init__(self, spark: SparkSession, folder: str):
        self._read = cache(
            lambda name, use_buckets: read_table(
                spark, f"{folder}/{name}", use_buckets=use_buckets
            )
        )
        super().__init__(self._open, has_copies=False)

    @cached_property
    def lines_by_layout(self) -> tuple[DataFrame | None, DataFrame | None]:
        order_items = self._read("order_items", use_buckets=True)
        columns = self.order_items.columns
        if "oversized" not in order_items.columns:
            return None, self.order_items
        return (
            order_items.filter(~col("oversized")).select(*columns),
            self._oversized_lines,
        )

    @cached_property
    def _oversized_lines(self) -> DataFrame | None:
        order_items = self._read("order_items", use_buckets=False)
        if "oversized" not in order_items.columns:
            return None
        order_items = order_items.filter(
            col("oversized").cast("boolean") & col("order_id").isNotNull()
        ).drop("oversized")
        return None if order_items.isEmpty() else order_items

    def _open(self, name: str) -> DataFrame:
        """Read a table, disabling bucketing for ``order_items`` if an oversized order would skew a single task."""
        return self._read(
            name, use_buckets=name != "order_items" or self._oversized_lines is None
        )


# A job's input: the path of a landing directory, or an existing Shop.
Source = str | Shop


def open_shop(spark: SparkSession, source: Source) -> Shop:
    """Apply the session defaults and resolve a job's ``source`` argument to a single shop."""
    shop = open_shops(spark, source)
    if shop.scope:
        raise ValueError(
            f"This job reads one shop at a time, but the tables are divided by {', '.join(shop.scope)}"
        )
    return shop


def open_shops(spark: SparkSession, source: Source) -> Shop:
    """Like ``open_shop``, but for jobs that support multiple shops identified by ``scope``."""
    apply_defaults(spark)
    return source if isinstance(source, Shop) else Shop.landed(spark, source)


def landed_path(folder: str, table: str) -> str:
    return f"{folder}/shop_{table}.parquet"
