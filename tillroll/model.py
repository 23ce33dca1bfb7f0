"""Table schemas, constraints and business constants shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

PRICE = "decimal(10,2)"
AMOUNT = "decimal(18,2)"
PERCENT = "decimal(5,2)"
MEAN_RATING = "decimal(3,2)"
TIMESTAMP = "timestamp_ntz"

# Lookback windows use an as-of date instead of the wall clock, so reruns are deterministic.
DEFAULT_AS_OF = date(2025, 11, 15)

# Models train on data before this date, which leaves a three-month test period.
DEFAULT_CUTOFF = date(2025, 8, 15)

STATUSES = ("pending", "paid", "shipped", "cancelled", "returned")
COMPLETED_STATUSES = ("paid", "shipped")
MIN_RATING, MAX_RATING = 1, 5
MAX_LINES_PER_ORDER = 6
MAX_QUANTITY = 5

# Maximum allowed difference between an order total and the sum of its line items.
TOTAL_TOLERANCE = Decimal("0.01")


@dataclass(frozen=True)
class Table:
    """Schema and constraints of a raw source table. The first column is the primary key.

    ``parents`` maps each foreign key to the table whose primary key has the same name, and
    ``unique`` lists additional columns with a unique constraint. A ``redelivered`` table has
    at-least-once delivery, so it may contain exact duplicate rows.
    """

    name: str
    columns: Mapping[str, str]
    parents: Mapping[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    redelivered: bool = True

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


CUSTOMERS = Table(
    "customers",
    {
        "customer_id": "string",
        "name": "string",
        "email": "string",
        "signup_date": TIMESTAMP,
        "country": "string",
        "is_premium": "string",
    },
    redelivered=False,
)
PRODUCTS = Table(
    "products",
    {
        "product_id": "bigint",
        "sku": "string",
        "name": "string",
        "category": "string",
        "price": PRICE,
        "cost": PRICE,
        "created_at": TIMESTAMP,
    },
    unique=("sku",),
    redelivered=False,
)
ORDERS = Table(
    "orders",
    {
        "order_id": "bigint",
        "customer_id": "string",
        "order_date": TIMESTAMP,
        "status": "string",
        "total_amount": PRICE,
        "shipping_country": "string",
    },
    parents={"customer_id": "customers"},
)
ORDER_ITEMS = Table(
    "order_items",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": PRICE,
    },
    parents={"order_id": "orders", "product_id": "products"},
)
REVIEWS = Table(
    "reviews",
    {
        "review_id": "bigint",
        "product_id": "bigint",
        "customer_id": "string",
        "rating": "int",
        "review_text": "string",
        "created_at": TIMESTAMP,
    },
    parents={"product_id": "products", "customer_id": "customers"},
)

ORDER_CHANGES = Table(
    "order_changes",
    {"change_id": "bigint", "op": "string", "changed_at": TIMESTAMP, **ORDERS.columns},
)
PRICE_CHANGES = Table(
    "price_changes",
    {
        "price_change_id": "bigint",
        "product_id": "bigint",
        "changed_at": TIMESTAMP,
        "price": PRICE,
        "cost": PRICE,
    },
)

# The five core tables in dependency order, parents before children.
CORE_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, REVIEWS)
TABLES = {table.name: table for table in (*CORE_TABLES, ORDER_CHANGES, PRICE_CHANGES)}
