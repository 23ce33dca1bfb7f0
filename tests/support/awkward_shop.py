"""A small synthetic shop dataset that covers edge cases.

Each table has nulls, duplicate rows, orphaned foreign keys, tied timestamps and a hot key that accounts
for about a third of its rows. Some orders contain most of the product catalogue.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

CATEGORIES = ["home", "Home", "home ", "", "toys", "books", "ünï", "\U0001f9f8", "～"]
COUNTRIES = ["UK", "uk ", "", "Korea, South", "Türkiye"]
STATUSES = (
    ["paid"] * 8
    + ["shipped"] * 4
    + ["returned", "returned", "pending", "cancelled", "Paid", "", "deleted"]
)
WORDS = [
    "good",
    "not",
    "BAD",
    "Größe",
    "très",
    "好用",
    'say "hi"',
    "a,b",
    "back\\slash",
    "two\nlines",
    "\t",
    "x1y",
]

# Reporting period boundaries, a leap day, and the hours that daylight saving time skips and repeats.
TIMESTAMPS = [
    "2023-12-31 23:59:59.999999",
    "2024-01-01",
    "2024-02-29 12:00",
    "2024-11-14 23:59:59.999999",
    "2024-11-15",
    "2025-03-09 02:30",
    "2025-05-15",
    "2025-08-15",
    "2025-11-02 01:30",
    "2025-11-15",
    "2026-01-01",
    "2026-04-10",
]

BIG_ID = 2**40


def edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    return _EdgeCaseTableBuilder(random.Random(seed)).tables()


class _EdgeCaseTableBuilder:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.customer_ids = ["guest", "", "Émile", *(f"c{i}" for i in range(57))]
        self.product_ids = [5, -3, 0, BIG_ID, *range(10, 96)]
        self.order_ids = [BIG_ID + 1, -1, 0, *range(1, 498)]

    def tables(self) -> dict[str, list[dict]]:
        large_order_items = [
            (order_id, product_id)
            for order_id in self.order_ids[:5]
            for product_id in self.rng.sample(self.product_ids, 70)
        ]
        regular_items = [
            (self.parent(self.order_ids), self.parent(self.product_ids, among=25))
            for _ in range(1800)
        ]
        orders = [{"order_id": key, **self.order_values()} for key in self.order_ids]
        for row in orders[:4]:
            row["status"] = "paid"
        changes = [self.order_change(key) for key in range(600)]
        noop_changes = [
            {"change_id": -row["order_id"], "op": "update", "changed_at": "2026-03-02"}
            | row
            for row in orders[-9:]
        ]
        return {
            "customers": [self.customer(key) for key in self.customer_ids],
            "products": [self.product(key) for key in self.product_ids],
            "orders": self.deliver(orders),
            "order_items": self.deliver(
                [
                    self.line(key, *ids)
                    for key, ids in enumerate(large_order_items + regular_items)
                ]
            ),
            "reviews": self.deliver([self.review(key) for key in range(700)]),
            "order_changes": self.deliver(changes + noop_changes),
            "price_changes": self.deliver(
                [self.price_change(key) for key in range(500)]
            ),
        }

    def customer(self, key: str) -> dict:
        choice = self.rng.choice
        return {"customer_id": key} | self.with_nulls(
            name=choice(["", "  ", " ZOË ", "zoë", *(f"Name {i}" for i in range(12))]),
            email=choice(
                ["none@example.com"] * 14
                + ["", *(f"U{i}@example.com " for i in range(30))]
            ),
            signup_date=choice([self.moment()] * 9 + [datetime(1970, 1, 1)]),
            country=choice(COUNTRIES),
            is_premium=choice(["True", "True", "False", "true", "True ", "1"]),
        )

    def product(self, key: int) -> dict:
        return {"product_id": key} | self.with_nulls(
            sku=self.rng.choice(["", "a", "A", *[f"sku-{key}"] * 20]),
            name=self.rng.choice(WORDS),
            category=self.rng.choice(CATEGORIES),
            price=self.money(),
            cost=self.money(),
            created_at=self.moment(),
        )

    def order_values(self) -> dict:
        return self.with_nulls(
            customer_id=self.parent(self.customer_ids[:50]),
            order_date=self.moment(),
            status=self.rng.choice(STATUSES),
            total_amount=self.money(),
            shipping_country=self.rng.choice(COUNTRIES),
        )

    def line(self, key: int, order_id: int, product_id: int) -> dict:
        quantity = self.rng.choice([1, 1, 1, 2, 3, 5, 6, 0, -1])
        values = self.with_nulls(
            order_id=order_id,
            product_id=product_id,
            quantity=quantity,
            unit_price=self.money(),
        )
        return {"order_item_id": key} | values

    def review(self, key: int) -> dict:
        return {"review_id": key} | self.with_nulls(
            product_id=self.parent(self.product_ids, among=25),
            customer_id=self.parent(self.customer_ids),
            rating=self.rng.choice([1, 1, 2, 3, 4, 5, 5, 0, 6]),
            review_text=" ".join(
                self.rng.choices(WORDS, k=self.rng.choice([0, 1, 3, 8, 8, 8, 600]))
            ),
            created_at=self.moment(),
        )

    def order_change(self, key: int) -> dict:
        op = self.rng.choice(["update"] * 6 + ["insert", "delete", "DELETE"])
        offset = timedelta(
            hours=12 * self.rng.randrange(40),
            microseconds=self.rng.choice([0, 0, 0, 1, 999_999]),
        )
        changed_at = datetime(2026, 3, 1, 2, 30) + offset
        required_fields = {
            "change_id": key,
            "order_id": self.parent(self.order_ids[:120]),
            "op": op,
            "changed_at": changed_at,
        }
        return (
            required_fields
            if op == "delete" and key % 3
            else required_fields | self.order_values()
        )

    def price_change(self, key: int) -> dict:
        required_fields = {
            "price_change_id": key,
            "product_id": self.parent(self.product_ids),
            "changed_at": self.moment(),
        }
        return required_fields | self.with_nulls(price=self.money(), cost=self.money())

    def parent(self, keys: list, among: int | None = None):
        """Sample a foreign key: the first key a third of the time, occasionally an orphan, otherwise a random key."""
        random_value = self.rng.random()
        if random_value < 0.04:
            return type(keys[0])(9000 + self.rng.randrange(3))
        return keys[0] if random_value < 0.37 else self.rng.choice(keys[:among])

    def moment(self) -> datetime:
        if self.rng.random() < 0.4:
            offset = timedelta(minutes=self.rng.choice([0, 0, 30, 60, 91]))
            return datetime.fromisoformat(self.rng.choice(TIMESTAMPS)) + offset
        return datetime(2025, 11, 15) - timedelta(
            microseconds=self.rng.randrange(700 * 86_400 * 10**6)
        )

    def money(self) -> Decimal:
        return (
            Decimal(
                self.rng.choice(
                    [0, 1, 2, -250, 1000, 1000, 1001, 1002, self.rng.randrange(10**6)]
                )
            )
            / 100
        )

    def with_nulls(self, **values) -> dict:
        return {
            name: value for name, value in values.items() if self.rng.random() > 0.06
        }

    def deliver(self, rows: list[dict]) -> list[dict]:
        """Return the rows in random order, with some duplicated once and one duplicated many times."""
        rows_with_duplicates = (
            rows + self.rng.sample(rows, len(rows) // 10) + [rows[7]] * (len(rows) // 3)
        )
        self.rng.shuffle(rows_with_duplicates)
        return rows_with_duplicates
