from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.plans import staged_tables
from tests.support.tables import assert_same_rows, make_order, review, collect_rows
from tillroll import Shop
from tillroll.plans.warehouse import erase_dormant_customers
from tillroll.sources.files import Folder

LAST_DORMANT = "2024-11-14 23:59:59.999999"
FIRST_ACTIVE = "2024-11-15"

# Synthetic test accounts.
SIGNUPS = {
    "gone": "2023-01-01",
    "buyer": "2023-01-01",
    "critic": "2023-01-01",
    "new": FIRST_ACTIVE,
    "timeless": None,
}
STORED = [
    *(
        ("customers", name, name)
        for name in ("buyer", "critic", "new", "timeless", "erased")
    ),
    ("orders", "1", "erased"),
    ("orders", "2", "erased"),
    ("orders", "3", "buyer"),
    ("orders", "4", "unknown"),
    ("orders", "5", None),
    ("reviews", "2", "critic"),
    ("reviews", "3", "unknown"),
]


@pytest.fixture
def landed(land) -> str:
    orders = [
        *[make_order(1, 10, date=LAST_DORMANT, customer="gone")] * 2,
        make_order(2, 20, date=None, customer="gone"),
        make_order(3, 30, "cancelled", FIRST_ACTIVE, "buyer"),
        make_order(4, 40, date="2023-06-01", customer="unknown"),
        make_order(5, 50, date="2023-06-01", customer=None),
    ]
    authors = [
        ("gone", LAST_DORMANT),
        ("critic", FIRST_ACTIVE),
        ("unknown", "2023-06-01"),
    ]
    return land(
        customers=[
            dict(customer_id=name, signup_date=day, is_premium="yes")
            for name, day in SIGNUPS.items()
        ],
        orders=orders,
        reviews=[
            review(1, 0, *author) | {"review_id": review_id}
            for review_id, author in enumerate(authors, 1)
        ],
    )


def customers_in_files(directory: str) -> set[str | None]:
    tables = (pq.read_table(path) for path in Path(directory).rglob("*.parquet"))
    return {row.get("customer_id") for table in tables for row in table.to_pylist()}


def test_erases_only_dormant_customers_and_preserves_revenue(
    spread_spark, landed, out_dir
):
    assert_same_rows(
        collect_rows(erase_dormant_customers(spread_spark, landed, out_dir)), STORED
    )
    stored_shop = Shop.stored(spread_spark, f"{out_dir}/tables")
    assert collect_rows(stored_shop.table("report")) == [(1, 1, 2)]
    assert (
        sum(amount for (amount,) in collect_rows(stored_shop.orders, "total_amount"))
        == 150
    )
    assert set(collect_rows(stored_shop.table("customers"), "is_premium")) == {
        ("yes",),
        (None,),
    }
    assert_same_rows(
        collect_rows(erase_dormant_customers(spread_spark, stored_shop, out_dir)),
        STORED,
    )
    assert "gone" not in customers_in_files(out_dir)


def test_failed_run_cleans_up_and_retry_succeeds(spark, landed, out_dir, monkeypatch):
    def fail_move(*_):
        raise OSError("stopped for the test")

    staged_before = staged_tables(spark)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move_to", fail_move)
        erase_dormant_customers(spark, landed, out_dir)
    assert (
        customers_in_files(out_dir) == set() and staged_tables(spark) == staged_before
    )
    assert_same_rows(
        collect_rows(erase_dormant_customers(spark, landed, out_dir)), STORED
    )
    assert staged_tables(spark) == staged_before


def test_rerun_warns_that_replaced_tables_may_retain_erased_data(
    spark, landed, out_dir, caplog
):
    erase_dormant_customers(spark, landed, out_dir)
    assert "may still hold" not in caplog.text
    rerun_df = erase_dormant_customers(spark, landed, out_dir, as_of=date(2026, 1, 1))
    assert_same_rows(
        collect_rows(rerun_df.filter("table_name = 'customers'"), "customer_id"),
        [("timeless",), ("erased",)],
    )
    assert f"{out_dir}/_replaced may still hold" in caplog.text
