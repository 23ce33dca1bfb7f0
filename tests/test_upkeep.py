"""Tests for jobs that incrementally update stored tables and reports."""

from datetime import date

from tests.support.csv_rules import VALID_EXPORT, build_validation_exports, write_files
from tests.support.faults import stop_at_publish
from tests.support.tables import assert_same_rows, line, make_order, collect_rows
from tillroll.plans.ingest.consolidate import (
    consolidate_storefronts,
    open_consolidated_shop,
)
from tillroll.plans.quality import dq_duplicate_keys, dq_fk_orphans
from tillroll.plans.quality.placeholders import repair_foreign_keys, open_repaired_shop
from tillroll.plans.reports.monthly import close_months
from tillroll.plans.warehouse.layout import optimise_table_layout
from tillroll.sources.store import TableStore


def test_late_arriving_parent_replaces_placeholder(spark, land, out_dir):
    first_batch = land(
        orders=[make_order(1, customer="late"), make_order(2, customer=None)],
        order_items=[line(3, None)] * 2,
    )
    placeholders = collect_rows(
        repair_foreign_keys(spark, first_batch, out_dir),
        "table_name",
        "key_value",
        "total_amount",
    )
    assert_same_rows(placeholders, [("customers", "late", None), ("orders", "3", 10)])
    assert_same_rows(
        collect_rows(TableStore(spark, out_dir).read("violations").filter("found > 0")),
        [
            ("orders.customer_id", 2, 1),
            ("order_items.order_id", 1, 1),
            ("order_items.product_id", 1, 0),
        ],
    )

    second_batch = land(customers=[{"customer_id": "late"}])
    assert collect_rows(
        repair_foreign_keys(spark, second_batch, out_dir), "key_value"
    ) == [("3",)]
    repaired = open_repaired_shop(spark, out_dir)
    assert dict(
        collect_rows(repaired.table("orders"), "order_id", "is_placeholder")
    ) == {1: False, 2: False, 3: True}
    assert collect_rows(repair_foreign_keys(spark, repaired), "key_value") == [("3",)]


def test_surrogate_keys_are_stable_across_loads_and_interruptions(
    spark, tmp_path, out_dir
):
    def load(day: str, **exports) -> list[tuple]:
        return collect_rows(
            consolidate_storefronts(
                spark, write_files(tmp_path / day, exports), out_dir
            )
        )

    monday = load("monday", south=VALID_EXPORT, west=VALID_EXPORT)
    headers_only = {name: records[:1] for name, records in VALID_EXPORT.items()}
    tuesday = load(
        "tuesday",
        north=VALID_EXPORT,
        south=headers_only,
        west=build_validation_exports()["orphan"],
    )
    with stop_at_publish(2):
        load("wednesday", south=VALID_EXPORT)
    assert_same_rows(
        load("thursday", south=VALID_EXPORT),
        [row for row in monday if row[0] == "south"],
    )

    lines = monday + tuesday
    shop = open_consolidated_shop(spark, out_dir)
    assert {row[0] for row in tuesday} == {"north"} and shop.order_items.count() == len(
        lines
    )
    for natural_key_index, surrogate_key_index in zip(range(1, 5), range(5, 9)):
        pairs = {
            ((row[0], row[natural_key_index]), row[surrogate_key_index])
            for row in lines
        }
        assert (
            len(pairs) == len(dict(pairs)) == len({key for _, key in pairs})
            and min(key for _, key in pairs) > 0
        )
    assert collect_rows(dq_fk_orphans(spark, shop)) == []
    assert set(collect_rows(dq_duplicate_keys(spark, shop), "key_column")) == {
        ("products.sku",)
    }


def test_rerun_closes_only_missing_months(spark, land, tmp_path, out_dir):
    tables_dir = str(tmp_path / "tables")
    orders = [make_order(month, 5, date=f"2025-0{month}-28") for month in (1, 2, 3, 4)]
    optimise_table_layout(spark, land(orders=orders), tables_dir)
    assert collect_rows(
        close_months(spark, tables_dir, out_dir, as_of=date(2025, 2, 28)), "month"
    ) == [("2025-01",)]

    # Enumerating this order's product pairs would produce 200 million rows.
    product_ids = range(20_000)
    large_tables = dict(
        products=[{"product_id": n} for n in product_ids],
        order_items=[line(3, n) for n in product_ids],
    )
    optimise_table_layout(
        spark,
        land(orders=[*orders, make_order(9, 100, date="2025-01-05")], **large_tables),
        tables_dir,
    )
    with stop_at_publish(1):
        close_months(spark, tables_dir, out_dir, as_of=date(2025, 4, 1))
    assert_same_rows(
        collect_rows(
            close_months(spark, tables_dir, out_dir, as_of=date(2025, 4, 1)),
            "month",
            "revenue",
            "product2_id",
        ),
        [("2025-01", 5, None), ("2025-02", 5, None), ("2025-03", 5, 1)],
    )
