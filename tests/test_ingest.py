import re
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.csv_rules import (
    VALID_EXPORT,
    ReferenceExportReader,
    exports_to_records,
    build_validation_exports,
    write_files,
)
from tests.support.plans import final_plan, staged_tables
from tests.support.tables import assert_same_rows, query, collect_rows
from tillroll.model import CORE_TABLES, DEFAULT_AS_OF
from tillroll.plans import ingest
from tillroll.plans.ingest.load import (
    load_exports,
    open_loaded_shop,
    open_loaded_shops,
    open_storefront_store,
)
from tillroll.plans.ingest.quarantine import permissive_load_dir
from tillroll.plans.reports.standard import standard_reports, top_customers_by_spend
from tillroll.sources.csv_exports import open_exports
from tillroll.sources.store import TableStore


@pytest.fixture(scope="module", params=["landed records", "spoiled files"])
def exports(request, spark, sample_dir, tmp_path_factory):
    """Return a job source and a pure-Python reference reader for the same exports."""
    if request.param == "landed records":
        records_sql = "SELECT storefront, table_name, file_name, record_no, record_text FROM shop_csv_records"
        return open_exports(spark, sample_dir), ReferenceExportReader(
            query(sample_dir, records_sql)
        )
    input_dir = write_files(
        tmp_path_factory.mktemp("exports"), build_validation_exports()
    )
    return open_exports(spark, input_dir), ReferenceExportReader(
        exports_to_records(build_validation_exports())
    )


def test_header_check(spark, exports):
    source, reference = exports
    assert_same_rows(
        collect_rows(ingest.csv_header_check(spark, source)), reference.header_check()
    )


@pytest.mark.parametrize("table", [table.name for table in CORE_TABLES])
def test_typed_scan(spark, exports, table):
    source, reference = exports
    expected = [
        (storefront, record.place[2], *record.values.values(), record.problem)
        for storefront in reference.storefronts
        for record in reference.records[storefront, table]
        if record.problem != "bad_header"
    ]
    assert_same_rows(
        collect_rows(ingest.csv_scan_typed(spark, source, table=table)), expected
    )


def test_dry_run(spark, exports):
    source, reference = exports
    assert_same_rows(
        collect_rows(ingest.ingest_dry_run(spark, source)), reference.dry_run()
    )


def test_load(spark, exports):
    source, reference = exports
    assert reference.loaded_orders()
    assert_same_rows(
        collect_rows(ingest.ingest_csv_exports(spark, source)),
        reference.loaded_orders(),
    )


def test_every_record_is_either_loaded_or_quarantined(spark, exports, out_dir):
    source, reference = exports
    assert_same_rows(
        collect_rows(ingest.ingest_with_quarantine(spark, source, out_dir)),
        reference.quarantine(),
    )
    loaded_count = sum(
        open_storefront_store(spark, permissive_load_dir(out_dir))
        .read(table.name)
        .count()
        for table in CORE_TABLES
    )
    assert loaded_count + len(reference.quarantine()) == sum(
        map(len, reference.records.values())
    )


def test_permissive_load_recomputes_totals_from_loaded_lines_and_overwrites_outputs(
    spark, tmp_path, out_dir
):
    ingest.ingest_with_quarantine(
        spark,
        write_files(tmp_path / "old", {"old": build_validation_exports()["long"]}),
        out_dir,
    )
    without_kite = VALID_EXPORT | {"products.csv": VALID_EXPORT["products.csv"][:2]}

    rejected_df = ingest.ingest_with_quarantine(
        spark, write_files(tmp_path / "new", {"new": without_kite}), out_dir
    )

    assert collect_rows(rejected_df) == [
        ("new", "order_items", "order_items-a.csv", 3, "orphan", "2,1,2,2,2.5")
    ]
    orders_df = open_storefront_store(spark, permissive_load_dir(out_dir)).read(
        "orders"
    )
    assert_same_rows(
        collect_rows(orders_df, "storefront", "total_amount"),
        [("new", 20), ("new", 10), ("new", 0)],
    )


def test_load_overwrites_tables_only_for_accepted_exports(
    spark, tmp_path, out_dir, caplog
):
    load_exports(
        spark,
        write_files(
            tmp_path / "monday", {"north": VALID_EXPORT, "south": VALID_EXPORT}
        ),
        out_dir,
    )
    without_reviews = VALID_EXPORT | {"reviews.csv": VALID_EXPORT["reviews.csv"][:1]}
    reload_dir = write_files(
        tmp_path / "tuesday",
        {"north": build_validation_exports()["orphan"], "south": without_reviews},
    )

    report_df = load_exports(spark, reload_dir, out_dir).filter("table_name = 'orders'")

    assert_same_rows(
        collect_rows(
            report_df,
            "storefront",
            "records",
            "null_keys",
            "orphans",
            "wrong_totals",
            "fixed_totals",
            "faults",
        ),
        [("north", 4, 0, 1, 2, 0, ["orphans"]), ("south", 3, 0, 0, 2, 2, [])],
    )
    assert "Refused north: orders has orphans" in caplog.text
    north, south = (
        open_loaded_shop(spark, out_dir, name) for name in ("north", "south")
    )
    assert [
        df.count() for df in (north.orders, north.reviews, south.orders, south.reviews)
    ] == [3, 1, 3, 0]
    assert_same_rows(
        collect_rows(south.customers, "name", "is_premium"),
        [('Ann, "the first"', True), ("", False)],
    )
    with pytest.raises(LookupError, match="nroth"):
        open_loaded_shop(spark, out_dir, "nroth")


def test_dry_run_writes_nothing(spark, tmp_path, out_dir):
    report_df = load_exports(
        spark,
        write_files(tmp_path / "in", {"north": VALID_EXPORT}),
        out_dir,
        dry_run=True,
    )
    assert collect_rows(
        report_df.filter("table_name = 'orders'"),
        "wrong_totals",
        "fixed_totals",
        "loadable",
    ) == [(2, 0, True)]
    assert not Path(out_dir).exists()


def test_ingest_and_report_covers_accepted_storefronts_and_is_idempotent(
    spark, tmp_path, out_dir
):
    all_paid = VALID_EXPORT | {
        "orders.csv": [
            text.replace("pending", "paid") for text in VALID_EXPORT["orders.csv"]
        ]
    }
    input_dir = write_files(
        tmp_path / "in",
        {
            "north": VALID_EXPORT,
            "south": all_paid,
            "west": build_validation_exports()["copy"],
        },
    )
    premium = ("Premium", 1, 1, Decimal("25.01"), Decimal("25.01"))
    regular = [("north", "Regular", 1, 1, 10, 10), ("south", "Regular", 2, 1, 5, 10)]
    expected = [("north", *premium), ("south", *premium), *regular]

    for _ in range(2):
        assert_same_rows(
            collect_rows(ingest.ingest_and_report(spark, input_dir, out_dir)), expected
        )

    report_store = TableStore(spark, f"{out_dir}/reports")
    assert all(map(report_store.has, standard_reports(DEFAULT_AS_OF)))
    assert_same_rows(
        collect_rows(report_store.read("product_pairs")),
        [(name, "Lamp", "Kite", 1) for name in ("north", "south")],
    )


def test_ingest_and_report_returns_no_rows_without_exports(spark, empty_dir):
    assert collect_rows(ingest.ingest_and_report(spark, empty_dir)) == []


def test_reload_omits_orders_of_rejected_export_and_preserves_its_tables(
    spark, tmp_path, out_dir
):
    load_exports(
        spark,
        write_files(
            tmp_path / "monday", {"north": VALID_EXPORT, "south": VALID_EXPORT}
        ),
        out_dir,
    )
    reload_dir = write_files(
        tmp_path / "tuesday",
        {"north": build_validation_exports()["orphan"], "south": VALID_EXPORT},
    )
    staged_before = staged_tables(spark)

    assert (
        collect_rows(
            ingest.ingest_csv_exports(spark, reload_dir, out_dir), "storefront"
        )
        == [("south",)] * 3
    )
    ingest.ingest_with_quarantine(
        spark, write_files(tmp_path / "wednesday", {"west": VALID_EXPORT}), out_dir
    )

    assert_same_rows(
        collect_rows(open_loaded_shops(spark, out_dir).orders, "storefront"),
        [("north",), ("south",)] * 3,
    )
    assert staged_tables(spark) == staged_before
    plan = final_plan(top_customers_by_spend(spark, open_loaded_shops(spark, out_dir)))
    assert re.search(r"PartitionFilters: \[[^]]*order_month", plan)
