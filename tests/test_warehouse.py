import csv
import json
import math
import re
import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tests.support.plans import final_plan
from tests.support.tables import assert_same_rows, line, make_order, query, collect_rows
from tillroll.catalog import plain_sql
from tillroll.model import CORE_TABLES, ORDERS
from tillroll.plans import warehouse
from tillroll.plans.changes import order_status_history
from tillroll.plans.products import product_scorecard
from tillroll.plans.quality import derive_order_totals, dq_fk_orphans
from tillroll.plans.reports import (
    category_yoy_growth,
    monthly_category_revenue,
    order_total_mismatches,
    top_customers_by_spend,
)
from tillroll.plans.warehouse.exports import export_csv
from tillroll.plans.warehouse.layout import OVERSIZED_ORDER_LINES, optimise_table_layout
from tillroll.sources.shop import Shop


def test_rebuild_deduplicates_rows_and_overwrites_previous_data(
    spark, sample_dir, awkward_dir, out_dir
):
    warehouse.table_rebuild(spark, sample_dir, out_dir)
    warehouse.table_rebuild(spark, awkward_dir, out_dir)
    for table in CORE_TABLES[1:]:
        expected = query(awkward_dir, f"SELECT DISTINCT * FROM shop_{table.name}")
        assert_same_rows(
            collect_rows(Shop.stored(spark, out_dir).table(table.name)), expected
        )


def test_rebuilt_tables_give_the_same_results_with_fewer_shuffles(
    spread_spark, awkward_dir, out_dir
):
    warehouse.table_rebuild(spread_spark, awkward_dir, out_dir)
    stored_shop = Shop.stored(spread_spark, out_dir)
    for job in (product_scorecard, derive_order_totals, top_customers_by_spend):
        assert_same_rows(
            collect_rows(job(spread_spark, stored_shop)),
            query(awkward_dir, plain_sql(job)),
        )
    rebuilt_plan, landed_plan = (
        final_plan(top_customers_by_spend(spread_spark, source))
        for source in (stored_shop, awkward_dir)
    )
    assert rebuilt_plan.count("Exchange") < landed_plan.count("Exchange")


@pytest.mark.parametrize(
    "job",
    [
        warehouse.table_layout,
        warehouse.order_line_fact,
        warehouse.order_documents_export,
    ],
)
def test_rerun_leaves_no_stale_months(spark, land, out_dir, job):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    job(
        session,
        land(orders=[make_order(1, date="2020-01-01")], order_items=[line(1, 1)]),
        out_dir,
    )
    assert (
        job(
            session, land(orders=[make_order(2)], order_items=[line(2, 1)]), out_dir
        ).count()
        == 1
    )


def test_optimised_tables_prune_partitions_and_join_without_shuffle(
    spread_spark, sample_dir, out_dir
):
    stored_shop = optimise_table_layout(spread_spark, sample_dir, out_dir, buckets=4)
    orders = stored_shop.table("orders")

    assert "Exchange" not in final_plan(
        orders.join(stored_shop.order_items, "order_id")
    )
    orders_in_range = stored_shop.orders_from(date(2025, 3, 10), date(2025, 4, 6))
    assert "PartitionFilters: [isnotnull(order_month" in final_plan(orders_in_range)
    assert (
        orders_in_range.count()
        == orders.filter(
            "order_date >= '2025-03-10' AND order_date < '2025-04-06'"
        ).count()
        > 0
    )


def test_oversized_order_is_partitioned_separately_and_fully_counted(
    spark, land, out_dir
):
    lines = [line(1, 1) for _ in range(OVERSIZED_ORDER_LINES + 1)] + [
        line(2, 1),
        line(None, 1),
    ]
    monthly_summary = warehouse.table_layout(
        spark, land(orders=[make_order(1), make_order(2)], order_items=lines), out_dir
    )

    assert collect_rows(monthly_summary) == [
        ("2025-10", 2, OVERSIZED_ORDER_LINES + 2, 10 * (OVERSIZED_ORDER_LINES + 2))
    ]
    assert spark.read.parquet(f"{out_dir}/order_items/oversized=false").count() == 1


def test_csv_export_has_header_iso_timestamps_and_two_decimal_amounts(
    spark, land, out_dir
):
    export_csv(
        spark,
        land(orders=[make_order(1, 5, " paid", "2025-03-09 02:30", 'a,"b"')]),
        out_dir,
    )

    (file,) = Path(out_dir, "orders").glob("*.csv")
    assert list(csv.reader(file.read_text().splitlines())) == [
        list(ORDERS.columns),
        ["1", 'a,"b"', "2025-03-09T02:30:00.000000", " paid", "5.00", ""],
    ]
    assert all(list(Path(out_dir, table.name).glob("*.csv")) for table in CORE_TABLES)


def test_order_documents_are_exported_as_json_lines(spark, awkward_dir, out_dir):
    documents = warehouse.order_documents_export(spark, awkward_dir, out_dir)
    files = Path(out_dir, "order_documents").glob("*.json")
    json_lines = [text for file in files for text in file.read_bytes().splitlines()]
    assert_same_rows(
        [(json.loads(text)["order_id"],) for text in json_lines],
        collect_rows(documents, "order_id"),
    )


def test_extract_is_complete_for_sampled_customers_and_adds_no_orphans(
    spark, awkward_dir, out_dir
):
    counts = collect_rows(
        warehouse.customer_subset_extract(spark, awkward_dir, out_dir, share=0.5)
    )
    source_counts = query(
        awkward_dir,
        """SELECT customer_id, count(DISTINCT order_id), count(DISTINCT order_item_id),
                  (SELECT count(DISTINCT review_id) FROM shop_reviews r WHERE r.customer_id = c.customer_id)
           FROM shop_customers c LEFT JOIN shop_orders USING (customer_id) LEFT JOIN shop_order_items USING (order_id)
           GROUP BY customer_id""",
    )

    def find_orphans(source):
        return set(collect_rows(dq_fk_orphans(spark, source), "fk_column", "key_value"))

    assert (
        counts and len(set(counts)) == len(counts) and set(counts) <= set(source_counts)
    )
    assert find_orphans(Shop.stored(spark, out_dir)) <= find_orphans(awkward_dir)


def test_ten_percent_sample_is_uniform_and_independent_of_other_customers(spark, land):
    customers = [
        {"customer_id": f"{country}{number}"}
        for country in "AB"
        for number in range(4000)
    ]

    def sample_customer_ids(rows):
        return {
            row[0]
            for row in collect_rows(
                warehouse.customer_subset_extract(spark, land(customers=rows))
            )
        }

    sample = sample_customer_ids(customers)
    assert [
        abs(count - 400) < 5 * math.sqrt(360)
        for count in Counter(key[0] for key in sample).values()
    ] == [True] * 2
    assert sample_customer_ids(customers[:4000][::-1]) == {
        key for key in sample if key.startswith("A")
    }


def test_reports_on_reopened_tables_use_partition_pruning_and_bucketed_joins(
    spark, sample_dir, tmp_path
):
    optimise_table_layout(spark, sample_dir, str(tmp_path / "first"), buckets=4)
    # The copy is not registered in any catalog, which simulates opening the tables in a new application.
    copy_dir = str(shutil.copytree(tmp_path / "first", tmp_path / "owner's copy"))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    for job in (
        top_customers_by_spend,
        monthly_category_revenue,
        category_yoy_growth,
        order_total_mismatches,
    ):
        result = job(session, Shop.stored(session, copy_dir))
        plan = final_plan(result)
        assert job is order_total_mismatches or re.search(
            r"PartitionFilters: \[[^]]*order_month", plan
        )
        assert (
            "hashpartitioning(order_id" not in plan
            and "hashpartitioning(_lookup_order_id" not in plan
        )
        assert_same_rows(collect_rows(result), query(sample_dir, plain_sql(job)))


@pytest.mark.parametrize(
    "job, table",
    [
        (warehouse.table_rebuild, "order_items"),
        (warehouse.table_layout, "order_items"),
        (warehouse.order_line_fact, "order_lines"),
        (order_status_history, "status_history"),
    ],
)
def test_failed_rebuild_preserves_existing_tables(spark, land, out_dir, job, table):
    job(spark, land(orders=[make_order(1)], order_items=[line(1, 1)]), out_dir)
    source_dir = land(orders=[make_order(2)], order_items=[line(2, 1)])
    # Deliberately corrupted for the test.
    Path(source_dir, "shop_orders.parquet", "part-broken.parquet").write_text(
        "not Parquet"
    )

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        job(spark, source_dir, out_dir)

    assert collect_rows(spark.read.parquet(f"{out_dir}/{table}"), "order_id") == [(1,)]
    assert not list(Path(out_dir).glob("_draft*"))
