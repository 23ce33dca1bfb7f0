from dataclasses import replace
from datetime import date

import pytest

from tests.support.tables import assert_same_rows, make_order, query, collect_rows
from tillroll.catalog import jobs, plain_sql
from tillroll.plans.reports.batch import (
    STANDARD_MEASURES,
    Statement,
    sql_report_batch,
    standard_statements,
)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_standard_statements_match_standard_reports(request, spark, out_dir, folder):
    input_dir = request.getfixturevalue(folder)
    results = sql_report_batch(spark, input_dir, out_dir).collect()

    assert [row.report_name for row in results] == list(STANDARD_MEASURES)
    assert {(row.status, row.error) for row in results} == {("ok", None)}
    for result in results:
        written_df = spark.read.parquet(f"{out_dir}/{result.report_name}")
        expected = query(input_dir, plain_sql(jobs()[result.report_name]))
        measure_index = written_df.columns.index(STANDARD_MEASURES[result.report_name])
        assert_same_rows(collect_rows(written_df), expected)
        assert (result.row_count, result.measure_total) == (
            len(expected),
            sum(row[measure_index] or 0 for row in expected),
        )


def test_failed_statements_are_recorded_without_aborting_batch(spark, land, out_dir):
    statements = [
        Statement("syntax", "SELEC 1"),
        Statement("no-table", "SELECT * FROM coupons"),
        Statement(
            "at-run-time",
            "SELECT assert_true(order_id < 2)::INT AS checked FROM orders",
        ),
        Statement(
            "fine",
            "SELECT total_amount FROM orders WHERE order_date < :as_of;",
            "total_amount",
        ),
    ]
    input_dir = land(orders=[make_order(1, 5, date="2020-01-01"), make_order(2, 7)] * 2)
    results_df = sql_report_batch(
        spark, input_dir, out_dir, statements=statements, as_of=date(2021, 1, 1)
    )

    failed = ("failed", None, None)
    actual = collect_rows(
        results_df, "run_order", "status", "row_count", "measure_total"
    )
    assert actual == [(1, *failed), (2, *failed), (3, *failed), (4, "ok", 1, 5)]
    assert [bool(error) for (error,) in collect_rows(results_df, "error")] == [
        True,
        True,
        True,
        False,
    ]


def test_rerun_overwrites_results_and_preserves_caller_temp_views(spark, land, out_dir):
    session = spark.newSession()
    session.range(7).createTempView("orders")
    statements = [Statement("ids", "SELECT order_id FROM orders")]
    for orders in ([make_order(1), make_order(2)], [make_order(3)]):
        sql_report_batch(session, land(orders=orders), out_dir, statements=statements)
    assert collect_rows(spark.read.parquet(f"{out_dir}/ids")) == [(3,)]
    assert session.table("orders").count() == 7


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden"])
def test_statement_rejects_unsafe_directory_names(name):
    with pytest.raises(ValueError, match="folder name"):
        Statement(name, "SELECT 1")


def test_statement_controls_product_pair_limit(spark, sample_dir, out_dir):
    (pairs_statement,) = (
        statement
        for statement in standard_statements()
        if statement.name == "product_pairs"
    )
    statements = [
        replace(pairs_statement, parameters={"k": 50}),
        Statement("view", "SELECT * FROM top_product_pairs LIMIT 50"),
    ]
    assert collect_rows(
        sql_report_batch(spark, sample_dir, out_dir, statements=statements), "row_count"
    ) == [(50,), (50,)]

    expected = query(
        sample_dir, plain_sql(jobs()["product_pairs"]).replace("LIMIT 10", "LIMIT 50")
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{out_dir}/product_pairs")), expected
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{out_dir}/view"), "together"),
        [row[2:] for row in expected],
    )


def test_failed_statement_preserves_previous_output(spark, land, out_dir):
    statements = [
        Statement(
            "ids", "SELECT order_id FROM orders WHERE assert_true(order_id < 2) IS NULL"
        )
    ]
    for order_id, status in ((1, "ok"), (2, "failed")):
        results_df = sql_report_batch(
            spark, land(orders=[make_order(order_id)]), out_dir, statements=statements
        )
        assert (
            collect_rows(results_df, "status"),
            collect_rows(spark.read.parquet(f"{out_dir}/ids")),
        ) == ([(status,)], [(1,)])
