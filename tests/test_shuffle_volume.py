"""Jobs that process all order lines must avoid unnecessary shuffles of wide columns or of the same rows."""

from tests.support.plans import planned_shuffles
from tillroll.catalog import jobs


def count_shuffles_with_columns(job_name, spark, input_dir, *columns) -> int:
    shuffles = planned_shuffles(jobs()[job_name], spark, input_dir)
    assert shuffles
    return sum(shuffle.columns >= set(columns) for shuffle in shuffles)


def test_similar_products_shuffles_buyer_sets_without_customer_ids(
    spread_spark, awkward_dir
):
    assert (
        count_shuffles_with_columns(
            "approx_similar_products",
            spread_spark,
            awkward_dir,
            "customer_id",
            "product_id",
        )
        == 0
    )


def test_purchases_and_recommendations_are_shuffled_without_customer_ids(
    spread_spark, awkward_dir
):
    assert (
        count_shuffles_with_columns(
            "recommend_products", spread_spark, awkward_dir, "customer_id", "product_id"
        )
        == 0
    )


def test_order_line_fact_shuffles_joined_lines_once(spread_spark, awkward_dir):
    assert (
        count_shuffles_with_columns(
            "order_line_fact", spread_spark, awkward_dir, "order_item_id", "customer_id"
        )
        == 1
    )


def test_foreign_key_repair_deduplicates_table_once(spread_spark, awkward_dir):
    assert (
        count_shuffles_with_columns(
            "repair_foreign_keys", spread_spark, awkward_dir, "review_id", "review_text"
        )
        == 1
    )
