"""Reports over multi-shop tables with overlapping IDs must match each shop's standalone results."""

import pytest
from pyspark.sql.functions import lit

from tests.support.awkward_shop import edge_case_tables
from tests.support.tables import (
    assert_same_rows,
    query,
    collect_rows,
    write_landing_tables,
)
from tillroll import Shop
from tillroll.catalog import jobs, plain_sql
from tillroll.model import DEFAULT_AS_OF
from tillroll.operators.joins import union_all
from tillroll.plans.customers import customer_summary
from tillroll.plans.reports.standard import standard_reports
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize

REPORTS = standard_reports(DEFAULT_AS_OF)


@pytest.fixture(scope="module")
def folders(awkward_dir, tmp_path_factory):
    return {
        "north": awkward_dir,
        "south": write_landing_tables(
            tmp_path_factory.mktemp("south"), **edge_case_tables(seed=8)
        ),
    }


@pytest.fixture(scope="module")
def shops(spark, folders):
    def load_table(table):
        dfs_by_shop = {
            name: Shop.landed(spark, input_dir).table(table)
            for name, input_dir in folders.items()
        }
        return materialize(
            union_all(
                df.withColumn("shop", lit(name)) for name, df in dfs_by_shop.items()
            )
        )

    return Shop(load_table, scope=["shop"])


@pytest.fixture(scope="module")
def results(spark, shops):
    def run_report(report):
        df = report(spark, shops)
        return collect_rows(df, "shop", *df.drop("shop").columns)

    return dict(zip(REPORTS, run_concurrently(spark, run_report, REPORTS.values())))


@pytest.mark.parametrize("name", REPORTS)
def test_multi_shop_report_matches_per_shop_results(results, folders, name):
    expected = [
        (shop, *row)
        for shop, input_dir in folders.items()
        for row in query(input_dir, plain_sql(jobs()[name]))
    ]
    assert_same_rows(results[name], expected)


def test_single_shop_job_rejects_multi_shop_input(spark, shops):
    with pytest.raises(ValueError, match="one shop at a time"):
        customer_summary(spark, shops)
