from datetime import datetime, timezone

import pytest

from tests.support.csv_rules import build_validation_exports, write_files
from tests.support.tables import make_order
from tillroll.catalog import jobs
from tillroll.cli import build_parser, main

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_is_a_documented_command():
    parser = build_parser()
    assert all(
        parser.parse_args([name, "somewhere"]).job is job
        for name, job in jobs().items()
    )
    assert all(name in parser.format_help() for name in jobs())


def test_generate_load_and_report(spark, tmp_path, capsys):
    export_dir, warehouse_dir, result_dir = (
        str(tmp_path / name) for name in ("export", "warehouse", "result")
    )
    assert main(["generate", export_dir, "--customers", "30"]) == 0
    assert main(["load", export_dir, warehouse_dir]) == 0
    options = [
        "--storefront",
        "default",
        "--k",
        "3",
        "--as-of",
        "2025-11-01",
        "--save",
        result_dir,
    ]
    assert main(["top_customers_by_spend", warehouse_dir, *options]) == 0
    assert spark.read.parquet(result_dir).count() == 3
    assert "total_spend" in capsys.readouterr().out
    assert main(["aov_by_segment", warehouse_dir, "--all-storefronts"]) == 0
    assert "default" in capsys.readouterr().out


def test_rejected_export_or_failed_statement_exits_with_status_1(
    tmp_path, land, out_dir
):
    export_dir = write_files(
        tmp_path / "export", {"north": build_validation_exports()["orphan"]}
    )
    assert main(["load", export_dir, out_dir, "--dry-run"]) == 1

    sql_path = tmp_path / "coupons.sql"
    sql_path.write_text("SELECT * FROM coupons")
    assert main(["sql_report_batch", land(), "--statements", str(sql_path)]) == 1


def test_streaming_job_accepts_batch_bytes_option(land, capsys):
    assert (
        main(
            ["stream_orders_ingest", land(orders=[make_order(1)]), "--batch-bytes", "1"]
        )
        == 0
    )
    assert "missing_value" in capsys.readouterr().out


def test_as_of_today_resolves_to_current_utc_date():
    before = datetime.now(timezone.utc).date()
    as_of = (
        build_parser()
        .parse_args(["top_customers_by_spend", "somewhere", "--as-of", "today"])
        .as_of
    )
    assert before <= as_of <= datetime.now(timezone.utc).date()
