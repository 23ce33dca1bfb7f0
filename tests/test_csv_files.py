"""Tests for reading directories of CSV files as raw records. All test data is synthetic."""

import csv
import gzip
import io
import random
import re
from pathlib import Path

import pytest

from tests.support.csv_rules import (
    VALID_EXPORT,
    ReferenceExportReader,
    exports_to_records,
    parse_fields,
    write_files,
)
from tests.support.plans import final_plan
from tests.support.tables import assert_same_rows, collect_rows
from tillroll.model import REVIEWS
from tillroll.plans.ingest import csv_header_check, csv_scan_typed, ingest_csv_exports
from tillroll.sources.csv_exports import CsvExports
from tillroll.sources.csv_files import (
    DEFAULT_STOREFRONT,
    RECORD_KEY,
    read_lines,
    read_records,
)
from tillroll.sources.csv_records import trace_runs
from tillroll.streaming import stream_csv_files_load


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reassembles_records_across_block_boundaries(spark, tmp_path, line_end):
    rng, buffer = random.Random(1), io.StringIO()
    fragments = [
        "a",
        "é",
        ",",
        '"',
        '""',
        "\n",
        "\n\n",
        '",',
        ',"',
        "\\",
        " ",
        "\r\n",
        "plain text " * 9,
    ]
    writer = csv.writer(buffer, lineterminator=line_end)
    for i in range(300):
        writer.writerow(
            "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3)
        )
        if i % 40 == 0:
            buffer.write(f'a 5" disk,of size 5",unquoted{line_end}')
    writer.writerow(["a field\n" * 400, "longer than several blocks"])
    (tmp_path / "reviews.csv").write_bytes(buffer.getvalue().encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")

    records = sorted(
        collect_rows(
            read_records(session, str(tmp_path)).dropna(), "record_no", "record_text"
        )
    )

    assert (
        read_lines(session.read, str(tmp_path)).select("block").distinct().count() > 20
    )
    expected = list(enumerate(csv.reader(io.StringIO(buffer.getvalue(), newline=""))))
    assert [(record_no, parse_fields(text)) for record_no, text in records] == expected


def test_infers_storefront_and_table_from_file_path(spark, tmp_path):
    root = tmp_path / "in box 100%+"
    targets_by_path = {
        "orders.csv": (DEFAULT_STOREFRONT, "orders"),
        "order_items/part-0.csv": (DEFAULT_STOREFRONT, "order_items"),
        "a+b %41/reviews-2025.csv.gz": ("a+b %41", "reviews"),
        "north/products/first one.csv": ("north", "products"),
        "north/coupons.csv": None,
        "north/orders.txt": None,
        "north/old/orders.csv": None,
    }
    for path in targets_by_path:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        content = "\N{BYTE ORDER MARK}header".encode()
        (root / path).write_bytes(
            gzip.compress(content) if path.endswith(".gz") else content
        )

    assert_same_rows(
        collect_rows(read_records(spark, str(root)).dropna()),
        [
            (*target, path.removeprefix(f"{target[0]}/"), 0, "header")
            for path, target in targets_by_path.items()
            if target
        ],
    )


def test_directory_without_exports_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        csv_header_check(spark, str(tmp_path))


def test_empty_file_reports_missing_columns(spark, tmp_path):
    storefront_dir = tmp_path / "my shop"
    storefront_dir.mkdir()
    (storefront_dir / "order_items.csv").touch()
    (storefront_dir / "order_items-2.csv").write_text(
        "order_item_id,order_id,product_id,quantity,unit_price\n"
    )
    header_check_df = csv_header_check(spark, str(tmp_path)).filter(
        "table_name = 'order_items'"
    )
    assert_same_rows(
        collect_rows(header_check_df, "storefront", "file_name", "verdict"),
        [
            ("my shop", "order_items.csv", "missing_columns"),
            ("my shop", "order_items-2.csv", "ok"),
        ],
    )


def reference_records(lines: list[str]) -> list[str]:
    """Group lines into CSV records with a regex, falling back to a single line if a quote is unclosed."""
    quoted_prefix = r'"(?:[^"]|"")*+'
    field_pattern = (
        rf'(?:{quoted_prefix}"(?=,|\r?$)|(?:"(?:[^"\n]|"")*+"|(?!"))[^,\n]*+)'
    )
    return re.findall(
        rf"^(?:(?>{field_pattern})(?:,(?>{field_pattern}))*+|.*)$",
        "\n".join(lines),
        re.MULTILINE,
    )


@pytest.mark.parametrize("block_bytes", [150, 10**6])
def test_unclosed_quote_affects_only_its_own_line(spark, tmp_path, block_bytes):
    rng = random.Random(block_bytes)
    samples = [
        '1,"opens',
        "plain",
        "plain",
        'has "" doubled',
        'ends",2',
        '3,"whole",4',
        '","again',
        '"',
        ',"',
        'x" y',
    ]
    lines = [
        line
        for _ in range(300)
        for line in [rng.choice(samples)] + ["filler"] * rng.choice([0, 0, 0, 0, 0, 40])
    ]
    lines += ['9,"open at the end', "last"]
    (tmp_path / "reviews.csv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    records = sorted(
        collect_rows(
            read_records(session, str(tmp_path)).dropna(), "record_no", "record_text"
        )
    )
    assert records == list(enumerate(reference_records(lines)))


def test_file_record_and_stream_sources_reject_unclosed_quote(spark, tmp_path, land):
    lines = [
        VALID_EXPORT["order_items-a.csv"][0],
        '0,1,1,1,"2.50',
        *(f"{n},1,1,1,2.50" for n in range(1, 101)),
    ]
    reviews = [
        "review_id,product_id,customer_id,rating,review_text,created_at",
        '1,1,ann,5,"never closed,2025-01-01',
    ]
    exports = {"north": {"order_items.csv": lines, "reviews.csv": reviews}}
    input_dir = write_files(tmp_path / "in", exports)
    records = [
        dict(zip([*RECORD_KEY, "record_text"], record))
        for record in exports_to_records(exports)
    ]

    for source in (input_dir, land(csv_records=records)):
        problems = collect_rows(
            csv_scan_typed(spark, source, table="order_items"), "problem"
        )
        assert_same_rows(problems, [("bad_value",), *[(None,)] * 100])
        assert collect_rows(csv_scan_typed(spark, source), "problem") == [
            ("bad_value",)
        ]
    assert collect_rows(
        stream_csv_files_load(spark, input_dir), "loaded", "rejected"
    ) == [(100, 1)]


def test_single_line_records_are_parsed_without_shuffle(spark, tmp_path):
    input_dir = write_files(tmp_path, {"north": VALID_EXPORT})
    assert "Exchange" not in final_plan(trace_runs(read_lines(spark.read, input_dir)))
    parsed_df = CsvExports(read_records(spark, input_dir)).scan(REVIEWS)
    shuffle_inputs = re.findall(
        r"Exchange \w+partitioning.*\n(.*)", final_plan(parsed_df)
    )
    assert (
        all("partial_listagg" in plan_node for plan_node in shuffle_inputs)
        and len(shuffle_inputs) <= 1
    )


def test_skipped_csv_files_are_logged(spark, tmp_path, caplog):
    input_dir = Path(
        write_files(tmp_path, {"renamed": VALID_EXPORT, "misplaced": VALID_EXPORT})
    )
    (input_dir / "renamed/order_items-a.csv").rename(
        input_dir / "renamed/order_items_a.CSV"
    )
    (input_dir / "renamed/coupons.csv").write_text("code")
    (input_dir / "misplaced/Order_Items 3.csv.part").write_text(
        VALID_EXPORT["order_items-a.csv"][0]
    )

    loaded_orders = collect_rows(ingest_csv_exports(spark, str(input_dir)))

    assert_same_rows(
        loaded_orders,
        ReferenceExportReader(
            exports_to_records({"renamed": VALID_EXPORT})
        ).loaded_orders(),
    )
    assert "Refused misplaced: order_items has bad_headers" in caplog.text
    assert (
        "renamed/coupons.csv" in caplog.text and "Order_Items 3.csv.part" in caplog.text
    )
