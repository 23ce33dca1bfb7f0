"""Helpers for writing rows to landing tables and comparing results."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillroll.model import PRICE, TABLES, TIMESTAMP
from tillroll.sources.csv_files import RECORD_SCHEMA
from tillroll.sources.shop import landed_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    PRICE: pa.decimal128(10, 2),
    TIMESTAMP: pa.timestamp("us"),
}
_COLUMNS = {name: table.columns for name, table in TABLES.items()} | {
    "csv_records": dict(column.split() for column in RECORD_SCHEMA.split(", "))
}
_TYPE_ALIASES = {
    "varchar": "string",
    **dict.fromkeys(["integer", "bigint", "hugeint"], "int"),
}
_ids = count(1)


def write_landing_tables(landing_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all landing tables, leaving any that are not provided empty."""
    for name in _COLUMNS:
        add_file(landing_dir, name, tables.get(name, []))
    return str(landing_dir)


def add_file(landing_dir: Path | str, table_name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to a table. Missing values become null; amounts and timestamps may be strings."""
    rows = list(rows)
    columns = {
        name: pa.array(
            [_typed(row.get(name), dtype) for row in rows], _ARROW_TYPES[dtype]
        )
        for name, dtype in _COLUMNS[table_name].items()
    }
    path = Path(landed_path(str(landing_dir), table_name))
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path / f"part-{next(_ids):08d}.parquet")


def make_order(
    order_id: int,
    total=None,
    status="paid",
    date="2025-10-01",
    customer="ann",
    **extra_fields,
) -> dict:
    return dict(
        order_id=order_id,
        customer_id=customer,
        order_date=date,
        status=status,
        total_amount=total,
        **extra_fields,
    )


def line(order_id: int | None, product_id: int | None, quantity=1, price=10) -> dict:
    return dict(
        order_item_id=next(_ids),
        order_id=order_id,
        product_id=product_id,
        quantity=quantity,
        unit_price=price,
    )


def review(
    product_id: int | None,
    rating: int | None,
    customer="ann",
    date="2025-10-01",
    text="",
) -> dict:
    values = dict(
        product_id=product_id,
        customer_id=customer,
        rating=rating,
        review_text=text,
        created_at=date,
    )
    return dict(review_id=next(_ids), **values)


def make_change(changed_at: str, row: dict, op="update") -> dict:
    return dict(change_id=next(_ids), changed_at=changed_at, op=op, **row)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples in result order, optionally selecting only the given columns."""
    return [
        _normalize_value(row)
        for row in (df.select(*columns) if columns else df).collect()
    ]


def query(landing_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB SQL query over a directory of landing tables."""
    return query_with_columns(landing_dir, sql)[1]


def query_with_columns(
    landing_dir: str, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    with duckdb.connect() as conn:
        for name in _COLUMNS:
            path = Path(landed_path(landing_dir, name))
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(f"shop_{name}")
        result = conn.execute(sql)
        return normalize_column_types(column[:2] for column in result.description), [
            _normalize_value(row) for row in result.fetchall()
        ]


def normalize_column_types(columns: Iterable[tuple]) -> list[tuple[str, str]]:
    """Return (name, type) pairs, ignoring the width and precision differences between Spark and DuckDB."""
    base_types = (
        (name, re.match(r"[a-z]+", str(dtype).lower())[0], str(dtype).endswith("[]"))
        for name, dtype in columns
    )
    return [
        (name, "array" if is_list else _TYPE_ALIASES.get(dtype, dtype))
        for name, dtype, is_list in base_types
    ]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = Counter(actual)
    expected = Counter(map(_normalize_value, expected))
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == (
        [],
        [],
    ), "(unexpected, missing) rows"


def _typed(value, dtype: str):
    if value is not None and dtype == PRICE:
        return Decimal(value)
    return (
        datetime.fromisoformat(value)
        if isinstance(value, str) and dtype == TIMESTAMP
        else value
    )


def _normalize_value(value):
    """Convert nested values to tuples and round floats so that results are comparable across engines."""
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.9g}") if isinstance(value, float) else value
