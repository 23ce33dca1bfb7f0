"""A pure-Python, record-by-record reference implementation of CSV export validation, with sample exports."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from tillroll.model import CORE_TABLES, PRICE, TABLES, TIMESTAMP

csv.field_size_limit(2**30)

# A valid synthetic export. Order 2 has an incorrect total, and order 3 has no line items.
VALID_EXPORT = {
    "customers.csv": [
        "customer_id,name,email,signup_date,country,is_premium",
        'ann,"Ann, ""the first""",ann@example.com,2024-01-05,UK,True',
        "bob,,bob@example.com,2024-02-01T10:00:00.5, UK ,true",
    ],
    "products.csv": [
        "product_id,sku,name,category,price,cost,created_at",
        "1,S-1,Lamp,home,10,4.5,2023-12-01 08:00:00",
        "2,S-2,Kite,toys,2.50,1,2023-12-01",
    ],
    "orders.csv": [
        "order_id,customer_id,order_date,status,total_amount,shipping_country",
        "1,ann,2025-10-01,paid,25.01,UK",
        "2,bob,2025-10-02,shipped,99,",
        "3,bob,2025-10-03,pending,5,UK",
    ],
    "order_items-a.csv": [
        "order_item_id,order_id,product_id,quantity,unit_price",
        "1,1,1,2,10",
        "",
        "2,1,2,2,2.5",
    ],
    "order_items-b.csv": [
        '"unit_price","quantity","product_id","order_id","order_item_id"',
        '"10","1","1","2","3"',
    ],
    "reviews.csv": [
        "review_id,product_id,customer_id,rating,review_text,created_at",
        '1,1,ann,5,"Two\nlines, one \\ backslash",2025-10-05',
    ],
}

# Each case makes VALID_EXPORT invalid in one way: (file name, records to append).
INVALID_RECORD_CASES = {
    "short": ("orders.csv", ["4,ann,2025-10-01,paid,0"]),
    "long": ("orders.csv", ["4,ann,2025-10-01,paid,0,UK,"]),
    "unfit": ("products.csv", ["3,S-3,Mug,home,abc,1,2023-12-01"]),
    "copy": ("orders.csv", ["1,ann,2025-10-01,paid,25.01,UK"]),
    "key-across-files": ("order_items-a.csv", ["3,1,1,1,10"]),
    "sku": (
        "products.csv",
        [
            "1,S-9,Mug,home,1,1,2023-12-01",
            "3,S-1,Mug,home,1,1,2023-12-01",
            "4,S-9,,,1,1,2024-01-01",
        ],
    ),
    "rating": ("reviews.csv", ["2,1,ann,6,,2025-10-05", "2,1,ann,4,,2025-10-05"]),
    "orphan": ("orders.csv", ["4,ANN,2025-10-01,paid,0,UK"]),
    "two-orphan-keys": ("reviews.csv", ["2,7,eve,4,,2025-10-05"]),
}


def build_validation_exports() -> dict[str, dict[str, list[str]]]:
    """Return exports keyed by storefront, covering valid input and each kind of validation failure."""
    exports = {
        name: VALID_EXPORT | {file: VALID_EXPORT[file] + extra_records}
        for name, (file, extra_records) in INVALID_RECORD_CASES.items()
    }
    bad_header_records = [
        "Customer_id,name,email,signup_date,country,is_premium,age",
        *VALID_EXPORT["customers.csv"][1:],
    ]
    duplicate_column_records = [
        "rating,review_id,product_id,customer_id,rating,review_text,created_at",
        "x,1,1,ann,3,,2025-10-05",
    ]
    return exports | {
        "sound": VALID_EXPORT,
        "repeated name": VALID_EXPORT | {"reviews.csv": duplicate_column_records},
        "header": VALID_EXPORT | {"customers.csv": bad_header_records},
        "blank-header": VALID_EXPORT | {"order_items-c.csv": ["", "9,1,1,1,1"]},
        "no-table": {
            file: records
            for file, records in VALID_EXPORT.items()
            if file != "reviews.csv"
        },
    }


def write_files(export_dir: Path, exports: dict[str, dict[str, list[str]]]) -> str:
    for storefront, files in exports.items():
        (export_dir / storefront).mkdir(parents=True, exist_ok=True)
        for name, records in files.items():
            (export_dir / storefront / name).write_bytes(
                "".join(f"{record}\r\n" for record in records).encode()
            )
    return str(export_dir)


def exports_to_records(exports: dict[str, dict[str, list[str]]]) -> list[tuple]:
    return [
        (storefront, re.match(r"[a-z_]+", name)[0], name, record_number, text)
        for storefront, files in exports.items()
        for name, records in files.items()
        for record_number, text in enumerate(records)
    ]


def parse_fields(record: str) -> list[str]:
    return next(csv.reader(io.StringIO(record, newline="")), [])


@dataclass
class Record:
    place: tuple[str, str, str, int]
    text: str
    values: dict
    problem: str | None


class ReferenceExportReader:
    """Parse and validate raw CSV records one at a time."""

    def __init__(self, raw_records: list[tuple]):
        self.headers = {record[:3]: [] for record in raw_records} | {
            r[:3]: parse_fields(r[4]) for r in raw_records if r[3] == 0
        }
        self.storefronts = {file_key[0] for file_key in self.headers}
        self.records: dict[tuple[str, str], list[Record]] = defaultdict(list)
        for *location, text in sorted(raw_records):
            if location[3] and text:
                self.records[location[0], location[1]].append(
                    self._read(tuple(location), text)
                )

    def header_ok(self, file_key: tuple) -> bool:
        return set(self.headers[file_key]) == set(TABLES[file_key[1]].columns)

    def header_check(self) -> list[tuple]:
        rows = []
        for file_key, header in self.headers.items():
            expected = set(TABLES[file_key[1]].columns)
            missing = sorted(expected - set(header))
            extra = sorted(set(header) - expected)
            rows.append(
                (
                    *file_key,
                    (
                        "missing_columns"
                        if missing
                        else "extra_columns" if extra else "ok"
                    ),
                    missing,
                    extra,
                )
            )
        missing_tables = {
            (s, table.name) for s in self.storefronts for table in CORE_TABLES
        } - {f[:2] for f in self.headers}
        return rows + [
            (*table_key, None, "missing_file", [], []) for table_key in missing_tables
        ]

    def sound(self, storefront: str, table_name: str) -> list[dict]:
        return [
            record.values
            for record in self.records[storefront, table_name]
            if not record.problem
        ]

    def repaired_orders(self, storefront: str) -> list[tuple]:
        computed_totals = Counter()
        for row in self.sound(storefront, "order_items"):
            computed_totals[row["order_id"]] += row["quantity"] * row["unit_price"]
        repaired = []
        for row in self.sound(storefront, "orders"):
            has_mismatch = abs(
                row["total_amount"] - computed_totals[row["order_id"]]
            ) > Decimal("0.01")
            repaired_row = (
                row | {"total_amount": computed_totals[row["order_id"]]}
                if has_mismatch
                else row
            )
            repaired.append((storefront, *repaired_row.values(), has_mismatch))
        return repaired

    def dry_run(self) -> list[tuple]:
        rows = []
        for storefront in self.storefronts:
            counts = [
                (table.name, *self._counts(storefront, table.name))
                for table in CORE_TABLES
            ]
            loadable = all(
                n_files and not any((n_bad_headers, *error_counts))
                for _, n_files, n_bad_headers, _, *error_counts, _ in counts
            )
            rows += [(storefront, *table_counts, loadable) for table_counts in counts]
        return rows

    def loaded_orders(self) -> list[tuple]:
        accepted = {row[0] for row in self.dry_run() if row[-1]}
        return [
            row for storefront in accepted for row in self.repaired_orders(storefront)
        ]

    def quarantine(self) -> list[tuple]:
        rejected = []
        for storefront in self.storefronts:
            seen_keys, loaded_keys = set(), set()
            for table in CORE_TABLES:
                for record in self.records[storefront, table.name]:
                    if reason := record.problem or _find_constraint_violation(
                        table.name, record.values, seen_keys, loaded_keys
                    ):
                        rejected.append((*record.place, reason, record.text))
                    else:
                        loaded_keys.add((table.name, record.values[table.key]))
        return rejected

    def ledger(self) -> list[tuple]:
        rows = []
        for file_key in (
            file_key for file_key in self.headers if file_key[1] == "order_items"
        ):
            records = [
                record
                for record in self.records[file_key[:2]]
                if record.place[:3] == file_key
            ]
            valid_amounts = [
                r.values["quantity"] * r.values["unit_price"]
                for r in records
                if not r.problem
            ]
            rows.append(
                (
                    file_key[0],
                    file_key[2],
                    self.header_ok(file_key),
                    len(valid_amounts),
                    len(records) - len(valid_amounts),
                    sum(valid_amounts),
                )
            )
        return rows

    def _read(self, location: tuple, text: str) -> Record:
        header = self.headers[location[:3]]
        fields = parse_fields(text)
        columns = TABLES[location[1]].columns
        if not self.header_ok(location[:3]):
            return Record(location, text, dict.fromkeys(columns), "bad_header")
        if len(fields) != len(header):
            return Record(location, text, dict.fromkeys(columns), "field_count")
        values = {
            name: _parse(dict(zip(header, fields))[name], dtype)
            for name, dtype in columns.items()
        }
        return Record(
            location, text, values, "bad_value" if None in values.values() else None
        )

    def _counts(self, storefront: str, table_name: str) -> tuple[int, ...]:
        table = TABLES[table_name]
        valid_rows = self.sound(storefront, table_name)
        header_checks = [
            self.header_ok(file_key)
            for file_key in self.headers
            if file_key[:2] == (storefront, table_name)
        ]
        n_records = sum(
            record.problem != "bad_header"
            for record in self.records[storefront, table_name]
        )
        parent_keys = {
            key: {row[key] for row in self.sound(storefront, parent)}
            for key, parent in table.parents.items()
        }
        return (
            len(header_checks),
            header_checks.count(False),
            n_records,
            n_records - len(valid_rows),
            sum(
                len(valid_rows) - len({row[key] for row in valid_rows})
                for key in (table.key, *table.unique)
            ),
            sum(not 1 <= row.get("rating", 1) <= 5 for row in valid_rows),
            sum(
                any(row[key] not in keys for key, keys in parent_keys.items())
                for row in valid_rows
            ),
            (
                sum(row[-1] for row in self.repaired_orders(storefront))
                if table_name == "orders"
                else 0
            ),
        )


def _find_constraint_violation(
    table_name: str, row: dict, seen_keys: set, loaded_keys: set
) -> str | None:
    table = TABLES[table_name]
    if not 1 <= row.get("rating", 1) <= 5:
        return "bad_rating"
    for column, reason in zip(
        (table.key, *table.unique), ("duplicate_key", "duplicate_sku")
    ):
        if (table_name, column, row[column]) in seen_keys:
            return reason
        seen_keys.add((table_name, column, row[column]))
    return (
        "orphan"
        if any(
            (parent, row[key]) not in loaded_keys
            for key, parent in table.parents.items()
        )
        else None
    )


def _parse(text: str, dtype: str):
    if dtype == "string":
        return text
    if dtype == PRICE:
        return (
            Decimal(text)
            if re.fullmatch(r"-?[0-9]{1,8}(\.[0-9]{1,2})?", text)
            else None
        )
    if dtype == TIMESTAMP:
        pattern = re.sub("[0-9]", "9", text).replace("T", " ")
        full_pattern = "9999-99-99 99:99:99.999999"
        try:
            return (
                datetime.fromisoformat(text)
                if pattern in {full_pattern[:end] for end in (10, 19, *range(21, 27))}
                else None
            )
        except ValueError:
            return None
    limit = 2**31 if dtype == "int" else 2**63
    return (
        int(text)
        if re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit
        else None
    )
