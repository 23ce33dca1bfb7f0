from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, explode, lit, transform

from tests.support.csv_rules import parse_fields
from tillroll.functions.csv_fields import parse_value, split_record, unquote
from tillroll.functions.dates import months_before
from tillroll.functions.money import rounded_ratio
from tillroll.model import PRICE, TIMESTAMP


def apply(spark, column_fn, texts):
    df = spark.range(1).select(explode(lit(list(texts))).alias("text"))
    return dict(df.select("text", column_fn(col("text"))).collect())


@pytest.mark.parametrize(
    ("day", "months", "expected"),
    [
        (date(2025, 11, 15), 12, date(2024, 11, 15)),
        (date(2025, 8, 31), 6, date(2025, 3, 3)),
        (date(2024, 2, 29), 12, date(2023, 3, 1)),
        (date(2025, 11, 15), -3, date(2026, 2, 15)),
    ],
)
def test_months_before_overflows_invalid_day_into_next_month(day, months, expected):
    assert months_before(day, months) == expected


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    cases = [
        (1, 8),
        (-1, 8),
        (500, 32),
        (2, 3),
        (1, -200),
        (4_999_999_999_999, 10**15),
        (7, 0),
    ]
    df = spark.createDataFrame(cases, "a bigint, b bigint")
    expected = [
        (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) if b else None
        for a, b in cases
    ]
    assert [
        value for (value,) in df.select(rounded_ratio(col("a"), col("b"))).collect()
    ] == expected


def test_field_splitting_matches_standard_csv_reader(spark):
    records = [
        "a,,b,",
        ",",
        '""',
        '"a,b","c""d",""""',
        '"x\ny",\\,"\\"',
        ' a , "b" ',
        '5" disk,ok',
        "é,\U0001f600",
    ]
    records.append('"' + 'long "" text, ' * 20_000 + '",end')
    fields_by_record = apply(
        spark, lambda record: transform(split_record(record), unquote), records
    )
    assert fields_by_record == {record: parse_fields(record) for record in records}


@pytest.mark.parametrize(
    ("kind", "fitting", "unfit"),
    [
        (
            "int",
            {"007": 7, "-0": 0, "-2147483648": -(2**31)},
            ["", " 1", "1\n", "+1", "1.0", "1e3", "2147483648", "٣"],
        ),
        (
            "bigint",
            {"9223372036854775807": 2**63 - 1, "0" * 30 + "1": 1},
            ["9223372036854775808", "-", "1L"],
        ),
        (
            PRICE,
            {"-1.5": Decimal("-1.5"), "99999999.99": Decimal("99999999.99")},
            ["1.", ".5", "1.005", "1" * 9, "NaN"],
        ),
        (
            TIMESTAMP,
            {
                "2024-02-29": datetime(2024, 2, 29),
                "2025-03-09T02:30:00.25": datetime(2025, 3, 9, 2, 30, 0, 250_000),
            },
            ["2025-02-29", "2025-1-05", "0000-01-01"],
        ),
        (
            TIMESTAMP,
            {},
            ["2025-01-05 24:00:00", "2025-01-05T10:00", "2025-01-05T10:00:00Z"],
        ),
    ],
)
def test_parse_value_accepts_only_strict_formats(spark, kind, fitting, unfit):
    assert apply(
        spark, lambda text: parse_value(text, kind), [*fitting, *unfit]
    ) == fitting | dict.fromkeys(unfit)
