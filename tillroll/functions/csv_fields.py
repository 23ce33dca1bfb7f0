"""Split CSV records into fields and parse them into typed values.

Double-quoted fields can contain commas, line feeds and quotes escaped by doubling. Backslashes are literal,
and whitespace is not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from tillroll.model import PRICE, TIMESTAMP

# Possessive quantifiers keep matching iterative, so long fields cannot overflow the stack.
_FIELD_AND_COMMA = r'((?:"(?:[^"]++|"")*+")?+[^,]*+),'

# Accepted formats for each type. Spark's casts alone would also accept " 7", "1e3" or "2025-3".
_TYPE_PATTERNS = {
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    PRICE: r"-?\d{1,8}(\.\d{1,2})?",
    TIMESTAMP: r"(?!0000)\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?",
}


def split_record(record: Column) -> Column:
    """Split a CSV record into an array of fields, preserving their quotes."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(record.contains('"'), raw_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Return null if it starts with a quote but does not end with a closing one."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).when(~field.startswith('"'), field)


def parse_value(text: Column, data_type: str) -> Column:
    """Cast text to the Spark type ``data_type``, returning null for invalid values."""
    if data_type == "string":
        return text
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
