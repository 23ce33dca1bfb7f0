"""Parse storefront CSV exports into typed rows, mapping columns by each file's own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    create_map,
    explode,
    get,
    isnull,
    lit,
    reverse,
    size,
    sort_array,
    transform,
    when,
)

from tillroll.functions.csv_fields import parse_value, split_record, unquote
from tillroll.functions.terms import any_null
from tillroll.model import CORE_TABLES, Table
from tillroll.operators.joins import lookup_join
from tillroll.session import apply_defaults, run_concurrently
from tillroll.sources.csv_files import FILE_KEY, RECORD_KEY, RECORD_SCHEMA, read_records
from tillroll.sources.files import Folder
from tillroll.sources.scratch import materialize
from tillroll.sources.shop import landed_path

_TABLE_NAMES = [table.name for table in CORE_TABLES]


class CsvExports:
    """Raw CSV records from any number of storefront exports, in ``RECORD_SCHEMA``.

    ``files`` has one row per file, with ``missing_columns``, ``extra_columns``, ``header_ok``, ``width``
    (the header's field count) and ``places`` (the index of each table column in the header).
    """

    def __init__(self, records: DataFrame):
        self._records = records.filter(col("table_name").isin(_TABLE_NAMES))
        self.files = materialize(_read_headers(self._records))

    def expected_tables(self) -> DataFrame:
        """Return each ``storefront`` paired with all five ``table_name`` values, whether or not they were received."""
        return self.files.select(
            "storefront", explode(lit(_TABLE_NAMES)).alias("table_name")
        ).distinct()

    def scan(self, table: Table, *, skip_bad_headers: bool = False) -> DataFrame:
        """Parse the table's non-empty data records into typed columns, with any error code in ``problem``.

        For ``bad_header`` and ``field_count`` all values are null; for ``bad_value`` only the invalid ones
        are. Materialise the result before filtering on the values, or Spark parses each record twice.
        """
        table_filter = col("table_name") == table.name
        files = self.files.filter(
            table_filter & col("header_ok") if skip_bad_headers else table_filter
        )
        records = lookup_join(
            self._records.filter(table_filter).filter(
                "record_no != 0 AND record_text != ''"
            ),
            files,
            FILE_KEY,
        )
        split_df = records.withColumn(
            "fields", split_record(col("record_text"))
        ).withColumn(
            "problem",
            when(~col("header_ok"), "bad_header").when(
                size("fields") != col("width"), "field_count"
            ),
        )
        raw_fields = {
            name: when(isnull("problem"), get("fields", col("places")[index]))
            for index, name in enumerate(table.columns)
        }
        typed_df = (
            split_df.withColumns(raw_fields)
            .withColumns({name: unquote(col(name)) for name in table.columns})
            .withColumns(
                {
                    name: parse_value(col(name), dtype)
                    for name, dtype in table.columns.items()
                }
            )
        )
        error_code = coalesce("problem", when(any_null(table.columns), "bad_value"))
        return typed_df.select(
            *RECORD_KEY, "record_text", *table.columns, error_code.alias("problem")
        )

    def scan_all(self, *, keep_text: bool = False) -> dict[str, DataFrame]:
        """Return the ``scan`` of each core table by name, materialised so that checks and writes share one parse."""

        def materialize_scan(table: Table) -> DataFrame:
            return materialize(
                self.scan(table) if keep_text else self.scan(table).drop("record_text")
            )

        return dict(
            zip(
                _TABLE_NAMES,
                run_concurrently(
                    self.files.sparkSession, materialize_scan, CORE_TABLES
                ),
            )
        )


# Input to a CSV job: a directory of CSV files, a directory of landed tables, or a CsvExports instance.
CsvSource = str | CsvExports


def open_exports(spark: SparkSession, source: CsvSource) -> CsvExports:
    """Resolve a job's ``source`` argument to a ``CsvExports`` instance.

    Read the directory's landed ``csv_records`` table if it exists, and its CSV files otherwise.
    """
    apply_defaults(spark)
    if isinstance(source, CsvExports):
        return source
    records_path = landed_path(source, "csv_records")
    if Folder(spark, records_path).exists():
        return CsvExports(spark.read.schema(RECORD_SCHEMA).parquet(records_path))
    # Materialise the records with their table name, so that one table can be read without scanning the others.
    exports = CsvExports(materialize(read_records(spark, source)))
    if exports.files.isEmpty():
        raise FileNotFoundError(f"{source} holds no CSV file of any of the five tables")
    return exports


def _read_headers(records: DataFrame) -> DataFrame:
    """An absent or empty header names nothing, and of a repeated name the last counts."""
    header = col("record_text")
    columns_map = create_map(
        *(
            lit(part)
            for table in CORE_TABLES
            for part in (table.name, list(table.columns))
        )
    )
    header_names = transform(
        split_record(header), lambda field: coalesce(unquote(field), field)
    )
    headers_df = (
        records.select(*FILE_KEY)
        .distinct()
        .join(
            records.filter((col("record_no") == 0) & (header != "")), FILE_KEY, "left"
        )
        .withColumn("names", coalesce(header_names, array()))
        .withColumn("expected", columns_map[col("table_name")])
    )
    missing_cols = array_except("expected", "names")
    extra_cols = array_except("names", "expected")

    def find_last_index(name: Column) -> Column:
        return (size("names") - array_position(reverse("names"), name)).cast("int")

    return headers_df.select(
        *FILE_KEY,
        sort_array(missing_cols).alias("missing_columns"),
        sort_array(extra_cols).alias("extra_columns"),
        (size(missing_cols) + size(extra_cols) == 0).alias("header_ok"),
        size("names").alias("width"),
        transform("expected", find_last_index).alias("places"),
    )
