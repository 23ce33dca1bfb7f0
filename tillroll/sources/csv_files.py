"""Write CSV directories and read them as raw records.

Spark's CSV reader applies one header to all files, and reads a file with quoted newlines in a single
task. This module reads files as splittable text and assembles the lines into records afterwards, so
one large file is read with the same parallelism as many small ones.

A file's path determines its storefront and table. The storefront directory is optional for a single export::

    <storefront>/<table><anything>.csv
    <storefront>/<table>/<any path>.csv

CSV files are never skipped silently. A file that does not match this layout is logged. If its name starts
with a table name, it is treated as a headerless file of that table, which causes its export to be rejected.
"""

from __future__ import annotations

import logging
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillroll.model import CORE_TABLES
from tillroll.sources.csv_records import (
    assemble_records,
    resolve_block_states,
    trace_runs,
)
from tillroll.sources.files import Folder
from tillroll.sources.scratch import materialize

log = logging.getLogger(__name__)

FILE_KEY = ["storefront", "table_name", "file_name"]
RECORD_KEY = [*FILE_KEY, "record_no"]
RECORD_SCHEMA = "storefront string, table_name string, file_name string, record_no bigint, record_text string"

# Storefront assigned to files that are not in a storefront directory.
DEFAULT_STOREFRONT = "default"

_TABLE_NAMES = "|".join(table.name for table in CORE_TABLES)
_FILE_PATH_PATTERN = rf"\A(?:([^/]+)/)??(({_TABLE_NAMES})(?:[^/]*|(?:\.csv)?/.*)\.(?i:csv)(?:\.gz|\.bz2)?)\z"
_MISPLACED_PATH_PATTERN = rf"(?i)\A(?:([^/]+)/)?((?:.*/)?({_TABLE_NAMES})[^/]*)\z"

# Maximum number of unmatched files to list in the warning.
_MAX_LOGGED_FILES = 20


def write_csv(df: DataFrame, path: str) -> None:
    """Write the DataFrame to a new directory of UTF-8 CSV files, each with a header.

    Nulls and empty strings are written as empty fields, booleans as ``True`` or ``False``, and timestamps as ISO 8601.
    """
    boolean_columns = [name for name, dtype in df.dtypes if dtype == "boolean"]
    formatted_booleans = {
        name: when(col(name), "True").when(~col(name), "False")
        for name in boolean_columns
    }
    df.withColumns(formatted_booleans).write.options(
        header=True,
        encoding="UTF-8",
        lineSep="\n",
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).csv(path)


def read_records(spark: SparkSession, folder: str, subfolder: str = "") -> DataFrame:
    """Read the five core tables' CSV files in ``folder``, or one subfolder, as ``RECORD_SCHEMA`` records.

    Record 0 is the header. The text is scanned once and materialized in the shared checkpoint directory.
    """
    lines = read_lines(spark.read, f"{folder}/{subfolder}")
    paths = spark.createDataFrame(
        pa.table({"path": pa.array(lines.inputFiles(), pa.string())})
    )
    return build_file_records(materialize(trace_runs(lines)), paths, folder)


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read all CSV files under ``folder`` as lines, each with its file ``path`` and ``block`` offset."""
    text_df = reader.options(
        recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]*", lineSep="\n"
    ).text(folder)
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def build_file_records(
    traced_lines: DataFrame, paths: DataFrame, folder: str
) -> DataFrame:
    """Build ``RECORD_SCHEMA`` records for the files in ``paths`` from their materialized ``trace_runs`` output.

    Each file also gets an empty placeholder record with a null record number. It is skipped like any other
    empty record, but ensures that zero-byte and misplaced files are reported as missing their header.
    """
    files = _with_file_key(paths, folder)
    unmatched_files = files.filter(~col("fits"))
    if sample_paths := [row.place for row in unmatched_files.take(_MAX_LOGGED_FILES)]:
        log.warning(
            "%d files under %s fit no table and are not loaded: %s",
            unmatched_files.count(),
            folder,
            ", ".join(sample_paths),
        )
    blocks = materialize(
        _with_file_key(resolve_block_states(traced_lines), folder)
        .filter("fits")
        .drop("path", "place")
    )
    placeholders = files.filter(col("table_name") != "").select(
        *FILE_KEY, lit("").alias("record_text")
    )
    return assemble_records(traced_lines, blocks, FILE_KEY).unionByName(
        placeholders, allowMissingColumns=True
    )


def _with_file_key(df: DataFrame, folder: str) -> DataFrame:
    """Add the path relative to ``folder`` (``place``), whether it matches the layout (``fits``), and ``FILE_KEY``."""
    depth = urlparse(Folder(df.sparkSession, folder).uri).path.rstrip("/").count("/")
    relative_path = regexp_replace(
        "path", rf"\A[^:/]+:(//[^/]*)?+(/[^/]*){{{depth}}}/", ""
    )
    decoded_df = df.withColumn(
        "place", url_decode(replace(relative_path, lit("+"), lit("%2B")))
    )
    matches_layout = col("place").rlike(_FILE_PATH_PATTERN)
    storefront, file_name, table_name = (
        when(
            matches_layout, regexp_extract("place", _FILE_PATH_PATTERN, group)
        ).otherwise(regexp_extract("place", _MISPLACED_PATH_PATTERN, group))
        for group in (1, 2, 3)
    )
    storefront = coalesce(nullif(storefront, lit("")), lit(DEFAULT_STOREFRONT))
    key_columns = {
        "storefront": storefront,
        "table_name": lower(table_name),
        "file_name": file_name,
    }
    return decoded_df.withColumns({"fits": matches_layout, **key_columns})
