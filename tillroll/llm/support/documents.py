"""Column expressions, session settings and scratch storage shared by the document operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    md5,
    sha2,
    unhex,
)

from tillroll.llm.support.arrays import slices_by_weight
from tillroll.session import apply_defaults
from tillroll.sources.scratch import short_lived_scratch

# Process text in chunks of this size so that the working arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_configured_session(df: DataFrame) -> SparkSession:
    """Return the DataFrame's session, with a small Arrow batch size unless one is already configured."""
    spark = apply_defaults(df.sparkSession)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")
    return spark


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``short_lived_scratch`` scope that also deletes shuffle files as soon as their output is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with short_lived_scratch(spark) as keep_result:
            yield keep_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return the raw bytes of ``text``, treating null as empty."""
    return coalesce("text", lit("")).cast("binary").alias("text")


def valid_text() -> Column:
    """Return ``text`` with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of ``text``."""
    return unhex(sha2(text_bytes(), 256))


def row_key(digest: Column | None = None) -> Column:
    """Return a 16-byte surrogate key hashed from both id and text, since ids may be null or duplicated."""
    id_bytes = coalesce(doc_id().cast("string"), lit("")).cast("binary")
    return unhex(md5(concat(text_digest() if digest is None else digest, id_bytes)))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    struct_col = temp_column_name()
    df = df.withColumn(struct_col, struct)
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def chunked_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable:
    """Create an Arrow UDF that applies ``func`` to chunks of a text column. The column must not contain nulls.

    The UDF is marked nondeterministic only to stop Spark from evaluating it twice when filtering on its result.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[chunk])
                for chunk in slices_by_weight(byte_lengths(texts), chunk_bytes)
            ]
        )

    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()
