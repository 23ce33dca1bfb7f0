"""Column profiling for early detection of skew, blank values and overlong strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    trim,
    when,
)

from tillroll.functions.money import or_zero
from tillroll.model import CORE_TABLES
from tillroll.operators.joins import union_all
from tillroll.sources.shop import Source, open_shop


def dq_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each column's non-null count, distinct count and the frequency of its most common value.

    String columns also get a blank count and maximum length. All statistics are exact and include duplicate rows.
    """
    shop = open_shop(spark, source)
    columns, unpivoted_dfs = [], []
    for table in CORE_TABLES:
        df = shop.table(table.name).select(*table.columns)
        unpivoted_dfs.append(_unpivot_cells(df, first_number=len(columns)))
        columns += [
            (f"{table.name}.{name}", dtype == "string") for name, dtype in df.dtypes
        ]

    value_counts = (
        union_all(unpivoted_dfs).groupBy("column_no", "text", "number").count()
    )
    column_stats = value_counts.groupBy("column_no").agg(
        F.sum("count").alias("filled_count"),
        count("*").alias("distinct_count"),
        F.max("count").alias("top_count"),
        F.sum(when(trim("text") == "", col("count"))).alias("blank_count"),
        F.max(length("text")).alias("max_length"),
    )
    metadata_array = array(
        *(
            struct(lit(column_no), lit(name), lit(is_text))
            for column_no, (name, is_text) in enumerate(columns)
        )
    )
    column_metadata = spark.range(1, numPartitions=1).select(
        inline(metadata_array).alias("column_no", "column_name", "is_text")
    )
    return column_metadata.join(column_stats, "column_no", "left").select(
        "column_name",
        *(
            or_zero(name).alias(name)
            for name in ("filled_count", "distinct_count", "top_count")
        ),
        when(col("is_text"), or_zero("blank_count")).alias("blank_count"),
        "max_length",
    )


def _unpivot_cells(df: DataFrame, first_number: int) -> DataFrame:
    """Unpivot to one row per non-null cell, so all columns share one scan and one shuffle.

    Non-string values are losslessly encoded as a bigint ``number`` to reduce shuffle size.
    """
    struct_exprs = []
    for column_no, (name, dtype) in enumerate(df.dtypes, first_number):
        text_expr, number_expr = "NULL", name
        if dtype == "string":
            text_expr, number_expr = name, "NULL"
        elif dtype.startswith("decimal"):
            number_expr = f"{name} * 100"
        elif dtype.startswith("timestamp"):
            number_expr = (
                f"({name} - TIMESTAMP_NTZ'1970-01-01') div INTERVAL '0.000001' SECOND"
            )
        struct_exprs.append(
            f"({column_no} AS column_no, string({text_expr}) AS text, bigint({number_expr}) AS number)"
        )
    return df.selectExpr(f"inline(array({', '.join(struct_exprs)}))").dropna(
        how="all", subset=["text", "number"]
    )
