"""Helpers for inspecting Spark's executed plans and the staging tables that jobs leave on disk."""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class Shuffle(NamedTuple):
    columns: set[str]
    partitions: int
    is_fixed: bool


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan of an already executed DataFrame, after adaptive query execution."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def final_plan(df: DataFrame) -> str:
    df.collect()
    return executed_plan(df)


def staged_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the staging tables currently in the shared checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/stage-*"))


def planned_shuffles(
    job: Callable[..., DataFrame], spark: SparkSession, *args
) -> list[Shuffle]:
    """Run a job and return the hash-partitioned shuffles in the plans of its result and every table it wrote."""
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        result = job(spark, *args)
    dfs = [result, *(call.args[0]._df for call in write_spy.call_args_list)]
    plans = "".join(
        spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        for df in dfs
    )
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(.*, (\d+)\), ([A-Z_]+)",
        plans,
    )
    return [
        Shuffle(
            set(re.findall(r"(\w+)#", columns)),
            int(partitions),
            origin == "REPARTITION_BY_NUM",
        )
        for columns, partitions, origin in exchanges
    ]
