"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are materialized there as Parquet. Unlike cached blocks, they survive executor
loss and give Spark accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from tillroll.sources.files import ManagedFolder

_scoped_workspace: ContextVar[ManagedFolder | None] = ContextVar(
    "short_lived_scratch", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session can do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the current workspace, which by default is kept until the application exits."""
    return f"{_get_current_workspace(spark).location}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Use a temporary workspace that is deleted when the context exits.

    Yields a function that materializes a DataFrame in the outer workspace, for results needed after exit.
    """
    outer_workspace = _get_current_workspace(spark)
    inner_workspace = ManagedFolder(spark, shared_folder(spark), "tillroll-step")
    token = _scoped_workspace.set(inner_workspace)
    try:
        yield lambda frame: _materialize_in(outer_workspace, frame, frame.sparkSession)
    finally:
        _scoped_workspace.reset(token)
        inner_workspace.remove()


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to scratch space and read it back without lineage, optionally in another session."""
    spark = spark or frame.sparkSession
    return _materialize_in(_get_current_workspace(spark), frame, spark)


def materialize_and_measure(
    frame: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and return it with one small aggregate computed over the stored rows."""
    materialized_df = materialize(frame)
    return materialized_df, materialized_df.agg(agg_expr).first()[0]


def materialize_inline(frame: DataFrame) -> DataFrame:
    """Collect the DataFrame and embed its rows in the query plan. The row count must be bounded, as in a top-k."""
    return frame.sparkSession.createDataFrame(frame.toArrow(), frame.schema)


def materialize_bucketed(
    frame: DataFrame, bucket_key: str, buckets: int, options: Mapping[str, str]
) -> DataFrame:
    """Materialize the DataFrame in buckets so that later joins and aggregations on ``bucket_key`` avoid a shuffle.

    Bucketed writes require a catalog table. It is dropped immediately; the returned DataFrame retains its metadata.
    """
    spark = frame.sparkSession
    stage_dir = ManagedFolder(spark, _get_current_workspace(spark).location, "stage")
    table_name = stage_dir.name.replace("-", "_")
    frame.write.bucketBy(buckets, bucket_key).saveAsTable(
        table_name, "parquet", path=f"{stage_dir.absolute}/rows", **options
    )
    materialized_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    _materialized_folders[materialized_df] = stage_dir
    return materialized_df


def release(*frames: DataFrame) -> None:
    """Delete the files backing materialized DataFrames that will not be read again. Other DataFrames are ignored."""
    for frame in frames:
        if stage_dir := _materialized_folders.pop(frame, None):
            stage_dir.remove()


def _materialize_in(
    workspace: ManagedFolder, frame: DataFrame, spark: SparkSession
) -> DataFrame:
    stage_dir = ManagedFolder(spark, workspace.location, "stage")
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(f"{stage_dir.location}/rows")
    materialized_df = spark.read.schema(frame.schema).parquet(
        f"{stage_dir.location}/rows"
    )
    _materialized_folders[materialized_df] = stage_dir
    return materialized_df


def _get_current_workspace(spark: SparkSession) -> ManagedFolder:
    return _scoped_workspace.get() or _get_workspace(spark, shared_folder(spark))


@cache
def _get_workspace(spark: SparkSession, parent: str) -> ManagedFolder:
    folder = ManagedFolder(spark, parent, "tillroll")
    folder.remove_at_exit()
    return folder
