"""Spark session defaults, partition tuning and concurrent execution of independent actions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_ACTIONS = 8

# These settings do not affect results. They let adaptive query execution (AQE) split skewed join
# partitions even if that adds a downstream shuffle, lift the bucket count limit, and
# keep streaming state off the JVM heap.
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.sources.bucketing.maxBuckets": str(2**31 - 1),
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Shop rows are narrow and compress well, so in sorts and hash tables they expand to roughly 20 times
# their on-disk or shuffle size. Spark's default partition sizes would need gigabytes of memory per task.
TASK_SIZE_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# Target on-disk bytes of the largest table per shuffle partition, and the cap on the resulting partition count.
BYTES_PER_PARTITION = 4 * 2**20
MAX_TUNED_PARTITIONS = 20_000

# A scan task may buffer all its rows in memory, so limit its input to about this many shuffle partitions' bytes.
PARTITIONS_PER_SCAN = 4

# Target rows per partition for generated data, which has no on-disk size.
ROWS_PER_PARTITION = 1_000_000

# Minimum fraction of the target bytes or rows that a partition needs to justify its own task.
MIN_PARTITION_FILL = 0.25

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SCAN_TASKS = "spark.sql.files.minPartitionNum"
_COALESCE_CONFIG_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_tuning_lock = Lock()

# These can only be set at session startup. Capturing the Python call site of every column takes longer
# than building the column, and iterative jobs reuse more generated code than Spark caches by default.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = SQL_DEFAULTS
) -> SparkSession:
    """Apply ``defaults`` to the session without overriding config keys that are already set."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the web UI disabled. Omit ``master`` when running under spark-submit."""
    builder = SparkSession.builder.appName("tillroll")
    if master:
        builder = builder.master(master)
    return apply_defaults(
        builder.config(map={**STARTUP_DEFAULTS, **(settings or {})}).getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalesces small partitions."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS, None)
    if initial_partitions and all(
        spark.conf.get(key).lower() == "true" for key in _COALESCE_CONFIG_KEYS
    ):
        return int(initial_partitions)
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tune_partitions_for(df: DataFrame) -> DataFrame:
    """Scale the session's partition counts with the input size to keep tasks small, and return ``df`` unchanged.

    Initial scan and shuffle partition counts are only ever increased. Small files are still
    read together, and AQE coalesces small shuffle partitions.
    """
    spark = apply_defaults(df.sparkSession, TASK_SIZE_DEFAULTS)
    required = min(
        math.ceil(_stored_bytes(df) / BYTES_PER_PARTITION), MAX_TUNED_PARTITIONS
    )
    with _tuning_lock:
        configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if max(required, configured) > int(
            spark.conf.get(_INITIAL_PARTITIONS, None) or configured
        ):
            spark.conf.set(_INITIAL_PARTITIONS, max(required, configured))
        if (
            scan_partitions := required // PARTITIONS_PER_SCAN
        ) and scan_partitions > _scan_tasks(spark):
            spark.conf.set(_SCAN_TASKS, scan_partitions)
    return df


def tasks_for_table(df: DataFrame) -> int | None:
    """Return a fixed task count for a stage that holds a stored table's rows in memory.

    AQE coalesces partitions by compressed size, which is a poor estimate of memory use. Return None to defer to
    AQE anyway if the table is too small for the session's partitions or needs more than ``MAX_TUNED_PARTITIONS``.
    """
    return _fixed_tasks(df.sparkSession, _stored_bytes(df) / BYTES_PER_PARTITION)


def tasks_for_rows(spark: SparkSession, num_rows: float) -> int | None:
    """Like ``tasks_for_table``, for a stage that generates narrow rows and holds them in memory."""
    return _fixed_tasks(spark, num_rows / ROWS_PER_PARTITION)


def fits_in_tasks(num_tasks: int, df: DataFrame) -> bool:
    """Return whether the size of the source tables of ``df`` is known and at most ``BYTES_PER_PARTITION`` per task."""
    return 0 < _stored_bytes(df) <= num_tasks * BYTES_PER_PARTITION


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def _fixed_tasks(spark: SparkSession, required: float) -> int | None:
    """Choose a task count, using partitions added for a larger table only while they meet ``MIN_PARTITION_FILL``."""
    current = shuffle_partitions(spark)
    max_useful = math.floor(required / MIN_PARTITION_FILL)
    if (
        max_useful < min(current, int(spark.conf.get("spark.sql.shuffle.partitions")))
        or required > MAX_TUNED_PARTITIONS
    ):
        return None
    return max(math.ceil(required), min(current, max_useful))


def _scan_tasks(spark: SparkSession) -> int:
    """Return the session's current minimum task count for scanning a large table."""
    configured = spark.conf.get(_SCAN_TASKS, None) or spark.conf.get(
        "spark.sql.leafNodeDefaultParallelism", None
    )
    return int(configured or spark.sparkContext.defaultParallelism)


def _stored_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the source tables of ``df``. Unknown or unavailable sizes count as zero."""
    try:
        default_size = (
            df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
        )
        leaves = df._jdf.queryExecution().analyzed().collectLeaves()
        relations = (
            leaf
            for leaf in map(leaves.apply, range(leaves.size()))
            if leaf.nodeName().endswith("Relation")
        )
        return sum(
            size
            for relation in relations
            if (size := relation.computeStats().sizeInBytes()) < default_size
        )
    except (AttributeError, Py4JError):
        return 0
