"""Helpers for reading landed tables as streams and running micro-batch queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from tillroll.model import Table
from tillroll.session import apply_defaults
from tillroll.sources.files import Folder
from tillroll.sources.scratch import materialize, short_lived_scratch
from tillroll.sources.shop import landed_path


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a file stream.

    A batch reads at least one file and up to ``batch_bytes`` of input, by default 1 GiB per core.
    The query stops after processing all available data, unless ``poll_seconds`` sets a processing-time trigger.
    """

    batch_bytes: int | None = None
    poll_seconds: float | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        batch_bytes = self.batch_bytes or spark.sparkContext.defaultParallelism * 2**30
        # With the default maxFileAge, Spark ignores files over a week older than the newest one it has seen.
        return apply_defaults(spark).readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        )

    def trigger(self) -> dict[str, bool | str]:
        if self.poll_seconds is None:
            return {"availableNow": True}
        return {"processingTime": f"{self.poll_seconds} seconds"}


CATCH_UP_TRIGGER = Pace()


def read_table_stream(
    spark: SparkSession, source_dir: str, table: Table, trigger_config: Pace
) -> DataFrame:
    """Read a landed table's Parquet files as a streaming DataFrame."""
    parent, name = landed_path(source_dir, table.name).rsplit("/", 1)
    # Use a glob so the path can be either a single file or a directory.
    return (
        trigger_config.reader(spark)
        .schema(table.schema)
        .parquet(f"{parent}/{{{name}}}")
    )


def first_deliveries(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a non-null ``key``, within and across batches.

    Spark shuffles all rows for a key to the task that holds its state, with no map-side combine. Each
    Arrow batch is therefore deduplicated before the shuffle, so a hot key does not overload that task.
    """

    def deduplicate_locally(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            yield record_batch.take(
                np.unique(record_batch[key].to_numpy(), return_index=True)[1]
            )

    return rows.mapInArrow(deduplicate_locally, rows.schema).dropDuplicates([key])


def get_batch_files(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """Return the ``path`` of every input file in a batch of a single-source stream, including empty files.

    Paths come from the source's metadata log in the checkpoint, so a retried batch gets the same files.
    """
    log_path = f"{out_dir}/checkpoint/sources/0/{batch_id}"
    log_path = log_path if Folder(spark, log_path).exists() else f"{log_path}.compact"
    return (
        spark.read.json(log_path, "path string, batchId long")
        .filter(col("batchId") == batch_id)
        .select("path")
    )


def run_stream(
    rows: DataFrame,
    out_dir: str,
    trigger_config: Pace,
    apply_batch: Callable[[DataFrame, int], None],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Run a streaming query, calling ``apply_batch`` with each batch's new or updated rows and its batch ID.

    The last batch can be replayed after a restart, so ``apply_batch`` must be idempotent. The rows
    are materialized first: this commits the stream's state exactly once, and lets downstream work
    use adaptive query execution, which Spark disables inside a stateful stream.
    """
    spark = rows.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(spark):
            apply_batch(materialize(prepare(batch_df), spark), batch_id)

    writer = rows.writeStream.outputMode("update").option(
        "checkpointLocation", f"{out_dir}/checkpoint"
    )
    query = (
        writer.trigger(**trigger_config.trigger()).foreachBatch(process_batch).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
