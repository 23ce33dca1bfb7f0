"""Idempotent streaming sinks whose write cost is roughly proportional to the batch size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from tillroll.operators.ranking import latest_per_key
from tillroll.sources.files import Folder
from tillroll.sources.parquet import empty_table
from tillroll.sources.store import TableStore

# Once an upsert table has this many batch partitions, the next write compacts the newer ones into one.
MAX_OPEN_BATCHES = 24


@dataclass(frozen=True)
class AppendSink:
    """An append-only Parquet table partitioned by batch ID. A retried batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def append(self, rows: DataFrame, batch: int) -> None:
        rows.write.parquet(f"{self.path}/batch={batch}", mode="overwrite")

    def read(self) -> DataFrame:
        if not Folder(self.spark, self.path).exists():
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path).drop("batch")


class UpsertSink:
    """A merge-on-read table of the latest row per key, for the updates of a streaming aggregation.

    A batch's keys are spread across the whole table, so updating in place would require a full rewrite
    every time. Instead, each batch gets its own partition and reads return the latest row per key.
    A key whose latest row fails the ``keep`` predicate is treated as deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        keep: Column | None = None,
    ):
        self._keys = keys
        self._columns = [*schema.names, "batch"]
        self._keep = lit(True) if keep is None else keep
        self._store = TableStore(
            spark, root, col("batch").cast("string"), rebalance=False
        )
        self._store.declare(
            "rows", StructType([*schema, StructField("batch", LongType())])
        )

    def has_batch(self, batch: int) -> bool:
        return batch <= self._store.note("batch", batch - 1)

    def note(self, name: str) -> Any:
        """Return a metadata value committed with a batch, or None before the first commit."""
        return self._store.note(name)

    def upsert(self, rows: DataFrame, batch: int, **notes: Any) -> None:
        """Upsert a batch, which must have one row per changed key. An already committed batch is skipped."""
        if self.has_batch(batch):
            return
        batch_col = lit(batch).cast("bigint")
        rows = rows.withColumn("batch", batch_col).select(*self._columns)
        if to_compact := self._batches_to_fold():
            rows = latest_per_key(
                self._store.read("rows", to_compact).unionByName(rows),
                self._keys,
                ["batch"],
            )
            if len(to_compact) == len(self._store.folders("rows")):
                rows = rows.filter(self._keep)
        self._store.publish(
            {"rows": rows.withColumn("batch", batch_col)},
            [*to_compact, str(batch)],
            batch=batch,
            **notes,
        )

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the latest row per key. If ``prefilter`` keeps a row, it must keep all later versions of that key."""
        rows = prefilter(self._store.read("rows"))
        if len(self._store.folders("rows")) > 1:
            rows = latest_per_key(rows, self._keys, ["batch"])
        return rows.filter(self._keep).drop("batch")

    def _batches_to_fold(self) -> list[str]:
        """Return the batch partitions to compact, if there are at least ``MAX_OPEN_BATCHES``.

        Start with the newer half and extend backwards while the next older partition has no more rows than
        all later ones combined, so large partitions are rarely rewritten.
        """
        partitions = sorted(self._store.folders("rows"), key=int)
        if len(partitions) < MAX_OPEN_BATCHES:
            return []
        row_counts = dict(
            self._store.read("rows").groupBy(self._store.partition).count().collect()
        )
        start = len(partitions) // 2
        while start and row_counts[partitions[start - 1]] <= sum(
            row_counts[partition] for partition in partitions[start:]
        ):
            start -= 1
        return partitions[start:]
