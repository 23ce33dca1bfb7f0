"""Parquet tables with atomic partition overwrites.

Overwriting a Parquet partition deletes it first, so an interrupted write can lose data. This module
writes new partitions to a new version directory, then commits a small manifest mapping each partition
to its path. A failure before the commit leaves the tables unchanged. Assumes a single writer.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from typing import Any
from urllib.parse import unquote, unquote_plus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, url_encode
from pyspark.sql.types import StructType

from tillroll.session import run_concurrently
from tillroll.sources.files import Folder, ManagedFolder
from tillroll.sources.parquet import empty_table

# Partition labels are prefixed in directory names because Spark cannot distinguish an empty value from null.
_PART_COLUMN, _LABEL_PREFIX = "part", "p-"
_FOLDER_PREFIX = f"{_PART_COLUMN}={_LABEL_PREFIX}"


class TableStore:
    """Tables under one root directory that share a partitioning scheme and are committed together.

    ``partition`` computes a row's partition label, a non-null string such as a month or a storefront.
    Readers can omit it. Rows are shuffled by label before writing to avoid small files; set
    ``rebalance=False`` if they are already partitioned that way. Tables containing the column named by
    ``subfolders`` are subpartitioned by it, which enables partition pruning on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition: Column | None = None,
        *,
        rebalance: bool = True,
        subfolders: str | None = None,
    ):
        self._subfolders = subfolders
        self.spark = spark
        self.root = root
        self.partition = lit("all") if partition is None else partition
        self._rebalance = rebalance and partition is not None
        self._manifests = Folder(spark, f"{root}/manifests")
        self._own_folders: list[ManagedFolder] = []
        manifest_files = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        self._manifest = {"version": 0, "tables": {}, "notes": {}}
        if manifest_files:
            self._manifest = json.loads(self._manifests.read_text(manifest_files[-1]))

    def has(self, table: str) -> bool:
        return table in self._manifest["tables"]

    def declare(self, table: str, schema: StructType | str) -> None:
        """Register the table's schema so that it reads as empty until it is first published."""
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._manifest["tables"].setdefault(
            table, {"schema": struct_type.jsonValue(), "partitions": {}}
        )

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value that was committed with the tables."""
        return self._manifest["notes"].get(name, default)

    def folders(self, table: str) -> dict[str, str]:
        """Return the table's partition paths, keyed by label."""
        partitions = self._manifest["tables"][table]["partitions"]
        return {label: f"{self.root}/{folder}" for label, folder in partitions.items()}

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given partitions."""
        schema = StructType.fromJson(self._manifest["tables"][table]["schema"])
        folders = self.folders(table)
        paths = [
            path
            for label, path in folders.items()
            if partitions is None or label in partitions
        ]
        if not paths:
            return empty_table(self.spark, schema)
        # Without this option, partition discovery rejects subpartitions under multiple root paths.
        return (
            self.spark.read.schema(schema)
            .option("ignoreInvalidPartitionPaths", True)
            .parquet(*paths)
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition labels of the rows in ``df``."""
        return {label for (label,) in df.select(self.partition).distinct().collect()}

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        partitions: Collection[str] | None = None,
        **notes: Any,
    ) -> None:
        """Atomically overwrite the given partitions of the tables, or all partitions by default.

        A listed partition becomes empty if a table's DataFrame has no rows for it.
        """
        version = self._manifest["version"] + 1
        version_dir = ManagedFolder(self.spark, self.root, f"v{version:08d}")
        self._own_folders.append(version_dir)
        entries = run_concurrently(
            self.spark,
            lambda name: self._write(name, tables[name], partitions, version_dir),
            tables,
        )
        manifest = {
            "version": version,
            "tables": self._manifest["tables"] | dict(zip(tables, entries)),
            "notes": self._manifest["notes"] | notes,
        }
        self._manifests.publish_text(f"{version:08d}.json", json.dumps(manifest))
        previous_manifest, self._manifest = self._manifest, manifest
        self._remove_own_folders(
            keep=_get_manifest_versions(previous_manifest)
            | _get_manifest_versions(manifest)
        )

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the current manifest. Those from earlier runs need manual cleanup."""
        referenced = _get_manifest_versions(self._manifest) | {"manifests"}
        return [
            f"{self.root}/{name}"
            for name in Folder(self.spark, self.root).names()
            if name not in referenced
        ]

    def _write(
        self,
        table: str,
        df: DataFrame,
        replaced_partitions: Collection[str] | None,
        version_dir: ManagedFolder,
    ) -> dict:
        """Write the DataFrame and return the table's entry for the next manifest."""
        path = f"{version_dir.location}/{table}"
        labelled_df = df.withColumn(
            _PART_COLUMN, concat(lit(_LABEL_PREFIX), url_encode(self.partition))
        )
        if self._rebalance:
            labelled_df = labelled_df.hint("rebalance", _PART_COLUMN)
        labelled_df.write.partitionBy(
            _PART_COLUMN, *{self._subfolders} & set(df.columns)
        ).parquet(path)
        written_partitions = {
            unquote_plus(
                unquote(name.removeprefix(_FOLDER_PREFIX))
            ): f"{version_dir.name}/{table}/{name}"
            for name in Folder(self.spark, path).names()
            if name.startswith(_FOLDER_PREFIX)
        }
        retained_partitions = {}
        if replaced_partitions is not None:
            if unexpected_partitions := sorted(
                set(written_partitions) - set(replaced_partitions)
            ):
                raise ValueError(
                    f"Rows for {table} lie outside the replaced partitions: {unexpected_partitions}"
                )
            existing_partitions = (
                self._manifest["tables"].get(table, {}).get("partitions", {})
            )
            retained_partitions = {
                label: folder
                for label, folder in existing_partitions.items()
                if label not in replaced_partitions
            }
        return {
            "schema": df.schema.jsonValue(),
            "partitions": retained_partitions | written_partitions,
        }

    def _remove_own_folders(self, keep: set[str]) -> None:
        """Delete versions written by this instance, except ``keep``, so long-running streams don't accumulate them."""
        for folder in self._own_folders:
            if folder.name not in keep:
                folder.remove()
        self._own_folders = [
            folder for folder in self._own_folders if folder.name in keep
        ]


def _get_manifest_versions(manifest: dict) -> set[str]:
    return {
        folder.split("/")[0]
        for table in manifest["tables"].values()
        for folder in table["partitions"].values()
    }
