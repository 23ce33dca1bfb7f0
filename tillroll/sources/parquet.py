"""Read and write plain Parquet tables that are rebuilt in full.

New data is written to a staging directory and swapped in only once it is complete, so a failed run
leaves the existing table unchanged. Previous output is never deleted. It is moved to ``REPLACED``
under the same parent directory, where the owner can restore it or clean it up.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from tillroll.sources.files import Folder, ManagedFolder

REPLACED = "_replaced"

# Parquet files don't record the bucket spec, so it is stored in this sidecar file in the table directory.
_BUCKET_METADATA_FILE = "_buckets.json"


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty and can prune from query plans."""
    return spark.createDataFrame([], schema).limit(0)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging directory. On success, each staged table replaces the table of the same name in ``folder``."""
    staging_dir = ManagedFolder(spark, folder, "_draft")
    try:
        yield staging_dir.location
        for name in staging_dir.names():
            table_dir = Folder(spark, f"{folder}/{name}")
            if table_dir.exists():
                table_dir.move_to(f"{folder}/{REPLACED}/{name}-{uuid.uuid4().hex}")
            Folder(spark, f"{staging_dir.location}/{name}").move_to(table_dir.location)
    finally:
        staging_dir.remove()


def write_table(
    df: DataFrame, path: str, partition_column: str | None = None
) -> DataFrame:
    """Replace the table at ``path``, optionally partitioned by ``partition_column``, and read it back.

    Rebalancing writes a small partition as a single file and splits a large one across many tasks.
    """
    folder, _, name = Folder(df.sparkSession, path).absolute.rpartition("/")
    writer = (
        df.hint("rebalance", partition_column).write.partitionBy(partition_column)
        if partition_column
        else df.write
    )
    with replacing(df.sparkSession, folder) as staging_path:
        writer.parquet(f"{staging_path}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_bucketed(
    df: DataFrame, path: str, partition_column: str, bucket_key: str, buckets: int
) -> None:
    """Write a new table partitioned by ``partition_column``, and bucketed and sorted by ``bucket_key``."""
    spark = df.sparkSession
    table_name = f"tillroll_{uuid.uuid4().hex}"
    folder = Folder(spark, path)
    rebalanced_df = df.withColumn(
        "bucket", pmod(F.hash(bucket_key), lit(buckets))
    ).hint("rebalance", partition_column, "bucket")
    writer = (
        rebalanced_df.drop("bucket")
        .write.partitionBy(partition_column)
        .bucketBy(buckets, bucket_key)
        .sortBy(bucket_key)
    )
    writer.saveAsTable(table_name, format="parquet", path=folder.absolute)
    spark.sql(f"DROP TABLE {table_name}")
    metadata = {
        "version": table_name,
        "schema": df.schema.jsonValue(),
        "partition": partition_column,
        "key": bucket_key,
        "buckets": buckets,
    }
    folder.publish_text(_BUCKET_METADATA_FILE, json.dumps(metadata))


def read_table(
    spark: SparkSession, path: str, *, use_buckets: bool = True
) -> DataFrame:
    """Read the table at ``path``. Bucketed tables are registered in the catalog, which Spark needs to use bucketing."""
    folder = Folder(spark, path)
    if not Folder(spark, f"{path}/{_BUCKET_METADATA_FILE}").exists():
        return spark.read.parquet(path)
    metadata = json.loads(folder.read_text(_BUCKET_METADATA_FILE))
    schema = StructType.fromJson(metadata["schema"]).toNullable()
    if not use_buckets:
        return spark.read.schema(schema).parquet(path)
    table_name = f"tillroll_{uuid.uuid5(uuid.NAMESPACE_URL, folder.uri + metadata['version']).hex}"
    partition_column, bucket_key = (
        schema[metadata[role]].name for role in ("partition", "key")
    )
    location = folder.absolute.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet PARTITIONED BY (`{partition_column}`) "
        f"CLUSTERED BY (`{bucket_key}`) SORTED BY (`{bucket_key}`) INTO {metadata['buckets']:d} BUCKETS LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(table_name)
    return spark.table(table_name)
