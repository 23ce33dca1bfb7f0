from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, explode, lit, map_from_arrays

from tests.support.faults import stop_at_publish
from tests.support.plans import staged_tables
from tests.support.tables import assert_same_rows, collect_rows
from tillroll.session import apply_defaults, run_concurrently
from tillroll.sources.parquet import REPLACED, write_table
from tillroll.sources.scratch import (
    materialize,
    release,
    scratch_path,
    shared_folder,
    short_lived_scratch,
)
from tillroll.sources.store import TableStore


@pytest.fixture
def frame(spark):
    return lambda **values: spark.range(1).select(
        explode(map_from_arrays(lit(list(values)), lit(list(values.values()))))
    )


@pytest.fixture
def store(spark, out_dir):
    return TableStore(spark, out_dir, col("key"))


def test_publish_overwrites_or_clears_only_specified_partitions(spark, store, frame):
    store.publish({"t": frame(a=1, b=1, c=1)}, step=1)
    store.publish({"t": frame(b=2)}, {"b", "c"})

    reopened_store = TableStore(spark, store.root)
    assert_same_rows(collect_rows(reopened_store.read("t")), [("a", 1), ("b", 2)])
    assert collect_rows(reopened_store.read("t", ["c"])) == []
    assert reopened_store.note("step") == 1


def test_partition_values_support_arbitrary_strings(store, frame):
    partition_values = ["", "a/b", "..", "100% x+y", "Zürich", "*", "[a]", "k=v"]
    store.publish({"t": frame(**dict.fromkeys(partition_values, 1))}, partition_values)
    assert [collect_rows(store.read("t", [value])) for value in partition_values] == [
        [(value, 1)] for value in partition_values
    ]


def test_interrupted_or_failed_publish_leaves_all_tables_unchanged(spark, store, frame):
    store.publish({"t": frame(a=1), "u": frame(a=1)})
    with stop_at_publish(1):
        store.publish({"t": frame(a=2), "u": frame(a=2)})
    with pytest.raises(ValueError, match="outside the replaced partitions"):
        store.publish({"t": frame(a=3), "u": frame(b=3)}, ["a"])

    assert [
        collect_rows(TableStore(spark, store.root).read(name)) for name in "tu"
    ] == [[("a", 1)], [("a", 1)]]


def test_concurrent_writer_is_rejected(spark, store, frame):
    concurrent_writer = TableStore(spark, store.root, col("key"))
    store.publish({"t": frame(a=1)})
    with pytest.raises(FileExistsError):
        concurrent_writer.publish({"t": frame(a=2)})


def test_writer_deletes_only_its_own_old_versions(spark, store, frame):
    store.publish({"t": frame(a=0)})
    second_writer = TableStore(spark, store.root, col("key"))
    for value in range(1, 5):
        second_writer.publish({"t": frame(a=value)})
    assert [
        Path(version_dir).name[:9] for version_dir in second_writer.unused_folders()
    ] == ["v00000001", "v00000004"]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_short_lived_scratch_is_deleted_on_exit_when_used_by_threads(spark):
    with short_lived_scratch(spark):
        (path,) = run_concurrently(
            spark, lambda purpose: Path(scratch_path(spark, purpose)), ["rows"]
        )
        assert path.parent.exists()
    assert not path.parent.exists()
    assert Path(scratch_path(spark, "rows")).parent.exists()


def test_apply_defaults_preserves_user_config(spark):
    session = spark.newSession()
    key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    session.conf.set(key, "9")
    assert apply_defaults(session).conf.get(key) == "9"


def test_retained_table_survives_scratch_cleanup_until_released(spark, out_dir):
    initial_tables = staged_tables(spark)
    with short_lived_scratch(spark) as retain:
        retained_df = retain(materialize(spark.range(3)))
    assert retained_df.count() == 3 and len(staged_tables(spark) - initial_tables) == 1
    written_df = write_table(retained_df, out_dir)
    release(retained_df, written_df)
    assert staged_tables(spark) == initial_tables and written_df.count() == 3


def test_write_table_can_overwrite_its_source_and_keeps_backup(spark, tmp_path):
    path = str(tmp_path / "numbers")
    assert (
        write_table(write_table(spark.range(3), path).filter("id > 0"), path).count()
        == 2
    )
    (backup_dir,) = (tmp_path / REPLACED).iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 3
