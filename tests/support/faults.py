"""Fault injection helpers that fail a job or drop its shuffle output at critical points."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from threading import Event

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillroll.session import apply_defaults
from tillroll.sources.files import Folder

_MESSAGE = "stopped for the test"


@contextmanager
def stop_at_publish(number: int) -> Iterator[None]:
    """Inject and expect a failure in the n-th publish, after the rows are written but before the manifest is."""
    publish_text = Folder.publish_text
    call_counter = count(1)

    def publish_or_fail(*args):
        if next(call_counter) == number:
            raise OSError(_MESSAGE)
        publish_text(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_MESSAGE
    ):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        yield


@contextmanager
def stop_after_batch() -> Iterator[None]:
    """Inject and expect a failure after a micro-batch is written but before Spark commits it, forcing a replay."""
    foreach_batch = DataStreamWriter.foreachBatch

    def register_failing_handler(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError(_MESSAGE)

        return foreach_batch(writer, process_then_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_MESSAGE
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", register_failing_handler)
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield a session that simulates executor loss by dropping all shuffle output mid-stage, once per Spark job.

    Completed tasks have read the original output while the rest read recomputed output, so nondeterministic
    partitioning drops or duplicates rows. Asserts on exit that at least one stage was retried.
    """
    session = apply_defaults(spark.newSession())
    status_tracker = spark.sparkContext.statusTracker()
    session.conf.set(
        "spark.sql.shuffle.partitions", 3 * spark.sparkContext.defaultParallelism
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = Event()
    faulted_stage_by_job = {}

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.01):
            for job in filter(
                None,
                map(
                    status_tracker.getJobInfo,
                    set(status_tracker.getActiveJobsIds())
                    - faulted_stage_by_job.keys(),
                ),
            ):
                stages = filter(
                    None,
                    map(
                        status_tracker.getStageInfo,
                        set(status_tracker.getActiveStageIds()) & set(job.stageIds),
                    ),
                )
                if partial_stage_ids := [
                    stage.stageId
                    for stage in stages
                    if 0 < stage.numCompletedTasks < stage.numTasks
                ]:
                    map_output_tracker.removeOutputsOnExecutor(
                        spark.conf.get("spark.executor.id")
                    )
                    faulted_stage_by_job[job.jobId] = partial_stage_ids[0]

    with ThreadPoolExecutor(1) as pool:
        injection_future = pool.submit(inject_shuffle_loss)
        try:
            yield session
        finally:
            stop_event.set()
        injection_future.result()
    assert any(
        stage.currentAttemptId
        for stage in filter(
            None, map(status_tracker.getStageInfo, faulted_stage_by_job.values())
        )
    )
