"""Helpers for collecting Spark task read metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager


@contextmanager
def rows_read_by_tasks(spark) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the input plus shuffle record count of each task in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    yield counts
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = store.taskList(stage_id, 0, 1000)
        for metrics in (
            tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
        ):
            counts.append(
                metrics.inputMetrics().recordsRead()
                + metrics.shuffleReadMetrics().recordsRead()
            )
