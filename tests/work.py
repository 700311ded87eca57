"""Test helpers for collecting Spark stage metrics."""

import uuid
from contextlib import contextmanager


@contextmanager
def rows_written(spark):
    """Yield a list that is filled on exit with the output row count of each stage in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    row_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in filter(
        tracker.getStageInfo, {sid for job in jobs for sid in job.stageIds}
    ):
        row_counts.append(status_store.lastStageAttempt(stage_id).outputRecords())
