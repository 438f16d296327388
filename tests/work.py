"""Collect shuffle and memory metrics for Spark actions."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with metrics for the jobs run inside the block.

    ``shuffled`` is shuffle records written and ``buffered`` is peak execution memory in bytes,
    each summed across stages.
    """
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage_data = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            shuffled=stage_data.shuffleWriteRecords(),
            buffered=stage_data.peakExecutionMemory(),
        )
