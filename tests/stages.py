"""Helpers for collecting Spark stage read and write metrics during a test."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def track_rows_read(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list, populated on exit, with the number of rows each stage read from files."""
    return _track_stage_metric(spark, lambda stage: stage.inputRecords())


def track_rows_written(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Yield a list, populated on exit, with each stage's shuffle write plus output row count."""
    return _track_stage_metric(
        spark, lambda stage: stage.shuffleWriteRecords() + stage.outputRecords()
    )


@contextmanager
def _track_stage_metric(
    spark: SparkSession, count: Callable[[JavaObject], int]
) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group = uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for job_id in tracker.getJobIdsForGroup(job_group):
        for stage_id in filter(
            tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds
        ):
            counts.append(count(store.lastStageAttempt(stage_id)))
