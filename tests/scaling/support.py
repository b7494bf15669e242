"""Helpers for collecting Spark plan and task metrics."""

from collections.abc import Callable, Iterator
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from carestrata.operators import sizing
from tests.support import session_settings

MANY_TASKS_SETTINGS = {
    sizing.SMALL_INPUT_BYTES: 0,
    "spark.carestrata.taskInputBytes": 4000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
# With these settings, ``lab_results`` is the only table in ``clinic_folder`` treated as large.
LARGE_LABS_SETTINGS = MANY_TASKS_SETTINGS | {sizing.TASK_INPUT_BYTES: 20_000}


def sum_plan_metric(df: DataFrame, metric: str) -> int:
    """Run the query and sum a metric across all physical plan nodes that report it."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df = df.select("*")
        df.toArrow()
    node_metrics = (
        node.metrics()
        for node in _iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    )
    return sum(
        metrics.apply(metric).value()
        for metrics in node_metrics
        if metrics.contains(metric)
    )


def count_shuffled_rows(df: DataFrame) -> int:
    return sum_plan_metric(df, "shuffleRecordsWritten")


def max_rows_per_task(df: DataFrame) -> int:
    """Return the largest partition's row count, collecting all columns so no plan node is pruned."""
    partition_ids = df.withColumn("_task", spark_partition_id()).toArrow()["_task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def count_broadcast_rows(df: DataFrame) -> int:
    """Run the query and return the total number of rows it broadcasts."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df.collect()
    nodes = _iter_plan_nodes(df._jdf.queryExecution().executedPlan())
    broadcasts = (node for node in nodes if node.nodeName() == "BroadcastExchange")
    return sum(node.metrics().apply("numOutputRows").value() for node in broadcasts)


def count_tasks_by_stage(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run an action and return the number of completed tasks in each of its stages."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    ]


def _iter_plan_nodes(plan) -> Iterator:
    yield plan
    for i in range(plan.children().size()):
        yield from _iter_plan_nodes(plan.children().apply(i))
