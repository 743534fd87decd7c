"""Data transfer metrics for workflow runs. A run can succeed without transferring any records.

Batches are aggregated per task, then per run, before joining to workflows. This avoids data skew
from tasks with many batches and from high-volume workflows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.times import timestamp
from tillhouse.operators.columns import alias_columns, project
from tillhouse.operators.joins import with_totals
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import TRANSFERS, WORKFLOWS, live
from tillhouse.staging.tasks import get_task_log, with_metadata


def sum_records_by_task(transfers: DataFrame) -> DataFrame:
    """Sum ``records`` sent per task ``_id``, deduplicating batches logged under multiple IDs."""
    batches = (
        transfers.filter("records > 0")
        .select("task_id", "records", "sent_at")
        .distinct()
    )
    return batches.groupBy(F.col("task_id").alias("_id")).agg(
        F.sum("records").alias("records")
    )


def sum_records_by_run(tasks: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return each non-test run with its ``workflow_id``, start time and ``records`` transferred.

    The total covers the run's start task and its descendants, counting only successful tasks.
    When one run triggers another, the triggered run's start task counts towards the triggered run.
    """
    parsed = with_metadata(
        live(tasks), "step_type", "workflow_id", "first_parent_id", "is_test"
    )
    is_start = F.col("step_type").eqNullSafe("input")
    is_test = F.col("is_test").eqNullSafe(True)
    run_tasks = project(
        parsed,
        "_id",
        "status",
        run_id=F.when(is_start, F.col("_id")).otherwise(F.col("first_parent_id")),
        start=F.when(is_start & ~is_test, F.struct("workflow_id", "_created_at")),
    )
    aggregations = alias_columns(
        start=F.max("start"),
        records=F.sum(F.when(F.col("status") == "success", F.col("records"))),
    )
    runs = (
        run_tasks.join(sum_records_by_task(transfers), "_id", "left")
        .groupBy("run_id")
        .agg(*aggregations)
    )
    return runs.filter(F.isnotnull("start")).select("run_id", "start.*", "records")


def workflow_data_moved(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count runs that moved data and records moved per workflow, overall and for the last 30 days."""
    run = Run(spark, data_dir, settings)
    is_recent = F.col("_created_at") > timestamp(settings.days_ago(30))
    aggregations, rates = {}, {}
    for prefix, in_window in (("", F.lit(True)), ("thirty_day_", is_recent)):
        records = F.when(in_window, F.col("records"))
        aggregations[f"{prefix}run_count"] = F.count_if(in_window)
        aggregations[f"{prefix}moved_data_count"] = F.count(records)
        aggregations[f"{prefix}records_moved"] = F.sum(records)
        rates[f"{prefix}moved_data_rate"] = safe_divide(
            f"{prefix}moved_data_count", f"{prefix}run_count"
        )
    runs = sum_records_by_run(get_task_log(run), run.read(TRANSFERS))
    workflows = project(run.read(WORKFLOWS), workflow_id="_id")
    stats = with_totals(
        workflows,
        runs.groupBy("workflow_id").agg(*alias_columns(**aggregations)),
        "workflow_id",
    )
    return run.publish("workflow_data_moved", stats.withColumns(rates))
