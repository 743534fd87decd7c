"""Streaming jobs that aggregate tasks by creation time, regardless of how late they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.flags import null_to_false
from tillhouse.functions.numbers import null_to_zero
from tillhouse.functions.times import to_local
from tillhouse.operators.columns import project
from tillhouse.operators.picking import top_per_key
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sinks.merge import merge_into
from tillhouse.sinks.ranges import RangePartitionedTable
from tillhouse.sinks.scratch import cached
from tillhouse.sinks.table import CommitMetadata
from tillhouse.sources.tables import TASKS, live
from tillhouse.staging.tasks import with_metadata
from tillhouse.streaming.runner import run_stream, read_source_stream
from tillhouse.usage import tasks

_METRIC_COLUMNS = ("tasks", "failed_tasks", "billable_tasks", "execution_ms")


def fold_usage(
    batch: DataFrame,
    table: RangePartitionedTable,
    notes: CommitMetadata,
    *,
    time_zone: str,
) -> None:
    """Merge the batch into the usage totals per shop and local day."""

    def to_indicator(condition: Column) -> Column:
        return null_to_false(condition).cast("bigint")

    def sum_metrics(metrics: DataFrame) -> DataFrame:
        return metrics.groupBy("uuid", "day_pt").agg(
            *[F.sum(m).alias(m) for m in _METRIC_COLUMNS]
        )

    metrics = project(
        with_metadata(
            live(_drop_null_keys(batch)), *tasks.BILLING_FIELDS, "execution_time"
        ),
        "uuid",
        day_pt=F.to_date(to_local("_created_at", time_zone)),
        tasks=F.lit(1),
        failed_tasks=to_indicator(F.col("status") == "fail"),
        billable_tasks=to_indicator(tasks.is_billable()),
        execution_ms=null_to_zero(tasks.execution_ms()),
    )
    merge_into(table, metrics, ["uuid", "day_pt"], sum_metrics, notes)


def fold_activation(
    batch: DataFrame,
    table: RangePartitionedTable,
    notes: CommitMetadata,
    *,
    needed: int,
) -> None:
    """Upsert each shop's billable task count and its earliest ``needed`` billable tasks.

    Only those tasks are required to handle late arrivals, so state stays small even for
    high-volume shops.
    """

    def merge_progress(progress: DataFrame) -> DataFrame:
        earliest = F.slice(
            F.sort_array(F.flatten(F.collect_list("earliest"))), 1, needed
        )
        merged = progress.groupBy("uuid").agg(
            earliest.alias("earliest"), F.sum("billable_tasks").alias("billable_tasks")
        )
        first_task = F.get("earliest", 0)
        activating_task = F.get("earliest", needed - 1)
        return project(
            merged,
            "uuid",
            first_billable_at=first_task["_created_at"],
            activated_at=activating_task["_created_at"],
            activating_task_id=activating_task["_id"],
            billable_tasks="billable_tasks",
            earliest="earliest",
        )

    sort_keys = ["_created_at", "_id"]
    with cached(
        tasks.get_billable_tasks(_drop_null_keys(batch)).select("uuid", *sort_keys)
    ) as billable:
        first_n_tasks = top_per_key(billable, ["uuid"], sort_keys, needed, "position")
        earliest = first_n_tasks.groupBy("uuid").agg(
            F.collect_list(F.struct(*sort_keys)).alias("earliest")
        )
        counts = billable.groupBy("uuid").agg(F.count("*").alias("billable_tasks"))
        merge_into(
            table, earliest.join(counts, "uuid"), ["uuid"], merge_progress, notes
        )


def stream_daily_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate total, failed and billable task counts and execution time per shop and local day."""
    run = Run(spark, data_dir, settings)
    table = run.keyed_target("daily_usage", "day_pt", "uuid")
    merge_batch = partial(fold_usage, time_zone=settings.time_zone)
    return run_stream(run, read_source_stream(run, TASKS), table, merge_batch)


def stream_activation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive each shop's activation time from the task stream, correcting it for late arrivals."""
    run = Run(spark, data_dir, settings)
    table = run.keyed_target("activation_progress", "uuid")
    merge_batch = partial(fold_activation, needed=settings.activation_tasks)
    progress = run_stream(run, read_source_stream(run, TASKS), table, merge_batch)
    return progress.filter(F.isnotnull("activated_at")).drop("earliest")


def _drop_null_keys(batch: DataFrame) -> DataFrame:
    return batch.filter(F.isnotnull("uuid") & F.isnotnull("_created_at"))
