"""Incremental loads that process only rows above the target table's high watermark.

The watermark is derived from the stored rows, so the two cannot get out of sync: an interrupted
run does not advance it, and the next run reprocesses the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import alias_columns, project
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sinks.merge import merge_into
from tillhouse.sinks.ranges import RangePartitionedTable
from tillhouse.sinks.table import CommitMetadata, Table
from tillhouse.sources.tables import DELETED, LOADED_AT, TASKS, WORKFLOWS


def get_incremental_batch(
    df: DataFrame, target: Table, watermark_col: str
) -> tuple[DataFrame, CommitMetadata]:
    """Return the rows strictly above the target's watermark, and the commit metadata for the load.

    Returns all rows if the target has no watermark. Watermarks are compared as literals to enable
    file skipping: this run's watermark prunes the source, and the previous run's prunes the target.
    """

    def to_literal(value: str) -> Column:
        return F.lit(value).cast(df.schema[watermark_col].dataType)

    watermark = None
    if target.exists:
        target_df = target.read()
        if previous_watermark := target.notes.get("mark"):
            target_df = target_df.filter(
                F.col(watermark_col) >= to_literal(previous_watermark)
            )
        (watermark,) = target_df.agg(F.max(watermark_col).cast("string")).first()
    metadata = {"run_no": target.notes.get("run_no", 0) + 1, "mark": watermark}
    return (
        df
        if watermark is None
        else df.filter(F.col(watermark_col) > to_literal(watermark))
    ), metadata


def append_new(df: DataFrame, target: Table, watermark_col: str) -> DataFrame:
    """Append the rows above the watermark, tagged with their ``run_no``, and return the target."""
    batch_df, metadata = get_incremental_batch(df, target, watermark_col)
    target.append(batch_df.withColumn("run_no", F.lit(metadata["run_no"])), metadata)
    return target.read()


def upsert_new(
    versions_df: DataFrame,
    target: RangePartitionedTable,
    keys: Sequence[str],
    order_col: str,
    watermark_col: str,
) -> DataFrame:
    """Upsert the row versions above the watermark and return the target.

    Keeps the latest version per key by ``order_col``, but stores the maximum ``watermark_col`` of
    all its versions so that even a stale version is processed only once. ``inserted_run`` and
    ``last_run`` identify the runs that first inserted and last wrote the row.
    """
    value_cols = [
        c
        for c in dict.fromkeys([order_col, watermark_col, *versions_df.columns])
        if c not in keys
    ]

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest = F.max(F.struct(*value_cols))
        value_exprs = {c: latest[c] for c in value_cols} | {
            watermark_col: F.max(watermark_col)
        }
        agg_exprs = alias_columns(
            **value_exprs,
            inserted_run=F.min("inserted_run"),
            last_run=F.max("last_run"),
        )
        return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)

    batch_df, metadata = get_incremental_batch(versions_df, target, watermark_col)
    audit_cols = dict.fromkeys(["inserted_run", "last_run"], F.lit(metadata["run_no"]))
    merge_into(
        target, batch_df.withColumns(audit_cols), keys, get_latest_records, metadata
    )
    return target.read()


def append_tasks(run: Run, tasks_df: DataFrame) -> DataFrame:
    """Append newly loaded tasks to the ``tasks`` table.

    The watermark uses load time rather than creation time so that late-arriving tasks are not lost.
    """
    df = project(
        tasks_df,
        task_id="_id",
        uuid="uuid",
        status="status",
        created_at="_created_at",
        loaded_at=LOADED_AT,
    )
    return append_new(df, run.target("tasks"), "loaded_at")


def merge_workflows(
    run: Run, versions_df: DataFrame, *, in_order: bool = False
) -> DataFrame:
    """Upsert raw workflow row versions into the ``workflow_states`` table.

    The watermark uses load time so that late-arriving changes are not lost. Set ``in_order`` to use
    update time instead, which is safe only if changes arrive in order. Ids increase over time, so
    new and recent workflows, which make up most of a batch, fall in the last range partition.
    """
    df = project(
        versions_df,
        workflow_id="_id",
        shop_subdomain="uuid",
        updated_at="updated_at",
        is_enabled="enabled",
        is_deleted=DELETED,
        loaded_at=LOADED_AT,
    )
    df, watermark_col = (
        (df.drop("loaded_at"), "updated_at") if in_order else (df, "loaded_at")
    )
    target = run.keyed_target("workflow_states", "workflow_id")
    return upsert_new(df, target, ["workflow_id"], "updated_at", watermark_col)


def load_new_tasks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append the tasks that were loaded since the last run to the stored task table."""
    run = Run(spark, data_dir, settings)
    return append_tasks(run, run.read(TASKS))


def load_changed_workflows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the workflows that changed since the last run, applying deletions as soft deletes."""
    run = Run(spark, data_dir, settings)
    versions_df = run.read(WORKFLOWS).withColumn(
        "updated_at", F.greatest("created_at", "updated_at")
    )
    return merge_workflows(run, versions_df).drop("loaded_at")
