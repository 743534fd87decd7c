"""Task lineage: run trees and replay chains of failed tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import null_to_zero
from tillhouse.operators.columns import alias_columns, project
from tillhouse.operators.graphs import trace_to_roots
from tillhouse.operators.joins import join_lookup
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.staging.tasks import get_task_log, with_metadata, prefilter_by_metadata
from tillhouse.usage.tasks import execution_ms


def build_run_trees(tasks: DataFrame) -> DataFrame:
    """Return one summary row per root task. A task whose parent was purged is treated as a root."""
    nodes = project(
        with_metadata(tasks, "depth_parent_id", "execution_time"),
        node="_id",
        parent="depth_parent_id",
        weight=null_to_zero(execution_ms()),
        failed=F.col("status") == "fail",
    )
    aggregations = alias_columns(
        tasks=F.count("*"),
        failed_tasks=F.count_if("failed"),
        depth=F.max("depth").cast("int"),
        slowest_path_ms=F.max("path_weight"),
    )
    return (
        trace_to_roots(nodes)
        .groupBy(F.col("root").alias("root_task_id"))
        .agg(*aggregations)
    )


def build_replay_chains(tasks: DataFrame) -> DataFrame:
    """Return one summary row per original task that was replayed.

    A replay link is valid only if it points to a strictly earlier task, so the latest task in a
    chain is always a replay. Only replays are traversed, and they are a small fraction of the log.
    """
    replay_candidates = with_metadata(
        prefilter_by_metadata(tasks, "replay_of"), "replay_of"
    )
    creation_times = project(tasks, replay_of="_id", replayed_created_at="_created_at")
    replays = join_lookup(
        replay_candidates, creation_times, "replay_of", "inner"
    ).filter(F.col("replayed_created_at") < F.col("_created_at"))
    nodes = project(
        replays,
        "_created_at",
        "status",
        node="_id",
        parent="replay_of",
        weight=F.lit(0),
    )
    latest_replay = F.max(F.struct("_created_at", "node", "status"))
    aggregations = alias_columns(
        replays=F.count("*"),
        longest_chain=F.max(F.col("depth") + 1).cast("int"),
        last_task_id=latest_replay["node"],
        last_status=latest_replay["status"],
        recovered=F.max(F.col("status").eqNullSafe("success")),
    )
    grouped_replays = trace_to_roots(nodes).groupBy(
        F.col("root_parent").alias("original_task_id")
    )
    return grouped_replays.agg(*aggregations)


def task_run_trees(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconstruct each run's task tree and report its size, failures, depth and slowest path."""
    run = Run(spark, data_dir, settings)
    return run.publish("task_run_trees", build_run_trees(get_task_log(run)))


def task_replay_chains(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Trace replays to their original task and report the replay count and whether any succeeded."""
    run = Run(spark, data_dir, settings)
    return run.publish("task_replay_chains", build_replay_chains(get_task_log(run)))
