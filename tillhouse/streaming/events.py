"""Streaming jobs for tracked events, which are delivered at least once and may be out of order."""

from __future__ import annotations

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import minutes_crossed, to_local
from tillhouse.growth.lifecycle import get_lifecycle_events
from tillhouse.marts.shop_onboarding import match_funnel_steps
from tillhouse.operators.columns import alias_columns, project, union_by_name
from tillhouse.operators.ordered import match_next_end
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sinks.merge import (
    ROWS_PER_FILE,
    repartition_for_write,
    merge_into,
    split_by_keys,
)
from tillhouse.sinks.ranges import RangePartitionedTable
from tillhouse.sinks.scratch import cached
from tillhouse.sinks.table import CommitMetadata, Table, period_partition_expr
from tillhouse.sources.lookups import FUNNEL_STEPS
from tillhouse.sources.tables import EVENTS
from tillhouse.streaming.runner import run_stream, read_source_stream

# Maximum time from install to uninstall (inclusive) that counts as a quick uninstall.
QUICK_UNINSTALL_WINDOW = timedelta(hours=24)


def append_events(batch: DataFrame, table: Table, notes: CommitMetadata) -> None:
    """Append new events, range-partitioned by timestamp so that time filters can skip files."""
    with cached(batch):
        num_files = max(1, math.ceil(batch.count() / ROWS_PER_FILE))
        table.append(
            batch.repartitionByRange(num_files, "ts", "id").sortWithinPartitions("ts"),
            notes,
        )


def fold_funnel(
    batch: DataFrame,
    table: RangePartitionedTable,
    notes: CommitMetadata,
    *,
    funnel_steps: DataFrame,
) -> None:
    """Upsert each shop's furthest funnel step, when it was first reached, and all steps reached."""
    updates = project(
        match_funnel_steps(batch.filter(F.isnotnull("user_id")), funnel_steps),
        shop_subdomain="user_id",
        max_funnel_step="step_order",
        achieved_at="ts",
        steps=F.array("step_order"),
    )
    merge_into(table, updates, ["shop_subdomain"], _aggregate_funnel_progress, notes)


def fold_lifecycle(batch: DataFrame, table: Table, notes: CommitMetadata) -> None:
    """Merge distinct lifecycle events and match each install to its quick uninstall, if any.

    Either event of a pair may arrive first. A new event only affects the same user's matches up
    to one day earlier, so only those are recomputed, with the following days read as lookahead.
    """
    one_day = F.lit(QUICK_UNINSTALL_WINDOW)
    event_time = F.col("ts")
    keys = ["user_id", "handle"]
    with cached(get_lifecycle_events(batch)) as events:
        offsets = events.select("ts", F.explode(F.lit([-1, 0, 1])).alias("days"))
        shifted = offsets.withColumn("ts", event_time + F.col("days") * one_day)
        partition_counts = (
            shifted.groupBy(table.partition_name(), "days").count().collect()
        )
        affected_partitions = {
            partition for partition, offset, _ in partition_counts if offset <= 0
        }
        num_events = sum(count for _, offset, count in partition_counts if offset == 0)

        affected_dfs, unchanged_dfs = [], []
        if table.exists:
            partitions_to_read = {partition for partition, _, _ in partition_counts}
            affected_dfs.append(
                split_by_keys(
                    table.read(partitions_to_read), events.select(keys), num_events
                )[0]
            )
            unchanged_dfs.append(
                split_by_keys(
                    table.read(affected_partitions), events.select(keys), num_events
                )[1]
            )
            # Recreate the end events of existing matches, which may be outside the partitions read.
            end_events = project(
                affected_dfs[0],
                *keys,
                ts="next_end",
                is_start=F.lit(False),
                is_end=F.lit(True),
            )
            affected_dfs.append(end_events.filter(F.isnotnull("ts")))
        paired_events = match_next_end(union_by_name([events, *affected_dfs]), keys)
        is_quick_uninstall = F.col("is_start") & (
            F.col("next_end") <= event_time + one_day
        )
        matches = paired_events.withColumn(
            "next_end", F.when(is_quick_uninstall, F.col("next_end"))
        )
        matches = repartition_for_write(
            table,
            matches.filter(table.partition_name().isin(affected_partitions)),
            keys,
            num_events,
        )
        table.replace_partitions(
            affected_partitions, union_by_name([matches, *unchanged_dfs]), notes
        )


def stream_event_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest and deduplicate tracked events, regardless of how late or often they are delivered.

    Duplicates differ only in ``received_at``. Deduplication uses Spark's state store, so it never
    scans the target table.
    """
    run = Run(spark, data_dir, settings)
    events = read_source_stream(run, EVENTS).drop("received_at").dropDuplicates()
    events = events.withColumn(
        "event_date_pt", F.to_date(to_local("ts", settings.time_zone))
    )
    return run_stream(run, events, run.target("events"), append_events)


def stream_funnel_progress(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update each shop's furthest onboarding step as events arrive."""
    run = Run(spark, data_dir, settings)
    table = run.keyed_target("funnel_progress", "shop_subdomain")
    merge_batch = partial(fold_funnel, funnel_steps=run.read(FUNNEL_STEPS))
    progress = run_stream(run, read_source_stream(run, EVENTS), table, merge_batch)
    return progress.withColumn("steps_reached", F.size("steps")).drop("steps")


def stream_quick_uninstalls(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect installs followed by an uninstall within 24 hours, as lifecycle events arrive."""
    run = Run(spark, data_dir, settings)
    table = run.target("install_matches", period_partition_expr("ts", settings.period))
    matches = run_stream(run, read_source_stream(run, EVENTS), table, fold_lifecycle)
    return project(
        matches.filter(F.isnotnull("next_end")),
        "user_id",
        "handle",
        installed_at="ts",
        uninstalled_at="next_end",
        minutes_until_uninstall=minutes_crossed("ts", "next_end"),
    )


def _aggregate_funnel_progress(progress: DataFrame) -> DataFrame:
    """Aggregate funnel progress to one row per shop.

    The size of ``steps`` is bounded by the manually maintained lookup, regardless of event volume.
    """
    furthest_step = F.min(F.struct(-F.col("max_funnel_step"), "achieved_at"))
    aggregates = alias_columns(
        max_funnel_step=F.max("max_funnel_step"),
        achieved_at=furthest_step["achieved_at"],
        steps=F.sort_array(F.collect_set("step")),
    )
    return (
        progress.withColumn("step", F.explode("steps"))
        .groupBy("shop_subdomain")
        .agg(*aggregates)
    )
