"""Approximate metrics from mergeable sketches, for dashboards that favour speed over precision."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import month_start
from tillhouse.operators.columns import alias_columns, project, union_by_name
from tillhouse.operators.expanding import build_date_spine
from tillhouse.operators.joins import with_totals
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sinks.scratch import materialize
from tillhouse.sources.tables import live
from tillhouse.staging.tasks import get_task_log, with_metadata
from tillhouse.usage.tasks import automation_id, execution_ms

# 2**13 registers give distinct counts a standard error of about 1.1%.
HLL_LG_CONFIG_K = 13

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def estimate_rolling_distinct(
    df: DataFrame, columns: Sequence[str], windows: Sequence[int]
) -> DataFrame:
    """Estimate each column's distinct count over the ``window_days`` days ending on each ``day``.

    The input is scanned once to build daily HyperLogLog sketches. Sketch unions do not double
    count overlaps, so each window is built from shifted copies of the next shorter window.
    """
    hashed = {name: F.when(F.isnotnull(name), F.xxhash64(name)) for name in columns}
    sketches = {
        name: F.hll_sketch_agg(value, HLL_LG_CONFIG_K) for name, value in hashed.items()
    }
    daily_sketches = materialize(df.groupBy("day").agg(*alias_columns(**sketches)))
    merged = daily_sketches
    covered_days = 1
    estimates = []
    for window_days in sorted(windows):
        offsets = [
            *range(0, window_days - covered_days, covered_days),
            window_days - covered_days,
        ]
        merged = (
            merged.withColumn(
                "day", F.explode(F.array(*[F.date_add("day", n) for n in offsets]))
            )
            .groupBy("day")
            .agg(*[F.hll_union_agg(name).alias(name) for name in columns])
        )
        counts = {name: F.hll_sketch_estimate(name) for name in columns}
        estimates.append(
            project(merged, "day", window_days=F.lit(window_days), **counts)
        )
        covered_days = window_days
    date_spine = build_date_spine(daily_sketches, "day").withColumn(
        "window_days", F.explode(F.lit(list(windows)))
    )
    return with_totals(date_spine, union_by_name(estimates), ["day", "window_days"])


def approx_rolling_activity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    windows: Sequence[int] = (7, 30, 90),
) -> DataFrame:
    """Estimate distinct shop and automation counts over trailing windows for each UTC day."""
    run = Run(spark, data_dir, settings)
    timestamped_tasks = live(get_task_log(run)).filter(F.isnotnull("_created_at"))
    tasks = with_metadata(timestamped_tasks, "first_parent_id")
    activity = project(
        tasks,
        day=F.to_date("_created_at"),
        active_shops="uuid",
        automations=automation_id(),
    )
    estimates = estimate_rolling_distinct(
        activity, ["active_shops", "automations"], windows
    )
    return run.publish("approx_rolling_activity", estimates)


def approx_execution_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate p50, p90 and p99 task execution times per integration and UTC month."""
    run = Run(spark, data_dir, settings)
    tasks = with_metadata(live(get_task_log(run)), "trigger_key", "execution_time")
    timings = project(
        tasks, "trigger_key", month=month_start("_created_at"), ms=execution_ms()
    )
    quantiles = F.percentile_approx("ms", list(QUANTILES.values()), QUANTILE_ACCURACY)
    aggregates = alias_columns(
        tasks=F.count("*"),
        max_ms=F.max("ms"),
        **{name: quantiles[i] for i, name in enumerate(QUANTILES)},
    )
    report = timings.dropna().groupBy("trigger_key", "month").agg(*aggregates)
    return run.publish("approx_execution_quantiles", report)
