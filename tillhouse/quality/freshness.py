"""Source freshness checks: the time since each raw table was last loaded."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import from_epoch_millis, timestamp
from tillhouse.operators.columns import union_by_name
from tillhouse.relations import Run, Source
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import (
    CHARGES,
    EVENTS,
    INSTALLS,
    LOADED_AT,
    PROFILES,
    STEPS,
    WORKFLOWS,
)


@dataclass(frozen=True)
class FreshnessThreshold:
    """Staleness thresholds for a source. ``loaded_at`` names a timestamp or epoch millis column."""

    source: Source
    loaded_at: str = LOADED_AT
    warn_hours: float = 36
    error_hours: float = 48
    rows: str = "true"


FRESHNESS_THRESHOLDS = (
    FreshnessThreshold(INSTALLS),
    FreshnessThreshold(WORKFLOWS),
    FreshnessThreshold(STEPS),
    FreshnessThreshold(CHARGES),
    FreshnessThreshold(PROFILES, "received_at"),
    FreshnessThreshold(
        EVENTS, "received_at", warn_hours=12, error_hours=24, rows="source = 'flow'"
    ),
)

# Daily loads are checked the next morning and evening, and again the following evening.
CHECK_DELAYS = (timedelta(hours=30), timedelta(hours=42), timedelta(hours=66))


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    check_times: Sequence[datetime] | None = None,
    limits: Sequence[FreshnessThreshold] = FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Report each source's freshness at each check time as pass, warn or error.

    An empty source is reported as an error.
    """
    run = Run(spark, data_dir, settings)
    check_times = check_times or [settings.as_of + delay for delay in CHECK_DELAYS]
    age_seconds = (F.col("checked_at") - F.col("last_loaded_at")).cast("decimal(20,6)")
    age_hours = age_seconds.cast("double") / 3600
    status = (
        F.when(age_hours.isNull() | (age_hours > F.col("error_hours")), "error")
        .when(age_hours > F.col("warn_hours"), "warn")
        .otherwise("pass")
    )
    report = (
        union_by_name(
            _get_last_load(run.read(threshold.source), threshold)
            for threshold in limits
        )
        .withColumn("checked_at", F.explode(F.array(*map(timestamp, check_times))))
        .withColumns({"age_hours": age_hours, "status": status})
        .select("table_name", "checked_at", "last_loaded_at", "age_hours", "status")
    )
    return run.publish("source_freshness", report)


def _get_last_load(df: DataFrame, threshold: FreshnessThreshold) -> DataFrame:
    last_loaded_at = F.max(threshold.loaded_at)
    if dict(df.dtypes)[threshold.loaded_at] == "bigint":
        last_loaded_at = from_epoch_millis(last_loaded_at)
    return df.filter(threshold.rows).agg(
        F.lit(threshold.source.name).alias("table_name"),
        last_loaded_at.alias("last_loaded_at"),
        F.lit(float(threshold.warn_hours)).alias("warn_hours"),
        F.lit(float(threshold.error_hours)).alias("error_hours"),
    )
