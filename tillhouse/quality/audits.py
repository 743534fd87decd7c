"""Raw table audits that check all rows, including soft-deleted ones, and report every violation."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import documents
from tillhouse.functions.flags import any_of
from tillhouse.operators.columns import union_by_name, tag_rows, with_fields
from tillhouse.quality import checks
from tillhouse.relations import Run, Source
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import (
    CHARGES,
    DELETED,
    EVENTS,
    INSTALLS,
    PAGE_VIEWS,
    PROFILES,
    STEPS,
    TASKS,
    WORKFLOWS,
    live,
)

# Minimum fraction of rows in which each column must be non-null.
MIN_FILL_RATES = {
    INSTALLS: {"_id": 1.0, "_created_at": 1.0, "uuid": 1.0},
    CHARGES: {"_id": 1.0, "created_at": 1.0},
    WORKFLOWS: {"uuid": 1.0, "template": 0.9},
    TASKS: {"uuid": 1.0, "status": 0.9},
    PROFILES: {"uuid": 0.9, "apps_main_uninstalledat": 0.5},
}

PRIMARY_KEYS = {
    INSTALLS: "_id",
    CHARGES: "_id",
    TASKS: "_id",
    PROFILES: "uuid",
    EVENTS: "id",
    PAGE_VIEWS: "id",
}

# (child table, foreign key column, parent table, referenced column)
ForeignKey = tuple[Source, str, Source, str]

# Foreign keys that must have no orphans.
STRICT_FOREIGN_KEYS = (
    (WORKFLOWS, "uuid", INSTALLS, "uuid"),
    (CHARGES, "uuid", INSTALLS, "uuid"),
    (CHARGES, "merchant_id", INSTALLS, "_id"),
    (STEPS, "automation", WORKFLOWS, "_id"),
)

# Foreign keys of the large tracking tables, where a few orphans are expected.
LENIENT_FOREIGN_KEYS = (
    (TASKS, "uuid", INSTALLS, "uuid"),
    (EVENTS, "user_id", INSTALLS, "uuid"),
    (PAGE_VIEWS, "user_id", INSTALLS, "uuid"),
    (EVENTS, "workflow_id", WORKFLOWS, "_id"),
)

BILLING_METHODS = ("shopify", "chargebee")
STEP_TYPES = ("input", "output")
MAX_LIVE_STEPS = 100
TASK_FLAGS = ("is_test", "active")


def dq_not_null(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check that required columns meet their minimum fill rates."""
    run = Run(spark, data_dir, settings)
    fill_rates_df = union_by_name(
        tag_rows(
            checks.check_fill_rates(run.read(source), min_rates), table_name=source.name
        )
        for source, min_rates in MIN_FILL_RATES.items()
    )
    return run.publish("dq_not_null", fill_rates_df)


def dq_unique(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List duplicate values in primary key columns."""
    run = Run(spark, data_dir, settings)
    duplicates_df = union_by_name(
        tag_rows(
            checks.find_duplicate_values(run.read(table), key),
            table_name=table.name,
            column_name=key,
        )
        for table, key in PRIMARY_KEYS.items()
    )
    return run.publish("dq_unique", duplicates_df)


def dq_relationships(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List foreign key values that have no matching parent row."""
    run = Run(spark, data_dir, settings)
    return run.publish(
        "dq_relationships",
        _check_foreign_keys(run, checks.orphan_values, STRICT_FOREIGN_KEYS),
    )


def dq_orphan_percent(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the percentage of orphan rows for each foreign key of the large tracking tables."""
    run = Run(spark, data_dir, settings)
    return run.publish(
        "dq_orphan_percent",
        _check_foreign_keys(run, checks.orphan_share, LENIENT_FOREIGN_KEYS),
    )


def dq_boolean_both_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect constant boolean flags, which usually indicate a broken upstream feed."""
    run = Run(spark, data_dir, settings)
    flag_cols = {
        WORKFLOWS: ["enabled", "is_premium", DELETED],
        PROFILES: [f"apps_{app}_isactive" for app in settings.apps],
    }
    coverage_dfs = {
        source: checks.check_boolean_coverage(
            run.read(source), {name: F.col(name) for name in names}
        )
        for source, names in flag_cols.items()
    }
    metadata = F.col("metadata")
    may_have_flags = any_of(
        documents.may_contain(metadata, name) for name in TASK_FLAGS
    )
    parsed = documents.parse_json_paths(
        F.when(may_have_flags, metadata), TASK_FLAGS, booleans=TASK_FLAGS
    )
    coverage_dfs[TASKS] = checks.check_boolean_coverage(
        run.read(TASKS).select(parsed.alias("flags")),
        {f"metadata.{name}": F.col("flags")[name] for name in TASK_FLAGS},
    )
    report_df = union_by_name(
        tag_rows(df, table_name=source.name) for source, df in coverage_dfs.items()
    )
    return run.publish("dq_boolean_both_values", report_df)


def dq_accepted_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List unknown billing methods and step types, oversized workflows and negative charges."""
    run = Run(spark, data_dir, settings)
    record_id = F.col("_id").alias("record_id")
    text_col = "text_value"
    number_col = "number_value"
    installs_df = with_fields(run.read(INSTALLS), "billing", {text_col: "method.name"})
    step_types_df = run.read(STEPS).select(
        record_id, F.col("trigger_type").alias(text_col)
    )
    step_counts_df = (
        live(run.read(STEPS))
        .filter(F.col("automation").isNotNull())
        .groupBy(F.col("automation").alias("record_id"))
        .agg(F.count("*").cast("double").alias(number_col))
    )
    amounts_df = run.read(CHARGES).select(
        record_id, F.col("billed_amount").alias(number_col)
    )
    methods_df = installs_df.select(record_id, text_col)
    violation_dfs = {
        "billing_method": methods_df.filter(
            checks.not_in_accepted_values(F.col(text_col), BILLING_METHODS)
        ),
        "step_type": step_types_df.filter(
            checks.not_in_accepted_values(F.col(text_col), STEP_TYPES)
        ),
        "step_count": step_counts_df.filter(
            checks.out_of_range(F.col(number_col), high=MAX_LIVE_STEPS)
        ),
        "billed_amount": amounts_df.filter(
            checks.out_of_range(F.col(number_col), low=0)
        ),
    }
    report_df = union_by_name(
        tag_rows(df, check_name=name) for name, df in violation_dfs.items()
    )
    return run.publish("dq_accepted_values", report_df)


def _check_foreign_keys(
    run: Run, check: Callable[..., DataFrame], foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    result_dfs = []
    for child, column, parent, key in foreign_keys:
        result_df = check(run.read(child), column, run.read(parent), key)
        result_dfs.append(
            tag_rows(result_df, table_name=child.name, column_name=column)
        )
    return union_by_name(result_dfs)
