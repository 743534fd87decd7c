"""Install-level fact table: usage, activation, time to first use, lifetime value and attribution."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import days_crossed, timestamp, to_local
from tillhouse.growth.attribution import merge_attribution_sources
from tillhouse.operators.columns import (
    alias_columns,
    project,
    union_by_name,
    with_fields,
)
from tillhouse.operators.joins import join_lookup, with_totals
from tillhouse.operators.picking import first_per_key
from tillhouse.relations import Run
from tillhouse.revenue.ledger import current_ledger
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sinks.scratch import materialize
from tillhouse.sources.lookups import STAFF, exclude_staff_shops
from tillhouse.sources.tables import INSTALLS, PAGE_VIEWS, WORKFLOWS, live
from tillhouse.staging.installs import get_latest_installs
from tillhouse.staging.shops import DEVELOPMENT_PLANS
from tillhouse.staging.tasks import (
    nullify_unmatched_metadata,
    get_task_log,
    with_metadata,
)
from tillhouse.usage.tasks import (
    BILLING_FIELDS,
    get_activation_times,
    automation_id,
    is_billable,
)

_SOURCE_COLUMNS = ("combined_source", "campaign_name", "campaign_medium")
_SOURCE_DETAIL_COLUMNS = ("campaign_source", "landing_url", "anonymous_id")

FACT_COLUMNS = (
    "merchant_id",
    "uuid",
    "installed_at_pt",
    "automations_last_30",
    "automations_last_90",
    "automations_all_time",
    "workflows_last_30",
    "workflows_last_90",
    "workflows_all_time",
    "workflows_enabled",
    "is_activated",
    "activated_at",
    "days_to_first_task",
    "days_to_first_workflow",
    "ltv_last_30",
    "ltv_last_90",
    "ltv_all_time",
    *_SOURCE_COLUMNS,
)
# Extra columns stored for analysts, after those returned by ``merchant_facts``.
FACT_DETAIL_COLUMNS = ("shopify_plan_name", *_SOURCE_DETAIL_COLUMNS)


def filter_merchant_installs(installs: DataFrame, staff: DataFrame) -> DataFrame:
    """Return non-staff, non-development installs with a billing plan, including deleted ones."""
    customers = (
        exclude_staff_shops(installs, staff)
        .transform(with_fields, "shopify", {"store_plan": "plan_name"})
        .transform(with_fields, "billing", {"billing_plan": "plan_name"})
        .filter(
            ~F.col("store_plan").isin(*DEVELOPMENT_PLANS) & F.isnotnull("billing_plan")
        )
    )
    return project(
        customers,
        "uuid",
        "_created_at",
        merchant_id="_id",
        shopify_plan_name="store_plan",
    )


def count_automations(billable_tasks: DataFrame, settings: Settings) -> DataFrame:
    """Count distinct billable automations per shop in each time window.

    An automation falls in a trailing window if and only if its latest task does. Pre-aggregating to
    one row per automation therefore covers all windows and reduces skew from high-volume shops.
    """
    return (
        billable_tasks.groupBy("uuid", automation_id())
        .agg(F.max("_created_at").alias("last_task_at"))
        .groupBy("uuid")
        .agg(
            *_aggregate_per_window("automations", "last_task_at", F.count_if, settings)
        )
    )


def count_workflows(workflows: DataFrame, settings: Settings) -> DataFrame:
    """Count non-deleted workflows per shop: those created in each window and those enabled."""
    window_counts = _aggregate_per_window(
        "workflows", "created_at", F.count_if, settings
    )
    enabled_count = F.count_if("enabled").alias("workflows_enabled")
    return live(workflows).groupBy("uuid").agg(*window_counts, enabled_count)


def build_merchant_facts(run: Run) -> DataFrame:
    """Build one row per merchant, attributing a shop's tasks and workflows to its latest install."""
    settings = run.settings
    installs = run.read(INSTALLS)
    workflows = run.read(WORKFLOWS)
    tasks = materialize(_summarize_tasks(get_task_log(run)))
    billable_tasks = tasks.filter(F.isnotnull("_id"))
    days_to_first_use = {
        f"days_to_first_{event_type}": days_crossed(
            "installed_at", _first_after_install(f"{event_type}_times")
        )
        for event_type in ("task", "workflow")
    }
    usage = (
        get_latest_installs(installs)
        .join(count_automations(billable_tasks, settings), "uuid", "left")
        .join(get_activation_times(billable_tasks, settings), "uuid", "left")
        .join(count_workflows(workflows, settings), "uuid", "left")
        .join(_collect_daily_usage_times(tasks, live(workflows)), "uuid", "left")
        # Wrap these in a struct so they stay null when missing counts are filled with 0.
        .withColumn("first_uses", F.struct(*alias_columns(**days_to_first_use)))
        .drop("uuid", "installed_at", "task_times", "workflow_times")
    )

    def sum_revenue(in_window: Column) -> Column:
        return F.sum(F.when(in_window, F.col("inc_amount")))

    ledger_by_install = current_ledger(run).groupBy(
        F.col("user_id").alias("merchant_id")
    )
    ltv = ledger_by_install.agg(
        *_aggregate_per_window("ltv", "dt", sum_revenue, settings)
    )
    attribution = merge_attribution_sources(installs, run.read(PAGE_VIEWS))
    attribution = attribution.select("uuid", *_SOURCE_COLUMNS, *_SOURCE_DETAIL_COLUMNS)
    return (
        join_lookup(
            filter_merchant_installs(installs, run.read(STAFF)), attribution, "uuid"
        )
        .transform(with_totals, usage, "merchant_id")
        .transform(with_totals, ltv, "merchant_id")
        .select("*", "first_uses.*")
        .withColumn("installed_at_pt", to_local("_created_at", settings.time_zone))
        .withColumn(
            "is_activated", F.col("automations_all_time") >= settings.activation_tasks
        )
        .select(*FACT_COLUMNS, *FACT_DETAIL_COLUMNS)
    )


def merchant_facts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store install-level facts and publish the latest row for each shop."""
    run = Run(spark, data_dir, settings)
    facts = run.store("merchant_facts", build_merchant_facts(run))
    _publish_latest(run, facts)
    return facts.select(*FACT_COLUMNS)


def merchant_facts_by_shop(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the facts for each shop's latest install."""
    run = Run(spark, data_dir, settings)
    return _publish_latest(run, build_merchant_facts(run))


def _publish_latest(run: Run, facts: DataFrame) -> DataFrame:
    latest_facts = first_per_key(
        facts, ["uuid"], [F.desc("installed_at_pt"), F.desc("merchant_id")]
    )
    return run.publish("merchant_facts_by_shop", latest_facts)


def _aggregate_per_window(
    prefix: str, time_col: str, agg_func: Callable[[Column], Column], settings: Settings
) -> list[Column]:
    """Build aggregate expressions for the last 30 days, the last 90 days and all time."""
    windows = {
        f"last_{n}": F.col(time_col) > timestamp(settings.days_ago(n)) for n in (30, 90)
    }
    windows["all_time"] = F.lit(True)
    return [
        agg_func(in_window).alias(f"{prefix}_{window}")
        for window, in_window in windows.items()
    ]


def _summarize_tasks(tasks: DataFrame) -> DataFrame:
    """Extract each task's shop, timestamp and, if billable, IDs in a single scan of the log."""
    parsed_tasks = with_metadata(
        nullify_unmatched_metadata(live(tasks), "input"),
        *BILLING_FIELDS,
        "first_parent_id",
    )
    billable_ids = {
        name: F.when(is_billable(), F.col(name)) for name in ("_id", "first_parent_id")
    }
    return project(parsed_tasks, "uuid", "_created_at", **billable_ids)


def _collect_daily_usage_times(tasks: DataFrame, workflows: DataFrame) -> DataFrame:
    """Collect each day's latest task and workflow timestamps per shop, bounding the array sizes.

    A day has post-install usage if and only if its latest event is after the install.
    """
    usage_events = union_by_name(
        [
            project(tasks, "uuid", task="_created_at"),
            project(workflows, "uuid", workflow="created_at"),
        ]
    )
    event_types = ("task", "workflow")
    return (
        usage_events.groupBy("uuid", F.to_date(F.coalesce(*event_types)))
        .agg(*[F.max(event_type).alias(event_type) for event_type in event_types])
        .groupBy("uuid")
        .agg(
            *[
                F.collect_list(event_type).alias(f"{event_type}_times")
                for event_type in event_types
            ]
        )
    )


def _first_after_install(timestamps_col: str) -> Column:
    return F.array_min(F.filter(timestamps_col, lambda ts: ts > F.col("installed_at")))
