"""Identify billable tasks, run start tasks and usage-based shop activation times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import to_local
from tillhouse.operators.columns import project, quoted
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.picking import nth_per_key
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.lookups import STAFF, exclude_staff_shops
from tillhouse.sources.tables import EVENTS, INSTALLS, live
from tillhouse.staging.installs import get_latest_installs
from tillhouse.staging.tasks import (
    get_source_column_mapping,
    get_task_log,
    get_full_task_log,
    with_metadata,
    prefilter_by_metadata,
)

# Metadata fields required by ``is_billable``.
BILLING_FIELDS = ("step_type", "unbillable_reason")

NOT_EXECUTED_STATUSES = ("ready", "skip")

# The only reason that exempts a run from billing; the others are informational.
ENTITLEMENT_UNBILLABLE_REASON = "unbilled_automation_entitlement"

PRODUCT_FEEDS = ("flow", "workflow")


def is_executed() -> Column:
    """Return whether the task was executed, or null if its status is null."""
    return ~F.col("status").isin(*NOT_EXECUTED_STATUSES)


def is_billable() -> Column:
    """Return whether the task is an executed, non-exempt run start, or null if unknown."""
    is_exempt = F.col("unbillable_reason").eqNullSafe(ENTITLEMENT_UNBILLABLE_REASON)
    return (F.col("step_type") == "input") & is_executed() & ~is_exempt


def automation_id() -> Column:
    """Return the ID of the originating task. Workflows that trigger each other share this ID."""
    return F.coalesce("first_parent_id", "_id")


def execution_ms() -> Column:
    """Parse the execution time as a whole number (e.g. 12, "12.0", 1e3); otherwise return null."""
    duration = F.col("execution_time").try_cast("decimal(38, 18)")
    return F.when(duration % 1 == 0, duration.try_cast("bigint"))


def get_run_start_tasks(
    tasks: DataFrame, *fields: str, keep_document: bool = False
) -> DataFrame:
    """Return live input-step tasks with the requested metadata fields. Each one starts a run."""
    candidates = prefilter_by_metadata(live(tasks), "input")
    parsed = with_metadata(
        candidates, "step_type", *fields, keep_document=keep_document
    )
    return parsed.filter(F.col("step_type") == "input")


def get_billable_tasks(tasks: DataFrame, *fields: str) -> DataFrame:
    """Return live tasks that are known to be billable, with the requested metadata fields."""
    return get_run_start_tasks(tasks, *BILLING_FIELDS, *fields).filter(is_billable())


def get_activation_times(billable_tasks: DataFrame, settings: Settings) -> DataFrame:
    """Return when each shop reached the billable task threshold, omitting shops below it."""
    order_by = [F.asc_nulls_last("_created_at")]
    activation_tasks = nth_per_key(
        billable_tasks, ["uuid"], order_by, settings.activation_tasks
    )
    return project(activation_tasks, "uuid", activated_at="_created_at")


def task_billing_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag each live task as billable or not, with its automation, workflow and install."""
    run = Run(spark, data_dir, settings)
    tasks = exclude_staff_shops(live(get_full_task_log(run)), run.read(STAFF))
    fields = (*BILLING_FIELDS, "first_parent_id", "workflow_id", "child_fails")
    tasks = with_metadata(tasks, *fields, keep_document=True)
    return _publish_with_source_columns(
        run,
        "task_billing_flags",
        join_lookup(tasks, get_latest_installs(run.read(INSTALLS)), "uuid"),
        task_id="_id",
        uuid="uuid",
        created_at_pt=to_local("_created_at", settings.time_zone),
        merchant_id="merchant_id",
        is_billable=is_billable(),
        automation_id=automation_id(),
        workflow_id="workflow_id",
        child_fails="child_fails",
    )


def workflow_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List workflow runs, including tests and replays, and flag those that were executed."""
    run = Run(spark, data_dir, settings)
    tasks = exclude_staff_shops(get_full_task_log(run), run.read(STAFF))
    return _publish_with_source_columns(
        run,
        "workflow_runs",
        get_run_start_tasks(
            tasks, "workflow_id", "unbillable_reason", "child_fails", keep_document=True
        ),
        run_id="_id",
        uuid="uuid",
        created_at_pt=to_local("_created_at", settings.time_zone),
        status="status",
        is_executed=is_executed(),
        workflow_id="workflow_id",
        unbillable_reason="unbillable_reason",
        failures="child_fails",
    )


def event_funnel_phase(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each product event a funnel phase based on its shop's activation time.

    To match the existing report, events at or before activation are labelled 'activated' and
    all others 'onboarding'.
    """
    run = Run(spark, data_dir, settings)
    events = run.read(EVENTS).filter(F.col("source").isin(*PRODUCT_FEEDS))
    events = exclude_staff_shops(events, run.read(STAFF), "user_id")
    activations = get_activation_times(get_billable_tasks(get_task_log(run)), settings)
    phase = F.when(F.col("activated_at") >= F.col("ts"), "activated").otherwise(
        "onboarding"
    )
    labelled = join_lookup(
        events, activations.withColumnRenamed("uuid", "user_id"), "user_id"
    ).select(
        "id",
        "user_id",
        "source",
        "event",
        "ts",
        "activated_at",
        phase.alias("funnel_phase"),
    )
    return run.publish("event_funnel_phase", labelled)


def _publish_with_source_columns(
    run: Run, name: str, tasks: DataFrame, **columns: Column | str
) -> DataFrame:
    """Publish ``columns`` followed by the remaining source columns, and return only ``columns``.

    A loader-added column whose name collides with one in ``columns`` keeps its ``raw_`` prefix.
    """
    source_columns = {
        staged_name if source_name.lower() in columns else source_name: quoted(
            staged_name
        )
        for source_name, staged_name in get_source_column_mapping(tasks).items()
    }
    output_df = project(tasks, **(columns | source_columns))
    return run.publish(name, output_df).select(*columns)
