"""Weekly snapshot of company-wide metrics: activation, activity, churn and ARR."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts.merchants import count_automations, filter_merchant_installs
from tillhouse.functions.numbers import round_to_cents, null_to_zero
from tillhouse.growth.lifecycle import compute_churn_by_session, build_install_sessions
from tillhouse.operators.columns import alias_columns, union_by_name
from tillhouse.relations import Run
from tillhouse.revenue.ledger import ARR_DAYS, ARR_FACTOR, current_ledger
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sinks.table import period_partition_expr
from tillhouse.sources.lookups import STAFF, exclude_staff_shops
from tillhouse.sources.tables import EVENTS, INSTALLS, PROFILES, WORKFLOWS, live
from tillhouse.staging.installs import get_latest_installs
from tillhouse.staging.tasks import get_task_log
from tillhouse.staging.workflows import AUTOMATIC_TEMPLATE
from tillhouse.usage.tasks import get_billable_tasks

SNAPSHOT_TABLE = "weekly_funnel_snapshot"

METRIC_COLUMNS = (
    "activated",
    "heavy_users",
    "has_enabled_workflow",
    "active_customers",
    "active_users",
    "active_workflows",
    "churned_customers",
    "churned_users",
    "arr",
)


def compute_weekly_metrics(run: Run, facts: DataFrame | None = None) -> DataFrame:
    """Combine the activity, revenue and churn aggregates into one row for the run date.

    If merchant ``facts`` for that date are provided, the task log is not read.
    """
    metric_dfs = [
        _compute_activity_metrics(run, facts),
        _compute_revenue_metrics(current_ledger(run), run.settings),
        _compute_churn_metrics(run),
    ]
    metrics = {name: F.max(name) for name in METRIC_COLUMNS}
    return union_by_name(metric_dfs).agg(
        *alias_columns(dt=F.lit(run.settings.day), **metrics)
    )


def save_snapshot(run: Run, facts: DataFrame | None = None) -> DataFrame:
    """Overwrite the run date's partition with ``compute_weekly_metrics`` output and return it."""
    table = run.target(SNAPSHOT_TABLE, period_partition_expr("dt", "day"))
    table.replace_partitions([run.settings.day], compute_weekly_metrics(run, facts))
    return table.read([run.settings.day])


def weekly_funnel_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store and return the run date's metrics, replacing any existing snapshot for that date."""
    return save_snapshot(Run(spark, data_dir, settings))


def _compute_usage_metrics(run: Run, facts: DataFrame | None) -> DataFrame:
    """Count automations for shops whose latest install is a merchant install.

    Inactive shops may be omitted.
    """
    if facts is not None:
        return facts.filter("automations_all_time > 0 OR workflows_enabled > 0")
    installs = run.read(INSTALLS)
    merchant_installs = filter_merchant_installs(installs, run.read(STAFF))
    merchant_shops = get_latest_installs(installs).join(
        merchant_installs, "merchant_id", "left_semi"
    )
    automation_counts = count_automations(
        get_billable_tasks(get_task_log(run), "first_parent_id"), run.settings
    )
    return merchant_shops.join(automation_counts, "uuid", "left")


def _compute_activity_metrics(run: Run, facts: DataFrame | None) -> DataFrame:
    """Compute activity metrics for shops that currently have the main app installed.

    As in the merchant facts, a shop's usage counts only if its latest install is a merchant install.
    A heavy user meets the activation threshold with the last 30 days of usage alone.
    """
    activation_threshold = run.settings.activation_tasks
    active_profiles = exclude_staff_shops(
        run.read(PROFILES).filter("apps_main_isactive"), run.read(STAFF)
    )
    is_user_created = ~F.col("template").eqNullSafe(AUTOMATIC_TEMPLATE)
    enabled_workflows = live(run.read(WORKFLOWS)).filter("enabled")
    workflow_counts = enabled_workflows.groupBy("uuid").agg(
        F.count_if(is_user_created).alias("own_workflows")
    )
    is_merchant = F.isnotnull("merchant_id")
    metrics = alias_columns(
        active_users=F.count("*"),
        active_workflows=null_to_zero(F.sum("own_workflows")),
        activated=F.count_if(
            is_merchant & (F.col("automations_all_time") >= activation_threshold)
        ),
        heavy_users=F.count_if(
            is_merchant & (F.col("automations_last_30") >= activation_threshold)
        ),
        has_enabled_workflow=F.count_if(is_merchant & F.isnotnull("own_workflows")),
    )
    return (
        active_profiles.select("uuid")
        .distinct()
        .join(_compute_usage_metrics(run, facts), "uuid", "left")
        .join(workflow_counts, "uuid", "left")
        .agg(*metrics)
    )


def _compute_revenue_metrics(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Count paying shops in the previous calendar month and compute ARR through yesterday."""
    ledger_date = F.col("dt")
    last_month_end = settings.day.replace(day=1) - timedelta(days=1)
    in_last_month = ledger_date.between(last_month_end.replace(day=1), last_month_end)
    in_arr_window = ledger_date.between(
        settings.days_ago(ARR_DAYS), settings.days_ago(1)
    )
    return ledger.filter(in_last_month | in_arr_window).agg(
        F.count_distinct(F.when(in_last_month, F.col("uuid"))).alias(
            "active_customers"
        ),
        round_to_cents(
            ARR_FACTOR * F.sum(F.when(in_arr_window, F.col("inc_amount")))
        ).alias("arr"),
    )


def _compute_churn_metrics(run: Run) -> DataFrame:
    """Count users and customers who churned in the seven days ending yesterday."""
    days_ago = run.settings.days_ago
    churn = compute_churn_by_session(
        build_install_sessions(run.read(EVENTS), run.read(STAFF)), run.read(INSTALLS)
    )
    return churn.filter(
        F.to_date("uninstalled_on").between(days_ago(7), days_ago(1))
    ).agg(
        *[
            null_to_zero(F.sum(name)).alias(name)
            for name in ("churned_users", "churned_customers")
        ]
    )
