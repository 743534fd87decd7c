"""Run, test and engagement metrics for workflows and their steps.

Tasks, events and page views are pre-aggregated per workflow or step, so high-volume workflows
do not skew the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.times import timestamp, to_local
from tillhouse.marts.workflows import WORKFLOW_SUMMARIES
from tillhouse.operators.columns import alias_columns, project, union_by_name
from tillhouse.operators.joins import with_match_flag, with_totals
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import EVENTS, PAGE_VIEWS, STEPS, WORKFLOWS, live
from tillhouse.staging.tasks import get_task_log, with_metadata
from tillhouse.usage.tasks import is_executed, get_run_start_tasks

SAVE_EVENTS = ("builder_store",)
ENABLE_EVENTS = ("switch_on", "builder_switch_on")


def with_run_stats(
    workflows: DataFrame, tasks: DataFrame, settings: Settings
) -> DataFrame:
    """Add run and test metrics per ``workflow_id``.

    A run counts as stopped if a filter stopped its start task or any descendant task.
    """
    has_stop_status = F.col("status") == "stop"
    stopped_tasks = with_metadata(
        live(tasks).filter(has_stop_status), "first_parent_id"
    )
    start_tasks = with_match_flag(
        get_run_start_tasks(tasks, "workflow_id", "is_test"),
        project(stopped_tasks, _id="first_parent_id"),
        "_id",
        "was_stopped_later",
    )
    is_test = F.col("is_test").eqNullSafe(True)
    succeeded = F.col("status") == "success"
    is_recent = F.col("_created_at") > timestamp(settings.days_ago(30))
    was_stopped = has_stop_status | F.col("was_stopped_later")

    def get_earliest_local_time(condition: Column) -> Column:
        return to_local(
            F.min(F.when(condition, F.col("_created_at"))), settings.time_zone
        )

    aggregations = alias_columns(
        run_count=F.count_if(~is_test),
        run_success_count=F.count_if(~is_test & succeeded),
        run_stopped_count=F.count_if(~is_test & was_stopped),
        test_count=F.count_if(is_test),
        test_success_count=F.count_if(is_test & succeeded),
        thirty_day_run_count=F.count_if(~is_test & is_recent),
        thirty_day_success_count=F.count_if(~is_test & is_recent & succeeded),
        thirty_day_stopped_count=F.count_if(~is_test & is_recent & was_stopped),
        first_run_at_pt=get_earliest_local_time(~is_test),
        first_successful_run_at_pt=get_earliest_local_time(~is_test & succeeded),
        first_test_at_pt=get_earliest_local_time(is_test),
        first_successful_test_at_pt=get_earliest_local_time(is_test & succeeded),
    )
    stats = with_totals(
        workflows, start_tasks.groupBy("workflow_id").agg(*aggregations), "workflow_id"
    )
    return stats.withColumns(
        {
            "run_success_rate": safe_divide("run_success_count", "run_count"),
            "run_stopped_rate": safe_divide("run_stopped_count", "run_count"),
            "test_success_rate": safe_divide("test_success_count", "test_count"),
            "thirty_day_success_rate": safe_divide(
                "thirty_day_success_count", "thirty_day_run_count"
            ),
            "thirty_day_stopped_rate": safe_divide(
                "thirty_day_stopped_count", "thirty_day_run_count"
            ),
        }
    )


def with_engagement(
    workflows: DataFrame, events: DataFrame, page_views: DataFrame
) -> DataFrame:
    """Add view, save and enable counts per ``workflow_id``, deduplicated by event ID."""
    url = F.col("context_page_url")
    event = F.col("event")
    view_events = project(
        page_views.filter(url.contains("/workflows/")),
        "id",
        workflow_id=F.regexp_extract(url, r"/workflows/([^/?#]*)", 1),
        action=F.lit("view"),
    )
    edit_events = project(
        events.filter(event.isin(*SAVE_EVENTS, *ENABLE_EVENTS)),
        "id",
        "workflow_id",
        action=F.when(event.isin(*SAVE_EVENTS), "save").otherwise("enable"),
    )
    aggregations = alias_columns(
        page_view_count=F.count_if(F.col("action") == "view"),
        save_count=F.count_if(F.col("action") == "save"),
        enable_count=F.count_if(F.col("action") == "enable"),
    )
    counts = (
        union_by_name([view_events, edit_events])
        .distinct()
        .groupBy("workflow_id")
        .agg(*aggregations)
    )
    return with_totals(workflows, counts, "workflow_id").withColumns(
        {
            "has_viewed": F.col("page_view_count") > 0,
            "has_saved": F.col("save_count") > 0,
            "has_enabled": F.col("enable_count") > 0,
        }
    )


def workflow_run_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each workflow's runs, successes, filter stops and tests, plus 30-day run metrics."""
    run = Run(spark, data_dir, settings)
    workflows = project(run.read(WORKFLOWS), workflow_id="_id")
    stats = with_run_stats(workflows, get_task_log(run), settings).select(
        "workflow_id",
        "run_count",
        "run_success_count",
        "run_success_rate",
        "run_stopped_count",
        "test_count",
        "test_success_count",
        "thirty_day_run_count",
        "thirty_day_success_count",
        "first_run_at_pt",
    )
    return run.publish("workflow_run_stats", stats)


def workflow_engagement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count how often each workflow was viewed, saved and enabled."""
    run = Run(spark, data_dir, settings)
    workflows = project(run.read(WORKFLOWS), workflow_id="_id")
    engagement = with_engagement(workflows, run.read(EVENTS), run.read(PAGE_VIEWS))
    return run.publish("workflow_engagement", engagement)


def workflow_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each staged workflow's source and destination with run, test and engagement metrics."""
    run = Run(spark, data_dir, settings)
    workflows = run.read(WORKFLOW_SUMMARIES).select(
        "workflow_id",
        "shop_subdomain",
        "template_name",
        "is_enabled",
        "is_deleted",
        "step_count",
        "source_destination_pair",
    )
    activity = with_run_stats(workflows, get_task_log(run), settings)
    activity = with_engagement(activity, run.read(EVENTS), run.read(PAGE_VIEWS))
    return run.publish("workflow_activity", activity)


def step_run_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how often each workflow step ran, succeeded and failed."""
    run = Run(spark, data_dir, settings)
    executions = with_metadata(live(get_task_log(run)).filter(is_executed()), "step_id")
    counts = executions.groupBy(F.col("step_id").alias("workflow_step_id")).agg(
        F.count("*").alias("run_count"),
        F.count_if(F.col("status") == "success").alias("run_count_success"),
        F.count_if(F.col("status") == "fail").alias("run_count_failure"),
    )
    steps = project(
        run.read(STEPS),
        workflow_step_id="_id",
        workflow_id="automation",
        integration_app="app",
    )
    stats = with_totals(steps, counts, "workflow_step_id")
    stats = stats.withColumn(
        "run_success_rate", safe_divide("run_count_success", "run_count")
    )
    return run.publish("step_run_stats", stats)
