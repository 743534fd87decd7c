"""Workflow-level fact table: step counts, first and last step apps, and billable runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.facts.customers import get_customer_workflows
from tillhouse.functions.times import to_local
from tillhouse.operators.columns import alias_columns, project
from tillhouse.operators.expanding import repeat_rows
from tillhouse.operators.joins import with_totals
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.lookups import STAFF, exclude_staff_shops
from tillhouse.sources.tables import STEPS
from tillhouse.staging.tasks import get_task_log
from tillhouse.usage.tasks import get_billable_tasks

FACT_COLUMNS = (
    "workflow_id",
    "merchant_id",
    "num_steps",
    "first_step_app",
    "last_step_app",
    "first_run_at_pt",
    "first_successful_run_at_pt",
    "num_runs",
    "num_successful_runs",
)


def aggregate_billable_runs(tasks: DataFrame, settings: Settings) -> DataFrame:
    """Compute each workflow's billable run count and first run time, for all and successful runs."""
    run_at = to_local("_created_at", settings.time_zone)
    is_successful = F.col("status") == "success"
    metrics = alias_columns(
        first_run_at_pt=F.min(run_at),
        first_successful_run_at_pt=F.min(F.when(is_successful, run_at)),
        num_runs=F.count("*"),
        num_successful_runs=F.count_if(is_successful),
    )
    return get_billable_tasks(tasks, "workflow_id").groupBy("workflow_id").agg(*metrics)


def with_step_summary(workflows: DataFrame, steps: DataFrame) -> DataFrame:
    """Add the step count, including deleted steps, and the apps of the first and last steps.

    Ties for first or last step produce one row per combination. Tied steps are counted per app
    and only exploded into rows after the joins.
    """
    steps = steps.withColumnRenamed("automation", "workflow_id")
    step_counts = steps.groupBy("workflow_id").agg(F.count("*").alias("num_steps"))
    first_steps = steps.filter(
        (F.col("trigger_type") == "input") & (F.col("weight") == 0)
    )
    output_steps = steps.filter(
        (F.col("trigger_type") == "output") & F.isnotnull("weight")
    )
    num_copies = F.coalesce("first_ties", F.lit(1)) * F.coalesce("last_ties", F.lit(1))
    return (
        with_totals(workflows, step_counts, "workflow_id")
        .join(_count_max_weight_apps(first_steps, "first"), "workflow_id", "left")
        .join(_count_max_weight_apps(output_steps, "last"), "workflow_id", "left")
        .withColumn("copies", num_copies)
        .drop("first_ties", "last_ties")
        .transform(repeat_rows, "copies")
    )


def workflow_facts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each non-deleted workflow's step count, first and last app, and billable runs."""
    run = Run(spark, data_dir, settings)
    workflows = project(get_customer_workflows(run), "merchant_id", workflow_id="_id")
    run_metrics = aggregate_billable_runs(
        exclude_staff_shops(get_task_log(run), run.read(STAFF)), settings
    )
    facts = with_step_summary(
        with_totals(workflows, run_metrics, "workflow_id"), run.read(STEPS)
    )
    return run.publish("workflow_facts", facts.select(*FACT_COLUMNS))


def _count_max_weight_apps(steps: DataFrame, prefix: str) -> DataFrame:
    """Count the steps tied for the highest weight in each workflow, grouped by app."""
    rank = F.rank().over(Window.partitionBy("workflow_id").orderBy(F.desc("weight")))
    return (
        steps.groupBy("workflow_id", "weight", F.col("app").alias(f"{prefix}_step_app"))
        .agg(F.count("*").alias(f"{prefix}_ties"))
        .withColumn("rank", rank)
        .filter(F.col("rank") == 1)
        .drop("weight", "rank")
    )
