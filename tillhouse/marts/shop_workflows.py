"""Workflow metrics per shop, computed from the non-deleted rows of the workflow mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import assign_tier
from tillhouse.functions.text import concat_pair
from tillhouse.marts.workflows import WORKFLOW_SUMMARIES, WORKFLOWS_FROM_SOURCES
from tillhouse.operators.columns import alias_columns, project
from tillhouse.operators.joins import join_lookup, with_totals
from tillhouse.operators.picking import first_per_key
from tillhouse.operators.slices import sort_key
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.staging.shops import STG_SHOPS
from tillhouse.staging.steps import LABELLED_STEPS, position_order
from tillhouse.staging.workflows import STG_WORKFLOWS

# Required plan tiers: (max steps, plan) pairs, then the plans for longer workflows and pro apps.
PLANS_BY_STEPS = ((2, 1), (4, 2))
LONG_WORKFLOW_PLAN = 3
PRO_APP_PLAN = 2


def with_workflow_counts(shops: DataFrame, workflows: DataFrame) -> DataFrame:
    """Add workflow and template counts, and the plan tier that the shop's usage would require.

    The workflow counts only include workflows with at least two steps.
    """
    is_multi_step = F.col("step_count") > 1
    is_enabled = F.col("is_enabled")
    agg_exprs = alias_columns(
        workflows_current_count=F.count_if(is_multi_step),
        workflows_enabled_current_count=F.count_if(is_multi_step & is_enabled),
        templates_installed_count=F.count_distinct("template_name"),
        is_using_pro_apps=F.max(is_enabled & F.col("has_pro_app")),
        has_puc_workflow=F.max("is_puc"),
        max_workflow_steps=F.max("step_count"),
        max_workflow_steps_with_deleted=F.max("step_count_with_deleted"),
    )
    counts = _exclude_deleted(workflows).groupBy("shop_subdomain").agg(*agg_exprs)
    plan_by_steps = F.coalesce(
        assign_tier(F.col("max_workflow_steps"), PLANS_BY_STEPS, inclusive=True),
        F.lit(LONG_WORKFLOW_PLAN),
    )
    plan_by_apps = F.when(F.col("is_using_pro_apps"), PRO_APP_PLAN).otherwise(1)
    return with_totals(shops, counts, "shop_subdomain").withColumns(
        {
            "virtual_plan_by_steps": plan_by_steps,
            "virtual_plan_by_apps": plan_by_apps,
            "virtual_plan": F.greatest(plan_by_steps, plan_by_apps),
        }
    )


def with_integration_apps(
    shops: DataFrame, workflows: DataFrame, steps: DataFrame
) -> DataFrame:
    """Add distinct counts of apps and pro apps in enabled workflows, including deleted steps."""
    enabled_workflows = (
        _exclude_deleted(workflows)
        .filter("is_enabled")
        .select("workflow_id", "shop_subdomain")
    )
    apps = steps.filter(F.isnotnull("integration_app"))
    apps = apps.select("workflow_id", "integration_app", "is_pro_app").distinct()
    counts = (
        join_lookup(apps, enabled_workflows, "workflow_id", "inner")
        .drop("workflow_id")
        .distinct()
        .groupBy("shop_subdomain")
        .agg(
            F.count("*").alias("integration_apps_enabled_count"),
            F.count_if("is_pro_app").alias("pro_apps_enabled_count"),
        )
    )
    return with_totals(shops, counts, "shop_subdomain")


def first_workflows(workflows: DataFrame, steps: DataFrame) -> DataFrame:
    """Return each shop's earliest multi-step workflow, provided that it has a trigger.

    Unlike in the workflow mart, the trigger and destination are selected by position: they are the
    last non-deleted input step and the last non-deleted output step.
    """
    multi_step_workflows = _exclude_deleted(workflows).filter(F.col("step_count") > 1)
    earliest_workflows = first_per_key(
        multi_step_workflows, ["shop_subdomain"], ["created_at_pt", "workflow_id"]
    )
    step_fields = {
        "app": "integration_app",
        "key": "step_key",
        "operation_id": "operation_id",
        "name": "step_name",
    }

    def get_last_step(step_type: str) -> Column:
        position = F.when(F.col("step_type") == step_type, sort_key(position_order()))
        return F.max_by(F.struct(*alias_columns(**step_fields)), position)

    endpoints = alias_columns(
        trigger=get_last_step("input"), destination=get_last_step("output")
    )
    endpoints = (
        _exclude_deleted(steps)
        .groupBy("workflow_id")
        .agg(*endpoints)
        .filter(F.isnotnull("trigger"))
    )
    columns = {"id": "workflow_id"} | {
        c: c for c in ("title", "app_chain", "step_chain")
    }
    for endpoint in ("trigger", "destination"):
        columns |= {
            f"{endpoint}_{field}": f"{endpoint}.{field}" for field in step_fields
        }
    for field in ("app", "key", "name"):
        columns[f"{field}_pair"] = concat_pair(
            f"trigger.{field}", f"destination.{field}"
        )
    # Reports sort by a title that flags deleted workflows. Those are excluded here, so use the plain title.
    columns["sort_title"] = "title"
    prefixed_columns = {
        f"first_workflow_{name}": column for name, column in columns.items()
    }
    return project(
        earliest_workflows.join(endpoints, "workflow_id"),
        "shop_subdomain",
        **prefixed_columns,
    )


def app_pairs(workflows: DataFrame) -> DataFrame:
    """Return the sorted, distinct source-destination pairs for each shop that has a workflow.

    Pairs are deduplicated before the shuffle, so a shop's group size is bounded by the app
    catalogue rather than by its number of workflows.
    """
    pairs = F.sort_array(F.collect_set("source_destination_pair"))
    pairs_csv = F.nullif(F.array_join(pairs, ","), F.lit("")).alias(
        "source_destination_pairs_list"
    )
    return _exclude_deleted(workflows).groupBy("shop_subdomain").agg(pairs_csv)


def shop_workflow_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish each shop's workflow and template counts, and the plan tier its usage requires."""
    run = Run(spark, data_dir, settings)
    shops = run.read(STG_SHOPS).select("shop_subdomain")
    counts = with_workflow_counts(shops, run.read(WORKFLOW_SUMMARIES))
    counts = counts.drop("virtual_plan_by_steps", "virtual_plan_by_apps")
    return run.publish("shop_workflow_counts", counts)


def shop_integration_apps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish distinct counts of integration apps and pro apps in each shop's enabled workflows."""
    run = Run(spark, data_dir, settings)
    shops = run.read(STG_SHOPS).select("shop_subdomain")
    counts = with_integration_apps(
        shops, run.read(STG_WORKFLOWS), run.read(LABELLED_STEPS)
    )
    return run.publish("shop_integration_apps", counts)


def shop_first_workflow(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the trigger, destination and app/step chains of each shop's first multi-step workflow."""
    run = Run(spark, data_dir, settings)
    earliest_workflows = first_workflows(
        run.read(WORKFLOWS_FROM_SOURCES), run.read(LABELLED_STEPS)
    )
    return run.publish("shop_first_workflow", earliest_workflows).drop(
        "first_workflow_sort_title"
    )


def shop_app_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the distinct source-destination app pairs in each shop's workflows."""
    run = Run(spark, data_dir, settings)
    return run.publish("shop_app_pairs", app_pairs(run.read(WORKFLOW_SUMMARIES)))


def _exclude_deleted(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_deleted"))
