"""Workflow and workflow step marts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.flags import contains_any, null_to_false
from tillhouse.functions.numbers import null_to_zero
from tillhouse.functions.text import concat_pair
from tillhouse.operators.columns import project
from tillhouse.operators.joins import anti_join
from tillhouse.operators.ordered import AggregateSpec, concat_in_order
from tillhouse.relations import Model, Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sinks.scratch import materialize
from tillhouse.staging.shops import STG_SHOPS
from tillhouse.staging.steps import (
    LABELLED_STEPS,
    STEPS_OF_STAGED_WORKFLOWS,
    STG_STEPS,
    execution_order,
)
from tillhouse.staging.workflows import STG_WORKFLOWS

CHAIN_SEPARATOR = " • "

_CHAIN_COLUMNS = (
    "app_chain",
    "step_chain",
    "app_chain_with_deleted",
    "step_chain_with_deleted",
    "step_descriptions",
)
_ENDPOINT_COLUMNS = {
    f"{endpoint}_{field}": f"{endpoint}.{field}"
    for endpoint in ("trigger", "destination")
    for field in ("app", "step_name", "operation_id")
}


def build_step_chains(
    steps: DataFrame, aggregates: Mapping[str, AggregateSpec] | None = None
) -> DataFrame:
    """Concatenate each workflow's active apps, step names and descriptions in execution order.

    A chain is null if it has no steps, and an empty string if all of its values are null. The
    ``_with_deleted`` chains fall back to the deleted steps when no active step remains, so the
    workflow can still be identified. ``aggregates`` are computed in the same pass.
    """
    aggregates = aggregates or {}
    is_deleted = F.col("is_deleted")
    app = F.col("integration_app")
    step_name = F.col("step_name")
    text_columns = {
        "live_apps": F.when(~is_deleted, app),
        "live_names": F.when(~is_deleted, step_name),
        "live_descriptions": F.when(~is_deleted, F.col("description")),
        "deleted_apps": F.when(is_deleted, app),
        "deleted_names": F.when(is_deleted, concat_pair(app, step_name, " → ")),
    }
    concatenated = concat_in_order(
        steps.filter(F.col("workflow_id").isNotNull()),
        ["workflow_id"],
        execution_order(),
        text_columns,
        CHAIN_SEPARATOR,
        totals={
            "any_live": (F.max, ~is_deleted),
            "any_deleted": (F.max, is_deleted),
            **aggregates,
        },
    )

    def build_chain(status: str, field: str) -> Column:
        return F.when(
            F.col(f"any_{status}"), F.coalesce(f"{status}_{field}", F.lit(""))
        )

    return project(
        concatenated,
        "workflow_id",
        *aggregates,
        app_chain=build_chain("live", "apps"),
        step_chain=build_chain("live", "names"),
        step_descriptions=build_chain("live", "descriptions"),
        app_chain_with_deleted=F.coalesce(
            build_chain("live", "apps"), build_chain("deleted", "apps")
        ),
        step_chain_with_deleted=F.coalesce(
            build_chain("live", "names"), build_chain("deleted", "names")
        ),
    )


def summarize_workflows(
    workflows: DataFrame, steps: DataFrame, settings: Settings
) -> DataFrame:
    """Add step counts, trigger, destination and use-case flags.

    The trigger is the first active input step added and the destination is the last active
    output step added, ordered by step ID rather than by position.
    """
    agg_exprs = [
        agg_func(column).alias(name)
        for name, (agg_func, column) in _step_aggregates(settings).items()
    ]
    return _with_summary(workflows, steps.groupBy("workflow_id").agg(*agg_exprs))


def describe_workflows(
    workflows: DataFrame, steps: DataFrame, settings: Settings
) -> DataFrame:
    """Add the ``summarize_workflows`` columns and the step chains in one pass over the steps."""
    return _with_summary(
        workflows, build_step_chains(steps, _step_aggregates(settings)), *_CHAIN_COLUMNS
    )


def steps_of_known_shops(steps: DataFrame, shops: DataFrame) -> DataFrame:
    """Return the staged steps, excluding those of unknown or filtered-out workflows.

    A step has a shop only if that shop was known when its workflow was staged. The steps
    therefore need a join only if a partial build has since dropped shops, and then only against
    the dropped shops.
    """
    shop_steps = steps.filter(F.isnotnull("shop_subdomain"))
    dropped_shops = anti_join(
        shop_steps.select("shop_subdomain").distinct(), shops, "shop_subdomain"
    )
    return (
        shop_steps
        if dropped_shops.isEmpty()
        else anti_join(shop_steps, materialize(dropped_shops), "shop_subdomain")
    )


STEPS_MART = Model("workflow_steps_mart", steps_of_known_shops, (STG_STEPS, STG_SHOPS))
WORKFLOWS_MART = Model(
    "workflows_mart", describe_workflows, (STG_WORKFLOWS, STEPS_OF_STAGED_WORKFLOWS)
)

# Variants for jobs that start from the raw tables and have no staged steps to read. The first
# produces the same rows as the mart; the second omits the chains, which are expensive to compute.
WORKFLOWS_FROM_SOURCES = replace(WORKFLOWS_MART, inputs=(STG_WORKFLOWS, LABELLED_STEPS))
WORKFLOW_SUMMARIES = Model(
    "workflow_summaries", summarize_workflows, (STG_WORKFLOWS, LABELLED_STEPS)
)


def workflows_mart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write one row per workflow and return its counts, chains, endpoints and use-case flags."""
    workflows = Run(spark, data_dir, settings).build(WORKFLOWS_FROM_SOURCES)
    return workflows.select(
        "workflow_id",
        "shop_subdomain",
        "title",
        "template_name",
        "created_at_pt",
        "is_enabled",
        "is_deleted",
        "step_count",
        "deleted_step_count",
        "step_count_with_deleted",
        "has_pro_app",
        *_CHAIN_COLUMNS,
        *_ENDPOINT_COLUMNS,
        "source_destination_pair",
        "is_from_template",
        "is_puc",
    )


def workflow_steps_mart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the labelled steps of known shops."""
    return Run(spark, data_dir, settings).build(STEPS_MART)


def workflow_chains(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish ordered step chains for every workflow that has steps, including unknown workflows."""
    run = Run(spark, data_dir, settings)
    return run.publish("workflow_chains", build_step_chains(run.read(LABELLED_STEPS)))


def _step_aggregates(settings: Settings) -> dict[str, AggregateSpec]:
    is_active = ~F.col("is_deleted")
    app = F.col("integration_app")
    step = F.struct("workflow_step_id", app.alias("app"), "step_name", "operation_id")
    return {
        "live_steps": (F.sum, is_active.cast("int")),
        "deleted_steps": (F.sum, (~is_active).cast("int")),
        "any_pro": (F.max, is_active & F.col("is_pro_app")),
        "any_puc": (
            F.max,
            is_active & contains_any(app, settings.puc_keywords, ignore_case=True),
        ),
        "trigger": (F.min, F.when(is_active & (F.col("step_type") == "input"), step)),
        "destination": (
            F.max,
            F.when(is_active & (F.col("step_type") == "output"), step),
        ),
    }


def _with_summary(
    workflows: DataFrame, step_stats: DataFrame, *extra_columns: str
) -> DataFrame:
    return project(
        workflows.join(step_stats, "workflow_id", "left"),
        *workflows.columns,
        *extra_columns,
        **_ENDPOINT_COLUMNS,
        step_count=null_to_zero("live_steps"),
        deleted_step_count=null_to_zero("deleted_steps"),
        step_count_with_deleted=null_to_zero("live_steps")
        + null_to_zero("deleted_steps"),
        has_pro_app=null_to_false("any_pro"),
        source_destination_pair=concat_pair("trigger.app", "destination.app"),
        is_from_template=null_to_false(F.col("template_name") != ""),
        is_puc=null_to_false("any_puc"),
    )
