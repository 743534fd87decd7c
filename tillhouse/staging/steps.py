"""Staging models for workflow steps, with their labels, shop and position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import documents
from tillhouse.functions.text import empty_to_null, concat_pair, remove_substrings
from tillhouse.functions.times import timestamp, to_local
from tillhouse.operators.columns import project
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordered import number_rows
from tillhouse.operators.slices import nulls_last
from tillhouse.relations import Model, Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import DELETED, STEPS
from tillhouse.staging.workflows import STG_WORKFLOWS

STEP_COLUMNS = (
    "workflow_step_id",
    "workflow_id",
    "shop_subdomain",
    "step_type",
    "is_deleted",
    "integration_app",
    "step_weight",
    "created_at_pt",
    "position_in_workflow",
    "operation_id",
    "step_name",
    "is_pro_app",
)
STEP_DETAIL_COLUMNS = ("step_key", "step_custom_name", "description", "metadata")


def position_order() -> list[Column]:
    """Return the sort keys for steps of the same type within a workflow."""
    return [*nulls_last("step_weight"), F.col("workflow_step_id")]


def execution_order() -> list[Column]:
    """Return the sort keys for step execution order, with 'input' before 'output'."""
    return [*nulls_last("step_type"), *position_order()]


def label_steps(steps: DataFrame, settings: Settings) -> DataFrame:
    """Rename the raw step columns and derive the labels for each row.

    Legacy steps store their operation as entity and action, and use 'order_' instead of
    'orders_'. Both are normalised to the current format so equivalent operations group together.
    """
    app = F.col("app")
    operation = F.coalesce(
        "operation_id", F.nullif(concat_pair("entity", "action_name", "_"), F.lit("_"))
    )
    is_order_operation = operation.startswith("order") & (operation != "order")
    may_have_description = documents.may_contain(F.col("metadata"), "description")
    description = F.when(
        may_have_description, documents.field(F.col("metadata"), "description")
    )

    def pluralise_order_prefix(label: Column) -> Column:
        pluralised = F.replace(label, F.lit("order_"), F.lit("orders_"))
        return F.when(is_order_operation, pluralised).otherwise(label)

    def prefix_if_deleted(column: str) -> Column:
        return F.concat(F.when(F.col(DELETED), "DELETED - ").otherwise(""), column)

    return project(
        steps,
        "metadata",
        workflow_step_id="_id",
        workflow_id="automation",
        step_type="trigger_type",
        is_deleted=DELETED,
        integration_app=app,
        step_weight="weight",
        created_at_pt=to_local("_created_at", settings.time_zone),
        operation_id=pluralise_order_prefix(operation),
        step_name=pluralise_order_prefix(concat_pair(app, F.coalesce(operation, app))),
        step_key=prefix_if_deleted("trigger_key"),
        step_custom_name=remove_substrings(
            prefix_if_deleted("trigger_name"), "In: ", "Out: "
        ),
        description=empty_to_null(description),
        is_pro_app=app.isin(*settings.pro_apps),
    )


def label_steps_before_cutoff(steps: DataFrame, settings: Settings) -> DataFrame:
    """Apply ``label_steps`` to the steps created before ``settings.as_of``."""
    return label_steps(
        steps.filter(F.col("created_at") < timestamp(settings.as_of)), settings
    )


def stage_steps(labelled: DataFrame, workflows: DataFrame) -> DataFrame:
    """Add each step's position by workflow and type, and its shop if the workflow is staged.

    Deleted steps are also numbered, so positions stay stable when a step is deleted.
    """
    position_column = "position_in_workflow"
    numbered = number_rows(
        labelled, ["workflow_id", "step_type"], position_order(), position_column
    )
    steps = join_lookup(
        numbered, workflows.select("workflow_id", "shop_subdomain"), "workflow_id"
    )
    steps = steps.withColumn(position_column, F.col(position_column).cast("int"))
    return steps.select(*STEP_COLUMNS, *STEP_DETAIL_COLUMNS)


# Not materialised. Jobs that need neither shop nor position read this to avoid two shuffles.
LABELLED_STEPS = Model("labelled_steps", label_steps_before_cutoff, (STEPS,))

STG_STEPS = Model("stg_workflow_steps", stage_steps, (LABELLED_STEPS, STG_WORKFLOWS))

# Not materialised. Workflow models read this to avoid processing steps they would later drop.
STEPS_OF_STAGED_WORKFLOWS = Model(
    "steps_of_staged_workflows",
    lambda steps: steps.filter(F.isnotnull("shop_subdomain")),
    (STG_STEPS,),
)


def stg_workflow_steps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Materialise all steps with their shop, position and labels, and return the main columns."""
    return Run(spark, data_dir, settings).build(STG_STEPS).select(*STEP_COLUMNS)


def workflow_step_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive every step's normalised operation, display names and pro-app flag."""
    run = Run(spark, data_dir, settings)
    labels = label_steps(run.read(STEPS), settings).select(
        "workflow_step_id",
        "operation_id",
        "step_name",
        "step_key",
        "step_custom_name",
        "description",
        "is_pro_app",
    )
    return run.publish("workflow_step_labels", labels)
