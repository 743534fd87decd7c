"""Staging model for workflows that belong to a staged shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.flags import null_to_false
from tillhouse.functions.times import timestamp, to_local
from tillhouse.operators.columns import project
from tillhouse.operators.joins import semi_join
from tillhouse.quality.expectations import (
    build_and_test,
    not_null,
    relationships,
    unique,
)
from tillhouse.relations import Model, Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import DELETED, WORKFLOWS
from tillhouse.staging.shops import STG_SHOPS

# This template is added to every shop automatically, so it does not indicate usage.
AUTOMATIC_TEMPLATE = "shopify/order/send_order_report_card_email"

# Substring that identifies internal staff logins.
STAFF_LOGIN = "ourstaff"


def stage_workflows(
    workflows: DataFrame, shops: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per workflow, including deleted workflows.

    Workflows with the automatic template or a null template are excluded. Manually created
    workflows with an empty template are kept.
    """
    created_at = to_local("created_at", settings.time_zone)
    filtered = workflows.filter(
        (F.col("created_at") < timestamp(settings.as_of))
        & (F.col("template") != AUTOMATIC_TEMPLATE)
    )
    staged = project(
        filtered,
        workflow_id="_id",
        shop_subdomain="uuid",
        created_at_pt=created_at,
        created_on_pt=F.to_date(created_at),
        updated_at_pt=to_local("updated_at", settings.time_zone),
        created_by="created_by",
        is_created_by_staff=null_to_false(F.col("created_by").contains(STAFF_LOGIN)),
        title="name",
        is_premium=null_to_false("is_premium"),
        description="description",
        workflow_key="workflow_key",
        tags="tags",
        is_enabled="enabled",
        is_deleted=DELETED,
        template_name="template",
        setup="setup",
    )
    return semi_join(staged, shops, "shop_subdomain")


STG_WORKFLOWS = Model("stg_workflows", stage_workflows, (WORKFLOWS, STG_SHOPS))
WORKFLOW_TESTS = (
    unique(STG_WORKFLOWS, "workflow_id"),
    not_null(STG_WORKFLOWS, "workflow_id"),
    not_null(STG_WORKFLOWS, "shop_subdomain"),
    relationships(STG_WORKFLOWS, "shop_subdomain", STG_SHOPS),
)


def stg_workflows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build, test and return ``stg_workflows``."""
    return build_and_test(Run(spark, data_dir, settings), STG_WORKFLOWS, WORKFLOW_TESTS)
