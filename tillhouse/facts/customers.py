"""Analyst-facing exports of raw records, linked to installs and excluding staff shops.

Unlike the staging models, these retain shops that have no valid install record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import to_local
from tillhouse.operators.columns import groom, project
from tillhouse.operators.joins import join_lookup
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.lookups import STAFF, exclude_staff_shops
from tillhouse.sources.tables import (
    CHARGES,
    INSTALLS,
    LOADER_PREFIX,
    STEPS,
    WORKFLOWS,
    live,
)
from tillhouse.staging.installs import get_latest_installs


def get_customer_workflows(run: Run) -> DataFrame:
    """Return non-deleted customer workflows with the ``merchant_id`` of each shop's latest install."""
    workflows = exclude_staff_shops(live(run.read(WORKFLOWS)), run.read(STAFF))
    return join_lookup(
        workflows, get_latest_installs(run.read(INSTALLS)).drop("installed_at"), "uuid"
    )


def customer_workflows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish non-deleted customer workflows with their install and local creation time."""
    run = Run(spark, data_dir, settings)
    workflows = groom(get_customer_workflows(run), prefixes=[LOADER_PREFIX])
    workflows = workflows.withColumn(
        "created_at_pt", to_local("created_at", settings.time_zone)
    )
    return run.publish("customer_workflows", workflows)


def customer_steps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish non-deleted steps of non-deleted customer workflows with their shop and install."""
    run = Run(spark, data_dir, settings)
    workflow_owners = project(
        get_customer_workflows(run), "uuid", "merchant_id", automation="_id"
    )
    steps = join_lookup(live(run.read(STEPS)), workflow_owners, "automation", "inner")
    return run.publish("customer_steps", groom(steps, prefixes=[LOADER_PREFIX]))


def customer_charges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish usage charges, excluding staff shops."""
    run = Run(spark, data_dir, settings)
    charges = exclude_staff_shops(run.read(CHARGES), run.read(STAFF))
    return run.publish("customer_charges", groom(charges, prefixes=[LOADER_PREFIX]))
