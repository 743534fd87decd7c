"""Streaming upserts of install records, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import documents
from tillhouse.operators.columns import alias_columns, project
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sinks.merge import merge_into
from tillhouse.sinks.ranges import RangePartitionedTable
from tillhouse.sinks.table import CommitMetadata
from tillhouse.sources.tables import INSTALLS, live
from tillhouse.streaming.runner import run_stream, read_source_stream


def fold_installs(
    batch: DataFrame, table: RangePartitionedTable, notes: CommitMetadata
) -> None:
    """Upsert by shop. A late-arriving older install only affects the count and first install time."""
    installs = project(
        live(batch).filter(F.isnotnull("uuid")),
        shop_subdomain="uuid",
        install_id="_id",
        status="status",
        shopify_plan_name=documents.field(F.col("shopify"), "plan_name"),
        first_installed_at="_created_at",
        latest_installed_at="_created_at",
        install_count=F.lit(1),
    )
    merge_into(table, installs, ["shop_subdomain"], _aggregate_by_shop, notes)


def stream_shop_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain one current row per shop as install records arrive."""
    run = Run(spark, data_dir, settings)
    table = run.keyed_target("current_shops", "shop_subdomain")
    return run_stream(run, read_source_stream(run, INSTALLS), table, fold_installs)


def _aggregate_by_shop(shops: DataFrame) -> DataFrame:
    latest = F.max(
        F.struct("latest_installed_at", "install_id", "status", "shopify_plan_name")
    )
    aggregates = alias_columns(
        install_id=latest["install_id"],
        status=latest["status"],
        shopify_plan_name=latest["shopify_plan_name"],
        first_installed_at=F.min("first_installed_at"),
        latest_installed_at=latest["latest_installed_at"],
        install_count=F.sum("install_count"),
    )
    return shops.groupBy("shop_subdomain").agg(*aggregates)
