"""Reports across all apps in the suite."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import documents
from tillhouse.functions.flags import null_to_false
from tillhouse.functions.numbers import null_to_zero
from tillhouse.functions.times import to_local
from tillhouse.operators.columns import project, union_by_name, tag_rows
from tillhouse.operators.joins import join_lookup
from tillhouse.relations import Run
from tillhouse.revenue.payouts import lifetime_values
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.lookups import STAFF, exclude_staff_shops
from tillhouse.sources.payouts import parse_payouts
from tillhouse.sources.tables import PAYOUT_LINES, PROFILES


def installs_to_shop_list(installs: DataFrame) -> DataFrame:
    """Map an app's raw install records to the schema expected by ``union_shop_lists``."""
    plan_name = documents.field(F.col("shopify"), "plan_name")
    return project(
        installs,
        record_id="_id",
        uuid="uuid",
        created_at="_created_at",
        shopify_plan_name=plan_name,
        status="status",
    )


def union_shop_lists(
    shop_lists: Mapping[str, DataFrame], staff: DataFrame, settings: Settings
) -> DataFrame:
    """Union customer records from multiple apps, tagged by ``app_handle``.

    Each input must have ``uuid`` and a UTC ``created_at``. Other columns may differ and are null
    for apps that lack them. Records are not deduplicated.
    """
    records = union_by_name(
        tag_rows(df, app_handle=app) for app, df in shop_lists.items()
    )
    records = records.withColumn(
        "created_at", to_local("created_at", settings.time_zone)
    )
    return exclude_staff_shops(
        records.withColumnRenamed("created_at", "created_at_pt"), staff
    )


def publish_shop_lists(run: Run, shop_lists: Mapping[str, DataFrame]) -> DataFrame:
    """Publish the shop lists of the given apps as ``suite_shops_union``."""
    all_shops = union_shop_lists(shop_lists, run.read(STAFF), run.settings)
    return run.publish("suite_shops_union", all_shops)


def suite_facts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report active apps and shop lifetime value for each user profile."""
    run = Run(spark, data_dir, settings)
    ltv = lifetime_values(parse_payouts(run.read(PAYOUT_LINES)), settings)
    active_flags = {
        f"{app}_is_live": null_to_false(f"apps_{app}_isactive") for app in settings.apps
    }
    facts = project(
        join_lookup(
            exclude_staff_shops(run.read(PROFILES), run.read(STAFF)), ltv, "uuid"
        ),
        "id",
        "uuid",
        first_seen_at="createdat",
        shopify_plan_name="shopify_planname",
        ltv_all_time=null_to_zero("all_time"),
        ltv_last_30=null_to_zero("last_30"),
        ltv_last_90=null_to_zero("last_90"),
        **active_flags,
        num_apps_live=sum(flag.cast("int") for flag in active_flags.values()),
        support_lastreplyat="support_lastreplyat",
        orders_30_days=null_to_zero("analytics_orders"),
    )
    return run.publish("suite_facts", facts)
