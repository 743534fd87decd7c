"""Staging model with one row per shop, built from installs and manually billed custom apps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import documents, times
from tillhouse.functions.flags import null_to_false
from tillhouse.operators.columns import (
    alias_columns,
    project,
    union_by_name,
    tag_rows,
    with_fields,
)
from tillhouse.quality.expectations import build_and_test, min_rows, not_null, unique
from tillhouse.relations import Model, Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.lookups import CUSTOM_APPS, STAFF
from tillhouse.sources.tables import INSTALLS, PROFILES, live
from tillhouse.staging.notes import build_note_aggregates, number_duplicate_notes

# Store plans used by platform staff. Installs on these plans are excluded entirely.
PLATFORM_STAFF_PLANS = ("staff", "staff_business", "shopify_alumni")

# Development store plans. These installs count toward install times but not customer status.
DEVELOPMENT_PLANS = ("affiliate", "partner_test", "plus_partner_sandbox")

# A row count below this threshold indicates an incomplete load of the installs table.
MIN_SHOPS = 4000

# Maps column names to JSON paths in the install's ``shopify`` column.
_STORE_FIELDS = {
    "store_plan": "plan_name",
    "currency": "currency",
    "shopify_id": "id",
    "shop_name": "name",
    "store_updated_at": "updated_at",
}

# Columns passed through unchanged from the shop's selected install record.
_ATTRIBUTION_COLUMNS = (
    "provider",
    "utm_source",
    "utm_campaign",
    "utm_medium",
    "referer",
)
_RECORD_COLUMNS = ("_id", "status", *_STORE_FIELDS, *_ATTRIBUTION_COLUMNS)
JSON_COLUMNS = ("shopify", "billing", "analytics", "wizard", "entitlements")


def stage_shops(
    installs: DataFrame,
    profiles: DataFrame,
    staff: DataFrame,
    custom_apps: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return one row per shop that has an install record or a custom app.

    Shop attributes come from the latest install on a non-development plan, while install times
    and notes use all valid installs. Uninstall times come from the user profile or the custom
    app's end date and are already in local time. ``minutes_until_uninstall`` is negative if the
    uninstall precedes the latest install.
    """
    candidates = _filter_candidate_installs(installs, settings)
    uninstalls = profiles.groupBy(F.col("id").alias("shop_subdomain")).agg(
        F.max("apps_main_uninstalledat").alias("uninstalled_at")
    )
    shops = (
        _aggregate_installs_by_shop(_get_valid_installs(candidates), staff, custom_apps)
        .join(uninstalls, "shop_subdomain", "left")
        .join(candidates.select("_id", *JSON_COLUMNS), "_id", "left")
        .withColumn("trial_ends", documents.field(F.col("billing"), "plan.trial_ends"))
    )
    has_record = F.col("has_record")
    plan = F.when(F.col("is_custom_app"), "none (custom app)").otherwise(
        F.col("store_plan")
    )
    first_installed_at = times.to_local("first_installed_at_utc", settings.time_zone)
    latest_installed_at = times.to_local("latest_installed_at_utc", settings.time_zone)
    ended_at = F.greatest(
        "uninstalled_at", F.col("custom_app_ended_on").cast("timestamp_ntz")
    )
    uninstalled_at = F.when(F.col("status") != "active", ended_at)
    store_updated_at = times.parse_epoch_or_instant(F.col("store_updated_at"))
    return project(
        shops,
        "shop_subdomain",
        "is_custom_app",
        "first_installed_at_utc",
        "latest_installed_at_utc",
        "shopify_id",
        "shop_name",
        *_ATTRIBUTION_COLUMNS,
        *JSON_COLUMNS,
        "meta",
        "latest_launch_date",
        "has_other_notes",
        install_id="_id",
        install_status=F.when(has_record, F.col("status")).otherwise("custom app"),
        currency=F.when(has_record, F.col("currency")).otherwise("usd"),
        shopify_plan_name=plan,
        is_zombie_plan=plan.isin(*settings.zombie_plans),
        first_installed_at_pt=first_installed_at,
        first_installed_on_pt=F.to_date(first_installed_at),
        cohort_week=times.week_start(first_installed_at),
        cohort_month=times.month_start(first_installed_at),
        latest_installed_at_pt=latest_installed_at,
        uninstalled_at_pt=uninstalled_at,
        minutes_until_uninstall=times.minutes_crossed(
            latest_installed_at, uninstalled_at
        ),
        store_updated_at_pt=times.to_local(store_updated_at, settings.time_zone),
        trial_ends_on_utc=F.to_date(times.from_epoch_millis(F.col("trial_ends"))),
    )


STG_SHOPS = Model(
    "stg_shops",
    stage_shops,
    (INSTALLS, PROFILES, STAFF, CUSTOM_APPS),
    cluster_by=("first_installed_on_pt", "shop_subdomain"),
)
SHOP_TESTS = (
    unique(STG_SHOPS, "shop_subdomain"),
    not_null(STG_SHOPS, "shop_subdomain"),
    min_rows(STG_SHOPS, MIN_SHOPS),
)


def stg_shops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build and test ``stg_shops``, and return each shop's plan, status and install times."""
    return build_and_test(Run(spark, data_dir, settings), STG_SHOPS, SHOP_TESTS).select(
        "shop_subdomain",
        "install_id",
        "install_status",
        "currency",
        "shopify_plan_name",
        "is_custom_app",
        "is_zombie_plan",
        "first_installed_at_pt",
        "latest_installed_at_pt",
        "uninstalled_at_pt",
        "minutes_until_uninstall",
    )


def _filter_candidate_installs(installs: DataFrame, settings: Settings) -> DataFrame:
    """Filter installs on their non-JSON columns, dropping rows with a null in a filter column."""
    return live(installs).filter(
        F.isnotnull("uuid")
        & (F.col("_created_at") < times.timestamp(settings.as_of))
        & (F.col("provider") != "assistant")
        & (F.col("status") != "banned")
    )


def _get_valid_installs(candidates: DataFrame) -> DataFrame:
    """Return valid installs without JSON columns, one row per ``note`` (null if there are none)."""
    parsed_installs = with_fields(candidates, "shopify", _STORE_FIELDS)
    return project(
        parsed_installs.filter(~F.col("store_plan").isin(*PLATFORM_STAFF_PLANS)),
        "_created_at",
        *_RECORD_COLUMNS,
        shop_subdomain="uuid",
        note=F.explode_outer(number_duplicate_notes("meta")),
    )


def _aggregate_installs_by_shop(
    installs: DataFrame, staff: DataFrame, custom_apps: DataFrame
) -> DataFrame:
    """Aggregate installs, notes and both lookup tables in one groupBy, with no window or join.

    This way the store JSON is parsed once, and each Spark task shuffles only one row per shop.
    """
    lookups = [
        tag_rows(staff, is_staff=True),
        tag_rows(custom_apps, is_custom_app=True),
    ]
    combined = union_by_name([installs, *lookups]).filter(F.isnotnull("shop_subdomain"))
    is_customer_plan = ~F.col("store_plan").isin(*DEVELOPMENT_PLANS)
    has_record = null_to_false(F.max(is_customer_plan)) & ~null_to_false(
        F.max("is_staff")
    )
    sort_key = F.when(is_customer_plan, F.struct("_created_at", "_id"))
    custom_app_start = F.col("first_dt").cast("timestamp_ntz")
    aggregates = alias_columns(
        has_record=has_record,
        is_custom_app=null_to_false(F.max("is_custom_app")),
        first_installed_at_utc=F.coalesce(
            F.min("_created_at"), F.min(custom_app_start)
        ),
        latest_installed_at_utc=F.coalesce(
            F.max("_created_at"), F.max(custom_app_start)
        ),
        custom_app_ended_on=F.max("last_dt"),
        record=F.when(has_record, F.max_by(F.struct(*_RECORD_COLUMNS), sort_key)),
    )
    shops = combined.groupBy("shop_subdomain").agg(
        *aggregates, *build_note_aggregates(F.col("note"))
    )
    return shops.filter(F.col("has_record") | F.col("is_custom_app")).select(
        "*", "record.*"
    )
