"""Staging model with one user profile per shop across all suite apps, plus sales lead flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.flags import any_of, null_to_false
from tillhouse.functions.text import multiset_difference
from tillhouse.functions.times import timestamp, to_local, week_start
from tillhouse.operators.columns import project
from tillhouse.operators.picking import first_per_key
from tillhouse.quality.expectations import build_and_test, unique
from tillhouse.relations import Model, Run
from tillhouse.settings import DEFAULT_SETTINGS, MAIN_APP, Settings
from tillhouse.sources.tables import PROFILES
from tillhouse.staging.rates import CONVERSION_RATES, with_conversion_rate

# A marketing-qualified lead (MQL) has 30-day GMV above this threshold or is on one of these plans.
MQL_MIN_GMV = 3000
MQL_PLANS = ("professional", "unlimited", "shopify_plus")


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return the latest profile for each shop, treating a null creation time as the latest."""
    keyed_profiles = profiles.withColumn("shop_subdomain", F.coalesce("uuid", "id"))
    return first_per_key(
        keyed_profiles,
        ["shop_subdomain"],
        [F.desc_nulls_first("createdat"), F.desc("id")],
    )


def get_activation_dates(profiles: DataFrame) -> DataFrame:
    """Return the earliest app-reported activation date for each shop that has one."""
    return (
        profiles.filter(
            F.col("uuid").isNotNull() & F.col("apps_main_activatedat").isNotNull()
        )
        .groupBy(F.col("uuid").alias("shop_subdomain"))
        .agg(F.min("apps_main_activatedat").alias("activation_date_pt"))
    )


def stage_suite_users(
    profiles: DataFrame, rates: DataFrame, settings: Settings
) -> DataFrame:
    """Derive lead flags, reviews, sibling apps and integrations from each shop's latest profile.

    A product-qualified lead (PQL) is a shop acquired through a sibling app. ``is_mql`` is null
    when GMV does not exceed the threshold and the plan is unknown.
    """
    first_seen_at = to_local("createdat", settings.time_zone)
    gmv_usd = F.col("analytics_gmv") * F.col("in_usd")
    app_flags = _build_app_flags(settings)
    profiles = _with_app_lists(get_latest_profiles(profiles), settings)
    return project(
        with_conversion_rate(profiles, rates, "analytics_currency"),
        "shop_subdomain",
        "analytics_currency",
        "analytics_orders",
        "shopify_createdat",
        "shopify_inactiveat",
        "shopify_planname",
        "shopify_plandisplayname",
        "support_lastreplyat",
        "apps_used",
        "apps_used_without_glue",
        first_seen_at_utc="createdat",
        first_seen_at_pt=first_seen_at,
        first_seen_on_pt=F.to_date(first_seen_at),
        suite_cohort_week=week_start(first_seen_at),
        updated_at=F.coalesce("updatedat", "createdat", "uuid_ts"),
        analytics_gmv_usd=gmv_usd,
        is_mql=null_to_false(gmv_usd > MQL_MIN_GMV)
        | F.col("shopify_planname").isin(*MQL_PLANS),
        is_pql=app_flags["first_app_installed"] != MAIN_APP,
        review_requested_at_pt=to_local(
            "apps_main_reviewrequestedat", settings.time_zone
        ),
        reviewed_at_pt=to_local("apps_main_reviewedat", settings.time_zone),
        has_reviewed=F.isnotnull("apps_main_reviewedat"),
        has_contacted_support=F.isnotnull("support_lastreplyat"),
        **app_flags,
    )


STG_SUITE_USERS = Model(
    "stg_suite_users", stage_suite_users, (PROFILES, CONVERSION_RATES)
)
SUITE_USER_TESTS = (unique(STG_SUITE_USERS, "shop_subdomain"),)


def stg_suite_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build and test ``stg_suite_users``, and return each shop's GMV and lead flags."""
    users = build_and_test(
        Run(spark, data_dir, settings), STG_SUITE_USERS, SUITE_USER_TESTS
    )
    return users.select(
        "shop_subdomain",
        "first_seen_at_pt",
        "suite_cohort_week",
        "updated_at",
        "analytics_gmv_usd",
        "is_mql",
        "is_pql",
        "review_requested_at_pt",
        "reviewed_at_pt",
        "has_reviewed",
        "has_contacted_support",
    )


def suite_app_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag each shop's current and past sibling apps, and the app it was acquired through."""
    run = Run(spark, data_dir, settings)
    flags = project(
        get_latest_profiles(run.read(PROFILES)),
        "shop_subdomain",
        **_build_app_flags(settings),
    )
    return run.publish("suite_app_flags", flags).drop("first_app_installed_at_utc")


def apps_used_lists(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish sorted lists of the integrations each shop has used, with and without glue apps."""
    run = Run(spark, data_dir, settings)
    profiles = get_latest_profiles(run.read(PROFILES)).select(
        "shop_subdomain", "apps_main_appsused"
    )
    return run.publish("apps_used_lists", _with_app_lists(profiles, settings))


def _build_app_flags(settings: Settings) -> dict[str, Column]:
    """Build the column expressions for sibling app flags and first-install attribution.

    ``first_app_installed`` is the first entry in ``settings.sibling_apps`` that was installed
    before the main app, falling back to the main app.
    """
    installed_at = {app: F.col(f"apps_{app}_installedat") for app in settings.apps}
    flags = {}
    for app in settings.sibling_apps:
        ever_installed = installed_at[app].isNotNull()
        flags[f"has_{app}"] = F.coalesce(f"apps_{app}_isactive", ever_installed)
        flags[f"has_ever_installed_{app}"] = ever_installed
    earlier_apps = [
        F.when(installed_at[a] < installed_at[MAIN_APP], a)
        for a in settings.sibling_apps
    ]
    as_of = timestamp(settings.as_of)
    first_installed_at = F.array_min(
        F.array(*[F.coalesce(ts, as_of) for ts in installed_at.values()])
    )
    return flags | {
        "has_sibling_app": any_of(flags[f"has_{app}"] for app in settings.sibling_apps),
        "first_app_installed": F.coalesce(*earlier_apps, F.lit(MAIN_APP)),
        "first_app_installed_at_utc": first_installed_at,
        "first_app_installed_at_pt": to_local(first_installed_at, settings.time_zone),
    }


def _with_app_lists(profiles: DataFrame, settings: Settings) -> DataFrame:
    """Replace ``apps_main_appsused`` with sorted app lists, with and without glue apps.

    Sorting makes the lists comparable across shops. Whitespace, case and duplicates are preserved.
    """
    apps = F.col("_apps")
    non_glue_apps = multiset_difference(apps, settings.glue_apps)
    app_lists = {"apps_used": apps, "apps_used_without_glue": non_glue_apps}
    return (
        profiles.withColumn("_apps", F.sort_array(F.split("apps_main_appsused", ",")))
        .withColumns(
            {name: F.array_join(items, ",") for name, items in app_lists.items()}
        )
        .drop("_apps", "apps_main_appsused")
    )
