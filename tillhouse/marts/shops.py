"""Shop mart: a wide, denormalized table with one row per shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.flags import null_to_false
from tillhouse.functions.text import fill_template
from tillhouse.functions.times import timestamp
from tillhouse.marts import shop_onboarding, shop_store, shop_workflows
from tillhouse.marts.workflows import WORKFLOWS_MART
from tillhouse.operators.columns import groom
from tillhouse.quality.expectations import (
    build_and_test,
    min_rows,
    not_null,
    not_null_proportion,
)
from tillhouse.relations import Model, Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.lookups import FUNNEL_STEPS
from tillhouse.sources.tables import EVENTS, PROFILES
from tillhouse.staging.billing import STG_BILLING_ACCOUNTS
from tillhouse.staging.rates import CONVERSION_RATES
from tillhouse.staging.shops import JSON_COLUMNS, MIN_SHOPS, STG_SHOPS
from tillhouse.staging.steps import STEPS_OF_STAGED_WORKFLOWS, STG_STEPS
from tillhouse.staging.suite_users import STG_SUITE_USERS

# Intermediate staging columns, used only to derive other columns.
_WORKING_COLUMNS = (*JSON_COLUMNS, "has_other_notes")

# Profile columns for which the shop record is the preferred source.
_SUPERSEDED_PROFILE_COLUMNS = ("updated_at", "analytics_gmv_usd", "analytics_orders")


def describe_shops(
    shops: DataFrame,
    accounts: DataFrame,
    suite_users: DataFrame,
    rates: DataFrame,
    workflows: DataFrame,
    steps: DataFrame,
    funnel_steps: DataFrame,
    profiles: DataFrame,
    events: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return exactly one enriched row per staged shop.

    Each input is reduced to one row per shop before it is joined. All joins therefore share the
    same partitioning by shop, none is skewed, and duplicates in a source cannot cause fan-out.
    """
    join_key = "shop_subdomain"
    achieved_steps = shop_onboarding.achieved_steps(
        shops, events, funnel_steps, settings
    )
    derived_columns = {
        "is_in_trial": null_to_false(F.col("trial_ends_pt") >= timestamp(settings.day)),
        "admin_url": fill_template(settings.admin_url, "{shop}", F.col(join_key)),
        "recordings_url": fill_template(
            settings.recordings_url, "{shop}", F.col(join_key)
        ),
    }
    return (
        shop_store.with_sales_volume(shops, rates)
        .transform(shop_store.with_volume_comparisons)
        .transform(shop_store.with_store_profile, settings)
        .transform(shop_store.with_support_terms)
        .transform(shop_onboarding.with_activation, profiles)
        .transform(groom, _WORKING_COLUMNS)
        .transform(shop_onboarding.with_funnel_progress, achieved_steps)
        .transform(shop_workflows.with_workflow_counts, workflows)
        .transform(shop_workflows.with_integration_apps, workflows, steps)
        .join(shop_workflows.first_workflows(workflows, steps), join_key, "left")
        .join(shop_workflows.app_pairs(workflows), join_key, "left")
        .join(accounts.select(join_key, "plan_name", "trial_ends_pt"), join_key, "left")
        .join(
            groom(suite_users, _SUPERSEDED_PROFILE_COLUMNS, prefixes=["shopify_"]),
            join_key,
            "left",
        )
        .withColumns(derived_columns)
    )


SHOPS_MART = Model(
    "shops_mart",
    describe_shops,
    (
        STG_SHOPS,
        STG_BILLING_ACCOUNTS,
        STG_SUITE_USERS,
        CONVERSION_RATES,
        WORKFLOWS_MART,
        STEPS_OF_STAGED_WORKFLOWS,
        FUNNEL_STEPS,
        PROFILES,
        EVENTS,
    ),
    cluster_by=STG_SHOPS.cluster_by,
)

# Columns that dashboards group and filter by, where a null would silently drop shops.
NOT_NULL_COLUMNS = (
    "first_installed_at_pt",
    "currency",
    "cohort_week",
    "cohort_month",
    "funnel_phase",
    "max_funnel_step",
    "max_funnel_step_name",
    "max_funnel_step_achieved_at_pt",
    "has_a_workflow",
    "has_saved_a_workflow",
    "has_enabled_a_workflow",
    "workflows_current_count",
    "workflows_enabled_current_count",
    "is_custom_app",
    "is_in_trial",
    "currency_not_supported",
    "is_zombie_plan",
    "integration_apps_enabled_count",
    "pro_apps_enabled_count",
    "max_workflow_steps",
    "max_workflow_steps_with_deleted",
    "is_using_pro_apps",
    "has_puc_workflow",
    "has_csm_support",
    "virtual_plan",
)
SHOPS_MART_TESTS = (
    *(not_null(SHOPS_MART, column) for column in NOT_NULL_COLUMNS),
    not_null_proportion(SHOPS_MART, "is_pql", 0.9),
    min_rows(SHOPS_MART, MIN_SHOPS),
)


def shops_mart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build and test the shop mart, first materializing the models it reads more than once."""
    run = Run(spark, data_dir, settings)
    for model in (STG_SHOPS, STG_STEPS, WORKFLOWS_MART):
        run.build(model)
    return build_and_test(run, SHOPS_MART, SHOPS_MART_TESTS)
