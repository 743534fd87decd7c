"""Attributes derived from the shop record: store profile, sales volume (GMV) and support terms.

As in the other shop mart modules, each ``with_`` function adds columns to the staged shops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import documents, times
from tillhouse.functions.flags import null_to_false
from tillhouse.functions.numbers import (
    parse_count,
    parse_rounded,
    safe_divide,
    assign_tier,
)
from tillhouse.operators.columns import with_fields
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sinks.scratch import materialize
from tillhouse.staging.rates import CONVERSION_RATES, with_conversion_rate
from tillhouse.staging.shops import STG_SHOPS

# Buckets for store age at install: same day, inclusive upper bounds in days, then a catch-all.
SAME_DAY_BUCKET = "1-First Day"
STORE_AGE_BUCKETS = (
    (7, "2-First Week (Day 2-7)"),
    (31, "3-First Month (After First Week)"),
    (90, "4-First Quarter (After First Month)"),
    (180, "5-First Half (After First Quarter)"),
    (365, "6-First Year (After First Half)"),
    (547, "7-First 18 Months (After First Year)"),
    (730, "8-First 2 Years (After 18 Months)"),
)
OLDEST_BUCKET = "9-2nd Year+"

# Upper bounds of the 30-day GMV tiers.
GMV_TIERS = (
    100,
    1_000,
    10_000,
    50_000,
    100_000,
    250_000,
    500_000,
    750_000,
    1_000_000,
    2_000_000,
    5_000_000,
    10_000_000,
    20_000_000,
    50_000_000,
    100_000_000,
    200_000_000,
    500_000_000,
    1_000_000_000,
)


def with_store_profile(shops: DataFrame, settings: Settings) -> DataFrame:
    """Add the store's country, order counts and age at install. Null ages go in the oldest bucket."""
    shops = with_fields(
        shops, "shopify", {"country": "country", "_opened": "created_at"}
    )
    shops = with_fields(
        shops,
        "analytics",
        {
            "orders_initial_count": "initial.orders_count",
            "orders_current_count": "orders.count",
            "initial_shopify_plan_name": "initial.shopify_plan_name",
        },
    )
    created_at = times.to_local(
        times.parse_utc_timestamp(F.col("_opened")), settings.time_zone
    )
    age_columns = {
        "store_age_days": times.days_crossed(
            "store_created_at_pt", "first_installed_at_pt"
        ),
        "store_age_weeks": times.weeks_crossed(
            "store_created_at_pt", "first_installed_at_pt"
        ),
    }
    age_days = F.col("store_age_days")
    wizard_step = documents.field(F.col("wizard"), "builder.step")
    profile_columns = {
        "orders_initial_count": parse_count(F.col("orders_initial_count")),
        "orders_current_count": parse_count(F.col("orders_current_count")),
        "is_wizard_completed": wizard_step.eqNullSafe("complete"),
        "store_age_bucket": F.coalesce(
            F.when(age_days == 0, SAME_DAY_BUCKET),
            assign_tier(age_days, STORE_AGE_BUCKETS, inclusive=True),
            F.lit(OLDEST_BUCKET),
        ),
    }
    shops = shops.withColumn("store_created_at_pt", created_at).drop("_opened")
    return shops.withColumns(age_columns).withColumns(profile_columns)


def with_sales_volume(shops: DataFrame, rates: DataFrame) -> DataFrame:
    """Add GMV at install and current GMV, in both the reported currency and USD."""
    paths = {"gmv_initial": "initial.orders_gmv", "gmv_current": "orders.gmv"}
    return (
        with_conversion_rate(with_fields(shops, "analytics", paths), rates, "currency")
        .withColumns({name: parse_rounded(F.col(name)) for name in paths})
        .withColumns({f"{name}_usd": F.col(name) * F.col("in_usd") for name in paths})
    )


def with_volume_comparisons(converted: DataFrame) -> DataFrame:
    """Add the USD GMV tier and the relative difference from mean GMV.

    GMV at install is compared with the shop's monthly cohort, and current GMV with all shops.
    The means are a small scalar subquery result, with one entry per month, sent to every task.
    """
    cohort_stats = converted.groupBy("cohort_month").agg(
        F.avg("gmv_initial_usd").alias("initial_mean"),
        F.sum("gmv_current_usd").alias("current_sum"),
        F.count("gmv_current_usd").alias("current_count"),
    )
    map_entry = F.when(
        F.isnotnull("cohort_month"), F.struct("cohort_month", "initial_mean")
    )
    means = cohort_stats.agg(
        F.struct(
            safe_divide(F.sum("current_sum"), F.sum("current_count")).alias("current"),
            F.map_from_entries(F.collect_list(map_entry)).alias("initial_by_month"),
        )
    ).scalar()
    cohort_mean = F.try_element_at(means["initial_by_month"], "cohort_month")
    tiers = [(bound, bound) for bound in GMV_TIERS]
    comparisons = {
        "currency_not_supported": F.isnull("in_usd"),
        "gmv_current_vs_all": safe_divide("gmv_current_usd", means["current"]) - 1,
        "gmv_initial_vs_cohort": safe_divide("gmv_initial_usd", cohort_mean) - 1,
        "gmv_tier": assign_tier(F.col("gmv_current_usd"), tiers, inclusive=False).cast(
            "bigint"
        ),
    }
    return converted.withColumns(comparisons).drop("in_usd")


def with_support_terms(shops: DataFrame) -> DataFrame:
    """Add a customer success manager (CSM) support flag and the shop's price per action.

    The entitlements array is filtered without exploding, so duplicate entries cannot duplicate rows.
    """

    def get_entitlement_values(name: str) -> Column:
        return F.filter("entitlements", lambda element: element["name"] == name)[
            "value"
        ]

    return shops.withColumns(
        {
            "has_csm_support": null_to_false(
                F.array_contains(get_entitlement_values("support"), "csm")
            ),
            "price_per_action": F.try_element_at(
                get_entitlement_values("price_per_action"), F.lit(-1)
            ),
        }
    )


def shop_store_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish each shop's store profile, install cohort and store age at install."""
    run = Run(spark, data_dir, settings)
    profiles = with_store_profile(run.read(STG_SHOPS), settings).select(
        "shop_subdomain",
        "shop_name",
        "country",
        "store_created_at_pt",
        "orders_initial_count",
        "orders_current_count",
        "is_wizard_completed",
        "cohort_week",
        "cohort_month",
        "store_age_days",
        "store_age_weeks",
        "store_age_bucket",
    )
    return run.publish("shop_store_profile", profiles)


def shop_gmv_vs_cohort(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish each shop's GMV tier and its GMV relative to its cohort and to all shops."""
    run = Run(spark, data_dir, settings)
    converted = with_sales_volume(
        run.read(STG_SHOPS), run.read(CONVERSION_RATES)
    ).select(
        "shop_subdomain", "cohort_month", "gmv_initial_usd", "gmv_current_usd", "in_usd"
    )
    gmv_metrics = with_volume_comparisons(materialize(converted)).select(
        "shop_subdomain",
        "gmv_initial_usd",
        "gmv_current_usd",
        "currency_not_supported",
        "gmv_current_vs_all",
        "gmv_initial_vs_cohort",
        "gmv_tier",
    )
    return run.publish("shop_gmv_vs_cohort", gmv_metrics)


def shop_support_terms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish each shop's support level and price per action, extracted from its entitlements."""
    run = Run(spark, data_dir, settings)
    terms = with_support_terms(run.read(STG_SHOPS))
    terms = terms.select("shop_subdomain", "has_csm_support", "price_per_action")
    return run.publish("shop_support_terms", terms)
