"""Staging models for shop billing accounts, entitlements and usage charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import times
from tillhouse.functions.numbers import null_to_zero, parse_number, parse_rounded
from tillhouse.operators.columns import project, with_fields
from tillhouse.operators.joins import semi_join
from tillhouse.quality.expectations import build_and_test, not_null, unique
from tillhouse.relations import Model, Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import CHARGES
from tillhouse.staging.shops import STG_SHOPS

# Maps column names to their JSON paths in the billing document.
_BILLING_FIELDS = {
    "method_name": "method.name",
    "chargebee_id": "method.chargebee_id",
    "last_count": "overage.last_count",
    "plan_name": "plan_name",
    "plan_type": "plan_type",
    "price": "plan_price",
    "default_interval": "plan_interval",
    "interval": "plan.interval",
    "plan_id": "plan.id",
    "status": "plan.status",
    "used": "plan.used",
    "days_complete": "plan.days_complete",
    "percent_complete": "plan.percent_complete",
    "percent_used": "plan.percent_used",
    "trial_days": "plan.trial_days",
    "trial_ends": "plan.trial_ends",
    "updated_at": "plan.updated_at",
    "billing_on": "plan.billing_on",
    "overlimit_date": "plan.overlimit_date",
    "balance_used": "plan.balance_used",
    "balance_remaining": "plan.balance_remaining",
}


def daily_price(price: Column, interval: Column) -> Column:
    """Prorate a plan's price to one day. Non-annual plans are billed every 30 days."""
    return price.cast("double") / F.when(interval == "annual", 365).otherwise(30)


def stage_billing_accounts(shops: DataFrame, settings: Settings) -> DataFrame:
    """Flatten each shop's billing JSON into typed columns.

    Prices and balances are rounded to whole dollars, and daily revenue uses the rounded price.
    """
    price = parse_rounded(F.col("price"))
    interval = F.coalesce("interval", "default_interval")
    zone = settings.time_zone
    return project(
        with_fields(
            shops.select("shop_subdomain", "billing"), "billing", _BILLING_FIELDS
        ),
        "shop_subdomain",
        billing_method_name=F.coalesce("method_name", F.lit("shopify")),
        overage_last_count=null_to_zero(parse_number(F.col("last_count"))),
        days_complete=parse_number(F.col("days_complete")),
        plan_id="plan_id",
        percent_complete=parse_number(F.col("percent_complete")),
        percent_used=parse_number(F.col("percent_used")),
        status="status",
        plan_used=parse_number(F.col("used")),
        plan_name="plan_name",
        trial_days=parse_number(F.col("trial_days")),
        trial_ends_pt=times.to_local(
            times.from_epoch_millis(F.col("trial_ends")), zone
        ),
        billing_updated_at_pt=times.to_local(
            times.parse_utc_timestamp(F.col("updated_at")), zone
        ),
        billing_on_pt=times.parse_wall_clock(F.col("billing_on")),
        overlimit_date="overlimit_date",
        balance_remaining=parse_rounded(F.col("balance_remaining")),
        chargebee_id="chargebee_id",
        plan_interval=interval,
        plan_price=price,
        balance_used=parse_rounded(F.col("balance_used")),
        plan_type="plan_type",
        daily_plan_revenue=daily_price(price, interval),
    )


def stage_entitlements(shops: DataFrame) -> DataFrame:
    """Explode each shop's entitlements into rows, keeping duplicate and expired entries."""
    exploded = shops.select("shop_subdomain", F.inline("entitlements"))
    return exploded.withColumnsRenamed(
        {c: f"attribute_{c}" for c in ("name", "value", "status")}
    )


def stage_charges(
    charges: DataFrame, shops: DataFrame, settings: Settings
) -> DataFrame:
    """Stage known shops' usage charges in local time, keeping anomalous amounts and duplicates."""
    charged_at = times.to_local("created_at", settings.time_zone)
    charges = project(
        charges,
        charge_id="_id",
        shop_subdomain="uuid",
        subscription_id="subscription_id",
        billed_count="billed_count",
        billed_amount="billed_amount",
        charged_at_pt=charged_at,
        charged_on_pt=F.to_date(charged_at),
    )
    return semi_join(charges, shops, "shop_subdomain")


STG_BILLING_ACCOUNTS = Model(
    "stg_billing_accounts", stage_billing_accounts, (STG_SHOPS,)
)
BILLING_ACCOUNT_TESTS = (
    unique(STG_BILLING_ACCOUNTS, "shop_subdomain"),
    not_null(STG_BILLING_ACCOUNTS, "shop_subdomain"),
)

STG_ENTITLEMENTS = Model("stg_shop_entitlements", stage_entitlements, (STG_SHOPS,))
ENTITLEMENT_TESTS = (not_null(STG_ENTITLEMENTS, "shop_subdomain"),)

STG_CHARGES = Model("stg_charges", stage_charges, (CHARGES, STG_SHOPS))
CHARGE_TESTS = (
    unique(STG_CHARGES, "charge_id"),
    not_null(STG_CHARGES, "charged_at_pt"),
    not_null(STG_CHARGES, "charged_on_pt"),
)


def stg_billing_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build and test the billing accounts model, including each shop's daily plan revenue."""
    run = Run(spark, data_dir, settings)
    return build_and_test(run, STG_BILLING_ACCOUNTS, BILLING_ACCOUNT_TESTS)


def stg_shop_entitlements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build and test the shop entitlements model, with one row per entitlement."""
    return build_and_test(
        Run(spark, data_dir, settings), STG_ENTITLEMENTS, ENTITLEMENT_TESTS
    )
