"""Install attribution by campaign or referrer, and revenue by acquisition source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.flags import contains_any
from tillhouse.functions.numbers import null_to_zero
from tillhouse.functions.text import empty_to_null
from tillhouse.operators.columns import alias_columns, project
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.picking import first_per_key
from tillhouse.relations import Run
from tillhouse.revenue.ledger import current_ledger, deduplicate_bookings
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.lookups import STAFF, exclude_staff_shops
from tillhouse.sources.tables import INSTALLS, PAGE_VIEWS, PROFILES
from tillhouse.staging.suite_users import get_activation_dates

# Referrers used as the source when there is no campaign source, in order of precedence.
REFERRER_SOURCES = {"apps.market.example": "market", "www.search.example": "search"}

INSTALL_PATH = "/apps/main/install"

# In-app pages do not count as landing pages.
APP_HOST = "app.product.example"


def attribute_first_touch(page_views: DataFrame) -> DataFrame:
    """Return each shop's latest install page view that has a first touch at or before it.

    The first touch is the same browser's earliest view with a campaign source or known referrer.
    """
    url = F.col("context_page_url")
    referrer = F.col("context_page_referrer")
    has_source = (F.col("context_campaign_source") != "") | contains_any(
        referrer, REFERRER_SOURCES
    )
    referrer_cases = [
        F.when(referrer.contains(host), name) for host, name in REFERRER_SOURCES.items()
    ]
    first_touches = project(
        first_per_key(page_views.filter(has_source), ["anonymous_id"], ["ts", "id"]),
        "anonymous_id",
        touched_at="ts",
        combined_source=F.coalesce("context_campaign_source", *referrer_cases),
        campaign_source="context_campaign_source",
        campaign_name="context_campaign_name",
        campaign_medium="context_campaign_medium",
        campaign_content="context_campaign_content",
        referrer=referrer,
        landing_url=F.when(url.contains(APP_HOST), "").otherwise(url),
    )
    installs = page_views.filter(
        F.isnotnull("user_id") & F.lower(url).contains(INSTALL_PATH)
    )
    installs = project(
        installs, "id", uuid="user_id", installed_at="ts", anonymous_id="anonymous_id"
    )
    attributed = join_lookup(installs, first_touches, "anonymous_id", "inner").filter(
        F.col("touched_at") <= F.col("installed_at")
    )
    latest = first_per_key(attributed, ["uuid"], [F.desc("installed_at"), F.desc("id")])
    return latest.drop("id", "touched_at")


def merge_attribution_sources(installs: DataFrame, page_views: DataFrame) -> DataFrame:
    """Coalesce each shop's client-side attribution with server-side values from its latest install.

    To match the existing report, the client-side campaign source is also used as the medium.
    """
    latest_installs = first_per_key(
        installs.filter(F.isnotnull("uuid")),
        ["uuid"],
        [F.desc("_created_at"), F.desc("_id")],
    )
    return project(
        latest_installs.join(attribute_first_touch(page_views), "uuid", "left"),
        "uuid",
        created_at="_created_at",
        client_source="combined_source",
        combined_source=F.coalesce("combined_source", "utm_source"),
        campaign_source=F.coalesce("campaign_source", "utm_source"),
        campaign_name=F.coalesce("campaign_name", "utm_campaign"),
        campaign_medium=F.coalesce("campaign_source", "utm_medium"),
        campaign_content="campaign_content",
        referrer=F.coalesce("referrer", "referer"),
        landing_url="landing_url",
        anonymous_id="anonymous_id",
    )


def first_touch_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute each shop's install to the first campaign or referral of the installing browser."""
    run = Run(spark, data_dir, settings)
    return run.publish(
        "first_touch_attribution", attribute_first_touch(run.read(PAGE_VIEWS))
    )


def install_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge client-side and server-side attribution into one install source per shop."""
    run = Run(spark, data_dir, settings)
    sources = merge_attribution_sources(run.read(INSTALLS), run.read(PAGE_VIEWS))
    return run.publish("install_sources", sources).drop("client_source")


def revenue_by_install_source(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate shop counts, activations and revenue by acquisition source."""
    run = Run(spark, data_dir, settings)
    installs = exclude_staff_shops(run.read(INSTALLS), run.read(STAFF))
    bookings = deduplicate_bookings(current_ledger(run))
    shop_revenue = bookings.groupBy("uuid").agg(F.sum("inc_amount").alias("paid"))
    activations = get_activation_dates(run.read(PROFILES)).withColumnRenamed(
        "shop_subdomain", "uuid"
    )
    source = F.coalesce(
        empty_to_null(F.lower(F.trim("combined_source"))), F.lit("unknown")
    )
    revenue = null_to_zero(F.sum("paid"))
    agg_exprs = alias_columns(
        shops=F.count("*"),
        activated_shops=F.count("activation_date_pt"),
        paying_shops=F.count("paid"),
        revenue=revenue,
        revenue_per_shop=revenue / F.count("*"),
    )
    report = (
        merge_attribution_sources(installs, run.read(PAGE_VIEWS))
        .join(shop_revenue, "uuid", "left")
        .join(activations, "uuid", "left")
        .groupBy(source.alias("source"))
        .agg(*agg_exprs)
    )
    return run.publish("revenue_by_install_source", report)
