"""Lifetime value (LTV) per shop across all apps, based on actual platform payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import round_to_cents
from tillhouse.functions.text import remove_substrings
from tillhouse.functions.times import timestamp
from tillhouse.operators.columns import alias_columns
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.payouts import load_payouts

# Domain suffix that the platform appends to a shop's subdomain.
SHOP_DOMAIN = ".shops.example"


def lifetime_values(payouts: DataFrame, settings: Settings) -> DataFrame:
    """Return each shop's 30-day, 90-day and all-time sales, net of refunds.

    Only current customers are included: shops with no charge in the last 30 days are dropped.
    """
    sale = F.col("sale")
    in_window = {
        n: F.col("charge_creation_time") > timestamp(settings.days_ago(n))
        for n in (30, 90)
    }
    aggregates = alias_columns(
        last_30=round_to_cents(F.sum(F.when(in_window[30], sale))),
        last_90=round_to_cents(F.sum(F.when(in_window[90], sale))),
        all_time=round_to_cents(F.sum(sale)),
        is_current=F.max(in_window[30]),
    )
    return (
        payouts.filter(F.isnotnull("shop"))
        .groupBy(remove_substrings(F.col("shop"), SHOP_DOMAIN).alias("uuid"))
        .agg(*aggregates)
        .filter("is_current")
        .drop("is_current")
    )


def payout_ltv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the payout export, and store each shop's lifetime, 90-day and 30-day revenue."""
    run = Run(spark, data_dir, settings)
    payouts, _ = load_payouts(run)
    return run.store("payout_ltv", lifetime_values(payouts, settings))
