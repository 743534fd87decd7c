"""Conversion rates and time to convert, for activation and for cross-sell between suite apps.

Medians are exact. Durations are whole days, so Spark's per-value frequency map stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.times import days_crossed
from tillhouse.marts.shops import SHOPS_MART
from tillhouse.operators.columns import alias_columns, project, union_by_name
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import PROFILES
from tillhouse.staging.suite_users import get_latest_profiles

# Shop mart columns used to break down activation.
DIMENSIONS = (
    "is_mql",
    "is_pql",
    "gmv_tier",
    "store_age_bucket",
    "shopify_plan_name",
    "is_wizard_completed",
    "has_had_launch_session",
    "first_app_installed",
    "first_workflow_app_pair",
)


def compute_activation_by_dimension(shops: DataFrame) -> DataFrame:
    """Aggregate activation per dimension value, including null. ``lift`` is rate / overall rate."""
    dimension_map = _columns_to_map(
        {name: F.col(name).cast("string") for name in DIMENSIONS}
    )
    agg_exprs = alias_columns(
        shops=F.count("*"),
        activated_shops=F.count_if("is_activated"),
        median=F.median("days_to_activation"),
    )
    unpivoted = shops.select("*", F.explode(dimension_map).alias("dimension", "value"))
    rate = F.col("activated_shops") / F.col("shops")
    window = Window.partitionBy("dimension")
    return project(
        unpivoted.groupBy("dimension", "value").agg(*agg_exprs),
        "dimension",
        "value",
        "shops",
        "activated_shops",
        activation_rate=rate,
        lift=safe_divide(
            rate, F.sum("activated_shops").over(window) / F.sum("shops").over(window)
        ),
        median_days_to_activation="median",
    )


def activation_drivers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report activation rate, lift and median days to activation by shop dimension."""
    run = Run(spark, data_dir, settings)
    return run.publish(
        "activation_drivers", compute_activation_by_dimension(run.read(SHOPS_MART))
    )


def suite_cross_sell(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the cross-sell conversion rate and median days to convert for each ordered app pair.

    Shops that installed ``to_app`` before or at the same time as ``from_app`` are not candidates.
    """
    run = Run(spark, data_dir, settings)
    apps = F.lit(list(settings.apps))
    install_times = _columns_to_map(
        {app: F.col(f"apps_{app}_installedat") for app in settings.apps}
    )
    candidates = (
        project(get_latest_profiles(run.read(PROFILES)), times=install_times)
        .select("times", F.explode("times").alias("from_app", "from_at"))
        .filter(F.isnotnull("from_at"))
        .select("from_app", "from_at", F.explode("times").alias("to_app", "to_at"))
        .filter(F.isnull("to_at") | (F.col("to_at") > F.col("from_at")))
    )
    all_app_pairs = project(
        spark.range(1), from_app=F.explode(apps), to_app=F.explode(apps)
    )
    agg_exprs = alias_columns(
        candidate_shops=F.count("from_at"),
        converted_shops=F.count("to_at"),
        conversion_rate=safe_divide(F.count("to_at"), F.count("from_at")),
        median_days=F.median(days_crossed("from_at", "to_at")),
    )
    pairs = union_by_name([candidates, all_app_pairs.filter("from_app != to_app")])
    return run.publish(
        "suite_cross_sell", pairs.groupBy("from_app", "to_app").agg(*agg_exprs)
    )


def _columns_to_map(columns: dict[str, Column]) -> Column:
    return F.map_from_arrays(F.lit(list(columns)), F.array(*columns.values()))
