"""Onboarding funnel conversion and retention by monthly install cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import null_to_zero, safe_divide
from tillhouse.functions.times import month_start, to_local
from tillhouse.marts.shop_onboarding import match_funnel_steps
from tillhouse.operators.expanding import explode_range
from tillhouse.operators.joins import with_totals
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.lookups import FUNNEL_STEPS
from tillhouse.sources.tables import EVENTS, INSTALLS, TASKS, live

# Installing is the first onboarding step, so every shop has reached it.
INSTALL_STEP = 1


def assign_install_cohorts(installs: DataFrame, settings: Settings) -> DataFrame:
    """Assign each shop to the local month of its earliest live install, ignoring reinstalls."""
    month = month_start(to_local(F.min("_created_at"), settings.time_zone))
    installs_by_shop = live(installs).filter(F.isnotnull("uuid")).groupBy("uuid")
    return installs_by_shop.agg(month.alias("cohort_month"))


def compute_funnel_conversion(
    cohorts: DataFrame, events: DataFrame, funnel_steps: DataFrame
) -> DataFrame:
    """Compute conversion per cohort and step, counting shops that reached it or any later step."""
    furthest_steps = (
        match_funnel_steps(events, funnel_steps)
        .groupBy(F.col("user_id").alias("uuid"))
        .agg(F.max("step_order").alias("furthest"))
    )
    all_steps = funnel_steps.agg(F.collect_set("step_order")).scalar()
    shops_reached = F.sum(
        F.when(F.col("furthest") >= F.col("step_order"), F.col("count"))
    )
    prev_step_shops = F.lag("shops_reached").over(
        Window.partitionBy("cohort_month").orderBy("step_order")
    )
    return (
        cohorts.join(furthest_steps, "uuid", "left")
        .groupBy(
            "cohort_month",
            F.greatest("furthest", F.lit(INSTALL_STEP)).alias("furthest"),
        )
        .count()
        .withColumn("all_steps", all_steps)
        .withColumn("step_order", F.explode("all_steps"))
        .groupBy("cohort_month", "step_order")
        .agg(
            F.sum("count").alias("cohort_shops"),
            null_to_zero(shops_reached).alias("shops_reached"),
        )
        .withColumn("share_of_cohort", safe_divide("shops_reached", "cohort_shops"))
        .withColumn("share_of_previous", safe_divide("shops_reached", prev_step_shops))
    )


def compute_retention(
    cohorts: DataFrame, tasks: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each cohort's monthly share of shops with a successful task, through the run month."""

    def months_since_install(month: Column) -> Column:
        return F.months_between(month, "cohort_month").cast("int")

    activity = (
        live(tasks)
        .filter(F.col("status") == "success")
        .groupBy(
            "uuid",
            month_start(to_local("_created_at", settings.time_zone)).alias("month"),
        )
        .count()
        .join(cohorts, "uuid")
        .groupBy(
            "cohort_month", months_since_install(F.col("month")).alias("months_since")
        )
        .agg(F.count("*").alias("active_shops"), F.sum("count").alias("tasks"))
    )
    cohort_age = months_since_install(F.lit(settings.day.replace(day=1)))
    month_spine = (
        cohorts.groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_shops"))
        .withColumn("months_since", explode_range(F.lit(0), cohort_age))
    )
    report = with_totals(month_spine, activity, ["cohort_month", "months_since"])
    return report.withColumn("retention", safe_divide("active_shops", "cohort_shops"))


def cohort_funnel_conversion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how many shops in each install cohort reached or passed each onboarding step."""
    run = Run(spark, data_dir, settings)
    cohorts = assign_install_cohorts(run.read(INSTALLS), settings)
    conversion = compute_funnel_conversion(
        cohorts, run.read(EVENTS), run.read(FUNNEL_STEPS)
    )
    return run.publish("cohort_funnel_conversion", conversion)


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the share of each install cohort that runs workflows in each month since install."""
    run = Run(spark, data_dir, settings)
    cohorts = assign_install_cohorts(run.read(INSTALLS), settings)
    return run.publish(
        "cohort_retention", compute_retention(cohorts, run.read(TASKS), settings)
    )
