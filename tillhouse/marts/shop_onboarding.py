"""Onboarding funnel and activation metrics per shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.flags import null_to_false
from tillhouse.functions.text import concat_pair
from tillhouse.functions.times import days_crossed, hours_crossed, to_local
from tillhouse.operators.columns import project
from tillhouse.operators.picking import first_per_key
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.lookups import FUNNEL_STEPS
from tillhouse.sources.tables import EVENTS, PROFILES
from tillhouse.staging.shops import STG_SHOPS
from tillhouse.staging.suite_users import get_activation_dates

# Minimum funnel step at which each flag is true.
FUNNEL_MILESTONES = {
    "has_a_workflow": 3,
    "has_saved_a_workflow": 4,
    "has_enabled_a_workflow": 6,
}

# Activation is not a tracked event, but is reported as an extra step at the end of the funnel.
ACTIVATED_STEP_NAME = "7-Activated"


def match_funnel_steps(events: DataFrame, funnel_steps: DataFrame) -> DataFrame:
    """Return one row per event and matching onboarding step, with the step's order and name."""
    steps = funnel_steps.filter(F.isnotnull("step_order"))
    steps = steps.select("event", "source", "step_order", "step_name", "line_no")
    return events.join(steps, ["event", "source"])


def achieved_steps(
    shops: DataFrame, events: DataFrame, funnel_steps: DataFrame, settings: Settings
) -> DataFrame:
    """Return when each user first completed each funnel step. All staged shops count as 'installed'."""
    tracked_events = (
        events.join(funnel_steps, ["event", "source"], "left_semi")
        .groupBy(F.col("user_id").alias("shop_subdomain"), "event", "source")
        .agg(to_local(F.min("ts"), settings.time_zone).alias("achieved_at_pt"))
    )
    install_events = project(
        shops,
        "shop_subdomain",
        event=F.lit("installed"),
        source=F.lit("install"),
        achieved_at_pt="first_installed_at_pt",
    )
    return match_funnel_steps(tracked_events.unionByName(install_events), funnel_steps)


def with_activation(shops: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add activation status and days to activation from install and from the launch session.

    To match the existing report, ``launch_session_date`` is only set for shops with no other note
    types. ``latest_launch_date`` is the same date without that restriction.
    """
    is_activated = F.isnotnull("activation_date_pt")
    launch_date = F.when(~F.col("has_other_notes"), F.col("latest_launch_date"))
    return shops.join(
        get_activation_dates(profiles), "shop_subdomain", "left"
    ).withColumns(
        {
            "is_activated": is_activated,
            "funnel_phase": F.when(is_activated, "activated").otherwise("onboarding"),
            "days_to_activation": days_crossed(
                "first_installed_at_pt", "activation_date_pt"
            ),
            "launch_session_date": launch_date,
            "has_had_launch_session": launch_date.isNotNull(),
            "days_from_launch_to_activation": days_crossed(
                launch_date, "activation_date_pt"
            ),
        }
    )


def with_funnel_progress(shops: DataFrame, achieved: DataFrame) -> DataFrame:
    """Add each shop's highest step in ``achieved_steps`` to the output of ``with_activation``.

    Steps may be skipped. If several events map to the same step, the earliest is used.
    """
    order_by = [
        F.desc("step_order"),
        F.asc_nulls_last("achieved_at_pt"),
        "event",
        "line_no",
    ]
    max_steps = project(
        first_per_key(achieved, ["shop_subdomain"], order_by),
        "shop_subdomain",
        max_funnel_step="step_order",
        max_funnel_step_name=concat_pair(
            F.col("step_order").cast("string"), "step_name", "-"
        ),
        max_funnel_step_achieved_at_pt="achieved_at_pt",
    )
    step = F.col("max_funnel_step")
    step_name = F.col("max_funnel_step_name")
    return shops.join(max_steps, "shop_subdomain", "left").withColumns(
        {
            "max_funnel_step_name": F.when(
                F.col("is_activated"), ACTIVATED_STEP_NAME
            ).otherwise(step_name)
        }
        | {
            flag: null_to_false(step >= min_step)
            for flag, min_step in FUNNEL_MILESTONES.items()
        }
    )


def shop_activation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish each shop's activation status, days to activation and launch session metrics."""
    run = Run(spark, data_dir, settings)
    activation = with_activation(run.read(STG_SHOPS), run.read(PROFILES)).select(
        "shop_subdomain",
        "activation_date_pt",
        "is_activated",
        "funnel_phase",
        "days_to_activation",
        "latest_launch_date",
        "launch_session_date",
        "has_had_launch_session",
        "days_from_launch_to_activation",
    )
    return run.publish("shop_activation", activation)


def shop_funnel_steps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish when each shop first completed each onboarding step, for drop-off analysis."""
    run = Run(spark, data_dir, settings)
    shops = run.read(STG_SHOPS).select("shop_subdomain", "first_installed_at_pt")
    achieved = achieved_steps(shops, run.read(EVENTS), run.read(FUNNEL_STEPS), settings)
    steps = project(
        achieved.join(shops, "shop_subdomain"),
        "shop_subdomain",
        "step_order",
        "step_name",
        "event",
        "source",
        "achieved_at_pt",
        hours_since_install=hours_crossed("first_installed_at_pt", "achieved_at_pt"),
    )
    return run.publish("shop_funnel_steps", steps)


def shop_funnel_progress(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the highest onboarding step each shop has reached."""
    run = Run(spark, data_dir, settings)
    shops = run.read(STG_SHOPS)
    achieved = achieved_steps(shops, run.read(EVENTS), run.read(FUNNEL_STEPS), settings)
    progress = with_funnel_progress(
        with_activation(shops, run.read(PROFILES)), achieved
    ).select(
        "shop_subdomain",
        "max_funnel_step",
        "max_funnel_step_name",
        "max_funnel_step_achieved_at_pt",
        *FUNNEL_MILESTONES,
    )
    return run.publish("shop_funnel_progress", progress)
