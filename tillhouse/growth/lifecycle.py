"""Install sessions, churn and installed base, derived from the lifecycle event feed."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions import documents, times
from tillhouse.functions.numbers import null_to_zero, parse_rounded
from tillhouse.operators.columns import project
from tillhouse.operators.expanding import explode_range
from tillhouse.operators.joins import join_lookup, with_totals
from tillhouse.operators.ordered import match_next_end
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, MAIN_APP, Settings
from tillhouse.sources.lookups import STAFF, exclude_staff_shops
from tillhouse.sources.tables import EVENTS, INSTALLS

# The lifecycle feed is complete from this date onward.
TRACKING_START = date(2023, 7, 1)


def get_lifecycle_events(events: DataFrame) -> DataFrame:
    """Return install and uninstall events, flagged as ``is_start`` and ``is_end`` respectively."""
    event = F.col("event")
    lifecycle_events = events.filter(
        (F.col("source") == "lifecycle") & event.isin("install", "uninstall")
    )
    return project(
        lifecycle_events.filter(F.isnotnull("user_id") & F.isnotnull("handle")),
        "user_id",
        "handle",
        "ts",
        is_start=event == "install",
        is_end=event == "uninstall",
    )


def build_install_sessions(events: DataFrame, staff: DataFrame) -> DataFrame:
    """Pair each distinct main app install with the next uninstall, which installs may share."""
    lifecycle_events = get_lifecycle_events(events).filter(F.col("handle") == MAIN_APP)
    installs = match_next_end(lifecycle_events, ["user_id"]).filter("is_start")
    sessions = project(
        installs, uuid="user_id", installed_on="ts", uninstalled_on="next_end"
    )
    return exclude_staff_shops(sessions, staff)


def compute_churn_by_session(sessions: DataFrame, installs: DataFrame) -> DataFrame:
    """Count churned users and churned paying customers for each closed session.

    Events have no install ID, so sessions are joined to install records on shop and calendar
    minute. An unmatched session counts as one non-paying user.
    """
    price = parse_rounded(documents.field(F.col("billing"), "plan_price"), 2)
    install_counts = installs.groupBy(
        "uuid", times.epoch_minute("_created_at").alias("minute")
    ).agg(F.count("*").alias("records"), F.count_if(price > 0).alias("paying"))
    closed_sessions = sessions.filter(F.isnotnull("uninstalled_on"))
    closed_sessions = closed_sessions.withColumn(
        "minute", times.epoch_minute("installed_on")
    )
    return project(
        join_lookup(closed_sessions, install_counts, ["uuid", "minute"]),
        "uninstalled_on",
        churned_users=F.coalesce("records", F.lit(1)),
        churned_customers=null_to_zero("paying"),
    )


def compute_installed_base(
    events: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the end-of-day installed base and the shops gained and lost, per app and UTC day.

    Uses a running sum of state changes over a date spine, so the cost scales with the number of
    events rather than shops times days. Uninstalls take precedence on timestamp ties.
    """
    lifecycle_events = get_lifecycle_events(events)
    last_install, last_uninstall = (
        F.max(F.when(F.col(c), F.col("ts"))) for c in ("is_start", "is_end")
    )
    is_installed = (
        (last_uninstall.isNull() | (last_install > last_uninstall))
        .eqNullSafe(True)
        .cast("int")
    )
    window = Window.partitionBy("handle", "user_id").orderBy("day")
    was_installed = F.lag("has_app", default=0).over(window)
    # Changes before first_day only set the baseline, so roll them up into the day before it.
    baseline_day = F.lit(first_day - timedelta(days=1))
    changes = (
        lifecycle_events.groupBy("handle", "user_id", F.to_date("ts").alias("day"))
        .agg(is_installed.alias("has_app"))
        .withColumn("change", F.col("has_app") - was_installed)
        .groupBy("handle", F.greatest("day", baseline_day).alias("day"))
        .agg(
            F.count_if(F.col("change") > 0).alias("gained"),
            F.count_if(F.col("change") < 0).alias("lost"),
        )
    )
    apps = lifecycle_events.select("handle").distinct()
    date_spine = apps.withColumn("day", explode_range(baseline_day, F.lit(last_day)))
    running_total = F.sum(F.col("gained") - F.col("lost")).over(
        Window.partitionBy("handle").orderBy("day")
    )
    return (
        with_totals(date_spine, changes, ["handle", "day"])
        .select(
            "handle", "day", running_total.alias("installed_shops"), "gained", "lost"
        )
        .filter(F.col("day") > baseline_day)
    )


def install_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report install sessions and their durations, measuring open sessions up to ``as_of``."""
    run = Run(spark, data_dir, settings)
    session_end = F.coalesce("uninstalled_on", times.timestamp(settings.as_of))
    sessions = build_install_sessions(run.read(EVENTS), run.read(STAFF)).withColumns(
        {
            "duration_days": times.days_crossed("installed_on", session_end),
            "duration_hours": times.hours_crossed("installed_on", session_end),
        }
    )
    return run.publish("install_sessions", sessions)


def weekly_churn(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count churned users and churned paying customers per UTC week."""
    run = Run(spark, data_dir, settings)
    churn = (
        compute_churn_by_session(
            build_install_sessions(run.read(EVENTS), run.read(STAFF)),
            run.read(INSTALLS),
        )
        .groupBy(times.week_start("uninstalled_on").alias("week_start"))
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("churned_users", "churned_customers")
            ]
        )
    )
    return run.publish("weekly_churn", churn)


def daily_installed_base(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    first_day: date = TRACKING_START,
) -> DataFrame:
    """Report each app's daily installed base, with the number of shops gained and lost."""
    run = Run(spark, data_dir, settings)
    installed_base = compute_installed_base(run.read(EVENTS), first_day, settings.day)
    return run.publish("daily_installed_base", installed_base)
