"""Trial-to-paid conversion rates and initial post-trial revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.documents import may_contain
from tillhouse.functions.numbers import null_to_zero, parse_number
from tillhouse.functions.times import from_epoch_millis, week_start
from tillhouse.operators.columns import alias_columns, project, with_fields
from tillhouse.relations import Run
from tillhouse.revenue.ledger import current_ledger, deduplicate_bookings
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.lookups import STAFF, exclude_staff_shops
from tillhouse.sources.tables import INSTALLS

# Length of the conversion window, which starts the day after a trial ends.
FOLLOW_UP_DAYS = 30


def select_trials(installs: DataFrame) -> DataFrame:
    """Return ``user_id``, ``ends_on`` (UTC date) and ``trial_days`` for installs with a trial."""
    fields = {"trial_ends": "plan.trial_ends", "trial_days": "plan.trial_days"}
    trial_days = parse_number(F.col("trial_days"))
    return project(
        with_fields(
            installs.filter(may_contain(F.col("billing"), "trial_ends")),
            "billing",
            fields,
        ),
        user_id="_id",
        ends_on=F.to_date(from_epoch_millis(F.col("trial_ends"))),
        trial_days=F.when(trial_days % 1 == 0, trial_days.try_cast("bigint")),
    ).filter(F.isnotnull("ends_on"))


def with_post_trial_revenue(
    trials: DataFrame, ledger: DataFrame, window_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Add each trial's ``revenue`` within the conversion window, or null if nothing was paid.

    Trials whose window is not fully covered by the ledger are dropped, as their results would be
    understated. Bookings are deduplicated, and refunds are excluded.
    """
    first_day, last_day = (
        F.lit(day).cast("date") for day in ledger.agg(F.min("dt"), F.max("dt")).first()
    )
    is_covered = (F.datediff(first_day, "ends_on") <= 1) & (
        F.datediff(last_day, "ends_on") >= window_days
    )
    payments = (
        deduplicate_bookings(ledger)
        .filter("inc_amount > 0")
        .select("user_id", "dt", "inc_amount")
    )
    amount_in_window = F.when(
        F.datediff("dt", "ends_on").between(1, window_days), F.col("inc_amount")
    )
    by_trial = (
        trials.filter(is_covered)
        .join(payments, "user_id", "left")
        .groupBy(trials.columns)
    )
    return by_trial.agg(F.sum(amount_in_window).alias("revenue"))


def trial_conversion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report 30-day trial conversion and revenue by trial end week and trial length."""
    run = Run(spark, data_dir, settings)
    trials = select_trials(exclude_staff_shops(run.read(INSTALLS), run.read(STAFF)))
    aggregates = alias_columns(
        trials=F.count("*"),
        converted_trials=F.count("revenue"),
        conversion_rate=F.count("revenue") / F.count("*"),
        revenue=null_to_zero(F.sum("revenue")),
    )
    week = week_start("ends_on").alias("trial_end_week")
    by_week = (
        with_post_trial_revenue(trials, current_ledger(run))
        .groupBy(week, "trial_days")
        .agg(*aggregates)
    )
    return run.publish("trial_conversion", by_week)
