"""Audit reports that detect errors in the ledger and charges without modifying either."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.flags import null_to_false
from tillhouse.functions.numbers import round_to_cents, null_to_zero
from tillhouse.operators.columns import alias_columns, project, union_by_name
from tillhouse.relations import Run
from tillhouse.revenue.ledger import current_ledger
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import CHARGES


def find_gaps(ledger: DataFrame) -> DataFrame:
    """Return each account's maximal date ranges of 'missing' or 'repeated' bookings.

    Rows are pre-aggregated by account and day, so a window holds at most one row per day. Gaps
    are derived from the date of the next booking, without generating a row per missing day.
    """
    day, surplus = F.col("dt"), F.col("count") - 1
    window = Window.partitionBy("user_id").orderBy("dt")
    continues_range = null_to_false(
        (F.lag(day).over(window) == day - 1) & (F.lag(surplus).over(window) > 0)
    )
    daily_counts = project(
        ledger.groupBy("user_id", "dt")
        .count()
        .withColumn("continues", continues_range),
        "user_id",
        "dt",
        "count",
        next_day=F.lead(day).over(window),
        stretch_start=F.max(F.when(~F.col("continues"), day)).over(window),
    )
    repeated = alias_columns(
        problem=F.lit("repeated"), start="stretch_start", end=day, surplus=surplus
    )
    missing = alias_columns(
        problem=F.lit("missing"),
        start=day + 1,
        end=F.col("next_day") - 1,
        surplus=F.lit(0),
    )
    problems = F.array(
        F.when(surplus > 0, F.struct(*repeated)),
        F.when(F.col("next_day") > day + 1, F.struct(*missing)),
    )
    date_ranges = (
        daily_counts.select("user_id", F.inline(problems))
        .filter(F.isnotnull("problem"))
        .groupBy("user_id", "problem", "start")
        .agg(F.max("end").alias("last_day"), F.sum("surplus").alias("surplus_rows"))
    )
    return project(
        date_ranges,
        "user_id",
        first_day="start",
        last_day="last_day",
        problem="problem",
        days=F.datediff("last_day", "start") + 1,
        surplus_rows="surplus_rows",
    )


def reconcile_usage(ledger: DataFrame, charges: DataFrame) -> DataFrame:
    """Return booked vs. charged usage mismatches by install and day, in the ledger's date range."""
    date_range = ledger.agg(
        F.struct(F.min("dt").alias("first"), F.max("dt").alias("last"))
    ).scalar()
    charged = project(
        charges, "merchant_id", dt=F.to_date("created_at"), charged="billed_amount"
    )
    charged = charged.filter(
        F.isnotnull("merchant_id")
        & F.col("dt").between(date_range["first"], date_range["last"])
    )
    booked = project(ledger, "dt", merchant_id="user_id", booked="daily_usage_revenue")
    return (
        union_by_name([charged, booked])
        .groupBy("merchant_id", "dt")
        .agg(
            *[
                round_to_cents(null_to_zero(F.sum(name))).alias(name)
                for name in ("charged", "booked")
            ]
        )
        .withColumn("difference", round_to_cents(F.col("booked") - F.col("charged")))
        .filter(F.col("difference") != 0)
    )


def find_duplicate_charges(charges: DataFrame) -> DataFrame:
    """Return one row per positive charge recorded under multiple ids, with the refund due."""
    aggregates = alias_columns(
        first_charge_id=F.min("_id"),
        copies=F.count("*"),
        overcharged=round_to_cents(F.col("billed_amount") * (F.count("*") - 1)),
    )
    return (
        charges.filter(F.col("billed_amount") > 0)
        .groupBy(
            "uuid", "merchant_id", "subscription_id", "created_at", "billed_amount"
        )
        .agg(*aggregates)
        .filter(F.col("copies") > 1)
    )


def duplicate_charges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report usage charges that were billed to a shop more than once."""
    run = Run(spark, data_dir, settings)
    return run.publish("duplicate_charges", find_duplicate_charges(run.read(CHARGES)))


def ledger_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the date ranges in which an install has missing or duplicate bookings."""
    run = Run(spark, data_dir, settings)
    return run.publish("ledger_gaps", find_gaps(current_ledger(run)))


def usage_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare booked usage revenue with the actual charges, per install and day."""
    run = Run(spark, data_dir, settings)
    differences = reconcile_usage(current_ledger(run), run.read(CHARGES))
    return run.publish("usage_reconciliation", differences)
