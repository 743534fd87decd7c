"""Revenue trends over time, computed from deduplicated bookings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import round_to_cents, null_to_zero
from tillhouse.functions.times import month_start
from tillhouse.operators.columns import alias_columns, project
from tillhouse.operators.expanding import build_date_spine, explode_range
from tillhouse.operators.joins import with_totals
from tillhouse.relations import Run
from tillhouse.revenue.ledger import (
    ARR_DAYS,
    ARR_FACTOR,
    current_ledger,
    deduplicate_bookings,
)
from tillhouse.settings import DEFAULT_SETTINGS, Settings

DAYS_PER_BILLING_MONTH = 30


def arr_series(ledger: DataFrame) -> DataFrame:
    """Return daily revenue, with ARR and the exact paying shop count over the preceding 30 days.

    Each booking date counts a shop only until its next one, so a shop counts once per window and
    the rolling distinct count becomes a sum. Only daily aggregates are exploded across windows.
    """
    next_day = F.lead("dt").over(Window.partitionBy("uuid").orderBy("dt"))
    daily_totals = (
        deduplicate_bookings(ledger)
        .groupBy("uuid", "dt")
        .agg(F.sum("inc_amount").alias("amount"))
        .withColumn(
            "days_counted", F.least(F.datediff(next_day, "dt"), F.lit(ARR_DAYS))
        )
        .groupBy("dt", "days_counted")
        .agg(F.sum("amount").alias("amount"), F.count("uuid").alias("shops"))
    )
    age = F.col("age")
    aggregates = alias_columns(
        revenue=F.sum(F.when(age == 0, F.col("amount"))),
        arr=ARR_FACTOR * F.sum(F.when(age > 0, F.col("amount"))),
        paying_shops=F.sum(
            F.when(age.between(1, F.col("days_counted")), F.col("shops"))
        ),
    )
    series = (
        daily_totals.withColumn("age", explode_range(F.lit(0), F.lit(ARR_DAYS)))
        .groupBy(F.date_add("dt", age).alias("day"))
        .agg(*aggregates)
    )
    return with_totals(build_date_spine(ledger, "dt", extra_days=1), series, "day")


def revenue_movements(ledger: DataFrame) -> DataFrame:
    """Return shop count, monthly recurring revenue (MRR) and MRR change by month and movement.

    A shop's MRR (``level``) is its monthly plan revenue on the month's last booking date. Each
    month is compared with the previous month that has bookings. Only closing days are shuffled.
    """
    closing_days = _collect_closing_days(ledger)
    calendar = F.lit(closing_days).cast("array<date>")
    period = F.col("period")
    mrr = F.col("level")
    prev_mrr = F.col("previous")
    shop_mrr = (
        _get_shop_bookings(ledger, closing_days)
        .groupBy(
            "uuid", F.array_position(calendar, F.col("dt")).cast("int").alias("period")
        )
        .agg(
            round_to_cents(DAYS_PER_BILLING_MONTH * F.sum("daily_plan_revenue")).alias(
                "level"
            )
        )
        .filter(mrr != 0)
    )
    window = Window.partitionBy("uuid").orderBy("period")
    prev_paid_period = F.lag(period).over(window)
    paid_periods = project(
        shop_mrr,
        "period",
        "level",
        previous=null_to_zero(
            F.when(prev_paid_period == period - 1, F.lag(mrr).over(window))
        ),
        is_first=prev_paid_period.isNull(),
        pays_again=F.lead(period).over(window).eqNullSafe(period + 1),
    )
    movement = (
        F.when(F.col("is_first"), "new")
        .when(prev_mrr == 0, "returned")
        .when(mrr > prev_mrr, "grown")
        .when(mrr < prev_mrr, "shrunk")
        .otherwise("steady")
    )
    current_fields = alias_columns(
        period=period, movement=movement, level=mrr, change=mrr - prev_mrr
    )
    churn_fields = alias_columns(
        period=period + 1, movement=F.lit("lost"), level=F.lit(0.0), change=-mrr
    )
    movements = F.array(
        F.struct(*current_fields), F.when(~F.col("pays_again"), F.struct(*churn_fields))
    )
    aggregates = alias_columns(
        shops=F.count("*"),
        level=round_to_cents(F.sum(mrr)),
        change=round_to_cents(F.sum("change")),
    )
    return (
        paid_periods.select(F.inline(movements))
        .filter(period.between(2, len(closing_days)))
        .groupBy(month_start(F.get(calendar, period - 1)).alias("month"), "movement")
        .agg(*aggregates)
    )


def daily_arr_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report revenue, ARR and paying shop count for every day of the ledger."""
    run = Run(spark, data_dir, settings)
    return run.publish("daily_arr_series", arr_series(current_ledger(run)))


def monthly_revenue_movements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down each month's MRR change into new, reactivation, expansion, contraction and churn."""
    run = Run(spark, data_dir, settings)
    return run.publish(
        "monthly_revenue_movements", revenue_movements(current_ledger(run))
    )


def _get_shop_bookings(ledger: DataFrame, days: list[date]) -> DataFrame:
    return deduplicate_bookings(ledger.filter(F.col("dt").isin(days))).filter(
        F.isnotnull("uuid")
    )


def _collect_closing_days(ledger: DataFrame) -> list[date]:
    """Return the last date in each month that has a shop booking after deduplication.

    Only distinct dates are collected to the driver, so memory use is bounded by the date range.
    """

    def collect_days(df: DataFrame) -> set[date]:
        return {day for (day,) in df.select("dt").distinct().collect()}

    candidates = collect_days(ledger.filter(F.isnotnull("uuid")))
    while True:
        last_days = list(
            {day.replace(day=1): day for day in sorted(candidates)}.values()
        )
        duplicate_only_days = set(last_days) - collect_days(
            _get_shop_bookings(ledger, last_days)
        )
        if not duplicate_only_days:
            return last_days
        candidates -= duplicate_only_days
