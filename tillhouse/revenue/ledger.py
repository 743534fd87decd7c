"""The revenue ledger: one booking per day for each paying install or custom app."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import round_to_cents, null_to_zero
from tillhouse.functions.times import timestamp
from tillhouse.operators.spreading import count_files
from tillhouse.relations import Run
from tillhouse.sinks.scratch import materialize_with_metrics
from tillhouse.sinks.table import Table, period_partition_expr
from tillhouse.sources.tables import LEDGER

AMOUNT_COLUMNS = ("daily_plan_revenue", "daily_usage_revenue", "inc_amount")
BOOKING_COLUMNS = ("dt", "user_id", "uuid", *AMOUNT_COLUMNS)

# A custom app has no install, so its ``user_id`` is this prefix followed by the shop identifier.
CUSTOM_APP_PREFIX = "custom-app-"

# Number of 30-day periods per year. Converts 30-day revenue to annual recurring revenue (ARR).
ARR_FACTOR = 12.167
ARR_DAYS = 30


def is_custom_app() -> Column:
    """Return whether a ledger row belongs to a custom app."""
    return F.col("user_id").startswith(CUSTOM_APP_PREFIX)


def deduplicate_bookings(ledger: DataFrame) -> DataFrame:
    """Deduplicate the ledger by account and day, keeping the row with the lowest id."""
    first_values = [
        F.min_by(name, "id").alias(name) for name in ("uuid", *AMOUNT_COLUMNS)
    ]
    return ledger.groupBy("user_id", "dt").agg(F.min("id").alias("id"), *first_values)


def daily_usage(charges: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Sum charges into ``daily_usage_revenue`` per ``user_id`` and UTC date ``dt``."""
    created_at = F.col("created_at")
    end_exclusive = last_day + timedelta(days=1)
    return (
        charges.filter(
            (created_at >= timestamp(first_day))
            & (created_at < timestamp(end_exclusive))
        )
        .groupBy(
            F.col("merchant_id").alias("user_id"), F.to_date(created_at).alias("dt")
        )
        .agg(round_to_cents(F.sum("billed_amount")).alias("daily_usage_revenue"))
    )


def add_usage_revenue(plans: DataFrame, usage: DataFrame) -> DataFrame:
    """Add usage revenue to plan revenue per account and day, keeping rows with a positive total."""
    return (
        plans.join(usage, ["user_id", "dt"], "left")
        .withColumn("daily_usage_revenue", null_to_zero("daily_usage_revenue"))
        .withColumn(
            "inc_amount", F.col("daily_plan_revenue") + F.col("daily_usage_revenue")
        )
        .filter(F.col("inc_amount") > 0)
        .select(*BOOKING_COLUMNS)
    )


def open_ledger(run: Run) -> Table:
    """Open the day-partitioned ledger table, initializing it from the raw ledger on first use."""
    table = run.target(LEDGER.name, period_partition_expr("dt", "day"))
    if not table.exists:
        raw_ledger = run.read(LEDGER)
        (last_id,) = raw_ledger.agg(null_to_zero(F.max("id"))).first()
        num_partitions = max(
            run.spark.sparkContext.defaultParallelism, count_files(raw_ledger)
        )
        repartitioned = raw_ledger.repartitionByRange(num_partitions, "dt", "id")
        table.replace(repartitioned, {"last_id": last_id})
    return table


def current_ledger(run: Run) -> DataFrame:
    """Return the ledger for reporting: the stored table if it exists, otherwise the raw source."""
    if run.settings.out_dir is not None and (table := run.table(LEDGER.name)).exists:
        return table.read()
    return run.read(LEDGER)


def overwrite_day_partitions(
    table: Table, days: Collection[date], retained_df: DataFrame, new_df: DataFrame
) -> None:
    """Atomically overwrite the partitions for ``days`` with ``retained_df`` and ``new_df``.

    New rows get ids above all existing ones, so the lowest id is always the earliest booking. The
    ids are materialized before the shuffle, since a task retry could assign different ones.
    """
    last_id = table.notes["last_id"]
    with_ids = new_df.withColumn("id", F.monotonically_increasing_id() + (last_id + 1))
    with_ids, metrics = materialize_with_metrics(with_ids, last_id=F.max("id"))
    metadata = {"last_id": metrics["last_id"] or last_id}
    table.replace_partitions(
        days, retained_df.unionByName(with_ids).hint("rebalance", "dt"), metadata
    )
