"""Daily close: write the day's bookings, the dependent merchant facts and the weekly snapshot.

Each step overwrites any earlier output for that day in a single table commit. The close is
therefore idempotent and can be rerun from the start after a failure at any step.
"""

from __future__ import annotations

import calendar
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillhouse.facts.merchants import merchant_facts
from tillhouse.facts.weekly import SNAPSHOT_TABLE, save_snapshot
from tillhouse.operators.columns import alias_columns, union_by_name, tag_rows
from tillhouse.relations import Run
from tillhouse.revenue.booking import book, custom_app_bookings, install_bookings
from tillhouse.revenue.ledger import open_ledger
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.lookups import CUSTOM_APPS, STAFF, exclude_staff_shops
from tillhouse.sources.tables import CHARGES, INSTALLS, LEDGER

CLOSED_TABLES = (LEDGER.name, "merchant_facts", SNAPSHOT_TABLE)


def daily_close(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    closes_week: bool | None = None,
) -> DataFrame:
    """Write the day's bookings, merchant facts and weekly snapshot, and return control totals.

    Unless overridden by ``closes_week``, the snapshot is taken on Mondays in UTC, which start on
    Sunday evening in the business time zone. The totals are read back from the stored tables.
    """
    settings = replace(settings, out_dir=Run(spark, data_dir, settings).out_dir)
    run = Run(spark, data_dir, settings)
    day = settings.day
    installs_df = exclude_staff_shops(run.read(INSTALLS), run.read(STAFF))
    bookings_df = install_bookings(installs_df, run.read(CHARGES), day).unionByName(
        custom_app_bookings(run.read(CUSTOM_APPS), day)
    )
    book(open_ledger(run), day, bookings_df, replacing=F.lit(True))
    facts_df = merchant_facts(spark, data_dir, settings)
    if day.weekday() == calendar.MONDAY if closes_week is None else closes_week:
        save_snapshot(run, facts_df)
    tables = {name: run.table(name) for name in CLOSED_TABLES}
    totals_df = union_by_name(
        tag_rows(control_totals(table.read().drop("id")), table_name=name)
        for name, table in tables.items()
        if table.exists
    )
    return run.publish("daily_close", totals_df)


def control_totals(rows: DataFrame) -> DataFrame:
    """Compute each numeric column's row count, nonzero count (excluding nulls) and sum in one scan."""

    def build_agg_exprs(name: str):
        return alias_columns(
            column_name=F.lit(name),
            row_count=F.count("*"),
            nonzero_count=F.count_if(F.col(name) != 0),
            total=F.sum(name).cast("double"),
        )

    numeric_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    totals_array = F.array(*(F.struct(*build_agg_exprs(name)) for name in numeric_cols))
    return rows.agg(totals_array.alias("totals")).select(F.inline("totals"))
