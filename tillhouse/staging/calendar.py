"""A date spine for reporting tools to join against, so that days with no activity still appear."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.relations import Model
from tillhouse.settings import Settings

FIRST_DAY = date(2000, 1, 1)


def list_days(spark: SparkSession, settings: Settings) -> DataFrame:
    """Generate one row per day from 2000 through the end of the year after the run date."""
    num_days = (date(settings.day.year + 2, 1, 1) - FIRST_DAY).days
    offsets = spark.range(num_days, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(FIRST_DAY), F.col("id").cast("int")).alias("date_day")
    )


CALENDAR = Model("calendar_days", list_days)
