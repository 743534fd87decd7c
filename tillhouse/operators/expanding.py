"""Row-generating operators: date spines and row replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.spreading import shuffle_partitions

_VALUES_PER_CHUNK = 10_000


def explode_range(start: Column, end: Column) -> Column:
    """Generate a row for each date or integer, if any, from ``start`` to ``end`` inclusive."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def build_date_spine(
    rows: DataFrame, date_column: str, extra_days: int = 0
) -> DataFrame:
    """Return one ``day`` per date from the earliest to the latest date, plus ``extra_days``."""
    bounds = rows.agg(
        F.min(date_column).alias("first"),
        F.date_add(F.max(date_column), extra_days).alias("last"),
    )
    return bounds.select(explode_range(F.col("first"), F.col("last")).alias("day"))


def repeat_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Replicate each row by the count in column ``copies``, splitting large counts across tasks."""
    count = F.col(copies)
    chunk_starts = F.sequence(F.lit(1), count, F.lit(_VALUES_PER_CHUNK))
    chunks = rows.filter(count > 0).withColumn("_start", F.explode(chunk_starts))
    repartitioned = chunks.repartition(shuffle_partitions(rows.sparkSession))
    chunk_end = F.least(F.col("_start") + (_VALUES_PER_CHUNK - 1), count)
    repeated = repartitioned.withColumn(
        "_copy", explode_range(F.col("_start"), chunk_end)
    )
    return repeated.drop(copies, "_start", "_copy")
