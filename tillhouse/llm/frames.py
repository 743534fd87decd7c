"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import disable_broadcast
from tillhouse.sinks.scratch import materialize_with_metrics

# Rows of ids and digests are under 100 bytes, so this keeps a broadcast under 50 MB.
BROADCAST_ROWS = 500_000


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def prepare_join_side(lookup: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Materialize a narrow lookup table for a join against full texts, and broadcast it if small.

    Adaptive query execution would only choose a broadcast after shuffling the texts. Above
    ``BROADCAST_ROWS``, a shuffle join is used. Each row counts as ``weight`` rows toward the limit.
    """
    materialized, metrics = materialize_with_metrics(lookup, n=F.sum(F.lit(weight)))
    return (
        F.broadcast(materialized)
        if (metrics["n"] or 0) <= BROADCAST_ROWS
        else disable_broadcast(materialized)
    )


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` without name collisions."""
    aliased = (column.alias(name) for name, column in temp_columns.items())
    return rows.select(F.struct("*").alias("row"), *aliased)


def unpack_columns(rows: DataFrame, **output_columns: Column) -> DataFrame:
    """Reverse ``pack_columns`` and add ``output_columns``, replacing columns of the same name."""
    row = F.col("row")
    for name, column in output_columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")
