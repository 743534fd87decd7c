"""Helpers for partitioning data and choosing job parallelism."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NARROW_ROWS_PER_TASK = 500_000


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sized_for(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a narrow DataFrame based on its approximate ``row_count`` and the available cores.

    Without adaptive partition coalescing, an iterative job over a small input would otherwise
    write one file per shuffle partition on every iteration.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(parallelism, row_count // _NARROW_ROWS_PER_TASK))


def cluster_by_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys`` and sort within each partition.

    Spark samples range boundaries in a separate pass, which would recompute everything since the
    last shuffle. To avoid that, rows are shuffled first, each packed into a cheap-to-copy struct.
    """
    row = F.col("row")
    shuffled_df = df.select(F.struct("*").alias("row")).repartition(
        *(row[key] for key in keys)
    )
    range_keys = {f"key_{i}": row[key] for i, key in enumerate(keys)}
    partitioned_df = shuffled_df.withColumns(range_keys).repartitionByRange(*range_keys)
    return partitioned_df.sortWithinPartitions(*range_keys).select("row.*")


def count_files(df: DataFrame) -> int:
    """Count the input files without fetching potentially a million paths from the JVM."""
    return len(df._jdf.inputFiles())
