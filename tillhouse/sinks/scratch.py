"""Materialization and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_OUTPUT_SETTING = "tillhouse.scratch.inOutputFolder"


def set_fallback_scratch_dir(spark: SparkSession, out_dir: str | None) -> None:
    """Use the current job's output directory for scratch data when no other location is set."""
    spark.conf.set(_OUTPUT_SETTING, f"{out_dir}/_scratch" if out_dir else "")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path on storage shared by all executors.

    Prefers the cluster's checkpoint directory, then the job's output directory, then the Spark
    warehouse directory.
    """
    sc, get_conf = spark.sparkContext, spark.conf.get
    base_dir = get_conf(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not (base_dir := base_dir or get_conf(_OUTPUT_SETTING, None)):
        base_dir = f"{get_conf('spark.sql.warehouse.dir')}/_scratch"
        if base_dir.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
    return f"{base_dir.rstrip('/')}/tillhouse-{sc.applicationId}/{uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating their lineage.

    Unlike an RDD checkpoint, Parquet gives downstream steps column pruning and size statistics.
    Filters on the ``partition_by`` column also benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the aggregate metrics in ``totals`` in the same pass."""
    observation = Observation()
    metrics = [expr.alias(name) for name, expr in totals.items()]
    materialized = materialize(rows.observe(observation, *metrics))
    return materialized, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context. Spark recomputes blocks on executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
