"""Helpers for running NumPy code over a text column, to derive a new column or aggregate a sum."""

from __future__ import annotations

import operator
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.words import PIECE_BYTES, pieces

# Each task holds several copies of a batch (64 MB by default), in the JVM and in Python.
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * PIECE_BYTES


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session, unless one is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def broadcast_value(spark: SparkSession, value: object) -> Callable:
    """Broadcast a bounded-size value along with its code, and return a loader for tasks to call."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(broadcast.value)


def map_text_batches(
    df: DataFrame,
    text_col: str,
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
) -> Column:
    """Return a column computed by applying ``batch_fn`` to batches of texts."""
    limit_arrow_batch_size(df.sparkSession)
    load_fn = broadcast_value(df.sparkSession, batch_fn)

    @F.arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = load_fn()
        for texts in batches:
            yield pa.concat_arrays([compute(chunk) for chunk in pieces(texts)])

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF a second time.
    return apply.asNondeterministic()(F.make_valid_utf8(text_col))


def sum_over_texts(
    df: DataFrame,
    text_col: str,
    accumulate_fn: Callable[[np.ndarray, pa.Array], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Build one array per partition with ``accumulate_fn``, then sum them by tree aggregation."""
    limit_arrow_batch_size(df.sparkSession)
    load_fn = broadcast_value(df.sparkSession, accumulate_fn)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulate, total = load_fn(), np.zeros(shape)
        for batch in batches:
            for texts in pieces(batch.column(0)):
                accumulate(total, texts)
        if total.any():
            yield pa.record_batch({"total": [total.tobytes()]})

    totals = df.select(F.make_valid_utf8(text_col).alias("text")).mapInArrow(
        sum_partition, "total binary"
    )
    arrays = totals.rdd.map(lambda row: np.frombuffer(row.total).reshape(shape))
    return np.zeros(shape) + arrays.treeAggregate(
        0.0, operator.add, operator.add, depth=3
    )
