"""Top-N row selection per group.

Spark plans a filter on a small row number as a window group limit before the shuffle. Each task
emits at most N rows per key regardless of its input size, so a hot key never overloads one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION = "_position"


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_column``.

    ``order_by`` should end in a unique column; otherwise ties are broken arbitrarily.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def nth_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the ``n``-th row per key, omitting keys with fewer than ``n`` rows."""
    top_rows = top_per_key(df, keys, order_by, n, _POSITION)
    return top_rows.filter(F.col(_POSITION) == n).drop(_POSITION)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Use a descending order to get the latest."""
    return nth_per_key(df, keys, order_by, 1)
