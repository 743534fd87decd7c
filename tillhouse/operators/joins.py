"""Many-to-one joins that handle skewed join keys.

No broadcast hints are used: Spark broadcasts a side automatically if its measured size is below
the threshold. Above it, adaptive query execution (AQE) splits skewed partitions across tasks, but
only if both sides of the join read directly from a shuffle. A side that was just grouped by the
join key does not, so a hot key would go to a single task. These joins use null-safe equality,
which hashes the keys differently and forces the required shuffle on the small side.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one row per key. Null keys never match."""
    key_aliases = {key: f"_other_{key}" for key in _as_list(keys)}
    keys_not_null = reduce(operator.and_, map(F.isnotnull, key_aliases))
    if how in ("inner", "left_semi"):
        rows = rows.filter(keys_not_null)
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = rows.join(
        lookup.filter(keys_not_null).withColumnsRenamed(key_aliases), conditions, how
    )
    return joined.drop(*key_aliases.values())


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so that neither side is broadcast through the driver.

    Spark estimates stored data from compressed file sizes and ignores rows added by generators,
    so it can mistake millions of IDs for a small table. Skew handling works as in any other join.
    """
    return df.hint("merge")


def semi_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return join_lookup(rows, other.select(key), key, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is non-null and not in ``other``. Nulls in ``other`` are ignored."""
    return join_lookup(
        rows.filter(F.col(key).isNotNull()), other.select(key), key, "left_anti"
    )


def with_match_flag(
    rows: DataFrame, other: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``other``."""
    flagged_keys = other.select(key).distinct().withColumn(flag_column, F.lit(True))
    return join_lookup(rows, flagged_keys, key).withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def with_totals(rows: DataFrame, totals: DataFrame, keys: str | list[str]) -> DataFrame:
    """Left join aggregates one-to-one, filling null numerics with 0 and null booleans with false."""
    key_names = _as_list(keys)
    defaults = {
        field.name: False if isinstance(field.dataType, BooleanType) else 0
        for field in totals.schema
        if field.name not in key_names
        and isinstance(field.dataType, BooleanType | NumericType)
    }
    return rows.join(totals, keys, "left").fillna(defaults)


def _as_list(keys: str | list[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else keys
