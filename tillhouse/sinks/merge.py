"""Upserts into a stored table, at a cost that scales with the changed keys, not the table size."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.spreading import shuffle_partitions
from tillhouse.sinks.ranges import RangePartitionedTable
from tillhouse.sinks.scratch import cached
from tillhouse.sinks.table import CommitMetadata, Table

# Keys are ids, subdomains and dates, so a broadcast at this threshold is tens of megabytes.
BROADCAST_KEYS = 500_000
ROWS_PER_FILE = 2_000_000


def merge_into(
    table: RangePartitionedTable,
    changes: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    notes: CommitMetadata | None = None,
) -> None:
    """Upsert ``changes`` into a table, rewriting only the affected key ranges.

    ``combine`` reduces rows with the table's schema to one per key. It is applied first to the
    changes, then to the union of that result and the stored rows with the same keys, so it must be
    associative and commutative. Other rows in a range are copied without a shuffle, unless the
    range is being split or compacted.
    """
    with cached(combine(changes)) as updates:
        change_counts = dict(updates.groupBy(table.partition_name()).count().collect())
        with table.with_room_for(updates, change_counts) as to_rebuild:
            if not table.exists:
                table.replace(
                    repartition_for_write(table, updates, keys, table.range_rows), notes
                )
                return
            matched, unchanged = split_by_keys(
                table.read(change_counts.keys() - to_rebuild),
                updates.select(*keys),
                sum(change_counts.values()),
            )
            merged = combine(
                updates.unionByName(matched).unionByName(table.read(to_rebuild))
            )
            merged = repartition_for_write(table, merged, keys, table.range_rows)
            table.replace_partitions(
                change_counts, unchanged.unionByName(merged), notes
            )


def split_by_keys(
    target: DataFrame, keys: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``target`` into rows that match ``keys`` and rows that do not.

    ``count`` is the number of keys. A backlog too large to broadcast justifies a shuffle join.
    """
    join_keys = keys.toDF(*(f"_other_{name}" for name in keys.columns))
    join_keys = F.broadcast(join_keys) if count <= BROADCAST_KEYS else join_keys
    join_on = [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in keys.columns]
    return target.join(join_keys, join_on, "left_semi"), target.join(
        join_keys, join_on, "left_anti"
    )


def repartition_for_write(
    table: Table, rows: DataFrame, keys: Sequence[str], max_partition_rows: int
) -> DataFrame:
    """Repartition by table partition and key hash, with enough files for ``max_partition_rows``."""
    file_bucket = F.pmod(
        F.hash(*keys), max(1, math.ceil(max_partition_rows / ROWS_PER_FILE))
    )
    return rows.repartition(
        shuffle_partitions(rows.sparkSession), table.partition_name(), file_bucket
    )
