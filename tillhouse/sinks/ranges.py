"""Range-partitioned tables, with one directory per key range that is split when it grows too large.

An upsert rewrites the partitions that contain its keys. With a fixed number of hash buckets, a few
dozen keys would rewrite the whole table. A range has a bounded row count, so the cost per key is
independent of the table size. Monotonically increasing keys, such as ids and dates, are cheaper
still, since all recent keys fall in the last range.

Each directory is named after the lower bound of its range. There is no separate index.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.binding import let
from tillhouse.operators.columns import project
from tillhouse.operators.ordered import number_rows
from tillhouse.sinks.scratch import materialize
from tillhouse.sinks.table import Table

# Every upsert adds a file to each affected range. A range is compacted when it reaches this limit.
MAX_FILES_PER_RANGE = 8

_FIRST_RANGE_NAME = "from-"
_SAMPLES_PER_RANGE = 100


class RangePartitionedTable(Table):
    """A table upserted by ``keys`` and partitioned into ranges of up to about ``range_rows`` rows.

    Rows are clustered by the first key. Opening the table completes any interrupted commit, so only
    the writing job should use this class; readers should open it as a ``Table``.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], range_rows: int
    ) -> None:
        if range_rows < 2:
            raise ValueError("a range must hold at least two rows")
        super().__init__(spark, path, _position(keys))
        self.range_rows = range_rows
        self._new_ranges: list[str] = []
        self.finish_swap()

    def partition_name(self) -> Column:
        """Return an expression for the last range that starts at or before a row's key."""
        existing_ranges = (entry.partition("=")[2] for entry in self._folder.names())
        ranges = sorted({_FIRST_RANGE_NAME, *existing_ranges, *self._new_ranges})
        return _find_range_name(ranges, super().partition_name())

    @contextmanager
    def with_room_for(
        self, changes: DataFrame, change_counts: Mapping[str, int]
    ) -> Iterator[set[str]]:
        """Split the ranges that ``changes`` could overflow, for a write made inside the block.

        ``change_counts`` maps each affected range to its number of changed rows, and the write must
        replace all of those ranges. Yields the ones to rebuild in full, to split or compact them.
        """
        row_counts = Counter(change_counts)
        file_counts = Counter()
        if self.exists:
            # This reads only the Parquet footers, not any column data.
            for path, rows in (
                self.read(change_counts)
                .groupBy("_metadata.file_path")
                .count()
                .collect()
            ):
                name = path.split("/")[-2].partition("=")[2]
                row_counts[name] += rows
                file_counts[name] += 1
        oversized = {
            name: count for name, count in row_counts.items() if count > self.range_rows
        }
        if oversized:
            rows = changes.unionByName(self.read(oversized)) if self.exists else changes
            self._new_ranges = self._cuts(rows, oversized)
        try:
            yield {
                *oversized,
                *(
                    name
                    for name in file_counts
                    if file_counts[name] >= MAX_FILES_PER_RANGE
                ),
            }
        finally:
            self._new_ranges = []

    def _cuts(self, rows: DataFrame, row_counts: Mapping[str, int]) -> list[str]:
        """Sample the keys to find boundaries that split the given ranges into half-full ones."""
        target_rows = self.range_rows // 2
        sample_interval = max(1, target_rows // _SAMPLES_PER_RANGE)
        positions = project(
            rows, name=self.partition_name(), position=super().partition_name()
        )
        sample = materialize(
            positions.filter(
                F.pmod(F.hash("position"), sample_interval) == 0
            ).distinct()
        )
        numbered = number_rows(sample, ["name"], [F.col("position")], "number")
        split_index = (F.col("number") - 1) / (target_rows // sample_interval)
        bounds = (
            project(numbered, "name", "position", part=split_index)
            .filter("part % 1 = 0")
            .collect()
        )
        return [
            row.position
            for row in bounds
            if 0 < row.part < row_counts.get(row.name, 0) // target_rows
        ]


def _position(keys: Sequence[str]) -> str:
    """Build SQL that encodes a key as a directory name: a sanitized prefix and a full-key hash."""
    key_sql = f"concat_ws('-', {', '.join(f'cast({key} as string)' for key in keys)})"
    prefix = f"regexp_replace(left({key_sql}, 48), '[^A-Za-z0-9]', '-')"
    return f"lower(concat('{_FIRST_RANGE_NAME}', {prefix}, '-', hex(xxhash64({', '.join(keys)}))))"


def _find_range_name(names: Sequence[str], value: Column) -> Column:
    """Binary search sorted ``names`` for the last one <= ``value``, defaulting to the first."""
    bounds = F.split(F.lit("/".join(names)), "/")
    steps = F.lit([2**bit for bit in reversed(range(len(names).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, index + step) <= target, index + step
            ).otherwise(index)

        return F.get(bounds, F.aggregate(steps, F.lit(0), advance))

    return let(value, binary_search)
