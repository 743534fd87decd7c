"""Tables stored as plain Parquet directories, with crash-safe commits.

Spark's overwrite mode deletes the old files before the new ones are committed, and cannot read from
the table it replaces. Data is therefore staged in ``_work/<table>`` next to the table and swapped
in by renaming. Replaced files are moved to ``_replaced/<table>``. A marker file exists while the
swap is in progress, so that the next run can complete an interrupted swap.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Mapping
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sinks.folder import Folder

log = logging.getLogger(__name__)

CommitMetadata = Mapping[str, Any]
Partitions = Collection[str | date]

_PARTITION_COLUMN = "partition"
# Holds commit metadata and partitioning. Only written for tables that later runs build on.
_STATE_FILE = "_state.json"
_SWAP_MARKER_FILE = "swap.json"


def period_partition_expr(column: str, period: str) -> str:
    """Build SQL that truncates ``column`` to the start date of its 'day', 'week' or 'month'."""
    if period not in ("day", "week", "month"):
        raise ValueError(f"cannot partition by {period!r}")
    date_sql = f"cast({column} as date)"
    return date_sql if period == "day" else f"trunc({date_sql}, '{period}')"


class Table:
    """A Parquet table that may not exist yet. Supports only one writer at a time.

    ``partition_by`` is a SQL expression, such as one from ``period_partition_expr``. It applies
    only to a new table; later writes use the stored partitioning. ``notes`` is metadata committed
    atomically with a write, which jobs use to track their progress.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        parent, name = path.rsplit("/", 1)
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self._work = Folder(spark, f"{parent}/_work/{name}")
        self._replaced = f"{parent}/_replaced/{name}"
        self._own_entries: set[str] = set()
        self._swap = self._work.read_json(_SWAP_MARKER_FILE)
        self._state = (
            self._swap["state"] if self._swap else self._folder.read_json(_STATE_FILE)
        )
        self._partition_by = self._state.get("partition_by", partition_by)

    @property
    def exists(self) -> bool:
        return bool(self._state or self._folder.names())

    @property
    def notes(self) -> CommitMetadata:
        return self._state.get("notes", {})

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table or the given partitions. The DataFrame is valid until the next write."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        if not self._state:
            return self.spark.read.parquet(self.path)
        rows = self.spark.read.schema(self._schema).parquet(*self._paths(partitions))
        return rows.drop(_PARTITION_COLUMN) if self._partition_by else rows

    def partition_name(self) -> Column:
        """Return an expression for each row's partition value in a partitioned table."""
        return F.coalesce(F.expr(self._partition_by).cast("string"), F.lit("none"))

    def replace(
        self, rows: DataFrame, notes: CommitMetadata | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        self._write(rows, None, notes or {})
        return self.read()

    def append(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append ``rows`` to an unpartitioned table without rewriting existing data."""
        if self._partition_by:
            raise ValueError(f"{self.path} is changed by replacing its partitions")
        self.replace_partitions([], rows, notes)

    def replace_partitions(
        self,
        partitions: Partitions,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the given partitions, and any others present in ``rows``, with ``rows``.

        Rows are not shuffled here, so each task writes one file per table partition it holds.
        """
        if self.exists:
            schema = self.read([]).schema
            if set(rows.columns) != set(schema.names):
                raise ValueError(f"{self.path} has the columns {schema.names}")
            rows = rows.to(schema)
        self._write(
            rows, _partition_dir_names(partitions), {**self.notes, **(notes or {})}
        )

    def finish_swap(self) -> None:
        """Complete the pending swap, if any. Idempotent, so it can resume a partial swap."""
        if not self._swap:
            return
        staging_dir, backup_dir = self._swap_folders()
        self._folder.move(self._still_to_replace(), backup_dir)
        staging_dir.move(staging_dir.names(markers=True), self._folder)
        self._work.move([_SWAP_MARKER_FILE], staging_dir)
        self._swap = {}

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._state["schema"]).toNullable()

    def _swap_folders(self) -> tuple[Folder, Folder]:
        paths = (
            f"{folder}/{self._swap['change']}"
            for folder in (self._work.path, self._replaced)
        )
        return tuple(Folder(self.spark, path) for path in paths)

    def _still_to_replace(self) -> set[str]:
        return set(self._swap["replaces"]) - set(
            self._swap_folders()[1].names(markers=True)
        )

    def _paths(self, partitions: Partitions | None) -> list[str]:
        """Resolve data paths without completing a pending swap, as its writer may be running."""
        if partitions is None and not self._swap:
            return [self.path]
        locations = dict.fromkeys(self._folder.names(), self.path)
        if self._swap:
            staging_dir, _ = self._swap_folders()
            locations = dict.fromkeys(
                locations.keys() - self._still_to_replace(), self.path
            )
            locations |= dict.fromkeys(staging_dir.names(), staging_dir.path)
        selected = (
            locations.keys()
            if partitions is None
            else locations.keys() & _partition_dir_names(partitions)
        )
        return [f"{locations[name]}/{name}" for name in sorted(selected)]

    def _write(
        self, rows: DataFrame, to_drop: set[str] | None, notes: CommitMetadata
    ) -> None:
        """Stage and commit ``rows``, replacing the ``to_drop`` directory entries (all if None)."""
        self.finish_swap()
        commit_id = uuid4().hex
        staging_dir = Folder(self.spark, f"{self._work.path}/{commit_id}")
        if self._partition_by:
            with_partition = rows.withColumn(_PARTITION_COLUMN, self.partition_name())
            with_partition.write.partitionBy(_PARTITION_COLUMN).parquet(
                staging_dir.path
            )
        else:
            rows.write.parquet(staging_dir.path)
        schema = rows.schema.jsonValue()
        state = {
            "notes": dict(notes),
            "partition_by": self._partition_by,
            "schema": schema,
        }
        if notes or self._partition_by:
            staging_dir.add_text(_STATE_FILE, json.dumps(state))

        new_entries = set(staging_dir.names(markers=True))
        if self._folder.exists():
            to_drop = (
                {*self._folder.names(), _STATE_FILE} if to_drop is None else to_drop
            )
            old_entries = (to_drop | new_entries).intersection(
                self._folder.names(markers=True)
            )
            self._swap_in(
                {"change": commit_id, "replaces": sorted(old_entries), "state": state}
            )
        else:
            staging_dir.rename(self._folder)
        self._state = state
        self._own_entries |= new_entries
        log.info("stored %s %s", self.path, dict(notes) or "")

    def _swap_in(self, swap: dict[str, Any]) -> None:
        self._work.add_text(_SWAP_MARKER_FILE, json.dumps(swap))
        self._swap, self._state = swap, swap["state"]
        staging_dir, backup_dir = self._swap_folders()
        self.finish_swap()
        staging_dir.delete()
        # Avoid keeping a backup per micro-batch, but never delete data written by an earlier run.
        if swap["replaces"] and self._own_entries.issuperset(swap["replaces"]):
            backup_dir.delete()


def attach(spark: SparkSession, out_dir: str) -> list[str]:
    """Register each table in ``out_dir`` as a temporary view and return the view names."""
    tables = {
        name: Table(spark, f"{out_dir}/{name}")
        for name in Folder(spark, out_dir).names()
    }
    names = [name for name, table in tables.items() if table.exists]
    for name in names:
        tables[name].read().createOrReplaceTempView(name)
    return names


def _partition_dir_names(partitions: Partitions) -> set[str]:
    return {f"{_PARTITION_COLUMN}={partition}" for partition in partitions}
