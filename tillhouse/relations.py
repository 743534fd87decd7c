"""Source and model definitions, and the run context that resolves them to DataFrames."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.spreading import cluster_by_range
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sinks.ranges import RangePartitionedTable
from tillhouse.sinks.scratch import new_scratch_path, set_fallback_scratch_dir
from tillhouse.sinks.table import CommitMetadata, Table
from tillhouse.sources.files import read_lines


@dataclass(frozen=True)
class Source:
    """A raw table, stored as the Parquet file or directory ``<data_dir>/<name>.parquet``.

    ``columns_per_app`` is a schema template, expanded for each app by substituting ``{app}``.
    ``files_setting`` names the setting for an optional CSV directory to read instead of the table.
    """

    name: str
    columns: str
    columns_per_app: str | None = None
    files_setting: str | None = None

    def schema(self, settings: Settings) -> str:
        if self.columns_per_app is None:
            return self.columns
        app_columns = [self.columns_per_app.format(app=app) for app in settings.apps]
        return ", ".join([self.columns, *app_columns])


@dataclass(frozen=True)
class Model:
    """A table derived from upstream relations.

    ``build`` receives one DataFrame per input, plus ``spark``, ``settings`` or ``run`` if declared.
    Output files are range-clustered on the ``cluster_by`` columns to enable data skipping.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple[Source | Model, ...] = ()
    cluster_by: tuple[str, ...] = ()

    def depends_on(self, names: Collection[str]) -> bool:
        """Return whether any of the named relations is a direct or transitive dependency."""
        return any(
            relation.name in names
            or (isinstance(relation, Model) and relation.depends_on(names))
            for relation in self.inputs
        )


Relation = Source | Model


class Run:
    """The execution context of one job run: its input location, output location and settings.

    ``given`` overrides relations by name, e.g. to supply raw tables from a catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        given: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.settings = settings
        self._given = dict(given or {})
        self._frames = dict(self._given)
        self._stored: set[str] = set()
        set_fallback_scratch_dir(spark, settings.out_dir)

    @cached_property
    def out_dir(self) -> str:
        return str(self.settings.out_dir or new_scratch_path(self.spark)).rstrip("/")

    def path(self, source: Source) -> str:
        return f"{self.data_dir}/{source.name}.parquet"

    def table(self, name: str) -> Table:
        """Return a handle to the named output table, which may not exist yet."""
        return Table(self.spark, f"{self.out_dir}/{name}")

    def target(self, name: str, partition_by: str | None = None) -> Table:
        """Open a table for writing, first completing any swap left by an interrupted run."""
        table = Table(self.spark, f"{self.out_dir}/{name}", partition_by)
        table.finish_swap()
        return table

    def keyed_target(self, name: str, *keys: str) -> RangePartitionedTable:
        """Open a table for upserts, range-partitioned on the first key."""
        return RangePartitionedTable(
            self.spark, f"{self.out_dir}/{name}", keys, self.settings.range_rows
        )

    def has_stored(self, model: Model) -> bool:
        """Return whether this run reads the model from its materialized table."""
        can_reuse = self.settings.use_stored and self.table(model.name).exists
        return can_reuse or model.name in self._stored

    def read(self, relation: Relation) -> DataFrame:
        """Return a relation's DataFrame. Models not read from storage are computed inline."""
        name = relation.name
        if name not in self._frames:
            is_stored = isinstance(relation, Model) and self.has_stored(relation)
            self._frames[name] = (
                self.table(name).read() if is_stored else self._derive(relation)
            )
        return self._frames[name]

    def read_all_columns(self, source: Source) -> DataFrame:
        """Read a raw table with schema merging, including undeclared columns."""
        if source.name in self._given:
            return self._given[source.name]
        return self.spark.read.option("mergeSchema", "true").parquet(self.path(source))

    def reuse(self, model: Model) -> None:
        """Use the model's materialized table for later reads, which fail if it does not exist."""
        if model.name not in self._stored:
            self._stored.add(model.name)
            self._frames.pop(model.name, None)

    def build(self, model: Model, notes: CommitMetadata | None = None) -> DataFrame:
        """Materialize the model, overwriting its table. Models built later read that table."""
        df = self._derive(model)
        if model.cluster_by:
            df = cluster_by_range(df, model.cluster_by)
        self._frames[model.name] = self.store(model.name, df, notes)
        self._stored.add(model.name)
        return self._frames[model.name]

    def store(
        self, name: str, df: DataFrame, notes: CommitMetadata | None = None
    ) -> DataFrame:
        """Overwrite the named table, register it as a temp view and return the stored rows."""
        stored_df = self.table(name).replace(df, notes)
        stored_df.createOrReplaceTempView(name)
        return stored_df

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Register a report as a temp view, and also write it as a table if ``out_dir`` is set."""
        if self.settings.out_dir is not None:
            return self.store(name, df)
        df.createOrReplaceTempView(name)
        return df

    def _derive(self, relation: Relation) -> DataFrame:
        if isinstance(relation, Source):
            if csv_dir := relation.files_setting and getattr(
                self.settings, relation.files_setting
            ):
                return read_lines(self.spark, csv_dir, self.settings.line_end)
            reader = self.spark.read.schema(relation.schema(self.settings))
            return reader.parquet(self.path(relation))
        build_params = inspect.signature(relation.build).parameters
        injectable_args = {"spark": self.spark, "settings": self.settings, "run": self}
        context = {
            name: value
            for name, value in injectable_args.items()
            if name in build_params
        }
        return relation.build(*map(self.read, relation.inputs), **context)
