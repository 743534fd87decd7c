"""Projection and union helpers, including those whose columns are determined at runtime."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.functions import documents
from tillhouse.functions.text import empty_to_null

_PARSED = "_parsed"


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column to its keyword name. Strings refer to existing columns."""
    return [
        (F.col(c) if isinstance(c, str) else c).alias(name)
        for name, c in columns.items()
    ]


def project(
    rows: DataFrame, /, *columns: str, **derived_columns: Column | str
) -> DataFrame:
    """Select ``columns`` unchanged, followed by ``derived_columns``."""
    return rows.select(*columns, *alias_columns(**derived_columns))


def with_costly(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated only once per row, regardless of downstream use.

    The expression is wrapped in a single-element generator. With a plain projection, the
    optimizer would inline it into every predicate of a downstream filter.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def with_fields(
    rows: DataFrame,
    document: str,
    paths: Mapping[str, str],
    booleans: Collection[str] = (),
) -> DataFrame:
    """Add a column for each named path of a JSON column, parsing each document once.

    Values are extracted as strings, except for the paths in ``booleans``.
    """
    parsed = documents.parse_with_sentinel(F.col(document), paths.values(), booleans)
    validated = documents.if_whole(F.col(_PARSED))
    fields = {name: documents.get_path(validated, path) for name, path in paths.items()}
    return with_costly(rows, _PARSED, parsed).withColumns(fields).drop(_PARSED)


def groom(
    rows: DataFrame, skip: Iterable[str] = (), prefixes: Iterable[str] = ()
) -> DataFrame:
    """Drop columns listed in ``skip`` (case-insensitive) or matching the literal ``prefixes``."""
    excluded, prefixes = {name.lower() for name in skip}, tuple(prefixes)
    selected = [
        c
        for c in rows.columns
        if c.lower() not in excluded and not c.startswith(prefixes)
    ]
    return rows.select(*map(quoted, selected))


def prefix_columns(
    rows: DataFrame,
    prefix: str,
    *,
    key: str,
    local_time: str,
    exclude: Iterable[str] = (),
) -> DataFrame:
    """Prefix column names to avoid collisions when joining to a wide table on ``key``.

    ``local_time`` becomes ``<prefix>_at_pt``. Every other non-key column that is not excluded
    becomes ``<prefix>_<name>``, with the name lowercased and empty strings converted to null.
    """
    prefixed_columns = []
    for field in groom(rows, [key, local_time, *exclude]).schema:
        value = F.col(quoted(field.name))
        if isinstance(field.dataType, StringType):
            value = empty_to_null(value)
        prefixed_columns.append(value.alias(f"{prefix}_{field.name.lower()}"))
    return rows.select(
        key, F.col(local_time).alias(f"{prefix}_at_pt"), *prefixed_columns
    )


def tag_rows(rows: DataFrame, **tags: object) -> DataFrame:
    """Prepend literal columns that identify each row's source after a ``union_by_name``."""
    return rows.select(*[F.lit(value).alias(name) for name, value in tags.items()], "*")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
