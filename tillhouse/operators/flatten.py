"""Flatten JSON documents with an unknown schema.

Spark has no built-in function for traversing arbitrarily nested JSON, so traversal runs in Python
over Arrow batches. Path discovery visits only one document per distinct shape. Spark handles
aggregation and storage. There is no limit on nesting depth or column count.
"""

from __future__ import annotations

import json
import re
import sys
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.operators.columns import project, quoted
from tillhouse.operators.shapes import extract_shapes
from tillhouse.sinks.scratch import materialize, materialize_with_metrics

# Cap the columns per table, since query planning and Parquet slow down on wide schemas.
COLUMNS_PER_GROUP = 1000

# The dash prevents collisions: column names derived from JSON paths never contain one.
OVERFLOW_CELLS = "further-cells"

_CELL_MAP_TYPE = pa.map_(pa.string(), pa.string())
_COLUMN_NAME_TRANSLATION = str.maketrans("-.", "__", "'")
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"|[][{}]')

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_paths(rows: DataFrame, document: str) -> DataFrame:
    """Count JSON objects per lowercased leaf ``path``, and derive each path's ``column_name``.

    ``documents`` counts the objects with a leaf at that path, and ``null_documents`` those with
    only JSON nulls there. Each batch is pre-aggregated map-side, so only counts are shuffled.
    """
    batch_counts_df = rows.select(quoted(document)).mapInArrow(
        _count_paths_in_batches, "path string, documents bigint, null_documents bigint"
    )
    return batch_counts_df.groupBy("path").agg(
        F.translate("path", "-.[]'", "___").alias("column_name"),
        F.sum("documents").alias("documents"),
        F.sum("null_documents").alias("null_documents"),
    )


class FlattenedJson:
    """A JSON column flattened into string columns, one per path with any non-null value.

    Columns are sorted by name and split into groups of ``width``. If several paths map to the
    same column name, each row uses its lexicographically first non-null path. If a column name
    collides with the key, wide tables rename the key to ``<key>-key``, which no path can produce.
    """

    def __init__(
        self, rows: DataFrame, key: str, document: str, width: int = COLUMNS_PER_GROUP
    ) -> None:
        self._rows = project(rows, key=quoted(key), document=quoted(document))
        self._key, self._width = key, width
        names_df = (
            self._rows.select("document")
            .mapInArrow(_extract_column_names, "name string")
            .distinct()
        )
        self._names, metrics = materialize_with_metrics(
            names_df, has_key=F.max(F.col("name") == key.lower())
        )
        self._wide_key = f"{key}-key" if metrics["has_key"] else key

    def filled_cells(self) -> DataFrame:
        """Return non-null cells in long format: the key, ``column_name`` and ``value``."""
        cells_df = self._cells_by_group.select("key", F.explode("cells"))
        return cells_df.toDF(self._key, "column_name", "value")

    def wide(self) -> DataFrame:
        """Return one row per input row, with the key and the first column group.

        Values of any remaining columns go into a trailing ``OVERFLOW_CELLS`` map column.
        """
        names = [name for (name,) in self._names.orderBy("name").take(self._width + 1)]
        cells = F.arrow_udf(_to_cell_maps, "map<string,string>")("document")
        cells_df = project(self._rows, "key", cells=cells)
        if len(names) > self._width:
            first_overflow_name = names.pop()
            overflow_cells = F.map_filter(
                "cells", lambda name, _: name >= first_overflow_name
            )
            cells_df = cells_df.withColumn(OVERFLOW_CELLS, overflow_cells)
        return self._spread(cells_df, names)

    def column_groups(self) -> Iterator[DataFrame]:
        """Yield one wide DataFrame per column group, joinable on the key.

        Each reads only its own group's cells. The first contains every input row; the others
        contain only rows with a non-null value in that group.
        """
        for group_id, names in enumerate(self._names_by_group()):
            group_df = self._cells_by_group.filter(F.col("group") == group_id).drop(
                "group"
            )
            yield self._spread(group_df, names)

    @cached_property
    def _cells_by_group(self) -> DataFrame:
        firsts = [names[0] for names in islice(self._names_by_group(), 1, None)]
        output_schema = (
            f"{self._rows.schema[:1].toDDL()}, cells map<string,string>, group int"
        )
        return materialize(
            self._rows.mapInArrow(
                partial(_split_into_column_groups, firsts), output_schema
            ),
            "group",
        )

    def _names_by_group(self) -> Iterator[list[str]]:
        names = (name for (name,) in self._names.orderBy("name").toLocalIterator())
        yield list(islice(names, self._width))
        while group := list(islice(names, self._width)):
            yield group

    def _spread(self, rows: DataFrame, names: Sequence[str]) -> DataFrame:
        """Pivot the ``cells`` map, which must be the second column, into one column per name."""
        key_field, _, *extra_fields = rows.schema
        cell_fields = [
            StructField(f"cell_{number}", StringType()) for number in range(len(names))
        ]
        pivoted_df = rows.mapInArrow(
            partial(_pivot_batches, names),
            StructType([key_field, *cell_fields, *extra_fields]),
        )
        return pivoted_df.toDF(
            self._wide_key, *names, *(field.name for field in extra_fields)
        )


def _count_paths_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes, counts = extract_shapes(batch.column(0)).value_counts().flatten()
        path_counts, non_null_counts = Counter(), Counter()
        for root, count in zip(
            _decode_documents(shapes), counts.to_pylist(), strict=True
        ):
            leaves = _collect_leaves(root) if isinstance(root, dict) else []
            leaves = [
                (_replace_lone_surrogates(path.lower()), value)
                for path, value in leaves
            ]
            path_counts.update({path: count for path, _ in leaves})
            non_null_counts.update(
                {path: count for path, value in leaves if value is not None}
            )
        if path_counts:
            yield pa.record_batch(
                {
                    "path": list(path_counts),
                    "documents": list(path_counts.values()),
                    "null_documents": [
                        count - non_null_counts[path]
                        for path, count in path_counts.items()
                    ],
                }
            )


def _extract_column_names(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = {
            name
            for cells in _extract_cells(extract_shapes(batch.column(0)).unique())
            for name in cells
        }
        yield pa.record_batch({"name": pa.array(names, pa.string())})


def _split_into_column_groups(
    firsts: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each row's cells by column group.

    ``firsts`` holds the group boundaries: the first column name of every group after group 0.
    """
    for batch in batches:
        row_indices, group_ids, cell_maps = [], [], []
        for row_index, cells in enumerate(_extract_cells(batch["document"])):
            groups = {0: []}
            for name, value in cells.items():
                groups.setdefault(bisect_right(firsts, name), []).append((name, value))
            row_indices += [row_index] * len(groups)
            group_ids += groups
            cell_maps += groups.values()
        columns = [
            batch["key"].take(row_indices),
            pa.array(cell_maps, _CELL_MAP_TYPE),
            pa.array(group_ids, pa.int32()),
        ]
        yield pa.record_batch(columns, ["key", "cells", "group"])


def _pivot_batches(
    names: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pivot cell maps into columns by hash lookup, avoiding Spark's map scan for each column."""
    column_names = pa.array(names, pa.string())
    for batch in batches:
        key, cells, *extra_columns = batch.columns
        row_offsets = cells.offsets.to_numpy()
        entry_indices = np.arange(row_offsets[0], row_offsets[-1])
        column_indices = (
            pc.index_in(cells.keys, column_names)
            .fill_null(len(names))
            .to_numpy()[entry_indices]
        )
        take_indices = np.full((len(names) + 1, len(batch)), -1, np.int32)
        take_indices[
            column_indices, np.repeat(np.arange(len(batch)), np.diff(row_offsets))
        ] = entry_indices
        values = [
            cells.items.take(pa.array(indices, mask=indices < 0))
            for indices in take_indices[:-1]
        ]
        output_names = [
            "key",
            *(f"cell_{n}" for n in range(len(names))),
            *batch.schema.names[2:],
        ]
        yield pa.record_batch([key, *values, *extra_columns], output_names)


def _to_cell_maps(documents: pa.Array) -> pa.Array:
    return pa.array(
        [list(cells.items()) for cells in _extract_cells(documents)], _CELL_MAP_TYPE
    )


def _extract_cells(documents: pa.Array) -> Iterator[dict[str, str]]:
    for root in _decode_documents(documents):
        leaves = zip(
            _collect_leaves(root), _collect_leaves(root, position="_{}"), strict=True
        )
        non_null_leaves = [
            (path, name, value)
            for (path, value), (name, _) in leaves
            if value is not None
        ]
        cells = {}
        for _, name, value in sorted(non_null_leaves):
            cells.setdefault(
                _replace_lone_surrogates(
                    name.lower().translate(_COLUMN_NAME_TRANSLATION)
                ),
                _replace_lone_surrogates(value),
            )
        yield cells


def _decode_documents(documents: pa.Array) -> Iterator[dict | list]:
    """Parse each document, preserving numbers as their original text.

    Invalid JSON and top-level scalars yield an empty dict.
    """
    decoder = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=_reject_constant
    )
    for text in documents.to_pylist():
        try:
            root = _decode(decoder, text or "")
        except ValueError:
            root = None
        yield root if isinstance(root, dict | list) else {}


def _decode(decoder: json.JSONDecoder, text: str) -> Any:
    try:
        return decoder.decode(text)
    except RecursionError:
        return _decode_iteratively(decoder, text)


def _decode_iteratively(decoder: json.JSONDecoder, text: str) -> Any:
    """Decode one container at a time without recursion, using ``[]`` placeholders for children."""
    stack, offset = [([], [])], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in "[{":
            stack[-1][0].append(text[offset : token.start()] + "[]")
            stack.append(([], []))
            offset = token.start()
        elif token[0] in "]}" and len(stack) > 1:
            parts, children = stack.pop()
            stack[-1][1].append(
                _decode_flat(
                    decoder, "".join(parts) + text[offset : token.end()], children
                )
            )
            offset = token.end()
    parts, children = stack[0]
    if len(stack) > 1 or decoder.decode("".join(parts) + text[offset:]) != []:
        raise ValueError("the brackets do not match")
    return children[0]


def _decode_flat(decoder: json.JSONDecoder, text: str, children: list) -> dict | list:
    child_iter = iter(children)

    def resolve_placeholder(value: Any) -> Any:
        return next(child_iter) if value == [] else value

    if text[0] == "[":
        return [resolve_placeholder(value) for value in decoder.decode(text)]
    options = {"parse_int": str, "parse_float": str, "parse_constant": _reject_constant}
    return {
        key: resolve_placeholder(value)
        for key, value in json.loads(text, object_pairs_hook=list, **options)
    }


def _collect_leaves(
    root: dict | list, position: str = "[{}]"
) -> list[tuple[str, str | None]]:
    if isinstance(root, list):
        root = {
            position.format(index).lstrip("_"): item for index, item in enumerate(root)
        }
    leaves, stack = [], list(root.items())
    while stack:
        path, value = node = stack.pop()
        if isinstance(value, str) or value is None:
            leaves.append(node)
        elif isinstance(value, dict):
            stack += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            stack += [
                (path + position.format(index), item)
                for index, item in enumerate(value)
            ]
        else:
            leaves.append((path, "true" if value else "false"))
    return leaves


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with '?', as Spark does. JSON allows them, but UTF-8 does not."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def _reject_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")
