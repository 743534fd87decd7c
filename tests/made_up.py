"""Builders for small raw test tables. All data is synthetic; invalid values are intentional."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import Settings, Source
from tillhouse.sources import tables
from tillhouse.sources.tables import DELETED, LOADED_AT

SOURCES = {
    value.name: value for value in vars(tables).values() if isinstance(value, Source)
}

# Default values for columns that a test does not specify.
VALID_ROW_DEFAULTS = {
    DELETED: False,
    LOADED_AT: 0,
    "uuid": "shop",
    "user_id": "shop",
    "_created_at": "2025-01-15 12:00",
    "created_at": "2025-01-15 12:00",
    "ts": "2025-01-15 12:00",
    "received_at": "2025-01-15 12:00",
    "provider": "shopify",
    "status": "active",
    "shopify": {"plan_name": "basic", "currency": "USD"},
    "template": "",
    "handle": "main",
}

FUNNEL_CSV_LINES = [
    '"Joined",installed, 1,install',
    '"Picked", step_pick , 2,flow',
    '"Drafted",draft, 3,workflow',
    ' "Drafted, with ""help""" ,builder_draft, 3,flow',
    "Stored,builder_store,4,flow",
    "Went live,switch_on,6,workflow",
]


def make_arrow_table(source: Source, rows: Iterable[Mapping]) -> pa.Table:
    """Build a table in the source's schema. Accepts ISO times, dicts for JSON and omitted IDs."""
    schema = to_arrow_schema(StructType.fromDDL(source.schema(Settings())))
    key_field = schema.field(0)
    filled_rows = [
        {
            **VALID_ROW_DEFAULTS,
            key_field.name: row_id if key_field.type == pa.int64() else f"{row_id:04d}",
            **row,
        }
        for row_id, row in enumerate(rows, 1)
    ]
    typed_rows = [
        {f.name: _coerce_value(row.get(f.name), f.type) for f in schema}
        for row in filled_rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def write_tables(folder: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write every raw table as Parquet, leaving unspecified tables empty."""
    assert set(rows_by_table) <= set(SOURCES)
    folder.mkdir(parents=True, exist_ok=True)
    for name, source in SOURCES.items():
        pq.write_table(
            make_arrow_table(source, rows_by_table.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_csv_rows(**lines_by_file: Iterable[str]) -> list[dict]:
    """Build one row per CSV line, prepending a header line to each file."""
    return [
        {"file_name": f"{name}.csv", "line_no": line_no, "line": line}
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(["header", *lines], 1)
    ]


def _coerce_value(value, data_type: pa.DataType):
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    if isinstance(value, dict) and pa.types.is_string(data_type):
        return json.dumps(value, separators=(",", ":"))
    return value
