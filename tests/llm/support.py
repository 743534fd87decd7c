"""Test helpers for building small corpora and checking query plans."""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_scalable_plan, get_executed_plan

DOCUMENTS_SCHEMA = "doc_id long, text string"


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns that collide with an operator's internal columns, each set to its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in ("row", "a.b", *names.split())}
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = get_executed_plan(df)
    assert_scalable_plan(plan)
    assert not re.search("Python|Pandas|Arrow", plan)
