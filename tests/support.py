"""Test helpers for comparing results and running the SQL definitions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tillhouse import definitions

SQL_FILES = definitions.find_sql_files(definitions.PACKAGE_DIR)


def run_sql_definition(name: str, data_dir: Path | str) -> pa.Table:
    """Run the named SQL definition against the tables in a directory."""
    return run_sql(definitions.build_query(name, SQL_FILES), data_dir)


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run a query in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return conn.sql(query).to_arrow_table()


def collect_sorted_rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted row tuples, with nulls first."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        zip(*values, strict=True),
        key=lambda row: [_null_safe_sort_key(value) for value in row],
    )


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict by the key column, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert list(map(_get_type_family, actual.schema.types)) == list(
        map(_get_type_family, expected.schema.types)
    )
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if actual_row != expected_row:
            assert list(actual_row) == [
                _approx_if_float(value) for value in expected_row
            ]
    assert len(actual_rows) == len(expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(plan: str) -> None:
    """Assert no Cartesian or nested loop joins, unpartitioned windows or per-row Python UDFs."""
    assert not re.search(
        r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def parse_datetime(text: str) -> datetime:
    """Parse an ISO 8601 string into a datetime."""
    return datetime.fromisoformat(text)


@contextmanager
def configured(spark: SparkSession, config: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_config = {name: spark.conf.get(name) for name in config}
    try:
        for name, value in config.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_config.items():
            spark.conf.set(name, value)


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the final plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def list_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    existing_ids = {execution.executionId() for execution in list_executions()}
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans
    new_executions = [
        execution
        for execution in list_executions()
        if execution.executionId() not in existing_ids
    ]
    plans += [
        execution.physicalPlanDescription().rsplit("== Initial Plan ==", 1)[0]
        for execution in new_executions
    ]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total number of shuffle records its jobs write."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    action()
    sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        _get_shuffle_write_records(jvm_sc.statusStore(), stage_id)
        for stage_id in stage_ids
    )


def _get_shuffle_write_records(status_store, stage_id: int) -> int:
    """Return the number of shuffle records a stage wrote, or 0 if the stage was evicted.

    A full status store evicts skipped stages first, regardless of age, and those write nothing.
    """
    try:
        return status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
    except Py4JJavaError as error:
        if "No stage with id" not in str(error):
            raise
        return 0


def _get_type_family(column: pa.DataType) -> str:
    """Return the type name, ignoring integer width, which varies between SQL engines.

    Zero-scale decimals count as integers because sums are returned as wide decimals.
    """
    if pa.types.is_integer(column) or (
        pa.types.is_decimal(column) and not column.scale
    ):
        return "integer"
    return (
        f"list of {_get_type_family(column.value_type)}"
        if pa.types.is_list(column)
        else str(column)
    )


def _null_safe_sort_key(value):
    if isinstance(value, list | dict):
        value = repr(value)
    return value is not None, round(value, 6) if isinstance(value, float) else value


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-11, abs=1e-9) if isinstance(value, float) else value
    )
