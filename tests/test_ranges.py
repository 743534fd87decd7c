"""Test that upsert rewrites scale with the upserted keys, not table size. All data is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import assert_same_rows, run_sql_definition, collect_sorted_rows
from tillhouse.jobs import JOBS
from tillhouse.sinks import ranges
from tillhouse.sinks.folder import Folder
from tillhouse.sinks.merge import merge_into
from tillhouse.sinks.ranges import RangePartitionedTable
from tillhouse.sinks.table import Table
from tillhouse.sources.tables import LOADED_AT


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "a table"


@pytest.fixture
def add(spark, folder):
    """Return a function that upserts key counts, reopening the table to simulate a new run."""

    def sum_counts(df):
        return df.groupBy("key").agg(F.sum("count").alias("count"))

    def upsert(keys, range_rows: int) -> None:
        updates_df = spark.createDataFrame(
            [(key, 1) for key in keys], "key string, count bigint"
        )
        merge_into(
            RangePartitionedTable(spark, str(folder), ["key"], range_rows),
            updates_df,
            ["key"],
            sum_counts,
        )

    return upsert


def count_rows_by_file(folder: Path) -> dict[Path, int]:
    return {
        file: pq.read_metadata(file).num_rows for file in folder.glob("*/*.parquet")
    }


def count_rows_by_range(folder: Path) -> Counter:
    return sum(
        (Counter({f.parent.name: n}) for f, n in count_rows_by_file(folder).items()),
        Counter(),
    )


def count_rows_written(folder: Path, write_fn) -> int:
    existing_files = count_rows_by_file(folder)
    write_fn()
    return sum(
        num_rows
        for file, num_rows in count_rows_by_file(folder).items()
        if file not in existing_files
    )


@pytest.mark.parametrize("stored", [1000, 30_000])
def test_recent_workflows_rewrite_one_range_regardless_of_table_size(
    job, settings, stored
):
    settings, states_dir = replace(settings, range_rows=600), Path(
        settings.out_dir, "workflow_states"
    )

    def load_workflows(ids: range, **overrides):
        workflows = [{"_id": f"{workflow_id:024x}", **overrides} for workflow_id in ids]
        return job("load_changed_workflows", settings, workflows=workflows)

    load_workflows(range(stored))
    recent_ids = range(stored - 20, stored + 20)
    updates = {"updated_at": "2025-06-01", LOADED_AT: 1}
    assert (
        40
        <= count_rows_written(states_dir, lambda: load_workflows(recent_ids, **updates))
        < 2 * settings.range_rows
    )
    counts_by_run = collect_sorted_rows(
        load_workflows(range(0)).groupBy("inserted_run", "last_run").count()
    )
    assert counts_by_run == [(1, 1, stored - 20), (1, 2, 20), (2, 2, 20)]


def test_scattered_keys_rewrite_only_affected_ranges(add, folder):
    shops = [f"shop-{number}" for number in range(20_000)]
    add(shops, 2000)
    assert max(count_rows_by_range(folder).values()) <= 2000
    assert count_rows_written(folder, lambda: add(shops[::7000], 2000)) <= 3 * 2000


def test_full_ranges_are_split_regardless_of_key_format(spark, add, folder):
    rng, expected = random.Random(0), Counter()
    prefixes = ["", "A", "a/b=%", "在庫", "x" * 300]
    for batch_size in (30, 30, 200, 5, 200):
        keys = [
            None,
            *(
                rng.choice(prefixes) + chr(rng.randrange(200, 400))
                for _ in range(batch_size)
            ),
        ]
        add(keys, 40)
        expected.update(keys)
        assert max(count_rows_by_range(folder).values()) <= 40
    stored_df = spark.read.parquet(str(folder))
    assert (
        stored_df.count() == len(expected)
        and dict(collect_sorted_rows(stored_df, "key", "count")) == expected
    )
    assert len(count_rows_by_range(folder)) <= len(expected) / 15


def test_frequently_updated_range_stays_within_file_limit(
    spark, add, folder, monkeypatch
):
    monkeypatch.setattr(ranges, "MAX_FILES_PER_RANGE", 3)
    for number in range(5):
        add([str(number)], 100)
        assert len(count_rows_by_file(folder)) <= 3
    assert collect_sorted_rows(spark.read.parquet(str(folder)), "key") == [
        (str(n),) for n in range(5)
    ]


@pytest.mark.parametrize("renames", [0, 3, 6])
def test_interrupted_range_split_does_not_lose_or_duplicate_rows(
    spark, add, folder, monkeypatch, renames
):
    keys = [f"{n:02d}" for n in range(30)]
    original_move = Folder.move
    remaining_renames = iter(range(renames))
    add(keys[::3], 10)

    def move_until_interrupted(source, names, target):
        for name in sorted(names):
            if next(remaining_renames, None) is None:
                raise InterruptedError
            original_move(source, [name], target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_until_interrupted)
        add(keys, 10)
    assert collect_sorted_rows(Table(spark, str(folder)).read()) == sorted(
        Counter(keys[::3] + keys).items()
    )
    add(keys, 10)
    stored_rows = collect_sorted_rows(spark.read.parquet(str(folder)), "key", "count")
    assert stored_rows == sorted(Counter(keys[::3] + 2 * keys).items())


def test_daily_usage_matches_sql_definition_across_many_date_ranges(
    spark, tmp_path, settings
):
    data_dir = EdgeCaseTableGenerator(seed=2).write(tmp_path / "raw")
    usage_df = JOBS["stream_daily_usage"](
        spark, data_dir, replace(settings, range_rows=30)
    )
    assert_same_rows(usage_df, run_sql_definition("stream_daily_usage", data_dir))
    stored_df = spark.read.parquet(f"{settings.out_dir}/daily_usage")
    partition_bounds = collect_sorted_rows(
        stored_df.groupBy("partition").agg(F.min("day_pt"), F.max("day_pt"))
    )
    days = [day for _, *bounds in partition_bounds for day in bounds]
    assert len(partition_bounds) > 5 and days == sorted(days)
