"""Tests that table writes are atomic and scratch paths use shared storage."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillhouse import Run, Settings
from tillhouse.sinks import merge
from tillhouse.sinks.folder import Folder
from tillhouse.sinks.merge import merge_into
from tillhouse.sinks.ranges import RangePartitionedTable
from tillhouse.sinks.scratch import new_scratch_path
from tillhouse.sinks.table import Table, period_partition_expr

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that reopens the same table, as a later job would."""
    return lambda partition_by=None: Table(
        spark, str(tmp_path / "a table"), partition_by
    )


@pytest.fixture
def amounts(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "day date, amount bigint")


def test_folder_listing_preserves_special_characters(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    names = ["100%25", "a, b", "day=é", "two\nlines"]
    assert folder.names() == []
    for name in (*names, "_marker", ".hidden"):
        (tmp_path / name).touch()
    assert folder.names() == names
    assert folder.names(markers=True) == sorted([*names, "_marker"])


def test_reading_missing_table_raises(open_table):
    assert not open_table().exists
    with pytest.raises(FileNotFoundError):
        open_table().read()


def test_table_can_be_overwritten_by_query_that_reads_it(open_table, amounts):
    original_df = open_table().replace(amounts((MAY, 1)), {"version": 1})
    open_table().replace(original_df.withColumn("amount", F.col("amount") + 1))
    assert collect_sorted_rows(open_table().read()) == [(MAY, 2)]
    assert open_table().notes == {}


def test_failed_write_leaves_data_and_metadata_unchanged(open_table, amounts):
    open_table().replace(amounts((MAY, 1)), {"runs": 1})
    failing_df = amounts((MAY, 2), (JUNE, 0)).filter(
        F.isnull(F.assert_true(F.col("amount") > 0, "lost"))
    )
    for write in (open_table().replace, open_table().append):
        with pytest.raises(Exception, match="lost"):
            write(failing_df, {"runs": 2})
    assert collect_sorted_rows(open_table().read()) == [(MAY, 1)]
    assert open_table().notes == {"runs": 1}


def test_partition_overwrite_does_not_rewrite_other_partitions(open_table, amounts):
    open_table(period_partition_expr("day", "month")).replace(
        amounts((MAY, 1), (JUNE, 2), (None, 3))
    )
    may_files = open_table().read([MAY]).inputFiles()
    open_table().replace_partitions([JUNE], amounts((date(2025, 6, 9), 4)))
    assert collect_sorted_rows(open_table().read(), "amount") == [(1,), (3,), (4,)]
    open_table().replace_partitions([JUNE], amounts())
    assert collect_sorted_rows(open_table().read(), "amount") == [(1,), (3,)]
    assert open_table().read([MAY]).inputFiles() == may_files


@pytest.mark.parametrize("renames", range(8))
def test_interrupted_swap_reads_as_committed_and_is_recoverable(
    spark, open_table, amounts, monkeypatch, renames
):
    july = date(2025, 7, 1)
    original_move = Folder.move
    remaining_renames = iter(range(renames))
    open_table(period_partition_expr("day", "month")).replace(
        amounts((MAY, 1), (JUNE, 2), (july, 3))
    )

    def failing_move(folder, names, target):
        for name in sorted(names):
            if next(remaining_renames, None) is None:
                raise InterruptedError
            original_move(folder, [name], target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", failing_move)
        open_table().replace_partitions([JUNE, july], amounts((JUNE, 20)), {"runs": 2})
    assert collect_sorted_rows(open_table().read()) == [(MAY, 1), (JUNE, 20)]
    assert open_table().notes == {"runs": 2}
    open_table().finish_swap()
    assert collect_sorted_rows(spark.read.parquet(open_table().path), "amount") == [
        (1,),
        (20,),
    ]
    assert open_table().notes == {"runs": 2}


def test_append_rejects_schema_mismatch(open_table, amounts):
    open_table().append(amounts((MAY, 1)))
    for df in (
        amounts((MAY, 2)).drop("amount"),
        amounts((MAY, 2)).withColumn("extra", F.lit(1)),
    ):
        with pytest.raises(ValueError, match="columns"):
            open_table().append(df)


def test_overwrite_retains_previous_run_but_not_intermediate_versions(
    spark, tmp_path, open_table, amounts
):
    open_table().replace(amounts((MAY, 1)))
    table = open_table()
    for amount in (2, 3, 4):
        table.replace(amounts((MAY, amount)))
    assert collect_sorted_rows(
        spark.read.parquet(table.path, recursiveFileLookup=True)
    ) == [(MAY, 4)]
    (replaced_dir,) = (tmp_path / "_replaced" / "a table").iterdir()
    assert collect_sorted_rows(spark.read.parquet(str(replaced_dir))) == [(MAY, 1)]


@pytest.mark.parametrize("limit", [0, 100])
def test_merge_respects_existing_bucketing(
    spark, open_table, amounts, monkeypatch, limit
):
    monkeypatch.setattr(merge, "BROADCAST_KEYS", limit)

    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("amount").alias("amount"))

    open_table("pmod(xxhash64(day), 3)").replace(amounts((MAY, 1), (JUNE, 4)))
    for updates_df in (amounts((MAY, 2)), amounts((MAY, 4), (MAY, 6), (JUNE, 10))):
        merge_into(
            RangePartitionedTable(spark, open_table().path, ["day"], 100),
            updates_df,
            ["day"],
            sum_by_day,
        )
    assert collect_sorted_rows(open_table().read()) == [(MAY, 13), (JUNE, 14)]


def mock_cluster_session(config: dict) -> SimpleNamespace:
    """Return a mock SparkSession with a YARN master."""
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    runtime_conf = SimpleNamespace(get=config.get, set=config.__setitem__)
    return SimpleNamespace(conf=runtime_conf, sparkContext=context)


def test_scratch_path_is_under_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session).startswith("hdfs:///shared/tillhouse-app/")
    assert new_scratch_path(session) != new_scratch_path(session)


def test_scratch_path_falls_back_to_output_or_warehouse_dir():
    session = mock_cluster_session({"spark.sql.warehouse.dir": "hdfs:///warehouse"})
    Run(session, "raw", Settings(out_dir="hdfs:///out"))
    assert new_scratch_path(session).startswith("hdfs:///out/_scratch/")
    assert Run(session, "raw").out_dir.startswith("hdfs:///warehouse/_scratch/")


def test_scratch_path_rejects_local_fallback_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            mock_cluster_session({"spark.sql.warehouse.dir": "file:/home/warehouse"})
        )
