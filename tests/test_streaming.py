"""Tests that streaming output matches batch output despite out-of-order data and restarts."""

from __future__ import annotations

import random
import shutil
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.made_up import make_arrow_table
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import (
    assert_same_rows,
    assert_scalable_plan,
    parse_datetime,
    run_sql_definition,
    plans_run,
    collect_sorted_rows,
    count_shuffled_rows,
)
from tillhouse import Run, Settings
from tillhouse.jobs import JOBS
from tillhouse.sinks.table import period_partition_expr
from tillhouse.sources.tables import EVENTS, INSTALLS, TASKS
from tillhouse.streaming import events, runner, tasks
from tillhouse.streaming.installs import fold_installs

STREAMS = {
    "stream_event_ingest": EVENTS,
    "stream_funnel_progress": EVENTS,
    "stream_quick_uninstalls": EVENTS,
    "stream_daily_usage": TASKS,
    "stream_activation": TASKS,
    "stream_shop_upsert": INSTALLS,
}


@pytest.fixture
def land(spark, tmp_path):
    """Provide a writer that adds a file to a raw table and returns the landing directory."""

    def write(source, rows) -> str:
        folder = tmp_path / "landing" / f"{source.name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        rows = make_arrow_table(source, rows) if isinstance(rows, list) else rows
        pq.write_table(rows, folder / f"{len(list(folder.iterdir()))}.parquet")
        return str(folder.parent)

    return write


@pytest.mark.parametrize("job", STREAMS)
def test_out_of_order_data_across_two_runs_matches_batch_result(
    spark, tmp_path, settings, land, job
):
    source = STREAMS[job]
    batch_dir = Path(EdgeCaseTableGenerator(seed=3).write(tmp_path / "whole"))
    rows = pq.read_table(batch_dir / f"{source.name}.parquet")
    shuffled_indices = random.Random(0).sample(range(rows.num_rows), rows.num_rows)
    data_dir = land(source, rows.take(shuffled_indices[0::3]))
    shutil.copy(batch_dir / "lookup_lines.parquet", data_dir)
    JOBS[job](spark, data_dir, settings)
    land(source, rows.take(shuffled_indices[1::3]))
    land(source, rows.take(shuffled_indices[2::3]))
    assert_same_rows(
        JOBS[job](spark, data_dir, settings), run_sql_definition(job, batch_dir)
    )


@pytest.mark.parametrize("stop_after_commit", [False, True])
def test_batch_is_applied_exactly_once_after_restart(
    spark, settings, land, stop_after_commit
):
    for install_id in range(3):
        data_dir = land(INSTALLS, [{"_id": str(install_id)}])

    def failing_upsert(batch_df, table, metadata):
        if metadata["batch"] == 0 or stop_after_commit:
            fold_installs(batch_df, table, metadata)
        if metadata["batch"] == 1:
            raise InterruptedError("stopped")

    run = Run(spark, data_dir, settings)
    table = run.keyed_target("current_shops", "shop_subdomain")
    with pytest.raises(Exception, match="stopped"):
        runner.run_stream(
            run, runner.read_source_stream(run, INSTALLS), table, failing_upsert
        )
    shops = JOBS["stream_shop_upsert"](spark, data_dir, settings)
    assert collect_sorted_rows(shops, "install_id", "install_count") == [("2", 3)]


@pytest.mark.parametrize("in_folder", [False, True])
def test_single_file_is_processed_once_and_rejected_if_modified(
    spark, tables, settings, land, in_folder
):
    installs = [{"uuid": f"shop-{n % 7}"} for n in range(200)]
    data_dir = land(INSTALLS, installs) if in_folder else tables(shop_installs=installs)
    first_result = JOBS["stream_shop_upsert"](spark, data_dir, settings).toArrow()
    assert sum(first_result["install_count"].to_pylist()) == 200
    assert_same_rows(
        JOBS["stream_shop_upsert"](spark, data_dir, settings), first_result
    )
    assert Run(spark, data_dir, settings).table("current_shops").notes["batch"] == 0

    Path(data_dir, "shop_installs.parquet", "0.parquet" if in_folder else "").touch()
    with pytest.raises(ValueError, match="has changed"):
        JOBS["stream_shop_upsert"](spark, data_dir, settings)


def test_landing_backlog_is_processed_in_multiple_batches(spark, settings, land):
    for install_id in range(7):
        settings = replace(
            settings, landing_dir=land(INSTALLS, [{"_id": str(install_id)}])
        )
    assert collect_sorted_rows(
        JOBS["stream_shop_upsert"](spark, "unused", settings), "install_count"
    ) == [(7,)]
    assert Run(spark, "unused", settings).table("current_shops").notes["batch"] == 2


def test_events_are_deduplicated_after_failure_between_write_and_checkpoint(
    spark, settings, land, monkeypatch
):
    def append_then_fail(batch_df, table, metadata, append=events.append_events):
        append(batch_df, table, metadata)
        raise InterruptedError("stopped")

    for event_id in "abc":
        data_dir = land(EVENTS, [{"id": event_id}])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(events, "append_events", append_then_fail)
        JOBS["stream_event_ingest"](spark, data_dir, settings)
    land(
        EVENTS,
        [{"id": duplicate_id, "received_at": "2026-01-01"} for duplicate_id in "abc"],
    )
    ingested_df = JOBS["stream_event_ingest"](spark, data_dir, settings)
    assert collect_sorted_rows(ingested_df, "id") == [("a",), ("b",), ("c",)]


@pytest.mark.parametrize(
    ("source", "fold", "keys"),
    [
        (INSTALLS, fold_installs, ["shop_subdomain"]),
        (TASKS, partial(tasks.fold_usage, time_zone="UTC"), ["day_pt", "uuid"]),
        (TASKS, partial(tasks.fold_activation, needed=2), ["uuid"]),
        (EVENTS, events.fold_lifecycle, None),
    ],
)
def test_small_batch_shuffle_does_not_scale_with_table_size(
    spark, settings, source, fold, keys
):
    row = {
        "source": "lifecycle",
        "event": "install",
        "metadata": {"trigger": {"step_type": "input"}},
    }
    template_df = spark.createDataFrame(make_arrow_table(source, [row]))
    shuffle_counts = []

    def make_batch(count: int):
        shops = template_df.withColumn(
            "uuid", F.explode(F.expr(f"sequence(1, {count})::array<string>"))
        )
        return shops.withColumn("user_id", F.col("uuid")).select(template_df.columns)

    for table_size in (10, 8000):
        run = Run(spark, "unused", settings)
        name = f"of_{table_size}"
        table = (
            run.keyed_target(name, *keys)
            if keys
            else run.target(name, period_partition_expr("ts", "day"))
        )
        fold(make_batch(table_size), table, {})
        with plans_run(spark) as plans:
            shuffle_counts.append(
                count_shuffled_rows(spark, partial(fold, make_batch(5), table, {}))
            )
        assert table.read().count() == table_size
        assert_scalable_plan("\n".join(plans))
    assert 0 < shuffle_counts[1] <= 1.5 * shuffle_counts[0] < 200


def test_events_are_deduplicated_across_landing_partitions(spark, tmp_path, settings):
    for day in ("2025-06-01", "2025-06-02"):
        folder = tmp_path / "landing" / f"{EVENTS.name}.parquet" / f"arrived={day}"
        folder.mkdir(parents=True)
        pq.write_table(
            make_arrow_table(EVENTS, [{"received_at": day}]), folder / "events.parquet"
        )
    assert (
        JOBS["stream_event_ingest"](spark, tmp_path / "landing", settings).count() == 1
    )


def test_running_stream_processes_all_new_files_in_one_batch(spark, settings, land):
    settings = replace(settings, stream_interval="100 milliseconds")
    run = Run(spark, land(INSTALLS, []), settings)
    stream = runner.read_source_stream(run, INSTALLS)
    for install_id in "abc":
        land(INSTALLS, [{"_id": install_id}])
    table = run.keyed_target("shops", "shop_subdomain")
    query = runner.start(stream, table, fold_installs, settings.stream_interval)
    try:
        query.processAllAvailable()
        land(INSTALLS, [{"_id": "d"}])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(run.table("shops").read(), "install_count") == [(4,)]
    assert run.table("shops").notes["batch"] == 1


def test_quick_uninstalls_are_matched_across_partitions_in_either_order(
    spark, tmp_path, land
):
    settings = Settings(out_dir=str(tmp_path / "warehouse"), period="day")

    def ingest_and_get_matches(event: str, ts: str):
        data_dir = land(EVENTS, [{"source": "lifecycle", "event": event, "ts": ts}])
        matches = JOBS["stream_quick_uninstalls"](spark, data_dir, settings)
        return collect_sorted_rows(matches, "installed_at", "minutes_until_uninstall")

    assert ingest_and_get_matches("uninstall", "2025-06-03 12:00") == []
    assert ingest_and_get_matches("install", "2025-06-02 12:00") == [
        (parse_datetime("2025-06-02 12:00"), 1440)
    ]
    assert ingest_and_get_matches("uninstall", "2025-06-03 00:00") == [
        (parse_datetime("2025-06-02 12:00"), 720)
    ]
    assert ingest_and_get_matches("install", "2025-06-01 23:59") == [
        (parse_datetime("2025-06-02 12:00"), 720)
    ]
