"""Test that scheduled jobs update stored tables across runs without losing or duplicating rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from tests.made_up import make_csv_rows
from tests.support import (
    assert_same_rows,
    parse_datetime,
    get_executed_plan,
    collect_sorted_rows,
)
from tillhouse import Run
from tillhouse.cli import main
from tillhouse.facts.weekly import weekly_funnel_snapshot
from tillhouse.plans import closing, incremental
from tillhouse.sources.tables import DELETED, LOADED_AT, WORKFLOWS

AS_OF_MONDAY_ARGS = ("--as-of", "2025-06-30")


def make_ledger_row(user_id: str, day: int, amount: float = 1.0) -> dict:
    amounts = {
        "daily_plan_revenue": amount,
        "daily_usage_revenue": 0.0,
        "inc_amount": amount,
    }
    return {"user_id": user_id, "dt": date(2025, 6, day), **amounts}


def files(df) -> set[str]:
    return set(df.inputFiles())


@pytest.fixture
def stored(spark, settings):
    return lambda name: Run(spark, "unused", settings).table(name)


def test_weekly_snapshots_preserve_history_with_one_row_per_date(
    spark, tables, settings, stored
):
    data_dir = tables(
        revenue_ledger=[
            make_ledger_row("a", 22),
            make_ledger_row("a", 29),
            make_ledger_row("a", 30),
        ]
    )
    for day in ("2025-06-23", "2025-06-30", "2025-06-30"):
        weekly_funnel_snapshot(
            spark, data_dir, replace(settings, as_of=parse_datetime(day))
        )
    snapshots_df = stored("weekly_funnel_snapshot").read()
    assert collect_sorted_rows(snapshots_df, "dt", "arr") == [
        (date(2025, 6, 23), 12.17),
        (date(2025, 6, 30), 24.33),
    ]


def test_daily_close_is_idempotent_after_interruption(
    spark, tables, settings, stored, monkeypatch
):
    data_dir = tables(
        shop_installs=[{"billing": {"plan_name": "basic", "plan_price": 60}}],
        revenue_ledger=[
            make_ledger_row("0001", 29),
            make_ledger_row("0001", 29),
            make_ledger_row("gone", 30),
        ],
        lookup_lines=make_csv_rows(custom_apps=["c, 5, 2025-01-01,"]),
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(closing, "merchant_facts", raise_interrupted)
        closing.daily_close(spark, data_dir, settings)
    totals = closing.daily_close(spark, data_dir, settings).toArrow()
    assert_same_rows(closing.daily_close(spark, data_dir, settings), totals)

    column_stats = {column: stats for _, column, *stats in collect_sorted_rows(totals)}
    assert len(column_stats) == 24
    assert column_stats["inc_amount"] == [4, 4, 1 + 1 + 2 + 5] and column_stats[
        "ltv_all_time"
    ] == [1, 1, 4]
    assert column_stats["arr"] == [1, 1, 24.33] and column_stats[
        "days_to_first_task"
    ] == [1, 0, None]
    assert len(set(collect_sorted_rows(stored("revenue_ledger").read(), "id"))) == 4


def test_daily_close_writes_snapshot_on_mondays_or_when_requested(
    spark, tables, settings, stored
):
    data_dir = tables()
    sunday_settings = replace(settings, as_of=parse_datetime("2025-06-29"))
    assert closing.daily_close(spark, data_dir, sunday_settings).count() == 15
    closing.daily_close(spark, data_dir, sunday_settings, closes_week=True)
    assert (
        main(
            [
                "close",
                "--data-dir",
                data_dir,
                "--out-dir",
                settings.out_dir,
                *AS_OF_MONDAY_ARGS,
            ]
        )
        == 0
    )
    snapshot_dates = collect_sorted_rows(stored("weekly_funnel_snapshot").read(), "dt")
    assert snapshot_dates == [(date(2025, 6, 29),), (date(2025, 6, 30),)]


def test_late_arriving_task_is_appended(spark, tables, settings, stored):
    tasks = [{LOADED_AT: 10}, {LOADED_AT: 20, "_created_at": "2020-01-01"}]
    incremental.load_new_tasks(spark, tables(), settings)
    incremental.load_new_tasks(spark, tables(workflow_tasks=tasks[:1]), settings)
    existing_files = files(stored("tasks").read())
    for _ in range(2):
        loaded_df = incremental.load_new_tasks(
            spark, tables(workflow_tasks=tasks), settings
        )
        assert collect_sorted_rows(loaded_df, "task_id", "run_no") == [
            ("0001", 2),
            ("0002", 3),
        ]
    assert existing_files <= files(stored("tasks").read())


def test_changed_workflows_are_upserted(spark, tables, settings, stored):
    workflows = [{"_id": "a"}, {"_id": "b"}]
    incremental.load_changed_workflows(spark, tables(workflows=workflows), settings)
    workflows[0] |= {
        "updated_at": "2025-01-15 12:00:00.000001",
        DELETED: True,
        LOADED_AT: 1,
    }
    data_dir = tables(workflows=[*workflows, {"_id": "c", LOADED_AT: 7}])
    for _ in range(2):
        states_df = incremental.load_changed_workflows(spark, data_dir, settings)
        assert collect_sorted_rows(
            states_df, "workflow_id", "is_deleted", "inserted_run", "last_run"
        ) == [
            ("a", True, 1, 2),
            ("b", False, 1, 1),
            ("c", False, 2, 2),
        ]
    raw_df = (
        Run(spark, data_dir).read(WORKFLOWS).withColumnRenamed(LOADED_AT, "loaded_at")
    )
    batch_df, _ = incremental.get_incremental_batch(
        raw_df, stored("workflow_states"), "loaded_at"
    )
    assert "GreaterThan(__hevo__loaded_at,7)" in get_executed_plan(batch_df)


def test_late_arriving_workflow_is_inserted_but_stale_version_is_not_applied(
    spark, tables, settings
):
    current_version = {"_id": "a", "updated_at": "2025-06-01", "enabled": True}
    late_records = [
        {"_id": "a", "updated_at": "2025-05-01", "enabled": False, LOADED_AT: 9},
        {"_id": "old", "created_at": "2020-01-01", LOADED_AT: 5},
    ]
    for workflows in ([current_version], late_records, late_records):
        incremental.load_changed_workflows(spark, tables(workflows=workflows), settings)
    states_df = spark.read.parquet(f"{settings.out_dir}/workflow_states")
    assert collect_sorted_rows(states_df, "workflow_id", "is_enabled", "last_run") == [
        ("a", True, 2),
        ("old", None, 2),
    ]


def test_incremental_loads_match_full_load(spark, samples, settings):
    run = Run(spark, samples / "sf0.1", settings)
    for cutoff in ("2024-07-01", "2025-01-01", "2100-01-01"):
        loaded_df = run.read(WORKFLOWS).filter(
            f"timestamp_millis({LOADED_AT}) < '{cutoff}'"
        )
        states_df = incremental.load_changed_workflows(
            spark, write_workflows(loaded_df, run, cutoff), settings
        )
    full_load_df = incremental.load_changed_workflows(spark, samples / "sf0.1")
    assert_same_rows(
        *(df.drop("inserted_run", "last_run") for df in (states_df, full_load_df))
    )


def write_workflows(workflows_df, run: Run, suffix: str) -> str:
    workflows_df.write.parquet(f"{run.out_dir}-{suffix}/workflows.parquet")
    return f"{run.out_dir}-{suffix}"
