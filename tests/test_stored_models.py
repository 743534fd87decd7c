"""Tests that jobs return the same results from stored models without reading their raw sources."""

from __future__ import annotations

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import assert_same_rows, run_sql_definition
from tillhouse import Settings
from tillhouse.jobs import JOBS
from tillhouse.sources.tables import TASKS


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    """Stage the task log and return raw directories with and without it, plus the settings."""
    raw_dir, no_tasks_dir, out_dir = map(
        tmp_path_factory.mktemp, ("raw", "rest", "warehouse")
    )
    settings = Settings(out_dir=str(out_dir), use_stored=True)
    JOBS["stg_tasks"](spark, EdgeCaseTableGenerator(seed=6).write(raw_dir), settings)
    for table_path in raw_dir.iterdir():
        if table_path.stem != TASKS.name:
            (no_tasks_dir / table_path.name).symlink_to(table_path)
    return raw_dir, no_tasks_dir, settings


@pytest.mark.parametrize(
    "job",
    [
        "task_billing_flags",
        "workflow_runs",
        "event_funnel_phase",
        "workflow_activity",
        "step_run_stats",
        "task_run_trees",
        "task_replay_chains",
        "workflow_facts",
        "merchant_facts",
        "weekly_funnel_snapshot",
    ],
)
def test_task_jobs_run_from_staged_log(spark, staged, job):
    raw_dir, no_tasks_dir, settings = staged
    assert_same_rows(
        JOBS[job](spark, no_tasks_dir, settings), run_sql_definition(job, raw_dir)
    )


def test_stored_models_are_read_only_when_use_stored_is_set(spark, tables, settings):
    JOBS["stg_shops"](spark, tables(shop_installs=[{"uuid": "old"}]), settings)
    data_dir = tables(shop_installs=[{"uuid": "new"}])
    for use_stored, expected_shop in ((False, "new"), (True, "old")):
        terms = JOBS["shop_support_terms"](
            spark, data_dir, replace(settings, use_stored=use_stored)
        )
        assert terms.first().shop_subdomain == expected_shop


@pytest.mark.parametrize("use_stored", [False, True])
def test_task_views_preserve_all_source_columns(spark, tables, settings, use_stored):
    metadata = '{"trigger":{"step_type":"input"},"automation":{"_id":"w"}}'
    data_dir = tables(workflow_tasks=[{"status": "success", "metadata": metadata}])
    path = f"{data_dir}/{TASKS.name}.parquet"
    settings = replace(settings, use_stored=use_stored)
    raw_table = pq.read_table(path)
    for name in ("Queue.Name", "step_type", "raw_size", "workflow_id"):
        raw_table = raw_table.append_column(name, [[f"own {name}"]])
    pq.write_table(raw_table, path)
    if use_stored:
        JOBS["stg_tasks"](spark, data_dir, settings)
        tables()

    (task,) = raw_table.to_pylist()
    expected = task | {"workflow_id": "w", "raw_workflow_id": "own workflow_id"}
    for job in ("task_billing_flags", "workflow_runs"):
        JOBS[job](spark, data_dir, settings)
        (output_row,) = pq.read_table(f"{settings.out_dir}/{job}").to_pylist()
        assert output_row.items() >= expected.items()
