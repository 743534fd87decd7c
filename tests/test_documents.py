"""Tests for JSON edge cases in jobs, using synthetic and deliberately malformed documents."""

from __future__ import annotations

import json

import pytest

from tests.support import collect_by_key, collect_sorted_rows

VALID_JSON = json.dumps(
    {
        "trigger": {"_id": "step", "step_type": "input"},
        "depth_parent_id": "top",
        "is_test": True,
    }
)
METADATA = {
    "top": "{}",
    "sound": VALID_JSON,
    "twice": f"{VALID_JSON},{VALID_JSON}",
    "junk": f"{VALID_JSON}]junk",
}
TASKS = [
    {"_id": name, "status": "success", "metadata": text}
    for name, text in METADATA.items()
]


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("workflow_runs", ["run_id"], [("sound",)]),
        ("step_run_stats", ["run_count"], [(1,)]),
        ("task_metadata_flat", ["trigger_id"], [(None,), (None,), (None,), ("step",)]),
        (
            "task_run_trees",
            ["root_task_id", "tasks"],
            [("junk", 1), ("top", 2), ("twice", 1)],
        ),
    ],
)
def test_json_with_trailing_text_is_invalid(job, name, columns, expected):
    result_df = job(name, workflow_tasks=TASKS, workflow_steps=[{"_id": "step"}])
    assert collect_sorted_rows(result_df, *columns) == expected


def test_flag_requires_boolean_in_valid_json(job):
    tasks = [*TASKS, {"metadata": {"is_test": "true"}}]
    results_by_column = collect_by_key(
        job("dq_boolean_both_values", workflow_tasks=tasks), "column_name"
    )
    assert results_by_column["metadata.is_test"][2:] == (1, 0, 4, False)


def test_first_parent_is_extracted_regardless_of_later_elements(job):
    parents = [
        [{"task_id": "a"}, "x"],
        [{"task_id": 7}, [1], None],
        ["x", {"task_id": "a"}],
        [],
        "x",
    ]
    flags_df = job(
        "task_billing_flags",
        workflow_tasks=[{"metadata": {"parents": p}} for p in parents],
    )
    automation_ids = [
        automation_id
        for _, automation_id in collect_sorted_rows(
            flags_df, "task_id", "automation_id"
        )
    ]
    assert automation_ids == ["a", "7", "0003", "0004", "0005"]


def test_execution_time_accepts_any_integer_representation(job):
    raw_values = ["12", "12.0", '"12"', "1e3", "12.5", '"soon"', "true", "null", "1e30"]
    metadata = [
        '{"trigger":{"trigger_key":"k"},"execution_time":%s}' % value
        for value in raw_values
    ]
    quantiles_df = job(
        "approx_execution_quantiles", workflow_tasks=[{"metadata": m} for m in metadata]
    )
    assert collect_sorted_rows(quantiles_df, "tasks", "p50_ms", "max_ms") == [
        (4, 12, 1000)
    ]
