"""Boundary, tie and null cases for task and event jobs, with hand-computed expected results."""

from __future__ import annotations

from datetime import date

from tests.made_up import FUNNEL_CSV_LINES, make_csv_rows
from tests.support import parse_datetime, collect_sorted_rows
from tillhouse.sources.tables import DELETED, LOADED_AT

FREE_ENTITLEMENT = "unbilled_automation_entitlement"


def task(
    status: str | None = "success", step_type: str | None = "input", **fields
) -> dict:
    """Build a task row for step 's' of workflow 'w'."""
    trigger = {"_id": "s", "step_type": step_type}
    return {
        "status": status,
        "metadata": {"trigger": trigger, "automation": {"_id": "w"}, **fields},
    }


def created_at_field(timestamp: str | None) -> dict:
    return {"_created_at": timestamp}


def test_is_billable_is_null_only_if_no_condition_is_false(job):
    cases = [
        (task("fail", unbillable_reason="other"), True),
        (task(None), None),
        (task(step_type=None), None),
        ({"status": "success", "metadata": "{"}, None),
        (task("skip", None), False),
        (task("ready"), False),
        (task(None, "Input"), False),
        (task(None, None, unbillable_reason=FREE_ENTITLEMENT), False),
    ]
    excluded = [
        task() | {"uuid": "ours"},
        task() | {"uuid": None},
        task() | {DELETED: None},
    ]
    result = job(
        "task_billing_flags",
        workflow_tasks=[row for row, _ in cases] + excluded,
        shop_installs=[{}, {DELETED: True, **created_at_field("2020-01-01")}],
        lookup_lines=make_csv_rows(staff_subdomains=["ours"]),
    )
    flags = [
        row[1:]
        for row in collect_sorted_rows(result, "task_id", "merchant_id", "is_billable")
    ]
    assert flags == [("0002", expected) for _, expected in cases]


def test_stg_tasks_keeps_all_tasks_and_extracts_metadata_fields(job):
    tasks = [
        task(parents=[{"task_id": "p"}], child_fails=2, is_test=False),
        {"metadata": "{", DELETED: True},
    ]
    columns = ("_id", "step_id", "first_parent_id", "child_fails", "is_test")
    result = job("stg_tasks", workflow_tasks=tasks)
    assert collect_sorted_rows(result, *columns) == [
        ("0001", "s", "p", "2", False),
        ("0002", None, None, None, None),
    ]


RUNS = [
    task() | created_at_field("2025-05-31"),
    task(is_test="true") | created_at_field("2025-05-31 00:00:00.000001"),
    task("stop") | created_at_field("2025-06-01"),
    task(None) | created_at_field(None),
    task(is_test=True) | created_at_field("2020-01-01"),
    *[
        task("stop", "output", parents=[{"task_id": run_id}])
        for run_id in ("0001", "0001", "0003")
    ],
    task("stop", "output", parents=[{"task_id": "0002"}]) | {DELETED: True},
]
VIEWS = [
    *[{"id": "twice", "context_page_url": "https://a.example/workflows/w?tab=1"}] * 2,
    *[
        {"context_page_url": f"/workflows/{suffix}"}
        for suffix in ("w/edit", "w2", "x/workflows/w", "W")
    ],
]
EDITS = [
    {"id": event_id, "workflow_id": "w", "event": event}
    for event_id, event in [
        ("1", "switch_on"),
        ("1", "switch_on"),
        ("2", "builder_switch_on"),
        ("3", "draft"),
    ]
]


def test_workflow_run_stats_count_runs_tests_and_stops(job):
    result = job(
        "workflow_run_stats",
        workflows=[{"_id": "w"}, {"_id": "idle"}],
        workflow_tasks=RUNS,
    )
    assert collect_sorted_rows(result) == [
        ("idle", 0, 0, None, 0, 0, 0, 0, 0, None),
        ("w", 4, 2, 0.5, 2, 1, 1, 2, 1, parse_datetime("2025-05-30 17:00")),
    ]


def test_engagement_counts_duplicate_events_once(job):
    result = job(
        "workflow_engagement",
        workflows=[{"_id": "w"}],
        page_views=VIEWS,
        app_events=EDITS,
    )
    assert collect_sorted_rows(result) == [("w", 2, 0, 2, True, False, True)]


def test_activity_is_reported_for_staged_workflows_only(job):
    workflows = [{"_id": "w"}, {"_id": "w2", "template": None}]
    tables = {"workflow_tasks": RUNS, "page_views": VIEWS, "app_events": EDITS}
    result = job("workflow_activity", shop_installs=[{}], workflows=workflows, **tables)
    columns = (
        "run_stopped_rate",
        "thirty_day_stopped_count",
        "test_success_rate",
        "page_view_count",
    )
    assert collect_sorted_rows(result, "workflow_id", *columns) == [
        ("w", 0.5, 1, 1.0, 2)
    ]


def test_step_run_stats_count_only_executed_tasks(job):
    tasks = [
        task(status)
        for status in ("success", "fail", "fail", "stop", "ready", "skip", None)
    ]
    steps = [{"_id": "s", DELETED: True}, {"_id": "S"}]
    result = job(
        "step_run_stats",
        workflow_steps=steps,
        workflow_tasks=[*tasks, task() | {DELETED: True}],
    )
    assert [row[3:] for row in collect_sorted_rows(result)] == [
        (0, 0, 0, None),
        (4, 1, 2, 0.25),
    ]


def test_workflow_facts_keep_all_tied_first_and_last_steps(job):
    steps = [("input", 0, "a"), ("input", 0, "b"), ("input", 1, "c")]
    steps += [
        ("output", 7, "x"),
        ("output", 7, "x"),
        ("output", 6, "y"),
        ("output", None, "z"),
    ]
    result = job(
        "workflow_facts",
        workflows=[{"_id": "w"}, {"_id": "bare"}, {DELETED: True}],
        workflow_steps=[
            {
                "automation": "w",
                "trigger_type": trigger_type,
                "weight": weight,
                "app": app,
                DELETED: app == "b",
            }
            for trigger_type, weight, app in steps
        ],
        workflow_tasks=[
            task("fail") | created_at_field("2025-01-01 08:00"),
            task(),
            task("skip"),
            task(None),
        ],
    )
    run_stats = (parse_datetime("2025-01-01"), parse_datetime("2025-01-15 04:00"), 2, 1)
    assert collect_sorted_rows(result) == [
        ("bare", None, 0, None, None, None, None, 0, 0),
        *[("w", None, 7, first_app, "x", *run_stats) for first_app in "aabb"],
    ]


def test_replay_must_be_strictly_later_than_original_task(job):
    specs = [
        ("a", None, 1, "success"),
        ("b", "a", 2, "fail"),
        ("c", "b", 3, "stop"),
        ("d", "a", 3, None),
    ]
    specs += [
        ("e", "a", 1, "fail"),
        ("f", "e", 2, "success"),
        ("g", "purged", 2, "fail"),
    ]
    tasks = [
        task(status, replay_of=original_id)
        | {"_id": task_id, **created_at_field(f"2025-01-0{day}")}
        for task_id, original_id, day, status in specs
    ]
    result = job(
        "task_replay_chains",
        workflow_tasks=[*tasks, task(replay_of="a") | created_at_field(None)],
    )
    assert collect_sorted_rows(result) == [
        ("a", 3, 2, "d", None, False),
        ("e", 1, 1, "f", "success", True),
    ]


def test_usage_is_metered_per_local_day(job):
    tasks = [
        task("fail", execution_time="5") | created_at_field("2025-01-15 08:00"),
        task(execution_time=7, unbillable_reason=FREE_ENTITLEMENT),
        {"status": "fail", "metadata": "{"},
        task() | created_at_field("2025-01-15 07:59") | {LOADED_AT: 99},
        *[
            task() | overrides
            for overrides in (created_at_field(None), {"uuid": None}, {DELETED: True})
        ],
    ]
    assert collect_sorted_rows(job("stream_daily_usage", workflow_tasks=tasks)) == [
        ("shop", date(2025, 1, 14), 1, 0, 1, 0),
        ("shop", date(2025, 1, 15), 3, 2, 1, 12),
    ]


def test_activation_handles_late_arriving_tasks_and_breaks_ties_by_id(job):
    tasks = [task() | {LOADED_AT: n} for n in range(50)] + [
        task() | created_at_field("2024-01-01") | {LOADED_AT: 99}
    ]
    tasks += [task() | {"uuid": "short"}] * 49 + [
        task("skip") | {"uuid": "short"},
        task() | created_at_field(None),
    ]
    result = job("stream_activation", workflow_tasks=tasks)
    assert collect_sorted_rows(result) == [
        (
            "shop",
            parse_datetime("2024-01-01"),
            parse_datetime("2025-01-15 12:00"),
            "0049",
            51,
        )
    ]


def test_late_event_updates_timestamp_without_regressing_funnel_step(job):
    arrivals = [
        ("draft", "workflow", 5),
        ("builder_draft", "flow", 3),
        ("step_pick", "flow", 1),
        ("switch_on", "flow", 9),
    ]
    events = [
        {
            "event": event,
            "source": source,
            "ts": f"2025-01-0{day}",
            "received_at": f"2025-02-0{n}",
        }
        for n, (event, source, day) in enumerate(arrivals, 1)
    ]
    lookup_rows = make_csv_rows(funnel_steps=FUNNEL_CSV_LINES)
    result = job(
        "stream_funnel_progress",
        app_events=[*events, events[0] | {"user_id": None}],
        lookup_lines=lookup_rows,
    )
    assert collect_sorted_rows(result) == [("shop", 3, parse_datetime("2025-01-03"), 2)]


def test_data_moved_counts_transfers_from_successful_tasks(job):
    def make_child_task(run_id: str, status: str = "success") -> dict:
        return task(status, "output", parents=[{"task_id": run_id}])

    runs = [
        task("fail") | created_at_field("2025-05-31 00:01"),
        task() | created_at_field("2025-05-31"),
        task(),
    ]
    child_tasks = [
        make_child_task("0001"),
        make_child_task("0003", "fail"),
        make_child_task("0003") | {DELETED: True},
    ]
    transfers = [
        ("0001", 100),
        ("0004", 5),
        ("0004", 5),
        ("0004", 2),
        ("0002", 1),
        ("0003", 0),
    ]
    transfers += [
        ("0003", None),
        ("0005", 9),
        ("0006", 9),
        ("0007", 9),
        (None, 9),
        ("purged", 9),
    ]
    result = job(
        "workflow_data_moved",
        workflows=[{"_id": "w"}, {"_id": "idle"}],
        workflow_tasks=[*runs, *child_tasks, task(is_test=True)],
        task_transfers=[
            {"task_id": task_id, "records": records} for task_id, records in transfers
        ],
    )
    assert collect_sorted_rows(result) == [
        ("idle", 0, 0, 0, 0, 0, 0, None, None),
        ("w", 3, 2, 8, 1, 1, 7, 2 / 3, 1.0),
    ]
