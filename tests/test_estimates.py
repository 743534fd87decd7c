"""Compare sketch-based estimates with exact counts and ranks computed in Python."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import EdgeCaseTableGenerator
from tillhouse.sources.tables import DELETED
from tillhouse.usage.estimates import (
    approx_execution_quantiles,
    approx_rolling_activity,
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, spark, samples, tmp_path_factory):
    if request.param == "sample":
        return str(samples / "sf0.1")
    return EdgeCaseTableGenerator(seed=4).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def tasks(data_dir):
    rows = pq.read_table(f"{data_dir}/workflow_tasks.parquet").to_pylist()
    return [task for task in rows if task[DELETED] is False and task["_created_at"]]


def field(task: dict, *path):
    try:
        value = json.loads(task["metadata"])
        for key in path:
            value = value[key]
    except (ValueError, TypeError, LookupError):
        return None
    return value


def test_rolling_distinct_counts_are_within_tolerance(spark, data_dir, tasks):
    shops_by_day = defaultdict(set)
    automations_by_day = defaultdict(set)
    for task in tasks:
        day = task["_created_at"].date()
        shops_by_day[day] |= {task["uuid"]} - {None}
        automations_by_day[day].add(field(task, "parents", 0, "task_id") or task["_id"])
    date_spine = [
        min(shops_by_day) + timedelta(days=n)
        for n in range((max(shops_by_day) - min(shops_by_day)).days + 1)
    ]
    rows = approx_rolling_activity(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (d, w) for d in date_spine for w in (7, 30, 90)
    ]
    for day, window_days, *estimates in rows:
        for estimate, ids_by_day in zip(
            estimates, (shops_by_day, automations_by_day), strict=True
        ):
            exact = len(
                set().union(
                    *[ids_by_day[day - timedelta(days=n)] for n in range(window_days)]
                )
            )
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir, tasks):
    durations_by_group = defaultdict(list)
    for task in tasks:
        key, ms = field(task, "trigger", "trigger_key"), str(
            field(task, "execution_time")
        )
        if key is not None and re.fullmatch(r"-?\d+", ms):
            durations_by_group[key, task["_created_at"].date().replace(day=1)].append(
                int(ms)
            )
    rows = approx_execution_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(durations_by_group)
    for key, month, count, max_ms, *estimates in rows:
        durations = durations_by_group[key, month]
        assert (count, max_ms) == (len(durations), max(durations))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in durations
            assert sum(ms <= estimate for ms in durations) / count >= quantile - 0.005
            assert sum(ms < estimate for ms in durations) / count <= quantile + 0.005
