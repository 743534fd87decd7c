"""Test that data quality checks pass on valid tables and report exact failures on invalid ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.support import parse_datetime, collect_sorted_rows
from tillhouse import Run, Source
from tillhouse.quality import checks, expectations
from tillhouse.quality.freshness import FreshnessThreshold, source_freshness
from tillhouse.sources.tables import EVENTS, TASKS

CHILD = Source("child", "key string")
PARENT = Source("parent", "key string")
DATA_TESTS = (
    expectations.not_null(CHILD, "key"),
    expectations.not_null_proportion(CHILD, "key", 0.9),
    expectations.unique(CHILD, "key"),
    expectations.relationships(CHILD, "key", PARENT),
    expectations.orphan_percent(CHILD, "key", PARENT),
    expectations.accepted_values(CHILD, "key", ["a", "b", "c", "x"]),
    expectations.accepted_range(CHILD, "code", low=ord("a"), high=ord("c")),
    expectations.both_values(PARENT, "is_a"),
    expectations.equal_rowcount(CHILD, PARENT),
    expectations.min_rows(PARENT, 3),
)


@pytest.fixture
def keys(spark):
    def create_keys_df(*values):
        df = spark.createDataFrame([(value,) for value in values], "key string")
        return df.withColumns({"code": F.ascii("key"), "is_a": F.col("key") == "a"})

    return create_keys_df


def test_valid_tables_pass(spark, settings, keys):
    run = Run(
        spark, "unused", settings, {"child": keys(*"abc"), "parent": keys(*"abc")}
    )
    expectations.record_outcomes(
        run, "outcomes", expectations.evaluate(run, DATA_TESTS)
    )
    assert run.table("outcomes").notes == {"passed": True, "failed_tests": 0}


def test_failures_are_counted_stored_and_logged(spark, settings, keys, caplog):
    inputs = {
        "child": keys("a", "a", "a", "x", "x", "A", None, None),
        "parent": keys("a", None),
    }
    run = Run(spark, "unused", settings, inputs)
    outcomes_df = expectations.record_outcomes(
        run, "outcomes", expectations.evaluate(run, DATA_TESTS)
    )
    assert dict(collect_sorted_rows(outcomes_df, "test", "failures")) == {
        "not_null": 2,
        "not_null_proportion": 1,
        "unique": 2,
        "relationships": 3,
        "orphan_percent": 50,
        "accepted_values": 1,
        "accepted_range": 3,
        "both_values": 1,
        "equal_rowcount": 1,
        "min_rows": 1,
    }
    assert "child.key fails relationships: 3 failures" in caplog.text


@pytest.mark.parametrize(("known", "percent"), [(199, 1), (200, 0)])
def test_orphan_share_rounds_half_up(keys, known, percent):
    result_df = checks.orphan_share(
        keys("x", None, *["a"] * known), "key", keys("a", "a", None), "key"
    )
    assert collect_sorted_rows(result_df) == [(known + 1, 1, percent, percent == 0)]


def test_fill_rate_equal_to_threshold_passes(keys):
    assert checks.check_fill_rates(keys(None, *["a"] * 9), {"key": 0.9}).first().passed


def test_boolean_coverage_does_not_treat_null_as_distinct_value(keys):
    flags = {"stuck": F.col("key") != "z", "sound": F.col("key") == "a"}
    coverage_df = checks.check_boolean_coverage(keys("a", "b", None), flags)
    assert collect_sorted_rows(coverage_df) == [
        ("sound", 1, 1, 1, True),
        ("stuck", 2, 0, 1, False),
    ]


def test_freshness_thresholds_trigger_only_when_strictly_exceeded(spark, tables):
    data_dir = tables(app_events=[{"received_at": "2025-01-01 00:00"}])
    thresholds = [
        FreshnessThreshold(EVENTS, "received_at", warn_hours=1, error_hours=2),
        FreshnessThreshold(TASKS),
    ]
    check_times = [
        parse_datetime(f"2025-01-01 {time}")
        for time in ("01:00", "01:30", "02:00", "02:00:00.000001")
    ]
    report_df = source_freshness(
        spark, data_dir, check_times=check_times, limits=thresholds
    )
    statuses = [
        status
        for *_, status in collect_sorted_rows(
            report_df, "table_name", "checked_at", "status"
        )
    ]
    assert statuses == ["pass", "warn", "warn", "error"] + ["error"] * 4
