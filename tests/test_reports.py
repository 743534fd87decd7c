"""Test the reporting layer, file load and conversion reports.

Cases with hand-computed results use synthetic data.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.made_up import make_csv_rows
from tests.support import collect_sorted_rows
from tillhouse.growth.conversion import DIMENSIONS, compute_activation_by_dimension
from tillhouse.plans.reports import publish_reports


def test_load_files_accounts_for_every_line(job):
    payouts = [
        "p,,a,,2025-06-01 00:00:00 UTC,,,0.1,,",
        "",
        "short",
        "p,,,,,,,0.2,,",
        "p,,a,,,,,x,,",
    ]
    result_df = job(
        "load_files",
        payout_lines=make_csv_rows(june=payouts, empty=[]),
        lookup_lines=make_csv_rows(
            custom_apps=["a, much, 2025-01-01,", " "], unknown=["x"]
        ),
    )
    assert collect_sorted_rows(result_df) == [
        ("lookups", "custom_apps.csv", 1, 2, 0, 2, None, None),
        ("payouts", "empty.csv", 0, 0, 0, 1, None, None),
        ("payouts", "june.csv", 2, 4, 2, 2, 4, 0.3),
    ]


def test_cross_sell_excludes_simultaneous_installs_in_both_directions(job):
    blog_install_times = [
        "2025-01-02",
        "2025-01-05",
        "2025-01-01 23:59",
        "2024-12-31",
        None,
    ]
    profiles = [
        {
            "uuid": str(n),
            "apps_main_installedat": "2025-01-01 23:59",
            "apps_blog_installedat": time,
        }
        for n, time in enumerate(blog_install_times)
    ]
    app_pairs = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(job("suite_cross_sell", app_users=profiles))
    }
    assert len(app_pairs) == 90 and app_pairs["gate", "main"] == (0, 0, None, None)
    assert app_pairs["main", "blog"] == (3, 2, 2 / 3, 2.5) and app_pairs[
        "blog", "main"
    ] == (1, 1, 1.0, 1.0)


def test_activation_keeps_null_segment_and_median_excludes_unactivated_shops(spark):
    rows = [
        (True, True, -1),
        (True, True, 4),
        (None, False, None),
        (False, False, None),
    ]
    shops_df = spark.createDataFrame(
        rows, "flag boolean, is_activated boolean, days_to_activation int"
    )
    result_df = compute_activation_by_dimension(
        shops_df.withColumns(dict.fromkeys(DIMENSIONS, F.col("flag")))
    )
    assert collect_sorted_rows(
        result_df.filter("dimension = 'is_mql'").drop("dimension")
    ) == [
        (None, 1, 0, 0.0, 0.0, None),
        ("false", 1, 0, 0.0, 0.0, None),
        ("true", 2, 2, 1.0, 2.0, 1.5),
    ]
