"""Test boundaries, ties and null handling in the revenue and growth jobs.

Inputs are synthetic and expected results are computed by hand.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.made_up import FUNNEL_CSV_LINES, make_csv_rows
from tests.support import collect_by_key, collect_sorted_rows
from tillhouse.sources.tables import DELETED

STAFF = make_csv_rows(staff_subdomains=["ours"])
PAYOUTS = make_csv_rows(
    export=[
        f"p,,{shop}.shops.example,,{time and time + ' UTC'},,,{sale},,"
        for shop, time, sale in [
            *[("shop", "2025-05-31 00:00:01", 1.004)] * 2,
            ("shop", "2025-05-31 00:00:00", 10),
            ("shop", "2025-04-01 00:00:00", 100),
            ("shop", "", -1000),
            ("lapsed", "2025-05-31 00:00:00", 5),
            ("blank", "2025-06-01 00:00:00", ""),
        ]
    ]
)


def booking(user_id: str, day: str, amount: float, uuid: str | None = "shop") -> dict:
    return {
        "user_id": user_id,
        "dt": day,
        "uuid": uuid,
        "inc_amount": amount,
        "daily_usage_revenue": amount,
    }


def test_payout_windows_start_strictly_after_midnight(job):
    result_df = job("payout_ltv", payout_lines=PAYOUTS)
    assert collect_sorted_rows(result_df) == [
        ("blank", None, None, None),
        ("shop", 2.01, 12.01, -887.99),
    ]


def test_suite_facts_keep_each_profile_and_default_to_zero(job):
    profiles = [
        {
            "apps_main_isactive": True,
            "apps_gate_isactive": True,
            "apps_blog_isactive": False,
        }
    ]
    profiles += [
        {"analytics_orders": 4},
        *({"uuid": shop} for shop in ("lapsed", "blank", "ours", None)),
    ]
    result_df = job(
        "suite_facts", app_users=profiles, payout_lines=PAYOUTS, lookup_lines=STAFF
    )
    assert collect_sorted_rows(
        result_df,
        "id",
        "ltv_last_90",
        "gate_is_live",
        "num_apps_live",
        "orders_30_days",
    ) == [
        ("0001", 12.01, True, 2, 0),
        ("0002", 12.01, False, 0, 4),
        ("0003", 0, False, 0, 0),
        ("0004", 0, False, 0, 0),
    ]


def test_arr_window_covers_preceding_thirty_days(job):
    ledger = [
        booking("a", "2025-05-01", 1.0),
        booking("a", "2025-05-01", 50.0, "double"),
    ]
    ledger += [booking("b", "2025-05-02", 2.0), booking("c", "2025-06-01", 4.0, None)]
    rows_by_day = collect_by_key(job("daily_arr_series", revenue_ledger=ledger), "day")
    assert len(rows_by_day) == 33
    expected = {
        "05-01": (1, 0, 0),
        "05-02": (2, 1, 1),
        "05-31": (0, 3, 1),
        "06-01": (4, 2, 1),
        "06-02": (0, 4, 0),
    }
    for day, (revenue, window_revenue, shop_count) in expected.items():
        assert rows_by_day[date.fromisoformat(f"2025-{day}")][1:] == pytest.approx(
            (revenue, 12.167 * window_revenue, shop_count)
        )


def test_usage_is_reconciled_to_the_cent_within_ledger_date_range(job):
    ledger = [booking("a", "2025-06-01", 1.0)] * 2 + [booking("b", "2025-06-03", 0.3)]
    charges = [
        ("a", "06-01 23:59", 1.0),
        ("a", "06-02", 5.0),
        ("b", "06-03", 0.1),
        ("b", "06-03", 0.2),
    ]
    charges += [
        ("b", "06-03", None),
        ("a", "06-04", 9.0),
        ("a", "05-31 23:59", 9.0),
        (None, "06-02", 9.0),
    ]
    charges = [
        {"merchant_id": m, "created_at": f"2025-{t}", "billed_amount": a}
        for m, t, a in charges
    ]
    assert collect_sorted_rows(
        job("usage_reconciliation", revenue_ledger=ledger, usage_charges=charges)
    ) == [
        ("a", date(2025, 6, 1), 1.0, 2.0, 1.0),
        ("a", date(2025, 6, 2), 5.0, 0.0, -5.0),
    ]


def test_duplicate_charges_must_be_positive_and_differ_only_by_id(job):
    charges = [
        {"billed_amount": amount}
        for amount in (0.1, 0.1, 0.1, 0.2, 0.0, 0.0, -1.0, -1.0)
    ]
    charges.append({"billed_amount": 0.1, "created_at": "2025-01-15 12:00:00.000001"})
    result_df = job("duplicate_charges", usage_charges=charges)
    assert collect_sorted_rows(
        result_df, "first_charge_id", "copies", "overcharged"
    ) == [("0001", 3, 0.2)]


def test_each_shop_counts_once_for_its_normalised_source(job):
    sources = [
        ("shop", "older"),
        ("shop", " Ads "),
        ("b", "ads"),
        ("c", " "),
        ("d", None),
        ("ours", "ads"),
    ]
    result_df = job(
        "revenue_by_install_source",
        shop_installs=[
            {"uuid": shop, "utm_source": source} for shop, source in sources
        ],
        app_users=[{"apps_main_activatedat": "2025-02-01"}] * 2 + [{"uuid": "b"}],
        revenue_ledger=[
            *(
                booking(user_id, "2025-06-01", amount)
                for user_id, amount in [("1", 3.0), ("1", 50.0), ("2", 1.0)]
            ),
            booking("3", "2025-06-01", 9.0, "no install"),
        ],
        lookup_lines=STAFF,
    )
    assert collect_sorted_rows(result_df) == [
        ("ads", 2, 1, 1, 4.0, 2.0),
        ("unknown", 2, 0, 0, 0.0, 0.0),
    ]


def test_installed_base_uses_latest_daily_event_and_resolves_ties_to_uninstall(job):
    history = [
        ("early", "install", "2023-01-01"),
        ("a", "install", "2024-01-01 23:59"),
        ("a", "install", "2024-01-02"),
    ]
    history += [
        ("a", "uninstall", "2024-01-03"),
        ("a", "install", "2024-01-03"),
        ("b", "uninstall", "2024-01-02"),
    ]
    events = [
        {"source": "lifecycle", "user_id": user_id, "event": event, "ts": ts}
        for user_id, event, ts in history
    ]
    rows_by_day = collect_by_key(job("daily_installed_base", app_events=events), "day")
    assert len(rows_by_day) == 731 and rows_by_day[date(2023, 7, 1)][2:] == (1, 0, 0)
    assert [rows_by_day[date(2024, 1, n)][2:] for n in (1, 2, 3)] == [
        (2, 1, 0),
        (2, 0, 0),
        (1, 0, 1),
    ]


def test_skipped_funnel_step_counts_as_completed(job):
    installs = [
        {"_created_at": "2025-02-01 07:59"},
        {"_created_at": "2025-03-01"},
        {"uuid": "idle"},
    ]
    result_df = job(
        "cohort_funnel_conversion",
        shop_installs=[*installs, {"_created_at": "2024-01-01", DELETED: True}],
        app_events=[
            {"event": "draft", "source": "workflow"},
            {"event": "switch_on", "source": "flow"},
        ],
        lookup_lines=make_csv_rows(funnel_steps=FUNNEL_CSV_LINES),
    )
    expected_steps = [
        (1, 2, 1.0, None),
        (2, 1, 0.5, 0.5),
        (3, 1, 0.5, 1.0),
        (4, 0, 0.0, 0.0),
        (6, 0, 0.0, None),
    ]
    assert collect_sorted_rows(result_df) == [
        (date(2025, 1, 1), step, 2, *metrics) for step, *metrics in expected_steps
    ]


def test_retention_counts_successful_tasks_by_local_month(job):
    installs = [{"_created_at": "2025-05-01 06:59"}, {"_created_at": "2025-06-10"}]
    timestamps = [
        "2025-04-01 06:59",
        "2025-04-01 07:00",
        "2025-06-01 07:00",
        "2025-06-02",
        None,
    ]
    tasks = [{"status": "success", "_created_at": ts} for ts in timestamps]
    tasks += [
        {"status": "fail", "_created_at": "2025-05-05"},
        tasks[1] | {"uuid": "unknown"},
    ]
    result_df = job(
        "cohort_retention",
        shop_installs=[*installs, {"uuid": "idle", "_created_at": "2025-04-10"}],
        workflow_tasks=tasks,
    )
    expected_months = [(0, 2, 1, 1, 0.5), (1, 2, 0, 0, 0.0), (2, 2, 1, 2, 0.5)]
    assert collect_sorted_rows(result_df) == [
        (date(2025, 4, 1), *month) for month in expected_months
    ]


def test_trial_converts_on_payment_within_thirty_days_after_trial_end(job):
    def make_trial(ends_at: str, trial_days=14, uuid: str = "shop") -> dict:
        millis = int(datetime.fromisoformat(f"{ends_at}Z").timestamp() * 1000)
        return {
            "uuid": uuid,
            "billing": {"plan": {"trial_ends": millis, "trial_days": trial_days}},
        }

    installs = [make_trial("2025-03-02T23:59"), make_trial("2025-02-28T00:00", "14.0")]
    installs += [
        make_trial("2025-03-03T00:00", 1.5),
        make_trial("2025-03-02T00:00", uuid="ours"),
        {},
    ]
    outside_ledger_range = [
        make_trial("2025-02-27T23:59"),
        make_trial("2025-03-04T00:00"),
    ]
    amounts_by_day = {
        "2025-03-02": 100,
        "2025-03-03": 1,
        "2025-04-01": 2,
        "2025-04-02": 100,
    }
    ledger = [booking("0001", day, amount) for day, amount in amounts_by_day.items()]
    ledger += [booking("0002", "2025-03-01", amount) for amount in (-5, 100)]
    result_df = job(
        "trial_conversion",
        shop_installs=installs + outside_ledger_range,
        revenue_ledger=ledger,
        lookup_lines=STAFF,
    )
    assert collect_sorted_rows(result_df) == [
        (date(2025, 2, 24), 14, 2, 1, 0.5, 3.0),
        (date(2025, 3, 3), None, 1, 0, 0.0, 0.0),
    ]
