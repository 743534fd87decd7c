"""Boundary, tie and null cases for shop and workflow jobs, with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.made_up import FUNNEL_CSV_LINES, make_csv_rows
from tests.support import parse_datetime, collect_sorted_rows
from tillhouse.sources.tables import DELETED

STAFF = make_csv_rows(staff_subdomains=["ours"])


def make_shops(*names: str | None) -> list[dict]:
    return [{"uuid": name} for name in names]


def make_steps(workflow: str, *apps: str | None, **overrides) -> list[dict]:
    """Build one step per app: an input step followed by output steps."""
    return [
        {
            "automation": workflow,
            "app": app,
            "trigger_type": "output" if n else "input",
            "weight": n,
        }
        | overrides
        for n, app in enumerate(apps)
    ]


def make_name_value_pairs(*pairs: tuple) -> list[dict]:
    return [{"name": name, "value": value} for name, value in pairs]


def test_stg_workflows_filters_by_cutoff_shop_and_template(job):
    workflows = [
        {
            "_id": "last",
            "created_at": "2025-06-29 23:59:59.999999",
            "created_by": "a@ourstaff.example",
        },
        {
            "_id": "gone",
            "created_at": "2025-01-15 07:59",
            "created_by": "OURSTAFF",
            DELETED: True,
        },
        {"_id": "premium", "is_premium": True, DELETED: None},
        {"created_at": "2025-06-30"},
        {"created_at": None},
        {"template": None},
        {"template": "shopify/order/send_order_report_card_email"},
        {"uuid": "Shop"},
    ]
    staged = job("stg_workflows", shop_installs=[{}], workflows=workflows)
    columns = (
        "workflow_id",
        "created_on_pt",
        "is_created_by_staff",
        "is_premium",
        "is_deleted",
    )
    assert collect_sorted_rows(staged, *columns) == [
        ("gone", date(2025, 1, 14), False, False, True),
        ("last", date(2025, 6, 29), True, False, False),
        ("premium", date(2025, 1, 15), False, True, None),
    ]


def test_entitlements_use_latest_install_and_keep_duplicates(job):
    expired = {"name": "a", "value": None, "status": "expired"}
    installs = [
        {"entitlements": make_name_value_pairs(("old", "1"))},
        {"entitlements": [expired] * 2},
        *make_shops("none"),
    ]
    result = job("stg_shop_entitlements", shop_installs=installs)
    assert collect_sorted_rows(result) == [("shop", "a", None, "expired")] * 2


def test_charges_ignore_cutoff_and_handle_daylight_saving(job):
    charges = [
        {"created_at": "2025-03-09 09:59", "billed_amount": -1.0},
        {"created_at": "2025-03-09 10:00", "billed_amount": 0.0},
        {"created_at": "2026-07-01 06:59"},
        *make_shops(None, "unknown"),
    ]
    result = job("charges_mart", shop_installs=[{}], usage_charges=charges)
    assert collect_sorted_rows(
        result, "charged_at_pt", "charged_on_pt", "billed_amount"
    ) == [
        (parse_datetime("2025-03-09 01:59"), date(2025, 3, 9), -1.0),
        (parse_datetime("2025-03-09 03:00"), date(2025, 3, 9), 0.0),
        (parse_datetime("2026-06-30 23:59"), date(2026, 6, 30), None),
    ]


def test_steps_mart_keeps_deleted_steps_and_their_positions(job):
    steps = [
        {"weight": None},
        {"weight": 5, DELETED: True},
        {"weight": 5, DELETED: None},
    ]
    steps = [{"automation": "w", "trigger_type": "output"} | step for step in steps]
    result = job(
        "workflow_steps_mart",
        shop_installs=[{}],
        workflows=[{"_id": "w", DELETED: True}, {"_id": "unstaged", "template": None}],
        workflow_steps=steps + make_steps("unstaged", "a") + make_steps("unknown", "a"),
    )
    assert collect_sorted_rows(
        result, "position_in_workflow", "workflow_step_id", "is_deleted"
    ) == [
        (1, "0002", True),
        (2, "0003", None),
        (3, "0001", False),
    ]


def test_installs_without_workflows_share_one_lookup_row(job):
    installs = [*make_shops("a", "idle", None), {"uuid": "a", DELETED: True}]
    result = job(
        "shop_install_lookup",
        shop_installs=installs,
        workflows=make_shops("a", "a", "b", None),
    )
    assert collect_sorted_rows(result) == [(None, "0003"), ("a", "0004")]


def test_store_age_uses_local_calendar_days(job):
    # The installs are on Wednesday 15 January at 04:00 local time.
    created_times = [
        "2025-01-15T08:00:00Z",
        "2025-01-15T08:59:00+01:00",
        "2025-01-08T12:00:00Z",
    ]
    created_times += ["2025-01-07T12:00:00Z", "2025-01-20T12:00:00Z", None]
    installs = [
        {"uuid": str(n), "shopify": {"plan_name": "basic", "created_at": created_at}}
        for n, created_at in enumerate(created_times)
    ]
    installs[0]["wizard"] = {"builder": {"step": "complete"}}
    installs[1]["wizard"] = {"builder": {"step": "Complete"}}
    columns = (
        "store_age_days",
        "store_age_weeks",
        "store_age_bucket",
        "is_wizard_completed",
    )
    result = job("shop_store_profile", shop_installs=installs).toArrow()
    assert collect_sorted_rows(result, *columns) == [
        (None, None, "9-2nd Year+", False),
        (-5, -1, "2-First Week (Day 2-7)", False),
        (0, 0, "1-First Day", True),
        (1, 0, "2-First Week (Day 2-7)", False),
        (7, 1, "2-First Week (Day 2-7)", False),
        (8, 1, "3-First Month (After First Week)", False),
    ]
    assert set(collect_sorted_rows(result, "cohort_week", "cohort_month")) == {
        (date(2025, 1, 13), date(2025, 1, 1))
    }


def test_uses_last_price_per_action_even_if_null(job):
    price = "price_per_action"
    terms_by_shop = {
        "a": make_name_value_pairs(
            ("support", "csm"), ("support", "none"), (price, "2"), (price, "1")
        ),
        "b": make_name_value_pairs(("support", "CSM"), (price, "2"), (price, None)),
        "c": None,
    }
    installs = [
        {"uuid": shop, "entitlements": terms} for shop, terms in terms_by_shop.items()
    ]
    result = job("shop_support_terms", shop_installs=installs)
    assert collect_sorted_rows(result) == [
        ("a", True, "1"),
        ("b", False, None),
        ("c", False, None),
    ]


def test_gmv_comparison_excludes_nulls_from_averages(job):
    # Shop c installs on 31 January local time, and shop d in February.
    gmv_by_shop = {"a": (100, 99.5), "b": (None, None), "c": (300, 500), "d": (0, 0)}
    install_times = {"c": "2025-02-01 07:59", "d": "2025-02-01 08:00"}
    installs = [
        {
            "uuid": shop,
            "analytics": {
                "initial": {"orders_gmv": initial},
                "orders": {"gmv": current},
            },
        }
        | {"_created_at": install_times.get(shop, "2025-01-15")}
        for shop, (initial, current) in gmv_by_shop.items()
    ]
    result = job("shop_gmv_vs_cohort", shop_installs=installs)
    assert collect_sorted_rows(
        result,
        "shop_subdomain",
        "gmv_initial_vs_cohort",
        "gmv_current_vs_all",
        "gmv_tier",
    ) == [
        ("a", -0.5, -0.5, 1000),
        ("b", None, None, None),
        ("c", 0.5, 1.5, 1000),
        ("d", None, -1.0, 100),
    ]


def test_funnel_steps_use_earliest_event_timestamp(job):
    pick_event = {"event": "step_pick", "source": "flow"}
    events = [
        pick_event | {"ts": "2025-01-16"},
        pick_event | {"ts": "2025-01-15 13:00"},
        pick_event | {"user_id": "other"},
    ]
    result = job(
        "shop_funnel_steps",
        shop_installs=[{"_created_at": "2025-01-15 12:59"}],
        app_events=[*events, {"event": "draft", "source": "flow"}],
        lookup_lines=make_csv_rows(funnel_steps=FUNNEL_CSV_LINES),
    )
    assert collect_sorted_rows(
        result, "step_order", "achieved_at_pt", "hours_since_install"
    ) == [
        (1, parse_datetime("2025-01-15 04:59"), 0),
        (2, parse_datetime("2025-01-15 05:00"), 1),
    ]


WORKFLOW_BUILDER_TABLES = {
    "shop_installs": make_shops("shop", "idle", "long", "pro"),
    "workflows": [
        {"_id": "on", "enabled": True, "template": "t"},
        {"_id": "unsure", "enabled": None, "template": "T"},
        {"_id": "same", "enabled": False},
        {"_id": "stub", "enabled": True},
        {"_id": "gone", "enabled": True, "template": "x", DELETED: True},
        {"_id": "five", "uuid": "long"},
        {"_id": "one", "uuid": "pro", "enabled": True},
    ],
    "workflow_steps": [
        *make_steps("on", "a", "b"),
        *make_steps("on", "email", "a", None, **{DELETED: True}),
        *make_steps("unsure", "Z", "sms", "Slack", "b"),
        *make_steps("same", "a", "b"),
        *make_steps("stub", "A"),
        *make_steps("gone", *"cdefgh"),
        *make_steps("five", *"abcde"),
        *make_steps("one", "sms"),
    ],
}


def test_workflow_counts_and_required_plan(job):
    assert collect_sorted_rows(
        job("shop_workflow_counts", **WORKFLOW_BUILDER_TABLES)
    ) == [
        ("idle", 0, 0, 0, False, False, 0, 0, 1),
        ("long", 1, 0, 1, False, False, 5, 5, 3),
        ("pro", 0, 0, 1, True, False, 1, 1, 2),
        ("shop", 3, 1, 3, False, True, 4, 5, 2),
    ]


def test_integration_apps_include_deleted_steps_of_enabled_workflows(job):
    result = job("shop_integration_apps", **WORKFLOW_BUILDER_TABLES)
    assert collect_sorted_rows(result) == [
        ("idle", 0, 0),
        ("long", 0, 0),
        ("pro", 1, 1),
        ("shop", 4, 1),
    ]


def test_app_pairs_are_distinct_and_sorted_by_code_point(job):
    result = job("shop_app_pairs", **WORKFLOW_BUILDER_TABLES)
    assert collect_sorted_rows(result) == [
        ("long", "a - e"),
        ("pro", None),
        ("shop", "Z - b,a - b"),
    ]


def test_app_chains_rank_by_shops_then_workflows_then_text(job):
    app_shops = {"y": ["s1", "s2"], "z": ["s1", "s1", "s1"]} | {
        app: ["s1"] for app in "abcdefghI"
    }
    specs = [
        (f"{app}{n}", app, shop)
        for app, shops in app_shops.items()
        for n, shop in enumerate(shops)
    ]
    specs += [("ownerless", "y", None), ("short", None, "s1")]
    result = job(
        "top_app_chains",
        workflows=[
            {"_id": name, "uuid": shop, "enabled": name == "z0"}
            for name, _, shop in specs
        ],
        workflow_steps=[
            step for name, app, _ in specs for step in make_steps(name, "t", app)
        ],
    )
    ranked = collect_sorted_rows(
        result, "rank", "app_chain", "shops", "workflows", "enabled_workflows"
    )
    assert ranked[:3] == [
        (1, "t • y", 2, 2, 0),
        (2, "t • z", 1, 3, 1),
        (3, "t • I", 1, 1, 0),
    ]
    assert ranked[-1][:2] == (10, "t • g")


def test_customer_views_keep_unknown_shops_and_drop_staff_and_deleted_rows(job):
    shop_rows = make_shops("shop", "unknown", "ours", None)
    tables = {
        "shop_installs": [{}, {DELETED: True}],
        "workflows": [*shop_rows, {DELETED: None}],
        "workflow_steps": [{"automation": f"000{n}"} for n in range(1, 7)]
        + make_steps("0001", "a", **{DELETED: True}),
        "usage_charges": shop_rows,
        "lookup_lines": STAFF,
    }
    expected = [("0001", "shop", "0002"), ("0002", "unknown", None)]
    for name in ("customer_workflows", "customer_steps"):
        assert (
            collect_sorted_rows(job(name, **tables), "_id", "uuid", "merchant_id")
            == expected
        )
    assert collect_sorted_rows(job("customer_charges", **tables), "uuid") == [
        ("shop",),
        ("unknown",),
    ]


def test_stored_tables_include_extra_columns_for_analysts(spark, job):
    page_views = [
        {"context_campaign_source": "ad", "context_page_url": "/pricing"},
        {"context_page_url": "/apps/main/install"},
    ]
    tables = {
        "shop_installs": [{"billing": {"plan_name": "p"}, "utm_source": "server"}],
        "page_views": [view | {"anonymous_id": "browser"} for view in page_views],
        "workflow_tasks": [
            {"status": "fail", "metadata": {"trigger": {"step_type": "input"}}}
        ],
        "workflows": [{"_id": "w", "name": "Title"}],
        "workflow_steps": make_steps("w", "a", "b"),
        "app_users": [{"apps_blog_installedat": "2024-01-01"}],
    }
    task = {"status": "fail", "metadata": '{"trigger":{"step_type":"input"}}'}
    attribution = {
        "campaign_source": "ad",
        "landing_url": "/pricing",
        "anonymous_id": "browser",
    }
    expected = {
        "merchant_facts": {"shopify_plan_name": "basic", **attribution},
        "install_sources": {"client_source": "ad"},
        "task_billing_flags": task,
        "workflow_runs": task,
        "shops_mart": {
            "first_workflow_sort_title": "Title",
            "first_app_installed_at_utc": parse_datetime("2024-01-01"),
        },
    }
    for name, columns in expected.items():
        job(name, **tables)
        assert spark.table(name).select(*columns).first().asDict() == columns
