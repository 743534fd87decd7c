"""Business rule edge cases, tested on small synthetic inputs with hand-computed results."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from tests.made_up import FUNNEL_CSV_LINES, make_csv_rows
from tests.support import parse_datetime, collect_by_key, collect_sorted_rows
from tillhouse import Run, Settings, attach
from tillhouse.facts.suite import installs_to_shop_list, publish_shop_lists
from tillhouse.sources.tables import DELETED, INSTALLS


def test_development_install_counts_as_first_install_but_not_latest_record(job):
    installs = [
        {"_created_at": "2023-01-01 12:00", DELETED: True},
        {"_created_at": "2024-01-01 12:00", "shopify": {"plan_name": "partner_test"}},
        {"_created_at": "2024-02-01 12:00", "status": "uninstalled"},
        {"_created_at": "2024-02-02 12:00", "shopify": {"plan_name": "affiliate"}},
        {"_created_at": "2025-06-30 00:00"},
    ]
    profile = {"id": "shop", "apps_main_uninstalledat": "2024-02-02 03:00"}
    (shop,) = job("stg_shops", shop_installs=installs, app_users=[profile]).collect()
    assert shop.install_id == "0003"
    assert shop.first_installed_at_pt == parse_datetime("2024-01-01 04:00")
    assert shop.minutes_until_uninstall == -60


def test_duplicate_custom_app_rows_aggregate_to_min_and_max_dates(job):
    terms = ["1, 2024-01-10, 2024-02-01", "1, 2024-03-01, 2024-04-01"]
    lines = make_csv_rows(
        custom_apps=[f"{shop}, {t}" for shop in ("custom", "shop") for t in terms]
    )
    staged_df = job(
        "stg_shops", shop_installs=[{"status": "inactive"}], lookup_lines=lines
    )
    timestamp_columns = (
        "first_installed_at_pt",
        "latest_installed_at_pt",
        "uninstalled_at_pt",
    )
    assert collect_sorted_rows(staged_df, "shop_subdomain", *timestamp_columns) == [
        (
            "custom",
            parse_datetime("2024-01-09 16:00"),
            parse_datetime("2024-02-29 16:00"),
            None,
        ),
        (
            "shop",
            parse_datetime("2025-01-15 04:00"),
            parse_datetime("2025-01-15 04:00"),
            parse_datetime("2024-04-01"),
        ),
    ]


def test_latest_exchange_rate_is_used_even_if_null(job):
    quotes = [
        ("EUR", 1, 0.9),
        ("EUR", 2, None),
        ("GBP", 2, None),
        ("GBP", 2, 0.7),
        ("USD", 2, 1.1),
    ]
    rates = [
        {
            "base_currency_id": "USD",
            "quote_currency_id": currency,
            "rate_date": date(2025, 6, day),
            "rate": rate,
        }
        for currency, day, rate in quotes
    ]
    latest_df = job("currency_conversion_rates", currency_rates=rates)
    assert collect_sorted_rows(latest_df, "currency", "in_usd") == [
        ("EUR", None),
        ("GBP", 0.7),
        ("USD", 1.0),
    ]


def test_gmv_is_converted_to_usd_and_null_for_custom_apps(job):
    gmv_df = job(
        "shop_gmv_vs_cohort",
        shop_installs=[
            {
                "shopify": {"plan_name": "basic", "currency": "EUR"},
                "analytics": {"orders": {"gmv": 49.5}},
            }
        ],
        currency_rates=[
            {
                "base_currency_id": "USD",
                "quote_currency_id": "EUR",
                "rate_date": "2025-06-01",
                "rate": 2,
            }
        ],
        lookup_lines=make_csv_rows(custom_apps=["custom, 1, 2024-01-01,"]),
    )
    columns = (
        "shop_subdomain",
        "gmv_current_usd",
        "gmv_tier",
        "currency_not_supported",
    )
    assert collect_sorted_rows(gmv_df, *columns) == [
        ("custom", None, None, True),
        ("shop", 100.0, 1000, False),
    ]


def test_is_mql_is_null_for_low_gmv_and_missing_plan(job):
    profiles = [
        {"uuid": "big", "analytics_gmv": 3000.5, "analytics_currency": "USD"},
        {"uuid": "small", "analytics_gmv": 3000.0, "analytics_currency": "USD"},
        {"uuid": "small", "shopify_planname": "unlimited", "createdat": "2025-01-01"},
        {"uuid": "basic", "shopify_planname": "basic"},
    ]
    leads_df = job("stg_suite_users", app_users=profiles)
    assert collect_sorted_rows(leads_df, "shop_subdomain", "is_mql") == [
        ("basic", False),
        ("big", True),
        ("small", None),
    ]


def test_first_app_installed_follows_configured_order(job):
    profile = {
        "apps_page_installedat": "2020-01-01",
        "apps_blog_installedat": "2021-01-01",
        "apps_main_installedat": "2022-01-01",
    }
    assert (
        job("suite_app_flags", app_users=[profile]).first().first_app_installed
        == "blog"
    )
    flags_df = job(
        "suite_app_flags", Settings(sibling_apps=("page", "blog")), app_users=[profile]
    )
    assert flags_df.first().first_app_installed == "page"
    assert "has_gate" not in flags_df.columns


def test_launch_session_date_is_null_when_other_meta_entries_exist(job):
    launch = {"name": "launchsessiondate", "value": "2025-02-01"}
    installs = [
        {"uuid": "a", "meta": [launch]},
        {"uuid": "b", "meta": [launch, {"name": "owner"}]},
    ]
    shops = collect_by_key(
        job("shop_activation", shop_installs=installs), "shop_subdomain"
    )
    assert (
        shops["a"].launch_session_date
        == shops["b"].latest_launch_date
        == date(2025, 2, 1)
    )
    assert shops["b"].launch_session_date is None


def test_activation_date_is_earliest_across_profiles(job):
    profiles = [
        {"apps_main_activatedat": day} for day in ("2025-01-20", None, "2025-01-14")
    ]
    shop = job("shop_activation", shop_installs=[{}], app_users=profiles).first()
    assert (shop.activation_date_pt, shop.days_to_activation) == (date(2025, 1, 14), -1)


def test_meta_entries_are_stored_as_multiset_union(spark, job, settings):
    x, y, z = ({"name": name, "value": None} for name in "xyz")
    job(
        "stg_shops",
        settings,
        shop_installs=[{"meta": [x, y, x]}, {"meta": [z, None, x]}],
    )
    assert [entry.name for entry in spark.table("stg_shops").first().meta] == list(
        "xxyz"
    )


def test_deleted_steps_keep_their_position(job):
    steps = [
        {"automation": "w", "weight": None},
        {"automation": "w", "weight": 2, DELETED: True},
        {"automation": "w", "weight": 1},
    ]
    staged_df = job("stg_workflow_steps", workflow_steps=steps)
    positions = collect_sorted_rows(
        staged_df, "workflow_step_id", "position_in_workflow"
    )
    assert positions == [("0001", 3), ("0002", 2), ("0003", 1)]


def test_chain_falls_back_to_deleted_steps_only_when_null(job):
    steps = [
        {
            "automation": "gone",
            "app": "sms",
            "operation_id": "order_send",
            DELETED: True,
        },
        {"automation": "mute", "app": "sms", DELETED: True},
        {"automation": "mute", "app": None},
    ]
    chains_df = job("workflow_chains", workflow_steps=steps)
    assert collect_sorted_rows(
        chains_df, "workflow_id", "app_chain", "step_chain_with_deleted"
    ) == [
        ("gone", None, "sms → sms - orders_send"),
        ("mute", "", ""),
    ]


def test_app_pair_is_selected_by_id_in_mart_and_by_position_in_first_workflow(job):
    steps = [
        ("input", 0, "a"),
        ("input", 1, "b"),
        ("output", 1, "c"),
        ("output", 0, "d"),
    ]
    source_rows = {
        "shop_installs": [{}],
        "workflows": [{"_id": "w"}],
        "workflow_steps": [
            {
                "automation": "w",
                "trigger_type": trigger_type,
                "weight": weight,
                "app": app,
            }
            for trigger_type, weight, app in steps
        ],
    }
    assert (
        job("workflows_mart", **source_rows).first().source_destination_pair == "a - d"
    )
    assert (
        job("shop_first_workflow", **source_rows).first().first_workflow_app_pair
        == "b - c"
    )


def test_funnel_step_uses_earliest_matching_event(job):
    events = [
        {"source": "flow", "event": "builder_draft", "ts": "2025-02-02"},
        {"source": "workflow", "event": "draft", "ts": "2025-02-01"},
        {"source": "flow", "event": "switch_on", "ts": "2025-02-03"},
    ]
    lines = make_csv_rows(funnel_steps=FUNNEL_CSV_LINES)
    shop = job(
        "shop_funnel_progress",
        shop_installs=[{}],
        app_events=events,
        lookup_lines=lines,
    ).first()
    assert shop[1:] == (
        3,
        "3-Drafted",
        parse_datetime("2025-01-31 16:00"),
        True,
        False,
        False,
    )


def test_session_joins_installs_in_same_calendar_minute(job):
    events = [
        {"source": "lifecycle", "event": "install", "ts": "2025-06-01 10:00:59"},
        {"source": "lifecycle", "event": "uninstall", "ts": "2025-06-29 23:59:59"},
    ]
    installs = [
        {"_created_at": "2025-06-01 10:00:00", "billing": {"plan_price": 0.005}},
        {"_created_at": "2025-06-01 10:00:30", "billing": {"plan_price": 0.004}},
        {"_created_at": "2025-06-01 10:01:00", "billing": {"plan_price": 99}},
    ]
    churn_df = job("weekly_churn", app_events=events, shop_installs=installs)
    assert collect_sorted_rows(churn_df) == [(date(2025, 6, 23), 2, 1)]


def test_usage_is_attributed_to_latest_install_and_revenue_by_install_id(spark, job):
    trigger_metadata = {
        "trigger": {"step_type": "input"},
        "parents": [{"task_id": "first"}],
    }
    facts_df = job(
        "merchant_facts",
        Settings(activation_tasks=2),
        shop_installs=[{"billing": {"plan_name": "basic"}}] * 2,
        workflow_tasks=[
            {"_created_at": f"2025-01-{day}", "metadata": trigger_metadata}
            for day in (14, 17, 20)
        ],
        revenue_ledger=[{"user_id": "0001", "dt": "2025-05-31", "inc_amount": 2.5}],
    )
    columns = (
        "automations_all_time",
        "activated_at",
        "days_to_first_task",
        "ltv_last_30",
        "ltv_last_90",
    )
    assert collect_sorted_rows(facts_df, "merchant_id", *columns) == [
        ("0001", 0, None, None, 0, 2.5),
        ("0002", 1, parse_datetime("2025-01-17"), 2, 0, 0),
    ]
    assert collect_sorted_rows(
        spark.table("merchant_facts_by_shop"), "merchant_id"
    ) == [("0002",)]


def test_activation_threshold_is_inclusive(job):
    activation_settings = Settings(activation_tasks=2)
    task = {
        "_created_at": "2025-06-01",
        "metadata": {"trigger": {"step_type": "input"}},
    }
    source_rows = {
        "shop_installs": [{"billing": {"plan_name": "basic"}}],
        "workflow_tasks": [task, task],
        "app_users": [{"apps_main_isactive": True}],
        "app_events": [
            {"source": "flow", "ts": ts} for ts in ("2025-06-01", "2025-06-01 00:01")
        ],
    }
    assert (
        job("merchant_facts", activation_settings, **source_rows).first().is_activated
    )
    snapshot = job("weekly_funnel_snapshot", activation_settings, **source_rows).first()
    assert (snapshot.activated, snapshot.heavy_users) == (1, 1)
    phases = collect_sorted_rows(
        job("event_funnel_phase", activation_settings, **source_rows),
        "id",
        "funnel_phase",
    )
    assert phases == [("0001", "activated"), ("0002", "onboarding")]


def test_install_source_breaks_timestamp_ties_by_highest_id(job):
    page_view = {
        "user_id": "browsed",
        "context_page_url": "https://www.example/apps/main/install",
    }
    sources_df = job(
        "install_sources",
        shop_installs=[
            {"utm_source": "low"},
            {"utm_source": "high"},
            {"uuid": "browsed"},
        ],
        page_views=[
            {**page_view, "anonymous_id": name, "context_campaign_source": name}
            for name in ("low", "high")
        ],
    )
    assert collect_sorted_rows(sources_df, "uuid", "combined_source") == [
        ("browsed", "high"),
        ("shop", "high"),
    ]


def test_revenue_movements_compare_closing_days_of_months_with_ledger_entries(job):
    entries = [
        ("a", "2025-01-31", 1.0),
        ("b", "2025-03-30", 2.0),
        (None, "2025-03-31", 9.0),
        ("a", "2025-03-31", 9.0),
        ("a", "2025-04-02", 1.5),
    ]
    ledger = [
        {"uuid": shop, "dt": day, "daily_plan_revenue": revenue}
        for shop, day, revenue in entries
    ]
    assert collect_sorted_rows(
        job("monthly_revenue_movements", revenue_ledger=ledger)
    ) == [
        (date(2025, 3, 1), "lost", 1, 0.0, -30.0),
        (date(2025, 3, 1), "new", 1, 60.0, 60.0),
        (date(2025, 4, 1), "lost", 1, 0.0, -60.0),
        (date(2025, 4, 1), "returned", 1, 45.0, 45.0),
    ]


def test_flattened_metadata_preserves_number_formatting_and_long_strings(job):
    label = "x: 1.0 " * 20_000
    metadata = f'{{"memory":1.50,"enqueued":1e3,"external_label":"{label}","parents":[{{"n":1}}]}}'
    task = job("task_metadata_flat", workflow_tasks=[{"metadata": metadata}]).first()
    assert (task.memory, task.enqueued, task.parents) == ("1.50", "1e3", '[{"n":1}]')
    assert task.external_label == label


def test_rejected_payouts_are_stored_with_file_name_and_line_number(spark, job):
    lines = [
        ",,a,,2025-01-31 09:30:00 UTC,,,-4.50",
        "",
        "a,b",
        ",,a,,soon,,,n/a",
        ',,a,,,,,"1,204.00"',
    ]
    job("payout_export_load", payout_lines=make_csv_rows(january=lines))
    assert collect_sorted_rows(spark.table("payouts"), "shop", "sale") == [("a", -4.5)]
    assert collect_sorted_rows(
        spark.table("payout_rejects"), "file_name", "line_no", "reject_reason"
    ) == [
        ("january.csv", 4, "short_line"),
        ("january.csv", 5, "bad_time"),
        ("january.csv", 6, "bad_sale"),
    ]


def test_shop_lists_with_different_schemas_are_unioned(spark, tables):
    lines = make_csv_rows(staff_subdomains=["ours"])
    run = Run(spark, tables(shop_installs=[{}, {"uuid": "ours"}], lookup_lines=lines))
    main_df = installs_to_shop_list(run.read(INSTALLS))
    union_df = publish_shop_lists(
        run, {"main": main_df, "blog": main_df.drop("status")}
    )
    assert collect_sorted_rows(
        union_df, "app_handle", "uuid", "status", "created_at_pt"
    ) == [
        ("blog", "shop", None, parse_datetime("2025-01-15 04:00")),
        ("main", "shop", "active", parse_datetime("2025-01-15 04:00")),
    ]


def test_published_report_is_readable_from_new_session(spark, job, settings):
    tokyo_settings = replace(settings, time_zone="Asia/Tokyo")
    job(
        "workflow_runs",
        tokyo_settings,
        workflow_tasks=[{"metadata": {"trigger": {"step_type": "input"}}}],
    )
    new_session = spark.newSession()
    assert attach(new_session, settings.out_dir) == ["workflow_runs"]
    assert new_session.table("workflow_runs").first().created_at_pt == parse_datetime(
        "2025-01-15 21:00"
    )
