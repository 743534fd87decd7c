"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.support import parse_datetime, collect_sorted_rows
from tillhouse import Run
from tillhouse.cli import EXIT_USAGE_ERROR, EXIT_DATA_ERROR, main
from tillhouse.jobs import JOBS


@pytest.fixture
def command(spark, settings):
    def run_cli(data_dir, *arguments: str) -> int:
        return main(
            [*arguments, "--data-dir", str(data_dir), "--out-dir", settings.out_dir]
        )

    return run_cli


def test_list_shows_every_job_with_description(capsys):
    assert main(["list"]) == 0
    listing = capsys.readouterr().out
    entries = [line.split() for line in listing.splitlines() if line[0] == " "]
    assert [entry[0] for entry in entries] == list(JOBS)
    assert all(entry[-1].endswith(".") for entry in entries)
    assert listing in (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()


def test_build_applies_as_of_and_time_zone_and_reports_failed_tests(
    spark, tables, settings, command
):
    data_dir = tables(
        shop_installs=[{"_created_at": "2025-01-01"}, {"_created_at": "2025-01-02"}]
    )
    options = ["--as-of", "2025-01-02T01:00+01:00", "--time-zone", "Europe/Berlin"]
    assert (
        command(data_dir, "build", "--select", "+stg_shops", *options)
        == EXIT_DATA_ERROR
    )
    shops_df = Run(spark, data_dir, settings).table("stg_shops").read()
    assert collect_sorted_rows(shops_df, "latest_installed_at_pt") == [
        (parse_datetime("2025-01-01 01:00"),)
    ]


def test_run_writes_job_output_idempotently(spark, samples, settings, command):
    assert command(samples / "sf0.001", "run", "dq_not_null") == 0
    assert command(samples / "sf0.001", "run", "dq_not_null") == 0
    assert spark.read.parquet(f"{settings.out_dir}/dq_not_null").count() == 11
    assert not list(Path(settings.out_dir).rglob("*.json"))


def test_lookups_and_payouts_are_loaded_from_csv_files(
    spark, tmp_path, settings, command
):
    payout_template = "p,,a.shops.example,,2025-06-15 10:00:00 UTC,,,{},,"
    files = {
        "lists/staff_subdomains.csv": "shop_subdomain\n ours \n",
        "payouts/may.csv": f"header\r\n{payout_template.format(1.5)}\r\n",
        "payouts/june 2025.csv": f"header\n{payout_template.format(2)}\nshort",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    assert (
        command("none", "run", "lookup_load", "--lookup-dir", f"{tmp_path}/lists") == 0
    )
    assert (
        command(
            "none", "run", "payout_export_load", "--payout-dir", f"{tmp_path}/payouts"
        )
        == 0
    )
    get_table = Run(spark, "none", settings).table
    assert collect_sorted_rows(get_table("staff_shops").read(), "shop_subdomain") == [
        ("ours",)
    ]
    assert collect_sorted_rows(get_table("payouts").read(), "sale") == [(1.5,), (2.0,)]
    assert collect_sorted_rows(get_table("payout_rejects").read(), "reject_reason") == [
        ("short_line",)
    ]


def test_settings_file_overrides_defaults_and_rejects_unknown_keys(
    spark, tables, tmp_path, command
):
    data_dir = tables(workflow_steps=[{"app": "sms"}, {"app": "fax"}])
    settings_path = tmp_path / "own.toml"
    settings_path.write_text('pro_apps = ["fax"]')
    assert (
        command(
            data_dir, "run", "workflow_step_labels", "--settings", str(settings_path)
        )
        == 0
    )
    labels = collect_sorted_rows(
        spark.table("workflow_step_labels"), "step_name", "is_pro_app"
    )
    assert labels == [("fax - fax", True), ("sms - sms", False)]
    settings_path.write_text('pro_app = ["fax"]')
    assert (
        command(
            data_dir, "run", "workflow_step_labels", "--settings", str(settings_path)
        )
        == EXIT_USAGE_ERROR
    )


def test_stale_sources_fail_the_freshness_check(samples, command):
    assert command(samples / "sf0.01", "freshness", "--as-of", "2025-06-30") == 0
    assert (
        command(samples / "sf0.01", "freshness", "--as-of", "2026-06-30")
        == EXIT_DATA_ERROR
    )


def test_resumed_build_reuses_original_as_of(spark, tables, settings, command):
    data_dir = tables()
    build_args = ["build", "--select", "currency_conversion_rates"]
    assert command(data_dir, *build_args, "--as-of", "2020-02-02") == 0
    assert command(data_dir, *build_args, "--resume") == 0
    rates_table = Run(spark, data_dir, settings).table("currency_conversion_rates")
    assert (
        rates_table.read().first().exchange_rate_at.year,
        rates_table.notes["attempt"],
    ) == (2020, 1)


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["test"], "no warehouse has been built"),
        (["build", "--select", "typo+"], "unknown model: typo"),
    ],
)
def test_usage_errors_are_reported_without_traceback(
    tables, command, capsys, arguments, complaint
):
    assert command(tables(), *arguments) == EXIT_USAGE_ERROR
    assert complaint in capsys.readouterr().err
