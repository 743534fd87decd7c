"""Tests for the warehouse build: output tables, data tests, partial builds and failure recovery."""

from __future__ import annotations

import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import (
    assert_same_rows,
    parse_datetime,
    configured,
    run_sql_definition,
    collect_sorted_rows,
)
from tillhouse import Run, Settings
from tillhouse.marts.shops import shops_mart
from tillhouse.plans import warehouse
from tillhouse.sources.tables import CHARGES, INSTALLS, STEPS

MARTS = {"charges_mart", "workflow_steps_mart", "workflows_mart", "shops_mart"}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Run:
    """Build a complete warehouse from generated edge-case data."""
    folder = tmp_path_factory.mktemp("built")
    data_dir = EdgeCaseTableGenerator(seed=2).write(folder / "raw")
    settings = Settings(out_dir=str(folder / "warehouse"))
    warehouse.warehouse_build(spark, data_dir, settings)
    return Run(spark, data_dir, settings)


@pytest.fixture
def copy(built, settings) -> Run:
    """Copy the built warehouse so that a test can modify it."""
    shutil.copytree(built.out_dir, settings.out_dir)
    return Run(built.spark, built.data_dir, settings)


def get_input_files_by_model(run: Run) -> dict[str, list[str]]:
    return {
        model.name: sorted(run.table(model.name).read().inputFiles())
        for model in warehouse.MODELS
    }


def get_changed_models(run: Run, previous_files: dict[str, list[str]]) -> set[str]:
    return {
        name
        for name, files in get_input_files_by_model(run).items()
        if files != previous_files[name]
    }


def test_stages_are_in_dependency_order():
    pending = {model.name for model in warehouse.TABLES}
    for stage in warehouse.STAGES:
        assert not any(model.depends_on(pending) for model in stage)
        pending -= {model.name for model in stage}
    assert len(warehouse.MODELS) == 13


def test_model_selection():
    def select_names(*selectors):
        return [model.name for model in warehouse.select_models(selectors)]

    assert select_names("stg_workflows") == ["stg_workflows"]
    assert select_names("stg_charges+", "calendar_days") == [
        "calendar_days",
        "stg_charges",
        "charges_mart",
    ]
    assert select_names("+stg_shops") == ["staff_shops", "custom_apps", "stg_shops"]
    with pytest.raises(ValueError, match="stg_shop"):
        select_names("stg_shop+")


@pytest.mark.parametrize(
    "part",
    [
        "stg_shops",
        "shop_store_profile",
        "shop_gmv_vs_cohort",
        "shop_support_terms",
        "shop_activation",
        "shop_funnel_progress",
        "shop_workflow_counts",
        "shop_integration_apps",
        "shop_first_workflow",
        "shop_app_pairs",
        "suite_app_flags",
        "apps_used_lists",
    ],
)
def test_shops_mart_includes_each_upstream_model_once_per_shop(built, part):
    shops = run_sql_definition("stg_shops", built.data_dir).select(["shop_subdomain"])
    expected = shops.join(run_sql_definition(part, built.data_dir), "shop_subdomain")
    assert_same_rows(
        built.table("shops_mart").read().select(expected.column_names), expected
    )


def test_shops_mart_sets_trial_flag_and_admin_url(built):
    shops = built.table("shops_mart").read().collect()
    accounts = (
        built.table("stg_billing_accounts")
        .read()
        .filter("trial_ends_pt >= '2025-06-30'")
    )
    in_trial = {shop.shop_subdomain for shop in shops if shop.is_in_trial}
    assert in_trial and in_trial == {
        account.shop_subdomain for account in accounts.collect()
    }
    assert all(
        shop.admin_url.endswith(f"/shops/{shop.shop_subdomain}") for shop in shops
    )


def test_standalone_shops_mart_matches_full_build(built):
    assert_same_rows(
        shops_mart(built.spark, built.data_dir), built.table("shops_mart").read()
    )


@pytest.mark.parametrize("name", ["stg_shops", "shops_mart"])
def test_shop_table_files_are_range_partitioned_by_install_date(copy, name):
    with configured(
        copy.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        warehouse.build_models(copy, warehouse.select_models([name]))
    files = sorted(copy.spark.read.parquet(f"{copy.out_dir}/{name}").inputFiles())
    days = [
        pq.read_table(file)["first_installed_on_pt"].drop_null().to_pylist()
        for file in files
    ]
    assert len(files) > 3 and sum(days, []) == sorted(sum(days, []))


def test_data_test_failure_counts_match_brute_force(built):
    results = warehouse.warehouse_data_tests(
        built.spark, built.data_dir, built.settings
    ).collect()
    tables = {
        model.name: built.table(model.name).read().toArrow()
        for model in warehouse.MODELS
    }
    tables |= {
        source.name: built.read(source).toArrow() for source in (INSTALLS, CHARGES)
    }
    shops = tables["shops_mart"]["shop_subdomain"].to_pylist()
    failure_counters = {
        "not_null": lambda values: values.count(None),
        "unique": lambda values: sum(
            values.count(value) > 1 for value in set(values) - {None}
        ),
        "relationships": lambda values: sum(
            value not in [None, *shops] for value in values
        ),
        "min_rows": lambda values: len(values) < 4000,
        "equal_rowcount": lambda values: len(values) != len(shops),
        "not_null_proportion": lambda values: values.count(None) > len(values) / 10,
    }
    assert len(results) == len({result[:3] for result in results}) == 56
    for model, test, column, count, passed in results:
        expected = failure_counters[test](
            tables[model][0 if column == "*" else column].to_pylist()
        )
        assert (count, passed) == (expected, expected == 0), (model, test, column)
    num_failed = sum(not result.passed for result in results)
    assert built.table(warehouse.TEST_RESULTS).notes == {
        "passed": False,
        "failed_tests": num_failed,
    }


def test_downstream_rebuild_leaves_other_tables_unchanged(copy):
    original_files = get_input_files_by_model(copy)
    backdated_run = Run(
        copy.spark,
        copy.data_dir,
        replace(copy.settings, as_of=parse_datetime("2025-06-01")),
    )
    warehouse.build_models(backdated_run, warehouse.select_models(["stg_workflows+"]))
    rebuilt = {"stg_workflows", "stg_workflow_steps", *MARTS} - {"charges_mart"}
    assert get_changed_models(copy, original_files) == rebuilt
    assert {
        row.model for row in warehouse.describe_build(copy).collect() if row.rebuilt
    } == rebuilt
    assert (
        copy.table("workflows_mart")
        .read()
        .filter("created_at_pt >= '2025-06-01'")
        .isEmpty()
    )
    shops, staged = (copy.table(name).read() for name in ("shops_mart", "stg_shops"))
    assert collect_sorted_rows(shops, "install_id") == collect_sorted_rows(
        staged, "install_id"
    )


def test_build_raises_when_upstream_table_is_missing(built, settings):
    run = Run(built.spark, built.data_dir, settings)
    with pytest.raises(FileNotFoundError, match="stg_charges"):
        warehouse.build_models(run, warehouse.select_models(["charges_mart"]))


def test_interrupted_build_resumes_without_reusing_stale_tables(built, copy):
    original_files = get_input_files_by_model(copy)
    failing_df = copy.read(STEPS).withColumn(
        "metadata", F.concat("metadata", F.raise_error("stopped"))
    )
    with pytest.raises(Exception, match="stopped"):
        warehouse.build_models(
            Run(copy.spark, copy.data_dir, copy.settings, {STEPS.name: failing_df})
        )
    unfinished = {"stg_workflow_steps", *MARTS}
    assert get_changed_models(copy, original_files) == set(original_files) - unfinished

    with pytest.raises(ValueError, match="cannot resume"):
        changed_settings = replace(copy.settings, as_of=parse_datetime("2025-07-01"))
        warehouse.build_models(
            Run(copy.spark, copy.data_dir, changed_settings), resume=True
        )

    files_before_resume = get_input_files_by_model(copy)
    warehouse.build_models(copy, resume=True)
    assert get_changed_models(copy, files_before_resume) == unfinished
    attempts = dict(
        collect_sorted_rows(warehouse.describe_build(copy), "model", "attempt")
    )
    assert attempts == {name: 2 if name in unfinished else 1 for name in original_files}
    for name in original_files:
        assert_same_rows(copy.table(name).read(), built.table(name).read())


def test_models_downstream_of_failed_test_can_be_skipped(built, settings):
    counts = warehouse.warehouse_build(
        built.spark, built.data_dir, settings, skip_after_failure=True
    )
    failed_models = {
        row.model
        for row in built.table(warehouse.TEST_RESULTS).read().collect()
        if row.failures
    }
    expected_models = [
        model for model in warehouse.MODELS if not model.depends_on(failed_models)
    ]
    assert "stg_shops" in failed_models
    assert {row.model for row in counts.collect()} == {
        model.name for model in expected_models
    }
