"""Build the warehouse's lookups, staging models and marts in order, then run their data tests."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from datetime import datetime
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.marts.charges import CHARGES_MART, CHARGES_MART_TESTS
from tillhouse.marts.shops import SHOPS_MART, SHOPS_MART_TESTS
from tillhouse.marts.workflows import STEPS_MART, WORKFLOWS_MART
from tillhouse.operators.columns import union_by_name, tag_rows
from tillhouse.quality import expectations
from tillhouse.relations import Model, Relation, Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sinks.journal import Journal
from tillhouse.sinks.table import CommitMetadata
from tillhouse.sources.lookups import LOOKUPS
from tillhouse.sources.tables import CHARGES, INSTALLS
from tillhouse.staging import billing
from tillhouse.staging.calendar import CALENDAR
from tillhouse.staging.rates import CONVERSION_RATES, RATE_TESTS
from tillhouse.staging.shops import SHOP_TESTS, STG_SHOPS
from tillhouse.staging.steps import STG_STEPS
from tillhouse.staging.suite_users import STG_SUITE_USERS, SUITE_USER_TESTS
from tillhouse.staging.workflows import STG_WORKFLOWS, WORKFLOW_TESTS

log = logging.getLogger(__name__)

# Tables within a stage depend only on earlier stages and are built concurrently.
STAGES = (
    LOOKUPS,
    (CONVERSION_RATES, CALENDAR, STG_SHOPS),
    (
        STG_SUITE_USERS,
        billing.STG_BILLING_ACCOUNTS,
        billing.STG_ENTITLEMENTS,
        billing.STG_CHARGES,
        STG_WORKFLOWS,
    ),
    (STG_STEPS,),
    (CHARGES_MART, STEPS_MART, WORKFLOWS_MART),
    (SHOPS_MART,),
)
TABLES = tuple(model for stage in STAGES for model in stage)
MODELS = tuple(model for model in TABLES if model not in LOOKUPS)

TESTS = (
    expectations.unique(INSTALLS, "_id"),
    expectations.not_null(INSTALLS, "_id"),
    expectations.not_null(INSTALLS, "_created_at"),
    expectations.unique(CHARGES, "_id"),
    expectations.not_null(CHARGES, "_id"),
    expectations.not_null(CHARGES, "created_at"),
    *RATE_TESTS,
    *SUITE_USER_TESTS,
    *SHOP_TESTS,
    *billing.BILLING_ACCOUNT_TESTS,
    *billing.ENTITLEMENT_TESTS,
    *billing.CHARGE_TESTS,
    *WORKFLOW_TESTS,
    *CHARGES_MART_TESTS,
    *SHOPS_MART_TESTS,
    expectations.relationships(CHARGES_MART, "shop_subdomain", SHOPS_MART),
    expectations.equal_rowcount(billing.STG_BILLING_ACCOUNTS, SHOPS_MART),
)

TEST_RESULTS = "warehouse_data_tests"


def select_models(selectors: Iterable[str]) -> list[Model]:
    """Select models by name. A trailing '+' adds downstream models; a leading '+' adds upstream ones."""
    by_name = {model.name: model for model in TABLES}
    selected = set()
    for selector in selectors:
        name = selector.strip("+")
        if name not in by_name:
            raise ValueError(f"unknown model: {name}")
        selected.add(by_name[name])
        if selector.endswith("+"):
            selected.update(model for model in TABLES if model.depends_on({name}))
        if selector.startswith("+"):
            selected.update(
                model for model in TABLES if by_name[name].depends_on({model.name})
            )
    return [model for model in TABLES if model in selected]


def build_models(
    run: Run,
    models: Collection[Model] = TABLES,
    *,
    resume: bool = False,
    skip_after_failure: bool = False,
) -> None:
    """Rebuild the tables of ``models``, reading all other models from their stored tables.

    With ``resume``, continue an interrupted build of the same models and settings, keeping the
    tables it already committed. With ``skip_after_failure``, tests run after every stage,
    and a model downstream of a failed test keeps its previous table.
    """
    metadata = _begin_build(run, models, resume)
    failed = (
        _find_failing_relations(run, [INSTALLS, CHARGES])
        if skip_after_failure
        else set()
    )
    for stage in STAGES:
        selected = [model for model in stage if model in models]
        runnable = [model for model in selected if not model.depends_on(failed)]
        pending = [
            m
            for m in runnable
            if run.table(m.name).notes.get("build") != metadata["build"]
        ]
        for model in stage:
            if model in selected and model not in runnable:
                log.warning(
                    "skipping %s, which is downstream of a failed test", model.name
                )
            if model not in pending:
                run.reuse(model)
        _build_concurrently(run, pending, metadata)
        if skip_after_failure:
            failed |= _find_failing_relations(run, runnable)


def run_data_tests(run: Run) -> DataFrame:
    """Run the declared tests against the stored tables, then store and return the results.

    Tests that reference a model with no stored table are skipped.
    """
    missing = {model for model in TABLES if not run.table(model.name).exists}
    for model in TABLES:
        run.reuse(model)
    tests = [test for test in TESTS if missing.isdisjoint(test.relations)]
    return expectations.record_outcomes(
        run, TEST_RESULTS, expectations.evaluate(run, tests)
    )


def describe_build(run: Run) -> DataFrame:
    """Return one row per stored model, with its ``row_count``.

    ``rebuilt`` is true if the latest build wrote the table; ``attempt`` is the attempt that wrote it.
    """
    latest_build_id = _open_build_journal(run).latest.get("build")
    tables = {model.name: run.table(model.name) for model in MODELS}
    count_dfs = [
        tag_rows(
            table.read().agg(F.count("*").alias("row_count")),
            model=name,
            rebuilt=latest_build_id is not None
            and table.notes.get("build") == latest_build_id,
            attempt=table.notes.get("attempt", 1),
        )
        for name, table in tables.items()
        if table.exists
    ]
    schema = "model string, rebuilt boolean, attempt int, row_count bigint"
    return (
        union_by_name(count_dfs) if count_dfs else run.spark.createDataFrame([], schema)
    )


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    select: Sequence[str] = (),
    resume: bool = False,
    skip_after_failure: bool = False,
) -> DataFrame:
    """Build the lookups and all thirteen models, run the data tests and return the row counts.

    ``settings`` provides the output directory, cut-off and time zone. ``select`` limits the build
    using the selector syntax of ``select_models``. See ``build_models`` for the other options.
    """
    run = Run(spark, data_dir, settings)
    models = select_models(select) if select else TABLES
    build_models(run, models, resume=resume, skip_after_failure=skip_after_failure)
    run_data_tests(run)
    return describe_build(run).select("model", "row_count")


def warehouse_data_tests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build any missing models, then run every declared data test and return the results."""
    run = Run(spark, data_dir, settings)
    if missing := [model for model in TABLES if not run.table(model.name).exists]:
        build_models(run, missing)
    return run_data_tests(run)


def get_last_cut_off(run: Run) -> datetime | None:
    """Return the cut-off of the most recently started build, which a resumed build must reuse."""
    latest_entry = _open_build_journal(run).latest
    return (
        datetime.fromisoformat(latest_entry["request"]["as_of"])
        if latest_entry
        else None
    )


def _open_build_journal(run: Run) -> Journal:
    return Journal(run.spark, f"{run.out_dir}/_builds")


def _begin_build(run: Run, models: Collection[Model], resume: bool) -> CommitMetadata:
    """Record the attempt and return the commit metadata that marks a table as written by this build."""
    journal = _open_build_journal(run)
    request = {
        "data_dir": run.data_dir,
        "models": sorted(model.name for model in models),
        **{
            name: str(value)
            for name, value in asdict(run.settings).items()
            if name != "out_dir"
        },
    }
    metadata = {"build": uuid4().hex, "attempt": 1}
    if resume and journal.latest:
        last_request = journal.latest["request"]
        if changed_keys := [
            name for name, value in request.items() if last_request.get(name) != value
        ]:
            raise ValueError(
                f"cannot resume: the last build differs in {', '.join(changed_keys)}"
            )
        metadata = {
            "build": journal.latest["build"],
            "attempt": journal.latest["attempt"] + 1,
        }
    journal.add({**metadata, "request": request})
    return metadata


def _build_concurrently(
    run: Run, models: Sequence[Model], metadata: CommitMetadata
) -> None:
    """Build models in parallel. If one fails, the rest finish so a resumed build can reuse them."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(run.spark)(run.build), model, metadata
            )
            for model in models
        ]
    for future in futures:
        future.result()


def _find_failing_relations(run: Run, relations: Collection[Relation]) -> set[str]:
    """Return the names of relations that fail a test, deferring tests that need a non-upstream table."""
    tests = [
        test
        for test in TESTS
        if test.relations[0] in relations
        and all(
            test.relations[0].depends_on({other.name}) for other in test.relations[1:]
        )
    ]
    results = expectations.evaluate(run, tests).collect() if tests else []
    return {result.model for result in results if not result.passed}
