"""Command-line interface for scheduled and manual runs."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime
from pathlib import Path

from pyspark.errors import AnalysisException, DateTimeException

from tillhouse.jobs import JOBS, JOBS_BY_SUBJECT
from tillhouse.plans import warehouse
from tillhouse.plans.closing import daily_close
from tillhouse.quality.freshness import source_freshness
from tillhouse.relations import Run
from tillhouse.session import start_session
from tillhouse.settings import Settings

# Exit codes: 2 if the command cannot run; 3 if it ran but the data failed a test or is stale.
EXIT_USAGE_ERROR = 2
EXIT_DATA_ERROR = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command is _list_jobs:
        return _list_jobs()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        settings = _load_settings(options)
        return options.command(
            Run(start_session(), options.data_dir, settings), options
        )
    except (
        ValueError,
        FileNotFoundError,
        AnalysisException,
        DateTimeException,
    ) as error:
        print(f"tillhouse: error: {error}", file=sys.stderr)
        return EXIT_USAGE_ERROR


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data-dir", required=True, help="folder of the raw tables")
    common.add_argument("--out-dir", required=True, help="folder of the stored tables")
    common.add_argument(
        "--as-of",
        type=_utc_time,
        help="cut-off and run date, as an ISO date or time in UTC (default: now)",
    )
    common.add_argument(
        "--lookup-dir", help="folder of the hand-kept lists, as CSV files"
    )
    common.add_argument(
        "--payout-dir", help="folder of the payout exports, as CSV files"
    )
    common.add_argument(
        "--landing-dir", help="folder of the raw tables that streams follow"
    )
    common.add_argument("--time-zone", help="zone of the local times")
    common.add_argument("--settings", type=Path, help="TOML file of further settings")
    common.add_argument(
        "--range-rows", type=int, help="rows per partition of an upserted table"
    )
    common.add_argument(
        "--period",
        choices=["day", "week", "month"],
        help="partitions of a new table of quick uninstalls",
    )

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Merchant warehouse jobs."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=_get_docstring_summary(handler)
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)
    build_parser = add_command("build", _build, common)
    build_parser.add_argument(
        "--select", nargs="+", default=(), metavar="[+]MODEL[+]", help="only these"
    )
    build_parser.add_argument(
        "--resume", action="store_true", help="finish a build that was stopped"
    )
    build_parser.add_argument(
        "--skip-after-failure",
        action="store_true",
        help="build nothing on top of a failed test",
    )
    close_parser = add_command("close", _close, common)
    close_parser.add_argument(
        "--closes-week",
        action=argparse.BooleanOptionalAction,
        help="take the weekly snapshot too (default: on Mondays)",
    )
    add_command("test", _test, common)
    add_command("freshness", _freshness, common)
    run_parser = add_command("run", _run_job, common)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from 'tillhouse list'"
    )
    run_parser.add_argument(
        "--use-stored", action="store_true", help="read models as they are stored"
    )
    run_parser.add_argument(
        "--every", dest="stream_interval", help="keep streaming, as in '1 minute'"
    )
    return parser


def _load_settings(options: argparse.Namespace) -> Settings:
    """Load settings. CLI options override the settings file, which overrides the defaults."""
    field_names = {field.name for field in fields(Settings)}
    overrides = tomllib.loads(options.settings.read_text()) if options.settings else {}
    if invalid_keys := overrides.keys() - (field_names - {"as_of", "out_dir"}):
        raise ValueError(
            f"{options.settings} cannot set {', '.join(sorted(invalid_keys))}"
        )
    overrides = {
        name: tuple(v) if isinstance(v, list) else v for name, v in overrides.items()
    }
    overrides["as_of"] = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    overrides |= {
        name: value
        for name, value in vars(options).items()
        if name in field_names and value
    }
    return Settings(**overrides)


def _list_jobs() -> int:
    """List all jobs."""
    for subject, jobs in JOBS_BY_SUBJECT.items():
        print(subject)
        for job in jobs:
            print(f"  {job.__name__:28}{_get_docstring_summary(job)}")
    return 0


def _build(run: Run, options: argparse.Namespace) -> int:
    """Build the warehouse and run its data tests."""
    settings = run.settings
    if options.resume and options.as_of is None:
        settings = replace(
            settings, as_of=warehouse.get_last_cut_off(run) or settings.as_of
        )
    warehouse.warehouse_build(
        run.spark,
        run.data_dir,
        settings,
        select=options.select,
        resume=options.resume,
        skip_after_failure=options.skip_after_failure,
    ).show(truncate=False)
    return _report_test_results(run)


def _close(run: Run, options: argparse.Namespace) -> int:
    """Book the day's revenue and refresh the fact tables and weekly snapshots."""
    totals = daily_close(
        run.spark, run.data_dir, run.settings, closes_week=options.closes_week
    )
    totals.show(100, truncate=False)
    return 0


def _test(run: Run, _: argparse.Namespace) -> int:
    """Run the data tests against the stored warehouse."""
    if not any(run.table(model.name).exists for model in warehouse.MODELS):
        raise FileNotFoundError(f"no warehouse has been built in {run.out_dir}")
    warehouse.run_data_tests(run)
    return _report_test_results(run)


def _freshness(run: Run, _: argparse.Namespace) -> int:
    """Check how long ago the raw tables were last loaded."""
    report = source_freshness(
        run.spark, run.data_dir, run.settings, check_times=[run.settings.as_of]
    )
    report.show(truncate=False)
    return 0 if report.filter("status = 'error'").isEmpty() else EXIT_DATA_ERROR


def _run_job(run: Run, options: argparse.Namespace) -> int:
    """Run one job, store its result and show the first rows."""
    JOBS[options.job](run.spark, run.data_dir, run.settings).show()
    return 0


def _report_test_results(run: Run) -> int:
    metadata = run.table(warehouse.TEST_RESULTS).notes
    print(f"failed data tests: {metadata['failed_tests']}")
    return 0 if metadata["passed"] else EXIT_DATA_ERROR


def _get_docstring_summary(func) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed
