"""Build the reporting layer in one run: the analyst-facing reports and their column profiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.facts import installs, merchants, suite, workflows
from tillhouse.growth import attribution, lifecycle
from tillhouse.operators.columns import alias_columns, union_by_name, tag_rows
from tillhouse.relations import Run
from tillhouse.revenue.payouts import payout_ltv
from tillhouse.settings import DEFAULT_SETTINGS, MAIN_APP, Settings
from tillhouse.sources.lookups import STAFF
from tillhouse.sources.tables import INSTALLS
from tillhouse.staging.installs import shop_install_lookup
from tillhouse.usage import metadata, tasks

# Reports are listed in dependency order.
REPORTS = (
    payout_ltv,
    suite.suite_facts,
    shop_install_lookup,
    installs.launch_sessions,
    tasks.task_billing_flags,
    tasks.workflow_runs,
    metadata.task_metadata_flat,
    installs.install_billing_wide,
    workflows.workflow_facts,
    attribution.first_touch_attribution,
    attribution.install_sources,
    lifecycle.install_sessions,
    merchants.merchant_facts,
)


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    sibling_lists: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Publish all reports for the run date and return row and non-null counts for each column.

    ``sibling_lists`` holds other apps' shop lists, which are unioned with the main app's installs.
    """
    run = Run(spark, data_dir, settings)
    run.build(STAFF)
    main_app_shops = {MAIN_APP: suite.installs_to_shop_list(run.read(INSTALLS))}
    suite.publish_shop_lists(run, main_app_shops | dict(sibling_lists or {}))
    for report in REPORTS:
        report(spark, data_dir, settings)
    names = [
        "suite_shops_union",
        *(job.__name__ for job in REPORTS),
        "merchant_facts_by_shop",
    ]
    profiles_df = union_by_name(
        tag_rows(_profile_columns(spark.table(name)), report=name) for name in names
    )
    return run.publish("report_profiles", profiles_df)


def _profile_columns(df: DataFrame) -> DataFrame:
    counts = [
        F.struct(
            *alias_columns(
                column_name=F.lit(name),
                row_count=F.count("*"),
                filled_count=F.count(name),
            )
        )
        for name in df.columns
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
