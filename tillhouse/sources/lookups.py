"""Manually maintained CSV lookups: staff shops, manually billed custom apps, onboarding steps."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import parse_csv_fields, empty_to_null, is_blank
from tillhouse.functions.times import parse_date
from tillhouse.operators.columns import union_by_name, with_costly
from tillhouse.operators.joins import anti_join
from tillhouse.relations import Model, Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import LOOKUP_LINES

LOOKUP_FILES = ("staff_subdomains.csv", "custom_apps.csv", "funnel_steps.csv")
_STAFF_FILE, _CUSTOM_APPS_FILE, _FUNNEL_FILE = LOOKUP_FILES


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop CSV headers and blank lines."""
    return lines.filter((F.col("line_no") != 1) & ~is_blank(F.col("line")))


def read_lookup(
    lines: DataFrame, file_name: str, schema: Mapping[str, str]
) -> DataFrame:
    """Parse a lookup file into one typed row per data line; ``schema`` lists its fields in order.

    Fields are trimmed because manually edited files are often padded. An empty or unparseable
    value becomes null without affecting the rest of the line.
    """

    def parse_field(name: str) -> Column:
        text = empty_to_null(F.trim(F.col("fields")[name]))
        value = (
            parse_date(text) if schema[name] == "date" else text.try_cast(schema[name])
        )
        return value.alias(name)

    return (
        filter_data_lines(lines.filter(F.col("file_name") == file_name))
        .transform(
            with_costly,
            "fields",
            parse_csv_fields(F.col("line"), list(schema), trim=True),
        )
        .select("line_id", "file_name", "line_no", *map(parse_field, schema))
    )


def _make_lookup_loader(
    file_name: str, **schema: str
) -> Callable[[DataFrame], DataFrame]:
    return lambda lines: read_lookup(lines, file_name, schema)


STAFF = Model(
    "staff_shops",
    _make_lookup_loader(_STAFF_FILE, shop_subdomain="string"),
    (LOOKUP_LINES,),
)
CUSTOM_APPS = Model(
    "custom_apps",
    _make_lookup_loader(
        _CUSTOM_APPS_FILE,
        shop_subdomain="string",
        daily_plan_revenue="decimal(10,2)",
        first_dt="date",
        last_dt="date",
    ),
    (LOOKUP_LINES,),
)
FUNNEL_STEPS = Model(
    "funnel_steps",
    _make_lookup_loader(
        _FUNNEL_FILE,
        step_name="string",
        event="string",
        step_order="int",
        source="string",
    ),
    (LOOKUP_LINES,),
)
LOOKUPS = (STAFF, CUSTOM_APPS, FUNNEL_STEPS)


def exclude_staff_shops(
    rows: DataFrame, staff: DataFrame, shop_column: str = "uuid"
) -> DataFrame:
    """Drop rows whose shop is null or is an internal staff shop."""
    return anti_join(
        rows, staff.select(F.col("shop_subdomain").alias(shop_column)), shop_column
    )


def lookup_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load each lookup file into a typed table and return the union of all three."""
    run = Run(spark, data_dir, settings)
    return union_by_name(run.build(lookup) for lookup in LOOKUPS).drop("line_no")
