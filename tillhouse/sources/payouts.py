"""Loads the platform's monthly payout export, whose fields are identified only by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import parse_csv_fields, has_csv_fields, remove_substrings
from tillhouse.operators.columns import union_by_name, with_costly
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sinks.scratch import cached
from tillhouse.sources.lookups import filter_data_lines
from tillhouse.sources.tables import PAYOUT_LINES

# The leading fields of a line, up to the last one that is needed.
_FIELDS = ("period", "note", "shop", "country", "charged", "kind", "app", "sale")

_PAYOUT_COLUMNS = ("line_id", "shop", "charge_creation_time", "sale")


def parse_payouts(lines: DataFrame) -> DataFrame:
    """Parse the shop, charge time and sale from each data line, or set its ``reject_reason``.

    Empty fields are valid. A line is rejected if it has too few fields, or if its charge time or
    sale is present but does not match the export's exact format.
    """
    shop, raw_time, sale = (
        F.col("fields")[name] for name in ("shop", "charged", "sale")
    )
    time_text = remove_substrings(raw_time, " UTC")
    charged_at = F.when(
        time_text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"),
        time_text.try_cast("timestamp_ntz"),
    )
    reject_reason = (
        F.when(~has_csv_fields(F.col("line"), len(_FIELDS)), "short_line")
        .when(raw_time.isNotNull() & charged_at.isNull(), "bad_time")
        .when(~sale.rlike(r"^-?\d+(\.\d+)?\z"), "bad_sale")
    )
    parsed = {
        "shop": shop,
        "charge_creation_time": charged_at,
        "sale": sale.try_cast("double"),
    }
    is_accepted = F.col("reject_reason").isNull()
    return (
        filter_data_lines(lines)
        .transform(with_costly, "fields", parse_csv_fields(F.col("line"), _FIELDS))
        .transform(with_costly, "reject_reason", reject_reason)
        .withColumns(
            {name: F.when(is_accepted, value) for name, value in parsed.items()}
        )
        .drop("fields")
    )


def load_payouts(run: Run) -> tuple[DataFrame, DataFrame]:
    """Write and return the ``payouts`` and ``payout_rejects`` tables."""
    is_accepted = F.col("reject_reason").isNull()
    with cached(parse_payouts(run.read(PAYOUT_LINES))) as lines:
        accepted = lines.filter(is_accepted).select(
            *_PAYOUT_COLUMNS, "file_name", "line_no"
        )
        rejected = lines.filter(~is_accepted).select(
            "line_id", "file_name", "line_no", "line", "reject_reason"
        )
        return run.store("payouts", accepted), run.store("payout_rejects", rejected)


def payout_export_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the payout export, quarantine malformed lines, and return the outcome of every line."""
    outcomes = union_by_name(load_payouts(Run(spark, data_dir, settings)))
    return outcomes.select(*_PAYOUT_COLUMNS, "reject_reason")
