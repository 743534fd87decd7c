"""Load manually maintained lookups and payout exports, and reconcile their line counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import round_to_cents, null_to_zero
from tillhouse.operators.columns import alias_columns, union_by_name, tag_rows
from tillhouse.relations import Run
from tillhouse.revenue.payouts import lifetime_values
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.lookups import LOOKUP_FILES, LOOKUPS
from tillhouse.sources.payouts import load_payouts
from tillhouse.sources.tables import LOOKUP_LINES, PAYOUT_LINES

_METADATA_COLUMNS = ("line_id", "file_name", "line_no")


def load_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Store the lookups, payouts and lifetime values, and return load statistics for each file.

    Reads the files in ``lookup_dir`` and ``payout_dir``, falling back to the raw line tables.
    Each line is counted as loaded, rejected or skipped (a header or blank line).
    """
    run = Run(spark, data_dir, settings)
    payouts_df, rejected_df = load_payouts(run)
    run.store("payout_ltv", lifetime_values(payouts_df, settings))
    lookup_lines_df = run.read(LOOKUP_LINES).filter(
        F.col("file_name").isin(*LOOKUP_FILES)
    )
    audit_dfs = [
        tag_rows(lookup_lines_df.select("file_name"), folder="lookups", seen=True),
        tag_rows(
            run.read(PAYOUT_LINES).select("file_name"), folder="payouts", seen=True
        ),
        *(
            tag_rows(_with_non_null_count(run.build(lookup)), folder="lookups")
            for lookup in LOOKUPS
        ),
        tag_rows(_with_non_null_count(payouts_df), folder="payouts"),
        tag_rows(
            rejected_df.withColumnRenamed("line_no", "rejected"), folder="payouts"
        ),
    ]
    agg_exprs = alias_columns(
        loaded_rows=F.count("filled"),
        filled_values=null_to_zero(F.sum("filled")),
        rejected_rows=F.count("rejected"),
        skipped_lines=F.count("seen") - F.count("filled") - F.count("rejected"),
        first_rejected_line=F.min("rejected").cast("bigint"),
        sale_total=round_to_cents(F.sum("sale")),
    )
    return run.publish(
        "load_files",
        union_by_name(audit_dfs).groupBy("folder", "file_name").agg(*agg_exprs),
    )


def _with_non_null_count(df: DataFrame) -> DataFrame:
    data_cols = [name for name in df.columns if name not in _METADATA_COLUMNS]
    return df.withColumn(
        "filled", sum(F.isnotnull(name).cast("int") for name in data_cols)
    )
