"""Generic DataFrame checks that return either the invalid values or one metrics row per column."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import null_to_zero, safe_divide


def check_fill_rates(df: DataFrame, min_rates: Mapping[str, float]) -> DataFrame:
    """Check that each column meets its minimum non-null rate, in a single scan.

    An empty table passes.
    """
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(float(min_rate)).alias("at_least"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
        )
        for name, min_rate in min_rates.items()
    ]
    fill_rate = safe_divide(F.col("row_count") - F.col("null_count"), "row_count")
    return _aggregate_to_rows(df, counts).withColumns(
        {
            "filled_share": fill_rate,
            "passed": F.coalesce(fill_rate >= F.col("at_least"), F.lit(True)),
        }
    )


def check_boolean_coverage(df: DataFrame, flags: Mapping[str, Column]) -> DataFrame:
    """Check that each flag has both true and false values, in a single scan."""
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(flag).alias("true_count"),
            F.count_if(~flag).alias("false_count"),
            F.count_if(flag.isNull()).alias("null_count"),
        )
        for name, flag in flags.items()
    ]
    has_both = (F.col("true_count") > 0) & (F.col("false_count") > 0)
    return _aggregate_to_rows(df, counts).withColumn("passed", has_both)


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null ``value`` with its number of ``occurrences``."""
    return _value_counts(df, column, "occurrences").filter(F.col("occurrences") > 1)


def orphan_values(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return each non-null child ``value`` missing from the parent, with its ``orphan_rows`` count."""
    key_counts_df = _match_foreign_key_values(child, column, parent, key)
    return key_counts_df.filter(~F.col("is_known")).select(
        "value", F.col("rows").alias("orphan_rows")
    )


def orphan_share(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return one row with the orphan percentage, rounded to an integer. The check passes at zero."""
    totals_df = _match_foreign_key_values(child, column, parent, key).agg(
        null_to_zero(F.sum("rows")).alias("checked_rows"),
        null_to_zero(F.sum(F.when(~F.col("is_known"), F.col("rows")))).alias(
            "orphan_rows"
        ),
    )
    percent = null_to_zero(
        F.round(safe_divide(100 * F.col("orphan_rows"), "checked_rows"))
    ).cast("int")
    return totals_df.withColumns({"missing_percent": percent, "passed": percent == 0})


def not_in_accepted_values(value: Column, accepted_values: Iterable[object]) -> Column:
    """Return a predicate matching values outside the accepted set. Nulls never match."""
    return ~value.isin(list(accepted_values))


def out_of_range(
    value: Column, low: float | None = None, high: float | None = None
) -> Column:
    """Return a predicate matching values outside the given bounds. Nulls never match."""
    return (value < F.lit(low)) | (value > F.lit(high))


def _aggregate_to_rows(df: DataFrame, metrics: list[Column]) -> DataFrame:
    return df.agg(F.array(*metrics).alias("figures")).select(F.inline("figures"))


def _value_counts(df: DataFrame, column: str, count_col: str) -> DataFrame:
    values_df = df.select(F.col(column).alias("value")).filter(
        F.col("value").isNotNull()
    )
    return values_df.groupBy("value").agg(F.count("*").alias(count_col))


def _match_foreign_key_values(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """For each key in either table, count child ``rows`` and flag a parent match as ``is_known``.

    Uses a union and a single aggregation instead of a join, so duplicate keys on either side are
    partially aggregated before the shuffle.
    """
    child_keys_df = child.select(
        F.col(column).alias("value"),
        F.lit(1).alias("rows"),
        F.lit(False).alias("is_known"),
    )
    return (
        child_keys_df.union(parent.select(key, F.lit(0), F.lit(True)))
        .filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.sum("rows").alias("rows"), F.max("is_known").alias("is_known"))
    )
