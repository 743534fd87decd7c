"""The latest exchange rate of each currency against USD."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.quality.expectations import build_and_test, not_null, unique
from tillhouse.relations import Model, Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import RATES

USD_CODE = "USD"


def latest_rates(rates: DataFrame, settings: Settings) -> DataFrame:
    """Return the latest rate for each currency, plus a USD row with a rate of 1.

    The latest date is used even if its rate is null, so that a broken feed fails the data quality
    tests instead of being masked by a stale rate. Ties on that date are broken by the highest rate.
    """
    latest_quotes = (
        rates.filter(
            (F.col("base_currency_id") == USD_CODE)
            & (F.col("quote_currency_id") != USD_CODE)
        )
        .groupBy("quote_currency_id")
        .agg(F.max(F.struct("rate_date", "rate")).alias("latest"))
        .select("quote_currency_id", "latest.rate", "latest.rate_date")
    )
    single_row = rates.sparkSession.range(1, numPartitions=1)
    usd_rate = single_row.select(F.lit(USD_CODE), F.lit(1.0), F.lit(settings.day))
    return latest_quotes.union(usd_rate).toDF("currency", "in_usd", "exchange_rate_at")


def with_conversion_rate(
    rows: DataFrame, rates: DataFrame, currency_column: str
) -> DataFrame:
    """Add ``in_usd`` by joining on the currency code. The match is exact and case-sensitive.

    Despite its name, ``in_usd`` is units of the currency per dollar. Existing reports nevertheless
    multiply amounts by it, and the models do the same to stay consistent with them.
    """
    return join_lookup(
        rows,
        rates.select(F.col("currency").alias(currency_column), "in_usd"),
        currency_column,
    )


CONVERSION_RATES = Model("currency_conversion_rates", latest_rates, (RATES,))
RATE_TESTS = (
    unique(CONVERSION_RATES, "currency"),
    not_null(CONVERSION_RATES, "currency"),
    not_null(CONVERSION_RATES, "in_usd"),
    not_null(CONVERSION_RATES, "exchange_rate_at"),
)


def currency_conversion_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build and test the conversion rates model, with the latest USD-based rate per currency."""
    return build_and_test(Run(spark, data_dir, settings), CONVERSION_RATES, RATE_TESTS)
