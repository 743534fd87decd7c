"""Usage charges mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality.expectations import (
    build_and_test,
    not_null,
    relationships,
    unique,
)
from tillhouse.relations import Model, Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.staging.billing import STG_CHARGES
from tillhouse.staging.shops import STG_SHOPS

# Pass-through of the staging model. Analysts only query marts, so staging can change independently.
CHARGES_MART = Model("charges_mart", lambda charges: charges, (STG_CHARGES,))
CHARGES_MART_TESTS = (
    unique(CHARGES_MART, "charge_id"),
    not_null(CHARGES_MART, "charged_at_pt"),
    not_null(CHARGES_MART, "charged_on_pt"),
)


def charges_mart(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the staging table and mart of usage charges for known shops, then run the data tests."""
    run = Run(spark, data_dir, settings)
    run.build(STG_CHARGES)
    shop_foreign_key_test = relationships(CHARGES_MART, "shop_subdomain", STG_SHOPS)
    return build_and_test(
        run, CHARGES_MART, (*CHARGES_MART_TESTS, shop_foreign_key_test)
    )
