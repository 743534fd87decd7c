"""Maps each shop to its latest install.

Tasks and workflows reference only their shop, while revenue is booked per install. Reports join
the two on the id of the shop's latest install, which they call ``merchant_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import INSTALLS, WORKFLOWS


def get_latest_installs(installs: DataFrame) -> DataFrame:
    """Return the ``merchant_id`` and ``installed_at`` of the highest-id install per ``uuid``."""
    return installs.groupBy("uuid").agg(
        F.max("_id").alias("merchant_id"),
        F.max_by("_created_at", "_id").alias("installed_at"),
    )


def shop_install_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map each shop that has workflows to its latest install id.

    Unmatched installs are aggregated into a single row with a null ``uuid``.
    """
    run = Run(spark, data_dir, settings)
    shops_with_workflows = (
        run.read(WORKFLOWS).select(F.col("uuid").alias("builder")).distinct()
    )
    lookup = (
        get_latest_installs(run.read(INSTALLS))
        .join(shops_with_workflows, F.col("uuid") == F.col("builder"), "left")
        .groupBy(F.col("builder").alias("uuid"))
        .agg(F.max("merchant_id").alias("merchant_id"))
    )
    return run.publish("shop_install_lookup", lookup)
