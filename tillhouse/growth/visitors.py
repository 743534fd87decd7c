"""Page view analytics: first visits, URL query parameters and identity resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import urls
from tillhouse.functions.times import to_local
from tillhouse.operators.columns import alias_columns, prefix_columns
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.picking import first_per_key
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sinks.scratch import materialize
from tillhouse.sources.tables import PAGE_VIEWS


def count_query_parameters(page_views: DataFrame, *, strict: bool = False) -> DataFrame:
    """Count occurrences of each query parameter and decoded value in deduplicated page views.

    Raw key-value pairs are aggregated before decoding, so each distinct pair is decoded only once.
    """
    url = F.col("context_page_url")
    key_value = F.split("piece", "=", 2)
    decoded_columns = alias_columns(
        parameter=key_value[0],
        value=urls.decode_value(key_value[1], strict=strict),
        is_malformed=urls.is_malformed(key_value[1]),
    )
    return (
        page_views.filter(url.contains("?"))
        .select("id", url)
        .distinct()
        .select(F.explode(urls.split_query_string(url)).alias("piece"))
        .filter(F.col("piece").contains("="))
        .groupBy("piece")
        .count()
        .groupBy(*decoded_columns)
        .agg(F.sum("count").alias("occurrences"))
    )


def build_identity_clusters(page_views: DataFrame) -> DataFrame:
    """Assign each shop to a connected component of shops linked by shared browsers.

    Each browser's shops are linked to its minimum shop ID rather than pairwise. This keeps the edge
    count linear for widely shared browsers, such as kiosks, and removes browsers and isolated shops
    from the graph.
    """
    browser_shops = page_views.select("anonymous_id", "user_id").dropna().distinct()
    min_shop_ids = browser_shops.groupBy("anonymous_id").agg(
        F.min("user_id").alias("owner")
    )
    edges = materialize(
        join_lookup(browser_shops, min_shop_ids, "anonymous_id")
        .groupBy("user_id", "owner")
        .count()
    )
    components = connected_components(edges.select("user_id", "owner"))
    browser_count = F.sum(F.when(F.col("owner") == F.col("user_id"), F.col("count")))
    shops = (
        edges.groupBy("user_id")
        .agg(browser_count.alias("browsers"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("cluster_id", F.coalesce("component", "user_id"))
    )
    cluster_sizes = shops.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_shops"), F.sum("browsers").alias("cluster_browsers")
    )
    return join_lookup(
        shops.select("user_id", "cluster_id"), cluster_sizes, "cluster_id"
    )


def prefixed_first_visit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    prefix: str = "first_visit",
    exclude: Sequence[str] = ("id",),
) -> DataFrame:
    """Return each shop's first signed-in page view, with columns prefixed for joining."""
    run = Run(spark, data_dir, settings)
    page_views = run.read_all_columns(PAGE_VIEWS).withColumnRenamed(
        "user_id", "shop_subdomain"
    )
    first_visits = first_per_key(
        page_views.dropna(subset="shop_subdomain"), ["shop_subdomain"], ["ts", "id"]
    )
    first_visits = first_visits.withColumn("ts", to_local("ts", settings.time_zone))
    prefixed = prefix_columns(
        first_visits,
        prefix,
        key="shop_subdomain",
        local_time="ts",
        exclude=["anonymous_id", *exclude],
    )
    return run.publish("prefixed_first_visit", prefixed)


def url_parameter_decode(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Count decoded query parameters in page view URLs. If ``strict``, fail on malformed values."""
    run = Run(spark, data_dir, settings)
    parameter_counts = count_query_parameters(run.read(PAGE_VIEWS), strict=strict)
    return run.publish("url_parameter_decode", parameter_counts)


def visitor_identity_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster shops linked by shared browsers, such as shops with the same owner or agency."""
    run = Run(spark, data_dir, settings)
    return run.publish(
        "visitor_identity_clusters", build_identity_clusters(run.read(PAGE_VIEWS))
    )
