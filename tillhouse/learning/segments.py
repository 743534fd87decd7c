"""K-means segmentation of shops by usage, for comparison with the rule-based plans."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import project
from tillhouse.operators.joins import with_totals
from tillhouse.relations import Run
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sinks.scratch import cached, materialize
from tillhouse.sources.tables import STEPS, TASKS, WORKFLOWS, live

USAGE_COUNT_COLUMNS = ("workflows", "steps", "tasks")

# K-means initialization depends on partitioning and row order, so both are derived from the data
# alone to keep results reproducible.
_MIN_PARTITIONS = 8
_POINTS_PER_PARTITION = 200_000

# Random seeds to try until one produces no empty clusters.
_SEEDS = range(20)


def usage_per_shop(
    workflows: DataFrame, steps: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Count live workflows, their live steps, and live tasks for each shop with a live workflow."""
    steps_by_workflow = live(steps).groupBy(F.col("automation").alias("_id"))
    step_counts = steps_by_workflow.agg(F.count("*").alias("steps"))
    task_counts = live(tasks).groupBy("uuid").agg(F.count("*").alias("tasks"))
    workflow_counts = (
        with_totals(live(workflows).filter(F.isnotnull("uuid")), step_counts, "_id")
        .groupBy("uuid")
        .agg(F.count("*").alias("workflows"), F.sum("steps").alias("steps"))
    )
    return with_totals(workflow_counts, task_counts, "uuid").withColumnRenamed(
        "uuid", "shop_subdomain"
    )


def with_segments(usage: DataFrame, segments: int) -> DataFrame:
    """Add each shop's ``segment``, numbered from 1 in ascending order of task volume.

    Shops are clustered on log-scaled usage counts. Many shops have identical counts, so k-means
    runs on the distinct points, weighted by shop count.
    """
    usage = materialize(usage)
    with cached(
        usage.groupBy(*USAGE_COUNT_COLUMNS).agg(F.count("*").alias("shops"))
    ) as points:
        num_points = points.count()
        if num_points < 2:
            return usage.withColumn("segment", F.lit(1))
        training = points.repartition(
            _MIN_PARTITIONS + num_points // _POINTS_PER_PARTITION, *USAGE_COUNT_COLUMNS
        )
        training = training.sortWithinPartitions(*USAGE_COUNT_COLUMNS).withColumn(
            "features", _build_feature_vector()
        )
        model, cluster_order = _fit_kmeans(training, min(segments, num_points))
    clustered = model.transform(usage.withColumn("features", _build_feature_vector()))
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int")
    return project(clustered, *usage.columns, segment=segment)


def shop_usage_segments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    segments: int = 3,
) -> DataFrame:
    """Cluster shops into usage segments, ordered from lowest to highest usage."""
    run = Run(spark, data_dir, settings)
    usage = usage_per_shop(run.read(WORKFLOWS), run.read(STEPS), run.read(TASKS))
    return run.publish("shop_usage_segments", with_segments(usage, segments))


def _build_feature_vector() -> Column:
    return array_to_vector(F.array(*[F.log1p(name) for name in USAGE_COUNT_COLUMNS]))


def _fit_kmeans(points: DataFrame, segments: int) -> tuple[KMeansModel, list[int]]:
    """Return a model with no empty clusters and its cluster IDs by ascending centroid task value."""
    for seed in _SEEDS:
        model = KMeans(k=segments, weightCol="shops", seed=seed, maxIter=100).fit(
            points
        )
        cluster_sizes = model.summary.clusterSizes
        if len(cluster_sizes) == segments and all(cluster_sizes):
            centroids = model.clusterCenters()
            return model, sorted(
                range(segments), key=lambda i: tuple(reversed(centroids[i]))
            )
    raise RuntimeError(f"found no split into {segments} segments that all have shops")
