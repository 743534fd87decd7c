"""Test the query plan properties that let jobs scale to large and skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    assert_scalable_plan,
    configured,
    run_sql_definition,
    get_executed_plan,
    plans_run,
    collect_sorted_rows,
)
from tillhouse import Run
from tillhouse.facts.merchants import build_merchant_facts
from tillhouse.facts.weekly import compute_weekly_metrics
from tillhouse.jobs import JOBS
from tillhouse.marts.workflows import steps_of_known_shops
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ordered import number_rows
from tillhouse.operators.picking import nth_per_key
from tillhouse.operators.slices import SLICE, slice_hot_groups
from tillhouse.plans.warehouse import MODELS
from tillhouse.relations import Model
from tillhouse.staging.shops import STG_SHOPS

NUM_ROWS = 90_000

# Lower Spark's size thresholds so that a table of NUM_ROWS rows is treated as large.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").otherwise((row_id % 5000).cast("string"))
    df = spark.range(NUM_ROWS, numPartitions=8)
    return df.select(key.alias("key"), F.md5(row_id.cast("string")).alias("value"))


def test_plan_check_rejects_unpartitioned_windows_and_cross_joins(skewed):
    numbered_df = skewed.withColumn("n", F.row_number().over(Window.orderBy("value")))
    for df in (numbered_df, skewed.crossJoin(skewed)):
        with pytest.raises(AssertionError):
            assert_scalable_plan(get_executed_plan(df))


def test_materialized_tables_have_scalable_plans(spark, samples):
    run = Run(spark, samples / "sf0.01")
    for df in (
        *map(run.read, MODELS),
        build_merchant_facts(run),
        compute_weekly_metrics(run),
    ):
        assert_scalable_plan(get_executed_plan(df))


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark, skewed):
    counts_df = skewed.groupBy("key").count()
    with configured(spark, LARGE_TABLE_CONF):
        joined_pdf = (
            join_lookup(skewed, counts_df, "key")
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    hot_key_pdf = joined_pdf[joined_pdf["key"] == "hot"]
    assert len(joined_pdf) == NUM_ROWS and set(hot_key_pdf["count"]) == {NUM_ROWS / 3}
    assert hot_key_pdf["task"].value_counts().max() < len(hot_key_pdf) / 5


def test_only_hot_groups_are_sliced(skewed):
    slices = slice_hot_groups(skewed, ["key"], [F.col("value")], slice_rows=2000)
    slice_counts = slices.assign(skewed).groupBy("key", SLICE).count().collect()
    assert {row.key for row in slice_counts if row[SLICE] is not None} == {"hot"}
    assert max(row["count"] for row in slice_counts) < 2 * 2000


def test_slice_boundary_count_does_not_grow_with_table_size(spark):
    for num_rows in (100_000, 3_000_000):
        slices = slice_hot_groups(
            spark.range(num_rows), [], [F.col("id")], slice_rows=10
        )
        assert len(slices.cuts.first().cuts) < 80


def test_number_rows_plan_size_does_not_grow_with_partition_count(spark):
    plan_sizes = []
    for num_partitions in (2, 150):
        with configured(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            numbered_df = number_rows(spark.range(200_000), [], [F.col("id")], "n")
            plan_sizes.append(len(re.sub(r"\d", "", get_executed_plan(numbered_df))))
            assert numbered_df.where("n != id + 1").isEmpty()
    assert plan_sizes[1] < 1.02 * plan_sizes[0]


def test_clustered_model_is_computed_once(spark, settings):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    df = spark.range(1000).selectExpr("id", "id % 7 AS day")
    model = Model(
        "days", lambda: df.mapInArrow(count_rows, df.schema), cluster_by=("day", "id")
    )
    stored_df = Run(spark, "", settings).build(model)
    assert rows_computed.value == 1000
    assert_same_rows(stored_df, df)


def test_nth_per_key_applies_group_limit_before_shuffle(skewed):
    plan = get_executed_plan(nth_per_key(skewed, ["key"], ["value"], 50))
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*50, Partial", plan
    )


@pytest.mark.parametrize(
    "job", ["task_billing_flags", "workflow_runs", "event_funnel_phase"]
)
def test_task_metadata_is_parsed_once(spark, samples, job):
    assert (
        get_executed_plan(JOBS[job](spark, samples / "sf0.001")).count("from_json(")
        == 1
    )


def test_payout_lines_and_staff_list_are_each_parsed_once(spark, samples):
    plan = get_executed_plan(JOBS["suite_facts"](spark, samples / "sf0.001"))
    first_fields = re.findall(r"from_csv\(StructField\((\w+)", plan)
    assert sorted(first_fields) == ["period", "shop_subdomain"]


@pytest.mark.parametrize("job", ["task_run_trees", "visitor_identity_clusters"])
def test_result_survives_executor_loss(spark, samples, job):
    result_df = JOBS[job](spark, samples / "sf0.01")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for persisted_rdd in spark._jsc.getPersistentRDDs().values():
        persisted_rdd.unpersist(True)
    assert_same_rows(result_df, run_sql_definition(job, samples / "sf0.01"))


def count_table_scans(plans: list[str], table: str) -> int:
    return sum(
        len(re.findall(rf"FileScan .*/{table}\.parquet", plan)) for plan in plans
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("merchant_facts", {"workflow_tasks": 1, "shop_installs": 3}),
        ("shop_gmv_vs_cohort", {"shop_installs": 2}),
        ("task_run_trees", {"workflow_tasks": 1}),
    ],
)
def test_write_jobs_limit_large_table_scans(spark, samples, job, expected):
    with plans_run(spark) as plans:
        JOBS[job](spark, samples / "sf0.001").toArrow()
    assert {table: count_table_scans(plans, table) for table in expected} == expected
    assert_scalable_plan("\n".join(plans))


def test_shop_deduplication_parses_once_and_does_not_aggregate_json_columns(
    spark, samples
):
    with plans_run(spark) as plans:
        Run(spark, samples / "sf0.001").read(STG_SHOPS).toArrow()
    assert len(re.findall(r"EndsWith\(shopify#", "".join(plans))) == 1
    assert not re.search(r"Aggregate.*(billing|wizard)#", "".join(plans))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*)#\d+, \d+\)", "".join(plans)
    )
    assert sorted(shuffle_keys) == ["id", "shop_subdomain"]


def test_steps_are_joined_only_with_dropped_shops(spark):
    steps_df = spark.createDataFrame(
        [("a", "{}"), ("b", "{}"), (None, "{}")], ["shop_subdomain", "metadata"]
    )
    with configured(spark, LARGE_TABLE_CONF):
        all_known_df = steps_of_known_shops(steps_df, steps_df)
        assert "Exchange" not in get_executed_plan(all_known_df)
        assert collect_sorted_rows(all_known_df, "shop_subdomain") == [("a",), ("b",)]
        filtered_df = steps_of_known_shops(
            steps_df, steps_df.where("shop_subdomain = 'b'")
        )
        assert collect_sorted_rows(filtered_df, "shop_subdomain") == [("b",)]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, samples):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(JOBS["cohort_retention"](spark, samples / "sf0.001"))
    assert "metadata:string" not in plan
    assert "EqualTo(status,success)" in plan
    assert "EqualTo(__hevo__marked_deleted," in plan
