"""Tests for the ML jobs: holdout accuracy, absence of data leakage, and determinism."""

from __future__ import annotations

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import (
    assert_same_rows,
    configured,
    run_sql_definition,
    collect_sorted_rows,
    run_sql,
)
from tillhouse.jobs import JOBS

# Reference SQL defining each job's expected rows, excluding the prediction column.
REFERENCE_SQL_BY_JOB = {
    "activation_propensity": "activation_outcomes",
    "install_churn_risk": "churn_outcomes",
    "shop_usage_segments": "usage_per_shop",
}


@pytest.fixture(scope="module")
def learnt(spark, samples):
    return {
        job: JOBS[job](spark, samples / "sf0.1").toArrow()
        for job in REFERENCE_SQL_BY_JOB
    }


@pytest.fixture
def altered(spark, samples, tmp_path):
    """Return a helper that copies the sample tables, applying a transformation to one of them."""

    def write_modified_copy(table_name: str, transform) -> str:
        file_name = f"{table_name}.parquet"
        output_dir = tmp_path / "altered"
        shutil.copytree(
            samples / "sf0.1", output_dir, ignore=shutil.ignore_patterns(file_name)
        )
        output_dir.chmod(0o755)
        df = spark.read.parquet(str(samples / "sf0.1" / file_name))
        pq.write_table(transform(df).toArrow(), output_dir / file_name)
        return str(output_dir)

    return write_modified_copy


def compute_roc_auc(scores, label_column: str) -> float:
    labels = scores[label_column].to_numpy()
    probabilities = scores["probability"].to_numpy()
    return (
        np.sign(probabilities[labels][:, None] - probabilities[~labels]).mean() + 1
    ) / 2


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_rows_and_labels_match_reference_sql(spark, samples, tmp_path, learnt, job):
    edge_case_dir = EdgeCaseTableGenerator(seed=5).write(tmp_path)
    for data_dir, result in (
        (samples / "sf0.1", learnt[job]),
        (edge_case_dir, JOBS[job](spark, edge_case_dir).toArrow()),
    ):
        expected = run_sql_definition(REFERENCE_SQL_BY_JOB[job], data_dir)
        assert_same_rows(result.select(expected.column_names), expected)
        assert result.num_rows > 0 and result.columns[-1].null_count == 0


@pytest.mark.parametrize(
    ("job", "label", "at_least"),
    [
        ("activation_propensity", "is_activated", 0.8),
        ("install_churn_risk", "churned", 0.62),
    ],
)
def test_holdout_scores_meet_auc_and_calibration_thresholds(
    learnt, job, label, at_least
):
    probabilities = learnt[job]["probability"].to_numpy()
    assert compute_roc_auc(learnt[job], label) >= at_least
    assert 0 <= probabilities.min() <= probabilities.max() <= 1
    assert probabilities.mean() == pytest.approx(
        learnt[job][label].to_numpy().mean(), abs=0.1
    )


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_results_do_not_depend_on_partitioning(spark, samples, learnt, job):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, shuffle_conf):
        assert collect_sorted_rows(
            JOBS[job](spark, samples / "sf0.1")
        ) == collect_sorted_rows(learnt[job])


def test_holdout_activation_labels_do_not_leak_into_model(spark, learnt, altered):
    scores = learnt["activation_propensity"]
    is_scored = F.col("id").isin(scores["shop_subdomain"].to_pylist())
    masked_activation = F.when(~is_scored, F.col("apps_main_activatedat"))
    data_dir = altered(
        "app_users",
        lambda df: df.withColumn("apps_main_activatedat", masked_activation),
    )
    masked_scores_df = JOBS["activation_propensity"](spark, data_dir)
    assert masked_scores_df.where("is_activated").isEmpty()
    assert_same_rows(
        masked_scores_df.drop("is_activated"), scores.drop_columns("is_activated")
    )


def test_future_events_do_not_leak_into_earlier_scores(spark, samples, learnt, altered):
    data_dir = altered("app_events", lambda df: df.where("ts < '2025-01-20'"))
    early_installs_sql = (
        "SELECT _id FROM shop_installs WHERE _created_at < '2025-01-20'"
    )
    early_install_ids = set(
        run_sql(early_installs_sql, samples / "sf0.1")["_id"].to_pylist()
    )

    def collect_early_rows(scores, column):
        return [
            row
            for row in collect_sorted_rows(scores, "install_id", column)
            if row[0] in early_install_ids
        ]

    truncated_scores = JOBS["install_churn_risk"](spark, data_dir).toArrow()
    baseline_scores = learnt["install_churn_risk"]
    assert collect_early_rows(truncated_scores, "churned") != collect_early_rows(
        baseline_scores, "churned"
    )
    assert collect_early_rows(truncated_scores, "probability") == collect_early_rows(
        baseline_scores, "probability"
    )


def test_segments_are_compact_clusters_ordered_by_task_count(learnt):
    shops = learnt["shop_usage_segments"].to_pandas()
    features = np.log1p(shops[["workflows", "steps", "tasks"]].to_numpy())
    segments = shops["segment"]
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in (1, 2, 3)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[shops.index, segments - 1]
    assert centroids[0, 2] < centroids[1, 2] < centroids[2, 2]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= ((features - features.mean(axis=0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize("distinct", [0, 1, 2, 3])
def test_small_input_gets_one_segment_per_distinct_feature_vector(
    spark, tables, distinct
):
    shops = [
        (f"shop-{task_count}-{suffix}", task_count)
        for task_count in range(1, distinct + 1)
        for suffix in "ab"
    ]
    data_dir = tables(
        workflows=[{"uuid": shop} for shop, _ in shops],
        workflow_tasks=[
            {"uuid": shop} for shop, task_count in shops for _ in range(task_count)
        ],
    )
    segments_df = JOBS["shop_usage_segments"](spark, data_dir)
    assert collect_sorted_rows(segments_df, "shop_subdomain", "segment") == shops


def test_probability_defaults_to_half_without_training_data(spark, tables):
    data_dir = tables(shop_installs=[{}], app_users=[{"id": "shop"}])
    assert collect_sorted_rows(JOBS["activation_propensity"](spark, data_dir)) == [
        ("shop", False, 0.5)
    ]
