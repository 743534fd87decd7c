"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import logging
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.prose import TextGenerator
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import (
    configured,
    plans_run,
    collect_sorted_rows,
    count_shuffled_rows,
)
from tests.test_scaling import LARGE_TABLE_CONF
from tillhouse.llm import chosen_path, exact_links, frames, queries
from tillhouse.llm.duplicates import (
    SimilarityConfig,
    drop_duplicates,
    find_duplicate_clusters,
)
from tillhouse.operators import graphs
from tillhouse.operators.spreading import sized_for


def extract_shingles(text: str) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", text.lower())
    if not words:
        return {(text, 0)}
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def reference_duplicate_clusters(texts: list[str]) -> list[tuple[int, int, int, int]]:
    shingle_sets = [extract_shingles(text) for text in texts]
    labels, link_counts = list(range(len(texts))), [0] * len(texts)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap >= 0.8 * (len(left) + len(right) - overlap) - 1e-9:
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted([labels[a], labels[b]])
            labels = (
                [low if label == high else label for label in labels]
                if low != high
                else labels
            )
    return [
        (n, label, labels.count(label), link_counts[n])
        for n, label in enumerate(labels)
    ]


@pytest.mark.parametrize("full_blocks", [8, 1])
def test_dense_clusters_chains_and_boilerplate_match_brute_force(
    spark, monkeypatch, caplog, full_blocks
):
    generator = TextGenerator(0)
    original = generator.text(150)
    footer = generator.text(60)
    chain = [generator.text(200)]
    for _ in range(15):
        chain.append(generator.edited(chain[-1], 3))
    texts = [generator.edited(original, n % 4) for n in range(150)] + chain
    texts += [f"{generator.text(10 + n % 50)} {footer}" for n in range(150)]
    for base_text in [generator.text(100) for _ in range(40)]:
        texts += [
            base_text,
            generator.edited(base_text, generator.random.randint(1, 3)),
        ]
    generator.random.shuffle(texts)

    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(chosen_path, "_PLANNED_DEPTH", 3)
    with caplog.at_level(logging.INFO, chosen_path.log.name):
        config = SimilarityConfig(
            bucket_size=40, block_texts=30, full_blocks=full_blocks
        )
        clusters_df = find_duplicate_clusters(
            create_df(spark, enumerate(texts)), config
        )
    assert collect_sorted_rows(clusters_df) == reference_duplicate_clusters(texts)
    runs, depth = next(
        record.args for record in caplog.records if record.name == chosen_path.log.name
    )
    assert depth > 3 and chosen_path.expected_recall(0.8, runs, depth) >= config.recall


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    texts = []
    for pair in range(400):
        words = [f"p{pair}w{n}" for n in range(104)]
        texts += [" ".join(words), " ".join(words[: 84 - pair % 2])]
    clusters_df = find_duplicate_clusters(create_df(spark, enumerate(texts)))
    link_counts = [n for _, n in collect_sorted_rows(clusters_df, "doc_id", "n_links")]
    assert sum(link_counts[0::4]) >= 198 and sum(link_counts[2::4]) == 0


def test_shuffle_size_is_linear_for_large_near_duplicate_cluster(spark):
    generator = TextGenerator(2)
    original = generator.text(200)
    near_duplicates_df = create_df(
        spark, [(n, generator.edited(original, 1)) for n in range(2000)]
    )

    def run_clustering():
        clusters_df = find_duplicate_clusters(
            near_duplicates_df, SimilarityConfig(block_texts=2)
        )
        assert set(
            collect_sorted_rows(clusters_df, "class_id", "class_size", "n_links")
        ) == {(0, 2000, 1999)}

    # Comparing all block pairs would replicate each text to 1,000 tiles.
    assert count_shuffled_rows(spark, run_clustering) < 2000 * 150


def test_partitions_are_not_skewed_before_coalescing(spark, monkeypatch):
    generator = TextGenerator(4)
    max_partition_fractions = []
    original = generator.text(100)
    texts = [
        generator.text(20) if n % 3 else generator.edited(original, 1)
        for n in range(4500)
    ]
    shuffle_conf = {
        "shuffle.partitions": "211",
        "adaptive.coalescePartitions.enabled": "false",
    }
    shuffle_conf = {f"spark.sql.{name}": value for name, value in shuffle_conf.items()}

    def repartition_spy(df, row_count):
        with configured(spark, LARGE_TABLE_CONF | shuffle_conf):
            sizes = [
                n
                for (n,) in collect_sorted_rows(
                    df.groupBy(F.spark_partition_id()).count(), "count"
                )
            ]
        max_partition_fractions.append(max(sizes) / sum(sizes))
        return sized_for(df, row_count)

    for module in (chosen_path, graphs):
        monkeypatch.setattr(module, "sized_for", repartition_spy)
    find_duplicate_clusters(create_df(spark, enumerate(texts)))
    assert len(max_partition_fractions) > 1 and max(max_partition_fractions) < 0.1


def test_long_revision_chain_scales_linearly(spark, monkeypatch):
    words = TextGenerator(3).words(4140)
    texts = [" ".join(words[start : start + 150]) for start in range(0, 4000, 10)]
    compare_tiles = exact_links._compare_tiles
    row_counts = []

    def compare_tiles_spy(tiles_df, similarity):
        row_counts.append(tiles_df.count())
        return compare_tiles(tiles_df, similarity)

    monkeypatch.setattr(exact_links, "_compare_tiles", compare_tiles_spy)
    clusters_df = find_duplicate_clusters(
        create_df(spark, enumerate(texts)), SimilarityConfig(block_texts=2)
    )
    assert collect_sorted_rows(clusters_df) == reference_duplicate_clusters(texts)
    # There are 200 blocks, but each text only shares shingles with the 14 texts on either side.
    assert sum(row_counts) <= 29 * len(texts)


def test_unbounded_dataframes_are_not_broadcast_without_row_count_check(
    spark, monkeypatch
):
    generator = TextGenerator(5)
    original = generator.text(150)
    words = generator.words(300)
    texts = [generator.edited(original, 1) for _ in range(30)]
    texts += [" ".join(words[start : start + 150]) for start in range(0, 150, 10)]
    config = SimilarityConfig(bucket_size=20, block_texts=2, full_blocks=1)

    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    with plans_run(spark) as plans:
        actual = collect_sorted_rows(
            find_duplicate_clusters(create_df(spark, enumerate(texts)), config)
        )
    assert actual == reference_duplicate_clusters(texts)
    assert plans and not any("BroadcastExchange" in plan for plan in plans)


@pytest.fixture(scope="module")
def odd(spark):
    long_text = TextGenerator(1).text(200_000)
    texts = [
        None,
        None,
        "",
        "",
        "?!",
        "Two words",
        "two, WORDS.",
        "two words more",
        long_text,
        f"{long_text} end",
    ]
    rows = [
        *enumerate(texts),
        (5, "Two words"),
        (None, "two words"),
        (None, "alone"),
        (7, "same id"),
    ]
    return with_conflicting_columns(
        create_df(spark, rows), "id digest node class_id is_first"
    )


def test_assigns_clusters_to_edge_case_rows(odd):
    assert collect_sorted_rows(find_duplicate_clusters(odd)) == [
        (None, None, 1, 0),
        (None, 5, 4, 3),
        (0, 0, 1, 0),
        (1, 1, 1, 0),
        (2, 2, 2, 1),
        (3, 2, 2, 1),
        (4, 4, 1, 0),
        (5, 5, 4, 3),
        (5, 5, 4, 3),
        (6, 5, 4, 3),
        (7, 7, 1, 0),
        (7, 7, 1, 0),
        (8, 8, 2, 1),
        (9, 8, 2, 1),
    ]


def test_drop_duplicates_keeps_one_row_per_cluster_and_preserves_columns(odd):
    deduplicated_df = drop_duplicates(odd)
    assert deduplicated_df.columns == odd.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "digest") == [
        (n, "digest") for n in (None, 0, 1, 2, 4, 5, 7, 7, 8)
    ]


def test_handles_empty_input(spark):
    assert find_duplicate_clusters(create_df(spark, [])).isEmpty()


def test_deeper_recursion_and_higher_recall_require_more_runs():
    runs = chosen_path.runs_needed
    assert (
        runs(1.0, 0.99, 9)
        == 1
        < runs(0.8, 0.9, 3)
        < runs(0.8, 0.99, 3)
        < runs(0.8, 0.99, 12)
    )


def test_sample_corpus_matches_brute_force(spark, samples):
    sf_dir = str(samples / "sf0.001")
    documents = collect_sorted_rows(
        queries.read_table(spark, sf_dir, "documents"), "doc_id", "text"
    )
    expected = reference_duplicate_clusters([text for _, text in documents])
    assert collect_sorted_rows(queries.near_duplicates(spark, sf_dir)) == expected
