"""Tests that raking meets the target marginals and sampling follows the fitted probabilities."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import assert_no_python_udfs, create_df, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillhouse.llm import mixing, queries
from tillhouse.llm.mixing import (
    TemperedTarget,
    count_tokens,
    sample_rows,
    compute_marginals,
    rake_probabilities,
    classify_topic,
)

CORPUS_SCHEMA = "doc_id long, source string, lang string, topic string, tokens long"
TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.6, "fr": 0.4},
    "topic": {"law": 1, "art": 1},
}


@pytest.fixture(scope="module")
def corpus():
    """Return synthetic rows with correlated source and language."""
    choice = random.Random(0).choice
    sources = [choice(["web", "web", "web", "books", None]) for _ in range(20_000)]
    languages = {
        "web": ["en", "en", "en", "fr"],
        "books": ["en", "fr", "fr"],
        None: ["en", "fr"],
    }
    return [
        (
            n,
            source,
            choice(languages[source]),
            choice(["law", "art", "art"]),
            choice(range(1, 200)),
        )
        for n, source in enumerate(sources)
    ]


def reference_sampling_rates(corpus, budget: float) -> dict[tuple, float]:
    tokens = Counter()
    for row in corpus:
        tokens[row[1:4]] += row[4]
    fitted = dict(tokens)
    for _ in range(100):
        for axis, shares in enumerate(TARGETS.values()):
            marginals = {
                value: sum(n for cell, n in fitted.items() if cell[axis] == value)
                for value in shares
            }
            target_marginals = {
                value: budget * share / sum(shares.values())
                for value, share in shares.items()
            }
            fitted = {
                cell: n * target_marginals[cell[axis]] / marginals[cell[axis]]
                for cell, n in fitted.items()
            }
    return {cell: fitted[cell] / tokens[cell] for cell in fitted}


@pytest.mark.parametrize("cells_per_task", [1000, 5])
def test_raking_matches_reference_and_sample_meets_targets(
    spark, corpus, monkeypatch, cells_per_task
):
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", cells_per_task)
    df = create_df(spark, corpus, CORPUS_SCHEMA)
    budget = 0.25 * sum(row[4] for row in corpus)
    cells_df = rake_probabilities(df, TARGETS, tokens=F.col("tokens"), keep_share=0.25)
    fitted = {
        tuple(cell): prob
        for cell, prob in collect_sorted_rows(cells_df, "cell", "probability")
    }
    assert fitted == pytest.approx(reference_sampling_rates(corpus, budget), abs=1e-4)

    sampled_df = sample_rows(df, cells_df, list(TARGETS), identity=F.col("doc_id"))
    assert_no_python_udfs(sampled_df)
    for dimension, shares in TARGETS.items():
        expected = {
            value: budget * share / sum(shares.values())
            for value, share in shares.items()
        }
        actual = dict(
            collect_sorted_rows(
                sampled_df.where("selected").groupBy(dimension).sum("tokens")
            )
        )
        assert actual == pytest.approx(expected, rel=0.06)


def test_fully_samples_rare_value_and_excludes_unlisted_value(spark, caplog):
    df = create_df(
        spark, [("big", 900), ("rare", 50), ("other", 50)], "source string, tokens long"
    )
    targets = {"source": {"big": 1, "rare": 1, "absent": 5}}
    cells_df = rake_probabilities(df, targets, tokens=F.col("tokens"), keep_share=0.4)
    assert collect_sorted_rows(
        compute_marginals(cells_df, ["source"]), "value", "wanted", "expected"
    ) == [
        ("big", 200, pytest.approx(200)),
        ("other", 0, 0),
        ("rare", 200, pytest.approx(50)),
    ]
    assert "misses a target by 75%" in caplog.text


def test_slowly_converging_fit_reaches_targets(spark, caplog):
    rows = [("a", "x", 50_000), ("a", "y", 1000), ("b", "x", 1000), ("b", "y", 50_000)]
    df = create_df(spark, rows, "source string, lang string, tokens long")
    targets = {"source": {"a": 0.52, "b": 0.48}, "lang": {"x": 0.5, "y": 0.5}}
    cells_df = rake_probabilities(df, targets, tokens=F.col("tokens"), keep_share=0.1)
    for target_tokens, expected_tokens in collect_sorted_rows(
        compute_marginals(cells_df, list(targets)), "wanted", "expected"
    ):
        assert expected_tokens == pytest.approx(target_tokens, rel=1e-5)
    assert "misses" not in caplog.text


def test_conflicting_targets_stop_fit_with_warning(spark, caplog):
    df = create_df(
        spark, [("a", "x", 100), ("b", "y", 100)], "source string, lang string, n long"
    )
    targets = {"source": {"a": 0.8, "b": 0.2}, "lang": {"x": 0.5, "y": 0.5}}
    cells_df = rake_probabilities(df, targets, tokens=F.col("n"), keep_share=0.25)
    assert collect_sorted_rows(cells_df, "probability") == [(pytest.approx(0.25),)] * 2
    assert "misses a target by 150%" in caplog.text


def test_sample_corpus_mix_meets_tempered_targets_with_existing_topics(
    spark, samples, tmp_path
):
    documents_df = queries.read_table(spark, str(samples / "sf0.01"), "documents")
    documents_df = documents_df.withColumn(
        "topic", F.expr("if(doc_id % 7 = 0, 'law', 'art')")
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    mix = queries.build_calibrated_mix(spark, str(tmp_path)).toPandas()
    assert set(mix["topic"]) == {"law", "art"} and len(mix) == documents_df.count()
    for dimension, target in queries.MIX_TARGETS.items():
        weights = mix.groupby(dimension)["tokens"].sum() ** target.exponent
        target_tokens = (
            weights / weights.sum() * queries.MIX_SHARE * mix["tokens"].sum()
        )
        expected_tokens = (
            (mix["tokens"] * mix["probability"]).groupby(mix[dimension]).sum()
        )
        assert expected_tokens.to_dict() == pytest.approx(
            target_tokens.to_dict(), rel=1e-4
        )


def test_tempering_handles_edge_case_rows_and_conflicting_columns(spark):
    edge_case_rows = [
        (None, None, None, None, None),
        (3, "a", "x", "t", -4),
        *[(2, "b", "x", "t", 50)] * 2,
    ]
    df = create_df(spark, [(1, "a", "x", "t", 900), *edge_case_rows], CORPUS_SCHEMA)
    df = with_conflicting_columns(df, "cell luck probability selected scale value")
    cells_df = rake_probabilities(
        df, {"source": TemperedTarget(0.5)}, tokens=F.col("tokens"), keep_share=0.2
    )
    sampled_df = sample_rows(df, cells_df, ["source"], identity=F.col("doc_id"))
    probabilities = dict(collect_sorted_rows(sampled_df, "doc_id", "probability"))
    assert probabilities == pytest.approx(
        {None: 0, 1: 150 / 900, 2: 50 / 100, 3: 150 / 900}
    )
    assert sampled_df.columns == df.columns and sampled_df.distinct().count() == 4


def test_handles_empty_input(spark):
    df = create_df(spark, [], CORPUS_SCHEMA)
    cells_df = rake_probabilities(df, TARGETS, tokens=F.col("tokens"), keep_share=0.5)
    assert sample_rows(df, cells_df, list(TARGETS), identity=F.col("doc_id")).isEmpty()


def test_token_counts_and_topics_use_full_text(spark):
    texts = [None, "", " see\twww.example.org\n", "word " * 200_000 + "COPYRIGHT www."]
    text = F.col("text")
    result_df = create_df(spark, enumerate(texts)).select(
        "doc_id", count_tokens(text), classify_topic(text)
    )
    assert collect_sorted_rows(result_df) == [
        (0, 0, "general"),
        (1, 0, "general"),
        (2, 2, "web"),
        (3, 200_002, "legal"),
    ]
