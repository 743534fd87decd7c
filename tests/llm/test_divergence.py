"""Tests that contingency-table divergences match a brute-force sum over terms and source pairs."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_df, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    assert_scalable_plan,
    run_sql_definition,
    plans_run,
    collect_sorted_rows,
)
from tillhouse.llm import divergence, queries
from tillhouse.llm.divergence import audit_sources, build_contingency_tables, weight
from tillhouse.llm.term_counts import PANEL_SIZE, count_terms

DOCUMENTS_SCHEMA = "lang string, source string, text string"


def extract_terms(text: str) -> list[str]:
    terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
    return [term.encode().lower().decode() for term in terms]


def reference_audit_sources(
    documents: list[tuple], min_documents: int = 3, top: int = 200
) -> list[tuple]:
    documents, result = [tuple(value or "" for value in row) for row in documents], []
    for lang in {row[0] for row in documents}:
        counts, doc_freq = {}, Counter()
        for _, source, text in (row for row in documents if row[0] == lang):
            counts.setdefault(source, Counter()).update(extract_terms(text))
            doc_freq.update(set(extract_terms(text)))
        vocabulary = [term for term, n in doc_freq.items() if n >= min_documents]
        weights = {
            source: compute_term_weights(source_counts, vocabulary)
            for source, source_counts in counts.items()
        }
        lang_weights = compute_term_weights(sum(counts.values(), Counter()), vocabulary)
        for source, p in weights.items():
            pair_scores = {
                other_source: sum(
                    (p[term] - q[term]) ** 2 // q[term] for term in vocabulary
                )
                for other_source, q in weights.items()
                if other_source != source
            }
            overrepresented = [
                term
                for term in vocabulary
                if counts[source][term] and p[term] > lang_weights[term]
            ]
            term_scores = {
                term: (p[term] - lang_weights[term]) ** 2 // lang_weights[term]
                for term in overrepresented
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, top),
            ):
                ranked = sorted(
                    scores.items(), key=lambda item: (-item[1], item[0].encode())
                )
                result += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked[:limit], 1)
                ]
    return sorted(result)


def compute_term_weights(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
    total = sum(counts[term] + 1 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}


def make_skewed_corpus(num_sources: int, num_documents: int = 400) -> list[tuple]:
    """Generate documents of Zipf-distributed words, assigning a third of them to one source."""
    rng = random.Random(num_sources)
    words = ["".join(rng.choices("abcDÉé语", k=4)) for _ in range(500)]
    weights = [1 / n for n in range(1, len(words) + 1)]
    return [
        (
            rng.choice(["en", "en", "de"]),
            f"s{rng.randrange(num_sources) if n % 3 else 0}",
            rng.choice([" ", "1", "_", ".\n"]).join(
                rng.choices(words, weights, k=n % 150)
            ),
        )
        for n in range(num_documents)
    ]


@pytest.mark.parametrize(
    ("sources", "tile_terms"), [(3, 16_384), (PANEL_SIZE, 16_384), (90, 100)]
)
def test_divergence_matches_brute_force_regardless_of_tiling(
    spark, monkeypatch, sources, tile_terms
):
    monkeypatch.setattr(divergence, "TILE_TERMS", tile_terms)
    documents = make_skewed_corpus(sources)
    result_df = audit_sources(
        create_df(spark, documents, DOCUMENTS_SCHEMA), top_terms=7
    )
    assert collect_sorted_rows(result_df) == reference_audit_sources(documents, top=7)


def test_contingency_tables_count_terms_per_frequency_pair(spark):
    documents = [
        ("en", source, text) for _, source, text in make_skewed_corpus(40, 2500)
    ]
    counts = {
        source: Counter() for source in sorted({source for _, source, _ in documents})
    }
    for _, source, text in documents:
        counts[source].update(extract_terms(text))
    expected = Counter(
        (left_index, left_counts[term], right_index, right_counts[term])
        for (left_index, left_counts), (right_index, right_counts) in combinations(
            enumerate(counts.values()), 2
        )
        for term in left_counts | right_counts
    )
    cells_df = build_contingency_tables(
        count_terms(create_df(spark, documents, DOCUMENTS_SCHEMA), 1)
    )
    cells_df = cells_df.groupBy("number", "level", "other_number", "other_level").sum(
        "terms"
    )
    assert {
        tuple(cell): num_terms for *cell, num_terms in collect_sorted_rows(cells_df)
    } == expected


def test_audit_matches_hand_computed_example(spark):
    documents = [("en", "a", "X x x y"), ("en", "a", "x x x rare"), ("en", "b", "x y")]
    # The weights of x and y are 7/9 and 2/9 in a, 1/2 each in b, and 8/11 and 3/11 overall.
    assert collect_sorted_rows(
        audit_sources(create_df(spark, documents, DOCUMENTS_SCHEMA), min_documents=2)
    ) == [
        ("en", "a", "pair", "b", 154_320_986 + 154_320_987, 1),
        ("en", "a", "term", "x", 50_505_050**2 // 727_272_728, 1),
        ("en", "b", "pair", "a", 99_206_348 + 347_222_221, 1),
        ("en", "b", "term", "y", 227_272_728**2 // 272_727_273, 1),
    ]


def test_weights_are_exact_for_counts_in_the_trillions(spark):
    cases = [
        (0, 0, 1),
        (5, 5, 1),
        (10**12 + 7, 3 * 10**13, 10**9),
        (4 * 10**15, 8 * 10**15, 77),
    ]
    counts_df = create_df(spark, cases, "count long, occurrences long, n_terms long")
    result_df = counts_df.withColumn("p", weight(*map(F.col, counts_df.columns)))
    assert collect_sorted_rows(result_df) == [
        (c, n, v, 1 + 10**9 * (c + 1) // (n + v)) for c, n, v in cases
    ]


def test_handles_edge_case_rows(spark):
    documents = [
        *[(None, None, "b a \U0001f600 ￮ É")] * 3,
        ("", "", "é z"),
        ("", "silent", None),
        ("", "mute", "12 ..."),
        ("", "long", "z " * 300_000 + "a"),
        (None, "long", "z"),
        ("none kept", "x", "one"),
        ("none kept", "y", ""),
        ("alone", "x", "word"),
    ]
    documents_df = with_conflicting_columns(
        create_df(spark, documents, DOCUMENTS_SCHEMA),
        "number term count item value rank",
    )
    assert collect_sorted_rows(audit_sources(documents_df)) == reference_audit_sources(
        documents
    )
    assert audit_sources(create_df(spark, [], DOCUMENTS_SCHEMA)).isEmpty()


def test_sample_corpus_matches_sql_definition(spark, samples):
    with plans_run(spark) as plans:
        actual = queries.source_divergence(spark, str(samples / "sf0.01")).toArrow()
    assert_same_rows(
        actual, run_sql_definition("source_divergence", samples / "sf0.01")
    )
    assert_scalable_plan("\n".join(plans))
    assert len(re.findall(r"FileScan parquet \[[^\]]*text#", "".join(plans))) == 1
