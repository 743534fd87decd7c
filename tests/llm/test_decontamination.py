"""Tests that injected leaks are flagged and clean texts are not. Items and answers are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.prose import TextGenerator
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import get_executed_plan, plans_run, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.decontamination import LeakRules, decontaminate, find_leaks
from tillhouse.llm.latent import split_passages, fit_index
from tillhouse.llm.words import split_words
from tillhouse.sinks.scratch import materialize

BENCHMARK_SCHEMA = "item_id long, text string, answer string"


def collect_verdicts(leaks_df) -> list[tuple]:
    return collect_sorted_rows(
        leaks_df.selectExpr("doc_id", "inline(leaks)"), "doc_id", "item_id", "verdict"
    )


@pytest.mark.parametrize("rules", [LeakRules(), LeakRules(rank=24, index_bytes=40_000)])
def test_detects_copies_paraphrases_and_excerpts_at_any_offset(spark, rules):
    generator = TextGenerator(0, vocabulary=20_000)
    items = [
        (n, generator.text(20 + n % 60), f"answer {n} exactly") for n in range(150)
    ]
    documents, expected = [], []
    for n, text, answer in items:
        words = text.split()
        paraphrase = " ".join(
            "other" if i % 5 in (1, 3) else word for i, word in enumerate(words)
        )
        leak, verdict = [
            (text.upper().replace(" ", ",\n"), "copy"),
            (generator.edited(text, len(words) // 5), "copy"),
            (f"{paraphrase} so: {answer}", "paraphrase"),
            (paraphrase, None),
            (" ".join(words[:22]), "excerpt" if len(words) > 31 else "copy"),
            (" ".join(reversed(words)), None),
        ][n % 6]
        documents += [
            (n, f"{generator.text(n)} {leak} {generator.text(n % 40)}"),
            (-1 - n, generator.text(500)),
        ]
        expected += [(n, n, verdict)] if verdict else []
    leaks_df = find_leaks(
        create_df(spark, documents),
        create_df(spark, items, BENCHMARK_SCHEMA),
        rules,
        answer="answer",
    )
    paraphrases_as_copies = {
        (n, n, "copy") for n, _, verdict in expected if verdict == "paraphrase"
    }
    assert [row[:2] for row in collect_verdicts(leaks_df)] == [
        row[:2] for row in expected
    ]
    assert set(collect_verdicts(leaks_df)) <= {*expected, *paraphrases_as_copies}


def test_detects_paraphrases_without_answer_column(spark):
    generator = TextGenerator(4, vocabulary=20_000)
    items = [(n, generator.text(20 + n % 41)) for n in range(200)]
    documents = [(-1 - n, generator.text(500)) for n in range(200)]
    for n, text in items:
        paraphrase = generator.edited(
            text, len(text.split()) * (30, 35, 40, 45)[n % 4] // 100
        )
        documents.append((n, f"{generator.text(n)} {paraphrase} {generator.text(40)}"))
    leaks_df = find_leaks(
        create_df(spark, documents),
        create_df(spark, items, "item_id long, text string"),
    )
    assert [row[:2] for row in collect_verdicts(leaks_df)] == [(n, n) for n, _ in items]


def test_ignores_coincidental_overlap_with_short_item(spark):
    item = "what is the name of the river that runs to the sea in the far north"
    documents = [
        (1, "it is the end of the day that leads to the rest in the old house")
    ]
    leaks_df = find_leaks(
        create_df(spark, documents),
        create_df(spark, [(1, item, None)], BENCHMARK_SCHEMA),
    )
    assert collect_verdicts(leaks_df) == []


def test_detects_13_word_excerpts_but_not_12_word_excerpts(spark):
    generator = TextGenerator(5, vocabulary=20_000)
    items = [(n, generator.text(59), None) for n in range(200)]
    documents = []
    for n in range(1200):
        excerpt = " ".join(
            items[n % 200][1].split()[n % 47 :][: 13 if n < 1000 else 12]
        )
        documents.append(
            (
                n,
                f"{generator.text(n % 70)} quote {excerpt} unquote {generator.text(n % 50)}",
            )
        )
    leaks_df = find_leaks(
        create_df(spark, documents), create_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert collect_verdicts(leaks_df) == [(n, n % 200, "excerpt") for n in range(1000)]


def test_matches_long_cjk_items_and_logs_short_item_count(spark, caplog):
    # These exam questions are synthetic test data.
    chinese = "一列火车每小时行驶八十公里，三小时能走多远？"
    japanese = "火星には衛星がいくつありますか"
    items = [
        (1, chinese, "二百四十"),
        (2, japanese, "二つ"),
        (3, "火车", None),
        (4, "of the", None),
    ]
    texts = [
        f"练习：请问{chinese}答案是二百四十公里",
        f"さて{japanese}と聞く",
        chinese[:15],
        chinese[15:],
    ]
    documents_df = create_df(spark, enumerate([*texts, None, "one of the trains"]))
    leaks_df = find_leaks(
        documents_df, create_df(spark, items, BENCHMARK_SCHEMA), answer="answer"
    )
    assert collect_sorted_rows(leaks_df.selectExpr("doc_id", "inline(leaks)")) == [
        (0, 1, "copy", 1, 1.0, True, None),
        (1, 2, "copy", 0, 1.0, False, None),
    ]
    assert "2 benchmark items are too short" in caplog.text


def test_mentions_of_very_short_items_are_dropped_only_when_enabled(spark):
    benchmark_df = create_df(
        spark,
        [(1, "Who wrote Moby Dick?", None), (2, "Mars", ""), (3, "?", "")],
        BENCHMARK_SCHEMA,
    )
    texts = [
        "So: who wrote MOBY-DICK, who wrote Moby Dick?",
        "Dick who wrote Moby",
        "marsh",
        None,
    ]
    documents_df = create_df(spark, enumerate([*texts, "to Mars"]))
    rules = LeakRules(mentions=True)
    leaks_df = find_leaks(documents_df, benchmark_df, rules).selectExpr(
        "doc_id", "inline(leaks)"
    )
    assert [row[:4] for row in collect_sorted_rows(leaks_df)] == [
        (0, 1, "mention", 1),
        (4, 2, "mention", 1),
    ]
    assert decontaminate(documents_df, benchmark_df).count() == 5
    assert collect_sorted_rows(
        decontaminate(documents_df, benchmark_df, rules), "doc_id"
    ) == [(1,), (2,), (3,)]


def test_instruction_shared_by_all_items_is_attributed_to_one_item(spark):
    generator = TextGenerator(6, vocabulary=20_000)
    instruction = generator.text(16)
    questions = [generator.text(20) for _ in range(1000)]
    questions[:2] = f"a {questions[0]}", "zero why"
    items = [
        (n, f"{instruction} {question}", None) for n, question in enumerate(questions)
    ]
    texts = [
        f"{instruction} end",
        questions[500],
        items[7][1],
        items[1][1],
        questions[1],
    ]
    leaks_df = find_leaks(
        create_df(spark, enumerate(texts)), create_df(spark, items, BENCHMARK_SCHEMA)
    )
    pairs = [row[:2] for row in collect_verdicts(leaks_df)]
    assert pairs == [(0, 0), (1, 500), (2, 0), (2, 7), (3, 0), (3, 1)]


def longest_common_subsequence(left: list[str], right: list[str]) -> int:
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(prev_row[i + 1], row[i])
            )
    return row[-1]


def test_large_benchmark_keeps_precision_and_recall_without_extra_scans(spark):
    generator = TextGenerator(7, vocabulary=20_000)
    items = [(n, generator.text(30), None) for n in range(12_000)]
    documents = [(n, generator.edited(items[n][1], 6 + n % 16)) for n in range(160)]
    corpus_df = materialize(
        create_df(spark, documents).withColumnRenamed("text", "body")
    )
    with plans_run(spark) as plans:
        verdicts = collect_verdicts(
            find_leaks(
                corpus_df, create_df(spark, items, BENCHMARK_SCHEMA), text="body"
            )
        )
    assert len(re.findall(r"FileScan parquet \[[^]]*body#", "".join(plans))) <= 3
    lcs_lengths = (
        longest_common_subsequence(text.split(), items[n][1].split())
        for n, text in documents
    )
    expected = {(n, n) for n, length in enumerate(lcs_lengths) if length >= 15}
    pairs = {row[:2] for row in verdicts}
    assert pairs <= expected and len(pairs) >= 0.95 * len(expected) > 0


def test_distributed_svd_matches_dense_svd(spark):
    generator = TextGenerator(1, vocabulary=150)
    texts = [generator.text(16) for _ in range(400)]
    items = pa.array([generator.text(16) for _ in range(30)])
    corpus_df = create_df(spark, enumerate(texts))
    index = fit_index(
        corpus_df, "text", items, passage_words=16, rank=8, iterations=4, seed=0
    )

    def build_weighted_matrix(text_array: pa.Array) -> np.ndarray:
        words = split_words(text_array)
        passage_vectors, _ = index.weighting.vectors(
            split_passages(words.hashes(), words.bounds, 16, 16)
        )
        return passage_vectors @ np.eye(len(index.basis)) / np.sqrt(len(text_array))

    _, values, vectors = np.linalg.svd(
        np.vstack(
            [build_weighted_matrix(pa.array(texts)), build_weighted_matrix(items)]
        )
    )
    assert index.singular_values == pytest.approx(values[:8], rel=0.01)
    leading_vector = index.basis[:, 0] / np.linalg.norm(index.basis[:, 0])
    assert abs(vectors[0] @ leading_vector) == pytest.approx(1, abs=1e-3)


def test_handles_edge_case_documents_and_items(spark):
    generator = TextGenerator(2)
    item = generator.text(30)
    short_item = "how many moons has mars"
    items = [
        (1, item, None),
        (1, item, None),
        (None, short_item, ""),
        (3, None, None),
        (4, "mars", None),
    ]
    texts = [
        None,
        "",
        f"{generator.text(300_000)} {item}",
        f"{short_item}? {item}",
        "how many moons has venus",
    ]
    documents_df = create_df(spark, [*enumerate(texts), *[(None, item)] * 20])
    documents_df = with_conflicting_columns(documents_df, "leaks id")
    benchmark_df = create_df(spark, items, BENCHMARK_SCHEMA)
    leaks_df = find_leaks(documents_df, benchmark_df, answer="answer")
    assert collect_verdicts(leaks_df) == [
        *[(None, 1, "copy")] * 20,
        (2, 1, "copy"),
        (3, None, "copy"),
        (3, 1, "copy"),
    ]
    clean_df = decontaminate(documents_df, benchmark_df)
    assert collect_sorted_rows(clean_df, "doc_id", "leaks") == [
        (0, "leaks"),
        (1, "leaks"),
        (4, "leaks"),
    ]


def test_handles_empty_input(spark):
    benchmark_df = create_df(
        spark, [(1, "one two three four five", None)], BENCHMARK_SCHEMA
    )
    assert find_leaks(create_df(spark, []), benchmark_df).isEmpty()
    assert collect_sorted_rows(
        find_leaks(create_df(spark, [(1, "a")]), benchmark_df.limit(0))
    ) == [(1, "a", [])]
    assert collect_sorted_rows(
        find_leaks(create_df(spark, [(1, None)]), benchmark_df)
    ) == [(1, None, [])]


def test_sample_corpus_matches_brute_force_substring_search(spark, samples):
    sf_dir = str(samples / "sf0.01")
    items = [
        text
        for (text,) in collect_sorted_rows(
            queries.read_table(spark, sf_dir, "benchmark"), "text"
        )
    ]
    documents = collect_sorted_rows(
        queries.read_table(spark, sf_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in documents
    ]
    result_df = queries.detect_benchmark_contamination(spark, sf_dir)
    assert collect_sorted_rows(result_df, "doc_id", "contaminated") == expected
    assert "Exchange" not in get_executed_plan(result_df)
