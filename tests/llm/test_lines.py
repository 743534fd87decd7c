"""Tests that winnowing-based deduplication matches a brute-force comparison of all line runs."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.prose import TextGenerator
from tests.llm.support import assert_no_python_udfs, create_df, with_conflicting_columns
from tests.support import configured, get_executed_plan, collect_sorted_rows
from tillhouse.llm import frames, passages, queries
from tillhouse.llm.lines import delete_repeated_runs


def remove_repeated_passages(
    doc_id: int, text: str, window_size: int, first_ends: dict
) -> list[str | None]:
    """Return each line with repeated word windows removed, or None for a deleted line.

    Checks every window against ``first_ends``, which records where its first occurrence ends.
    """
    words, deleted_positions = text.split(), set()
    for i in range(len(words) - window_size + 1):
        window = " ".join(words[i : i + window_size])
        if first_ends.setdefault(window, (doc_id, i + window_size - 1)) < (doc_id, i):
            deleted_positions.update(range(i, i + window_size))
    cleaned_lines, offset = [], 0
    for line in text.split("\n"):
        line_words = re.findall(r"\S+\s*", line)
        if remaining := "".join(
            word
            for i, word in enumerate(line_words, offset)
            if i not in deleted_positions
        ):
            cleaned_lines.append(line.replace(line.strip(), remaining.rstrip()))
        else:
            cleaned_lines.append(
                None
                if line_words or {offset - 1, offset} <= deleted_positions
                else line
            )
        offset += len(line_words)
    return cleaned_lines


def reference_deduplicate_lines(
    documents: list[tuple[int, str]],
    min_lines: int,
    paragraph_words: int = 50,
    passage_words: int = 50,
) -> list[tuple[int, str]]:
    first_run_ends = {}
    first_passage_ends = {}
    result = []
    for doc_id, text in sorted(documents):
        lines = text.split("\n")
        nonblank_lines = [
            (n, line.strip(" \t\r"))
            for n, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        deleted = set()
        for i, length in product(range(len(nonblank_lines)), (1, min_lines)):
            line_numbers, run = zip(*nonblank_lines[i : i + length], strict=True)
            is_paragraph = length == 1 and len(run[0].split()) >= paragraph_words
            if len(run) < min_lines and not is_paragraph:
                continue
            if first_run_ends.setdefault(run, (doc_id, line_numbers[-1])) < (
                doc_id,
                line_numbers[0],
            ):
                deleted.update(range(line_numbers[0], line_numbers[-1] + 1))
        lines = remove_repeated_passages(
            doc_id, text, passage_words, first_passage_ends
        )
        deleted.update(n for n, line in enumerate(lines) if line is None)
        result.append(
            (
                doc_id,
                "\n".join(line for n, line in enumerate(lines) if n not in deleted),
            )
        )
    return result


@pytest.mark.parametrize(("min_lines", "gram_lines"), [(3, 2), (5, 1), (6, 3), (1, 1)])
def test_random_texts_with_few_distinct_lines_match_brute_force(
    spark, min_lines, gram_lines
):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", " c\r", "d", "", " "]
    documents = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for n in range(120)
    ]
    result_df = delete_repeated_runs(
        create_df(spark, documents), min_lines=min_lines, gram_lines=gram_lines
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "text"
    ) == reference_deduplicate_lines(documents, min_lines)
    assert_no_python_udfs(result_df)


def test_paragraphs_among_short_lines_match_brute_force(spark):
    rng = random.Random(0)
    lines = ["a", "b c", "", "d e f", " d e f\r", *(f"g\th  {n}" for n in range(4))]
    documents = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for n in range(120)
    ]
    result_df = delete_repeated_runs(create_df(spark, documents), paragraph_words=3)
    assert collect_sorted_rows(
        result_df, "doc_id", "text"
    ) == reference_deduplicate_lines(documents, 3, 3)


def test_removes_duplicate_lines_of_at_least_fifty_words(spark):
    long = TextGenerator(0).text(50)
    short = TextGenerator(1).text(49)
    documents = [
        (1, f"{long}\na\n{short}\n{long}"),
        (2, f"{short}\nb\n{long}\nc"),
        (3, long),
    ]
    actual = collect_sorted_rows(
        delete_repeated_runs(create_df(spark, documents)), "doc_id", "text"
    )
    assert actual == [(1, f"{long}\na\n{short}"), (2, f"{short}\nb\nc"), (3, "")]


def test_removes_duplicate_fifty_word_passages_across_and_within_lines(spark):
    head = TextGenerator(0).text(24)
    tail = TextGenerator(1).text(26)
    short = TextGenerator(2).text(49)
    documents = [
        (1, f"{head}\n{tail}\na {short} b"),
        (2, f"c\n{head}\n\n{tail}\nd"),
        (3, f"  e {head} {tail} f\r\ng {short} h"),
        (4, f"i {head}\r\n{tail} j"),
    ]
    result_df = delete_repeated_runs(create_df(spark, documents))
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_deleted") == [
        (*documents[0], 0),
        (2, "c\nd", 3),
        (3, f"  e f\r\ng {short} h", 0),
        (4, "i\r\nj", 0),
    ]
    deleted = collect_sorted_rows(
        result_df.selectExpr("doc_id", "inline(deleted_passages)")
    )
    assert deleted == [(2, 1, 50), (3, 1, 50), (4, 1, 50)]


@pytest.mark.parametrize("passage_words", [1, 13, 50])
def test_passages_at_any_offset_match_brute_force(spark, passage_words):
    rng = random.Random(passage_words)
    generator = TextGenerator(3)
    sources = [
        generator.words(150),
        generator.words(150),
        ["a"] * 150,
        ["a", "b", "c"] * 50,
    ]
    documents = []
    for n in range(120):
        words = []
        for source in rng.choices([*sources, generator.words(150)], k=rng.randrange(4)):
            words += source[rng.randrange(100) :][
                : rng.randrange(120)
            ] + generator.words(n % 3)
        separators = rng.choices(
            [" ", "\t ", "\n", "\r\n\n "], [40, 1, 2, 1], k=len(words)
        )
        documents.append(
            (
                n,
                "".join(
                    sep + word for sep, word in zip(separators, words, strict=True)
                ),
            )
        )
    result_df = delete_repeated_runs(
        create_df(spark, documents), passage_words=passage_words
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "text"
    ) == reference_deduplicate_lines(documents, 3, 50, passage_words)


@pytest.mark.parametrize("spans_per_lane", [1, 16])
def test_deduplicates_passage_across_salt_buckets(spark, monkeypatch, spans_per_lane):
    monkeypatch.setattr(passages, "_SAMPLE_ONE_IN", 3)
    monkeypatch.setattr(passages, "_SPANS_PER_LANE", spans_per_lane)
    generator = TextGenerator(4)
    footer = generator.words(90)
    documents = [
        (
            n,
            " ".join(
                [*generator.words(n % 4), *footer[n % 7 :], *["ha"] * (n % 5 * 40)]
            ),
        )
        for n in range(150)
    ]
    result_df = delete_repeated_runs(create_df(spark, documents))
    assert collect_sorted_rows(
        result_df, "doc_id", "text"
    ) == reference_deduplicate_lines(documents, 3)


def test_periodic_text_does_not_inflate_segment_count(spark):
    # These periodic texts are synthetic.
    documents = [
        (period, " ".join(f"w{n % period}" for n in range(2000)))
        for period in (1, 2, 3, 7)
    ]
    segments_df = passages._build_segments(
        create_df(spark, documents, "document long, text string"), 50
    )
    assert max(
        collect_sorted_rows(segments_df.groupBy("document").count(), "count")
    ) < (2000 / 10,)


@pytest.mark.parametrize("passage_words", [3, 8, 50])
def test_periodic_texts_of_any_length_match_brute_force(spark, passage_words):
    # These periodic texts and the noise words that interrupt them are synthetic.
    rng, documents = random.Random(passage_words), []
    for n in range(300):
        cycle = [f"t{n // 2}w{rng.randrange(8)}" for _ in range(1 + n % 23)]
        words = (cycle * 300)[: rng.randrange(300)]
        for noise_index in range(n % 3):
            words.insert(rng.randint(0, len(words)), f"s{n}x{noise_index}")
        documents.append((n, " ".join(words)))
    result_df = delete_repeated_runs(
        create_df(spark, documents), passage_words=passage_words
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "text"
    ) == reference_deduplicate_lines(documents, 3, 50, passage_words)


def test_hot_fingerprint_does_not_skew_partitions(spark):
    spans_df = spark.range(240_000).selectExpr(
        "id AS document", "0 AS first_word", "if(id % 3 = 0, -1, id) AS fingerprint"
    )
    sample_df = spans_df.filter(F.col("document") % passages._SAMPLE_ONE_IN == 0)
    options = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, options):
        salted_df = passages._salt_and_partition(spans_df, sample_df)
        partition_sizes = collect_sorted_rows(
            salted_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert len(partition_sizes) == 64 and max(partition_sizes) < (3 * 240_000 / 64,)


def test_detects_duplicate_run_whose_fingerprints_first_occur_elsewhere(spark):
    documents = [
        (1, "a\nb\nx"),
        (2, "y\nb\nc"),
        (3, "a\nb\nc"),
        (4, "p\na\n\nb\nc\nq\na\nb\nx"),
    ]
    changed_rows = (
        delete_repeated_runs(create_df(spark, documents))
        .filter("n_deleted > 0")
        .collect()
    )
    assert [(row.doc_id, row.text, row.n_lines) for row in changed_rows] == [
        (4, "p\nq", 9)
    ]
    assert [tuple(run) for run in changed_rows[0].deleted_runs] == [(1, 4), (6, 8)]


def test_handles_edge_case_rows(spark):
    run = "a\nb\nc"
    documents = [
        (None, run),
        (None, run),
        (1, None),
        (2, ""),
        (3, run),
        (4, "z\n" * 7 + "end"),
    ]
    result_df = delete_repeated_runs(
        with_conflicting_columns(
            create_df(spark, documents), "document deleted n_lines"
        )
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_lines", "n_deleted") == [
        (None, run, 3, 0),
        (None, run, 3, 0),
        (1, None, 0, 0),
        (2, "", 1, 0),
        (3, "", 3, 3),
        (4, "z\nz\nz\nend", 8, 4),
    ]
    assert set(collect_sorted_rows(result_df, "document", "deleted")) == {
        ("document", "deleted")
    }
    assert delete_repeated_runs(create_df(spark, [])).isEmpty()


def test_long_text_avoids_quadratic_runtime(spark):
    text = "\n".join(f"line {n}" for n in range(60_000))
    result_df = delete_repeated_runs(
        create_df(spark, [(1, text), (2, f"own\n{text}\nend")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (1, text),
        (2, "own\nend"),
    ]


@pytest.mark.parametrize("broadcast_rows", [frames.BROADCAST_ROWS, 0])
def test_matches_brute_force_on_sample_corpus(
    spark, samples, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    data_dir = str(samples / "sf0.01")
    documents = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = queries.deduplicate_document_lines(spark, data_dir)
        assert ("Broadcast" in get_executed_plan(result_df)) == (broadcast_rows > 0)
        actual = collect_sorted_rows(result_df, "doc_id", "text")
    assert actual == reference_deduplicate_lines(documents, 3) != documents
