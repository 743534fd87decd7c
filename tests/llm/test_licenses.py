"""Tests that the filtered containment join matches a brute-force block-template comparison."""

from __future__ import annotations

import random

import pytest

from tests.llm.support import assert_no_python_udfs, create_df, with_conflicting_columns
from tests.support import assert_same_rows, collect_by_key, collect_sorted_rows, run_sql
from tillhouse.llm import queries
from tillhouse.llm.license_texts import NOTICES
from tillhouse.llm.licenses import scan_licenses


def reference_containment(
    template: list[str], block: list[str], spread: float
) -> float:
    template_words = set(template)
    window_size = int(spread * len(template))
    overlaps = (
        len(template_words & set(block[i : i + window_size])) for i in range(len(block))
    )
    return max(overlaps, default=0) / len(template_words)


@pytest.mark.parametrize(
    ("threshold", "spread"), [(0.6, 10), (0.9, 10), (1.0, 10), (0.7, 1.25)]
)
def test_filtered_join_matches_brute_force(spark, threshold, spread):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(25)]
    weights = [1 / n for n in range(1, 26)]
    templates = [
        rng.choices(vocabulary, weights, k=rng.randint(2, 10)) for _ in range(12)
    ]
    texts = [rng.choices(vocabulary, weights, k=rng.randrange(70)) for _ in range(150)]
    expected = [
        (doc_id, start, template_id, containment)
        for doc_id, words in enumerate(texts)
        for start in range(0, max(len(words) - 10, 1), 10)
        for template_id, template in enumerate(templates)
        if (
            containment := reference_containment(
                template, words[start : start + 20], spread
            )
        )
        >= threshold
    ]
    result_df = scan_licenses(
        create_df(spark, enumerate(map(" ".join, texts))),
        templates=[("label", " ".join(words)) for words in templates],
        threshold=threshold,
        step=10,
        spread=spread,
    )
    matches_df = result_df.selectExpr("doc_id", "inline(matches)")
    assert (
        collect_sorted_rows(matches_df, "doc_id", "word", "template", "containment")
        == expected
        != []
    )
    assert_no_python_udfs(result_df)


def test_detects_reworded_notice_at_any_offset_without_false_positives(spark):
    notice = (
        next(text for label, text in NOTICES if label == "isc")
        .upper()
        .replace(" ", "\n")
    )
    texts = [
        "filler " * n + notice.replace("HEREBY", "now") + " filler" * 90
        for n in range(50)
    ]
    texts += [
        "filler " * 300_000 + notice,
        "permission to use this software is granted",
    ]
    result_df = scan_licenses(create_df(spark, enumerate(texts)))
    actual = collect_sorted_rows(
        result_df.selectExpr("doc_id", "array_distinct(matches.label)")
    )
    assert [labels for _, labels in actual] == [["isc"]] * 51 + [[]]


def test_labels_conditions_and_disclaimers_without_opening_clause(spark):
    disclaimer = (
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, '
        "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
        "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE {} BE LIABLE FOR ANY CLAIM, DAMAGES OR "
        "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT "
        "OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    )
    condition = (
        "1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer."
    )
    dedication = (
        "We intend this dedication to be an overt act of relinquishment in perpetuity of all "
        "present and future rights to this software under copyright law. "
    )
    texts = {
        "mit": disclaimer.format("AUTHORS OR COPYRIGHT HOLDERS"),
        "unlicense": dedication + disclaimer.format("AUTHORS"),
        "bsd": condition,
    }
    result_df = scan_licenses(create_df(spark, enumerate(texts.values())))
    actual = collect_sorted_rows(
        result_df.selectExpr("doc_id", "array_distinct(matches.label)")
    )
    assert [labels for _, labels in actual] == [[label] for label in texts]


def test_ignores_ordinary_prose_and_distinguishes_license_variants(spark, tmp_path):
    # The first two texts are synthetic and contain every word of a short notice.
    labels_by_text = {
        "We reserved a table for all of us. Over dinner we talked about human rights.": "",
        "The student from MIT was released under caution after the police checked a license.": "",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.": "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives "
        "4.0 International License.": "cc-by-nc,cc-by-nd",
        "Photo: CC BY 4.0": "cc-by",
        "Photo: CC BY-SA 4.0": "cc-by-sa",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
        "# SPDX-License-Identifier: Apache-2.0": "apache",
        "MIT License": "mit",
    }
    create_df(spark, enumerate(labels_by_text)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_sorted_rows(
        queries.label_document_licenses(spark, str(tmp_path)),
        "doc_id",
        "labels",
        "score",
    )
    assert actual == [
        (n, labels, bool(labels)) for n, labels in enumerate(labels_by_text.values())
    ]


def test_matches_phrases_and_handles_edge_case_rows(spark):
    text = "MIT-License; the Mıt license, GNU General_Public\nLicense é mit"
    rows = [(1, text), (2, None), (3, ""), (None, "mit license"), (None, "mit license")]
    result_df = scan_licenses(
        with_conflicting_columns(create_df(spark, rows), "n_words matches steps id")
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_words") == [
        (None, 2),
        (None, 2),
        (1, 11),
        (2, 0),
        (3, 0),
    ]
    rows_by_id = collect_by_key(result_df.dropna(), "doc_id")
    assert [tuple(hit) for hit in rows_by_id[1].phrase_hits] == [(0, "mit"), (6, "gpl")]
    assert rows_by_id[2].phrase_hits == rows_by_id[2].matches == []
    assert scan_licenses(create_df(spark, [])).isEmpty()


def test_named_licenses_match_sql_on_sample_corpus(spark, samples):
    data_dir = str(samples / "sf0.01")
    result_df = queries.label_document_licenses(spark, data_dir)
    expected = run_sql(queries.NAMED_LICENSES_SQL, data_dir)
    assert_same_rows(result_df.select(expected.column_names), expected)
    label_pairs = collect_sorted_rows(
        result_df.filter("labels != ''"), "base_labels", "labels"
    )
    assert all(
        set(filter(None, base.split(","))) <= set(labels.split(","))
        for base, labels in label_pairs
    )
    assert {("", "cc-by-nc"), ("", "proprietary")} <= set(label_pairs)
