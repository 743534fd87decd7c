"""Tests for language identification on synthetic languages and the sample corpus."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.prose import TextGenerator
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.language import fit_language_model, identify_language

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": "ka lo mi ne su".split(),
    "bb": "zé vu ka rrö þi".split(),
    "cc": "ба ло ne ми".split(),
}


@pytest.fixture(scope="module")
def training():
    generators = {
        lang: TextGenerator(1, syllables, 300) for lang, syllables in SYLLABLES.items()
    }
    sizes = {"aa": 30, "bb": 40, "cc": 20}
    return [
        (generators[lang].text(50), lang)
        for lang, size in sizes.items()
        for _ in range(size)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(
        create_df(
            spark,
            [*training, (None, "dd"), ("kalo", None), ("12", "ee")],
            LABELLED_SCHEMA,
        )
    )


def features(word: str, length: int) -> list[str]:
    padded = f" {word} " if length > 1 else word
    return (
        [padded[i : i + length] for i in range(len(padded) - length + 1)]
        if length
        else [word]
    )


def reference_identify_language(training, text: str) -> tuple[str, float]:
    """Return the most likely language and its score using per-word n-gram backoff."""
    counts = {(lang, n): Counter() for lang in SYLLABLES for n in range(5)}
    for example, lang in training:
        for n in range(5):
            counts[lang, n].update(
                f for word in example.split() for f in features(word, n)
            )
    unseen_prob = len(counts) / 10_000_000 / 10
    scores = dict.fromkeys(SYLLABLES, 0.0)
    for word in text.split():
        for n in (0, 4, 3, 2, 1):
            if known := [
                f for f in features(word, n) if any(counts[k, n][f] for k in scores)
            ]:
                for lang in scores:
                    probs = [
                        counts[lang, n][f] / counts[lang, n].total() or unseen_prob
                        for f in known
                    ]
                    scores[lang] += (
                        sum(map(math.log, probs)) / len(known) / len(text.split())
                    )
                break
    best_lang = max(scores, key=scores.get)
    return best_lang, 1 / sum(
        math.exp(score - scores[best_lang]) for score in scores.values()
    )


def test_scores_match_reference_backoff(spark, training, model):
    unseen = [TextGenerator(2, syllables).text(3) for syllables in SYLLABLES.values()]
    texts = [
        *unseen,
        "kaka",
        "qloq",
        "qzq",
        "qmineq nene",
        training[0][0] + " " + training[-1][0],
    ]
    actual = collect_sorted_rows(
        identify_language(create_df(spark, enumerate(texts)), model)
    )
    for _, text, language, score in actual:
        assert (
            language,
            pytest.approx(score, abs=1e-5),
        ) == reference_identify_language(training, text)
    assert [row[2] for row in actual[:3]] == list(SYLLABLES)


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 …"),
        (4, "語"),
        (None, "KALOMI"),
        (None, "KALOMI"),
    ]
    result_df = identify_language(
        with_conflicting_columns(create_df(spark, rows), "score guess has_letter"),
        model,
    )
    predictions = collect_sorted_rows(result_df, "doc_id", "lang_pred", "score")
    assert [row[1] for row in predictions[:2]] == ["aa", "aa"]
    assert predictions[2:] == [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (4, "bb", 0.0),
    ]
    assert set(collect_sorted_rows(result_df, "row", "a.b", "guess")) == {
        ("row", "a.b", "guess")
    }


def test_reject_foreign_marks_unknown_languages_and_noise_undetermined(spark, model):
    generator = TextGenerator(1, SYLLABLES["aa"], 300)
    rng = random.Random(0)
    related_lang_text = TextGenerator(5, "ka lo ti na sul".split()).text(12)
    noise = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=80)) for _ in range(20)
    ]
    texts = [
        generator.text(12),
        generator.edited(generator.text(40), 12),
        "kalokalokalokalo",
        related_lang_text,
        *noise,
    ]
    result_df = identify_language(
        create_df(spark, enumerate(texts)), model, reject_foreign=True
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == ["aa"] * 3 + [
        "und"
    ] * 21


def test_long_text_is_not_truncated(spark, model):
    text = (
        TextGenerator(1, SYLLABLES["aa"], 300).text(100_000)
        + " "
        + TextGenerator(1, SYLLABLES["cc"], 300).text(300_000)
    )
    assert (
        identify_language(create_df(spark, [(1, text)]), model).first().lang_pred
        == "cc"
    )


def test_breaks_ties_alphabetically_by_language(spark):
    tied_model = fit_language_model(
        create_df(spark, [("same", "y"), ("same", "x")], LABELLED_SCHEMA)
    )
    assert collect_sorted_rows(
        identify_language(create_df(spark, [(1, "same")]), tied_model)
    ) == [(1, "same", "x", 0.5)]


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert identify_language(create_df(spark, []), model).isEmpty()
    empty_model = fit_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        identify_language(create_df(spark, [(1, "a")]), empty_model)
    ) == [(1, "a", "und", 0.0)]


def test_model_respects_max_entries(spark, training):
    small_model = fit_language_model(
        create_df(spark, training, LABELLED_SCHEMA), max_entries=600
    )
    assert 0 < sum(len(table.features) for table in small_model.tables) <= 600


def test_held_out_accuracy_on_sample_corpus(spark, samples):
    data_dir = str(samples / "sf0.01")
    predictions_df = queries.predict_document_languages(spark, data_dir).filter(
        "held_out"
    )
    labelled_df = predictions_df.join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        labelled_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )
