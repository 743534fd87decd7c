"""Tests that phrase parsing matches a symbol-by-symbol reference and is robust to offset shifts."""

from __future__ import annotations

import random
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.prose import TextGenerator
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import assert_scalable_plan, get_executed_plan, collect_sorted_rows
from tillhouse.llm import phrases, queries
from tillhouse.llm.fingerprints import (
    SamplingConfig,
    estimate_similarity,
    list_phrases,
    with_fingerprints,
)

UINT64_MODULUS = 2**64
PAIRS_SCHEMA = "doc_id long, one string, other string"


def reference_mix64(value: int) -> int:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * factor % UINT64_MODULUS
    return value ^ value >> 31


def reference_phrases(text: str) -> list[tuple[int, int, int, int]]:
    """Return the level, byte offset, byte length and hash of every phrase in ``text``."""
    run_factor, *position_factors = (reference_mix64(n) | 1 for n in range(257, 270))
    symbols, result, level = (
        [(reference_mix64(byte + 1), 1) for byte in text.encode()],
        [],
        0,
    )
    while len(symbols) > 1 or (symbols and not level):
        runs = [
            (symbol_hash, [size for _, size in run])
            for symbol_hash, run in groupby(symbols, lambda s: s[0])
        ]
        encoded_runs = [
            ((symbol_hash + (len(run) - 1) * run_factor) % UINT64_MODULUS, sum(run))
            for symbol_hash, run in runs
        ]
        labels = [run_hash for run_hash, _ in encoded_runs]
        for _ in range(4):
            bits = [
                next(k for k in range(64) if (a ^ b) >> k & 1)
                for a, b in pairwise(labels)
            ]
            labels = [
                2 * k + (label >> k & 1)
                for k, label in zip([0, *bits], labels, strict=True)
            ]
        assert max(labels) < 6
        peaks = [
            n
            for n in range(2, len(encoded_runs) - 1)
            if labels[n - 1] < labels[n] > labels[n + 1]
        ]
        symbols, level, offset = [], level + 1, 0
        for start, stop in pairwise([0, *peaks, len(encoded_runs)]):
            phrase_runs = encoded_runs[start:stop]
            phrase_hash = reference_mix64(
                sum(
                    run_hash * position_factors[n]
                    for n, (run_hash, _) in enumerate(phrase_runs)
                )
                % UINT64_MODULUS
            )
            size = sum(size for _, size in phrase_runs)
            symbols.append((phrase_hash, size))
            result.append((level, offset, size, phrase_hash))
            offset += size
    return result


def expected_fingerprint(text: str, sampling: SamplingConfig = SamplingConfig()) -> str:
    parsed = reference_phrases(text)
    sample_keys = {
        (size < sampling.min_bytes) << 31 | phrase_hash >> 33
        for _, _, size, phrase_hash in parsed
    }
    sample = (f"{key:08x}" for key in sorted(sample_keys)[: sampling.phrases])
    return "-".join([f"{parsed[-1][3] if parsed else 0:016x}", *sample])


def make_sample_texts() -> list[str]:
    rng = random.Random(0)
    random_strings = [
        "".join(rng.choices("aab é语", k=rng.randrange(60))) for _ in range(80)
    ]
    prose = [TextGenerator(seed).text(40 * seed) for seed in range(1, 8)]
    return [
        "",
        "a",
        "aa",
        "ab",
        "\0",
        "a" * 999,
        "ab" * 500,
        "abc" * 333,
        *random_strings,
        *prose,
    ]


def compute_similarities(
    spark, pairs: list[tuple[str | None, str | None]]
) -> list[float]:
    pairs_df = create_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], PAIRS_SCHEMA
    )
    fingerprints_df = with_fingerprints(pairs_df, one="one", other="other")
    return [
        similarity
        for _, similarity in collect_sorted_rows(
            fingerprints_df.select("doc_id", estimate_similarity("one", "other"))
        )
    ]


def test_phrases_match_per_document_reference_parse(spark):
    documents = list(enumerate(make_sample_texts()))
    actual = collect_sorted_rows(list_phrases(create_df(spark, documents), min_bytes=1))
    expected = [
        (n, *phrase) for n, text in documents for phrase in reference_phrases(text)
    ]
    assert [
        (*location, phrase_hash % UINT64_MODULUS) for *location, phrase_hash in actual
    ] == expected


@pytest.mark.parametrize(
    "sampling", [SamplingConfig(), SamplingConfig(phrases=3, min_bytes=4)]
)
def test_fingerprints_match_brute_force(spark, sampling):
    documents = list(enumerate(make_sample_texts()))
    fingerprints_df = with_fingerprints(
        create_df(spark, documents), sampling, fingerprint="text"
    )
    expected = [(n, expected_fingerprint(text, sampling)) for n, text in documents]
    assert collect_sorted_rows(fingerprints_df, "doc_id", "fingerprint") == expected


@pytest.mark.parametrize(
    "passage", [TextGenerator(1).text(1500), "".join(map(chr, range(20_000, 23_000)))]
)
def test_shifting_a_passage_changes_few_phrases_per_level(passage):
    prefixes = [TextGenerator(2).text(400)[:length] for length in (0, 1, 2, 3, 50, 777)]
    texts = [
        prefix + passage + TextGenerator(3).text(n) for n, prefix in enumerate(prefixes)
    ]
    for level in phrases.parse_phrases(pa.array(texts)):
        phrase_sets = [set() for _ in texts]
        for text_index, offset, phrase_hash in zip(
            level.owners(), level.offsets(), level.names, strict=True
        ):
            phrase_sets[text_index].add(
                (offset - len(prefixes[text_index].encode()), phrase_hash)
            )
        assert all(len(phrase_sets[0] - shifted) <= 10 for shifted in phrase_sets)


def test_phrases_with_same_hash_have_identical_bytes(spark):
    documents = list(enumerate(make_sample_texts()))
    content_by_hash = {}
    for doc_id, _, offset, size, phrase_hash in collect_sorted_rows(
        list_phrases(create_df(spark, documents), 1)
    ):
        content = documents[doc_id][1].encode()[offset : offset + size]
        assert content_by_hash.setdefault(phrase_hash, content) == content


def test_similarity_approximates_phrase_jaccard_index(spark):
    words = TextGenerator(1).words(900)
    other_words = TextGenerator(2).words(900)
    pairs = [
        (" ".join(words), " ".join(other_words[:split] + words[split:]))
        for split in range(0, 901, 100)
    ]
    similarities = compute_similarities(spark, pairs)
    errors = []
    for similarity, pair in zip(similarities, pairs, strict=True):
        left, right = (
            {p[3] for p in reference_phrases(text) if p[2] >= 10} for text in pair
        )
        errors.append(abs(similarity - len(left & right) / len(left | right)))
    assert similarities[0] == 1 and similarities[-1] < 0.05
    assert max(errors) < 0.2 and sum(errors) / len(errors) < 0.08


def test_shifted_and_reordered_texts_remain_similar(spark):
    text_a = TextGenerator(1).text(1000)
    text_b = TextGenerator(2).text(1000)
    assert (
        min(
            compute_similarities(
                spark, [(text_a, f"x{text_a}"), (text_a + text_b, text_b + text_a)]
            )
        )
        > 0.85
    )


def test_handles_edge_case_rows(spark):
    assert compute_similarities(
        spark, [(None, ""), (None, None), ("", "a"), ("a", "a")]
    ) == [1, 1, 0, 1]
    documents = [(None, "same"), (None, "same"), (1, None), (2, "")]
    documents_df = with_conflicting_columns(
        create_df(spark, documents), "prints fingerprint phrases level text_0"
    )
    fingerprints_df = with_fingerprints(documents_df, fingerprint="text")
    assert fingerprints_df.columns == documents_df.columns
    assert collect_sorted_rows(
        fingerprints_df, "doc_id", "text", "fingerprint", "prints"
    ) == [
        (doc_id, text, expected_fingerprint(text or ""), "prints")
        for doc_id, text in documents
    ]
    assert collect_sorted_rows(list_phrases(documents_df, 4), "doc_id", "n_bytes") == [
        (None, 4),
        (None, 4),
    ]
    assert with_fingerprints(create_df(spark, []), fingerprint="text").isEmpty()
    assert list_phrases(create_df(spark, [])).isEmpty()
    null_similarity = estimate_similarity(F.lit(None).cast("string"), "fingerprint")
    assert set(collect_sorted_rows(fingerprints_df.select(null_similarity))) == {
        (None,)
    }


def test_last_byte_of_very_long_text_affects_fingerprint(spark):
    text = TextGenerator(4).text(2000) * 300
    fingerprints_df = with_fingerprints(
        create_df(spark, [(1, f"{text}a"), (2, f"{text}b")]), text="text"
    )
    (_, left), (_, right) = collect_sorted_rows(fingerprints_df)
    assert (
        left[:16] != right[:16]
        and len(set(left.split("-")) & set(right.split("-"))) > 60
    )


def test_sample_corpus_is_fingerprinted_without_shuffle_or_collisions(spark, samples):
    sf_dir = str(samples / "sf0.01")
    fingerprints_df = queries.compute_document_fingerprints(spark, sf_dir)
    assert_scalable_plan(get_executed_plan(fingerprints_df))
    assert "Exchange" not in get_executed_plan(fingerprints_df)
    joined_df = fingerprints_df.join(
        queries.read_table(spark, sf_dir, "documents"), "doc_id"
    )
    texts, fingerprints = zip(
        *collect_sorted_rows(joined_df, "text", "fingerprint"), strict=True
    )
    assert (
        len(set(texts))
        == len(set(fingerprints))
        == len({*zip(texts, fingerprints, strict=True)})
        < 1000
    )
