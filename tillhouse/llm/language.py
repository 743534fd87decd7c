"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification"
(2016). Training counts every word of every labelled text; inference is a single pass with no
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import expand_list_indices
from tillhouse.llm.frames import pack_columns, unpack_columns
from tillhouse.llm.tasks import limit_arrow_batch_size, map_text_batches
from tillhouse.llm.words import Words, hash_spans, pieces, split_words
from tillhouse.operators.joins import join_lookup
from tillhouse.sinks.scratch import materialize

UNDETERMINED_LANGUAGE = "und"

# The ``length`` value reserved for whole-word features; n-grams use their character count.
_WORD_FEATURE_INDEX = 0
# A feature unseen in a language is scored at the cutoff frequency divided by this factor.
_UNSEEN_FEATURE_PENALTY = 10.0
# A text is foreign to a language if its in-vocabulary word count is below this fraction of the
# count expected for that language, and at least this many standard deviations below that count.
_FOREIGN_SHARE, _FOREIGN_DEVIATIONS = 0.5, 5.0


@dataclass(frozen=True)
class FeatureFrequencies:
    """Log frequencies relative to an unseen feature (gains), sorted by feature hash."""

    features: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def mean_gains(
        self, features: np.ndarray, word_indices: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean gain per word and language, ignoring features unseen in all languages."""
        starts = np.searchsorted(self.features, features)
        match_counts = np.searchsorted(self.features, features, "right") - starts
        feature_indices, offsets = expand_list_indices(match_counts)
        entry_indices = starts[feature_indices] + offsets
        flat_indices = (
            word_indices[feature_indices] * shape[1] + self.languages[entry_indices]
        )
        sums = np.bincount(
            flat_indices, self.gains[entry_indices], shape[0] * shape[1]
        ).reshape(shape)
        return (
            sums
            / np.maximum(np.bincount(word_indices, match_counts > 0, shape[0]), 1)[
                :, None
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language frequency tables for words (index 0) and n-grams (index n).

    ``languages`` is sorted by training word count, descending. A word is in a language's vocabulary
    if its gain reaches the threshold in ``familiar_gains``, meaning it was seen at least twice.
    ``coverages`` holds the fraction of in-vocabulary words in each language's training texts.
    """

    languages: list[str]
    tables: list[FeatureFrequencies]
    familiar_gains: np.ndarray
    coverages: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its normalized per-word likelihood.

        The score is relative to the known languages, so ``is_foreign`` flags a poor best match.
        """
        words = split_words(texts, digits=False)
        word_ids, example_indices, hashes = _factorize_words(words)
        text_indices = np.repeat(np.arange(len(texts)), words.counts)
        shape = len(hashes), len(self.languages)
        word_gains = self.tables[_WORD_FEATURE_INDEX].mean_gains(
            hashes, np.arange(len(hashes)), shape
        )
        is_in_vocab = word_gains >= self.familiar_gains
        gains_by_language = self._backed_off(word_gains, words, example_indices).T
        sums = [
            np.bincount(text_indices, gains[word_ids], len(texts))
            for gains in gains_by_language
        ]
        means = np.stack(sums) / np.maximum(words.counts, 1)
        best_gains = means.max(axis=0)
        scores = np.where(
            best_gains > 0, 1 / np.exp(means - best_gains).sum(axis=0), 0.0
        )
        predicted = means.argmax(axis=0)

        n_in_vocab = np.bincount(
            text_indices, is_in_vocab[word_ids, predicted[text_indices]], len(texts)
        )
        n_expected = words.counts * self.coverages[predicted]
        tolerance = _FOREIGN_DEVIATIONS * np.sqrt(
            n_expected * (1 - self.coverages[predicted])
        )
        is_foreign = n_in_vocab < np.minimum(
            _FOREIGN_SHARE * n_expected, n_expected - tolerance - 1
        )
        fields = (
            pa.array(self.languages).take(predicted),
            pa.array(scores),
            pa.array(is_foreign),
        )
        return pa.StructArray.from_arrays(fields, ["language", "score", "is_foreign"])

    def _backed_off(
        self, gains: np.ndarray, words: Words, example_indices: np.ndarray
    ) -> np.ndarray:
        """Score each unseen word by backing off to the highest n-gram order with a match."""
        n_languages = len(self.languages)
        for length in range(len(self.tables) - 1, 0, -1):
            unseen = np.flatnonzero(~gains.any(axis=1))
            if not len(unseen):
                break
            ngrams, word_indices = _hash_ngrams(
                split_words(words.spelled(example_indices[unseen])), length
            )
            gains[unseen] = self.tables[length].mean_gains(
                ngrams, word_indices, (len(unseen), n_languages)
            )
        return gains


def fit_language_model(
    labelled: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    longest_gram: int = 4,
    max_entries: int = 10_000_000,
) -> LanguageModel:
    """Train on all rows with a non-null text and language. Duplicate rows count each time.

    A feature is kept if its relative frequency in its language is at least (languages x feature
    types) / ``max_entries``. This caps the broadcast model at ``max_entries`` 16-byte entries
    regardless of corpus size; real text typically yields a few percent of that.
    If there are no labelled words, the model contains only ``und``.
    """
    limit_arrow_batch_size(labelled.sparkSession)
    examples = labelled.select(
        F.col(language).cast("string").alias("language"),
        F.make_valid_utf8(text).alias("text"),
    ).dropna()
    vocabulary = (
        examples.mapInArrow(_count_words, "language string, word string, n long")
        .groupBy("language", "word")
        .agg(F.sum("n").alias("n"))
    )
    feature_counts = materialize(
        vocabulary.mapInArrow(
            partial(_count_features, longest_gram=longest_gram),
            "language string, length long, feature long, n long",
        )
        .groupBy("language", "length", "feature")
        .agg(F.sum("n").alias("n"))
    )
    totals = materialize(
        feature_counts.groupBy("language", "length").agg(F.sum("n").alias("total"))
    )
    word_totals = totals.where(F.col("length") == _WORD_FEATURE_INDEX).collect()
    ranked = [
        row.language
        for row in sorted(word_totals, key=lambda row: (-row.total, row.language))
    ]
    languages = ranked or [UNDETERMINED_LANGUAGE]

    cutoff = len(languages) * (longest_gram + 1) / max_entries
    frequency = F.col("n") / F.col("total")
    gain = F.log(frequency * _UNSEEN_FEATURE_PENALTY / cutoff).cast("float")
    entries = (
        join_lookup(feature_counts, totals, ["language", "length"], "inner")
        .where(frequency >= cutoff)
        .select("language", "length", "feature", "n", gain.alias("gain"))
        .toArrow()
    )
    tables = [
        _build_feature_frequencies(entries, length, languages)
        for length in range(longest_gram + 1)
    ]
    n_words = np.array(sorted((row.total for row in word_totals), reverse=True) or [1])
    repeated_words = entries.filter(
        (pc.field("length") == _WORD_FEATURE_INDEX) & (pc.field("n") > 1)
    )
    language_ids = pc.index_in(
        repeated_words["language"], pa.array(languages)
    ).to_numpy()
    coverages = (
        np.bincount(language_ids, repeated_words["n"].to_numpy(), len(languages))
        / n_words
    )
    # Set the threshold between one and two occurrences, or below every retained frequency.
    vocab_thresholds = np.log(
        np.maximum(1.5 / n_words, cutoff / 2) * _UNSEEN_FEATURE_PENALTY / cutoff
    )
    return LanguageModel(languages, tables, vocab_thresholds, coverages)


def identify_language(
    rows: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    reject_foreign: bool = False,
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), based only on each row's full text.

    Texts that are null or contain no letters get ``und`` with score 0. Ties go to the language with
    more training words, then alphabetically. The same rule applies, with score 0, when none of a
    text's letters are known to the model. All rows are preserved, and empty input produces empty
    output. Existing ``lang_pred`` and ``score`` columns are replaced.

    With ``reject_foreign``, a text also gets ``und`` if it has far fewer in-vocabulary words than
    expected for the predicted language. This check needs several words, so very short texts are
    never rejected.
    """
    prediction = map_text_batches(
        rows, text, model.predict, "language string, score double, is_foreign boolean"
    )
    packed = pack_columns(
        rows, guess=prediction, has_letter=F.col(text).rlike(r"\p{L}")
    )
    is_rejected = F.col("guess.is_foreign") & F.lit(reject_foreign)
    accepted_prediction = F.when(F.col("has_letter") & ~is_rejected, F.col("guess"))
    return unpack_columns(
        packed,
        lang_pred=F.coalesce(
            accepted_prediction["language"], F.lit(UNDETERMINED_LANGUAGE)
        ),
        score=F.coalesce(accepted_prediction["score"], F.lit(0.0)),
    )


def _factorize_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a word id per token, plus an example token index and a hash per distinct word."""
    word_ids, hashes = pd.factorize(words.hashes().view(np.int64))
    example_indices = np.empty(len(hashes), np.int64)
    example_indices[word_ids] = np.arange(len(word_ids))
    return word_ids, example_indices, hashes


def _hash_ngrams(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and their word indices for single-word texts, space-padded if n > 1."""
    char_offsets = np.flatnonzero(words.data & 0xC0 != 0x80)
    padding = int(length > 1)
    starts = np.searchsorted(char_offsets, words.starts) - padding
    stops = np.searchsorted(char_offsets, words.ends) + padding
    word_indices, offsets = expand_list_indices(
        np.maximum(stops - starts - length + 1, 0)
    )
    positions = starts[word_indices] + offsets
    return (
        hash_spans(
            words.data, char_offsets[positions], char_offsets[positions + length]
        ).view(np.int64),
        word_indices,
    )


def _split_batches_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_batches_by_language(batches):
        for texts in pieces(batch["text"]):
            words = split_words(texts, digits=False)
            word_ids, example_indices, _ = _factorize_words(words)
            labels = pa.repeat(language, len(example_indices))
            yield pa.record_batch(
                {
                    "language": labels,
                    "word": words.spelled(example_indices),
                    "n": np.bincount(word_ids),
                }
            )


def _count_features(
    batches: Iterator[pa.RecordBatch], longest_gram: int
) -> Iterator[pa.RecordBatch]:
    """Count word and n-gram features from the vocabulary, which is far smaller than the corpus."""
    for language, batch in _split_batches_by_language(batches):
        words = split_words(batch["word"])
        counts = batch["n"].to_numpy()
        word_features = words.hashes().view(np.int64), np.arange(len(counts))
        for length in range(longest_gram + 1):
            features, word_indices = (
                word_features
                if length == _WORD_FEATURE_INDEX
                else _hash_ngrams(words, length)
            )
            feature_counts = (
                pd.Series(counts[word_indices]).groupby(features, sort=False).sum()
            )
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(feature_counts)),
                    "length": np.full(len(feature_counts), length),
                    "feature": feature_counts.index.to_numpy(np.int64),
                    "n": feature_counts.to_numpy(),
                }
            )


def _build_feature_frequencies(
    entries: pa.Table, length: int, languages: list[str]
) -> FeatureFrequencies:
    table = entries.filter(pc.field("length") == length).sort_by("feature")
    language_ids = pc.index_in(table["language"], pa.array(languages))
    return FeatureFrequencies(
        table["feature"].to_numpy(), language_ids.to_numpy(), table["gain"].to_numpy()
    )
