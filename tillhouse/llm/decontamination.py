"""Detect benchmark items that have leaked into a corpus, verbatim or paraphrased.

A cosine similarity search in a latent semantic space finds candidate passages for each item, and a
rolling hash adds every verbatim excerpt. Candidates are verified using the word-level longest
common subsequence (LCS) and the presence of the item's answer. Documents are never shuffled.
"""

from __future__ import annotations

import logging
import math
import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.arrays import counts_to_offsets, expand_list_indices, mix64
from tillhouse.llm.frames import pack_columns, unpack_columns
from tillhouse.llm.latent import LatentIndex, fit_index
from tillhouse.llm.quotes import QuoteIndex
from tillhouse.llm.tasks import map_text_batches
from tillhouse.llm.words import Words, split_words
from tillhouse.sinks.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# Verdicts, ordered from weakest to strongest.
MENTION, EXCERPT, PARAPHRASE, COPY = _VERDICTS = (
    "mention",
    "excerpt",
    "paraphrase",
    "copy",
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds and search parameters for leak detection.

    Each item is compared with sliding windows of text twice its length. A window is a ``copy`` if
    the LCS covers ``copy_share`` of the item's words, and a ``paraphrase`` if it covers
    ``paraphrase_share`` and the answer appears in or just after the window. Both require an LCS of
    ``min_common_words`` words, or the whole item if it is shorter. Otherwise the window is an
    ``excerpt`` if it contains ``excerpt_words`` consecutive words of the item.

    For an item without an answer, overlap alone qualifies as a paraphrase if it exceeds the chance
    baseline for n words: ``chance_share`` * n + ``chance_margin`` * sqrt(n). This is only stricter
    for short items. Below the baseline, and for ``has_answer``, the item's last ``closing_words``
    words are used as the answer.

    Items with fewer than ``min_item_words`` words match only as a ``copy`` of all their letters and
    digits, ignoring spacing. This requires ``min_item_letters`` characters, with each CJK character
    counting as three. Shorter items may occur in ordinary text: if ``mentions`` is set, exact
    phrase matches are reported as a ``mention``; otherwise the number of skipped items is logged.

    An n-gram of ``excerpt_words`` words shared by more than ``template_items`` items, such as a
    common instruction, is boilerplate and counts as evidence only for the first of those items. The
    rest are matched on their remaining words or, if too few remain, as a character-level ``copy``
    of the whole item.

    The search compares passages of ``passage_words`` words in a space of ``rank`` dimensions,
    fitted in ``iterations`` passes. A passage is a candidate if it reaches ``cosine_share`` of a
    verbatim copy's cosine similarity. A benchmark of up to ``index_bytes`` uses a single broadcast
    index. A larger one is split into shards of that size, each with its own index and passes.
    """

    copy_share: float = 0.7
    paraphrase_share: float = 0.5
    min_common_words: int = 8
    excerpt_words: int = 13
    closing_words: int = 3
    min_item_words: int = 5
    passage_words: int = 32
    rank: int = 128
    iterations: int = 1
    cosine_share: float = 0.3
    index_bytes: int = 8 << 20
    seed: int = 0
    chance_share: float = 0.25
    chance_margin: float = 1.25
    min_item_letters: int = 30
    mentions: bool = False
    template_items: int = 8


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    answer: str | None = None,
) -> DataFrame:
    """Add a ``leaks`` column with one entry per benchmark item found in the text, sorted by item.

    Each entry has the ``item_id``, the ``verdict``, the ``first_word`` of the best window
    (zero-based, earliest on ties), its ``common_share`` and ``has_answer``, and the highest
    ``cosine``, which is null if only an exact search found the item. Matching covers the full text
    and ignores case and punctuation.

    All rows are returned regardless of id, and an existing ``leaks`` column is replaced. A null or
    empty text, or an empty benchmark, produces no leaks. Benchmark items are deduplicated, null
    item ids are preserved, and a null or empty answer is treated as missing. An empty ``documents``
    table returns no rows.
    """
    answer_col = F.lit(None) if answer is None else F.col(answer)
    items, metrics = materialize_with_metrics(
        benchmark.select(
            F.col(item_id).alias("id"),
            F.make_valid_utf8(item_text).alias("text"),
            F.make_valid_utf8(answer_col.cast("string")).alias("answer"),
        ).distinct(),
        size=F.sum(F.octet_length(F.concat_ws(" ", "id", "text", "answer"))),
    )
    n_shards = max(1, math.ceil((metrics["size"] or 0) / rules.index_bytes))
    item_shard = F.pmod(F.xxhash64("id", "text"), n_shards)
    leaks = [
        _detect_leaks(
            documents, text, items.where(item_shard == shard).toArrow(), rules
        )
        for shard in range(n_shards)
    ]
    return unpack_columns(
        pack_columns(documents, leaks=F.sort_array(F.concat(*leaks))),
        leaks=F.col("leaks"),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    *,
    text: str = "text",
    **item_columns: str,
) -> DataFrame:
    """Return the rows in which ``find_leaks`` detects no leaks, with their original columns."""
    packed_df = pack_columns(documents, text=F.col(text))
    return unpack_columns(
        find_leaks(packed_df, benchmark, rules, **item_columns).where(
            F.size("leaks") == 0
        )
    )


def lcs_length(size: int, masks: list[int]) -> int:
    """Compute the LCS length using the bit-vector algorithm of Crochemore et al.

    ``masks`` has one bitmask per word of the first text. Its set bits mark the positions at which
    that word occurs in the second text, which is ``size`` words long.
    """
    all_ones = row = (1 << size) - 1
    for mask in masks:
        matched = row & mask
        row = (row + matched | row - matched) & all_ones
    return size - row.bit_count()


class _LeakMatch(NamedTuple):
    """A match for one item, with fields ordered so that ``max`` selects the one to report."""

    strength: int
    common_share: float
    has_answer: bool
    minus_first_word: int


class _BenchmarkItem:
    """A benchmark item preprocessed for matching. All words are represented as hashes."""

    def __init__(self, words: list[int], answer: list[int], rules: LeakRules) -> None:
        self.rules, self.size = rules, len(words)
        self.answer = tuple(answer or words[-rules.closing_words :])
        chance_baseline = (
            rules.chance_share * self.size + rules.chance_margin * math.sqrt(self.size)
        )
        self.needs_answer_up_to = math.inf if answer else chance_baseline
        self.quotes = _extract_ngrams(words, rules.excerpt_words)
        self.masks: dict[int, int] = defaultdict(int)
        for position, word in enumerate(words):
            self.masks[word] |= 1 << position

    def best_finding(
        self, words: np.ndarray, passage_starts: list[int]
    ) -> _LeakMatch | None:
        """Return the best match among windows that overlap a candidate passage, if any.

        The window stride is half the item's length. ``passage_starts`` must be sorted.
        """
        stride = max(self.size // 2, 1)
        window_size = 2 * self.size
        regions: list[range] = []
        for passage_start in passage_starts:
            region_start = (
                max(passage_start - window_size + stride, 0) // stride * stride
            )
            if regions and region_start <= regions[-1].stop:
                region_start = regions.pop().start
            regions.append(
                range(region_start, passage_start + self.rules.passage_words, stride)
            )
        candidates = (
            span
            for span in regions
            if self._may_be_in(words[span[0] : span[-1] + window_size])
        )
        matches = (
            self._judge(words, start) for region in candidates for start in region
        )
        return max(filter(None, matches), default=None)

    def _may_be_in(self, region: np.ndarray) -> bool:
        """Check whether a region could match. Its overlap is an upper bound for its windows."""
        rules = self.rules
        masks = list(map(self.masks.get, region.tolist()))
        if bytes([True] * rules.excerpt_words) in bytes(map(bool, masks)):
            return True
        overlap = lcs_length(self.size, list(filter(None, masks)))
        return overlap / self.size >= min(rules.paraphrase_share, rules.copy_share)

    def _judge(self, words: np.ndarray, start: int) -> _LeakMatch | None:
        rules, stop = self.rules, start + 2 * self.size
        min_overlap = min(rules.min_common_words, self.size)
        window = words[start:stop].tolist()
        overlap = lcs_length(self.size, list(filter(None, map(self.masks.get, window))))
        overlap_ratio = overlap / self.size
        if overlap < min_overlap or (
            overlap_ratio < rules.paraphrase_share and overlap < rules.excerpt_words
        ):
            return None
        context = words[start : stop + rules.passage_words + len(self.answer)].tolist()
        has_answer = self.answer in _extract_ngrams(context, len(self.answer))
        if overlap_ratio >= rules.copy_share:
            verdict = COPY
        elif overlap_ratio >= rules.paraphrase_share and (
            has_answer or overlap > self.needs_answer_up_to
        ):
            verdict = PARAPHRASE
        elif self.quotes & _extract_ngrams(window, rules.excerpt_words):
            verdict = EXCERPT
        else:
            return None
        return _LeakMatch(_VERDICTS.index(verdict), overlap_ratio, has_answer, -start)


@dataclass(frozen=True)
class _WordLeakDetector:
    index: LatentIndex
    quotes: QuoteIndex
    ids: list
    item_words: list[np.ndarray]
    answers: list[np.ndarray]
    rules: LeakRules
    result_type: pa.DataType

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        hashes = words.hashes()
        hits = self.index.search(hashes, words.bounds, self.rules.cosine_share)
        hits += [(*hit, None) for hit in self.quotes.search(hashes, words.bounds)]
        hits.sort(key=lambda hit: hit[:3])
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        get_item = cache(self._prepared)
        for (text_idx, item_idx), group in groupby(hits, lambda hit: hit[:2]):
            _, _, passage_starts, cosines = zip(*group, strict=True)
            text_hashes = hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]]
            if best := get_item(item_idx).best_finding(text_hashes, passage_starts):
                entry_prefix = (
                    self.ids[item_idx],
                    _VERDICTS[best.strength],
                    -best.minus_first_word,
                )
                max_cosine = max(
                    (score for score in cosines if score is not None), default=None
                )
                matches[text_idx].append(
                    (*entry_prefix, best.common_share, best.has_answer, max_cosine)
                )
        return pa.array(matches, self.result_type)

    def _prepared(self, item_idx: int) -> _BenchmarkItem:
        return _BenchmarkItem(
            self.item_words[item_idx].tolist(),
            self.answers[item_idx].tolist(),
            self.rules,
        )


class _ExactPhraseDetector:
    """Finds the first exact phrase match of each short item."""

    def __init__(self, items: pa.Table, result_type: pa.DataType) -> None:
        self.result_type = result_type
        self.ids = items["id"].to_pylist()
        item_hashes = _hash_words_per_text(items["text"].combine_chunks())
        self.by_length = []
        for length in {len(words) for words in item_hashes} - {0}:
            item_indices = np.flatnonzero(
                [len(words) == length for words in item_hashes]
            )
            words = np.stack([item_hashes[item_idx] for item_idx in item_indices])
            index = QuoteIndex(
                words.ravel(), np.arange(len(words) + 1) * length, length
            )
            self.by_length.append((item_indices, words, index))

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        hashes = words.hashes()
        matches = [{} for _ in range(len(texts))]
        for item_indices, phrases, index in self.by_length:
            hits = np.array(index.search(hashes, words.bounds), np.int64).reshape(-1, 3)
            word_indices = (words.bounds[hits[:, 0]] + hits[:, 2])[:, None] + np.arange(
                index.length
            )
            for text_idx, phrase_idx, position in hits[
                (hashes[word_indices] == phrases[hits[:, 1]]).all(axis=1)
            ].tolist():
                entry = (
                    self.ids[item_indices[phrase_idx]],
                    MENTION,
                    position,
                    1.0,
                    None,
                    None,
                )
                matches[text_idx].setdefault(item_indices[phrase_idx], entry)
        return pa.array(
            [list(entries.values()) for entries in matches], self.result_type
        )


class _CharacterLeakDetector:
    """Matches items by character, since they may start mid-word in scripts without spaces."""

    def __init__(
        self, items: pa.Table, rules: LeakRules, result_type: pa.DataType
    ) -> None:
        self.rules = rules
        self.result_type = result_type
        self.ids = items["id"].to_pylist()
        self.items = _concat_words_per_text(items["text"].combine_chunks())
        self.answers = _concat_words_per_text(items["answer"].combine_chunks())
        prefix_length = min(map(len, self.items))
        prefix_hashes = _hash_bytes(
            b"".join(item[:prefix_length] for item in self.items)
        )
        self.openings = QuoteIndex(
            prefix_hashes, np.arange(len(items) + 1) * prefix_length, prefix_length
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        text_bytes, word_bounds = _concat_word_bytes(words)
        text_bounds = word_bounds[words.bounds]
        matches: list[dict[int, _LeakMatch]] = [{} for _ in range(len(texts))]
        for text_idx, item_idx, offset in self.openings.search(
            _hash_bytes(text_bytes), text_bounds
        ):
            start = text_bounds[text_idx] + offset
            end = text_bounds[text_idx + 1]
            answer = self.answers[item_idx]
            if not text_bytes.startswith(self.items[item_idx], start, end):
                continue
            match_bounds = [start, start + len(self.items[item_idx]) - 1]
            first_word, last_word = (
                np.searchsorted(word_bounds, match_bounds, "right") - 1
            )
            context_end = word_bounds[
                min(
                    last_word + 1 + self.rules.passage_words, words.bounds[text_idx + 1]
                )
            ]
            has_answer = (
                text_bytes.find(answer, start, min(context_end + len(answer), end)) >= 0
            )
            leak = _LeakMatch(
                _VERDICTS.index(COPY),
                1.0,
                has_answer,
                int(words.bounds[text_idx] - first_word),
            )
            matches[text_idx][item_idx] = max(
                leak, matches[text_idx].get(item_idx, leak)
            )
        entries = [
            [self._entry(*pair) for pair in text_matches.items()]
            for text_matches in matches
        ]
        return pa.array(entries, self.result_type)

    def _entry(self, item_idx: int, best: _LeakMatch) -> tuple:
        entry_prefix = (
            self.ids[item_idx],
            _VERDICTS[best.strength],
            -best.minus_first_word,
        )
        return *entry_prefix, best.common_share, best.has_answer, None


def _concat_word_bytes(words: Words) -> tuple[bytes, np.ndarray]:
    """Concatenate all words without separators, returning the bytes and the word offsets."""
    return words.data.tobytes().replace(b" ", b""), counts_to_offsets(
        words.ends - words.starts
    )


def _concat_words_per_text(texts: pa.Array) -> list[bytes]:
    words = split_words(texts)
    text_bytes, word_bounds = _concat_word_bytes(words)
    return [
        text_bytes[start:stop] for start, stop in pairwise(word_bounds[words.bounds])
    ]


def _hash_bytes(text_bytes: bytes) -> np.ndarray:
    return mix64(np.arange(256, dtype=np.uint64))[np.frombuffer(text_bytes, np.uint8)]


def _weighted_char_count(text_bytes: bytes) -> int:
    return sum(
        3 if unicodedata.east_asian_width(char) == "W" else 1
        for char in text_bytes.decode()
    )


def _extract_ngrams(words: list[int], length: int) -> set[tuple[int, ...]]:
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


def _hash_words_per_text(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    return np.split(words.hashes(), words.bounds[1:-1])


def _remove_boilerplate(texts: pa.Array, rules: LeakRules) -> pa.Array:
    """Remove n-grams shared by many items from all but the first item that contains them."""
    words = split_words(texts)
    ngram_size = rules.excerpt_words
    hashes = words.hashes()
    item_indices, positions = expand_list_indices(
        np.maximum(words.counts - ngram_size + 1, 0)
    )
    starts = words.bounds[item_indices] + positions
    ngram_hashes = np.zeros(len(item_indices), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes = mix64(ngram_hashes + hashes[starts + offset])
    items_by_ngram = pd.Series(item_indices).groupby(ngram_hashes)
    is_shared = items_by_ngram.transform("nunique").to_numpy() > rules.template_items
    boilerplate_starts = starts[
        is_shared & (items_by_ngram.transform("min").to_numpy() < item_indices)
    ]
    keep_mask = np.ones(len(hashes), bool)
    keep_mask[boilerplate_starts[:, None] + np.arange(ngram_size)] = False
    keep_indices = np.flatnonzero(keep_mask)
    word_lists = pa.ListArray.from_arrays(
        np.searchsorted(keep_indices, words.bounds), words.spelled(keep_indices)
    )
    return pc.binary_join(word_lists, " ")


def _detect_leaks(
    documents: DataFrame, text: str, items: pa.Table, rules: LeakRules
) -> Column:
    """Build the leaks column for one benchmark shard."""
    entry_fields = {
        "item_id": items["id"].type,
        "verdict": pa.string(),
        "first_word": pa.int64(),
        "common_share": pa.float64(),
        "has_answer": pa.bool_(),
        "cosine": pa.float64(),
    }
    result_type = pa.list_(pa.struct(entry_fields))
    items = items.sort_by([("text", "ascending"), ("id", "ascending")])
    cleaned_texts = _remove_boilerplate(items["text"].combine_chunks(), rules)
    has_min_words = split_words(cleaned_texts).counts >= rules.min_item_words
    word_level_items = (
        items.drop_columns("text")
        .append_column("text", cleaned_texts)
        .filter(has_min_words)
    )
    return F.concat(
        _detect_word_leaks(documents, text, word_level_items, rules, result_type),
        _detect_character_leaks(
            documents, text, items.filter(~has_min_words), rules, result_type
        ),
    )


def _detect_character_leaks(
    documents: DataFrame,
    text: str,
    items: pa.Table,
    rules: LeakRules,
    result_type: pa.DataType,
) -> Column:
    char_counts = np.array(
        [
            _weighted_char_count(item)
            for item in _concat_words_per_text(items["text"].combine_chunks())
        ]
    )
    is_long = char_counts >= max(rules.min_item_letters, 1)
    long_items = items.filter(is_long)
    short_items = items.filter(~is_long)
    detectors = (
        [_CharacterLeakDetector(long_items, rules, result_type)]
        if len(long_items)
        else []
    )
    if len(short_items) and rules.mentions:
        detectors.append(_ExactPhraseDetector(short_items, result_type))
    elif len(short_items):
        log.warning(
            "%d benchmark items are too short to count as leaks", len(short_items)
        )
    spark_type = from_arrow_type(result_type)
    leak_cols = (
        map_text_batches(documents, text, detector.leaks, spark_type.simpleString())
        for detector in detectors
    )
    return F.concat(F.array().cast(spark_type), *leak_cols)


def _detect_word_leaks(
    documents: DataFrame,
    text: str,
    items: pa.Table,
    rules: LeakRules,
    result_type: pa.DataType,
) -> Column:
    if not len(items):
        return F.array().cast(from_arrow_type(result_type))

    texts = items["text"].combine_chunks()
    answers = items["answer"].combine_chunks()
    latent_index = fit_index(
        documents,
        text,
        texts,
        passage_words=rules.passage_words,
        rank=rules.rank,
        iterations=rules.iterations,
        seed=rules.seed,
    )
    item_words = split_words(texts)
    quote_index = QuoteIndex(
        item_words.hashes(), item_words.bounds, rules.excerpt_words
    )
    item_fields = (
        items["id"].to_pylist(),
        _hash_words_per_text(texts),
        _hash_words_per_text(answers),
    )
    detector = _WordLeakDetector(
        latent_index, quote_index, *item_fields, rules, result_type
    )
    return map_text_batches(
        documents, text, detector.leaks, from_arrow_type(result_type).simpleString()
    )
