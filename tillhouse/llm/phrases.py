"""Locally consistent parsing of a batch of texts (Mehlhorn, Sundar and Uhrig, 1997).

A text starts as a sequence of symbols, one per byte. Each level collapses runs of equal symbols,
splits the sequence into phrases of two to twelve symbols, and hashes each phrase. The phrases
become the symbols of the next level, until a single symbol covers the whole text.

Phrase boundaries come from deterministic coin tossing (Cole and Vishkin, 1986), which depends only
on five symbols to the left and one to the right. A passage is therefore parsed identically at any
position, except for a few phrases per level at each end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import mix64

# Successive rounds reduce the label space from 2^64 to 128, 14, 8 and 6, which is a fixed point.
_COIN_TOSS_ROUNDS = 4

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
# Odd multipliers: one for the run length, and one for each position in a phrase.
_HASH_MULTIPLIERS = mix64(np.arange(257, 270, dtype=np.uint64)) | np.uint64(1)
_RUN_FACTOR = _HASH_MULTIPLIERS[0]
_PLACE_FACTORS = _HASH_MULTIPLIERS[1:]


@dataclass(frozen=True)
class ParseLevel:
    """The concatenated symbols of all texts that reach one level of the parse.

    Text ``texts[i]`` of the batch starts at symbol ``firsts[i]``. ``names`` holds the symbol
    hashes and ``sizes`` their lengths in bytes.
    """

    names: np.ndarray
    sizes: np.ndarray
    texts: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of symbols in each text."""
        return np.diff(self.firsts, append=len(self.names))

    def owners(self) -> np.ndarray:
        """Return the index of the text that each symbol belongs to."""
        return np.repeat(self.texts, self.counts)

    def offsets(self) -> np.ndarray:
        """Return the byte offset of each symbol within its text."""
        global_offsets = np.cumsum(self.sizes) - self.sizes
        return global_offsets - np.repeat(global_offsets[self.firsts], self.counts)


def parse_phrases(texts: pa.Array) -> Iterator[ParseLevel]:
    """Yield the parse levels bottom-up. A text's last level has a single phrase.

    Null and empty texts have no phrases. Each text is parsed independently of the others.
    """
    symbols = _build_byte_level(texts)
    while len(symbols.texts):
        symbols = _collapse_runs(symbols)
        phrases = _merge_into_phrases(symbols, _find_phrase_starts(symbols))
        yield phrases
        symbols = _drop_finished_texts(phrases)


def _build_byte_level(texts: pa.Array) -> ParseLevel:
    filled = texts.cast(pa.large_string()).fill_null("")
    _, offsets, content = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    data = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]]
    non_empty = np.flatnonzero(np.diff(bounds))
    sizes = np.ones(len(data), np.int32)
    return ParseLevel(
        _BYTE_HASHES.take(data), sizes, non_empty, bounds[non_empty] - bounds[0]
    )


def _collapse_runs(symbols: ParseLevel) -> ParseLevel:
    """Collapse runs of equal symbols, since coin tossing requires adjacent symbols to differ."""
    is_run_start = symbols.names != np.roll(symbols.names, 1)
    is_run_start[symbols.firsts] = True
    starts = np.flatnonzero(is_run_start)
    repeats = np.diff(starts, append=len(is_run_start)).view(np.uint64) - np.uint64(1)
    return _group_symbols(
        symbols, starts, symbols.names.take(starts) + repeats * _RUN_FACTOR
    )


def _find_phrase_starts(symbols: ParseLevel) -> np.ndarray:
    """Return the indices of each text's first symbol and of the local maxima of the labels."""
    labels = symbols.names
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = _coin_toss_round(labels, symbols.firsts)
    is_start = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    # Avoid single-symbol phrases at either end of a text, so every level at least halves it.
    is_start[symbols.firsts - 1] = False
    is_start[(symbols.firsts + 1) % len(labels)] = False
    is_start[symbols.firsts] = True
    return np.flatnonzero(is_start)


def _coin_toss_round(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel each symbol by the lowest bit in which it differs from its predecessor.

    The new label encodes the position and value of that bit, so adjacent labels still differ.
    """
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)


def _merge_into_phrases(symbols: ParseLevel, starts: np.ndarray) -> ParseLevel:
    n_symbols = len(symbols.names)
    positions = np.arange(n_symbols) - np.repeat(
        starts, np.diff(starts, append=n_symbols)
    )
    weighted = symbols.names * _PLACE_FACTORS.take(positions, mode="wrap")
    return _group_symbols(symbols, starts, mix64(_sums(weighted, starts)))


def _group_symbols(
    symbols: ParseLevel, starts: np.ndarray, hashes: np.ndarray
) -> ParseLevel:
    text_starts = np.searchsorted(starts, symbols.firsts)
    return ParseLevel(hashes, _sums(symbols.sizes, starts), symbols.texts, text_starts)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum each segment between consecutive starts. Faster than ``reduceat`` for short segments."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums.take(starts), append=prefix_sums[-1:])


def _drop_finished_texts(phrases: ParseLevel) -> ParseLevel:
    is_active = phrases.counts > 1
    if is_active.all():
        return phrases
    mask = np.repeat(is_active, phrases.counts)
    counts = phrases.counts[is_active]
    starts = np.cumsum(counts) - counts
    return ParseLevel(
        phrases.names[mask], phrases.sizes[mask], phrases.texts[is_active], starts
    )
