"""Tokenize Arrow text batches into hashed words without allocating a Python object per word.

A word is a lowercased sequence of Unicode letters, marks and (optionally) digits. Null texts
produce no words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import counts_to_offsets, expand_list_indices, mix64

# Intermediate arrays are about 20x the size of the input text, so batches are processed in chunks.
PIECE_BYTES = 1 << 20

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into the UTF-8 buffer ``data``, in which every word is
    surrounded by spaces.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as a string array."""
        lengths = self.ends[indices] - self.starts[indices]
        word_idx, byte_idx = expand_list_indices(lengths)
        word_bytes = self.data[self.starts[indices][word_idx] + byte_idx]
        offsets = counts_to_offsets(lengths).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(indices), *map(pa.py_buffer, (offsets, word_bytes))
        )


def pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``PIECE_BYTES`` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    _, chunk_starts = np.unique(
        counts_to_offsets(sizes)[:-1] // PIECE_BYTES, return_index=True
    )
    for start, stop in pairwise([*chunk_starts, len(texts)]):
        yield texts[start:stop]


def split_words(texts: pa.Array, digits: bool = True) -> Words:
    """Tokenize each text into words."""
    categories = "LMN" if digits else "LM"
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    _, offsets, content = pc.binary_join_element_wise("", lowercased, "", " ").buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)

    table = bytes(
        b if b > 127 or _in_unicode_categories(b, categories) else _SPACE
        for b in range(256)
    )
    # The padding lets ``hash_spans`` load eight bytes at any position.
    data = np.frombuffer(
        bytearray(content[: offsets[-1]]).translate(table) + b" " * 8, np.uint8
    )
    _blank_non_ascii_separators(data, categories)

    is_word_byte = data != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span of ``Words.data``."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    span_idx, block_idx = expand_list_indices(extra_block_counts)
    offsets = starts[long_spans][span_idx] + 8 * (block_idx + 1)
    blocks = (
        uint64_view[offsets]
        & _LOW_BYTE_MASKS[np.minimum(ends[long_spans][span_idx] - offsets, 8)]
    )
    block_hashes = mix64(mix64(blocks) + block_idx.astype(np.uint64))
    hashes[long_spans] += np.add.reduceat(
        block_hashes, counts_to_offsets(extra_block_counts)[:-1]
    )
    return hashes


def _in_unicode_categories(code_point: int, categories: str) -> bool:
    return unicodedata.category(chr(code_point))[0] in categories


def _blank_non_ascii_separators(data: np.ndarray, categories: str) -> None:
    """Replace non-ASCII characters outside ``categories`` with spaces, in place."""
    starts = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
    code_points = data[starts] & (0x7F >> widths)
    for byte_idx in (1, 2, 3):
        code_points = np.where(
            byte_idx < widths,
            code_points << 6 | data[starts + byte_idx] & 0x3F,
            code_points,
        )
    separators = [
        cp
        for cp in np.unique(code_points).tolist()
        if not _in_unicode_categories(cp, categories)
    ]
    is_separator = np.isin(code_points, separators)
    char_idx, byte_idx = expand_list_indices(widths[is_separator])
    data[starts[is_separator][char_idx] + byte_idx] = _SPACE
