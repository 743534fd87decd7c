"""Word shingling, MinHash sketches and blockwise exact Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tillhouse.llm.arrays import counts_to_offsets, expand_list_indices, mix64
from tillhouse.llm.words import split_words

# The number of hash functions. A sketch stores 16 bits of the minimum shingle hash under each.
SKETCH_SIZE = 128

_MULTIPLIERS = (
    mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
# The number of incidence matrix cells held in memory at a time.
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and candidate search settings for near-duplicate detection.

    Two texts are linked if they are identical, or if the Jaccard similarity of their shingle sets
    (``shingle_words`` lowercased words per shingle) is at least ``threshold``. There are no false
    positives. A pair at the threshold is found with probability ``recall``, and more similar pairs
    almost always. Buckets of up to ``bucket_size`` texts are compared exhaustively. Each side of a
    tile is a block of about ``block_texts`` texts or ``block_bytes`` bytes, whichever is reached
    first. Neighbourhoods of up to ``full_blocks`` blocks are compared exhaustively; in larger
    ones, two blocks are compared only if they share a candidate pair.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    bucket_size: int = 256
    block_texts: int = 1000
    block_bytes: int = 4 << 20
    full_blocks: int = 8
    seed: int = 0


@dataclass(frozen=True)
class Shingles:
    """The concatenated shingle hashes of a batch, including duplicates, and the count per text."""

    hashes: np.ndarray
    counts: np.ndarray


def compute_shingles(texts: pa.Array, width: int) -> Shingles:
    """Hash each window of ``width`` words. A shorter text has one shingle, or none if wordless."""
    words = split_words(texts)
    padding = (width - 1) * np.arange(len(texts) + 1)
    padded = np.zeros(len(words.starts) + padding[-1] + width, np.uint64)
    padded[np.arange(len(words.starts)) + np.repeat(padding[:-1], words.counts)] = (
        words.hashes()
    )

    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += padded[offset : offset + len(window_hashes)]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_idx, offset = expand_list_indices(counts)
    return Shingles(window_hashes[(words.bounds + padding)[text_idx] + offset], counts)


def sketch(texts: pa.Array, width: int) -> pa.Array:
    """Compute MinHash sketches. Entries match with probability equal to the Jaccard similarity."""
    shingles = compute_shingles(texts, width)
    non_empty = shingles.counts > 0
    starts = counts_to_offsets(shingles.counts)[:-1][non_empty]
    hashes32 = (shingles.hashes >> 32).astype(np.uint32)
    sketches = np.zeros((len(texts), SKETCH_SIZE), "<u2")
    sketches[non_empty] = np.stack(
        [np.minimum.reduceat(hashes32 * m, starts) for m in _MULTIPLIERS], 1
    )
    return pa.array([row.tobytes() for row in sketches], pa.binary(), mask=~non_empty)


def sketch_matrix(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), "<u2").reshape(-1, SKETCH_SIZE)


def distinct_shingles(shingles: Shingles) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct hashes, and the sorted (hash index, text index) pairs as two arrays."""
    n_texts = len(shingles.counts)
    codes, hashes = pd.factorize(shingles.hashes)
    pairs = np.sort(
        pd.unique(codes * n_texts + np.repeat(np.arange(n_texts), shingles.counts))
    )
    return hashes, *np.divmod(pairs, n_texts)


def jaccard(shingles: Shingles, left: slice, right: slice) -> np.ndarray:
    """Compute exact Jaccard similarities between two slices of texts. Each text must have words."""
    n_texts = len(shingles.counts)
    _, codes, texts = distinct_shingles(shingles)
    sizes = np.bincount(texts, minlength=n_texts)

    is_shared = np.bincount(codes) > 1
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    texts = texts[is_shared[codes]]
    n_columns = int(is_shared.sum())
    step = max(_MATRIX_CELLS // n_texts, 1)
    intersection = np.zeros((len(sizes[left]), len(sizes[right])))
    for start in range(0, n_columns, step):
        chunk = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((n_texts, min(step, n_columns - start)), np.float32)
        incidence[texts[chunk], columns[chunk] - start] = 1
        intersection += incidence[left] @ incidence[right].T
    return intersection / (sizes[left, None] + sizes[None, right] - intersection)
