"""Latent semantic indexing (LSI) for finding benchmark passages in a corpus.

Passages are TF-IDF vectors. Corpus and benchmark passages, each given half of the total weight,
form a tall matrix A that is never materialized. Its right singular vectors are computed by
randomised subspace iteration (Halko, Martinsson and Tropp, 2011): each task computes A'AQ for its
own rows, and only those small partial products are summed. A is restricted to the benchmark's
vocabulary, as no other word can be part of a leak; other words still count in a passage's norm.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import counts_to_offsets, expand_list_indices
from tillhouse.llm.tasks import sum_over_texts
from tillhouse.llm.words import split_words

# Words are hashed into term buckets. The bucket count is also the padding value for short passages.
_TERM_BITS = 18
_NUM_TERM_BUCKETS = 1 << _TERM_BITS
_OVERSAMPLING = 16
# Batch sizes for gathering dense rows and for computing cosine similarities.
_GATHER_BATCH_SIZE = 1024
_COSINES_PER_BATCH = 1 << 19
# With fewer windows per batch, multiplying by a large benchmark matrix would be memory-bound.
_MIN_WINDOWS = 128


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix: entry counts per row, sorted column indices, and values."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @cached_property
    def cells(self) -> np.ndarray:
        """The flattened (row, column) index of each entry, in ascending order."""
        return expand_list_indices(self.lengths)[0] * _NUM_TERM_BUCKETS + self.columns

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows of equal length into small dense products."""
        product = np.zeros((len(self.lengths), dense.shape[1]), dense.dtype)
        offsets = counts_to_offsets(self.lengths)
        order = np.argsort(self.lengths)
        lengths, starts = np.unique(self.lengths[order], return_index=True)
        for length, (start, stop) in zip(
            lengths, pairwise([*starts, len(order)]), strict=True
        ):
            batch_size = _GATHER_BATCH_SIZE // (length + 1) + 1
            for batch_start in range(start, stop, batch_size) if length else ():
                rows = order[batch_start : min(batch_start + batch_size, stop)]
                entry_idx = offsets[rows, None] + np.arange(length)
                gathered = dense.take(self.columns[entry_idx], axis=0)
                product[rows] = (self.values[entry_idx][:, None, :] @ gathered)[:, 0]
        return product

    def transposed(self, width: int) -> SparseRows:
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(width)), kind="stable"
        )
        rows = np.repeat(np.arange(len(self.lengths)), self.lengths)
        lengths = np.bincount(self.columns, minlength=width)
        return SparseRows(lengths, rows[order], self.values[order])

    def dots(
        self, rows: np.ndarray, other: SparseRows, other_rows: np.ndarray
    ) -> np.ndarray:
        """Return the dot product of each row in ``rows`` with its counterpart in ``other_rows``."""
        other_keys = other.cells
        pair_idx, pos = expand_list_indices(self.lengths[rows])
        entry_idx = counts_to_offsets(self.lengths)[rows][pair_idx] + pos
        keys = other_rows[pair_idx] * _NUM_TERM_BUCKETS + self.columns[entry_idx]
        match_idx = np.minimum(np.searchsorted(other_keys, keys), len(other_keys) - 1)
        products = (
            (other_keys[match_idx] == keys)
            * other.values[match_idx]
            * self.values[entry_idx]
        )
        return np.bincount(pair_idx, products, len(rows))

    def gram_times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply the Gram matrix A'A by a dense matrix."""
        return self.transposed(len(dense)) @ (self @ dense)


@dataclass(frozen=True)
class Passages:
    """Word windows: source text indices (``texts``), ``starts``, ``sizes`` and term ``counts``."""

    texts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    counts: SparseRows


def split_passages(
    hashes: np.ndarray, bounds: np.ndarray, size: int, stride: int
) -> Passages:
    """Split each text into windows covering every word, aligning the last one to the text's end."""
    n_words = np.diff(bounds)
    max_start = np.maximum(n_words - size, 0)
    texts, window_idx = expand_list_indices(
        np.where(n_words > 0, -(-max_start // stride) + 1, 0)
    )
    starts = np.minimum(window_idx * stride, max_start[texts])
    sizes = np.minimum(n_words[texts], size)

    terms = np.append(
        (hashes >> 64 - _TERM_BITS).astype(np.int32), np.zeros(size, np.int32)
    )
    windows = sliding_window_view(terms, size)[bounds[texts] + starts]
    is_short = sizes < size
    windows[is_short] = np.where(
        np.arange(size) < sizes[is_short, None], windows[is_short], _NUM_TERM_BUCKETS
    )
    windows.sort(axis=1)

    is_run_start = np.ones(windows.shape, bool)
    is_run_start[:, 1:] = windows[:, 1:] != windows[:, :-1]
    run_starts = np.flatnonzero(is_run_start)
    terms = windows.ravel()[run_starts]
    counts = np.diff(run_starts, append=windows.size)
    is_word = terms != _NUM_TERM_BUCKETS
    lengths = is_run_start.sum(axis=1) - is_short
    return Passages(
        texts, starts, sizes, SparseRows(lengths, terms[is_word], counts[is_word])
    )


@dataclass(frozen=True)
class TfidfWeighting:
    """Each term's inverse document frequency and matrix column (-1 if out of vocabulary)."""

    idf: np.ndarray
    columns: np.ndarray

    def vectors(self, passages: Passages) -> tuple[SparseRows, np.ndarray]:
        """Return the passages' L2-normalised TF-IDF rows and their original norms."""
        counts = passages.counts
        log_tf = 1 + np.log(
            np.arange(1, counts.values.max(initial=0) + 1), dtype=np.float32
        )
        weights = log_tf[counts.values - 1] * self.idf[counts.columns]
        offsets = counts_to_offsets(counts.lengths)
        norms = np.sqrt(np.add.reduceat(weights * weights, offsets[:-1]))

        columns = self.columns[counts.columns]
        in_vocab = np.flatnonzero(columns >= 0)
        lengths = np.diff(np.searchsorted(in_vocab, offsets))
        return (
            SparseRows(
                lengths,
                columns[in_vocab],
                weights[in_vocab] / np.repeat(norms, lengths),
            ),
            norms,
        )


@dataclass(frozen=True)
class LatentIndex:
    """An index of benchmark passages projected into the latent space.

    ``basis`` holds the scaled singular vectors. For each passage, the index stores its TF-IDF row
    (``vectors``), the unit vector (``directions``) and norm (``captured``) of its projection, its
    benchmark item (``items``), and the expected TF-IDF cosine similarity of a verbatim copy
    surrounded by words of average weight (``reach``).
    """

    passage_words: int
    weighting: TfidfWeighting
    basis: np.ndarray
    singular_values: np.ndarray
    vectors: SparseRows
    directions: np.ndarray
    captured: np.ndarray
    items: np.ndarray
    reach: np.ndarray

    def search(
        self, hashes: np.ndarray, bounds: np.ndarray, threshold: float
    ) -> list[tuple]:
        """Find windows that are similar to a benchmark passage in the latent space.

        ``threshold`` is a fraction of the score of a verbatim copy. Returns sorted tuples of (text,
        item, first word, latent cosine). A passage that is poorly represented in the latent space
        resembles any text in its language, so hits whose TF-IDF cosine is below half of the
        threshold are discarded.
        """
        windows = split_passages(
            hashes, bounds, self.passage_words, self.passage_words // 2
        )
        vectors, _ = self.weighting.vectors(windows)
        latent = vectors @ self.basis
        min_cosines = threshold * self.captured * self.reach
        hits = []
        batch_size = max(_COSINES_PER_BATCH // len(self.items), _MIN_WINDOWS)
        for start in range(0, len(latent), batch_size):
            cosines = latent[start : start + batch_size] @ self.directions.T
            candidates = np.flatnonzero(cosines >= min_cosines)
            window = start + candidates // len(self.items)
            passage = candidates % len(self.items)
            is_match = (
                vectors.dots(window, self.vectors, passage)
                >= threshold / 2 * self.reach[passage]
            )
            location = (
                windows.texts[window],
                self.items[passage],
                windows.starts[window],
            )
            fields = (
                field[is_match].tolist()
                for field in (*location, cosines.ravel()[candidates])
            )
            hits += zip(*fields, strict=True)
        return sorted(hits)


def fit_index(
    corpus: DataFrame,
    text: str,
    items: pa.Array,
    *,
    passage_words: int,
    rank: int,
    iterations: int,
    seed: int,
) -> LatentIndex:
    """Fit an index on benchmark items that contain words, in ``iterations + 1`` corpus scans."""
    words = split_words(items)
    passages = split_passages(
        words.hashes(), words.bounds, passage_words, passage_words // 2
    )

    counts = sum_over_texts(
        corpus,
        text,
        partial(_accumulate_document_frequencies, passage_words),
        (_NUM_TERM_BUCKETS + 1,),
    )
    frequencies = counts[:_NUM_TERM_BUCKETS]
    n_passages = counts[_NUM_TERM_BUCKETS]
    idf = 1 + np.log((1 + n_passages) / (1 + frequencies))
    vocabulary = np.unique(passages.counts.columns)
    columns = np.full(_NUM_TERM_BUCKETS, -1, np.int32)
    columns[vocabulary] = np.arange(len(vocabulary))
    weighting = TfidfWeighting(idf.astype(np.float32), columns)
    benchmark, norms = weighting.vectors(passages)

    # The benchmark rows are already in memory, so multiplying by them first saves a corpus scan.
    shape = len(vocabulary), min(rank + _OVERSAMPLING, len(vocabulary))
    sketch = benchmark.gram_times(
        np.random.default_rng(seed).standard_normal(shape, np.float32)
    )
    for _ in range(iterations):
        subspace = np.ascontiguousarray(np.linalg.qr(sketch).Q, np.float32)
        accumulate = partial(
            _accumulate_gram_product, passage_words, weighting, subspace
        )
        corpus_product = sum_over_texts(corpus, text, accumulate, shape) / max(
            n_passages, 1
        )
        sketch = corpus_product + benchmark.gram_times(subspace) / len(norms)
    vectors, eigenvalues, _ = np.linalg.svd(sketch, full_matrices=False)
    # Dividing by the singular values downweights components common to all passages of a language.
    # The divisors are clamped so that no direction outweighs that of a single benchmark passage.
    singular_values = np.sqrt(eigenvalues[:rank])
    divisors = np.maximum(singular_values, 1 / np.sqrt(len(norms)))
    basis = np.ascontiguousarray(
        vectors[:, :rank] * divisors.min() / divisors, np.float32
    )

    latent = benchmark @ basis
    latent_norms = np.maximum(np.linalg.norm(latent, axis=1), np.float32(1e-6))
    # The nearest window is offset from a copied passage by at most a quarter of its length.
    n_context_words = np.maximum(passage_words - passages.sizes, passage_words // 4)
    mean_squared_idf = frequencies @ idf**2 / max(frequencies.sum(), 1)
    verbatim_cosines = norms / np.sqrt(norms**2 + n_context_words * mean_squared_idf)
    return LatentIndex(
        passage_words,
        weighting,
        basis,
        singular_values,
        benchmark,
        latent / latent_norms[:, None],
        latent_norms,
        passages.texts,
        verbatim_cosines.astype(np.float32),
    )


def _split_adjacent_passages(size: int, texts: pa.Array) -> Passages:
    words = split_words(texts)
    return split_passages(words.hashes(), words.bounds, size, size)


def _accumulate_document_frequencies(
    size: int, totals: np.ndarray, texts: pa.Array
) -> None:
    """Add per-term passage counts to ``totals``, whose last element counts all passages."""
    passages = _split_adjacent_passages(size, texts)
    np.add.at(totals, passages.counts.columns, 1.0)
    totals[_NUM_TERM_BUCKETS] += len(passages.texts)


def _accumulate_gram_product(
    size: int,
    weighting: TfidfWeighting,
    frame: np.ndarray,
    totals: np.ndarray,
    texts: pa.Array,
) -> None:
    totals += weighting.vectors(_split_adjacent_passages(size, texts))[0].gram_times(
        frame
    )
