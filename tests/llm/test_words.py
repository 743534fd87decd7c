"""Tests that the NumPy helpers match plain Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm import words
from tillhouse.llm.arrays import label_connected_components
from tillhouse.llm.decontamination import lcs_length
from tillhouse.llm.latent import SparseRows

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB9 ,\n\0é—ß語。कि😀", max_size=40), max_size=6
)


@hypothesis_settings
@given(TEXTS_STRATEGY, st.booleans())
def test_split_words_matches_regex_and_hashes_consistently(texts, include_digits):
    batch = pa.array(["before", *texts], pa.string())[1:]
    tokenized = words.split_words(batch, include_digits)
    tokens = tokenized.spelled(np.arange(len(tokenized.starts))).to_pylist()
    pattern = r"[\p{L}\p{M}\p{N}]+" if include_digits else r"[\p{L}\p{M}]+"
    expected = [
        regex.findall(pattern, text or "") for text in pc.utf8_lower(batch).to_pylist()
    ]
    assert [
        tokens[start:stop]
        for start, stop in zip(tokenized.bounds, tokenized.bounds[1:])
    ] == expected
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_long_word_hash_depends_on_every_byte():
    long_words = [
        "a" * 100_000,
        "a" * 99_999 + "b",
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
    ]
    assert len(set(words.split_words(pa.array(long_words)).hashes())) == 4


def test_chunking_keeps_every_text_intact(monkeypatch):
    monkeypatch.setattr(words, "PIECE_BYTES", 4)
    texts = ["ab", None, "cdefghijkl", "", "m", "no"]
    chunks = [chunk.to_pylist() for chunk in words.pieces(pa.array(texts))]
    assert len(chunks) > 1 and sum(chunks, []) == texts


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_connected_components_are_labeled_by_min_node_id(edges):
    labels = list(range(20))
    for _ in edges:
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    assert (
        label_connected_components(20, *np.array(edges, int).reshape(-1, 2).T).tolist()
        == labels
    )


@hypothesis_settings
@given(st.text("abc", max_size=80), st.text("abcd", max_size=30))
def test_bit_vector_lcs_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_char in left:
        prev_row, row = row, [0]
        for i, right_char in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_char == right_char
                else max(row[-1], prev_row[i + 1])
            )
    masks = [
        sum(1 << i for i, left_char in enumerate(left) if left_char == right_char)
        for right_char in right
    ]
    assert lcs_length(len(left), masks) == row[-1]


def test_sparse_gram_product_matches_dense():
    rng = np.random.default_rng(0)
    dense = rng.random((3000, 40)) * (rng.random((3000, 40)) < np.linspace(0, 0.5, 40))
    dense[7] = 0
    sparse = SparseRows((dense > 0).sum(axis=1), np.nonzero(dense)[1], dense[dense > 0])
    rhs = rng.random((40, 5))
    assert np.allclose(sparse.gram_times(rhs), dense.T @ dense @ rhs)
