"""Normalize JSON documents by masking their values while preserving their paths.

Log documents differ in their ids, names and timestamps, but share a few distinct shapes. Masking
takes a few vectorized operations per batch, after which each shape is parsed only once.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

_QUOTE, _BACKSLASH, _COLON, _SPACE, _POINT, _ZERO, _ONE = b'"\\: .01'
_IS_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_IS_VALUE_TERMINATOR = np.isin(np.arange(256), list(b",]}"))

# Longer digit sequences are left unchanged.
_MAX_DIGITS = 20

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_shapes(documents: pa.Array) -> pa.Array:
    """Replace plain string values with "" and plain numbers with 1. Null documents become blank.

    Keys are preserved, as is any value that could make the document invalid JSON.
    """
    # Pad each document with spaces so that lookaheads never read into the next one.
    padded = pc.binary_join_element_wise(
        documents.cast(pa.string()).fill_null(""), "  ", ""
    )
    _, offsets_buffer, data_buffer = padded.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(padded) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1]).copy()

    special_positions = np.flatnonzero((data == _BACKSLASH) | (data < _SPACE))
    quotes = _find_quote_pairs(
        data, offsets, special_positions[data[special_positions] == _BACKSLASH]
    )
    number_starts, number_ends = _find_plain_numbers(data, quotes[1::2])
    data[number_starts] = _ONE
    spans = [
        *_find_plain_strings(data, quotes, special_positions),
        number_starts + 1,
        number_ends,
    ]

    # The edges delimit byte ranges that are alternately retained and removed.
    edges = np.sort(np.concatenate(spans))
    lengths = np.diff(edges, prepend=0, append=len(data))
    new_data = data[np.repeat(np.arange(len(lengths)) & 1 == 0, lengths)]
    removed_counts = np.append(0, np.cumsum(lengths[1::2]))[
        np.searchsorted(edges, offsets) // 2
    ]
    new_offsets = (offsets - removed_counts).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(padded), pa.py_buffer(new_offsets), pa.py_buffer(new_data)
    )


def _find_quote_pairs(
    data: np.ndarray, offsets: np.ndarray, backslashes: np.ndarray
) -> np.ndarray:
    """Return opening and closing quote positions, skipping documents with an unterminated string."""
    run_starts = np.where(np.diff(backslashes, prepend=-2) > 1, backslashes, 0)
    is_escape = (backslashes - np.maximum.accumulate(run_starts)) % 2 == 0
    is_quote = data == _QUOTE
    is_quote[backslashes[is_escape] + 1] = False
    quotes = np.flatnonzero(is_quote)
    quote_counts = np.diff(np.searchsorted(quotes, offsets))
    return quotes[np.repeat(quote_counts % 2 == 0, quote_counts)]


def _find_plain_strings(
    data: np.ndarray, quotes: np.ndarray, special_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the content spans of string values that have no escapes or control bytes."""
    opening_quotes = quotes[0::2]
    closing_quotes = quotes[1::2]
    is_plain = _IS_VALUE_TERMINATOR[data[closing_quotes + 1]]
    quotes_before = np.searchsorted(quotes, special_positions)
    is_plain[quotes_before[quotes_before % 2 == 1] // 2] = False
    return opening_quotes[is_plain] + 1, closing_quotes[is_plain]


def _find_plain_numbers(
    data: np.ndarray, closing_quotes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the spans of numbers that follow a key and have no sign, leading zero or exponent."""
    starts = closing_quotes[data[closing_quotes + 1] == _COLON] + 2
    starts += data[starts] == _SPACE
    starts = starts[_IS_DIGIT[data[starts]] & (data[starts] != _ZERO)]
    ends = _skip_digits(data, starts)
    ends = _skip_digits(
        data, ends + ((data[ends] == _POINT) & _IS_DIGIT[data[ends + 1]])
    )
    is_terminated = _IS_VALUE_TERMINATOR[data[ends]]
    return starts[is_terminated], ends[is_terminated]


def _skip_digits(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    for _ in range(_MAX_DIGITS):
        positions = positions + (is_digit := _IS_DIGIT[data[positions]])
        if not is_digit.any():
            break
    return positions
