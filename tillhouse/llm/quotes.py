"""Rolling-hash search for candidate positions at which a text quotes an item.

A window's hash is the sum of its elements' hashes. There are no false negatives, but permutations
of the same elements also match, so the caller must verify each candidate.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import expand_list_indices

# A lookup table on this many leading hash bits filters out most windows before the binary search.
_TABLE_BITS = 20


class QuoteIndex:
    """Index of all windows of ``length`` hashes in concatenated items delimited by ``bounds``."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray, length: int) -> None:
        self.length = length
        items, positions = expand_list_indices(
            np.maximum(np.diff(bounds) - length + 1, 0)
        )
        sums = self._sums(hashes)[bounds[items] + positions]
        self.sums, self.items = np.unique(
            [sums, items.astype(np.uint64)], axis=1
        ).copy()
        self.is_known = np.zeros(1 << _TABLE_BITS, bool)
        self.is_known[self.sums >> 64 - _TABLE_BITS] = True

    def search(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return (text, item, position in text) for each candidate, sorted by text and position."""
        sums = self._sums(hashes)
        starts = np.flatnonzero(self.is_known[sums >> 64 - _TABLE_BITS])
        low, high = (
            np.searchsorted(self.sums, sums[starts], side) for side in ("left", "right")
        )
        window_idx, match_idx = expand_list_indices(high - low)
        starts, items = starts[window_idx], self.items[low[window_idx] + match_idx]
        texts = np.searchsorted(bounds, starts, "right") - 1
        in_bounds = starts + self.length <= bounds[texts + 1]
        fields = (
            field[in_bounds].tolist()
            for field in (texts, items, starts - bounds[texts])
        )
        return list(zip(*fields, strict=True))

    def _sums(self, hashes: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(np.uint64(0), np.cumsum(hashes))
        return prefix_sums[self.length :] - prefix_sums[: -self.length]
