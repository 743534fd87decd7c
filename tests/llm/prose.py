"""Synthetic text generation for tests. All words are built from random syllables."""

from __future__ import annotations

import random
from itertools import accumulate

SYLLABLES = "ka lo mi ne su ta ri vo pe dun gal bor fis hem".split()


class TextGenerator:
    """Generate random words with Zipf-distributed frequencies, as in natural language."""

    def __init__(
        self, seed: int, syllables: list[str] = SYLLABLES, vocabulary: int = 3000
    ) -> None:
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(self.random.choices(syllables, k=self.random.randint(2, 5)))
            for _ in range(vocabulary)
        ]
        self._weights = list(accumulate(1 / rank for rank in range(1, vocabulary + 1)))

    def words(self, num_words: int) -> list[str]:
        return self.random.choices(
            self.vocabulary, cum_weights=self._weights, k=num_words
        )

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
        words = text.split()
        for position in self.random.sample(range(len(words)), num_edits):
            words[position] = self.random.choice(self.vocabulary) + "x"
        return " ".join(words)
