"""Hash all words of a text at once, without a Python object per word."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 20  # characters hashed at once, more only within a longer word


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % 2**64, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class WordHasher:
    """64-bit hashes of words, from running sums of a polynomial over the text's bytes.

    ``in_word`` tells for each byte whether it belongs to a word. ``fold`` maps bytes
    before they are hashed. Spaces must separate words.
    """

    def __init__(self, in_word: np.ndarray, fold: np.ndarray | None = None):
        self.in_word = in_word
        # Zero bytes count too, so that a word and the same word with one more differ.
        self.values = (np.arange(256) if fold is None else fold).astype(np.uint64) + np.uint64(1)
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def words(self, text: str) -> np.ndarray:
        """The hashes of the words of ``text``, in order."""
        found, start = [np.empty(0, dtype=np.uint64)], 0
        while start < len(text):
            end = text.find(" ", start + BLOCK)
            end = len(text) if end < 0 else end
            data = np.frombuffer(text[start:end].encode("utf-8", "replace"), dtype=np.uint8)
            if len(data) >= len(self.up):
                self.up = _powers(BASE, 2 * len(data) + 1)
                self.down = _powers(pow(BASE, -1, 2**64), 2 * len(data) + 1)
            edges = np.flatnonzero(np.diff(self.in_word[data], prepend=False, append=False))
            sums = np.zeros(len(data) + 1, dtype=np.uint64)
            np.cumsum(self.values[data] * self.up[: len(data)], out=sums[1:])
            found.append((sums[edges[1::2]] - sums[edges[::2]]) * self.down[edges[::2]])
            start = end
        return np.concatenate(found)


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` spread evenly over 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xE7037ED1A0B428DB)
    return values ^ (values >> np.uint64(29))
