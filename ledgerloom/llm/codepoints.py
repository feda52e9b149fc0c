"""Turn a batch of texts into arrays of hashed character n-grams, without a loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

MIX = np.uint64(0x9E3779B97F4A7C15)
#: Code points of ASCII punctuation, symbols and white space, which stand between words.
_SPACE = np.ones(128, bool)
_SPACE[[*range(48, 58), *range(65, 91), *range(97, 123), 36, 64, 42, 33]] = False


def slices(texts: pd.Series, most_chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``most_chars`` characters each, one text at least."""
    ends = texts.str.len().fillna(0).to_numpy(dtype=np.int64).cumsum()
    begin = 0
    while begin < len(texts):
        before = ends[begin - 1] if begin else 0
        end = max(int(np.searchsorted(ends, before + most_chars, "right")), begin + 1)
        yield begin, end
        begin = end


class Words:
    """The words of some texts: code points with a blank before, between and after words.

    ``chars`` holds all code points, lower-cased; ``start`` and ``end`` the place of each word
    and ``text`` the number of the text that it is from. Null is taken as an empty text.
    """

    def __init__(self, texts: list[str | None]):
        # The dotted capital I alone would become two characters and move all places after it.
        joined = " " + " \n ".join((t or "").replace("\u0130", "i").lower().replace("\n", " ") for t in texts) + " "
        chars = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        breaks = np.cumsum(chars == 10)
        blank = (chars < 128) & _SPACE[np.minimum(chars, 127)] | (chars == 160)
        self.chars = np.where(blank, 32, chars).astype(np.uint64)
        edge = np.diff(blank.astype(np.int8))
        self.start = np.flatnonzero(edge == -1) + 1
        self.end = np.flatnonzero(edge == 1) + 1
        self.text = breaks[self.start]
        #: Where each text begins in ``chars``.
        self.origin = np.append(1, np.flatnonzero(chars == 10) + 2)
        self.n_texts = len(texts)

    def grams(self, n: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """``(hash, word)`` of every run of ``n`` characters in a word and the blanks beside it."""
        h = np.zeros(max(len(self.chars) - n + 1, 0), np.uint64)
        for i in range(n):
            h = (h ^ self.chars[i:i + len(h)]) * MIX
            h ^= h >> np.uint64(29)
        # A word of m characters has m + 2 with its blanks, and so m + 3 - n runs.
        count = np.maximum(self.end - self.start + 3 - n, 0)
        word = np.repeat(np.arange(len(count)), count)
        at = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(self.start - 1, count)
        return (h[at] % np.uint64(size)).astype(np.int64), word

    def whole(self, size: int) -> np.ndarray:
        """A hash of each whole word."""
        if not len(self.start):
            return np.zeros(0, np.int64)
        place = np.arange(len(self.chars)) - np.repeat(np.append(0, self.start),
                                                       np.diff(np.concatenate([[0], self.start, [len(self.chars)]])))
        mixed = (self.chars + place.astype(np.uint64) * np.uint64(0x100000001B3)) * MIX
        mixed ^= mixed >> np.uint64(32)
        total = np.append(np.uint64(0), np.cumsum(mixed * MIX))
        h = (total[self.end] - total[self.start]) * MIX
        return ((h >> np.uint64(20)) % np.uint64(size)).astype(np.int64)
