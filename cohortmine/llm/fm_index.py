"""A compressed FM-index over words, for passages of up to 16 words.

The Burrows-Wheeler transform of the text is kept in a wavelet matrix: one bit vector per
bit of a word's code, with a running count per 64 bits.  Backward search extends a
passage to the left and keeps the range of places where it occurs.  Places are sorted
by their next 16 words only, which is all that passages of that length can tell apart.
All steps work on arrays of passages at once.
"""

from __future__ import annotations

import numpy as np

ORDER = 16


class WaveletMatrix:
    """Counts of any symbol before any position, from ``n_bits`` packed bit vectors."""

    def __init__(self, symbols: np.ndarray, n_bits: int) -> None:
        self.levels = []
        for bit in range(n_bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            padded = np.zeros((len(ones) // 64 + 1) * 64, bool)
            padded[: len(ones)] = ones
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            n_zeros = len(ones) - int(np.count_nonzero(ones))
            self.levels.append((bit, packed, before, n_zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def follow(self, position: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Where ``position`` ends after the levels; the distance from where 0 ends is the count."""
        for bit, packed, before, n_zeros in self.levels:
            block = position >> 6
            mask = (np.uint64(1) << (position & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & mask)
            position = np.where(symbol >> bit & 1, n_zeros + ones, position - ones)
        return position


class FMIndex:
    """The index of a text given as word codes from 1 to ``n_codes``; code 0 ends a piece of text."""

    def __init__(self, text: np.ndarray, n_codes: int) -> None:
        n = len(text)
        rank = text.astype(np.int64)
        width = 1
        while width < ORDER:
            after = np.zeros(n, np.int64)
            after[:-width] = rank[width:] + 1 if width < n else 0
            key = rank * (n + n_codes + 2) + after
            self.places = np.argsort(key, kind="stable")
            sorted_key = key[self.places]
            rank = np.empty(n, np.int64)
            rank[self.places] = np.cumsum(np.concatenate([[0], sorted_key[1:] != sorted_key[:-1]]))
            width *= 2
        self.text = text
        self.wavelet = WaveletMatrix(text[self.places - 1], max(1, int(n_codes).bit_length()))
        codes = np.arange(n_codes + 1)
        smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_codes + 1))[:-1]])
        self.shift = smaller - self.wavelet.follow(np.zeros_like(codes), codes)

    def extend(self, low: np.ndarray, high: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the passages with ``code`` put before them."""
        shift = self.shift[code]
        return self.wavelet.follow(low, code) + shift, self.wavelet.follow(high, code) + shift

    def ranges_of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """For every place in sorted order, the range of places with the same next ``length`` words."""
        n = len(self.text)
        padded = np.concatenate([self.text, np.zeros(length, self.text.dtype)])
        change = np.zeros(n, bool)
        change[:1] = True
        for step in range(length):
            word = padded[self.places + step]
            change[1:] |= word[1:] != word[:-1]
        starts = np.flatnonzero(change)
        group = np.cumsum(change) - 1
        return starts[group], np.append(starts[1:], n)[group]

    def windows(self, begin: np.ndarray, length: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranges of all windows of passages of the text, as (start in the text, low, high).

        Works from the end of each passage: after a window is found, its last word is
        dropped by widening the range, and the word before it is added by one step.
        """
        wide_low, wide_high = self.ranges_of(window - 1)
        order = np.argsort(-length, kind="stable")
        begin, length = begin[order], length[order]
        at = begin + length
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(self.text))
        for _ in range(window):
            at = at - 1
            low, high = self.extend(low, high, self.text[at])
        found = [(at, low, high)]
        while True:
            n = int(np.searchsorted(-(at - begin), 0)) if len(at) else 0
            begin, at, low = begin[:n], at[:n] - 1, low[:n]
            if not n:
                return tuple(np.concatenate(x) for x in zip(*found))
            low, high = self.extend(wide_low[low], wide_high[low], self.text[at])
            found.append((at, low, high))
