"""Vectorised hashing of words and word n-grams in Arrow string batches.

A word is a maximal run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``), which in UTF-8 can be found byte by byte.  All
functions work on whole batches with numpy, so a task spends a few
nanoseconds per byte and no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes handled at once; bounds a task's memory whatever the batch holds.
PIECE_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit word (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, 64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and each text's offset in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a word never crosses the end of its text."""
    inside = ~_SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | first[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word: a polynomial in its bytes."""
    global _POWERS
    longest = int((ends - starts).max())
    if longest > len(_POWERS):
        _POWERS = _powers(_BASE, 2 * longest)
    begin = starts[0]
    # Position of each byte in its word; the white space after a word adds zero.
    spans = np.diff(np.append(starts, ends[-1]))
    place = np.arange(ends[-1] - begin) - np.repeat(starts - begin, spans)
    np.minimum(place, longest, out=place)
    values = _BYTE_VALUES[data[begin : ends[-1]]] * _POWERS[np.minimum(place, len(_POWERS) - 1)]
    return mix(np.add.reduceat(values, starts - begin) + (ends - starts).astype(np.uint64))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and the offset of each text's first word."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    starts, ends = word_bounds(data, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + PIECE_BYTES)))
        hashes[at:to] = _hash_words(data, starts[at:to], ends[at:to])
        at = to
    return hashes, word_offsets


def hash_ngrams(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words, and each text's offset in them.

    A text of fewer than ``n`` words has one n-gram made of all its words; a
    text without words has none.
    """
    total = len(hashes)
    counts = np.diff(offsets)
    grams = np.maximum(counts - n + 1, (counts > 0).astype(counts.dtype))
    out = np.concatenate([[0], np.cumsum(grams)])
    if not total:
        return np.zeros(0, np.uint64), out
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    sums = np.zeros(total, np.uint64)
    for place, power in enumerate(_powers(_GRAM_BASE, n)):
        sums += padded[place : place + total] * power
    short = np.flatnonzero((counts > 0) & (counts < n))
    for i in short:
        own = hashes[offsets[i] : offsets[i + 1]]
        sums[offsets[i]] = (own * _powers(_GRAM_BASE, n + len(own))[n:]).sum(dtype=np.uint64)
    at = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], grams)
    return mix(sums[at]), out


def fingerprints(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """A 128-bit fingerprint of each text's word sequence."""
    out = np.zeros((len(offsets) - 1, 2), np.uint64)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(offsets[:-1], np.diff(offsets)).astype(np.uint64)
        for k, salt in enumerate((np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9FB21C651E98DF25))):
            out[filled, k] = np.add.reduceat(mix(hashes ^ mix(place * salt + salt)), offsets[:-1][filled])
    raw = out.tobytes()
    return [raw[i : i + 16] for i in range(0, len(raw), 16)]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``PIECE_BYTES`` of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch[column])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
