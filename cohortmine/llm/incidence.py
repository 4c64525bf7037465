"""Sparse incidence matrices in compressed rows, and their products."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Terms of a product that are held at once.
BLOCK_TERMS = 1 << 18


class Incidence(NamedTuple):
    """A matrix of zeros and ones: row ``i`` has ones at ``columns[starts[i] : starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    n_columns: int

    def transpose(self) -> Incidence:
        """The same ones with rows and columns exchanged."""
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.n_columns))])
        if np.any(self.columns[1:] < self.columns[:-1]):
            rows = rows[np.argsort(self.columns, kind="stable")]
        return Incidence(starts, rows, len(self.starts) - 1)


def runs(lengths: np.ndarray) -> Incidence:
    """Row ``i`` covers the ``lengths[i]`` columns that follow those of the rows before it."""
    starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return Incidence(starts, np.arange(starts[-1]), int(starts[-1]))


def product(a: Incidence, b: Incidence, block_terms: int = BLOCK_TERMS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The entries of ``a b`` as blocks of rows, columns and values, in order.

    Row ``i`` of the product is the sum of the rows of ``b`` that row ``i`` of ``a`` names
    (Gustavson's row product), so the work is that of the terms that occur.  A block
    holds about ``block_terms`` of them, or one row.
    """
    sizes = np.diff(b.starts)[a.columns]
    terms = np.concatenate([[0], np.cumsum(sizes)])[a.starts]
    row, n_rows = 0, len(a.starts) - 1
    while row < n_rows:
        to = max(row + 1, int(np.searchsorted(terms, terms[row] + block_terms, side="right")) - 1)
        named = slice(a.starts[row], a.starts[to])
        size = sizes[named]
        ends = np.cumsum(size)
        place = np.arange(terms[to] - terms[row]) + np.repeat(b.starts[a.columns[named]] - ends + size, size)
        owner = np.repeat(np.arange(row, to), np.diff(terms[row : to + 1]))
        keys = owner * b.n_columns + b.columns[place]
        if np.any(keys[1:] < keys[:-1]):
            keys.sort()
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        found = keys[first]
        yield found // b.n_columns, found % b.n_columns, np.diff(np.append(first, len(keys)))
        row = to
