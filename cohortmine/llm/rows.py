"""Small helpers on DataFrame rows shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a table may have to be copied to every executor.
BROADCAST_ROWS = 1_000_000

SPACE = " \t\n\u000b\f\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it.

    Unlike a column of its own, the value stays computed once when the optimiser
    merges projections or moves filters below them.
    """
    return F.get(F.transform(F.array(value), use), 0)


def words(text: Column | str) -> Column:
    """The words of a text: runs of characters other than ASCII white space; null has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def uniform(*columns: Column | str, seed: int) -> Column:
    """A number in (0, 1) that depends on the columns and the seed alone, so that reruns agree."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)
    return (bits + 0.5) / float(1 << 53)


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast for a stored table that has at most ``rows`` rows; leave others to a shuffle."""
    return F.broadcast(table) if table.count() <= rows else table


def add_columns(row: str, **new: Column) -> list[Column | str]:
    """Select list of a packed row's own columns followed by ``new`` ones."""
    return [f"{row}.*", *(value.alias(name) for name, value in new.items())]


def pack(docs: DataFrame, replaced: tuple[str, ...] = ()) -> Column:
    """All columns of ``docs`` but the ``replaced`` ones in one struct, safe from clashing names."""
    return F.struct(*(docs[f"`{c}`"] for c in docs.columns if c not in replaced))
