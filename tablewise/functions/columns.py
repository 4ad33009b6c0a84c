"""Scalar column functions used by the ingest and harmonisation jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_name(last: ColumnOrName, first: ColumnOrName) -> Column:
    """``'last, first'``; null when either part is null. Blanks inside parts are kept."""
    return F.concat(_col(last), F.lit(", "), _col(first))


def composite_key(parts: Sequence[ColumnOrName], sep: str = "_") -> Column:
    """Join parts (cast to text) with ``sep``; any null part makes the key null.

    ``concat`` is used on purpose: ``concat_ws`` would silently skip null parts and
    produce keys that collide.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(p).cast("string"))
    return F.concat(*pieces)


def split_item(c: ColumnOrName, pattern: str, index: int) -> Column:
    """Piece ``index`` (0-based) of ``c`` split on regex ``pattern``; null if absent."""
    return F.get(F.split(_col(c), pattern), index)


def array_item(c: ColumnOrName, index: int) -> Column:
    """Element ``index`` (0-based) of an array; null when out of range or null array."""
    return F.get(_col(c), index)


def midpoint(lo: ColumnOrName, hi: ColumnOrName) -> Column:
    """``(lo + hi) / 2`` in floating point; null if either bound is null."""
    return (_col(lo).cast("double") + _col(hi).cast("double")) / F.lit(2.0)


def fixed_width(c: ColumnOrName, n: int) -> Column:
    """``CHAR(n)`` semantics: pad with blanks to ``n`` characters, cut longer values."""
    return F.rpad(_col(c), n, " ")
