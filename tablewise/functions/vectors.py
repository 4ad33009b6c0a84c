"""Dense and sparse vector values stored as plain columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sparse_to_dense(sparse: Column | str) -> Column:
    """``struct<size, indices, values>`` to a dense ``array<double>``; absent entries are 0."""
    s = F.col(sparse) if isinstance(sparse, str) else sparse
    lookup = F.map_from_arrays(s["indices"], s["values"].cast("array<double>"))
    positions = F.sequence(F.lit(0), s["size"] - F.lit(1))
    dense = F.transform(positions, lambda p: F.coalesce(F.element_at(lookup, p), F.lit(0.0)))
    # An empty vector has no positions; sequence(0, -1) would count down instead.
    return F.when(s.isNull(), F.lit(None)).when(
        s["size"] <= 0, F.array().cast("array<double>")
    ).otherwise(dense)


def dense_values(dense: Column | str, sparse: Column | str) -> Column:
    """The vector of a row given in exactly one of two forms; the dense one wins."""
    d = F.col(dense) if isinstance(dense, str) else dense
    return F.coalesce(d.cast("array<double>"), sparse_to_dense(sparse))
