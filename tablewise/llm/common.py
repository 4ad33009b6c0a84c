"""Helpers shared by the corpus operators: samples, bound values, compact arrays and gapless numbering."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def to_planes(values: np.ndarray) -> bytes:
    """Numbers as bytes: all lowest bytes first, then all next ones. Planes of zeros compress to nothing."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(raw: bytes, kind: type) -> np.ndarray:
    """Undo ``to_planes``."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, dtype=np.uint8).reshape(size, -1).T).view(kind).ravel()


def text_or_empty(name: str) -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once.

    An expression used inside a function over array items is otherwise worked out again
    for every item.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """Ask for a broadcast if the table has at most ``rows`` rows; else leave the join to Spark."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def hash_remainder(name: str, divisor: int) -> Column:
    """CRC-32 of the key's decimal text modulo ``divisor``: a repeatable fold of the rows."""
    return F.crc32(F.col(name).cast("string").cast("binary")) % F.lit(divisor)


def hash_sample(ids: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows in the order of a hash of the key: the same rows on every run.

    Only pass narrow tables; join the result (small enough to broadcast) to fetch texts.
    """
    return ids.orderBy(F.xxhash64(F.col(key), F.lit("sample")), key).limit(size)


def number_rows(df: DataFrame, group: str, key: str, name: str, rows_per_task: int = 50_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a new column ``name``.

    A group may hold most of the table, so each one is cut into hash buckets of about
    ``rows_per_task`` rows. Buckets are numbered on their own and shifted by the sizes of
    the buckets before them. Rows that repeat a key are numbered in any order.
    """
    buckets = max(1, math.ceil(df.count() / rows_per_task))
    cut = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    sizes = cut.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_bucket").orderBy(key)
    return (
        cut.withColumn("_place", F.row_number().over(inside) - 1)
        .join(starts, [group, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_place"))
        .drop("_bucket", "_place", "_start")
    )
