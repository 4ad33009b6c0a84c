"""Stacking, enlarging and redistributing tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order, each cast to its type (missing ones as typed nulls)."""
    cols = []
    for f in schema.fields:
        src = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(src.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def union_to_schema(dfs: Sequence[DataFrame], schema: StructType) -> DataFrame:
    """Bag union of sources after casting each to ``schema``; duplicates stay.

    Casting first matters: letting the union coerce an int column against a string
    one would widen to bigint and fail on values such as ZIP+4 codes.
    """
    out = None
    for df in dfs:
        part = conform(df, schema)
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("nothing to union")
    return out


def replicate_rows(df: DataFrame, copies: int) -> DataFrame:
    """Each row ``copies`` times, generated in place from one scan (no join, no self-union)."""
    if copies < 0:
        raise ValueError("copies must be >= 0")
    return df.select("*", F.explode(F.array_repeat(F.lit(0), copies)).alias("_copy")).drop("_copy")


def round_robin(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows evenly over ``partitions`` partitions; the rows are unchanged."""
    return df.repartition(partitions)
