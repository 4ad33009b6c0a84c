"""Counting and ranking operators used to profile tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.functions.text import tokens


def word_count(df: DataFrame, line_col: str) -> DataFrame:
    """``(word, count)``: occurrences of every whitespace-separated token.

    The explode happens map-side and the count is partially aggregated before the
    shuffle, so a very frequent token is combined per task rather than per row.
    """
    return (
        df.select(F.explode(tokens(line_col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at
    most ``k`` rows per partition; the rank window then runs over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)


def partition_profile(df: DataFrame) -> DataFrame:
    """``(partition, rows)`` for each non-empty partition of ``df``."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def filter_contains(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Rows whose ``col`` contains ``needle`` literally and case-sensitively.

    Written as a column expression so Parquet scans receive it as a pushed filter.
    """
    return df.where(F.col(col).contains(needle))
