"""Pearson and Spearman correlation matrices as long tables ``(col_a, col_b, corr)``.

Pearson comes from one aggregation of population variances and covariances (Spark's
online, mergeable moments, so partial aggregation does the heavy lifting and the
result is numerically stable). ``corr`` itself is not used because it raises on a
constant column under ANSI mode; here a constant column yields NaN off the diagonal
and 1 on it.

Spearman replaces each column by average ranks (ties share the mean of their
positions) and then applies Pearson.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.operators.running import running_totals

# A value on more rows than one task should take is "hot" and joined by broadcast. There
# is at most one such value per HOT_ROWS rows of a column.
HOT_ROWS = 1_000_000


def pearson_matrix(df: DataFrame, cols: Sequence[str], names: Sequence[Any] | None = None) -> DataFrame:
    """All ordered pairs of ``cols``; rows with a null in any of them are dropped first."""
    names = list(names) if names is not None else list(cols)
    data = df.select(*[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)]).dropna()
    k = len(cols)
    aggs = [F.var_pop(f"_x{i}").alias(f"_v{i}") for i in range(k)]
    aggs += [
        F.covar_pop(f"_x{i}", f"_x{j}").alias(f"_c{i}_{j}") for i in range(k) for j in range(i + 1, k)
    ]
    stats = data.agg(*aggs)

    def corr(i: int, j: int) -> Column:
        if i == j:
            return F.when(F.col(f"_v{i}").isNotNull(), F.lit(1.0))
        a, b = min(i, j), max(i, j)
        va, vb = F.col(f"_v{a}"), F.col(f"_v{b}")
        r = F.col(f"_c{a}_{b}") / F.sqrt(va * vb)
        # Rounding can push |r| a hair past 1 for exactly collinear columns.
        r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
        return F.when((va == 0) | (vb == 0), F.lit(float("nan"))).otherwise(r)

    pairs = [
        F.struct(F.lit(names[i]).alias("col_a"), F.lit(names[j]).alias("col_b"), corr(i, j).alias("corr"))
        for i in range(k)
        for j in range(k)
    ]
    return stats.select(F.explode(F.array(*pairs)).alias("p")).select("p.col_a", "p.col_b", "p.corr")


def join_with_hot_split(
    big: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight_col: str,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Inner-join ``big`` to a one-row-per-key ``lookup`` that survives skewed keys.

    ``lookup.weight_col`` is the number of ``big`` rows per key. Keys on more than
    ``hot_rows`` rows are few and are broadcast; the rest are shuffle-joined after the hot
    rows are removed map-side, so no key brings more than ``hot_rows`` rows to a task.
    """
    keys = list(keys)
    is_hot = F.col(weight_col) > hot_rows
    values = [c for c in lookup.columns if c not in keys]
    hot = lookup.where(is_hot).select(*keys, *values)
    cold = lookup.where(~is_hot).select(*keys, *values)
    hot_rows = big.join(F.broadcast(hot), keys, "inner")
    cold_rows = big.join(F.broadcast(hot.select(*keys)), keys, "left_anti").join(cold, keys, "inner")
    return hot_rows.unionByName(cold_rows)


def _long_form(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    positions = [F.struct(F.lit(i).alias("pos"), F.col(c).cast("double").alias("value")) for i, c in enumerate(cols)]
    return df.select(key, F.explode(F.array(*positions)).alias("e")).select(key, "e.pos", "e.value")


def rank_lookup(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(pos, value, rank, n, total_n)``: the average rank of each distinct value per column."""
    positions = [F.struct(F.lit(i).alias("pos"), F.col(c).cast("double").alias("value")) for i, c in enumerate(cols)]
    counts = (
        df.select(F.explode(F.array(*positions)).alias("e"))
        .groupBy("e.pos", "e.value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    run = running_totals(counts, "value", ["n"], partition_cols=["pos"])
    return run.select(
        "pos",
        "value",
        (F.col("cum_n") - F.col("n") + (F.col("n") + F.lit(1)) / 2.0).alias("rank"),
        "n",
        "total_n",
    )


def average_ranks(df: DataFrame, key: str, cols: Sequence[str], lookup: DataFrame | None = None) -> DataFrame:
    """``key`` plus each of ``cols`` replaced by its average rank (1-based) among all rows.

    ``lookup`` is a precomputed (for example cached) :func:`rank_lookup` of ``df``.
    """
    ranks = rank_lookup(df, cols) if lookup is None else lookup
    joined = join_with_hot_split(_long_form(df, key, cols), ranks, ["pos", "value"], "n")
    return joined.select(key, "pos", "rank").groupBy(key).agg(
        *[F.max(F.when(F.col("pos") == i, F.col("rank"))).alias(c) for i, c in enumerate(cols)]
    )


def spearman_matrix(
    df: DataFrame, key: str, cols: Sequence[str], names: Sequence[Any] | None = None
) -> DataFrame:
    """Pearson correlation of average ranks; ``key`` must identify rows uniquely.

    Rows with a null in any of ``cols`` are dropped before ranking, so every pair
    uses the same rows. The input is read by several passes (value counts, quantile
    cuts, the rank lookup), so it is cached for the duration and the k x k result,
    which is model-sized, is returned as a small local table.
    """
    data = df.select(key, *cols).dropna(subset=list(cols)).persist(StorageLevel.MEMORY_AND_DISK)
    lookup = None
    try:
        lookup = rank_lookup(data, cols).persist(StorageLevel.MEMORY_AND_DISK)
        schema = pearson_matrix(data, cols, names).schema
        rows = pearson_matrix(average_ranks(data, key, cols, lookup), cols, names).collect()
    finally:
        data.unpersist()
        if lookup is not None:
            lookup.unpersist()
    return df.sparkSession.createDataFrame(rows, schema)
