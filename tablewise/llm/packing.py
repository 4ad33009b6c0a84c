"""Token-budget batches inside length buckets whose boundaries waste the least padding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.common import number_rows
from tablewise.workspace import stored

STEPS_PER_DOUBLING = 64
"""Lengths are counted in bins this fine, so the histogram stays under a few thousand bins."""


def bucket_bounds(rows: list[int], longest: list[int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that minimise the padded total.

    ``rows[i]`` documents of at most ``longest[i]`` tokens lie in histogram bin ``i``, in
    increasing order. Dynamic programming over the bins: the best cost of the first ``j``
    bins in ``k`` buckets ends with a bucket that pads bins ``i..j`` to ``longest[j]``.
    The real lengths are fixed, so least padded total means least padding.
    """
    n = len(rows)
    if not n:
        return []
    below = np.concatenate([[0], np.cumsum(rows)]).astype(float)
    top = np.asarray(longest, dtype=float)
    cost = (below[1:][None, :] - below[:-1][:, None]) * top[None, :]
    cost[np.tril_indices(n, -1)] = np.inf
    best, cuts = cost[0].copy(), []
    for _ in range(min(buckets, n) - 1):
        total = np.concatenate([[0.0], best[:-1]])[:, None] + cost
        cuts.append(total.argmin(axis=0))
        best = total.min(axis=0)
    bounds, j = [], n - 1
    for cut in reversed(cuts):
        bounds.append(int(longest[j]))
        j = int(cut[j]) - 1
        if j < 0:
            break
    if j >= 0:
        bounds.append(int(longest[j]))
    return sorted(set(bounds))


def pack_batches(
    docs: DataFrame, buckets: int = 16, budget: int = 65_536, id_col: str = "doc_id", length_col: str = "n_tokens"
) -> DataFrame:
    """Group all documents into batches of similar length with at most ``budget`` padded tokens.

    Takes the documents' token counts, as ``count_tokens`` gives them. Returns ``id_col``,
    length, padded_length (the bucket's upper length), batch (gapless from 0 within its
    bucket) and place (position in the batch). Documents longer than the budget form batches
    of one. A null length counts as 0, and such documents are padded like the others of
    their bucket. Repeated rows are all kept; an empty table gives no rows.
    """
    size = F.coalesce(F.col(length_col), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col(id_col), size.alias("length")), "lengths")
    step = F.floor(F.log2(F.col("length") + 1) * STEPS_PER_DOUBLING)
    bins = sized.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("rows"), F.max("length").alias("longest"))
    found = bins.orderBy("step").collect()
    bounds = bucket_bounds([r["rows"] for r in found], [r["longest"] for r in found], buckets)
    padded = F.element_at(F.filter(F.array(*map(F.lit, bounds)), lambda b: b >= F.col("length")), 1)
    cut = sized.withColumn("padded_length", padded.cast("long") if bounds else F.col("length"))
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest("padded_length", F.lit(1))))
    return number_rows(cut, "padded_length", id_col, "_slot").select(
        id_col,
        "length",
        "padded_length",
        F.floor(F.col("_slot") / per_batch).alias("batch"),
        F.pmod(F.col("_slot"), per_batch).alias("place"),
    )
