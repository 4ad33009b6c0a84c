"""Hard negatives for embeddings: exact integer products of tiles, reduced to small heaps."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.llm.common import broadcast_up_to
from tablewise.workspace import stored

ANCHORS, CANDIDATES = 512, 4096
"""Rows on either side of a tile product."""
LEAF = 32
"""Tiles are split until a side is this short."""
SCALE = 256
BROADCAST_ROWS = 1_000_000
EXACT = 2**53
"""Integers below this are exact in double precision."""
LARGEST = 2**24
"""Largest magnitude of a whole component; see ``hard_negatives``."""


def leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of int64 matrices; by the faster floating-point routine if that is exact."""
    if a.size and b.size and int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of int64 matrices with seven products of half size instead of eight.

    Odd sides are padded with a zero row or column. Only additions and products of whole
    numbers occur, so the result is exact.
    """
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= LEAF:
        return leaf_product(a, b)
    a = np.pad(a, ((0, n % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, m % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:n, :m]


def whole_vectors(vectors: DataFrame, label: Column, id_col: str, vector_col: str) -> DataFrame:
    """The usable rows as (id, label, v, length) with v = floor(``SCALE`` * x) of every component x."""
    v = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * SCALE).cast("double"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), label.cast("long").alias("label"), v.alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < LARGEST)) & (F.size("v") > 0)
    usable = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    one = usable.groupBy("id").agg(F.min(F.struct("label", F.transform("v", lambda x: x.cast("long")).alias("v"))).alias("r"))
    return one.select("id", "r.label", "r.v", F.size("r.v").alias("length"))


def tile_pairs(anchors: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Deal anchors and rows into tiles, and bring every pair of tiles with equal ``keys`` together.

    Tiles are cut from a group by a hash of the id, so a group of any size spreads over
    many pairs of tiles (columns i and j). The rows of both sides keep their columns.
    """

    def tiles(side: DataFrame, size: int, name: str) -> DataFrame:
        return side.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    counts = tiles(anchors, ANCHORS, "across").join(tiles(rows, CANDIDATES, "down"), keys)
    counts = broadcast_up_to(counts, BROADCAST_ROWS)

    def dealt(side: DataFrame, own: str, own_tiles: str, other: str, other_tiles: str, is_anchor: bool) -> DataFrame:
        return side.join(counts, keys).select(
            *side.columns,
            F.lit(is_anchor).alias("anchor"),
            F.pmod(F.xxhash64("id"), F.col(own_tiles)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other_tiles) - 1)).alias(other),
        )

    left = dealt(anchors, "i", "across", "j", "down", True)
    return left.unionByName(dealt(rows, "j", "down", "i", "across", False), allowMissingColumns=True)


def scores_of(pair: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray]:
    """The anchors and the rows (by id) of a pair of tiles, and their products."""
    left, right = pair[pair["anchor"]], pair[~pair["anchor"]].sort_values("id")
    if left.empty or right.empty:
        return left, right, np.zeros((len(left), len(right)), dtype=np.int64)
    return left, right, strassen(np.stack(left["v"].to_numpy()), np.stack(right["v"].to_numpy()).T)


def best(found: DataFrame, of: list[str], keep: int) -> DataFrame:
    """The first ``keep`` rows of every group by score, then id, with their rank from 1.

    Spark drops what cannot rank already before the shuffle, so heaps of tiles merge.
    """
    order = Window.partitionBy(*of).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def top_places(scores: np.ndarray, keep: int) -> np.ndarray:
    """Columns of the ``keep`` highest scores of each row; of equal ones, the first columns."""
    return np.argsort(-scores, axis=1, kind="stable")[:, :keep]


def positives_in(keep: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Finds the best rows of the anchors' own label in a pair of tiles."""

    def find(pair: pd.DataFrame) -> pd.DataFrame:
        left, right, scores = scores_of(pair)
        ids = right["id"].to_numpy()
        top = top_places(scores, keep + 1)  # one more: the anchor itself may be among them
        found = pd.DataFrame(
            {
                "anchor_id": np.repeat(left["id"].to_numpy(), top.shape[1]),
                "id": ids[top].ravel(),
                "score": np.take_along_axis(scores, top, axis=1).ravel(),
            }
        )
        return found[found["anchor_id"] != found["id"]]

    return find


def negatives_in(keep: int, low: int, high: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Finds the best rows of other labels within the window of each positive in a pair of tiles."""

    def find(pair: pd.DataFrame) -> pd.DataFrame:
        left, right, scores = scores_of(pair)
        ids, labels, found = right["id"].to_numpy(), right["label"].to_numpy(), []
        for row, anchor, label, positives, limits in zip(scores, left["id"], left["label"], left["positives"], left["positive_scores"]):
            other = np.flatnonzero(labels != label)
            order = other[np.argsort(-row[other], kind="stable")]
            falling = -row[order]
            for positive, limit in zip(positives, limits):
                first = np.searchsorted(falling, -(high * int(limit) // 100))
                inside = order[first : first + keep]
                inside = inside[row[inside] >= -(-low * int(limit) // 100)]
                found.append(pd.DataFrame({"anchor_id": anchor, "positive_id": positive, "positive_score": limit, "id": ids[inside], "score": row[inside]}))
        columns = ["anchor_id", "positive_id", "positive_score", "id", "score"]
        return pd.concat(found) if found else pd.DataFrame(columns=columns, dtype="int64")

    return find


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    label: Column | None = None,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For every anchor and each of its positives, the closest rows of another label inside a window.

    Components become whole numbers, floor(256 * x), and a score is the exact product of two
    such vectors. An anchor's positives are its best ``positives`` other rows of the same
    label. Its negatives have another label and a score of ``window`` percent of the
    positive's; the best ``negatives`` are returned as (anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score). Equal scores are ordered by id.

    ``anchor`` selects the anchors by the columns of ``vectors``. All anchors meet all rows,
    tile by tile. Rows without id, label or vector, or with a component that is null, not
    finite or 65,536 or more in size (scores might pass 64 bits), take no part. Of rows
    that share an id, the one with the smallest label and vector counts. Vectors of
    different lengths are never compared. An empty table gives no rows.
    """
    named = F.col("label") if label is None else label
    rows = stored(whole_vectors(vectors, named, id_col, vector_col), "whole-vectors")
    chosen = vectors.filter(anchor).select(F.col(id_col).cast("long").alias("id")).distinct()
    anchors = rows.join(chosen, "id", "left_semi")

    same = tile_pairs(anchors, rows, ["label", "length"]).groupBy("label", "length", "i", "j")
    near = same.applyInPandas(positives_in(positives), "anchor_id long, id long, score long")
    near = best(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("id"))
    near = stored(near.agg(F.collect_list("id").alias("positives"), F.collect_list("score").alias("positive_scores")), "positives")

    pairs = tile_pairs(anchors.join(near, "id"), rows, ["length"]).groupBy("length", "i", "j")
    schema = "anchor_id long, positive_id long, positive_score long, id long, score long"
    found = best(pairs.applyInPandas(negatives_in(negatives, *window), schema), ["anchor_id", "positive_id"], negatives)
    return found.select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
