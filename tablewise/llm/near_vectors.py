"""Near-duplicate embeddings: sorted random projections bring close vectors side by side."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators.components import smallest_reachable
from tablewise.workspace import stored

NEIGHBOURS = 100
"""Each vector is compared with this many that follow it in the order of a pass."""
MISSED = 1e-3
"""Accepted chance that no pass of a round brings a pair at the threshold together, in evenly spread data."""
SETTLED = 0.005
"""Rounds end when two in a row each join fewer new vectors than this share of all joined."""
KEY_BITS = 63
BLOCK = 128


def passes_needed(rows: int, cosine: float) -> int:
    """Passes after which a pair at the threshold has met with probability ``1 - MISSED``.

    A random hyperplane separates it with probability angle / pi. It surely meets if it
    agrees on enough leading bits to leave ``NEIGHBOURS`` rows, on average.
    """
    agree = 1 - math.acos(cosine) / math.pi
    meet = agree ** max(1.0, math.log2(max(2, rows) / NEIGHBOURS))
    return max(4, math.ceil(math.log(MISSED) / math.log(1 - min(meet, 0.999))))


def unit(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1, in double precision."""
    rows = np.array(vectors.tolist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def projection_keys(vectors: DataFrame, passes: int, seed: int) -> DataFrame:
    """For each pass, the signs of random projections of (id, v), as one number that sorts by them."""

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = np.left_shift(np.int64(1), np.arange(KEY_BITS, dtype=np.int64)[::-1])
        for batch in batches:
            for size, part in batch.groupby(batch["v"].map(len)):
                planes = np.random.default_rng([seed, size]).standard_normal((size, passes * KEY_BITS))
                signs = (unit(part["v"]) @ planes > 0).reshape(len(part), passes, KEY_BITS)
                yield pd.DataFrame({"id": part["id"], "v": part["v"], "keys": list((signs * weights).sum(axis=2))})

    keyed = vectors.mapInPandas(project, "id long, v array<double>, keys array<long>")
    return keyed.select("id", "v", F.posexplode("keys").alias("pass", "key"))


def neighbour_links(ordered: DataFrame, cosine: float) -> DataFrame:
    """Links (a, b) between vectors near each other in the order of a pass.

    A vector reports its first close predecessor, and further ones only if they are not
    close to those reported. That connects the same vectors as all links would, with about
    one row per vector and pass even in a group of thousands.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                rows = part if before is None else pd.concat([before, part])
                old = len(rows) - len(part)
                before = rows.iloc[-NEIGHBOURS:]
                for _, same in rows.assign(place=np.arange(len(rows))).groupby(["pass", rows["v"].map(len)]):
                    units, place = unit(same["v"]), same["place"].to_numpy()
                    gap = place[:, None] - place[None, :]
                    linked = units @ units.T >= cosine
                    open_ = linked & (gap > 0) & (gap <= NEIGHBOURS) & (place >= old)[:, None]
                    ids = same["id"].to_numpy()
                    while len(later := np.flatnonzero(open_.any(axis=1))):
                        first = open_[later].argmax(axis=1)
                        yield pd.DataFrame({"a": ids[later], "b": ids[first]})
                        open_[later, first] = False
                        open_[later] &= ~linked[first]

    return ordered.mapInPandas(compare, "a long, b long")


def linked_in_rounds(vectors: DataFrame, cosine: float) -> DataFrame:
    """Components (node, component) of close vectors (id, v), from rounds of passes with new projections.

    One round suffices for evenly spread vectors. In a crowded region a pass leaves more
    vectors between two close ones, so each round finds only a part of the links; how many
    new ones it finds tells whether to go on.
    """
    passes, links, joined, quiet, seed = passes_needed(vectors.count(), cosine), None, 0, 0, 0
    while quiet < 2:
        ordered = projection_keys(vectors, passes, seed).repartitionByRange("pass", "key").sortWithinPartitions("pass", "key", "id")
        new = neighbour_links(ordered, cosine)
        found = smallest_reachable(new if links is None else links.unionByName(new), "a", "b")
        links = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
        before, joined, seed = joined, links.filter("a <> b").count(), seed + 1
        quiet = quiet + 1 if joined - before <= SETTLED * joined else 0
    return found


def count_links(members: DataFrame, cosine: float) -> DataFrame:
    """Number of close vectors for each member (id, v, copies) of a component, itself not counted.

    A component is cut into blocks, and each pair of blocks is one small matrix product,
    so that a large component spreads over many tasks.
    """
    blocks = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    cut = members.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    spread = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "v", "copies"
    )

    def count(group: pd.DataFrame) -> pd.DataFrame:
        units, own, copies = unit(group["v"]), group["own"].to_numpy(), group["copies"].to_numpy()
        apart = (own[:, None] != own[None, :]) if group["i"].iloc[0] != group["j"].iloc[0] else ~np.eye(len(own), dtype=bool)
        return pd.DataFrame({"id": group["id"], "links": (((units @ units.T >= cosine) & apart) * copies[None, :]).sum(axis=1)})

    return spread.groupBy("component", "i", "j").applyInPandas(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def near_vectors(vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more, and group what is linked.

    Returns ``id_col``, n_links (other vectors linked directly), component_id (the smallest
    id reachable, itself included) and kept (true for that vector). Equal vectors are
    compared once. Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing; so do rows without an id and vectors of different
    lengths. Rows that share an id and a vector are treated as one.
    """
    v = F.col(vector_col).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    usable = vectors.filter(F.col(id_col).isNotNull() & sound).select(F.col(id_col).cast("long").alias("id"), v.alias("v"))
    usable = usable.withColumn("x", F.sha2(F.array_join("v", ","), 256)).dropDuplicates(["id", "x"])
    classes = usable.groupBy("x").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    known = stored(usable.join(classes, "x").drop("x"), "vectors")
    single = known.filter("id = first")

    found = linked_in_rounds(single.select("id", "v"), cosine)

    members = stored(single.join(found.withColumnRenamed("node", "id"), "id").select("id", "component", "v", "copies"), "members")
    counted = members.select("id", "component").join(count_links(members, cosine), "id", "left")
    result = known.select("id", "first", "copies").join(counted.withColumnRenamed("id", "first"), "first", "left")
    result = result.select(
        "id",
        F.coalesce("component", "first").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"))
        .join(result, "id", "left")
        .withColumn("component_id", F.coalesce("component", "id"))
        .select(
            F.col("id").alias(id_col),
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )
