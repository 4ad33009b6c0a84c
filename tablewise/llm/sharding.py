"""Shards of nearly equal size that keep equal texts together, by best-fit-decreasing packing."""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.common import number_rows, text_or_empty
from tablewise.workspace import stored


Placed = list[list[tuple[int, int]]]
"""For each size, how many groups of it enter which bin, in order: (bin, groups)."""


def pack_into(sizes: list[tuple[int, int]], bins: range, capacity: int) -> Placed | None:
    """Bins of the groups given as (size, groups) in decreasing order of size, or None if they do not fit.

    Each group enters the bin with the least room that still holds it; the bins are kept
    ordered by room and searched by bisection. The bin that takes a group remains the tightest
    one for the next of the same size, so equal groups are placed at once.
    """
    room = [(capacity, b) for b in bins]
    placed = []
    for size, groups in sizes:
        runs = []
        while groups:
            at = bisect_left(room, (size, -1))
            if at == len(room):
                return None
            left, b = room.pop(at)
            here = min(groups, left // size)
            insort(room, (left - here * size, b))
            runs.append((b, here))
            groups -= here
        placed.append(runs)
    return placed


def best_fit_decreasing(sizes: list[tuple[int, int]], bins: int) -> Placed:
    """Bins of (size, groups) in decreasing order under the least capacity at which best fit needs at most ``bins``.

    A group above an equal share of what is left gets a bin of its own, so that it does not
    raise the capacity of the others.
    """
    left, alone, own = sum(size * groups for size, groups in sizes), 0, []
    rest = list(sizes)
    while rest and alone < bins - 1 and rest[0][0] * (bins - alone) > left:
        size, groups = rest[0]
        own.append((size, alone))
        rest[:1] = [(size, groups - 1)] if groups > 1 else []
        left -= size
        alone += 1
    free = range(alone, bins)
    low = max(rest[0][0], -(-left // len(free))) if rest else 0
    high = low + rest[0][0] if rest else 0  # best fit always succeeds here: a full bin holds an equal share
    while low < high:
        middle = (low + high) // 2
        if pack_into(rest, free, middle) is None:
            low = middle + 1
        else:
            high = middle
    packed = dict(zip((size for size, _ in rest), pack_into(rest, free, low)))
    return [[(b, 1) for s, b in own if s == size] + packed.get(size, []) for size, _ in sizes]


def shard_texts(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every document to a shard of nearly equal bytes; equal texts share a shard.

    Returns ``id_col``, size (UTF-8 bytes plus 8), text_crc32, shard and slot (gapless from
    0 in each shard). A null text counts as the empty text. Every group of equal texts is
    packed by its size. The packing step gets the number of groups per size; ``n`` different
    sizes need ``n * n / 2`` bytes of text, so they stay few however many documents there are.
    An empty table gives no rows; repeated rows are all kept.
    """
    text = text_or_empty(text_col)
    sized = stored(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.md5(text.cast("binary")).alias("_text"),
        ),
        "sized-texts",
    )
    groups = stored(sized.groupBy("_text").agg(F.sum("size").alias("bytes")), "text-groups")
    counts = groups.groupBy("bytes").agg(F.count(F.lit(1)).alias("groups")).orderBy(F.desc("bytes")).collect()
    rows = []
    for (size, _), runs in zip(counts, best_fit_decreasing([tuple(c) for c in counts], shards)):
        ends = accumulate(n for _, n in runs)
        rows.append((size, [(end, b) for end, (b, _) in zip(ends, runs)]))
    bins = docs.sparkSession.createDataFrame(rows, "bytes long, runs array<struct<end:long,shard:int>>")
    shard = F.element_at(F.filter("runs", lambda r: r["end"] > F.col("_nth")), 1)["shard"]
    placed = number_rows(groups, "bytes", "_text", "_nth").join(bins, "bytes").select("_text", shard.alias("shard"))
    rows_placed = sized.join(placed, "_text").select(id_col, "size", "text_crc32", "shard")
    return number_rows(rows_placed, "shard", id_col, "slot").select(id_col, "size", "text_crc32", "shard", "slot")
