"""Near-duplicate documents: every pair whose word shingles are similar enough, found by their rarest shingles.

Two sets of a similarity of 80% share most of their shingles. So if both are put in one fixed order,
the first fifth of each has a shingle in common, and a little more of each has several
(prefix filtering). With the rarest shingles first, documents meet in short lists, and rarely
more than once with unrelated ones.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.common import broadcast_up_to, from_planes, to_planes
from tablewise.operators.components import smallest_reachable
from tablewise.workspace import stored

SAMPLED, COMMON = 5_000, 200_000
"""Documents (about) that tell which shingles are common, and the most such shingles that are
told apart. They only decide the order of the shingles; any order finds every pair."""
MEETINGS = 4
"""Rare shingles that two documents must share to be compared, where the similarity asked for allows it."""
PART = 500_000
"""Shingles (about) that one task compares at once."""
MARKS = 16
"""64-bit numbers of a short document's parity marks, see ``parity_marks``."""
SHORT_LIST = 48
"""Lists up to this long are compared pair by pair at once; longer ones first with central documents."""
CENTRES = 2
"""Central documents of a long list: it is dealt into this many parts, and each part gives one."""
BLOCK = 1024
"""Documents on either side of a block of comparisons."""
BROADCAST_ROWS = 1_000_000

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
"""Byte table that lower-cases A to Z."""
BASE = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def powers(count: int) -> np.ndarray:
    """BASE ** 0, BASE ** 1, ... modulo 2 ** 64."""
    steps = np.full(count, BASE, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per blank-separated word, A-Z lower-cased."""
    raw = np.frombuffer(text.encode("utf-8", "replace").translate(LOWER), dtype=np.uint8)
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    edge = np.diff(inside.astype(np.int8), prepend=0, append=0)
    lengths = np.flatnonzero(edge == -1) - np.flatnonzero(edge == 1)
    if not len(lengths):
        return np.zeros(0, dtype=np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    terms = (raw[inside].astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[place]
    return mixed(np.add.reduceat(terms, first) + lengths.astype(np.uint64))


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; of the whole text if it is shorter."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes.view(np.int64)
    words = min(words, len(hashes))
    runs = np.full(len(hashes) - words + 1, words, dtype=np.uint64)
    for k in range(words):
        runs = mixed(runs * np.uint64(BASE) + hashes[k : len(hashes) - words + 1 + k])
    return np.unique(runs.view(np.int64))


def parity_marks(hashes: np.ndarray) -> np.ndarray:
    """For each of 1,024 classes of shingles, whether the set holds an odd number of them, as bits.

    The marks of two sets differ in at most as many bits as the sets differ in shingles. Large
    sets get 2, 4, 8 ... times as many classes, at least two per shingle.
    """
    classes = 64 * MARKS
    while classes < 2 * len(hashes):
        classes *= 2
    odd = np.bincount(hashes & (classes - 1), minlength=classes) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def common_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of common shingles, sorted, and how often each occurs in a sample of the documents."""
    parts = max(1, math.ceil(docs.count() / SAMPLED))
    sample = docs.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == 0)
    uses = full_sets(sample, words).select(F.explode("hashes").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("uses"))
    rows = uses.filter("uses > 1").orderBy(F.desc("uses"), "key").limit(COMMON).orderBy("key").collect()
    return np.array([r["key"] for r in rows], dtype=np.int64), np.array([r["uses"] for r in rows], dtype=np.int64)


def meetings(percent: int) -> int:
    """How many of their rarest shingles two different, similar enough sets share at least.

    Sets that differ in one shingle only must have ``percent / (100 - percent)`` others in common.
    """
    return min(MEETINGS, math.ceil(percent / max(1, 100 - percent)))


def rarest_first(hashes: np.ndarray, common: np.ndarray, uses: np.ndarray, percent: int) -> np.ndarray:
    """As many of a set's rarest shingles as it takes to share ``meetings`` with every other set that is similar enough."""
    times = np.zeros(len(hashes), dtype=np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
        times = np.where(common[at] == hashes, uses[at], 0)
    missing = len(hashes) * (100 - percent) // 100  # of its shingles, a similar set lacks no more
    return hashes[np.argsort(times, kind="stable")[: missing + meetings(percent)]]


def sketch_texts(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document (id, text): n_shingles, a 128-bit digest of the set, its rarest shingles and its parity marks.

    Of the rarest shingles' hashes 40 bits are kept, in planes: equal ones stay equal, which is all that counts.
    """
    common, uses = common_shingles(docs, words)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t or "", words) for t in batch["text"]]
            sums = [(int(s.sum()), int(mixed(s.view(np.uint64)).view(np.int64).sum())) for s in sets]
            yield pd.DataFrame(
                {
                    "id": batch["id"],
                    "n_shingles": [len(s) for s in sets],
                    "x": [x for x, _ in sums],
                    "y": [y for _, y in sums],
                    "rarest": [to_planes(rarest_first(s, common, uses, percent).view(np.uint64) >> np.uint64(24)) for s in sets],
                    "marks": [parity_marks(s) for s in sets],
                }
            )

    return docs.mapInPandas(sketch, "id long, n_shingles long, x long, y long, rarest binary, marks array<long>")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per document (id, text): all its shingle hashes."""

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "hashes": [shingle_set(t or "", words) for t in batch["text"]]})

    return docs.mapInPandas(hashes, "id long, hashes array<long>")


def sizes_allow(n: Column, m: Column, percent: int) -> Column:
    """Whether sets of these sizes can be this similar at all."""
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def dealt_shingles(firsts: DataFrame, parts: int) -> DataFrame:
    """The rarest shingles of the documents (id, n, rarest), dealt into ``parts`` (a power of 2) by their hash.

    A row (part, keys, ids, sizes) holds those of thousands of documents, as planes: a third of
    the bytes of a row each.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            keys = [from_planes(raw, np.uint64) for raw in batch["rarest"]]
            lengths, keys = [len(k) for k in keys], np.concatenate(keys)
            part = (keys & np.uint64(parts - 1)).astype(np.int64)
            keys = (keys >> np.uint64(parts.bit_length() - 1)).astype(np.uint32)
            order = np.lexsort((keys, part))
            ids = np.repeat(batch["id"].to_numpy(np.int64), lengths)[order]
            sizes = np.repeat(batch["n"].to_numpy(np.int32), lengths)[order]
            cuts = np.searchsorted(part[order], np.arange(1, parts))
            columns = {"keys": keys[order], "ids": ids, "sizes": sizes}
            rows = {name: [to_planes(v) for v in np.split(values, cuts)] for name, values in columns.items()}
            yield pd.DataFrame({"part": np.arange(parts), **rows})

    return firsts.select("id", "n", "rarest").mapInPandas(deal, "part long, keys binary, ids binary, sizes binary")


def met_documents(firsts: DataFrame, percent: int) -> DataFrame:
    """Documents (id, n, rarest) that share rare shingles, in two kinds of rows.

    Documents of a list of up to ``SHORT_LIST`` are paired. Near copies meet in most parts, so
    the pairs a < b are dealt by their hash into slots (slot, a, b, times), as planes; they share
    ``times`` shingles of one part. Of longer lists, each document is named in a row (key, id, rows)
    with the list's key and length.
    """
    total = firsts.agg(F.sum(F.floor(F.col("n") * (100 - percent) / 100) + meetings(percent))).first()[0] or 0
    parts = 1 << math.ceil(math.log2(max(8, total / PART)))
    slots = parts // 8

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        keys, ids, sizes = (
            np.concatenate([from_planes(raw, kind) for raw in rows[name]])
            for name, kind in (("keys", np.uint32), ("ids", np.int64), ("sizes", np.int32))
        )
        order = np.argsort(keys, kind="stable")
        counts = np.unique(keys, return_counts=True)[1]
        length = np.repeat(counts, counts)
        long, short = order[length > SHORT_LIST], order[(length > 1) & (length <= SHORT_LIST)]
        lists = pd.DataFrame({"key": keys[long].astype(np.int64) + (int(rows["part"].iloc[0]) << 32), "id": ids[long], "rows": length[length > SHORT_LIST]})

        keys, sizes = keys[short], sizes[short]
        names, at = np.unique(ids[short], return_inverse=True)
        pairs = [np.zeros(0, dtype=np.int64)]
        for step in range(1, SHORT_LIST):
            i = np.flatnonzero(keys[step:] == keys[:-step])
            if not len(i):
                break
            j = i + step
            close = np.minimum(sizes[i], sizes[j]).astype(np.int64) * 100 >= np.maximum(sizes[i], sizes[j]).astype(np.int64) * percent
            i, j = at[i[close]], at[j[close]]
            pairs.append((np.minimum(i, j) * len(names) + np.maximum(i, j))[i != j])
        pairs, times = np.unique(np.concatenate(pairs), return_counts=True)
        i, j = np.divmod(pairs, max(1, len(names)))
        slot = (mixed(names[i].view(np.uint64) * np.uint64(BASE) + names[j].view(np.uint64)) % np.uint64(slots)).astype(np.int64)
        order = np.argsort(slot, kind="stable")
        cuts = np.searchsorted(slot[order], np.arange(1, slots))
        columns = {"a": names[i], "b": names[j], "times": times.astype(np.int32)}
        found = {name: [to_planes(v) for v in np.split(values[order], cuts)] for name, values in columns.items()}
        found = pd.DataFrame({"slot": np.arange(slots), **found})
        return pd.concat([lists.astype("Int64"), found.astype({"slot": "Int64"})]).reindex(columns=["key", "id", "rows", "slot", "a", "b", "times"])

    met = dealt_shingles(firsts, parts).groupBy("part")
    return met.applyInPandas(meet, "key long, id long, rows long, slot long, a binary, b binary, times binary")


def frequent_pairs(met: DataFrame, least: int) -> DataFrame:
    """The pairs (a, b) of ``met_documents`` that share ``least`` shingles or more in all."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        a, b, times = (
            np.concatenate([from_planes(raw, kind) for raw in rows[name]])
            for name, kind in (("a", np.int64), ("b", np.int64), ("times", np.int32))
        )
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[: len(a)])
        enough = first[np.add.reduceat(times[order], first) >= least] if len(first) else first
        return pd.DataFrame({"a": a[enough], "b": b[enough]})

    return met.filter(F.col("slot").isNotNull()).select("slot", "a", "b", "times").groupBy("slot").applyInPandas(add, "a long, b long")


def different_lists(met: DataFrame) -> DataFrame:
    """The long lists (key, id, rows) among ``met_documents``; of those with the same documents, only one."""
    long = met.filter(F.col("key").isNotNull()).select("key", "id", "rows")
    code = F.xxhash64("id")
    members = long.groupBy("key", "rows").agg(
        F.min("id").alias("least"),
        F.sum(code.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.sum(F.shiftrightunsigned(code, 32)).alias("high"),
    )
    different = members.groupBy("rows", "least", "low", "high").agg(F.min("key").alias("key")).select("key")
    return stored(long.join(different, "key", "left_semi"), "long-lists")


def pairs_to_compare(met: DataFrame, long: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share enough rare shingles of short lists, and those with central documents of long ones.

    The central documents are in the most and longest lists: those closest to what the lists
    have in common. They link most of a group of thousands of near copies at once.
    """
    pairs = frequent_pairs(met, meetings(percent))
    long = long.join(long.groupBy("id").agg(F.sum("rows").alias("fame")), "id")
    central = F.max(F.struct("fame", (-F.col("id")).alias("id")))
    centres = long.groupBy("key", F.pmod(F.xxhash64("id"), F.lit(CENTRES)).alias("part")).agg(central.alias("c"))
    spokes = long.join(centres.select("key", (-F.col("c.id")).alias("b")), "key").filter(F.col("id") != F.col("b"))
    return pairs.unionByName(spokes.select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b"))).distinct()


def named_in(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents (id, ...) that occur in the pairs (a, b)."""
    wanted = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    return docs.join(broadcast_up_to(wanted, BROADCAST_ROWS), "id", "left_semi")


def folded(marks: pd.Series, length: int) -> np.ndarray:
    """Parity marks as rows of ``length`` numbers: those that the same sets have with fewer classes."""
    return np.stack([np.bitwise_xor.reduce(m.reshape(-1, length), axis=0) for m in marks]).view(np.uint64)


def possible(pairs: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """Drop the pairs (a, b) whose sizes or parity marks show that the sets differ too much."""
    pairs = stored(pairs, "met-pairs")
    firsts = named_in(pairs, firsts)
    a = firsts.select(F.col("id").alias("a"), F.col("n"), F.col("marks").alias("s"))
    b = firsts.select(F.col("id").alias("b"), F.col("n").alias("m"), F.col("marks").alias("t"))

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length = np.minimum(batch["s"].str.len(), batch["t"].str.len())
            for size, rows in batch.groupby(length):
                apart = np.bitwise_count(folded(rows["s"], size) ^ folded(rows["t"], size)).sum(axis=1, dtype=np.int64)
                yield rows.loc[apart * (100 + percent) <= (rows["n"] + rows["m"]) * (100 - percent), ["a", "b"]]

    both = pairs.join(a, "a").join(b, "b").filter(sizes_allow(F.col("n"), F.col("m"), percent))
    return both.select("a", "b", "n", "m", "s", "t").mapInPandas(near, "a long, b long")


def pairs_left_open(long: DataFrame, firsts: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """The possible pairs (a, b) of long lists (key, id) that may still join two components.

    ``firsts`` holds (id, n, marks) and ``found`` (node, component). Links inside the largest
    component of a list change nothing any more. Every other document of the list is
    compared with the whole list, in blocks of about ``BLOCK`` by ``BLOCK``.
    """
    placed = long.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("rows"))
    lists = sizes.groupBy("key").agg(F.max(F.struct("rows", "component")).alias("main"), F.sum("rows").alias("rows"))
    lists = lists.filter(F.col("rows") > F.col("main.rows")).select(
        "key",
        F.col("main.component").alias("main"),
        F.ceil((F.col("rows") - F.col("main.rows")) / BLOCK).cast("int").alias("outer"),
        F.ceil(F.col("rows") / BLOCK).cast("int").alias("whole"),
    )
    open_ = placed.join(lists, "key")

    def dealt(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    outside = open_.filter(F.col("component") != F.col("main"))
    outside = outside.select("key", "id", "component", F.lit(True).alias("outside"), dealt("outer").alias("i"), every("whole").alias("j"))
    members = open_.select("key", "id", "component", F.lit(False).alias("outside"), every("outer").alias("i"), dealt("whole").alias("j"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        left, right = block[block["outside"]], block[~block["outside"]]
        pairs = [np.zeros((2, 0), dtype=np.int64)]
        for (own_size, own), (size, others) in product(*(side.groupby(side["marks"].str.len()) for side in (left, right))):
            length = min(own_size, size)
            marks, sizes = folded(others["marks"], length), others["n"].to_numpy()
            ids, components = others["id"].to_numpy(), others["component"].to_numpy()
            for row, mark in zip(own.itertuples(), folded(own["marks"], length), strict=True):
                apart = np.bitwise_count(marks ^ mark).sum(axis=1, dtype=np.int64)
                near = apart * (100 + percent) <= (sizes + row.n) * (100 - percent)
                near &= np.minimum(sizes, row.n) * 100 >= np.maximum(sizes, row.n) * percent
                found = ids[near & (components != row.component)]
                pairs.append(np.stack([np.minimum(found, row.id), np.maximum(found, row.id)]))
        a, b = np.concatenate(pairs, axis=1)
        return pd.DataFrame({"a": a, "b": b})

    listed = broadcast_up_to(long.select("id").distinct(), BROADCAST_ROWS)
    blocks = outside.unionByName(members).join(firsts.select("id", "n", "marks").join(listed, "id", "left_semi"), "id")
    return blocks.groupBy("key", "i", "j").applyInPandas(compare, "a long, b long").distinct()


def confirmed(likely: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents (id, text) whose full shingle sets are similar enough.

    The texts travel packed: that takes a fraction of the bytes of their shingles' hashes.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [zlib.compress((t or "").encode("utf-8", "replace")) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "text": texts})

    texts = named_in(likely, docs).select("id", "text")
    texts = stored(texts.mapInPandas(packed, "id long, text binary"), "likely-texts")
    pairs = broadcast_up_to(likely, BROADCAST_ROWS)
    first = texts.select(F.col("id").alias("a"), F.col("text").alias("s")).join(pairs, "a")
    both = first.join(texts.select(F.col("id").alias("b"), F.col("text").alias("t")).join(pairs, "b"), ["a", "b"])

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = lru_cache(maxsize=64)(lambda text: shingle_set(zlib.decompress(text).decode(), words))

        def alike(s: np.ndarray, t: np.ndarray) -> bool:
            common = len(np.intersect1d(s, t, assume_unique=True))
            return common * 100 >= (len(s) + len(t) - common) * percent

        for batch in batches:
            near = [alike(hashes(s), hashes(t)) for s, t in zip(batch["s"], batch["t"], strict=True)]
            yield batch.loc[np.array(near, dtype=bool), ["a", "b"]]

    return both.select("a", "b", "s", "t").mapInPandas(similar, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` (in whole percent) or more.

    Returns ``id_col``, n_shingles, component_id (the smallest id reachable over such
    links, itself included) and kept (true for that document). Equal sets are reduced to
    one first. The rarest shingles propose pairs, parity marks drop those that differ too
    much, and the full sets decide. No step can lose a link between two groups.

    In a list of more than ``SHORT_LIST`` related documents, each first meets the central ones.
    Those that this does not join to the list's main component are then compared with the
    whole list, in blocks. That takes time with the square of a family of related texts
    only where its members are no near-duplicates.

    Null, empty and blank texts have no shingles and stay alone; so do rows without an id.
    Rows that share an id are treated as one document, and an empty table gives no rows. A
    long text is hashed by one task.
    """
    percent = round(similarity * 100)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(sketch_texts(source, words, percent), "sketches")
    filled = sketches.filter(F.col("n_shingles") > 0).filter(F.col("id").isNotNull())
    same = ["n_shingles", "x", "y"]
    classes = filled.groupBy(*same).agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    copies = stored(filled.select("id", *same).join(classes, same).filter("id != first").select("id", *same, "first"), "copies")
    firsts = filled.join(broadcast_up_to(copies.drop("first"), BROADCAST_ROWS), ["id", *same], "left_anti")
    firsts = firsts.select("id", F.col("n_shingles").alias("n"), "rarest", "marks")

    met = stored(met_documents(firsts, percent), "met-documents")
    long = different_lists(met)
    likely = stored(possible(pairs_to_compare(met, long, percent), firsts, percent), "likely-pairs")
    links = confirmed(likely, source, words, percent)
    if not long.isEmpty():
        found = smallest_reachable(links, "a", "b")
        rest = stored(pairs_left_open(long.select("key", "id"), firsts, found, percent), "open-pairs")
        links = found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(confirmed(rest, source, words, percent))

    found = smallest_reachable(links.unionByName(copies.select(F.col("id").alias("a"), F.col("first").alias("b"))), "a", "b")
    return (
        sketches.join(found.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component_id", F.coalesce("component", "id"))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
