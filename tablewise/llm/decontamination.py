"""Benchmark passages inside documents: fingerprints find them, exact similarity confirms them."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.common import broadcast_up_to
from tablewise.workspace import stored

WORDS = 5
"""Words per shingle."""
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS = 4, 16
ANCHORS = 5_000_000
"""Benchmarks with up to this many shingles travel to the documents; larger ones are joined by a shuffle."""
RADIUS = 19
"""Fingerprints up to this many bits apart are compared exactly."""
NEAR = [
    sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)
]
"""Bit changes within one block. Of two fingerprints at most ``RADIUS`` bits apart, some
block differs in at most ``RADIUS // BLOCKS`` bits, so looking up these changes misses none."""


def words_of(text: Column) -> Column:
    """Lower-case words of a text; a leading blank gives an empty first word."""
    return F.split(F.lower(text), r"[\x20\x09-\x0D]+")


def shingle_rows(df: DataFrame, words: str) -> DataFrame:
    """One row per run of ``WORDS`` words of a column of words: columns at (from 1) and shingle."""
    count = F.greatest(F.size(words) - WORDS + 1, F.lit(0))
    runs = F.arrays_zip(*(F.slice(words, F.lit(i + 1), count).alias(f"w{i}") for i in range(WORDS)))
    rows = df.select("*", F.posexplode(runs).alias("_from", "_run"))
    run = F.xxhash64(*(F.col(f"_run.w{i}") for i in range(WORDS)))
    return rows.select(*df.columns, (F.col("_from") + 1).alias("at"), run.alias("shingle"))


def fingerprint(hashes: Column) -> Column:
    """64-bit SimHash: each bit is the majority among the shingles, repeated ones counting repeatedly."""

    def add(print_: Column, b: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda s, h: s + F.getbit(h, b).cast("int"))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), b)
        return F.when(ones * 2 > F.size(hashes), print_.bitwiseOR(bit)).otherwise(print_)

    return F.aggregate(F.sequence(F.lit(0), F.lit(BLOCKS * BLOCK_BITS - 1)), F.lit(0).cast("long"), add)


def blocks_of(print_: Column) -> Column:
    """The fingerprint cut into blocks of ``BLOCK_BITS`` bits."""
    mask = F.lit((1 << BLOCK_BITS) - 1).cast("long")
    return F.array(*(F.shiftrightunsigned(print_, BLOCK_BITS * i).bitwiseAND(mask).cast("int") for i in range(BLOCKS)))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle lists: smaller over larger counts, summed."""
    common = F.aggregate(
        F.array_intersect(a, b),
        F.lit(0),
        lambda s, h: s + F.least(F.size(F.filter(a, lambda x: x == h)), F.size(F.filter(b, lambda x: x == h))),
    )
    return common / (F.size(a) + F.size(b) - common)


def close_prints(windows: DataFrame, items: DataFrame) -> DataFrame:
    """All pairs of a window and an item of one ``length`` whose fingerprints are at most ``RADIUS`` bits apart.

    Every item is listed under its blocks and their near variants; a window looks up its
    own blocks. The index has thousands of rows per item, so it is merged and never held in
    memory. Both tables have the columns ``print`` and ``length``, the words of the item that
    the window was cut for; the others form the pairs.
    """
    index = items.withColumnRenamed("print", "item_print").select("*", F.posexplode(blocks_of(F.col("item_print"))).alias("block", "bits"))
    index = index.withColumn("change", F.explode(F.array(*map(F.lit, NEAR))))
    index = index.withColumn("bits", F.col("bits").bitwiseXOR(F.col("change"))).drop("change")
    looked_up = windows.select("*", F.posexplode(blocks_of(F.col("print"))).alias("block", "bits")).join(index.hint("merge"), ["length", "block", "bits"])
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    return looked_up.filter(near).drop("block", "bits", "print", "item_print").distinct()


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Benchmark items that occur in documents, whole or nearly so.

    Returns one row (``id_col``, ``item_col``, start, similarity) per document, item and
    place: a window of as many words as the item whose weighted shingle similarity to it is
    ``SIMILARITY`` or more; ``start`` counts words from 1. A passage just at that similarity
    is missed in the rare case that its fingerprint is more than ``RADIUS`` bits away. Windows are cut where a document
    and the benchmark share a shingle, as every such passage must; the fingerprints then
    find the items. Null and empty texts, and those of fewer than ``WORDS`` words, match
    nothing. Repeated rows give their matches once, and an item id with several texts stands for
    each of them. Without documents or items there are no rows.
    """
    text, key = F.col(text_col), F.col(item_col)
    item_words = benchmark.filter(text.isNotNull()).select(key.alias("_item"), words_of(F.trim(text)).alias("_words")).distinct()
    item_rows = shingle_rows(item_words.withColumns({"_text": F.xxhash64("_words"), "length": F.size("_words")}), "_words")
    anchors = item_rows.select("shingle", F.col("at").alias("offset"), "length").distinct()
    items = stored(
        item_rows.groupBy("_item", "_text", "length")
        .agg(F.collect_list("shingle").alias("item_shingles"))
        .withColumn("print", fingerprint(F.col("item_shingles"))),
        "benchmark-items",
    )

    cut = docs.filter(text.isNotNull()).select(F.col(id_col).alias("_doc"), words_of(text).alias("_words"))
    start = F.greatest(F.col("at") - F.col("offset") + 1, F.lit(1))
    window = F.array_join(F.slice("_words", start, F.col("length")), " ")
    windows = stored(
        shingle_rows(cut, "_words")
        .join(broadcast_up_to(anchors, ANCHORS), "shingle")
        .select("_doc", start.alias("start"), "length", window.alias("window"))
        .distinct(),
        "benchmark-windows",
    )
    window_rows = shingle_rows(windows.select("window", "length").distinct().withColumn("_words", F.split("window", " ")), "_words")
    texts = stored(
        window_rows.groupBy("window", "length").agg(F.collect_list("shingle").alias("shingles")).withColumn("print", fingerprint(F.col("shingles"))),
        "window-prints",
    )
    pairs = (
        close_prints(texts.select("window", "length", "print"), items.select("_item", "_text", "length", "print"))
        .join(texts.select("window", "length", "shingles"), ["window", "length"])
        .join(items.select("_item", "_text", "item_shingles"), ["_item", "_text"])
        .withColumn("similarity", similarity(F.col("shingles"), F.col("item_shingles")))
        .filter(F.col("similarity") >= SIMILARITY)
    )
    found = windows.join(pairs, ["window", "length"]).groupBy("_doc", "_item", "start").agg(F.max("similarity").alias("similarity"))
    return found.select(F.col("_doc").alias(id_col), F.col("_item").alias(item_col), "start", "similarity")
