"""Phrases whose words keep together, counted without loss in mergeable quotient filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.llm.common import from_planes, number_rows, to_planes
from tablewise.workspace import stored

BLOCK = 4_000_000
"""Texts are read in blocks of about this many characters."""
PART = 4_000_000
"""Counters of all filters that one merging task takes, on average."""
END = b"\xff"
"""Marks the end of a piece of text; no UTF-8 text holds this byte."""
TABLE = bytearray(range(256))
TABLE[65:91] = range(97, 123)
TABLE[9] = 32
for mark in b".,;:!?\n\x0b\x0c\r":
    TABLE[mark] = END[0]
"""Byte table that lower-cases A to Z, turns tabs into blanks and separators into ``END``."""
FACTORS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)
OTHER = "und"
"""Language of the documents that name none."""


def word_blocks(docs: DataFrame) -> DataFrame:
    """Cut texts (lang, text) into blocks of one language with a word list of their own.

    Each block holds its distinct words, how often each occurs, and the text as places in
    that list (int32 in planes, from 1), where 0 ends a piece.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            length = batch["text"].str.len()
            for (lang, _), part in batch.groupby(["lang", length.groupby(batch["lang"]).cumsum() // BLOCK]):
                raw = "\n".join(part["text"]).encode("utf-8", "replace").translate(TABLE)
                tokens = [END, *raw.replace(END, b" \xff ").split()]
                places, words = pd.factorize(np.array(tokens, dtype=object))
                uses = np.bincount(places)
                number += 1
                yield pd.DataFrame(
                    {
                        "block": [number],
                        "lang": [lang],
                        "words": [[w.decode() for w in words[1:]]],
                        "uses": [uses[1:]],
                        "places": [to_planes(places.astype(np.int32))],
                    }
                )

    return docs.mapInPandas(cut, "block long, lang string, words array<string>, uses array<long>, places binary")


def permuted(high: np.ndarray, low: np.ndarray, bits: int, back: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Spread packed phrases (``bits`` high and ``2 * bits`` low bits) evenly, or undo it.

    Each round changes one half by a hash of the other, which can be undone, so different
    phrases stay different: the high half is the quotient, the low half the full remainder.
    """
    widths = (np.uint64(2**bits - 1), np.uint64(2 ** (2 * bits) - 1))
    rounds = list(enumerate(FACTORS))
    for i, factor in reversed(rounds) if back else rounds:
        source, target = (high, low) if i % 2 == 0 else (low, high)
        mixed = (source + np.uint64(1)) * np.uint64(factor)
        mixed ^= mixed >> np.uint64(32)
        mixed = (mixed * np.uint64(FACTORS[i - 1])) >> np.uint64(64 - 2 * bits if i % 2 == 0 else 64 - bits)
        changed = target ^ (mixed & widths[1 - i % 2])
        high, low = (high, changed) if i % 2 == 0 else (changed, low)
    return high, low


def merged(quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One counter per phrase, ordered by quotient and remainder."""
    order = np.lexsort((remainders, quotients))
    quotients, remainders = quotients[order], remainders[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (quotients[1:] != quotients[:-1]) | (remainders[1:] != remainders[:-1])
    first = np.flatnonzero(new)
    return quotients[first], remainders[first], np.add.reduceat(counts[order], first) if len(first) else counts


def packed_filter(quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Sorted counters as bytes: each quotient in use once with the length of its run, then remainders and counts."""
    used, runs = np.unique(quotients, return_counts=True)
    arrays = {"used": used.astype(np.uint32), "runs": runs.astype(np.uint32), "remainders": remainders, "counts": counts.astype(np.int64)}
    return {name: to_planes(values) for name, values in arrays.items()}


def unpacked(filters: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The counters of several filters, one filter after the other."""

    def joined(name: str, kind: type) -> np.ndarray:
        return np.concatenate([from_planes(raw, kind) for raw in filters[name]])

    quotients = np.repeat(joined("used", np.uint32), joined("runs", np.uint32)).astype(np.uint64)
    return quotients, joined("remainders", np.uint64), joined("counts", np.int64)


def phrase_filters(blocks: DataFrame, numbers: DataFrame, bits: int, parts: int) -> DataFrame:
    """Count the phrases of two and three words of every block (block, places) in filters.

    ``numbers`` gives the word ids of a block (of, at, id); phrases with another word are
    left out. A filter is cut into ``parts`` by quotient.
    """

    def count(block: pd.DataFrame, numbers: pd.DataFrame) -> pd.DataFrame:
        places = from_planes(block["places"].iloc[0], np.int32)
        known = np.zeros(int(places.max()) + 1, dtype=np.uint64)
        known[numbers["at"]] = numbers["id"]
        a = np.concatenate([known[places], np.zeros(2, dtype=np.uint64)])
        a, b, c = a[:-2], a[1:-1], a[2:]
        two = (a > 0) & (b > 0)
        three = two & (c > 0)
        high = np.concatenate([a[two], a[three]])
        low = np.concatenate([b[two] << np.uint64(bits), b[three] << np.uint64(bits) | c[three]])
        found = merged(*permuted(high, low, bits), np.ones(len(high), dtype=np.int64))
        edges = np.searchsorted(found[0] * np.uint64(parts) >> np.uint64(bits), np.arange(parts + 1, dtype=np.uint64))
        rows = [{"part": p, **packed_filter(*(x[s:e] for x in found))} for p, (s, e) in enumerate(zip(edges, edges[1:])) if s < e]
        return pd.DataFrame(rows, columns=["part", "used", "runs", "remainders", "counts"])

    both = blocks.groupBy("block").cogroup(numbers.groupBy("of"))
    return both.applyInPandas(count, "part int, used binary, runs binary, remainders binary, counts binary")


def frequent_phrases(filters: DataFrame, bits: int, least: int) -> DataFrame:
    """Merge the filters part by part and unpack the phrases counted ``least`` times or more.

    Returns their word ids w1, w2 and w3 (0 for phrases of two words) and the count f.
    """

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        quotients, remainders, counts = merged(*unpacked(part))
        often = counts >= least
        high, low = permuted(quotients[often], remainders[often], bits, back=True)
        ids = {"w1": high, "w2": low >> np.uint64(bits), "w3": low & np.uint64(2**bits - 1)}
        return pd.DataFrame({name: x.astype(np.int64) for name, x in ids.items()} | {"f": counts[often]})

    return filters.groupBy("part").applyInPandas(merge, "w1 long, w2 long, w3 long, f long")


def cut_at(k: int, left: str, right: str) -> Column:
    """The score of a phrase of count f cut after ``k`` words: floor(1,000,000 * f * f / (left * right)).

    Decimals keep the products exact up to 10 ** 15 occurrences.
    """
    exact = [f"CAST({c} AS DECIMAL(16,0))" for c in ("f", "f", left, right)]
    value = F.expr("({} * {} * 1000000) DIV ({} * {})".format(*exact))
    return F.struct(value.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))


def weakest_cuts(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Add to every phrase (w1, w2, w3, f) its text and language, and its lowest-scoring cut.

    Phrases of two words that a longer one mostly absorbs (half of their uses or more) are dropped.
    """
    for i in (1, 2, 3):
        names = words.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"t{i}"), F.col("f").alias(f"f{i}"), *["lang"][i - 1 :])
        phrases = phrases.join(names, f"w{i}", "left" if i == 3 else "inner")
    phrases = stored(phrases, "phrases")
    two, three = phrases.filter("w3 = 0"), phrases.filter("w3 > 0")
    first, last = (F.struct(F.col(a).alias("w1"), F.col(b).alias("w2")) for a, b in (("w1", "w2"), ("w2", "w3")))
    inside = three.select(F.explode(F.array(first, last)).alias("p"), "f").groupBy("p.w1", "p.w2").agg(F.max("f").alias("longer"))
    kept = two.join(inside, ["w1", "w2"], "left").filter("longer IS NULL OR 100 * longer < 50 * f").withColumn("cut", cut_at(1, "f1", "f2"))
    heads = two.select("w1", "w2", F.col("f").alias("f12"))
    tails = two.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("f").alias("f23"))
    cuts = F.least(cut_at(1, "f1", "f23"), cut_at(2, "f12", "f3"))
    longer = three.join(heads, ["w1", "w2"]).join(tails, ["w2", "w3"]).withColumn("cut", cuts)
    columns = ["lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), F.col("f").alias("a"), "cut.l", "cut.r", "cut.score"]
    return kept.select(columns).unionByName(longer.select(columns))


def find_phrases(
    docs: DataFrame, least: int = 10, keep: int = 2000, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The phrases of two and three words of each language whose words occur together most exclusively.

    Words are separated by blanks and tabs, A to Z count as lower case, and phrases do not
    reach across ``.,;:!?`` or line ends. A phrase occurs ``a`` times, at least ``least``. It
    is cut into the two parts, with ``l`` and ``r`` occurrences, that give the lowest score
    a * a / (l * r) in millionths. Phrases of two words of which one of three words takes half
    are left out. Returns the first ``keep`` phrases by score, then a, then text: lang, rank,
    phrase, a, l, r, n (all words of the language) and score.

    Texts without a language belong to ``und``; null and empty texts hold no words. Repeated
    rows count each time, and an empty table gives no rows. A long text is read as one block.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(OTHER))
    texts = docs.filter(F.octet_length(text_col) > 0).select(lang.alias("lang"), F.col(text_col).alias("text"))
    blocks = stored(word_blocks(texts), "word-blocks")
    listed = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "uses")).alias("place", "w"))
    vocabulary = listed.groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.uses").alias("f"))
    vocabulary = stored(vocabulary, "vocabulary")
    totals = {r["lang"]: r["n"] for r in vocabulary.groupBy("lang").agg(F.sum("f").alias("n")).collect()}
    often = number_rows(vocabulary.filter(F.col("f") >= least).withColumn("all", F.lit(0)), "all", "word", "id")
    words = stored(often.select("lang", "word", "f", (F.col("id") + 1).alias("id")), "frequent-words")

    bits = words.count().bit_length() or 1
    parts = max(1, 2 * sum(totals.values()) // PART)
    numbers = listed.select("block", "lang", (F.col("place") + 1).alias("at"), F.col("w.words").alias("word")).join(words, ["lang", "word"])
    filters = phrase_filters(blocks.select("block", "places"), numbers.select(F.col("block").alias("of"), "at", "id"), bits, parts)
    phrases = frequent_phrases(filters, bits, least)

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest_cuts(phrases, words).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)
    n = F.create_map(*(F.lit(x) for pair in totals.items() for x in pair)) if totals else F.create_map(F.lit(""), F.lit(0))
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", n[F.col("lang")].cast("long").alias("n"), "score")
