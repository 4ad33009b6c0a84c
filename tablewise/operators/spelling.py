"""Pairs of texts that differ by one or two edits, found without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2
PIECES = EDITS + 1


def pieces(length: Column) -> Column:
    """Start (from 1) and length of each of the ``PIECES`` nearly equal pieces of a text of this length."""

    def piece(i: Column) -> Column:
        start = F.floor(i * length / PIECES)
        return F.struct(i.alias("piece"), (start + 1).cast("int").alias("start"), (F.floor((i + 1) * length / PIECES) - start).cast("int").alias("size"))

    return F.transform(F.array(*map(F.lit, range(PIECES))), piece)


def close_spellings(texts: DataFrame, group: str, text: str) -> DataFrame:
    """Pairs (a, b) of distinct texts of equal ``group`` that at most ``EDITS`` edits turn into each other.

    Of three pieces of the shorter text, two edits leave one as it is, moved by at most two
    characters. So each text is listed under its pieces, and each looks up its own parts at
    those places for every length up to its own. That finds every pair, and only texts that
    share a piece are compared.
    """
    known = texts.select(F.col(group).alias("g"), F.col(text).alias("s")).distinct().withColumn("n", F.char_length("s"))
    listed = known.select("g", F.col("s").alias("a"), "n", F.explode(pieces(F.col("n"))).alias("p"))
    listed = listed.select("g", "a", "n", "p.piece", F.substr("a", F.col("p.start"), F.col("p.size")).alias("part"))
    shorter = F.explode(F.sequence(F.greatest(F.col("n") - EDITS, F.lit(0)), F.col("n")))
    looked_up = known.select("g", F.col("s").alias("b"), shorter.alias("n"))
    looked_up = looked_up.select("g", "b", "n", F.explode(pieces(F.col("n"))).alias("p"))
    looked_up = looked_up.select("g", "b", "n", "p", F.explode(F.sequence(F.lit(-EDITS), F.lit(EDITS))).alias("moved")).where("p.start + moved > 0")
    looked_up = looked_up.select("g", "b", "n", "p.piece", F.substr("b", F.col("p.start") + F.col("moved"), F.col("p.size")).alias("part"))
    near = F.levenshtein("a", "b", EDITS) >= 0  # -1 beyond the limit
    return listed.join(looked_up.distinct(), ["g", "n", "piece", "part"]).where("a <> b").select("a", "b").distinct().where(near)


def one_edit_apart(left: DataFrame, right: DataFrame, text: str) -> DataFrame:
    """Pairs (a, b) of texts of two tables that one inserted, deleted or replaced character turns into each other.

    Two such texts become equal when each loses at most one character. So every text is
    listed under itself and under itself without each of its characters, as hashes.
    """

    def listed(df: DataFrame, name: str) -> DataFrame:
        t = F.col(text)
        places = F.sequence(F.lit(0), F.char_length(t))  # 0 leaves the text as it is
        without = F.transform(
            places, lambda i: F.xxhash64(F.when(i == 0, t).otherwise(F.concat(F.substr(t, F.lit(1), F.greatest(i - 1, F.lit(0))), F.substr(t, i + 1))))
        )
        return df.select(t.alias(name), F.explode(F.array_distinct(without)).alias("key"))

    pairs = listed(left, "a").join(listed(right, "b"), "key").select("a", "b").distinct()
    return pairs.where(F.levenshtein("a", "b", 1) == 1)
