"""Plain-text note lines: word counts, top words and substring filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.text import tokens
from tablewise.operators.profile import filter_contains, top_k, word_count
from tablewise.operators.spelling import one_edit_apart
from tablewise.tables import read_table
from tablewise.workspace import stored


def corpus_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, count)`` over every line of the corpus."""
    return word_count(read_table(spark, tables_dir, "corpus_lines"), "line")


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``(rank, word, count)`` of the ``k`` most frequent tokens (ties by code point)."""
    counts = corpus_word_count(spark, tables_dir)
    ranked = top_k(counts, k, [F.col("count").desc(), F.col("word").asc()])
    return ranked.select(F.col("rank").cast("int"), "word", "count")


def lines_containing(spark: SparkSession, tables_dir: str, needle: str = "awesome") -> DataFrame:
    """``(line_id, line)`` of lines containing ``needle`` (case-sensitive)."""
    lines = read_table(spark, tables_dir, "corpus_lines").select("line_id", "line")
    return filter_contains(lines, "line", needle)


def word_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which file holds which word: ``(word, file_name, occurrences, first_line, weight)``.

    ``weight`` is the occurrences times the logarithm of all files over files with the word.
    """
    lines = read_table(spark, tables_dir, "corpus_lines")
    files = lines.select(F.count_distinct("file_name")).first()[0]
    held = lines.select("file_name", "line_no", F.explode(tokens("line")).alias("word")).groupBy("word", "file_name").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line")
    )
    spread = held.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weight = F.col("occurrences") * F.log(F.lit(float(files)) / F.col("files"))
    return held.join(spread, "word").select("word", "file_name", "occurrences", "first_line", weight.alias("weight"))


def word_suggestions(spark: SparkSession, tables_dir: str, times: int = 100, shortest: int = 5) -> DataFrame:
    """Rare words that are probably misspelt frequent ones: ``(word, occurrences, suggestion, suggestion_occurrences)``.

    Words are runs of letters in lower case. A suggestion is one edit away and at least
    ``times`` as frequent; the most frequent one counts.
    """
    words = F.regexp_extract_all(F.lower("line"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    counts = read_table(spark, tables_dir, "corpus_lines").select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts.where(F.char_length("word") >= shortest), "letter-words")
    frequent = counts.where(F.col("n") >= times)
    rare = counts.where(F.col("n") * times <= (counts.agg(F.max("n")).first()[0] or 0))
    pairs = one_edit_apart(rare.select("word"), frequent.select("word"), "word")
    near = pairs.join(rare.toDF("a", "n"), "a").join(frequent.toDF("b", "m"), "b").where(F.col("m") >= F.col("n") * times)
    best = near.groupBy("a", "n").agg(F.min(F.struct(-F.col("m"), "b")).alias("best"))
    return best.select(
        F.col("a").alias("word"), F.col("n").alias("occurrences"), F.col("best.b").alias("suggestion"), (-F.col("best.col1")).alias("suggestion_occurrences")
    )
