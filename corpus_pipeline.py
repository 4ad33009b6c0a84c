"""From raw documents to training batches: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.common import broadcast_up_to
from tablewise.llm.decontamination import find_passages
from tablewise.llm.language import LETTER, UNKNOWN, identify_languages, learn_languages
from tablewise.llm.near_texts import BROADCAST_ROWS, near_duplicates
from tablewise.llm.packing import pack_batches
from tablewise.llm.private import replace_private
from tablewise.llm.queries import PSEUDONYM_KEY, vocabulary_path
from tablewise.llm.token_counts import count_tokens
from tablewise.tables import read_table
from tablewise.workspace import stored


LEAST_SCORE = 0.15
"""Texts in a learned language score higher, even single words; other scripts and random letters score lower."""


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in one of the languages that the labelled documents are written in.

    The language model rejects texts that resemble none of them; null texts and those
    without a letter go too. Without labelled documents there is no model, and the letters
    alone decide. Repeated rows are judged alike, and an empty table stays empty.
    """
    model = learn_languages(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(LETTER))
    found = identify_languages(docs, model)
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of those that share an id.

    Of such rows, the one with the smallest text stays. Null and empty texts are no
    duplicates of each other. An empty table stays empty. The search misses no near-duplicates.
    Texts stay where they are, unless the ids to drop are too many to send to every task.
    """
    repeated = broadcast_up_to(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), BROADCAST_ROWS)
    rest = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    one = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct("text", *rest)).alias("row"))
    single = docs.join(repeated, "doc_id", "left_anti").unionByName(one.select("doc_id", "row.*"))
    dropped = stored(near_duplicates(docs).filter(~F.col("kept")).select("doc_id"), "near-duplicates")
    return single.join(broadcast_up_to(dropped, BROADCAST_ROWS), "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item; null and empty texts contain none.

    Texts stay where they are, unless the ids to drop are too many to send to every task.
    """
    leaks = stored(find_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "benchmark-leaks")
    return docs.join(broadcast_up_to(leaks, BROADCAST_ROWS), "doc_id", "left_anti").select(docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms; n_chars follows the new text. All rows stay."""
    replaced = replace_private(docs, PSEUDONYM_KEY)
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.char_length("text").cast("long"))
    return replaced.select(docs.columns)


def batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document to a token-budget batch of similar length; empty texts have length 0."""
    return pack_batches(count_tokens(docs, vocabulary_path()))


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark leaks", without_benchmark),
    ("private data", without_private_data),
    ("batches", batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the batches."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
