"""The corpus operators applied to the tables of a folder, as ``f(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.common import hash_remainder
from tablewise.llm.decontamination import find_passages
from tablewise.llm.hard_negatives import hard_negatives
from tablewise.llm.language import identify_languages, learn_languages
from tablewise.llm.main_text import extract_main_text
from tablewise.llm.near_texts import near_duplicates
from tablewise.llm.near_vectors import near_vectors
from tablewise.llm.packing import pack_batches
from tablewise.llm.phrases import find_phrases
from tablewise.llm.private import replace_private
from tablewise.llm.quality import score_quality
from tablewise.llm.secrets import find_secrets, spans_text
from tablewise.llm.sharding import shard_texts
from tablewise.llm.token_counts import count_tokens
from tablewise.tables import read_table

PSEUDONYM_KEY = "corpus-pseudonyms"
"""Key of the example jobs; give ``replace_private`` a secret one for real data."""


def vocabulary_path() -> str:
    """The vocabulary of the example jobs, ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents"), vocabulary_path())


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items: one row per document, item and place."""
    return find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts of the known shapes, a digest of their places, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        F.sha2(spans_text(F.col("base_spans")), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with personal data replaced, and the number of replacements."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_private(docs, PSEUDONYM_KEY)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4, similarity=0.8)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, and each one's number of links."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.95)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    return shard_texts(read_table(spark, tables_dir, "documents"), shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in token-budget batches of similar length."""
    return pack_batches(token_counts(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = hash_remainder("doc_id", 5) == 0
    model = learn_languages(docs.filter(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out from learning."""
    held_out = hash_remainder("doc_id", 3) == 1
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    scores = score_quality(read_table(spark, tables_dir, "documents"), labels)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page, without menus, adverts and other boilerplate."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every 50th embedding, searched among all rows.

    A seventh of the labels is moved to the next class first: noise that a miner must live with.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, label)


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return find_phrases(read_table(spark, tables_dir, "documents"))
