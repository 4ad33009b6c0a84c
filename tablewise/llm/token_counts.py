"""Token counts of whole texts: each distinct pre-token of a task is encoded once, then its pieces are summed per document."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.common import text_or_empty

BLANK = "▁"
STEP = 2_000_000
"""Texts are cut into pre-tokens in steps of about this many characters."""
KNOWN = 1_000_000
"""Pre-tokens that a task remembers before it starts anew."""
PRE_TOKEN = re.compile(" +[^ ]+| +")
"""A word with the blanks before it. No piece of the vocabulary continues past the end of a
word, so the pieces of a text are those of its pre-tokens."""


def check_vocabulary(model: bytes) -> None:
    """Raise if a piece joins the end of a word with a following blank."""
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    for i in range(encoder.get_piece_size()):
        if BLANK in encoder.id_to_piece(i).lstrip(BLANK):
            raise ValueError("the vocabulary has pieces across words: texts cannot be cut at blanks")


def piece_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """Add n_tokens to documents (id, text, n_bytes), leaving out the text.

    Each task keeps the pieces of the pre-tokens it has met, up to ``KNOWN``, so a distinct
    one is encoded once and nothing is shuffled. The pieces are joined to the pre-token
    frequencies of every document and summed. A text starts with the blank that the encoder
    adds, and the vocabulary's blank mark inside a text is a blank.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        known: dict[str, int] = {}
        for batch in batches:
            for _, part in batch.groupby(batch["text"].str.len().cumsum() // STEP):
                texts = [PRE_TOKEN.findall(f" {t}".replace(BLANK, " ")) if t else [] for t in part["text"]]
                places, words = pd.factorize(np.array([*chain.from_iterable(texts)], dtype=object))
                new = [w for w in words if w not in known]
                # The encoder puts one blank in front itself; a lone blank is one piece.
                known.update(zip(new, (max(1, len(i)) for i in encoder.encode([w[1:] for w in new], num_threads=1))))
                pieces = np.array([known[w] for w in words], dtype=np.int64)
                doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
                keys, times = np.unique(doc * max(1, len(words)) + places, return_counts=True)
                doc, places = np.divmod(keys, max(1, len(words)))
                total = np.zeros(len(texts), dtype=np.int64)
                np.add.at(total, doc, times * pieces[places])
                yield pd.DataFrame({"id": part["id"], "n_bytes": part["n_bytes"], "n_tokens": total})
                if len(known) > KNOWN:
                    known.clear()

    return docs.mapInPandas(count, f"id {docs.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")


def count_tokens(
    docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Number of SentencePiece tokens of every whole text, without begin or end tokens.

    Returns ``id_col``, n_bytes (UTF-8), n_tokens and over_limit. Null and empty texts have
    0 of each. Repeated rows are all kept, and an empty table gives no rows. A long text is
    cut at blanks like any other; one without blanks is encoded as a whole.
    ``model_path`` is read once on the driver and travels with the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    check_vocabulary(model)
    text = text_or_empty(text_col)
    sized = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    total = piece_counts(sized, model)
    return total.withColumnRenamed("id", id_col).withColumn("over_limit", F.col("n_tokens") > limit)
