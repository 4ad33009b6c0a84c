"""Language identification by a string kernel: which languages share a text's character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.common import hash_sample

UNKNOWN = "und"
LETTER = r"\p{L}"
BITS = 16
"""n-grams are hashed to this many bits: a text is the set of the n-grams it contains."""
TRAINING_DOCS = 2000
"""Labelled documents the classifier is fitted on."""
LANDMARKS = 256
RIDGE = 1e-2
BATCH = 64


class Model(NamedTuple):
    """Languages and, per n-gram, the weight it gives each of them."""

    languages: list[str]
    weights: np.ndarray


def ngrams_present(text: str) -> np.ndarray:
    """Hashes of the 1-, 2- and 3-character strings of the lower-cased text, repeats included."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + one[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + one[2:]
    return np.concatenate([one, two * np.uint32(0x27D4EB2F), three * np.uint32(0x165667B1)]) >> np.uint32(32 - BITS)


def presence_rows(texts: list[str]) -> np.ndarray:
    """One row per text: 1 where it has an n-gram, scaled to unit length (the kernel's normalisation)."""
    rows = np.zeros((len(texts), 1 << BITS), dtype=np.float32)
    for row, text in zip(rows, texts):
        row[ngrams_present(text)] = 1
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def unpacked(bits: np.ndarray) -> np.ndarray:
    """Rows of :func:`presence_rows` from their packed bits."""
    rows = np.unpackbits(bits, axis=1).astype(np.float32)
    rows /= np.sqrt(rows.sum(axis=1, keepdims=True))
    return rows


def fit_languages(bits: np.ndarray, languages: np.ndarray) -> Model:
    """Kernel ridge regression, one language against the rest, on Nyström landmarks.

    The kernel of two texts is the normalised number of n-grams both contain, the inner
    product of their rows. A prediction is ``K(text, landmarks) @ coefficients``; as the
    kernel is linear in the text's row, landmarks and coefficients fold into one matrix.
    ``bits`` holds the packed rows; only ``BATCH`` of them and the landmarks are unpacked
    at a time.
    """
    names = sorted(set(languages))
    target = (languages[:, None] == np.array(names)[None, :]).astype(np.float64)
    of_each = [np.flatnonzero(target[:, k])[: max(1, LANDMARKS // len(names))] for k in range(len(names))]
    landmarks = unpacked(bits[np.concatenate(of_each)])
    blocks = [unpacked(bits[at : at + BATCH]) @ landmarks.T for at in range(0, len(bits), BATCH)]
    to_landmarks = np.concatenate(blocks).astype(np.float64)
    between = (landmarks @ landmarks.T).astype(np.float64)
    left = to_landmarks.T @ to_landmarks + RIDGE * between + 1e-6 * np.eye(len(landmarks))
    coefficients = np.linalg.solve(left, to_landmarks.T @ target)
    return Model(names, landmarks.T @ coefficients.astype(np.float32))


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model | None:
    """Fit on a fixed hash sample of at most ``TRAINING_DOCS`` documents with a language and letters.

    The driver receives the packed n-gram sets of the sample (8 KB each), not its texts.
    Returns None if no document can serve.
    """
    chosen = hash_sample(docs.filter(F.col(lang_col).isNotNull()).select(id_col), id_col, TRAINING_DOCS)
    sample = docs.join(F.broadcast(chosen.distinct()), id_col, "left_semi").filter(F.col(text_col).rlike(LETTER))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.iloc[at : at + BATCH]
                bits = np.packbits(presence_rows(list(part["text"])) > 0, axis=1)
                yield pd.DataFrame({"id": part["id"], "lang": part["lang"], "bits": [b.tobytes() for b in bits]})

    rows = sample.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    found = rows.mapInPandas(pack, "id string, lang string, bits binary").toPandas().sort_values(["id", "bits"])
    if found.empty:
        return None
    bits = np.frombuffer(b"".join(found["bits"]), dtype=np.uint8).reshape(len(found), -1)
    return fit_languages(bits, found["lang"].to_numpy(str))


def identify_languages(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to every document, from its whole text.

    Texts that are null or have no letter get ``und`` and score 0, as do all texts if
    there is no model. Existing columns of these two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(model.languages, dtype=object)
        for batch in batches:
            texts = [t or "" for t in batch]
            margins = np.concatenate(
                [presence_rows(texts[at : at + BATCH]) @ model.weights for at in range(0, len(texts), BATCH)]
                or [np.zeros((0, len(names)), dtype=np.float32)]
            )
            best = margins.argmax(axis=1) if len(margins) else []
            yield pd.DataFrame({"lang_pred": names[best], "score": np.clip(margins.max(axis=1, initial=0), 0, 1).astype(float)})

    lettered = F.coalesce(F.col(text_col).rlike(LETTER), F.lit(False))
    found = docs.withColumn("_found", predict(F.col(text_col)))
    return found.withColumns(
        {
            "lang_pred": F.when(lettered, F.col("_found.lang_pred")).otherwise(UNKNOWN),
            "score": F.when(lettered, F.col("_found.score")).otherwise(0.0),
        }
    ).drop("_found")
