"""Quality scores from compression: which labelled text helps more to compress a document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.common import hash_sample
from tablewise.workspace import stored

DICTIONARY_BYTES = 32_768
LEVEL = 3
PIECE = 4096
DICTIONARY_DOCS = 1500
"""Labelled documents per class that the dictionaries are built from."""
CALIBRATION_DOCS = 20_000
"""Other labelled documents that the scale of the scores is fitted on."""
LONGEST = 65_536
"""Longer documents (bytes) do not serve as dictionary material; all are scored."""


def build_dictionary(texts: list[str]) -> bytes:
    """A zstandard dictionary of what occurs often in the texts."""
    pieces = [raw[i : i + PIECE] for raw in (t.encode() for t in texts) for i in range(0, len(raw), PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to find repeated parts: use it as it is
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def size_difference(docs: DataFrame, good: bytes, bad: bytes, id_col: str, text_col: str, *keep: str) -> DataFrame:
    """(compressed size with the bad dictionary - size with the good one) / text size, per document."""
    kept = [id_col, *keep]

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with_good, with_bad = (
            zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d)) for d in (good, bad)
        )
        for batch in batches:
            raw = [(t or "").encode() for t in batch["_text"]]
            gain = [(len(with_bad.compress(r)) - len(with_good.compress(r))) / (len(r) + 1) for r in raw]
            yield batch[kept].assign(gain=gain)

    rows = docs.select(*kept, F.col(text_col).alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text")
    return rows.mapInPandas(compress, f"{fields}, gain double")


def fit_scale(gains: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve from size difference to probability."""
    x = np.column_stack([gains, np.ones_like(gains)])
    w, ridge = np.zeros(2), np.diag([1e-3, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
        w = w + step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0]), float(w[1])


def score_quality(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """Score every whole text between 0 and 1; higher means label 1 is likelier.

    ``labelled`` holds ``id_col`` and the 0/1 label of the documents to learn from; null
    labels are left out. Learning uses a fixed hash sample: at most ``DICTIONARY_DOCS``
    documents per class for the dictionaries, and ``CALIBRATION_DOCS`` others for the scale.
    Every document is scored. If one class is missing from a sample, the score is the share
    of label 1 among the sampled documents (0.5 without any). Null and empty texts are
    scored as the empty text; repeated rows are all kept.
    """
    label = F.col(label_col).cast("int")
    known = labelled.filter(label.isin(0, 1)).select(id_col, label.alias("_label"))
    half = F.pmod(F.xxhash64(F.col(id_col), F.lit("half")), F.lit(2)) == 0
    samples = [
        hash_sample(known.filter(half & (F.col("_label") == c)), id_col, DICTIONARY_DOCS).withColumn("_use", F.lit("words"))
        for c in (0, 1)
    ]
    samples.append(hash_sample(known.filter(~half), id_col, CALIBRATION_DOCS).withColumn("_use", F.lit("scale")))
    chosen = F.broadcast(samples[0].unionByName(samples[1]).unionByName(samples[2]))
    texts = stored(docs.select(id_col, text_col).join(chosen, id_col), "quality-sample")

    size = F.octet_length(text_col)
    material = texts.filter((F.col("_use") == "words") & (size > 0) & (size <= LONGEST)).orderBy(id_col).collect()
    by_label = [[r[text_col] for r in material if r["_label"] == c] for c in (0, 1)]
    scale = texts.filter(F.col("_use") == "scale")
    if all(by_label):
        bad, good = map(build_dictionary, by_label)
        sample = size_difference(scale, good, bad, id_col, text_col, "_label").toPandas()
        if sample["_label"].nunique() == 2:
            slope, shift = fit_scale(sample["gain"].to_numpy(float), sample["_label"].to_numpy(float))
            return size_difference(docs, good, bad, id_col, text_col).select(
                id_col, (1 / (1 + F.exp(-(F.col("gain") * slope + shift)))).alias("score")
            )
    share = texts.agg(F.avg("_label")).first()[0]
    return docs.select(id_col, F.lit(0.5 if share is None else float(share)).alias("score"))
