"""Hard negatives and the tile product against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.llm import hard_negatives as mining
from tablewise.llm import queries


@pytest.mark.parametrize("shape", [(1, 1, 1), (65, 64, 200), (130, 131, 257), (300, 66, 129)])
@pytest.mark.parametrize("size", [3, 2**24])
def test_tile_product_is_exact(shape, size):
    rng = np.random.default_rng(2)
    n, k, m = shape
    a, b = rng.integers(-size, size, (n, k)), rng.integers(-size, size, (k, m))
    assert (mining.strassen(a, b) == a @ b).all()


def brute_force(rows, is_anchor, positives=5, negatives=3):
    usable = []
    for i, label, v in rows:
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable.append((i, label, [math.floor(256 * float(x)) for x in v]))
    whole = np.array([v for _, _, v in usable], dtype=object)
    found = set()
    for (i, label, _), products in zip(usable, whole @ whole.T if usable else []):
        if not is_anchor(i):
            continue
        order = sorted((-int(s), j, other) for s, (j, other, _) in zip(products, usable) if j != i)
        for score, j, _ in [o for o in order if o[2] == label][:positives]:
            inside = [o for o in order if o[2] != label and 50 * -score <= 100 * -o[0] <= 95 * -score][:negatives]
            found |= {(i, j, rank + 1, n, -score, -s) for rank, (s, n, _) in enumerate(inside)}
    return found


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_embedding_negatives_equal_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = [
        (r["vec_id"], (r["label"] + 1) % 10 if r["label"] is not None and r["vec_id"] % 7 == 0 else r["label"], r["embedding"])
        for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    ]
    got = [tuple(r) for r in queries.embedding_hard_negatives(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, lambda i: i % 50 == 0)


def test_ties_odd_rows_and_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(mining, "ANCHORS", 7)
    monkeypatch.setattr(mining, "CANDIDATES", 11)
    rng = np.random.default_rng(4)
    rows = [(i, int(i % 3), [float(x) for x in rng.integers(0, 3, 4)]) for i in range(90)]  # few distinct vectors: many ties
    odd = [(90, None, [1.0] * 4), (91, 1, None), (92, 1, [1.0, None, 1.0, 1.0]), (93, 1, [float("nan")] * 4), (94, 2, [float("inf")] * 4)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd + rows[:5]], "vec_id long, label int, embedding array<double>, score int")
    got = {tuple(r) for r in mining.hard_negatives(table, F.col("vec_id") % 2 == 0).collect()}
    assert got == brute_force(rows, lambda i: i % 2 == 0)
    extra = spark.createDataFrame([(95, 1, [2.0] * 3, 0), (96, 1, [], 0), (None, 1, [2.0] * 4, 0)], table.schema)
    assert mining.hard_negatives(table.unionByName(extra), F.col("vec_id") % 2 == 0).count() == len(got)
    assert mining.hard_negatives(table.limit(0), F.lit(True)).collect() == []
