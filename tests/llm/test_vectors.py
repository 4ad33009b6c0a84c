"""Embedding duplicates and connected components against brute force."""

import numpy as np

from tablewise.operators.components import smallest_reachable
from tablewise.llm.near_vectors import near_vectors


def components(nodes, links):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(found[a], found[b])
            changed |= found[a] != least or found[b] != least
            found[a] = found[b] = least
    return found


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, k) for k in range(8, 60)] + [(3, 3), (60, 59), (200, 201), (201, 200)]
    nodes = {n for link in links for n in link} - {3}
    expected = components(nodes | {3}, links)
    got = smallest_reachable(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in got} == {n: expected[n] for n in nodes}
    assert len(got) == len(nodes)


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    rows = np.concatenate([centres[:1] + 0.03 * rng.standard_normal((300, 16)), centres, centres[5:9] * 3, centres[:20] + 0.07 * rng.standard_normal((20, 16))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    n = len(rows)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [1e-200] * 3]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(rows.tolist() + odd)], "vec_id long, embedding array<double>, n_links int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors(table).collect()}
    expected = components(range(n), zip(*map(list, np.nonzero(close))))
    assert got == {i: (int(close[i].sum()), expected[i], expected[i] == i) for i in range(n)} | {
        i: (0, i, True) for i in range(n, n + len(odd))
    }
    assert near_vectors(table.limit(0)).count() == 0


def test_close_pairs_in_a_crowded_region_are_found(spark):
    rng = np.random.default_rng(9)
    def unit(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    centre = unit(rng.standard_normal((1, 64)))

    def beside(base, cosine):
        away = rng.standard_normal(base.shape)
        away = unit(away - (away * base).sum(axis=1, keepdims=True) * base)
        return cosine * base + np.sqrt(1 - cosine**2) * away

    crowd = beside(np.repeat(centre, 8000, axis=0), np.sqrt(0.9))  # cosine 0.9 to each other, on average
    rows = np.concatenate([unit(rng.standard_normal((4000, 64))), crowd, beside(crowd[:200], 0.9505)])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    component = {r["vec_id"]: r["component_id"] for r in near_vectors(table).collect()}
    assert sum(component[4000 + k] == component[12000 + k] for k in range(200)) >= 190
