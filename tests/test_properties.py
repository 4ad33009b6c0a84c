"""Property tests on generated inputs (few examples: each one runs Spark jobs)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewise.operators.roc import exact_auc
from tablewise.operators.split import keyed_split

rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-3, 3).map(float)), st.integers(0, 1)),
    min_size=0,
    max_size=40,
)


def brute(pairs):
    kept = [(s, y) for s, y in pairs if s is not None]
    pos = [s for s, y in kept if y == 1]
    neg = [s for s, y in kept if y == 0]
    if not pos or not neg:
        return len(pos), len(neg), None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return len(pos), len(neg), wins / (len(pos) * len(neg))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_exact_auc_equals_pairwise_statistic(spark, pairs):
    df = spark.createDataFrame(pairs, "s double, y int")
    got = exact_auc(df, "s", "y").collect()[0]
    p, n, auc = brute(pairs)
    assert (got["positives"], got["negatives"]) == (p, n)
    assert (got["auc"] is None and auc is None) or math.isclose(got["auc"], auc, rel_tol=1e-12)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 10**12), min_size=1, max_size=50), st.integers(1, 7))
def test_split_is_a_function_of_the_key(spark, ids, partitions):
    df = spark.createDataFrame([(i,) for i in ids], "k long")
    a = {r["k"]: r["part"] for r in keyed_split(df.repartition(partitions), "k").collect()}
    b = {r["k"]: r["part"] for r in keyed_split(df.coalesce(1), "k").collect()}
    assert a == b and set(a) == set(ids)
