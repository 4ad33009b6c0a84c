"""Operators on small hand-built tables, checked against brute-force Python."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.functions.columns import array_item, composite_key, display_name, fixed_width, midpoint, split_item
from tablewise.functions.text import tokens
from tablewise.functions.vectors import dense_values
from tablewise.operators.combine import replicate_rows, union_to_schema
from tablewise.operators.correlation import average_ranks, join_with_hot_split, pearson_matrix, spearman_matrix
from tablewise.operators.profile import partition_profile, top_k, word_count
from tablewise.operators.roc import binned_auc, exact_auc, exact_roc
from tablewise.operators.running import running_totals
from tablewise.operators.split import keyed_split


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 7, 1])
def test_running_totals_match_cumulative_sums(spark, rows_per_bucket):
    rnd = random.Random(rows_per_bucket)
    rows = [(g, float(v), rnd.randint(0, 5)) for g, k in (("a", 40), ("b", 40), (None, 3)) for v in rnd.sample(range(-50, 50), k)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    out = running_totals(df, "v", ["w"], partition_cols=["g"], descending=True, rows_per_bucket=rows_per_bucket).collect()
    assert len(out) == len(rows)
    for r in out:
        same = [w for g, v, w in rows if g == r["g"]]
        assert r["total_w"] == sum(same)
        assert r["cum_w"] == sum(w for g, v, w in rows if g == r["g"] and v >= r["v"])


def test_running_totals_single_group_ascending(spark):
    df = spark.createDataFrame([(float(i), 1) for i in range(100)], "v double, one int")
    out = {r["v"]: r["cum_one"] for r in running_totals(df, "v", ["one"], rows_per_bucket=9).collect()}
    assert all(out[float(i)] == i + 1 for i in range(100))


def test_exact_auc_and_roc_against_brute_force(spark):
    rnd = random.Random(3)
    rows = [(float(rnd.randint(0, 20)), rnd.randint(0, 1)) for _ in range(300)] + [(None, 1)]
    df = spark.createDataFrame(rows, "s double, y int")
    got = exact_auc(df, "s", "y").collect()[0]
    kept = [(s, y) for s, y in rows if s is not None]
    assert got["positives"] == sum(y for _, y in kept)
    assert math.isclose(got["auc"], brute_auc([s for s, _ in kept], [y for _, y in kept]), rel_tol=1e-12)
    roc = exact_roc(df, "s", "y").collect()
    start = [r for r in roc if r["threshold"] is None]
    assert len(start) == 1 and start[0]["fpr"] == 0.0 and start[0]["tpr"] == 0.0
    pts = sorted((r for r in roc if r["threshold"] is not None), key=lambda r: -r["threshold"])
    assert len(pts) == len({s for s, _ in kept})
    assert all(a["fpr"] <= b["fpr"] and a["tpr"] <= b["tpr"] for a, b in zip(pts, pts[1:]))
    assert pts[-1]["fpr"] == 1.0 and pts[-1]["tpr"] == 1.0
    area = sum((b["fpr"] - a["fpr"]) * (a["tpr"] + b["tpr"]) / 2 for a, b in zip([start[0]] + pts, pts))
    assert math.isclose(area, got["auc"], rel_tol=1e-12)


def test_auc_is_unchanged_by_increasing_transform(spark):
    rnd = random.Random(5)
    rows = [(rnd.random() * 10, rnd.randint(0, 1)) for _ in range(200)]
    df = spark.createDataFrame(rows, "s double, y int")
    a = exact_auc(df, "s", "y").collect()[0]["auc"]
    b = exact_auc(df.withColumn("s", F.exp("s") * 3 + 1), "s", "y").collect()[0]["auc"]
    assert math.isclose(a, b, rel_tol=1e-12)


def test_auc_with_one_class_or_no_rows_is_null(spark):
    one = spark.createDataFrame([(1.0, 1), (2.0, 1)], "s double, y int")
    assert exact_auc(one, "s", "y").collect()[0]["auc"] is None
    roc = exact_roc(one, "s", "y").collect()
    assert all(r["fpr"] is None for r in roc)
    empty = spark.createDataFrame([], "s double, y int")
    r = exact_auc(empty, "s", "y").collect()[0]
    assert (r["positives"], r["negatives"], r["auc"]) == (0, 0, None)


def test_known_answer_roc_from_fixture(spark):
    # Scores of the fitted fixture model: p=0.25 for x=0 (labels 0,0,0,1), 0.75 for x=1 (0,1,1,1).
    rows = [(0.25, 0), (0.25, 0), (0.25, 0), (0.25, 1), (0.75, 0), (0.75, 1), (0.75, 1), (0.75, 1)]
    df = spark.createDataFrame(rows, "s double, y int")
    pts = sorted((r["fpr"], r["tpr"]) for r in exact_roc(df, "s", "y").collect())
    assert pts == [(0.0, 0.0), (0.25, 0.75), (1.0, 1.0)]
    assert exact_auc(df, "s", "y").collect()[0]["auc"] == 0.75


def test_binned_auc_bounds_points_and_stays_close(spark):
    rnd = random.Random(11)
    rows = [(rnd.random(), 1 if rnd.random() < 0.3 else 0) for _ in range(5000)]
    df = spark.createDataFrame(rows, "s double, y int")
    r = binned_auc(df, "s", "y", bins=1000).collect()[0]
    assert r["points"] == 1002
    assert binned_auc(df.where("y = 1"), "s", "y").collect()[0]["auc"] is None
    exact = exact_auc(df, "s", "y").collect()[0]["auc"]
    assert abs(r["auc"] - exact) < 0.02


def test_pearson_matches_numpy_and_handles_constant_column(spark):
    rnd = np.random.default_rng(1)
    x = rnd.normal(size=200)
    y = 2 * x + rnd.normal(size=200)
    rows = [(float(a), float(b), 0.0) for a, b in zip(x, y)] + [(None, 1.0, 0.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    m = {(r["col_a"], r["col_b"]): r["corr"] for r in pearson_matrix(df, ["a", "b", "c"]).collect()}
    assert len(m) == 9
    assert math.isclose(m[("a", "b")], np.corrcoef(x, y)[0, 1], rel_tol=1e-12)
    assert m[("a", "b")] == m[("b", "a")]
    assert m[("c", "c")] == 1.0 and math.isnan(m[("a", "c")]) and math.isnan(m[("c", "b")])


def test_correlation_fixture_vectors(spark):
    # Four 4-dimensional vectors, two of them given in sparse form.
    df = spark.createDataFrame(
        [
            (1, None, (4, [0, 3], [1.0, -2.0])),
            (2, [4.0, 5.0, 0.0, 3.0], None),
            (3, [6.0, 7.0, 0.0, 8.0], None),
            (4, None, (4, [0, 3], [9.0, 1.0])),
        ],
        "id int, dense array<double>, sparse struct<size:int, indices:array<int>, values:array<double>>",
    )
    wide = df.select("id", dense_values("dense", "sparse").alias("v")).select(
        "id", *[F.get("v", i).alias(f"f{i}") for i in range(4)]
    )
    cols = [f"f{i}" for i in range(4)]
    p = {(r["col_a"], r["col_b"]): r["corr"] for r in pearson_matrix(wide, cols).collect()}
    s = {(r["col_a"], r["col_b"]): r["corr"] for r in spearman_matrix(wide, "id", cols).collect()}
    assert math.isclose(p[("f0", "f1")], 2 / math.sqrt(1292), rel_tol=1e-9)
    assert math.isclose(p[("f0", "f3")], 17 / math.sqrt(1802), rel_tol=1e-9)
    assert math.isclose(p[("f1", "f3")], 41 / math.sqrt(2014), rel_tol=1e-9)
    assert math.isclose(s[("f0", "f1")], 0.5 / math.sqrt(22.5), rel_tol=1e-9)
    assert math.isclose(s[("f0", "f3")], 0.4, rel_tol=1e-9)
    assert math.isclose(s[("f1", "f3")], 4.5 / math.sqrt(22.5), rel_tol=1e-9)
    assert math.isnan(p[("f2", "f0")]) and math.isnan(s[("f2", "f3")]) and s[("f2", "f2")] == 1.0


def test_average_ranks_with_a_hot_value(spark):
    # One value holds most rows so it takes the broadcast path; the rest are joined normally.
    vals = [0.0] * 500 + [float(i) for i in range(1, 200)] + [5.0] * 3
    df = spark.createDataFrame(list(enumerate(vals)), "k long, v double")
    got = {r["k"]: r["v"] for r in average_ranks(df, "k", ["v"]).collect()}
    order = sorted(vals)
    avg = {}
    for v in set(vals):
        pos = [i + 1 for i, x in enumerate(order) if x == v]
        avg[v] = sum(pos) / len(pos)
    assert got == {k: avg[v] for k, v in enumerate(vals)}


def test_hot_split_join_equals_plain_join(spark):
    big = spark.createDataFrame([(i, i % 3 if i < 900 else i) for i in range(1000)], "id long, key long")
    counts = big.groupBy("key").agg(F.count(F.lit(1)).alias("n")).withColumn("total", F.lit(1000))
    lookup = counts.withColumn("tag", F.col("key") * 10)
    got = sorted(tuple(r) for r in join_with_hot_split(big, lookup, ["key"], "n", hot_rows=10)
                 .select("id", "key", "tag").collect())
    want = sorted(tuple(r) for r in big.join(lookup, "key").select("id", "key", "tag").collect())
    assert got == want


def test_spearman_is_unchanged_by_increasing_transform(spark):
    rnd = random.Random(2)
    rows = [(i, float(rnd.randint(0, 9)), rnd.random()) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, a double, b double")
    s1 = {(r[0], r[1]): r[2] for r in spearman_matrix(df, "k", ["a", "b"]).collect()}
    t = df.withColumn("a", F.exp("a")).withColumn("b", F.col("b") ** 3)
    s2 = {(r[0], r[1]): r[2] for r in spearman_matrix(t, "k", ["a", "b"]).collect()}
    assert all(math.isclose(s1[k], s2[k], rel_tol=1e-12) for k in s1)


def test_keyed_split_ignores_partitioning_and_keeps_copies_together(spark):
    rows = [(i,) for i in range(2000)] + [(7,), (7,), (1999,)]
    a = keyed_split(spark.createDataFrame(rows, "id long").repartition(1), "id")
    b = keyed_split(spark.createDataFrame(rows, "id long").repartition(13), "id")
    pa = {r["id"]: r["part"] for r in a.collect()}
    pb = {r["id"]: r["part"] for r in b.collect()}
    assert pa == pb
    assert sorted(set(pa.values())) == ["test", "train"]
    share = sum(1 for v in pa.values() if v == "train") / len(pa)
    assert 0.65 < share < 0.75


def test_tokens_split_only_on_ascii_whitespace(spark):
    # U+3000 and no-break space belong to tokens; vertical tab is not a separator either.
    line = "Awesome  awesome,\tfoo　bar  x\x0by\r\n\fz "
    got = spark.createDataFrame([(line,)], "l string").select(tokens("l").alias("t")).collect()[0]["t"]
    assert got == ["Awesome", "awesome,", "foo　bar", " x\x0by", "z"]


def test_word_count_and_top_k(spark):
    df = spark.createDataFrame([("b a b",), ("",), ("c b a",), ("b a b",)], "line string")
    counts = {r["word"]: r["count"] for r in word_count(df, "line").collect()}
    assert counts == {"a": 3, "b": 5, "c": 1}
    top = top_k(word_count(df, "line"), 2, [F.col("count").desc(), F.col("word").asc()]).collect()
    assert [(r["rank"], r["word"]) for r in top] == [(1, "b"), (2, "a")]


def test_scalar_functions(spark):
    df = spark.createDataFrame(
        [("Smith ", "Ann", "1 - Restaurant", [1.0], 1.0, 3.0), (None, "Bo", "Food Stand", None, None, 2.0),
         ("Lee", None, "a - b - c", [2.0, 3.0], 2.0, 1.0)],
        "last string, first string, d string, g array<double>, lo double, hi double",
    )
    out = df.select(
        display_name("last", "first").alias("n"),
        composite_key([F.lit("NC"), F.col("last"), F.lit(5)]).alias("k"),
        split_item("d", " - ", 1).alias("t"),
        array_item("g", 1).alias("y"),
        midpoint("lo", "hi").alias("m"),
        fixed_width("first", 5).alias("w"),
    ).collect()
    assert [r["n"] for r in out] == ["Smith , Ann", None, None]
    assert [r["k"] for r in out] == ["NC_Smith _5", None, "NC_Lee_5"]
    assert [r["t"] for r in out] == ["Restaurant", None, "b"]
    assert [r["y"] for r in out] == [None, None, 3.0]
    assert [r["m"] for r in out] == [2.0, None, 1.5]
    assert [r["w"] for r in out] == ["Ann  ", "Bo   ", None]


def test_replicate_rows_scans_once(spark):
    df = spark.createDataFrame([(1, "x"), (2, None)], "a int, b string")
    out = replicate_rows(df, 61)
    assert out.count() == 122 and out.columns == ["a", "b"]
    assert out.where("a = 2 AND b IS NULL").count() == 61


def test_union_to_schema_casts_before_union(spark):
    from pyspark.sql.types import StringType, StructField, StructType

    target = StructType([StructField("zip", StringType()), StructField("county", StringType())])
    a = spark.createDataFrame([(27505,)], "zip int")
    b = spark.createDataFrame([("27702-3898", "Durham")], "zip string, county string")
    got = sorted(tuple(r) for r in union_to_schema([a, b], target).collect())
    assert got == [("27505", None), ("27702-3898", "Durham")]


def test_partition_profile_counts_rows(spark):
    df = spark.range(1000).repartition(4)
    prof = partition_profile(df).collect()
    assert sum(r["rows"] for r in prof) == 1000 and len(prof) == 4


@pytest.mark.parametrize("n", [0, 1, 5])
def test_top_k_with_few_rows(spark, n):
    df = spark.createDataFrame([(i,) for i in range(n)], "x int")
    out = top_k(df, 3, [F.col("x").desc()]).collect()
    assert [r["rank"] for r in out] == list(range(1, min(n, 3) + 1))
