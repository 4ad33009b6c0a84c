"""Stored quantile summaries, nearest neighbours and spelling suggestions against brute force."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest
from helpers import duck

from tablewise.operators.nearest import nearest
from tablewise.operators.spelling import one_edit_apart
from tablewise.plans import accounts, corpus, places, transfers


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_quantiles_of_merged_days_stay_within_the_rank_error(spark, request, which):
    tables = request.getfixturevalue(which)
    amounts = defaultdict(list)
    for _, day, amount in duck(tables).execute("SELECT DISTINCT txn_id, ts::DATE, amount FROM transfers WHERE amount IS NOT NULL").fetchall():
        amounts[day].append(amount)
    rows = transfers.amount_quantiles(spark, tables).collect()
    assert len(rows) == 9 * len(amounts)
    for r in rows:
        held = np.array([a for k in range(r["days"]) for a in amounts.get(r["last_day"] - dt.timedelta(days=k), [])])
        assert r["transactions"] == len(held)
        assert (held < r["amount"]).mean() <= r["quantile"] + 0.005 and (held <= r["amount"]).mean() >= r["quantile"] - 0.005


def distances(points):
    """All great-circle distances in km of (latitude, longitude) rows in degrees."""
    lat, lon = np.radians(np.array(points, dtype=float)).T
    half = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(1, half)))


def check_nearest(rows, points, count):
    """``rows`` are (name, rank, neighbour, distance), ``points`` (name, kind, latitude, longitude)."""
    got = defaultdict(dict)
    for name, rank, neighbour, distance in rows:
        got[name][rank] = (neighbour, distance)
    for kind in {p[1] for p in points}:
        group = sorted(p for p in points if p[1] == kind)
        away = distances([p[2:] for p in group])
        place = {p[0]: i for i, p in enumerate(group)}
        for i, (name, *_) in enumerate(group):
            expected = np.sort(np.delete(away[i], i))[:count]
            found = [got[name][k + 1] for k in range(len(expected))]
            assert len(got[name]) == len(expected) and len({n for n, _ in found} - {name}) == len(found)
            assert np.allclose([d for _, d in found], expected, atol=1e-6)
            assert np.allclose([away[i][place[n]] for n, _ in found], expected, atol=1e-6)


def test_nearest_in_crowds_in_empty_areas_and_across_the_date_line(spark):
    rng = np.random.default_rng(3)
    spots = [*rng.normal((36, -79), 0.001, (300, 2)), *rng.uniform((-90, -180), (90, 180), (60, 2)), (0, 179.9999), (0, -179.9999), (89.99, 0), (89.99, 180)]
    spots += [(36.0, -79.0)] * 40
    points = [(f"p{i:03}", "few" if i in (5, 320) else "many", float(a), float(b)) for i, (a, b) in enumerate(spots)]
    rows = [tuple(r) for r in nearest(spark.createDataFrame(points, "name string, kind string, latitude double, longitude double"), 3).collect()]
    check_nearest(rows, points, 3)
    same = {r[0]: r[2] for r in rows if r[1] == 1 and r[0] >= "p364"}
    assert same == {f"p{i}": "p365" if i == 364 else "p364" for i in range(364, 404)}


def test_nearest_premises_equal_all_distances(spark, odd):
    points = duck(odd).execute(
        """SELECT 'Wake_' || OBJECTID, FACILITYTYPE, Y, X FROM premises_flat WHERE NOT isnan(Y) AND NOT isnan(X) AND FACILITYTYPE IS NOT NULL
        UNION ALL SELECT 'Durham_' || f.id, string_split(f.type_description, ' - ')[2] AS kind, f.geolocation[1] AS a, f.geolocation[2] AS b
        FROM (SELECT arg_max(fields, (record_timestamp, recordid)) AS f FROM premises_nested WHERE fields.id IS NOT NULL GROUP BY fields.id)
        WHERE kind IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL"""
    ).fetchall()
    check_nearest([tuple(r) for r in places.premises_nearest(spark, odd).collect()], points, 3)


def test_one_edit_apart_equals_all_pairs(spark):
    texts = ["", "a", "ab", "ba", "abc", "abd", "acb", "bc", "abcd", "xabc", "aab", "aabb", "é", "éa"]

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        long, short = sorted((a, b), key=len, reverse=True)
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in one_edit_apart(df, df, "t").collect()]
    assert len(got) == len(set(got)) and set(got) == {(a, b) for a in texts for b in texts if near(a, b)}


def test_misspelt_words_get_the_frequent_one(spark, tmp_path):
    # Lines made up for the test.
    lines = ["Building, building; windows"] * 100 + ["buildng bilding", "bilding", "window", "wondows", "builders", "wind", None]
    spark.createDataFrame([(t,) for t in lines], "line string").write.parquet(f"{tmp_path}/corpus_lines.parquet")
    got = {tuple(r) for r in corpus.word_suggestions(spark, str(tmp_path)).collect()}
    assert got == {("buildng", 1, "building", 200), ("bilding", 2, "building", 200), ("window", 1, "windows", 100), ("wondows", 1, "windows", 100)}


def test_sessions_run_past_midnight_and_split_after_half_an_hour(spark, tmp_path):
    # Payments made up for the test.
    times = ["01 23:20:00", "01 23:50:00", "02 00:20:00", "02 00:50:00.000001", "02 00:50:00.000001"]
    rows = [(i, f"2026-03-{t}", "A", f"B{i % 2}", None, 0) for i, t in enumerate(times)]
    table = spark.createDataFrame(rows * 2, "txn_id long, ts string, nameOrig string, nameDest string, amount double, isFraud int")
    table.selectExpr("txn_id", "CAST(ts AS TIMESTAMP_NTZ) ts", "nameOrig", "nameDest", "amount", "isFraud").write.parquet(f"{tmp_path}/transfers.parquet")
    got = sorted(tuple(r)[3:] for r in accounts.sender_sessions(spark, str(tmp_path)).collect())
    assert got == [(2, 2, None, 0), (3, 2, None, 0)]
