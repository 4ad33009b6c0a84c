"""Round trips, taint and same places against brute force."""

import random
from collections import defaultdict

import numpy as np
import pytest
from helpers import duck

from tablewise.operators.spelling import close_spellings
from tablewise.plans import laundering, places

HOURS_72 = 72 * 3600


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_round_trips_equal_a_path_search(spark, request, which):
    tables = request.getfixturevalue(which)
    sent = defaultdict(list)
    rows = duck(tables).execute("SELECT DISTINCT txn_id, ts, nameOrig, nameDest, amount FROM transfers").fetchall()
    for row in rows:
        sent[row[2]].append(row)
    expected = set()

    def follow(chain):
        first, last = chain[0], chain[-1]
        if len(chain) > 1 and last[3] == first[2]:
            ids = [r[0] for r in chain] + [None] * (4 - len(chain))
            expected.add((*ids, len(chain), first[2], first[1], last[1], first[4], last[4]))
        elif len(chain) < 4 and last[3] not in {r[2] for r in chain}:
            for row in sent[last[3]]:
                if last[1] < row[1] and (row[1] - first[1]).total_seconds() <= HOURS_72:
                    follow([*chain, row])

    for row in rows:
        follow([row])
    got = [tuple(r) for r in laundering.transfer_round_trips(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_round_trips_of_every_length(spark, tmp_path):
    # Payments made up for the test: a ring of four, one of three, a return, and near misses.
    hour = "2026-03-01 {:02d}:00:00"
    rows = [(1, 1, "A", "B"), (2, 2, "B", "C"), (3, 3, "C", "D"), (4, 4, "D", "A"), (5, 5, "C", "A"), (6, 6, "B", "A"), (7, 6, "A", "A"), (8, 1, "B", "A")]
    table = spark.createDataFrame([(t, hour.format(h), a, b, None) for t, h, a, b in rows], "txn_id long, ts string, nameOrig string, nameDest string, amount double")
    table.selectExpr("txn_id", "CAST(ts AS TIMESTAMP_NTZ) ts", "nameOrig", "nameDest", "amount").write.parquet(f"{tmp_path}/transfers.parquet")
    got = {tuple(r)[:5] for r in laundering.transfer_round_trips(spark, str(tmp_path)).collect()}
    assert got == {(1, 2, 3, 4, 4), (1, 2, 5, None, 3), (1, 6, None, None, 2)}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_taint_solves_its_equations(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = duck(tables).execute("SELECT DISTINCT txn_id, nameOrig, nameDest, amount, isFraud FROM transfers WHERE amount > 0").fetchall()
    number = {a: i for i, a in enumerate(sorted({a for r in rows for a in r[1:3]}))}
    source, target = (np.array([number[r[i]] for r in rows]) for i in (1, 2))
    amount, fraud = (np.array([r[i] for r in rows], dtype=float) for i in (3, 4))
    received = np.bincount(target, amount * fraud, len(number))
    honest = amount * (1 - fraud)
    share = 0.5 * honest / np.maximum(np.bincount(source, honest, len(number)), 1e-300)[source]
    taint = received.copy()
    for _ in range(120):
        taint = received + np.bincount(target, share * taint[source], len(number))
    got = {r["account"]: (r["received"], r["taint"]) for r in laundering.account_taint(spark, tables).collect()}
    assert set(got) == {a for a, i in number.items() if taint[i] >= 0.01}
    assert all(np.allclose(v, (received[number[a]], taint[number[a]]), rtol=1e-7, atol=0) for a, v in got.items())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_close_spellings_equal_all_pairs(spark):
    rng = random.Random(8)
    texts = {"".join(rng.choice("abé") for _ in range(rng.randint(0, 9))) for _ in range(150)}
    for text in [*texts][:40]:
        at = rng.randint(0, len(text))
        texts.add(text[:at] + rng.choice(["", "x", "yz"]) + text[at + rng.randint(0, 2) :])
    table = spark.createDataFrame([(len(t) // 20, t) for t in texts], "g int, t string")
    got = {tuple(r) for r in close_spellings(table, "g", "t").collect()}
    expected = {(a, b) for a in texts for b in texts if a < b and edits(a, b) <= 2}
    assert {tuple(sorted(p)) for p in got} == expected


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_same_places_equal_all_pairs(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = duck(tables).execute(
        "SELECT 'Wake_' || OBJECTID, NAME, ADDRESS1, CITY FROM premises_flat UNION ALL"
        " SELECT 'Durham_' || recordid, fields.premise_name, fields.premise_address1, fields.premise_city FROM premises_nested"
    ).fetchall()
    of_digits, place = defaultdict(lambda: defaultdict(list)), {}
    for record, *parts in rows:
        text = "".join(p or "" for p in parts).lower().replace(" ", "")
        of_digits["".join(c for c in text if c in "0123456789")][text].append(record)
    for texts in of_digits.values():
        groups = []
        for text, records in texts.items():
            near = [g for g in groups if any(abs(len(t) - len(text)) <= 2 and edits(t, text) <= 2 for t in g)]
            groups = [g for g in groups if g not in near] + [{text: records, **{t: r for g in near for t, r in g.items()}}]
        for group in groups:
            records = [r for rs in group.values() for r in rs]
            place |= {r: (min(records), len(records), len(group)) for r in records}
    got = {r["record"]: tuple(r)[1:] for r in places.premises_same_place(spark, tables).collect()}
    assert got == place


@pytest.mark.parametrize("in_place", [0, 1_000])
def test_taint_settles_with_few_tables_written(spark, monkeypatch, tmp_path, in_place):
    rows = [(1, "x", "a", 1e9, 1), (2, "a", "b", 10.0, 0), (3, "b", "a", 5.0, 0), (4, "b", "c", 5.0, 0)]
    spark.createDataFrame(rows, "txn_id long, nameOrig string, nameDest string, amount double, isFraud int").write.parquet(f"{tmp_path}/transfers.parquet")
    written = []
    write = laundering.stored
    monkeypatch.setattr(laundering, "stored", lambda df, label: written.append(label) or write(df, label))
    monkeypatch.setattr(laundering, "IN_PLACE", in_place)
    got = {r["account"]: r["taint"] / 1e9 for r in laundering.account_taint(spark, str(tmp_path)).collect()}
    assert got == {"a": pytest.approx(8 / 7, rel=1e-8), "b": pytest.approx(4 / 7, rel=1e-8), "c": pytest.approx(1 / 7, rel=1e-8)}
    assert len(written) < 20
