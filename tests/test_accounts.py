"""Queries on accounts, premises, counties, authors and words against reference SQL or brute force."""

import datetime as dt

import numpy as np
import pytest
from helpers import assert_same_bag, duck
from pyspark.sql import functions as F

from tablewise.plans import accounts, birth_rates, bookshelf, corpus, measurements, premises, reference, transfers

JOBS = {
    "payee_hourly_inflow": accounts.payee_hourly_inflow,
    "transfer_cash_outs": accounts.transfer_cash_outs,
    "sender_history_features": accounts.sender_history_features,
    "sender_sessions": accounts.sender_sessions,
    "daily_account_balances": accounts.daily_account_balances,
    "premises_survival": premises.premises_survival,
    "review_sample": transfers.review_sample,
    "fraud_subtotals": transfers.fraud_subtotals,
    "premises_changes": premises.premises_changes,
    "birth_rate_trend": birth_rates.birth_rate_trend,
    "author_bibliography": bookshelf.author_bibliography,
    "word_search_index": corpus.word_search_index,
}


@pytest.mark.parametrize("which", ["sf01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    assert_same_bag(JOBS[name](spark, tables), duck(tables), reference.sql_files()[name], abs_=1e-6)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_fraud_rings_are_connected_accounts(spark, request, which):
    tables = request.getfixturevalue(which)
    links = duck(tables).execute("SELECT DISTINCT txn_id, nameOrig, nameDest FROM transfers WHERE isFraud = 1").fetchall()
    ring = {a: a for _, *pair in links for a in pair}
    changed = True
    while changed:
        changed = False
        for _, a, b in links:
            least = min(ring[a], ring[b])
            changed |= ring[a] != least or ring[b] != least
            ring[a] = ring[b] = least
    members, frauds = list(ring.values()), [ring[a] for _, a, _ in links]
    got = {r["account"]: tuple(r)[1:] for r in accounts.fraud_rings(spark, tables).collect()}
    assert got == {a: (r, members.count(r), frauds.count(r)) for a, r in ring.items()}


def test_current_premises_are_the_latest_snapshots(spark, odd):
    rows = duck(odd).execute("SELECT fields.id, record_timestamp, recordid, fields.premise_city, fields.closing_date FROM premises_nested WHERE fields.id IS NOT NULL").fetchall()
    latest = {}
    for premise, *state in rows:
        latest[premise] = max(latest.get(premise, state), state, key=lambda s: s[:2])
    got = {r["datasetId"]: (r["city"], r["dateEnd"] and str(r["dateEnd"])) for r in premises.premises_current(spark, odd).collect()}
    assert got == {premise: (s[2], s[3]) for premise, s in latest.items()}


def test_closure_model_scores_held_out_premises(spark, sf01):
    row = premises.premises_closure_model(spark, sf01).collect()[0]
    usable = premises.premises_current(spark, sf01).dropna(subset=["type", "city", "geoX", "geoY"]).count()
    assert 0.95 * usable <= row["n_train"] + row["n_test"] <= usable and 0.3 < row["auc"] <= 1


def test_release_dates(spark):
    texts = {"1/2/2003": dt.date(2003, 1, 2), "12/31/26": dt.date(2026, 12, 31), "01/05/27": dt.date(1927, 1, 5), "2/30/2000": None, "x": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in df.select("t", bookshelf.release_date(F.col("t"))).collect()} == texts


def test_principal_components_equal_numpy(spark, sf01):
    kept = measurements._kept_wide(spark, sf01, 5).dropna().select(*[f"p{i}" for i in range(5)]).toPandas().to_numpy()
    variances = np.sort(np.linalg.eigvalsh(np.cov(kept.T, bias=True)))[::-1]
    rows = measurements.vector_principal_components(spark, sf01).collect()
    assert len(rows) == 25
    for k in range(5):
        mine = sorted((r["position"], r["loading"], r["share"]) for r in rows if r["component"] == k + 1)
        direction = np.array([x for _, x, _ in mine])
        assert abs(np.var(kept @ direction) - variances[k]) < 1e-6 * variances[0]
        assert abs(mine[0][2] - variances[k] / variances.sum()) < 1e-9 and direction[np.abs(direction).argmax()] > 0
