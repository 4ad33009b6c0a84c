"""Fraud jobs: known answers, maximum-likelihood fits against Newton's method, exact AUCs."""

import math

import numpy as np
import pytest
from helpers import duck
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tablewise.operators.encoding import fit_encoder
from tablewise.operators.holdout import fit_holdout
from tablewise.operators.logistic import fit_logistic
from tablewise.plans import fraud, premises
from tablewise.workspace import new_work_dir

SPLIT = "('0x' || substr(md5('7:' || CAST(txn_id AS VARCHAR)), 1, 8))::BIGINT % 100"


def newton_logistic(x: np.ndarray, y: np.ndarray, iters: int = 50) -> tuple[float, np.ndarray]:
    """Unpenalised logistic regression by Newton's method on standardised columns."""
    mu, sd = x.mean(axis=0), x.std(axis=0)
    z = np.column_stack([np.ones(len(x)), (x - mu) / sd])
    w = np.zeros(z.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-z @ w))
        step = np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]), z.T @ (y - p))
        w += step
        if np.abs(step).max() < 1e-13:
            break
    coef = w[1:] / sd
    return float(w[0] - (coef * mu).sum()), coef


def brute_auc(scores, labels):
    s = np.asarray(scores)
    y = np.asarray(labels)
    pos, neg = s[y == 1], s[y == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_fixture_coefficients(spark):
    rows = [(0.0, 0.0), (0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0), (1.0, 1.0), (1.0, 1.0)]
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(
        spark.createDataFrame(rows, "x double, label double")
    )
    m = fit_logistic(df)
    assert math.isclose(m.coefficients[0], math.log(9), rel_tol=1e-6)
    assert math.isclose(m.intercept, -math.log(3), rel_tol=1e-6)


def test_fixture_category_index_and_one_hot(spark):
    fit = spark.createDataFrame([("b", 1.0), ("b", 1.0), ("c", 1.0), ("a", 1.0), (None, 1.0)], "type string, amount double")
    encoder = fit_encoder(fit, ["type"], ["amount"])
    assert encoder.categories == {"type": [("b", 2), ("a", 1), ("c", 1)]}
    applied = spark.createDataFrame([("a",), ("b",), ("c",), ("z",), (None,)], "type string")
    got = {r[0]: (r[1], r[2]) for r in applied.select("type", encoder.index("type"), encoder.code("type")).collect()}
    assert {t: got[t] for t in "bac"} == {"b": (0.0, [1.0, 0.0]), "a": (1.0, [0.0, 1.0]), "c": (2.0, [0.0, 0.0])}
    assert got["z"][0] is None and got[None][0] is None


@pytest.mark.parametrize("types", [[], ["A"], [f"T{k:02d}" for k in range(30)]], ids=["none", "one", "thirty"])
def test_any_number_of_types(spark, types):
    rows = [(k, types[k % len(types)] if types else None, float(k % 7), 1.0, 2.0 + k % 3, int(k % 5 == 0)) for k in range(600)]
    work = new_work_dir(spark, "types")
    spark.createDataFrame(rows, "txn_id bigint, type string, amount double, oldbalanceOrg double, newbalanceOrig double, isFraud int").write.parquet(f"{work}/transfers.parquet")
    assert fraud.type_index_labels(spark, work).count() == len(types)
    test_rows = fraud.split_transfers(spark, work).where("part = 'test'").count() if types else 0
    assert fraud.type_string_index(spark, work).count() == test_rows
    codes = [r["type_code"] for r in fraud.type_one_hot(spark, work).collect()]
    assert len(codes) == test_rows and all(len(c) == len(types) - 1 for c in codes)
    if types:
        fraud.fraud_model_in_sample(spark, work, f"{work}/profile").collect()
        assert spark.read.parquet(f"{work}/profile").where("part = 'train'").count() == len(types)
        assert fraud.fraud_model_holdout(spark, work).collect()[0]["n_test"] == test_rows


def test_holdout_fit_takes_any_table_with_several_text_columns(spark):
    rows = [(f"k{k}", "xyz"[k % 3], "pq"[k % 2], float(k % 11), f"name {k}", int((k % 3 == 0) != (k % 13 == 0))) for k in range(900)]
    df = spark.createDataFrame(rows, "id string, a string, b string, x double, name string, y int")
    model, test = fit_holdout(df, "y", "id", leave_out=["name"])
    assert len(model.encoder.terms()) == 1 + 2 + 1
    scored = model.score(test).select("probability", "y").collect()
    assert len(scored) == test.count() and brute_auc([r[0] for r in scored], [r[1] for r in scored]) > 0.85


def test_fit_that_does_not_settle_raises(spark):
    rows = [(float(k), float(k % 3 == 0)) for k in range(50)]
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(spark.createDataFrame(rows, "x double, label double"))
    with pytest.raises(RuntimeError, match="settle"):
        fit_logistic(df, max_iter=1)


def test_holdout_model_reaches_the_highest_likelihood(spark, sf01):
    model, _ = fraud.fit_holdout_model(spark, sf01)
    train = model.score(fraud.split_transfers(spark, sf01).where("part = 'train'"))
    rows = train.select("type", *fraud.AMOUNTS, "probability", "isFraud").collect()
    types = {t: {r["isFraud"] for r in rows if r["type"] == t} for t in {r["type"] for r in rows}}
    mixed = sorted(t for t, classes in types.items() if len(classes) == 2)
    # Types with one class add nothing to the highest likelihood; fit the others on their own.
    used = [r for r in rows if r["type"] in mixed]
    x = np.array([[*(r[a] for a in fraud.AMOUNTS), *(float(r["type"] == t) for t in mixed[1:])] for r in used])
    y = np.array([r["isFraud"] for r in used], dtype=float)
    b, w = newton_logistic(x, y)
    z = b + x @ w
    best = (y * z - np.logaddexp(0, z)).sum() / len(rows)
    p = np.array([r["probability"] for r in rows])
    labels = np.array([r["isFraud"] for r in rows])
    assert abs(np.log(np.where(labels == 1, p, 1 - p)).mean() - best) < 1e-6


def test_alert_thresholds_and_calibration_agree_with_the_scores(spark, sf01):
    scores = [r for r in fraud.fraud_holdout_scores(spark, sf01).collect() if r["probability"] is not None]
    frauds = sum(r["isFraud"] for r in scores)
    for r in fraud.fraud_alert_threshold(spark, sf01).collect():
        fitting = [t for t in {s["probability"] for s in scores} if sum(s["probability"] >= t for s in scores) <= r["share"] * len(scores)]
        flagged = [s for s in scores if fitting and s["probability"] >= min(fitting)]
        caught = sum(s["isFraud"] for s in flagged)
        assert (r["flagged"], r["frauds"], r["recall"]) == (len(flagged), caught, caught / frauds)
    rows = sorted(fraud.fraud_score_calibration(spark, sf01).collect())
    assert [r["range_no"] for r in rows] == list(range(10)) and sum(r["rows"] for r in rows) == len(scores)
    for r in rows:
        mine = [s for s in scores if min(9, int(s["probability"] * 10)) == r["range_no"]]
        assert (r["rows"], r["frauds"]) == (len(mine), sum(s["isFraud"] for s in mine))


def _fitted_rows(tables):
    con = duck(tables)
    sql = f"""
    WITH t AS (SELECT DISTINCT txn_id, type, amount, oldbalanceOrg, newbalanceOrig, isFraud FROM transfers),
    b AS (SELECT *, {SPLIT} AS bucket FROM t),
    cats AS (SELECT DISTINCT type FROM b WHERE bucket < 70 AND type IS NOT NULL)
    SELECT amount, oldbalanceOrg, newbalanceOrig, isFraud FROM b JOIN cats USING (type)
    WHERE bucket >= 70 AND amount IS NOT NULL AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL
    """
    a = np.array(con.execute(sql).fetchall(), dtype=float)
    train = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT txn_id FROM transfers) WHERE {SPLIT} < 70").fetchone()[0]
    return a[:, :3], a[:, 3], train


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_in_sample_model_matches_newton(spark, request, which):
    tables = request.getfixturevalue(which)
    x, y, n_train = _fitted_rows(tables)
    b, w = newton_logistic(x, y)
    got = fraud.fraud_model_in_sample(spark, tables).collect()[0]
    assert got["n_train"] == n_train and got["n_fit"] == len(y)
    assert math.isclose(got["intercept"], b, rel_tol=1e-5)
    for name, want in zip(["coef_amount", "coef_oldbalanceOrg", "coef_newbalanceOrig"], w):
        assert math.isclose(got[name], want, rel_tol=1e-4), (name, got[name], want)
    p = 1 / (1 + np.exp(-(b + x @ w)))
    assert math.isclose(got["auc"], brute_auc(p, y), rel_tol=1e-6)
    lite = fraud.fraud_model_lite(spark, tables).collect()[0]
    assert lite == got


def test_numeric_fit_matches_newton(spark, sf01):
    con = duck(sf01)
    a = np.array(
        con.execute(
            "SELECT amount, oldbalanceOrg, newbalanceOrig, isFraud FROM (SELECT DISTINCT * FROM transfers) "
            "WHERE amount IS NOT NULL AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL"
        ).fetchall(),
        dtype=float,
    )
    b, w = newton_logistic(a[:, :3], a[:, 3])
    got = {r["term"]: (r["coefficient"], r["rows"]) for r in fraud.fraud_numeric_fit(spark, sf01).collect()}
    assert all(v[1] == len(a) for v in got.values())
    assert math.isclose(got["intercept"][0], b, rel_tol=1e-5)
    for name, want in zip(fraud.AMOUNTS, w):
        assert math.isclose(got[name][0], want, rel_tol=1e-4)


def test_in_sample_scores_follow_the_model(spark, sf01):
    model = fraud.fraud_model_in_sample(spark, sf01).collect()[0]
    scores = fraud.fraud_in_sample_scores(spark, sf01)
    assert scores.count() == model["n_fit"]
    rows = scores.collect()
    assert all((r["probability"] > 0.5) == (r["prediction"] == 1) for r in rows)
    auc = brute_auc([r["probability"] for r in rows], [r["isFraud"] for r in rows])
    assert math.isclose(auc, model["auc"], rel_tol=1e-9)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_holdout_auc_and_counts(spark, request, which):
    tables = request.getfixturevalue(which)
    got = fraud.fraud_model_holdout(spark, tables).collect()[0]
    every = fraud.fraud_holdout_scores(spark, tables).collect()
    scores = [r for r in every if r["probability"] is not None]
    assert len(scores) == got["n_test"]
    assert all(r["prediction"] is None for r in every if r["probability"] is None)
    auc = brute_auc([r["probability"] for r in scores], [r["isFraud"] for r in scores])
    assert math.isclose(got["auc"], auc, rel_tol=1e-6)
    assert got["auc"] > 0.8
    con = duck(tables)
    used_train = con.execute(
        f"""WITH t AS (SELECT DISTINCT txn_id, type, amount, oldbalanceOrg, newbalanceOrig FROM transfers)
        SELECT count(*) FROM t WHERE {SPLIT} < 70 AND type IS NOT NULL AND amount IS NOT NULL
        AND oldbalanceOrg IS NOT NULL AND newbalanceOrig IS NOT NULL"""
    ).fetchone()[0]
    assert got["n_train"] == used_train
    test_ids = con.execute(f"SELECT count(DISTINCT txn_id) FROM transfers WHERE {SPLIT} >= 70").fetchone()[0]
    assert len(every) == test_ids and len({r["txn_id"] for r in every}) == test_ids
    terms = [r["term"] for r in fraud.fraud_model_coefficients(spark, tables).collect()]
    n_types = con.execute(
        f"SELECT count(DISTINCT type) FROM (SELECT DISTINCT txn_id, type FROM transfers) WHERE {SPLIT} < 70"
    ).fetchone()[0]
    assert terms[:4] == ["intercept", *fraud.AMOUNTS] and len(terms) == 4 + n_types - 1


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_holdout_roc_is_exact_curve(spark, request, which):
    sf01 = request.getfixturevalue(which)
    roc = fraud.fraud_holdout_roc(spark, sf01).collect()
    pts = sorted((r for r in roc if r["threshold"] is not None), key=lambda r: -r["threshold"])
    assert pts[-1]["fpr"] == 1.0 and pts[-1]["tpr"] == 1.0
    assert all(a["fpr"] <= b["fpr"] and a["tpr"] <= b["tpr"] for a, b in zip(pts, pts[1:]))
    auc = fraud.fraud_model_holdout(spark, sf01).collect()[0]["auc"]
    start = (0.0, 0.0)
    area, prev = 0.0, start
    for r in pts:
        area += (r["fpr"] - prev[0]) * (r["tpr"] + prev[1]) / 2
        prev = (r["fpr"], r["tpr"])
    assert math.isclose(area, auc, rel_tol=1e-9)


def test_binned_summary_is_close_to_exact(spark, sf01):
    binned = fraud.fraud_summary_auc_binned(spark, sf01).collect()[0]
    exact = fraud.fraud_model_in_sample(spark, sf01).collect()[0]["auc"]
    assert binned["points"] <= 2002 and abs(binned["auc"] - exact) < 0.02


def test_feature_roles(spark, sf01):
    roles = {r["column"]: r["role"] for r in fraud.feature_role_by_type(spark, sf01).collect()}
    assert roles["isFraud"] == "label" and roles["txn_id"] == "key" and roles["type"] == "categorical"
    assert roles["amount"] == "numeric" and roles["step"] == "numeric" and roles["ts"] == "unused"


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_scores_by_type_agree_with_brute_force(spark, request, which):
    sf01 = request.getfixturevalue(which)
    per = {r["type"]: r for r in fraud.fraud_scores_by_type(spark, sf01).collect()}
    scores = fraud.fit_holdout_model(spark, sf01)
    fm, test = scores
    rows = fm.score(test).select("type", "probability", "isFraud").collect()
    assert sum(r["transactions"] for r in per.values()) == len(rows)
    for t, r in per.items():
        mine = [(x["probability"], x["isFraud"]) for x in rows if x["type"] == t]
        assert r["transactions"] == len(mine) and r["frauds"] == sum(y for _, y in mine)
        assert math.isclose(r["mean_probability"], sum(p for p, _ in mine) / len(mine), rel_tol=1e-9)
        if 0 < r["frauds"] < len(mine):
            assert math.isclose(r["auc"], brute_auc([p for p, _ in mine], [y for _, y in mine]), rel_tol=1e-9)
        else:
            assert r["auc"] is None


def test_models_of_empty_and_one_class_tables(spark, sf01, tmp_path):
    for name in ("transfers", "premises_nested"):
        spark.read.parquet(f"{sf01}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    empty = f"{tmp_path}/none"
    assert [tuple(r) for r in fraud.fraud_model_holdout(spark, empty).collect()] == [(0, 0, None)]
    assert [tuple(r) for r in fraud.fraud_model_lite(spark, empty).collect()] == [(0, 0, None, None, None, None, None)]
    assert [tuple(r) for r in premises.premises_closure_model(spark, empty).collect()] == [(0, 0, None)]
    nested = spark.read.parquet(f"{sf01}/premises_nested.parquet")
    in_training = F.expr("CAST(conv(substr(md5(concat('7:', fields.id)), 1, 8), 16, 10) AS BIGINT) % 100 < 70")
    nested.where(~in_training | F.col("fields.closing_date").isNull()).write.parquet(f"{tmp_path}/open/premises_nested.parquet")
    row = premises.premises_closure_model(spark, f"{tmp_path}/open").first()
    assert row["n_train"] > 0 and row["n_test"] > 0 and row["auc"] is None
