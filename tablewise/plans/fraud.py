"""Fraud classification of mobile-money transfers.

Two variants of one job:

* the **holdout** model (the corrected job): category encoders and a logistic model
  are fitted on the training part and evaluated on the held-out test part, with the
  one-hot transaction type among the features;
* the **in-sample** model (what the original job computes): encoders are fitted on
  the training part, but the model uses only the three amounts, is fitted on the test
  part and is evaluated on those same rows.

Each transaction id counts once (re-delivered copies are identical). The split is the
repeatable md5-keyed 70/30 split of ``tablewise.operators.split``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.encoding import FeatureEncoder, fit_encoder
from tablewise.operators.holdout import HoldoutModel, feature_role, fit_holdout, model_input
from tablewise.operators.logistic import (
    coefficient_rows,
    fit_logistic,
    logistic_probability,
    predicted_class,
    probability_of_positive,
)
from tablewise.operators.roc import (
    auc_by_group,
    auc_from_counts,
    binned_auc_from_counts,
    exact_auc,
    exact_roc,
    roc_from_counts,
    score_class_counts,
)
from tablewise.operators.running import running_totals
from tablewise.operators.split import keyed_split
from tablewise.tables import read_table
from tablewise.workspace import stored

KEY = "txn_id"
LABEL = "isFraud"
CATEGORY = "type"
AMOUNTS = ["amount", "oldbalanceOrg", "newbalanceOrig"]
MODEL_COLUMNS = [KEY, CATEGORY, *AMOUNTS, LABEL]


def distinct_transfers(spark: SparkSession, tables_dir: str, cols: list[str] | None = None) -> DataFrame:
    """One row per transaction id, restricted to ``cols`` (which must include the id).

    Deliveries of one transaction are identical copies, so a plain ``distinct`` over
    the columns gives one row per id. It plans as a hash aggregate that combines
    copies map-side, so a transaction delivered many times is collapsed inside each
    task before anything is shuffled.
    """
    df = read_table(spark, tables_dir, "transfers")
    if cols is not None:
        df = df.select(*cols)
    return df.distinct()


def split_transfers(spark: SparkSession, tables_dir: str, cols: list[str] | None = None) -> DataFrame:
    """Distinct transactions with ``bucket`` and ``part`` of the keyed 70/30 split."""
    return keyed_split(distinct_transfers(spark, tables_dir, cols or MODEL_COLUMNS), KEY)


# --------------------------------------------------------------------------- split


def transfer_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(txn_id, bucket, part)`` for every distinct transaction."""
    ids = read_table(spark, tables_dir, "transfers").select(KEY).distinct()
    return keyed_split(ids, KEY).select(KEY, "bucket", "part")


def fraud_split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(part, rows, frauds)`` for the training and test parts."""
    data = split_transfers(spark, tables_dir, [KEY, LABEL])
    return data.groupBy("part").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).cast("bigint").alias("frauds"),
    )


def fraud_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(type, rows)`` over training rows; each exact text (and null) is its own group."""
    train = split_transfers(spark, tables_dir, [KEY, CATEGORY]).where(F.col("part") == "train")
    return train.groupBy(CATEGORY).agg(F.count(F.lit(1)).alias("rows"))


# --------------------------------------------------------------------------- encoders


def _encoded_test(spark: SparkSession, tables_dir: str) -> tuple[FeatureEncoder, DataFrame]:
    data = split_transfers(spark, tables_dir)
    return fit_encoder(data.where("part = 'train'"), [CATEGORY], AMOUNTS), data.where("part = 'test'")


def type_index_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(type, type_index, training_rows)``: the index each training type text receives."""
    encoder, _ = _encoded_test(spark, tables_dir)
    rows = [(t, float(i), n) for i, (t, n) in enumerate(encoder.categories[CATEGORY])]
    return spark.createDataFrame(rows, "type string, type_index double, training_rows bigint")


def type_string_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(txn_id, type, type_index)`` for test rows whose type was seen in training."""
    encoder, test = _encoded_test(spark, tables_dir)
    return test.select(KEY, CATEGORY, encoder.index(CATEGORY).alias("type_index")).where("type_index is not null")


def type_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(txn_id, type_code)``: k-1 slots, the least frequent training type all zeros."""
    encoder, test = _encoded_test(spark, tables_dir)
    return test.where(encoder.index(CATEGORY).isNotNull()).select(KEY, encoder.code(CATEGORY).alias("type_code"))


def fraud_feature_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(txn_id, features, label)``: amounts then the type code, for usable test rows."""
    encoder, test = _encoded_test(spark, tables_dir)
    return test.where(encoder.usable()).select(
        KEY, encoder.features().alias("features"), F.col(LABEL).cast("double").alias("label")
    )


# --------------------------------------------------------------------------- holdout model


def fit_holdout_model(spark: SparkSession, tables_dir: str) -> tuple[HoldoutModel, DataFrame]:
    """Fit the fraud model on training transfers; return it with the test rows.

    The distinct transfers are stored once for the fit and the scoring.
    """
    data = stored(distinct_transfers(spark, tables_dir, MODEL_COLUMNS), "model-transfers")
    return fit_holdout(data, LABEL, KEY)


def holdout_score_counts(spark: SparkSession, tables_dir: str) -> tuple[HoldoutModel, DataFrame]:
    """The model and ``(score, pos, neg)`` of its held-out probabilities."""
    model, test = fit_holdout_model(spark, tables_dir)
    return model, score_class_counts(model.score(test), "probability", LABEL)


def fraud_alert_threshold(
    spark: SparkSession, tables_dir: str, shares: tuple[str, ...] = ("0.001", "0.005", "0.01", "0.05")
) -> DataFrame:
    """Per share of transfers that may be flagged: the threshold, and the fraud caught at it.

    ``(share, threshold, flagged, frauds, precision, recall)`` on held-out transfers. The
    threshold is the lowest probability at which the flagged rows stay within the share.
    """
    _, counts = holdout_score_counts(spark, tables_dir)
    run = running_totals(counts.withColumn("n", F.col("pos") + F.col("neg")), "score", ["n", "pos"], descending=True)
    allowed = F.explode(F.array(*(F.lit(s).cast("decimal(10,6)") for s in shares))).alias("share")
    fits = F.col("cum_n") <= F.col("share") * F.col("total_n")
    at = F.max(F.when(fits, F.struct("cum_n", "score", "cum_pos"))).alias("at")
    found = run.select("*", allowed).groupBy("share").agg(at, F.max("total_pos").alias("all_frauds"))
    flagged, frauds = (F.coalesce(F.col(f"at.{c}"), F.lit(0)).cast("bigint") for c in ("cum_n", "cum_pos"))
    return found.select(
        F.col("share").cast("double"),
        F.col("at.score").alias("threshold"),
        flagged.alias("flagged"),
        frauds.alias("frauds"),
        F.when(flagged > 0, frauds / flagged).alias("precision"),
        F.when(F.col("all_frauds") > 0, frauds / F.col("all_frauds")).alias("recall"),
    )


def fraud_score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out transfers in ten probability ranges: mean probability against actual fraud rate.

    ``(range_no, rows, frauds, mean_probability, fraud_rate)``; empty ranges have 0 rows.
    """
    model, test = fit_holdout_model(spark, tables_dir)
    range_no = F.least(F.lit(9), F.floor(F.col("probability") * 10)).cast("int")
    found = model.score(test).groupBy(range_no.alias("range_no")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(LABEL) == 1).alias("frauds"),
        F.avg("probability").alias("mean_probability"),
    )
    ranges = spark.range(10).select(F.col("id").cast("int").alias("range_no"))
    return ranges.join(found, "range_no", "left").select(
        "range_no",
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("frauds", F.lit(0)).alias("frauds"),
        "mean_probability",
        (F.col("frauds") / F.col("rows")).alias("fraud_rate"),
    )


def fraud_model_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``(n_train, n_test, auc)``: rows fitted, rows scored, exact holdout AUC."""
    model, counts = holdout_score_counts(spark, tables_dir)
    return auc_from_counts(counts).select(
        F.lit(model.fitted_rows).cast("bigint").alias("n_train"),
        (F.col("positives") + F.col("negatives")).alias("n_test"),
        "auc",
    )


def fraud_holdout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(txn_id, probability, prediction, isFraud)`` for every held-out transaction.

    Rows the model cannot score have null probability and prediction.
    """
    fm, test = fit_holdout_model(spark, tables_dir)
    return fm.score_all(test)


def fraud_holdout_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC ``(threshold, fpr, tpr)`` of held-out probabilities."""
    return roc_from_counts(holdout_score_counts(spark, tables_dir)[1])


def fraud_scores_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out scores per type text: rows, frauds, mean probability and AUC within the type.

    Shows where the model separates the classes beyond telling the types apart: a
    type with one class has a null AUC.
    """
    fm, test = fit_holdout_model(spark, tables_dir)
    scored = fm.score(test).select(CATEGORY, "probability", LABEL).persist()
    try:
        summary = scored.groupBy(CATEGORY).agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).cast("bigint").alias("frauds"),
            F.avg("probability").alias("mean_probability"),
        )
        within = auc_by_group(scored, "probability", LABEL, [CATEGORY]).select(CATEGORY, "auc")
        rows = summary.join(within, CATEGORY, "left").collect()
    finally:
        scored.unpersist()
    return spark.createDataFrame(
        [tuple(r) for r in rows],
        "type string, transactions bigint, frauds bigint, mean_probability double, auc double",
    )


def fraud_model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, coefficient)``: intercept, the three amounts, one per non-baseline type."""
    fm, _ = fit_holdout_model(spark, tables_dir)
    return spark.createDataFrame(fm.coefficients(), "term string, coefficient double")


# --------------------------------------------------------------------------- in-sample model


@dataclass
class InSampleRun:
    """Everything the in-sample job reports."""

    train_rows: int
    fit_rows: int
    model: LogisticRegressionModel | None
    fitted: DataFrame

    def terms(self) -> list[tuple[str, float | None]]:
        if self.model is None:
            return [(name, None) for name in ("intercept", *AMOUNTS)]
        return coefficient_rows(self.model, AMOUNTS)

    def score_counts(self) -> DataFrame:
        """``(score, pos, neg)`` of the model's probabilities on the rows it was fitted on."""
        if self.model is None:
            return score_class_counts(self.fitted.withColumn("probability", F.lit(0.0)), "probability", "label")
        p = probability_of_positive("probability").alias("probability")
        return score_class_counts(self.model.transform(self.fitted).select(p, "label"), "probability", "label")


def run_in_sample(
    spark: SparkSession, tables_dir: str, profile_path: str | None = None, profiled: bool = True
) -> InSampleRun:
    """The original job: encoders on training rows, numeric model fitted on test rows.

    If ``profiled``, the rows per part and type are stored as a table at ``profile_path`` (a
    new shared folder by default). Without rows to fit there is no model.
    """
    data = stored(split_transfers(spark, tables_dir), "model-transfers")
    if profiled:
        stored(data.groupBy("part", CATEGORY).agg(F.count(F.lit(1)).alias("rows")), "type-profile", profile_path)
    train_rows = data.where("part = 'train'").count()
    encoder = fit_encoder(data.where("part = 'train'"), [CATEGORY], AMOUNTS)
    fitted = model_input(data.where("part = 'test'"), encoder, LABEL, codes=False)
    cached = fitted.select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = cached.count()
        return InSampleRun(train_rows, rows, fit_logistic(cached) if rows else None, fitted)
    finally:
        cached.unpersist()


def fraud_model_in_sample(spark: SparkSession, tables_dir: str, profile_path: str | None = None) -> DataFrame:
    """One row: training rows, fitted rows, intercept, three coefficients, in-sample AUC."""
    return in_sample_report(run_in_sample(spark, tables_dir, profile_path))


def in_sample_report(run: InSampleRun) -> DataFrame:
    """The counts, terms and AUC of a run as one row; null terms and AUC without a model."""
    (_, intercept), *coefficients = run.terms()
    names = ["coef_amount", "coef_oldbalanceOrg", "coef_newbalanceOrig"]
    return auc_from_counts(run.score_counts()).select(
        F.lit(run.train_rows).cast("bigint").alias("n_train"),
        F.lit(run.fit_rows).cast("bigint").alias("n_fit"),
        F.lit(intercept).cast("double").alias("intercept"),
        *(F.lit(c).cast("double").alias(name) for name, (_, c) in zip(names, coefficients)),
        "auc",
    )


def fraud_model_lite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same model and result without the profiling step."""
    return in_sample_report(run_in_sample(spark, tables_dir, profiled=False))


def fraud_in_sample_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(txn_id, probability, prediction, isFraud)`` for the rows the in-sample model fits."""
    run = run_in_sample(spark, tables_dir)
    (_, intercept), *coefficients = run.terms()
    p = logistic_probability(intercept, dict(coefficients))
    return run.fitted.select(KEY, p.alias("probability"), predicted_class(p).alias("prediction"), F.col(LABEL))


def fraud_summary_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(points, auc)`` of the binned curve a training summary reports for the in-sample model."""
    return binned_auc_from_counts(run_in_sample(spark, tables_dir).score_counts())


# --------------------------------------------------------------------------- other fits


def fraud_numeric_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(term, coefficient, rows)`` of the amounts-only model over all transactions."""
    data = distinct_transfers(spark, tables_dir, [KEY, *AMOUNTS, LABEL])
    rows = model_input(data, FeatureEncoder(AMOUNTS, {}), LABEL).select("features", "label").persist()
    try:
        model, n = fit_logistic(rows), rows.count()
    finally:
        rows.unpersist()
    return spark.createDataFrame([(t, c, n) for t, c in coefficient_rows(model, AMOUNTS)], "term string, coefficient double, rows bigint")


def transfer_amount_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC of ``amount`` as a fraud score: one point per distinct amount."""
    data = distinct_transfers(spark, tables_dir, [KEY, "amount", LABEL])
    return exact_roc(data, "amount", LABEL)


def transfer_amount_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(positives, negatives, auc)`` of ``amount`` as a fraud score; ties count half."""
    data = distinct_transfers(spark, tables_dir, [KEY, "amount", LABEL])
    return exact_auc(data, "amount", LABEL)


# --------------------------------------------------------------------------- feature roles


def feature_role_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(position, column, role)`` for every transfers column; reads the schema only."""
    schema = read_table(spark, tables_dir, "transfers").schema
    rows = [(i, f.name, feature_role(f.name, f.dataType, LABEL, KEY)) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column string, role string")
