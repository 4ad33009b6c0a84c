"""Fit a classifier on the training part of any table and score the rest."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from tablewise.operators.encoding import FeatureEncoder, fit_encoder
from tablewise.operators.logistic import coefficient_rows, fit_logistic, probability_of_positive
from tablewise.operators.split import keyed_split


def feature_role(name: str, dtype: DataType, label: str, key: str) -> str:
    """Modelling role of a column from its type: label, key, categorical, numeric, unused."""
    if name == label:
        return "label"
    if name == key:
        return "key"
    if isinstance(dtype, StringType):
        return "categorical"
    return "numeric" if isinstance(dtype, NumericType) else "unused"


def model_input(df: DataFrame, encoder: FeatureEncoder, label: str, codes: bool = True) -> DataFrame:
    """Usable rows with ``features`` (a vector) and ``label`` (0.0 or 1.0) added."""
    return df.where(encoder.usable()).withColumns(
        {"features": array_to_vector(encoder.features(codes)), "label": F.col(label).cast("double")}
    )


@dataclass
class HoldoutModel:
    """A fitted model with the encoder it depends on; without usable training rows there is no model."""

    encoder: FeatureEncoder
    model: LogisticRegressionModel | None
    key: str
    label: str
    fitted_rows: int
    classes: int

    def score(self, df: DataFrame) -> DataFrame:
        """Usable rows with ``probability`` (of label 1) and ``prediction`` added; none without a model."""
        rows = model_input(df, self.encoder, self.label).drop("label")
        if self.model is None:
            none = {"probability": F.lit(None).cast("double"), "prediction": F.lit(None).cast("int")}
            return rows.where(F.lit(False)).withColumns(none)
        out = self.model.transform(rows)
        return out.withColumns(
            {"probability": probability_of_positive("probability"), "prediction": F.col("prediction").cast("int")}
        )

    def score_all(self, df: DataFrame) -> DataFrame:
        """``(key, probability, prediction, label)`` for every row; null scores where the model has none."""
        usable = F.coalesce(self.encoder.usable(), F.lit(False))
        none = [F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("prediction")]
        scored = self.score(df).select(self.key, "probability", "prediction", self.label)
        return scored.unionByName(df.where(~usable).select(self.key, *none, self.label))

    def coefficients(self) -> list[tuple[str, float]]:
        return coefficient_rows(self.model, self.encoder.terms()) if self.model else []


def fit_holdout(
    df: DataFrame, label: str, key: str, leave_out: Sequence[str] = (), penalty: float = 0.0, scale: bool = True
) -> tuple[HoldoutModel, DataFrame]:
    """Fit on the training part of the keyed 70/30 split; return the model and the test rows.

    Every numeric column is a feature and every text column is encoded, except those in
    ``leave_out``: leave out texts that nearly identify a row, such as names. ``key`` must
    identify rows; ``label`` is 0 or 1.
    """
    roles = {f.name: feature_role(f.name, f.dataType, label, key) for f in df.schema if f.name not in leave_out}
    data = keyed_split(df.select(*roles), key)
    train = data.where(F.col("part") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        encoder = fit_encoder(
            train, [c for c, r in roles.items() if r == "categorical"], [c for c, r in roles.items() if r == "numeric"]
        )
        rows = model_input(train, encoder, label).select("features", "label")
        classes = [r["count"] for r in rows.groupBy("label").count().collect()]
        model = fit_logistic(rows, penalty=penalty, scale=scale) if classes else None
    finally:
        train.unpersist()
    return HoldoutModel(encoder, model, key, label, sum(classes), len(classes)), data.where(F.col("part") == "test")
