"""Unpenalised binary logistic regression with MLlib, plus scoring helpers.

MLlib's L-BFGS runs on the executors: each step broadcasts the weights and tree-
aggregates gradients, so only the coefficient vector lives on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Convergence: the tolerance is far below MLlib's default so the fit reaches the
# maximum-likelihood optimum to about 1e-7 in the coefficients.
FIT_TOL = 1e-12
FIT_MAX_ITER = 400


def fit_logistic(
    df: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    tol: float = FIT_TOL,
    max_iter: int = FIT_MAX_ITER,
    penalty: float = 0.0,
    scale: bool = True,
) -> LogisticRegressionModel:
    """Maximum-likelihood fit with intercept (``label`` must be 0.0/1.0).

    ``penalty`` is half the weight of the squared coefficients, of scaled features if
    ``scale``. Raises if the optimiser has not settled after ``max_iter`` steps.
    """
    lr = LogisticRegression(
        featuresCol=features_col,
        labelCol=label_col,
        family="binomial",
        regParam=penalty,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=scale,
        tol=tol,
        maxIter=max_iter,
    )
    model = lr.fit(df)
    if model.hasSummary and model.summary.totalIterations >= max_iter:
        raise RuntimeError(f"the logistic fit did not settle within {max_iter} steps")
    return model


def coefficient_rows(model: LogisticRegressionModel, names: Sequence[str]) -> list[tuple[str, float]]:
    """``[('intercept', b), (name_1, w_1), ...]`` in the original feature units."""
    coefs = model.coefficients.toArray().tolist()
    if len(coefs) != len(names):
        raise ValueError(f"{len(coefs)} coefficients for {len(names)} names")
    return [("intercept", float(model.intercept))] + [(n, float(w)) for n, w in zip(names, coefs)]


def probability_of_positive(probability_col: str = "probability") -> Column:
    """P(label = 1) from MLlib's probability vector."""
    return vector_to_array(F.col(probability_col))[1]


def logistic_probability(intercept: float, weights: Mapping[str, float]) -> Column:
    """``1 / (1 + exp(-(b + sum w_i x_i)))`` as a plain column expression; null if any x_i is null."""
    z: Column = F.lit(float(intercept))
    for name, w in weights.items():
        z = z + F.lit(float(w)) * F.col(name).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def predicted_class(probability: Column, threshold: float = 0.5) -> Column:
    """1 when the probability is above ``threshold``, else 0; null stays null."""
    return F.when(probability.isNull(), F.lit(None).cast("int")).when(
        probability > F.lit(threshold), F.lit(1)
    ).otherwise(F.lit(0))
