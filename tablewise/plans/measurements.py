"""Five-dimensional measurement vectors given in dense or sparse form."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.vectors import dense_values
from tablewise.operators.correlation import pearson_matrix, spearman_matrix
from tablewise.plans.reference import pearson_sql, spearman_sql
from tablewise.tables import read_table

DIMENSION = 5

_KEPT_VECTORS = (
    "WITH v AS (SELECT vec_id, CASE WHEN dense IS NOT NULL THEN CAST(dense AS DOUBLE[]) "
    "WHEN sparse IS NOT NULL THEN list_transform(range(sparse.size), lambda p: "
    "coalesce(CAST(sparse.\"values\"[list_position(sparse.indices, p)] AS DOUBLE), 0.0)) END AS vals "
    "FROM feature_vectors) SELECT vec_id, "
    + ", ".join(f"vals[{i + 1}] AS p{i}" for i in range(DIMENSION))
    + " FROM v WHERE vals IS NOT NULL AND len(list_filter(vals, lambda x: isnan(x))) = 0"
)
# Reference SQL for the correlation matrices of the vector positions.
PEARSON_MATRIX_SQL = pearson_sql(_KEPT_VECTORS, [f"p{i}" for i in range(DIMENSION)], list(range(DIMENSION)))
SPEARMAN_MATRIX_SQL = spearman_sql(_KEPT_VECTORS, [f"p{i}" for i in range(DIMENSION)], list(range(DIMENSION)))


def vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(vec_id, values)``: one dense ``array<double>`` per row that has a vector."""
    df = read_table(spark, tables_dir, "feature_vectors")
    return df.select("vec_id", dense_values("dense", "sparse").alias("values")).where(F.col("values").isNotNull())


def vector_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(vec_id, position, value)``: the long form of every vector, NaN kept."""
    return vectors(spark, tables_dir).select(
        "vec_id", F.posexplode("values").alias("position", "value")
    ).select("vec_id", F.col("position").cast("int"), "value")


def _kept_wide(spark: SparkSession, tables_dir: str, dimension: int) -> DataFrame:
    v = vectors(spark, tables_dir).where(~F.exists("values", lambda x: F.isnan(x)))
    return v.select("vec_id", *[F.get("values", i).alias(f"p{i}") for i in range(dimension)])


def pearson_of_positions(spark: SparkSession, tables_dir: str, dimension: int = DIMENSION) -> DataFrame:
    """``(col_a, col_b, corr)`` for positions ``0..dimension-1`` over vectors with no NaN."""
    cols = [f"p{i}" for i in range(dimension)]
    return pearson_matrix(_kept_wide(spark, tables_dir, dimension), cols, list(range(dimension)))


def spearman_of_positions(spark: SparkSession, tables_dir: str, dimension: int = DIMENSION) -> DataFrame:
    """Spearman version of :func:`pearson_of_positions`."""
    cols = [f"p{i}" for i in range(dimension)]
    return spearman_matrix(_kept_wide(spark, tables_dir, dimension), "vec_id", cols, list(range(dimension)))


def vector_principal_components(spark: SparkSession, tables_dir: str, dimension: int = DIMENSION) -> DataFrame:
    """Directions in which the vectors vary most: ``(component, position, loading, share)``.

    One aggregation gives the covariances; only that small matrix reaches the driver. The
    largest loading of a component is positive; ``share`` is its part of the variance.
    """
    cols = [f"p{i}" for i in range(dimension)]
    pairs = [F.covar_pop(a, b) for a in cols for b in cols]
    row = _kept_wide(spark, tables_dir, dimension).dropna(subset=cols).agg(*pairs).first()
    schema = "component int, position int, loading double, share double"
    if row[0] is None:
        return spark.createDataFrame([], schema)
    variances, directions = np.linalg.eigh(np.array(row, dtype=float).reshape(dimension, dimension))
    variances = np.maximum(variances, 0)
    rows = []
    for rank, k in enumerate(np.argsort(-variances, kind="stable"), 1):
        direction = directions[:, k] * np.sign(directions[np.abs(directions[:, k]).argmax(), k])
        share = float(variances[k] / variances.sum()) if variances.sum() else None
        rows += [(rank, i, float(x), share) for i, x in enumerate(direction)]
    return spark.createDataFrame(rows, schema)
