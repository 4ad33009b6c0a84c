"""Exact ROC curves and areas, computed from per-score class counts.

Rows are first reduced to one row per distinct score (partial aggregation, so a score
shared by a third of all rows costs nothing extra), then running totals in descending
score order give the true- and false-positive counts at every threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.operators.running import running_totals


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_class_counts(df: DataFrame, score: Column | str, label: Column | str) -> DataFrame:
    """``(score, pos, neg)``: one row per distinct non-null score; label 1 is positive, 0 negative."""
    s, y = _c(score), _c(label)
    return (
        df.select(s.cast("double").alias("score"), y.cast("double").alias("_y"))
        .where(F.col("score").isNotNull())
        .groupBy("score")
        .agg(
            F.sum(F.when(F.col("_y") == 1.0, 1).otherwise(0)).cast("bigint").alias("pos"),
            F.sum(F.when(F.col("_y") == 0.0, 1).otherwise(0)).cast("bigint").alias("neg"),
        )
    )


def _rate(count: Column, total: Column) -> Column:
    return F.when(total > 0, count / total)


def exact_roc(df: DataFrame, score: Column | str, label: Column | str) -> DataFrame:
    """``(threshold, fpr, tpr)``: one point per distinct score plus a start row.

    At threshold ``t`` a row counts as flagged when its score is ``>= t``. The start
    row has a null threshold and both rates 0; a rate is null when its class is absent.
    """
    return roc_from_counts(score_class_counts(df, score, label))


def roc_from_counts(counts: DataFrame) -> DataFrame:
    """:func:`exact_roc` from a ``(score, pos, neg)`` table of :func:`score_class_counts`."""
    run = running_totals(counts, "score", ["pos", "neg"], descending=True)
    points = run.select(
        F.col("score").alias("threshold"),
        _rate(F.col("cum_neg"), F.col("total_neg")).alias("fpr"),
        _rate(F.col("cum_pos"), F.col("total_pos")).alias("tpr"),
    )
    # The class totals ride along on every running-total row; one row carries them.
    totals = run.agg(
        F.coalesce(F.max("total_pos"), F.lit(0)).alias("p"), F.coalesce(F.max("total_neg"), F.lit(0)).alias("n")
    )
    start = totals.select(
        F.lit(None).cast("double").alias("threshold"),
        _rate(F.lit(0.0), F.col("n")).alias("fpr"),
        _rate(F.lit(0.0), F.col("p")).alias("tpr"),
    )
    return points.unionByName(start)


def exact_auc(df: DataFrame, score: Column | str, label: Column | str) -> DataFrame:
    """One row ``(positives, negatives, auc)``; ties count one half; auc null if a class is absent.

    ``auc = sum over scores of neg(s) * (positives above s + pos(s) / 2) / (P * N)``,
    the trapezoid area under the exact curve and the Mann-Whitney statistic.
    """
    return auc_from_counts(score_class_counts(df, score, label))


def auc_from_counts(counts: DataFrame) -> DataFrame:
    """:func:`exact_auc` from a ``(score, pos, neg)`` table of :func:`score_class_counts`."""
    run = running_totals(counts, "score", ["pos", "neg"], descending=True)
    summary = run.agg(
        F.coalesce(F.max("total_pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.max("total_neg"), F.lit(0)).cast("bigint").alias("negatives"),
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("_area"),
    )
    return summary.select(
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_area") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("auc"),
    )


def binned_auc(df: DataFrame, score: Column | str, label: Column | str, bins: int = 1000) -> DataFrame:
    """One row ``(points, auc)`` of the down-sampled ROC curve MLlib's summaries report.

    Distinct scores, in descending order, are merged into consecutive bins of
    ``floor(distinct / bins)`` scores (at least one), which makes fewer than ``2 * bins``
    of them, so ordering the bins in one task is bounded. The curve has one point per bin
    plus (0, 0) and (1, 1); ``auc`` is its trapezoid area, null if a class is absent.
    """
    return binned_auc_from_counts(score_class_counts(df, score, label), bins)


def binned_auc_from_counts(counts: DataFrame, bins: int = 1000) -> DataFrame:
    """:func:`binned_auc` from a ``(score, pos, neg)`` table of :func:`score_class_counts`."""
    counts = counts.withColumn("one", F.lit(1))
    run = running_totals(counts, "score", ["pos", "neg", "one"], descending=True)
    width = F.greatest(F.lit(1), F.floor(F.col("total_one") / F.lit(bins)))
    per_bin = run.groupBy(F.floor((F.col("cum_one") - 1) / width).alias("bin")).agg(
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        F.max("total_pos").alias("p"),
        F.max("total_neg").alias("n"),
    )
    order = Window.orderBy("bin")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = per_bin.select(
        "bin",
        _rate(F.sum("neg").over(upto), F.col("n")).alias("fpr"),
        _rate(F.sum("pos").over(upto), F.col("p")).alias("tpr"),
    )
    prev = curve.select(
        "fpr",
        "tpr",
        F.coalesce(F.lag("fpr").over(order), F.lit(0.0)).alias("fpr0"),
        F.coalesce(F.lag("tpr").over(order), F.lit(0.0)).alias("tpr0"),
    )
    return prev.agg(
        (F.count(F.lit(1)) + F.lit(2)).cast("bigint").alias("points"),
        F.sum((F.col("fpr") - F.col("fpr0")) * (F.col("tpr") + F.col("tpr0")) / 2.0).alias("auc"),
    )


def auc_by_group(df: DataFrame, score: Column | str, label: Column | str, groups: list[str]) -> DataFrame:
    """Exact AUC per group: ``(*groups, positives, negatives, auc)``; groups must be few."""
    s, y = _c(score), _c(label)
    counts = (
        df.select(*groups, s.cast("double").alias("score"), y.cast("double").alias("_y"))
        .where(F.col("score").isNotNull())
        .groupBy(*groups, "score")
        .agg(
            F.sum(F.when(F.col("_y") == 1.0, 1).otherwise(0)).cast("bigint").alias("pos"),
            F.sum(F.when(F.col("_y") == 0.0, 1).otherwise(0)).cast("bigint").alias("neg"),
        )
    )
    run = running_totals(counts, "score", ["pos", "neg"], partition_cols=groups, descending=True)
    per = run.groupBy(*groups).agg(
        F.max("total_pos").cast("bigint").alias("positives"),
        F.max("total_neg").cast("bigint").alias("negatives"),
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("_area"),
    )
    return per.select(
        *groups,
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_area") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("auc"),
    )
