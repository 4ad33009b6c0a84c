"""Profiles of the transfer feed: sizes, fraud rates, hot payees, daily senders, correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.operators.correlation import pearson_matrix, spearman_matrix
from tablewise.operators.profile import top_k
from tablewise.plans.fraud import KEY, LABEL, distinct_transfers
from tablewise.plans.reference import pearson_sql, spearman_sql
from tablewise.tables import read_table
from tablewise.workspace import stored

MONEY_COLUMNS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]

SKETCH_SIZE = 2000
"""Parameter k of the quantile sketches; their rank error is then about 0.0015."""

_COMPLETE_MONEY_ROWS = (
    "SELECT DISTINCT txn_id, " + ", ".join(MONEY_COLUMNS) + " FROM transfers WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in MONEY_COLUMNS)
)
# Reference SQL for the two correlation matrices of the money columns.
TRANSFER_FEATURE_PEARSON_SQL = pearson_sql(_COMPLETE_MONEY_ROWS, MONEY_COLUMNS, MONEY_COLUMNS)
TRANSFER_FEATURE_SPEARMAN_SQL = spearman_sql(_COMPLETE_MONEY_ROWS, MONEY_COLUMNS, MONEY_COLUMNS)


def _frauds() -> F.Column:
    return F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).cast("bigint")


def transfer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: deliveries, distinct transactions, distinct type texts, rows with no type."""
    df = read_table(spark, tables_dir, "transfers")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(KEY).alias("transactions"),
        F.count_distinct("type").alias("distinct_types"),
        F.sum(F.when(F.col("type").isNull(), 1).otherwise(0)).cast("bigint").alias("null_types"),
    )


def fraud_rate_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(type, transactions, frauds, fraud_rate)`` per exact type text (null is a group)."""
    df = distinct_transfers(spark, tables_dir, [KEY, "type", LABEL])
    return df.groupBy("type").agg(F.count(F.lit(1)).alias("transactions"), _frauds().alias("frauds")).withColumn(
        "fraud_rate", F.col("frauds") / F.col("transactions")
    )


def top_payees(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` payees with the most transactions: rank, totals and frauds.

    One merchant may receive a large share of all rows; the per-payee aggregation is
    combined map-side, so that payee is summed inside each task before the shuffle.
    """
    df = distinct_transfers(spark, tables_dir, [KEY, "nameDest", "amount", LABEL])
    per_payee = df.groupBy("nameDest").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("amount_total"),
        _frauds().alias("frauds"),
    )
    return top_k(per_payee, k, [F.col("transactions").desc(), F.col("nameDest").asc()]).select(
        F.col("rank").cast("int"), "nameDest", "transactions", "amount_total", "frauds"
    )


def distinct_senders_daily_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """``(day, senders)``: HyperLogLog++ estimate of distinct sending accounts per day.

    Sketches are merged across tasks, so memory per day is fixed however many rows the
    day holds; ``rsd`` is the relative standard deviation of the estimate.
    """
    df = read_table(spark, tables_dir, "transfers")
    return df.groupBy(F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("nameOrig", rsd).alias("senders")
    )


def transfer_feature_pearson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson matrix of the five money columns over distinct, fully populated rows."""
    df = distinct_transfers(spark, tables_dir, [KEY, *MONEY_COLUMNS]).dropna(subset=MONEY_COLUMNS)
    return pearson_matrix(df, MONEY_COLUMNS)


def transfer_feature_spearman(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman matrix of the five money columns over distinct, fully populated rows."""
    df = distinct_transfers(spark, tables_dir, [KEY, *MONEY_COLUMNS])
    return spearman_matrix(df, KEY, MONEY_COLUMNS)


# Balance changes within half a cent of the amount count as consistent.
BALANCE_TOLERANCE = 0.005


def transfer_balance_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type text: how often the sender balance does not move by the amount.

    Over distinct transactions with an amount and both sender balances:
    ``mismatched`` counts rows where ``|new - old|`` differs from the amount by more
    than half a cent (fees, concurrent postings, capped withdrawals), and
    ``zero_balance`` rows where the sender balance is zero before and after. Both
    weaken the balance columns as fraud features.
    """
    df = distinct_transfers(spark, tables_dir, [KEY, "type", "amount", "oldbalanceOrg", "newbalanceOrig"])
    df = df.dropna(subset=["amount", "oldbalanceOrg", "newbalanceOrig"])
    moved = F.abs(F.col("newbalanceOrig") - F.col("oldbalanceOrg"))
    off = F.abs(moved - F.col("amount")) > F.lit(BALANCE_TOLERANCE)
    zero = (F.col("oldbalanceOrg") == 0) & (F.col("newbalanceOrig") == 0)
    return df.groupBy("type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(off, 1).otherwise(0)).cast("bigint").alias("mismatched"),
        F.sum(F.when(zero, 1).otherwise(0)).cast("bigint").alias("zero_balance"),
    ).withColumn("mismatch_rate", F.col("mismatched") / F.col("transactions"))


def fraud_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud by type, day and kind of payee, with every subtotal and the grand total.

    ``(type, day, payee_kind, all_types, all_days, all_kinds, transactions, frauds, fraud_amount)``.
    The flags tell a subtotal from a null type. Rows are summed per combination first, so
    only those few sums are repeated for the subtotals.
    """
    df = distinct_transfers(spark, tables_dir, [KEY, "type", "ts", "nameDest", "amount", LABEL])
    fraud = F.col(LABEL) == 1
    sums = df.groupBy("type", F.to_date("ts").alias("day"), F.substring("nameDest", 1, 1).alias("payee_kind")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(fraud).alias("hits"), F.sum(F.when(fraud, F.col("amount"))).alias("lost")
    )
    return sums.cube("type", "day", "payee_kind").agg(
        *((F.grouping(c) == 1).alias(name) for c, name in (("type", "all_types"), ("day", "all_days"), ("payee_kind", "all_kinds"))),
        F.sum("rows").alias("transactions"),
        F.sum("hits").alias("frauds"),
        F.coalesce(F.sum("lost"), F.lit(0.0)).alias("fraud_amount"),
    )


def amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount quantiles of the last 1, 7 and 28 days before each day's end, from stored daily summaries.

    ``(last_day, days, quantile, transactions, amount)``. Each day is reduced to a sketch of a
    few KB. A range merges the sketches of its days, so the transactions are read once.
    """
    df = distinct_transfers(spark, tables_dir, [KEY, "ts", "amount"]).where("amount IS NOT NULL")
    daily = df.groupBy(F.to_date("ts").alias("day")).agg(F.kll_sketch_agg_double("amount", SKETCH_SIZE).alias("sketch"), F.count(F.lit(1)).alias("n"))
    daily = stored(daily, "daily-amounts")
    ranges = daily.select("*", F.explode(F.array(*map(F.lit, (1, 7, 28)))).alias("days"))
    ranges = ranges.select("sketch", "n", "days", F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))).alias("last_day"))
    merged = ranges.join(daily.select(F.col("day").alias("last_day")), "last_day", "left_semi").groupBy("last_day", "days").agg(
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"), F.sum("n").alias("transactions")
    )
    asked = F.array(*map(F.lit, (0.5, 0.9, 0.99)))
    answers = F.arrays_zip(asked.alias("quantile"), F.kll_sketch_get_quantile_double("sketch", asked).alias("amount"))
    return merged.select("last_day", "days", "transactions", F.inline(answers)).select("last_day", "days", "quantile", "transactions", "amount")


def review_sample(spark: SparkSession, tables_dir: str, size: int = 500, seed: int = 7) -> DataFrame:
    """Transactions to check by hand, larger amounts likelier: ``(txn_id, amount, isFraud, weight, loss_estimate)``.

    Priority sampling: the ``size`` highest amounts over a keyed random number are drawn. Each
    stands for the larger of its amount and the first priority not drawn, which makes the sum
    over fraudulent ones an unbiased estimate of the whole loss.
    """
    df = distinct_transfers(spark, tables_dir, [KEY, "amount", LABEL]).where("amount > 0 AND NOT isnan(amount)")
    digits = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(KEY).cast("string")).cast("binary")), 9, 8)
    chance = (F.conv(digits, 16, 10).cast("long") + 1) / F.lit(2.0**32)
    top = df.withColumn("priority", F.col("amount") / chance).orderBy(F.desc("priority"), KEY).limit(size + 1)
    ranked = top.withColumn("place", F.row_number().over(Window.orderBy(F.desc("priority"), KEY)))
    everyone = Window.partitionBy()  # the drawn rows only
    least = F.coalesce(F.max(F.when(F.col("place") > size, F.col("priority"))).over(everyone), F.lit(0.0))
    drawn = ranked.withColumn("weight", F.greatest("amount", least)).where(F.col("place") <= size)
    loss = F.coalesce(F.sum(F.when(F.col(LABEL) == 1, F.col("weight"))).over(everyone), F.lit(0.0))
    return drawn.select(KEY, "amount", LABEL, "weight", loss.alias("loss_estimate"))
