"""What accounts do over time: inflows, cash-outs, sender histories, sessions, balances and fraud rings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.functions.time import hour_start
from tablewise.operators.components import smallest_reachable
from tablewise.plans.fraud import KEY, LABEL, distinct_transfers
from tablewise.workspace import stored

DAY = 86_400_000_000
"""Microseconds of a day."""
SESSION_GAP = 30 * 60 * 1_000_000
MONEY = "decimal(28,6)"
"""Balances are added exactly, as running sums of changes would pile up rounding errors."""


def micros(c: str) -> Column:
    """Microseconds of a ``timestamp_ntz`` value since 1970, for windows over time."""
    return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col(c))


def payee_hourly_inflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payee and hour: transactions, amount, and the amount of the last 24 clock hours.

    Transactions are summed per hour first, so the busiest payee has one row per hour in
    the window. ``(nameDest, hour, transactions, amount_total, amount_24h)``.
    """
    df = distinct_transfers(spark, tables_dir, [KEY, "ts", "nameDest", "amount"])
    hourly = df.groupBy("nameDest", hour_start("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount_total")
    )
    last_day = Window.partitionBy("nameDest").orderBy(micros("hour")).rangeBetween(1 - DAY, 0)
    return hourly.withColumn("amount_24h", F.sum("amount_total").over(last_day))


def transfer_cash_outs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers whose payee cashes out within 24 hours, with number, amount and first time.

    Both kinds of rows of an account are put on one time line. It is cut into days, each
    with the cash-outs of the following day added, so that a busy account spreads out.
    ``(txn_id, account, amount, isFraud, cash_outs, cashed_out, first_cash_out)``.
    """
    df = distinct_transfers(spark, tables_dir, [KEY, "ts", "type", "nameOrig", "nameDest", "amount", LABEL])
    kind = F.upper(F.trim("type"))
    day = F.floor(F.col("at") / DAY)
    line = df.where(kind.isin("TRANSFER", "CASH_OUT")).select(
        KEY, "ts", "amount", LABEL, (kind == "CASH_OUT").alias("out"), micros("ts").alias("at"),
        F.when(kind == "CASH_OUT", F.col("nameOrig")).otherwise(F.col("nameDest")).alias("account"),
    )
    line = line.withColumn("day", F.explode(F.when(F.col("out"), F.array(day, day - 1)).otherwise(F.array(day))))
    after = Window.partitionBy("account", "day").orderBy("at").rangeBetween(1, DAY)
    found = line.select(
        KEY, "account", "amount", LABEL, "out",
        F.count_if("out").over(after).alias("cash_outs"),
        F.sum(F.when(F.col("out"), F.col("amount"))).over(after).alias("cashed_out"),
        F.min(F.when(F.col("out"), F.col("ts"))).over(after).alias("first_cash_out"),
    )
    return found.where(~F.col("out") & (F.col("cash_outs") > 0)).drop("out")


def sender_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each transaction's sender did before it, using nothing that came later.

    ``(txn_id, sent_24h, amount_24h, seconds_since_last, new_payee, isFraud)``. A sender's time
    line is cut into days, each with the day before added, so that a busy sender spreads
    out. What lies further back comes from sums: the last time per day, and the first time
    per payee.
    """
    df = distinct_transfers(spark, tables_dir, [KEY, "ts", "nameOrig", "nameDest", "amount", LABEL])
    df = stored(df.withColumn("at", micros("ts")).withColumn("day", F.floor(F.col("at") / DAY)), "sent-transfers")
    earlier = Window.partitionBy("nameOrig").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = df.groupBy("nameOrig", "day").agg(F.max("at").alias("last")).withColumn("last", F.max("last").over(earlier))
    first = df.groupBy("nameOrig", "nameDest").agg(F.min("at").alias("first"))
    first = first.withColumn("day", F.floor(F.col("first") / DAY))

    line = df.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("later")).withColumn("day", F.col("day") + F.col("later"))
    sender = Window.partitionBy("nameOrig", "day").orderBy("at")
    last_day, before = sender.rangeBetween(-DAY, -1), sender.rangeBetween(Window.unboundedPreceding, -1)
    found = line.select(
        *df.columns, "later",
        F.count(F.lit(1)).over(last_day).alias("sent_24h"),
        F.coalesce(F.sum("amount").over(last_day), F.lit(0.0)).alias("amount_24h"),
        F.max("at").over(before).alias("recent"),
    ).where("later = 0")
    return found.join(days, ["nameOrig", "day"]).join(first, ["nameOrig", "nameDest", "day"], "left").select(
        KEY, "sent_24h", "amount_24h",
        ((F.col("at") - F.coalesce("recent", "last")) / 1e6).alias("seconds_since_last"),
        F.coalesce(F.col("at") == F.col("first"), F.lit(False)).alias("new_payee"),
        LABEL,
    )


def sender_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sender's bursts of activity, split by gaps of more than 30 minutes.

    ``(nameOrig, started, ended, transactions, payees, amount_total, frauds)``. Bursts are found
    within each day and then joined across midnight, where a sender has at most 48 a day.
    """
    df = distinct_transfers(spark, tables_dir, [KEY, "ts", "nameOrig", "nameDest", "amount", LABEL]).withColumn("at", micros("ts"))
    within = Window.partitionBy("nameOrig", F.floor(F.col("at") / DAY)).orderBy("at")
    apart = F.coalesce(F.col("at") - F.lag("at").over(within) > SESSION_GAP, F.lit(True))
    marked = df.withColumn("burst", F.when(apart, F.col("at")))
    marked = stored(marked.withColumn("burst", F.max("burst").over(within)), "bursts")

    across = Window.partitionBy("nameOrig").orderBy("burst")
    bursts = marked.groupBy("nameOrig", "burst").agg(F.max("at").alias("last"))
    new = F.coalesce(F.col("burst") - F.lag("last").over(across) > SESSION_GAP, F.lit(True))
    sessions = bursts.withColumn("session", F.when(new, F.col("burst"))).select("nameOrig", "burst", F.max("session").over(across).alias("session"))
    return (
        marked.join(sessions, ["nameOrig", "burst"])
        .groupBy("nameOrig", "session")
        .agg(
            F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count(F.lit(1)).alias("transactions"),
            F.count_distinct("nameDest").alias("payees"), F.sum("amount").alias("amount_total"), F.count_if(F.col(LABEL) == 1).alias("frauds"),
        )
        .drop("session")
    )


def daily_account_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money held at the end of each day, as far as transactions tell: ``(day, accounts, empty_accounts, balance_total)``.

    A transaction tells the balance of its sender and its payee. Each account's last balance
    of a day is compared with the one before, and the changes are added up over the days.
    """
    columns = [KEY, "ts", "nameOrig", "nameDest", "newbalanceOrig", "newbalanceDest"]
    df = distinct_transfers(spark, tables_dir, columns).withColumn("day", F.to_date("ts"))
    sides = F.array(
        F.struct(F.lit(0).alias("side"), F.col("nameOrig").alias("account"), F.col("newbalanceOrig").alias("balance")),
        F.struct(F.lit(1).alias("side"), F.col("nameDest").alias("account"), F.col("newbalanceDest").alias("balance")),
    )
    told = df.select(KEY, "ts", "day", F.inline(sides)).where("balance IS NOT NULL")
    closing = told.groupBy("account", "day").agg(F.max_by("balance", F.struct("ts", KEY, "side")).alias("balance"))
    before = F.lag("balance").over(Window.partitionBy("account").orderBy("day"))
    changes = closing.withColumn("before", before).groupBy("day").agg(
        F.count_if(F.col("before").isNull()).alias("accounts"),
        (F.count_if(F.col("balance") == 0) - F.count_if(F.col("before") == 0)).alias("empty_accounts"),
        F.sum(F.col("balance").cast(MONEY) - F.coalesce("before", F.lit(0.0)).cast(MONEY)).alias("balance_total"),
    )
    days = df.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    days = days.select(F.explode(F.sequence("first", "last")).alias("day")).join(changes, "day", "left")
    so_far = Window.orderBy("day")  # one row per day
    return days.select(
        "day",
        F.coalesce(F.sum("accounts").over(so_far), F.lit(0)).alias("accounts"),
        F.coalesce(F.sum("empty_accounts").over(so_far), F.lit(0)).alias("empty_accounts"),
        F.sum("balance_total").over(so_far).cast("double").alias("balance_total"),
    )


def fraud_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts tied together by fraudulent transactions: ``(account, ring, accounts, frauds)``.

    ``ring`` is the smallest account of the ring; ``frauds`` counts its transactions.
    """
    frauds = distinct_transfers(spark, tables_dir, [KEY, "nameOrig", "nameDest", LABEL]).where(F.col(LABEL) == 1)
    named = frauds.select(F.explode(F.array("nameOrig", "nameDest")).alias("account")).distinct()
    linked = smallest_reachable(frauds, "nameOrig", "nameDest").withColumnRenamed("node", "account")
    ring_of = named.join(linked, "account", "left").select("account", F.coalesce("component", "account").alias("ring"))
    sizes = ring_of.groupBy("ring").agg(F.count(F.lit(1)).alias("accounts"))
    within = frauds.join(ring_of, frauds["nameOrig"] == ring_of["account"]).groupBy("ring").agg(F.count(F.lit(1)).alias("frauds"))
    return ring_of.join(sizes, "ring").join(within, "ring").select("account", "ring", "accounts", "frauds")
