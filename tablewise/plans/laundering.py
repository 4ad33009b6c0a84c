"""Where money goes after it is sent: round trips, and how far fraudulent money spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.plans.accounts import DAY, micros
from tablewise.plans.fraud import KEY, LABEL, distinct_transfers
from tablewise.workspace import stored

SPAN = 3 * DAY
"""A round trip takes at most 72 hours."""
PASSED_ON = 0.5
"""Share of its tainted money that an account passes on."""
LEAST_TAINT = 0.01
SETTLED = 1e-9
"""The spreading of taint stops when this share of an account's taint, or this amount in all, no longer changes."""
STEPS = 5
"""Steps of spreading taint between two looks at what they changed."""
IN_PLACE = 2_000_000
"""Pairs of accounts from which on the payments between them are dealt once for all steps."""


def payments_between_active_accounts(payments: DataFrame, rounds: int = 2) -> DataFrame:
    """Drop payments (a to b) that no round trip can hold, as their payee never sends or their sender never receives.

    Shops that only receive leave in the first round, with the largest groups of payments.
    """
    for _ in range(rounds):
        payments = payments.join(payments.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        payments = stored(payments.join(payments.select(F.col("b").alias("a")).distinct(), "a", "left_semi"), "active-payments")
    return payments


def transfer_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money that returns to its sender through two to four transactions within 72 hours.

    ``(txn_1, txn_2, txn_3, txn_4, hops, account, started, ended, amount_out, amount_back)``.
    Each transaction is sent later than the one before, by its payee, and no account sends
    twice. Pairs of consecutive payments are formed once, cut by day so that a busy account
    spreads over many tasks. A pair that ends where it began is a trip of two; the others
    are closed by one more payment or by another pair, found by both of their ends.
    """
    df = distinct_transfers(spark, tables_dir, [KEY, "ts", "nameOrig", "nameDest", "amount"]).where("nameOrig <> nameDest")
    payments = payments_between_active_accounts(
        df.select(F.col(KEY).alias("txn"), "ts", micros("ts").alias("at"), F.col("nameOrig").alias("a"), F.col("nameDest").alias("b"), "amount")
    )
    day = F.floor(F.col("at") / DAY)
    first = payments.select(*[F.col(c).alias(f"{c}_1") for c in payments.columns], F.explode(F.sequence(day, day + SPAN // DAY)).alias("day"))
    second = payments.select(*[F.col(c).alias(f"{c}_2") for c in payments.columns], day.alias("day"))
    soon = (F.col("at_2") > F.col("at_1")) & (F.col("at_2") <= F.col("at_1") + SPAN)
    follows = (first["b_1"] == second["a_2"]) & (first["day"] == second["day"]) & soon
    pairs = first.join(second, follows).select(
        F.col("txn_1").alias("t1"), F.col("txn_2").alias("t2"), F.col("a_1").alias("start"), F.col("b_1").alias("middle"), F.col("b_2").alias("end"),
        F.col("ts_1").alias("started"), F.col("ts_2").alias("ended"), F.col("at_1").alias("from"), F.col("at_2").alias("to"),
        F.col("amount_1").alias("out"), F.col("amount_2").alias("back"),
    )
    pairs = stored(pairs, "payment-pairs")
    none = F.lit(None).cast("long")
    trips = pairs.where("start = end").select("t1", "t2", none.alias("t3"), none.alias("t4"), "start", "started", "ended", "out", "back")

    open_ = pairs.where("start <> end")
    last = payments.select(F.col("a").alias("end"), F.col("b").alias("start"), F.col("txn").alias("t3"), F.col("ts").alias("closed"), "at", "amount")
    in_time = (F.col("at") > F.col("to")) & (F.col("at") <= F.col("from") + SPAN)
    of_three = open_.join(last, ["start", "end"]).where(in_time)
    trips = trips.unionByName(
        of_three.select("t1", "t2", "t3", none.alias("t4"), "start", "started", F.col("closed").alias("ended"), "out", F.col("amount").alias("back"))
    )
    home = open_.select(
        F.col("end").alias("start"), F.col("start").alias("end"), F.col("middle").alias("other"), F.col("t1").alias("t3"), F.col("t2").alias("t4"),
        F.col("ended").alias("closed"), F.col("from").alias("leaves"), F.col("to").alias("at"), F.col("back").alias("amount"),
    )
    in_time = (F.col("leaves") > F.col("to")) & (F.col("at") <= F.col("from") + SPAN) & (F.col("middle") != F.col("other"))
    of_four = open_.drop("back").join(home, ["start", "end"]).where(in_time)
    trips = trips.unionByName(
        of_four.select("t1", "t2", "t3", "t4", "start", "started", F.col("closed").alias("ended"), "out", F.col("amount").alias("back"))
    )
    hops = 2 + F.col("t3").isNotNull().cast("int") + F.col("t4").isNotNull().cast("int")
    return trips.select(
        *[F.col(f"t{i}").alias(f"txn_{i}") for i in (1, 2, 3, 4)], hops.alias("hops"), F.col("start").alias("account"), "started", "ended",
        F.col("out").alias("amount_out"), F.col("back").alias("amount_back"),
    )


def account_taint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraudulent money that reached each account, directly or passed on: ``(account, received, taint)``.

    An account passes on half of its taint, split over its honest payments by amount. Payments
    are first summed per pair of accounts. Only accounts that both receive and send take part
    in the steps; those that just receive get their share at the end. If there are many payments
    between them, they are dealt by sender once and stay in place: a step only moves the sums per payee.
    Accounts under a taint of 0.01 are left out.
    """
    df = distinct_transfers(spark, tables_dir, [KEY, "nameOrig", "nameDest", "amount", LABEL]).where("amount > 0")
    received = df.where(F.col(LABEL) == 1).groupBy(F.col("nameDest").alias("account")).agg(F.sum("amount").alias("received"))
    received = stored(received, "received-fraud")
    paid = stored(df.where(F.col(LABEL) == 0).groupBy("nameOrig", "nameDest").agg(F.sum("amount").alias("paid")), "payments")
    sent = paid.groupBy("nameOrig").agg(F.sum("paid").alias("sent"))
    shares = stored(
        paid.join(sent, "nameOrig").select(F.col("nameOrig").alias("account"), F.col("nameDest").alias("to"), (PASSED_ON * F.col("paid") / F.col("sent")).alias("share")),
        "payment-shares",
    )
    senders = stored(shares.select("account").distinct(), "senders")
    payees = shares.select(F.col("to").alias("account")).unionByName(received.select("account")).distinct()
    between = shares.join(senders.withColumnRenamed("account", "to"), "to", "left_semi").join(payees, "account", "left_semi")
    between = stored(between, "shares-between-senders")
    if between.count() > IN_PLACE:
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        between = between.repartition(tasks, "account").sortWithinPartitions("account").persist()

    def passed(amounts: DataFrame, along: DataFrame) -> DataFrame:
        return along.join(amounts, "account").select(F.col("to").alias("account"), (F.col("share") * F.col("taint")).alias("taint"))

    start = stored(received.join(senders, "account", "left_semi").select("account", F.col("received").alias("taint")), "taint-of-senders")
    total, change = start, 1.0
    while change > SETTLED:
        before = total.withColumnRenamed("taint", "before")
        for _ in range(STEPS):
            total = passed(total, between).unionByName(start).groupBy("account").agg(F.sum("taint").alias("taint"))
        total = stored(total, "taint-of-senders")
        more = F.col("taint") - F.coalesce("before", F.lit(0.0))
        moving = total.join(before, "account", "left").where(more > SETTLED * F.col("taint"))
        change = moving.agg(F.sum(more)).first()[0] or 0.0
    between.unpersist()
    reached = received.withColumn("taint", F.col("received")).unionByName(passed(total, shares).withColumn("received", F.lit(0.0)))
    reached = reached.groupBy("account").agg(F.sum("received").alias("received"), F.sum("taint").alias("taint"))
    return reached.where(F.col("taint") >= LEAST_TAINT)
