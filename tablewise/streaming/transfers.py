"""Streaming jobs over transfer CSV files arriving in a folder.

Arriving files are read under a stored schema (no inference). Each micro-batch is
handled by :class:`TransferBatch` inside ``foreachBatch``:

1. rows that do not fit the schema go to the quarantine;
2. the rest are reduced to one row per transaction id, and ids already in the target
   table are removed with an anti-join. The target is partitioned by event date and
   only the date folders present in the batch are listed and read, so the check
   touches the days a batch can collide with rather than the whole table;
3. the new rows are appended to the target, those of a date together in few files, and,
   optionally, summarised into hourly deltas and scored with a fixed model.

Nothing is dropped for being late: a transaction arriving days after its event time is
compared with the target like any other, so the result does not depend on the order of
arrival. Every output of a batch counts once: a repeated batch keeps what committed and
writes the rest anew, whatever a stop in between left behind, and the anti-join ignores
the batch's own rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tablewise.functions.time import hour_start
from tablewise.operators.logistic import logistic_probability, predicted_class
from tablewise.sources.csv import LOSSLESS_OPTIONS
from tablewise.sources.files import read_batches, write_batch_once

CORRUPT = "_corrupt_record"
KEY = "txn_id"
EVENT_TIME = "ts"
ROWS_PER_FILE = 500_000
"""Rows of one event date (about) that a batch writes to one file of the target table."""


def _trigger(available_now: bool, interval: str | None) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": interval or "1 minute"}


def read_transfer_files(spark: SparkSession, source_dir: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of parsed rows; a row that does not fit ``schema`` keeps its text in ``_corrupt_record``."""
    with_corrupt = StructType([*schema.fields, StructField(CORRUPT, StringType(), True)])
    reader = (
        spark.readStream.schema(with_corrupt)
        .options(**LOSSLESS_OPTIONS)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(source_dir)


def hourly_deltas(rows: DataFrame) -> DataFrame:
    """Per event hour and type text: transactions, frauds and amount total of ``rows``."""
    return rows.groupBy(hour_start(EVENT_TIME).alias("hour"), "type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(F.col("isFraud") == 1, 1).otherwise(0)).cast("bigint").alias("frauds"),
        F.sum("amount").alias("amount_total"),
    )


@dataclass
class ScoringModel:
    """A fitted logistic model as plain numbers: ``p = 1 / (1 + exp(-(b + w . x)))``."""

    intercept: float
    weights: Mapping[str, float]

    def score(self, rows: DataFrame) -> DataFrame:
        p = logistic_probability(self.intercept, self.weights)
        return rows.select(KEY, p.alias("probability"), predicted_class(p).alias("prediction"))


def stored_schema(schema: StructType) -> StructType:
    """Columns of the target table: those of the source and the event date."""
    return StructType([*schema.fields, StructField("ts_date", DateType())])


@dataclass
class TransferBatch:
    """The ``foreachBatch`` function of the transfer pipeline (see the module notes)."""

    schema: StructType
    target_dir: str
    quarantine_dir: str
    hourly_dir: str | None = None
    scores_dir: str | None = None
    model: ScoringModel | None = None
    columns: list[str] = field(init=False)

    def __post_init__(self) -> None:
        self.columns = self.schema.fieldNames()

    def _seen(self, spark: SparkSession, batch_id: int, dates: list) -> DataFrame:
        """Ids that other batches stored for ``dates``; only those date folders are read."""
        target = read_batches(spark, self.target_dir, stored_schema(self.schema))
        on_dates = F.col("ts_date").isin(dates) | F.col("ts_date").isNull()
        return target.where(on_dates & (F.col("batch_id") != batch_id)).select(KEY)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            bad = batch.where(F.col(CORRUPT).isNotNull())
            write_batch_once(bad, self.quarantine_dir, batch_id)

            good = batch.where(F.col(CORRUPT).isNull()).select(*self.columns).withColumn("ts_date", F.to_date(EVENT_TIME))
            dates = dict(good.groupBy("ts_date").agg(F.count(F.lit(1))).collect())
            new = good.dropDuplicates([KEY]).join(self._seen(spark, batch_id, list(dates)), KEY, "left_anti")
            new = new.persist()
            try:
                files = math.ceil(max(dates.values(), default=1) / ROWS_PER_FILE)
                by_date = new.repartition("ts_date", F.pmod(F.xxhash64(KEY), F.lit(files)))
                write_batch_once(by_date, self.target_dir, batch_id, ["ts_date"])
                if self.hourly_dir:
                    write_batch_once(hourly_deltas(new), self.hourly_dir, batch_id)
                if self.scores_dir and self.model:
                    write_batch_once(self.model.score(new), self.scores_dir, batch_id)
            finally:
                new.unpersist()
        finally:
            batch.unpersist()


def start_transfer_pipeline(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    target_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    hourly_dir: str | None = None,
    scores_dir: str | None = None,
    model: ScoringModel | None = None,
    available_now: bool = True,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the pipeline; the checkpoint records which files each batch consumed."""
    handler = TransferBatch(schema, target_dir, quarantine_dir, hourly_dir, scores_dir, model)
    return (
        read_transfer_files(spark, source_dir, schema, max_files_per_trigger)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**_trigger(available_now, interval))
        .start()
    )


def ingested_transfers(spark: SparkSession, target_dir: str, schema: StructType) -> DataFrame:
    """The target table: one row per transaction id, in the source schema."""
    return read_batches(spark, target_dir, stored_schema(schema)).select(*schema.fieldNames())


def quarantined_rows(spark: SparkSession, quarantine_dir: str, schema: StructType) -> DataFrame:
    """Rows that did not fit the schema, with their raw text."""
    return read_batches(spark, quarantine_dir, StructType([*schema.fields, StructField(CORRUPT, StringType())]))


def hourly_totals(spark: SparkSession, hourly_dir: str) -> DataFrame:
    """Current ``(hour, type, transactions, frauds, amount_total)``: the sum of all deltas."""
    columns = "hour timestamp_ntz, type string, transactions bigint, frauds bigint, amount_total double"
    deltas = read_batches(spark, hourly_dir, columns)
    return deltas.groupBy("hour", "type").agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("frauds").cast("bigint").alias("frauds"),
        F.sum("amount_total").alias("amount_total"),
    )


def transfer_scores(spark: SparkSession, scores_dir: str) -> DataFrame:
    """``(txn_id, probability, prediction)``, one row per transaction scored."""
    columns = f"{KEY} bigint, probability double, prediction int"
    return read_batches(spark, scores_dir, columns).drop("batch_id")
