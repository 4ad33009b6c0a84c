"""A change-log sink for update-mode aggregations.

Each micro-batch's updated rows are written once to their own folder named by batch
id; a batch replayed after a failure finds its committed folder and leaves it, so the
result is the same. The current table is the latest row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.sources.files import read_batches, write_batch_once


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch under ``path``, once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, path, batch_id)

    return write


def latest_by_key(spark: SparkSession, path: str, schema: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest row per key across all batches (an aggregate, combined map-side)."""
    log = read_batches(spark, path, schema)
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
