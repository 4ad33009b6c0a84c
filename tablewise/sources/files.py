"""Batch outputs that count once, however often a batch is repeated.

Each try writes to a folder of its own, ``<root>/batch_id=<n>/attempt=<id>``. Only a try
whose write committed (Spark's ``_SUCCESS`` marker) counts, and a batch that has one is not
written again. What a failed try left behind is never read, and nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def committed_attempts(spark: SparkSession, root: str, batch: str = "*") -> list[str]:
    """Folders of the committed tries under ``root``, one per batch; none if nothing is there."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/batch_id={batch}/attempt=*/_SUCCESS")
    files = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted(f.getPath().getParent().toString() for f in files.globStatus(marker) or [])
    return list({folder.rsplit("/", 1)[0]: folder for folder in reversed(found)}.values())


def write_batch_once(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> bool:
    """Write the output of a batch unless an earlier try committed; returns whether it wrote."""
    if committed_attempts(df.sparkSession, root, str(batch_id)):
        return False
    df.write.partitionBy(*partition_by).parquet(f"{root.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
    return True


def read_batches(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """All committed batches with their ``batch_id``; an empty table before the first one."""
    folders = committed_attempts(spark, root)
    fields = spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("bigint")).schema
    if not folders:
        return spark.createDataFrame([], fields)
    return spark.read.schema(fields).option("basePath", root).parquet(*folders).select(*fields.names)
