"""Shared folders for files a job writes (landed CSV, sink tables, stream checkpoints).

Jobs never write to a machine-local temporary folder: on a cluster every executor must
see the files. The shared root is the folder the session names in
``spark.checkpoint.dir`` (the same place ``DataFrame.checkpoint()`` writes to).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if the session has none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location every executor can reach."
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tablewise/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (to a fresh shared folder by default) and read it back.

    Later steps reread the files instead of repeating the work, also after an executor is lost.
    """
    path = path or new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
