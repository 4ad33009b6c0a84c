"""Plain-text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


TASKS_PER_CORE = 32
"""Small files are read together, so that no more tasks than this start for each core."""


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``value``: one row per line of every file under ``path``.

    The line end (``\\n`` or ``\\r\\n``) is not part of the value; an empty line is an
    empty string. Large files are split across tasks. Of many small files, each task reads
    several: Spark alone would start a task for every few files.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
