"""Running token counts over text files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewise.functions.text import tokens
from tablewise.streaming.changelog import changelog_writer, latest_by_key


def start_word_count(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Count tokens of every new line; each file is read once, tracked in the checkpoint.

    Files may arrive one by one or as whole folders, moved into ``source_dir`` at once.

    State is one count per distinct token, so it grows with the vocabulary rather
    than with the input.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(source_dir)
    counts = lines.select(F.explode(tokens("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )
    trigger = {"availableNow": True} if available_now else {"processingTime": interval or "1 minute"}
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(output_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def word_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current ``(word, count)`` from the change log."""
    return latest_by_key(spark, output_dir, "word string, count bigint", ["word"], ["count"])
