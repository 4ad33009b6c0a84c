"""Repeatable train/test split keyed on a row id.

``DataFrame.randomSplit`` draws per partition, so the same seed gives different parts
when the input is partitioned differently. Hashing the key instead makes the part a
pure function of the key: copies of a row always land together, and a re-run after an
executor loss reproduces the same split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_bucket(key: Column | str, seed: int = 7, buckets: int = 100) -> Column:
    """Bucket in ``[0, buckets)``: first 8 hex digits of md5('<seed>:<key>') mod buckets."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    as_int = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (as_int % F.lit(buckets)).cast("int")


def keyed_split(
    df: DataFrame,
    key: str,
    train_buckets: int = 70,
    seed: int = 7,
    buckets: int = 100,
) -> DataFrame:
    """Add ``bucket`` and ``part`` ('train' when bucket < train_buckets, else 'test')."""
    return df.withColumn("bucket", split_bucket(key, seed, buckets)).withColumn(
        "part", F.when(F.col("bucket") < train_buckets, "train").otherwise("test")
    )
