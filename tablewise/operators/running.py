"""Running totals in value order without a single-partition window.

A cumulative sum over a global order is usually written as
``sum(x) over (order by v)``; with no partition key Spark moves every row to one task.
Here Spark's range partitioning, which samples the values to balance its partitions, cuts
the rows into buckets of about ``rows_per_bucket``. Running sums are taken inside each
bucket, and each bucket adds the totals of those before it. The same plan serves every
size: a small table gets one bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewise.workspace import stored

ROWS_PER_BUCKET = 1_000_000


def running_totals(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    descending: bool = False,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum in ``order_col`` order) and ``total_<c>``.

    ``df`` must hold one row per distinct ``order_col`` value within each group of
    ``partition_cols`` (aggregate first). Null order values are not allowed. The rows are
    stored once, so ``df`` itself is worked out a single time.
    """
    data = stored(df if partition_cols else df.withColumn("_one", F.lit(0)), "running-totals")
    keys = list(partition_cols) or ["_one"]
    buckets = max(1, math.ceil(data.count() / rows_per_bucket))
    cut = data.repartitionByRange(buckets, *keys, order_col).withColumn("_bucket", F.spark_partition_id())
    bucketed = stored(cut, "running-buckets") if buckets > 1 else data.withColumn("_bucket", F.lit(0))

    def order(name: str) -> F.Column:
        return F.col(name).desc() if descending else F.col(name).asc()

    before = Window.partitionBy(*keys).orderBy(order("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    sums = bucketed.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(f"_b_{c}") for c in sum_cols])
    offsets = sums.select(
        *[F.col(k).alias(f"_o_{k}") for k in keys],
        F.col("_bucket").alias("_o_bucket"),
        *[F.coalesce(F.sum(f"_b_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        *[F.sum(f"_b_{c}").over(whole).alias(f"total_{c}") for c in sum_cols],
    )
    # Null-safe: a null group key is a group of its own.
    same = F.col("_bucket") == F.col("_o_bucket")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order(order_col)).rowsBetween(Window.unboundedPreceding, 0)
    return bucketed.join(offsets, same).select(
        *[c for c in bucketed.columns if c not in ("_bucket", "_one")],
        *[(F.sum(c).over(inside) + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sum_cols],
        *[F.col(f"total_{c}") for c in sum_cols],
    )
