"""Teen birth rates per county: the enlarge-rename-derive job used to show lazy evaluation.

The table is enlarged 61-fold, the confidence bounds are renamed ``lcl``/``ucl`` and
their midpoint and copies are derived. Nothing runs until an action; the enlargement
is generated in place from one scan rather than by sixty self-unions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.columns import midpoint
from tablewise.operators.combine import replicate_rows
from tablewise.tables import read_table
from tablewise.workspace import stored

COPIES = 61
BOUNDS = {"lower_confidence_limit": "lcl", "upper_confidence_limit": "ucl"}


def enrich_intervals(df: DataFrame, copies: int = COPIES, mode: str = "enrich") -> DataFrame:
    """Replicate rows, rename the bounds, then by ``mode``:

    * ``"noop"``: nothing more;
    * ``"full"``: add ``avg``, ``lcl2``, ``ucl2`` and drop them again;
    * anything else: keep the added columns.
    """
    out = replicate_rows(df, copies).withColumnsRenamed(BOUNDS)
    mode = mode.lower()
    if mode == "noop":
        return out
    out = out.withColumns({"avg": midpoint("lcl", "ucl"), "lcl2": F.col("lcl"), "ucl2": F.col("ucl")})
    if mode == "full":
        out = out.drop("avg", "lcl2", "ucl2")
    return out


def replicated_count(df: DataFrame, copies: int = COPIES) -> DataFrame:
    """``(records, source_rows)``: rows of the enlarged table, from one count of the source."""
    return df.agg(F.count(F.lit(1)).alias("source_rows")).select(
        (F.col("source_rows") * F.lit(copies)).cast("bigint").alias("records"),
        F.col("source_rows").cast("bigint"),
    )


def birth_rate_enrich(spark: SparkSession, tables_dir: str, count_path: str | None = None) -> DataFrame:
    """The enriched 61-fold table.

    Its final row count is stored as a table at ``count_path`` (a new shared folder by default).
    """
    src = read_table(spark, tables_dir, "birth_rates")
    stored(replicated_count(src), "birth-rate-count", count_path)
    return enrich_intervals(src)


def birth_rate_replicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 61-fold table in 'full' mode (derived columns added and dropped)."""
    return enrich_intervals(read_table(spark, tables_dir, "birth_rates"), mode="full")


def birth_rate_replicated_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the enlarged table, the final action of the job."""
    return replicated_count(read_table(spark, tables_dir, "birth_rates"))


def birth_rate_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county: years covered, change and yearly slope of the rate, and whether it clearly fell.

    ``clear_fall`` is true if both confidence limits of the last year lie below both of the
    first year, and null if one of the four is missing.
    """
    df = read_table(spark, tables_dir, "birth_rates")
    year = F.struct("state", "county", "birth_rate", *BOUNDS)
    found = df.groupBy("combined_fips").agg(
        F.count(F.lit(1)).alias("years"),
        F.min("rate_year").alias("first_year"),
        F.max("rate_year").alias("last_year"),
        F.min_by(year, "rate_year").alias("first"),
        F.max_by(year, "rate_year").alias("last"),
        F.regr_slope("birth_rate", "rate_year").alias("slope"),
    )
    first, last = ([F.col(f"{end}.{b}") for b in BOUNDS] for end in ("first", "last"))
    known = first[0].isNotNull() & first[1].isNotNull() & last[0].isNotNull() & last[1].isNotNull()
    return found.select(
        "combined_fips", "last.state", "last.county", "years", "first_year", "last_year",
        (F.col("last.birth_rate") - F.col("first.birth_rate")).alias("change"),
        "slope",
        F.when(known, F.greatest(*last) < F.least(*first)).alias("clear_fall"),
    )
