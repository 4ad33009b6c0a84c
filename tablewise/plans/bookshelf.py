"""Authors and books: landed CSV files, and bibliographies from the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.columns import display_name
from tablewise.sources.csv import read_csv_inferred
from tablewise.tables import read_table


def author_display_name(spark: SparkSession, csv_path: str) -> DataFrame:
    """Authors with ``name = 'last, first'`` (null when either part is missing)."""
    authors = read_csv_inferred(spark, csv_path)
    return authors.withColumn("name", display_name("lname", "fname"))


def books_csv_preview(spark: SparkSession, csv_path: str, n: int = 5) -> DataFrame:
    """Any ``n`` books from the inferred read."""
    return read_csv_inferred(spark, csv_path).limit(n)


def release_date(text: Column, latest_year: int = 2026) -> Column:
    """Date of a month/day/year text; a two-digit year means the latest such year up to ``latest_year``."""
    pattern = r"^(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})$"
    month, day, year = (F.regexp_extract(text, pattern, i) for i in (1, 2, 3))
    short = latest_year - F.pmod(F.lit(latest_year) - F.try_to_number(year, F.lit("9999")), F.lit(100))
    full = F.when(F.length(year) == 2, short.cast("int").cast("string")).otherwise(year)
    return F.when(text.rlike(pattern), F.try_to_date(F.concat_ws("/", month, day, full), "M/d/yyyy"))


def author_bibliography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author id of either table: name, number of books, first and last release.

    Books are counted per author before the join, so a prolific author costs one row.
    """
    authors = read_table(spark, tables_dir, "authors").select("id", display_name("lname", "fname").alias("name"), F.lit(True).alias("known"))
    books = read_table(spark, tables_dir, "books").withColumn("released", release_date(F.col("releaseDate")))
    written = books.groupBy(F.col("authorId").alias("id")).agg(
        F.count(F.lit(1)).alias("books"), F.min("released").alias("first_release"), F.max("released").alias("last_release")
    )
    return authors.join(written, "id", "full").select(
        "id", F.coalesce("known", F.lit(False)).alias("in_authors"), "name", F.coalesce("books", F.lit(0)).alias("books"),
        "first_release", "last_release",
    ).where(F.col("id").isNotNull())
