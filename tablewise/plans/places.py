"""Where premises are: rows that describe one place in different spellings, and nearest neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.operators.components import smallest_reachable
from tablewise.operators.nearest import nearest
from tablewise.operators.spelling import close_spellings
from tablewise.plans.premises import premises_current
from tablewise.tables import read_table
from tablewise.workspace import stored


def spelling(*parts: str) -> Column:
    """The parts joined in lower case without blanks, null as empty."""
    return F.replace(F.lower(F.concat(*(F.coalesce(F.col(p), F.lit("")) for p in parts))), F.lit(" "), F.lit(""))


def premises_same_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows of both counties with the place they describe: ``(record, place, records, spellings)``.

    Name, address and city make up a row's spelling. Rows with the same digits whose
    spellings differ by at most two characters are linked, and linked rows are one place,
    named after its smallest record. Equal spellings are compared once.
    """
    flat = read_table(spark, tables_dir, "premises_flat")
    nested = read_table(spark, tables_dir, "premises_nested")
    rows = flat.select(F.concat(F.lit("Wake_"), F.col("OBJECTID").cast("string")).alias("record"), spelling("NAME", "ADDRESS1", "CITY").alias("text"))
    rows = rows.unionByName(
        nested.select(
            F.concat(F.lit("Durham_"), F.col("recordid")).alias("record"),
            spelling("fields.premise_name", "fields.premise_address1", "fields.premise_city").alias("text"),
        )
    )
    rows = stored(rows, "premise-spellings")
    texts = stored(rows.groupBy("text").agg(F.min("record").alias("first"), F.count(F.lit(1)).alias("rows")), "distinct-spellings")
    pairs = close_spellings(texts.withColumn("digits", F.regexp_replace("text", "[^0-9]", "")), "digits", "text")
    of_text = texts.select("text", "first")
    links = pairs.join(of_text.toDF("a", "x"), "a").join(of_text.toDF("b", "y"), "b")
    found = smallest_reachable(links, "x", "y").withColumnRenamed("node", "first")
    placed = stored(texts.join(found, "first", "left").select("text", "rows", F.coalesce("component", "first").alias("place")), "places")
    sizes = placed.groupBy("place").agg(F.sum("rows").alias("records"), F.count(F.lit(1)).alias("spellings"))
    return rows.join(placed.select("text", "place"), "text").join(sizes, "place").select("record", "place", "records", "spellings")


def premises_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three nearest premises of the same type for every premise: ``(premise, rank, neighbour, distance_km)``.

    Both counties count together. Premises without a type or coordinates take no part.
    """
    flat = read_table(spark, tables_dir, "premises_flat").select(
        F.concat(F.lit("Wake_"), F.col("OBJECTID").cast("string")).alias("name"),
        F.col("FACILITYTYPE").alias("kind"), F.col("Y").alias("latitude"), F.col("X").alias("longitude"),
    )
    nested = premises_current(spark, tables_dir).select(
        F.concat(F.lit("Durham_"), F.col("datasetId")).alias("name"),
        F.col("type").alias("kind"), F.col("geoX").alias("latitude"), F.col("geoY").alias("longitude"),
    )
    located = flat.unionByName(nested).dropna()  # dropna also drops NaN coordinates
    return nearest(located, 3).withColumnRenamed("name", "premise")
