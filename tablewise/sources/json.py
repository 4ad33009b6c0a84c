"""Nested JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_json_records(spark: SparkSession, path: str, schema: StructType | str | None = None,
                      multi_line: bool = False) -> DataFrame:
    """Read JSON into nested structs and arrays.

    Give an explicit schema in production: it skips the inference pass and lets the
    reader build only the nested fields the job asks for.
    """
    reader = spark.read.option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json_records(df: DataFrame, path: str) -> str:
    """Land records as JSON lines in a new folder."""
    df.write.mode("errorifexists").option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    return path
