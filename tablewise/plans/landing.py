"""Landing tables as headed CSV folders and reading them back.

A landed folder must read back equal to its source: blanks and case survive, nulls
are empty fields, timestamps keep microseconds and doubles round-trip exactly (an
empty text value reads back as null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewise.plans.premises import NESTED_SCHEMA, flatten_nested_registry, premises_harmonize
from tablewise.sources.csv import load_schema, read_csv_inferred, read_csv_pinned, write_delimited
from tablewise.sources.json import read_json_records
from tablewise.tables import read_table
from tablewise.workspace import new_work_dir

FRAUD_INPUT = ["type", "amount", "oldbalanceOrg", "newbalanceOrig", "isFraud"]


def land_and_read_back(df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` as a headed CSV folder at ``path`` and read it back under its schema."""
    write_delimited(df, path)
    return read_csv_pinned(df.sparkSession, path, schema or df.schema, line_breaks=True)


def transfers_csv_landing(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Land every transfers row (copies included) and read the folder back."""
    src = read_table(spark, tables_dir, "transfers")
    return land_and_read_back(src, path or new_work_dir(spark, "transfers-csv"))


def premises_csv_landing(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Land the harmonised registry and read it back under the harmonised schema."""
    src = premises_harmonize(spark, tables_dir)
    return land_and_read_back(src, path or new_work_dir(spark, "premises-csv"))


def fraud_csv_ingest(spark: SparkSession, csv_path: str) -> DataFrame:
    """Headed transfer CSV files read with inferred types, keeping the fraud job's columns."""
    return read_csv_inferred(spark, csv_path).select(*FRAUD_INPUT)


def premises_pinned_read(spark: SparkSession, csv_path: str, schema_path: str) -> DataFrame:
    """Later registry batches read under the stored schema, with no inference pass."""
    return read_csv_pinned(spark, csv_path, load_schema(spark, schema_path))


def premises_nested_flatten(spark: SparkSession, json_path: str) -> DataFrame:
    """Nested registry JSON read with an explicit schema and flattened."""
    return flatten_nested_registry(read_json_records(spark, json_path, NESTED_SCHEMA))

