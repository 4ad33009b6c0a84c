"""Delimited files: inferred, positional and schema-pinned reads, and lossless landing.

Spark's CSV writer trims blanks by default and writes ``timestamp_ntz`` to the
millisecond; the options below keep blanks and microseconds so that a landed table
reads back equal to the source (an empty text value reads back as null).
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewise.workspace import new_work_dir

log = logging.getLogger(__name__)

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Files with line breaks inside texts cannot be split, so each holds about one task's rows.
ROWS_PER_FILE = 1_000_000

# Options shared by writers and readers so a round trip is exact.
LOSSLESS_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT + "XXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",", schema_path: str | None = None) -> DataFrame:
    """Header names and types inferred from all values (one extra pass over the data).

    The inferred schema is stored at ``schema_path`` (a new shared folder by default), so
    later batches can be read under it with :func:`load_schema` and :func:`read_csv_pinned`
    instead of paying for inference again.
    """
    df = spark.read.options(**LOSSLESS_OPTIONS).csv(path, sep=sep, header=True, inferSchema=True)
    stored = store_schema(spark, df.schema, schema_path or new_work_dir(spark, "inferred-schema"))
    log.info("inferred schema of %s stored at %s", path, stored)
    return df


def read_csv_raw(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Positional read: columns ``_c0 ...`` as text, header line kept as a data row."""
    return spark.read.options(**LOSSLESS_OPTIONS).csv(path, sep=sep, header=False)


def read_csv_pinned(spark: SparkSession, path: str, schema: StructType | str, header: bool = True,
                    sep: str = ",", line_breaks: bool = False) -> DataFrame:
    """Read under a stored schema with no inference pass; unparsable fields become null.

    With ``line_breaks``, quoted texts may hold line breaks; each file is then read by one task.
    """
    st = schema_from_json(schema) if isinstance(schema, str) and schema.lstrip().startswith("{") else schema
    return (
        spark.read.options(**LOSSLESS_OPTIONS)
        .schema(st)
        .option("mode", "PERMISSIVE")
        .option("multiLine", line_breaks)
        .csv(path, sep=sep, header=header, enforceSchema=True)
    )


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> str:
    """Land ``df`` as delimited text files of at most ``ROWS_PER_FILE`` rows in a new folder.

    Fields holding the separator or a quote are quoted; nulls become empty fields.
    """
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).options(**LOSSLESS_OPTIONS).csv(path, sep=sep, header=header)
    return path


def schema_to_json(schema: StructType) -> str:
    """Portable JSON text of a schema (Spark's own format)."""
    return schema.json()


def schema_from_json(text: str) -> StructType:
    """Inverse of :func:`schema_to_json`."""
    return StructType.fromJson(json.loads(text))


def store_schema(spark: SparkSession, schema: StructType, path: str) -> str:
    """Write the schema JSON as a one-line text file that later batches can load."""
    spark.createDataFrame([(schema_to_json(schema),)], "value string").coalesce(1).write.mode(
        "errorifexists"
    ).text(path)
    return path


def load_schema(spark: SparkSession, path: str) -> StructType:
    """Read a schema stored by :func:`store_schema` (a single small row)."""
    rows = spark.read.text(path).limit(1).collect()
    if not rows:
        raise ValueError(f"no schema stored at {path}")
    return schema_from_json(rows[0][0])
