"""Named external tables over delimited files left in place."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_location(spark: SparkSession, database: str, table: str) -> str | None:
    """Location of an existing table, or None when it is absent."""
    if not spark.catalog.tableExists(f"{database}.{table}"):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {_ident(database)}.{_ident(table)}").collect():
        if row[0] == "Location":
            return row[1]
    return None


def register_delimited_table(
    spark: SparkSession,
    database: str,
    table: str,
    columns_ddl: str,
    location: str,
    sep: str = ",",
    header: bool = False,
    database_location: str | None = None,
) -> DataFrame:
    """Create ``database`` and the external ``table`` over ``location`` if absent; scan it by name.

    The files are not copied and dropping the table leaves them in place. ``CHAR(n)``
    columns read back blank-padded to ``n`` characters, and a field that does not parse
    as its column type (such as a text cell in an INT column) reads as null.
    Re-running with the same arguments changes nothing.
    """
    db_loc = f" LOCATION {_quote(database_location)}" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}{db_loc}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_ident(database)}.{_ident(table)} ({columns_ddl}) "
        f"USING csv OPTIONS (sep {_quote(sep)}, header {_quote(str(header).lower())}, "
        f"mode 'PERMISSIVE', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false') "
        f"LOCATION {_quote(location)}"
    )
    return spark.table(f"{database}.{table}")
