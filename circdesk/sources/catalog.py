"""Tables by name: reading extracts from a catalogue database and putting stored tables there.

A published table is complete on shared storage before its name points to it,
and it gets a folder of its own each time, so a failed run never damages the
table that readers use.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from circdesk.sources.tables import RawExtracts


def qualified(*names: str) -> str:
    """Names joined by dots, quoted so that any name is taken as it is."""
    return ".".join(f"`{name.replace('`', '``')}`" for name in names)


def register_table(spark: SparkSession, database: str, name: str, path: str, columns: Sequence[str] | None = None) -> None:
    """Let ``database.name`` stand for the parquet files at ``path``, whatever it stood for before.

    The table has the files' ``columns`` that are named, all by default.

    The files of an earlier table stay where they are, so who reads them now can
    finish.  Dropping a table whose files the catalogue manages would delete
    them; such a table is kept under a name of its own instead.
    """
    table = qualified(database, name)
    schema = spark.read.parquet(path).schema
    if columns is not None:
        schema = StructType([schema[c] for c in columns])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {qualified(database)}")
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType == "MANAGED":
            spark.sql(f"ALTER TABLE {table} RENAME TO {qualified(database, f'{name}_until_{uuid.uuid4().hex[:12]}')}")
        else:
            spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=path, source="parquet", schema=schema)


def read_named_extracts(spark: SparkSession, database: str) -> RawExtracts:
    """``books``, ``patrons`` and ``loans`` of a database; fails if one doesn't exist."""
    return RawExtracts(*(spark.read.table(qualified(database, name)) for name in RawExtracts._fields))
