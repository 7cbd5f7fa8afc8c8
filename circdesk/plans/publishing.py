"""Publishing the mart under table names, from extracts that are read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from circdesk.config import DEFAULT_AS_OF
from circdesk.plans import checks
from circdesk.plans.mart import LibraryMart
from circdesk.plans.refresh import write_mart_tables
from circdesk.plans.staging import STAGING_COLUMNS
from circdesk.sources.catalog import qualified, read_named_extracts, register_table


def publish_mart_tables(spark: SparkSession, source: str, target: str, out: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the mart from the extracts in the database ``source`` and publish its tables in ``target``.

    All tables are first written under ``out``, a folder for this run alone;
    then each name is made to stand for its new table, and earlier tables are
    let go.  Staging is written once, with the keys that the fact is made from;
    its table leaves these out.  Returns each table's name and what it holds when read back by name.
    """
    raw = read_named_extracts(spark, source)
    checks.validate_extraction(raw)
    mart = LibraryMart(raw, as_of, store=f"{out}/layers")
    names = list(write_mart_tables(mart, out, copy_staging=False))
    register_table(spark, target, "staging_data", mart.keyed_staging_path, STAGING_COLUMNS)
    for name in names:
        register_table(spark, target, name, f"{out}/{name}")
    published = [(name, spark.read.table(qualified(target, name))) for name in ("staging_data", *names)]
    return spark.createDataFrame(
        [(name, table.count(), len(table.columns)) for name, table in published],
        "table_name string, row_count bigint, column_count int",
    )
