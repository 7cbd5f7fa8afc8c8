"""Whole versions of the mart, tables by name, and checks that end a run.  All rows are made up for the test."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from circdesk.plans import refresh
from circdesk.plans.mart import LibraryMart
from circdesk.plans.publishing import publish_mart_tables
from circdesk.sources.catalog import register_table
from test_pipeline_steps import raw

AS_OF = "2024-03-01 12:00:00"
NEW_LOAN = ("L000003", "B00001", "P00001", "2024-02-20 10:00:00", "2024-02-27", None, "On Loan", 3)


def bag(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_publishing_replaces_tables_by_name(spark, scratch):
    source, target = "test_source", "test_mart"
    extracts = raw(spark)
    for name, rows in extracts._asdict().items():
        rows.write.parquet(f"{scratch}/{name}")
        register_table(spark, source, name, f"{scratch}/{name}")
    spark.range(3).toDF("old_column").write.parquet(f"{scratch}/old")
    register_table(spark, target, "Dim_Book", f"{scratch}/old")
    register_table(spark, target, "kept", f"{scratch}/old")
    full = LibraryMart(extracts, AS_OF)
    expected = {
        "staging_data": full.staging, "Dim_Date": full.dim_date, "Dim_Book": full.dim_book, "Dim_Patron": full.dim_patron,
        "Fact_Loan_Transactions": full.fact, "Loan_Performance_Mart": full.performance_mart, "Monthly_KPI_Summary": full.kpi,
    }
    for run in ("one", "two"):
        report = publish_mart_tables(spark, source, target, f"{scratch}/{run}", AS_OF)
        assert {r[0]: tuple(r[1:]) for r in report.collect()} == {n: (t.count(), len(t.columns)) for n, t in expected.items()}
        for name, table in expected.items():
            published = spark.read.table(f"{target}.{name}")
            assert published.dtypes == table.dtypes and bag(published) == bag(table), name
    folders = {file.parent for file in Path(scratch, "two").rglob("*.parquet")}
    assert sum({"loan_id", "book_title"} <= set(spark.read.parquet(str(f)).columns) for f in folders) == 1  # staging is written once
    assert spark.read.table(f"{target}.kept").columns == ["old_column"]
    # The files of the table that was replaced still serve those who read them.
    assert spark.read.parquet(f"{scratch}/old").count() == 3
    spark.sql(f"DROP TABLE {source}.patrons")
    with pytest.raises(AnalysisException, match="patrons"):
        publish_mart_tables(spark, source, target, f"{scratch}/three", AS_OF)
    assert spark.read.table(f"{target}.Dim_Book").count() == 2
