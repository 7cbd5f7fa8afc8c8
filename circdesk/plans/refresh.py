"""The daily jobs: land snapshots, gate or clean, and rebuild every mart layer.

Each layer is written to ``<out>/<table>`` and read back before the next layer
uses it, so a lost executor costs at most the current layer and a rerun after a
failure rebuilds everything from the extracts.  Nothing is overwritten by a
plan that still reads it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circdesk.config import DEFAULT_AS_OF, as_of_text
from circdesk.plans import checks, cleaning, marts, star, staging
from circdesk.plans.mart import LibraryMart
from circdesk.sources.csv import read_csv_snapshot, write_csv_snapshot
from circdesk.sources.schemas import PATRONS
from circdesk.sources.sinks import overwrite_partitions, write_counted, write_table
from circdesk.sources.tables import RawExtracts

MART_TABLES = ("Dim_Date", "Dim_Book", "Dim_Patron", "Fact_Loan_Transactions", "Loan_Performance_Mart",
               "Monthly_KPI_Summary")
# Where a strict run keeps the rows of its quality gate.
GATE_ROWS = "quality/gate"


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path, "replace")
    return spark.read.parquet(path)


def _run_date(as_of) -> dt.date:
    return dt.date.fromisoformat(as_of_text(as_of)[:10])


def extract_snapshots(raw: RawExtracts, out: str) -> DataFrame:
    """Land each raw table as a headed CSV snapshot under ``<out>/<table>``, replacing the previous one.

    Returns one row per table with the number of rows in its snapshot.
    """
    spark = raw.books.sparkSession
    rows = [(name, write_csv_snapshot(getattr(raw, name), f"{out}/{name}")) for name in ("books", "patrons", "loans")]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def build_star(spark: SparkSession, stage: DataFrame, out: str, as_of, hot: cleaning.LoanHotKeys) -> dict:
    """Write the calendar, dimensions, fact and marts from a stored staging table."""
    tables: dict[str, DataFrame] = {}
    tables["Dim_Date"] = _stored(spark, star.build_dim_date(stage, as_of), f"{out}/Dim_Date")
    tables["Dim_Book"] = _stored(spark, star.build_dim_book(stage), f"{out}/Dim_Book")
    tables["Dim_Patron"] = _stored(spark, star.build_dim_patron(stage), f"{out}/Dim_Patron")
    fact = star.build_fact_loans(stage, tables["Dim_Book"], tables["Dim_Patron"], as_of, hot.book_id, hot.patron_id)
    tables["Fact_Loan_Transactions"] = _stored(spark, fact, f"{out}/Fact_Loan_Transactions")
    f, d = tables["Fact_Loan_Transactions"], tables["Dim_Date"]
    tables["Loan_Performance_Mart"] = _stored(spark, marts.loan_performance_mart(f, d), f"{out}/Loan_Performance_Mart")
    tables["Monthly_KPI_Summary"] = _stored(spark, marts.monthly_kpi_summary(f, d), f"{out}/Monthly_KPI_Summary")
    return tables


def store_dated(df: DataFrame, path: str) -> None:
    """Keep one record per run date; a rerun for the same date replaces only that date."""
    overwrite_partitions(df, path, ["run_date"])


def write_mart_tables(mart: LibraryMart, out: str, copy_staging: bool = True) -> dict[str, int]:
    """Write staging, the star schema and both marts to ``<out>/<table>``; return each table's rows.

    The marts start from the stored fact and calendar.  Without ``copy_staging``, staging
    stays only where ``mart`` keeps it beside its surrogate keys.
    """
    spark = mart.spark
    layers = {
        "staging_data": lambda: mart.staging,
        "Dim_Date": lambda: mart.dim_date,
        "Dim_Book": lambda: mart.dim_book,
        "Dim_Patron": lambda: mart.dim_patron,
        "Fact_Loan_Transactions": lambda: mart.fact_beside_staging,
        "Loan_Performance_Mart": lambda: marts.loan_performance_mart(stored("Fact_Loan_Transactions"), stored("Dim_Date")),
        "Monthly_KPI_Summary": lambda: marts.monthly_kpi_summary(stored("Fact_Loan_Transactions"), stored("Dim_Date")),
    }

    if not copy_staging:
        del layers["staging_data"]

    def stored(name: str) -> DataFrame:
        return spark.read.parquet(f"{out}/{name}")

    return {name: write_counted(layer(), f"{out}/{name}") for name, layer in layers.items()}


def daily_full_refresh(raw: RawExtracts, out: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The daily job in repair mode: clean the extracts, rebuild every layer, reconcile, report.

    Fails if an extract is empty or staging is empty.  Writes the cleaned
    tables, the quarantined loans, the post-clean quality report, staging, the
    star schema, both marts, the dated summary report and the dated
    reconciliation record.  Returns the reconciliation rows.

    The loans are cleaned once.  Surrogate keys are assigned first, so one pair
    of joins yields staging rows that already carry their keys and the fact is
    a projection of them (``LibraryMart``).
    """
    spark = raw.books.sparkSession
    checks.validate_extraction(raw)
    mart = LibraryMart(raw, as_of, store=out)
    # All later layers start from the stored tables.
    books_c = mart.books_clean = _stored(spark, mart.books_clean, f"{out}/cleaned/books")
    patrons_c = mart.patrons_clean = _stored(spark, mart.patrons_clean, f"{out}/cleaned/patrons")
    loans_c = mart.stored_loans
    write_table(cleaning.quarantine_rejected_loans(raw.loans, books_c, patrons_c, mart.hot),
                f"{out}/cleaned/loans_rejected")
    write_table(checks.post_clean_quality_report(books_c, patrons_c, loans_c), f"{out}/quality/post_clean")

    counts = write_mart_tables(mart, out)
    if not counts["staging_data"]:
        raise staging.StagingEmptyError("staging is empty")

    fact = spark.read.parquet(f"{out}/Fact_Loan_Transactions")
    store_dated(marts.summary_report(fact, as_of), f"{out}/reports/summary")
    record = marts.reconcile_counts(spark, counts, counts["staging_data"])
    store_dated(record.withColumn("run_date", F.lit(_run_date(as_of))), f"{out}/validation/reconciliation")
    return record


def strict_full_refresh(raw: RawExtracts, out: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The daily job in the source's strict order.

    Validates the extracts, writes staging from the *uncleaned* extracts, then
    runs the quality gate and stores its rows.  A failed rule ends the job with
    ``QualityGateError``, which names the table and its number of failed rules;
    only if every rule passes are the star schema and marts built from that
    staging.  Returns the stored gate rows.
    """
    spark = raw.books.sparkSession
    checks.validate_extraction(raw)
    hot = cleaning.loan_hot_keys(raw.loans)
    stage = _stored(spark, staging.load_staging(raw.loans, raw.books, raw.patrons, as_of, hot), f"{out}/staging_data")
    staging.require_rows(stage)
    gate = checks.enforce_quality_gate(raw, f"{out}/{GATE_ROWS}")
    build_star(spark, stage, out, as_of, hot)
    return gate


def csv_round_trip(patrons: DataFrame, path: str) -> DataFrame:
    """Land patrons as a snapshot and read it back with the declared schema, missing-value tokens as NULL."""
    from circdesk.sources.csv import null_missing_tokens

    write_csv_snapshot(patrons, path)
    return null_missing_tokens(read_csv_snapshot(patrons.sparkSession, path, PATRONS))


def write_twice(df: DataFrame, target: str, mode: str) -> DataFrame:
    """Write ``df`` twice to an empty ``target`` in ``mode`` and read the target back.

    In ``fail`` mode the second write must be refused, which leaves the first
    one as it is; any other error is raised.
    """
    spark = df.sparkSession
    write_table(df, target, mode)
    try:
        write_table(df, target, mode)
    except AnalysisException as error:
        if mode != "fail" or error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        return spark.read.parquet(target)
    if mode == "fail":
        raise RuntimeError("fail mode accepted a second write")
    return spark.read.parquet(target)
