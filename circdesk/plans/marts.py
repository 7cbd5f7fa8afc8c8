"""Aggregate marts, the daily summary report and the row-count reconciliation."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circdesk.config import as_of_text
from circdesk.functions.numeric import ratio_or_zero


def dated_fact(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows with the year and month of their loan date; rows without a dated match are left out.

    The calendar has one row per day of a bounded span, so it is broadcast.
    """
    cal = dim_date.select(F.col("date_key").alias("loan_date_key"), "year", "month").filter(F.col("year").isNotNull())
    return fact.join(F.broadcast(cal), "loan_date_key", "inner")


def loan_performance_mart(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Loans, mean days loaned, overdue count and overdue rate per book and loan month."""
    dated = dated_fact(fact, dim_date).filter(F.col("book_key").isNotNull())
    return (
        dated.groupBy("book_key", "year", "month")
        .agg(
            F.sum("loan_count").cast("long").alias("total_loans"),
            F.avg("days_loaned").alias("avg_days_loaned"),
            F.sum("is_overdue").cast("long").alias("total_overdue"),
        )
        .withColumn("monthly_overdue_rate", ratio_or_zero(F.col("total_overdue"), F.col("total_loans")))
    )


def monthly_kpi_summary(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Library-wide loan volume, mean days, overdue volume and overdue rate per loan month."""
    return (
        dated_fact(fact, dim_date)
        .groupBy("year", "month")
        .agg(
            F.sum("loan_count").cast("long").alias("monthly_loan_volume"),
            F.avg("days_loaned").alias("avg_loan_duration_system"),
            F.sum("is_overdue").cast("long").alias("total_overdue_volume"),
        )
        .withColumn("overdue_rate_kpi", ratio_or_zero(F.col("total_overdue_volume"), F.col("monthly_loan_volume")))
    )


_SUMS = ("loans", "days", "dated", "overdue")


def month_sums(dated: DataFrame, *by: str) -> DataFrame:
    """Loans, days loaned, loans with such days, and overdue loans of dated fact rows, per month and ``by``.

    Sums of parts of a fact add up to those of the whole, so stored sums stand in for its rows.
    """
    return dated.groupBy(*by, "year", "month").agg(
        F.sum("loan_count").alias("loans"), F.sum("days_loaned").alias("days"), F.count("days_loaned").alias("dated"),
        F.sum("is_overdue").alias("overdue"),
    )


def kpis_from_sums(sums: DataFrame) -> DataFrame:
    """The monthly KPI summary from any number of ``month_sums`` rows per month."""
    return sums.groupBy("year", "month").agg(*(F.sum(c).alias(c) for c in _SUMS)).select(
        "year", "month", F.col("loans").alias("monthly_loan_volume"),
        F.try_divide(F.col("days").cast("double"), F.col("dated")).alias("avg_loan_duration_system"),
        F.col("overdue").alias("total_overdue_volume"), ratio_or_zero(F.col("overdue"), F.col("loans")).alias("overdue_rate_kpi"),
    )


SUMMARY_SCHEMA = (
    "run_date date, total_records_fact bigint, unique_books bigint, unique_patrons bigint, "
    "avg_loan_duration double, total_overdue bigint, execution_time_sec double"
)


def _summary(fact: DataFrame, as_of, distinct) -> DataFrame:
    spark = fact.sparkSession
    started = time.perf_counter()
    row = fact.agg(
        F.count(F.lit(1)).alias("total_records_fact"),
        distinct("book_key").alias("unique_books"),
        distinct("patron_key").alias("unique_patrons"),
        F.avg("days_loaned").alias("avg_loan_duration"),
        F.sum("is_overdue").cast("long").alias("total_overdue"),
    ).first()
    elapsed = round(time.perf_counter() - started, 2)
    import datetime as dt

    run_date = dt.date.fromisoformat(as_of_text(as_of)[:10])
    return spark.createDataFrame(
        [(run_date, row["total_records_fact"], row["unique_books"], row["unique_patrons"],
          row["avg_loan_duration"], row["total_overdue"] or 0, float(elapsed))],
        SUMMARY_SCHEMA,
    )


def summary_report(fact: DataFrame, as_of=None) -> DataFrame:
    """Headline figures of the fact for one run date, with exact distinct counts.

    The figures come from one aggregation; the one-row result is timed and
    returned as a small DataFrame.
    """
    return _summary(fact, as_of, F.count_distinct)


def approx_summary_report(fact: DataFrame, as_of=None, rsd: float = 0.005) -> DataFrame:
    """The summary report with HyperLogLog++ estimates of distinct books and patrons.

    The sketches merge map-side, so no distinct key set is ever shuffled.
    """
    def est(c):
        return F.approx_count_distinct(c, rsd).cast("long")

    return _summary(fact, as_of, est)


RECONCILE_SCHEMA = "table_name string, row_count bigint, staging_count bigint, status string"


def reconcile_counts(spark: SparkSession, counts: dict[str, int], staging_count: int) -> DataFrame:
    """Label the dimensions present or empty and the fact plausible against staging; never raises."""
    rows = []
    for name in ("Dim_Book", "Dim_Patron", "Dim_Date"):
        n = counts[name]
        rows.append((name, n, staging_count, "TABLE OK" if n > 0 else "TABLE EMPTY"))
    n = counts["Fact_Loan_Transactions"]
    status = "Row count is valid" if n <= staging_count else "Unexpectedly larger than staging"
    rows.append(("Fact_Loan_Transactions", n, staging_count, status))
    return spark.createDataFrame(rows, RECONCILE_SCHEMA)


def reconcile_datamart(
    staging: DataFrame, dim_book: DataFrame, dim_patron: DataFrame, dim_date: DataFrame, fact: DataFrame
) -> DataFrame:
    """Count the four mart tables and staging in one job and label them."""
    spark = staging.sparkSession
    names = ["staging", "Dim_Book", "Dim_Patron", "Dim_Date", "Fact_Loan_Transactions"]
    frames = [staging, dim_book, dim_patron, dim_date, fact]
    counted = None
    for name, df in zip(names, frames):
        one = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n")
        counted = one if counted is None else counted.unionByName(one)
    counts = {r["t"]: r["n"] for r in counted.collect()}
    return reconcile_counts(spark, counts, counts.pop("staging"))
