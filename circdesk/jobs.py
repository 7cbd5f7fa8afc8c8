"""Runnable jobs: one function per report or pipeline, each ``(spark, base) -> DataFrame``.

``base`` is the folder holding the extracts (``books.parquet``,
``patrons.parquet``, ``loans.parquet``, ``loan_activity.parquet``).  Jobs that
write tables put them in a fresh folder under the cluster's shared
``spark.checkpoint.dir`` and return what they read back.  All jobs use the
default run time 2025-07-01 12:00:00 unless given ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circdesk.config import DEFAULT_AS_OF, checkpointed, new_run_dir
from circdesk.operators.quality import QualityGateError
from circdesk.plans import (
    activity, checks, circulation, cleaning, estimates, marts, publishing, recommend, refresh, reports, staging, star,
)
from circdesk.plans.mart import LibraryMart
from circdesk.plans.sql_reports import run_named_sql
from circdesk.plans.star import overdue_flag
from circdesk.plans.synth import seed_loans as _seed_loans
from circdesk.plans.versions import MartVersions
from circdesk.sources.catalog import register_table
from circdesk.sources.sinks import write_table
from circdesk.sources.tables import RawExtracts, read_raw, read_source, source_path
from circdesk.streaming import activity as streams
from circdesk.streaming.live_kpis import LiveKpis


def _mart(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> LibraryMart:
    return LibraryMart.from_path(spark, base, as_of)


# -- cleaning and checks ---------------------------------------------------------

def clean_books(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_books(read_source(spark, base, "books"))


def clean_patrons(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_patrons(read_source(spark, base, "patrons"))


def clean_loans(spark: SparkSession, base: str) -> DataFrame:
    return _mart(spark, base).loans_clean


def orphan_count(spark: SparkSession, base: str) -> DataFrame:
    m = _mart(spark, base)
    return cleaning.orphan_count(m.raw.loans, m.books_clean, m.patrons_clean, m.hot)


def quarantine_rejected_loans(spark: SparkSession, base: str) -> DataFrame:
    """Writes the cleaned loans and, beside them, the rejected rows; returns the rejected rows."""
    m = _mart(spark, base)
    out = new_run_dir(spark, "quarantine")
    m.loans_clean.write.mode("overwrite").parquet(f"{out}/loans")
    rejected = cleaning.quarantine_rejected_loans(m.raw.loans, m.books_clean, m.patrons_clean, m.hot)
    rejected.write.mode("overwrite").parquet(f"{out}/loans_rejected")
    return spark.read.parquet(f"{out}/loans_rejected")


def validate_extraction(spark: SparkSession, base: str) -> DataFrame:
    return checks.validate_extraction(read_raw(spark, base))


def check_row_count(spark: SparkSession, base: str, expected: int = 0, enforce: bool = False) -> DataFrame:
    """Compares the loans with an expected count; with ``enforce``, another count ends the run with an error."""
    check = checks.enforce_row_count if enforce else checks.check_row_count
    return check(read_source(spark, base, "loans"), "loans", expected)


def quality_gate(spark: SparkSession, base: str) -> DataFrame:
    return checks.quality_gate(read_raw(spark, base))


def post_clean_quality_report(spark: SparkSession, base: str) -> DataFrame:
    m = _mart(spark, base)
    return checks.post_clean_quality_report(m.books_clean, m.patrons_clean, m.loans_clean)


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    return checks.check_constraints(read_raw(spark, base))


# -- staging, star schema, marts ---------------------------------------------------

def load_staging(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Builds staging from the uncleaned extracts, writes it (failing if empty) and reads it back."""
    raw = read_raw(spark, base)
    out = new_run_dir(spark, "staging")
    write_table(staging.load_staging(raw.loans, raw.books, raw.patrons, as_of), out)
    return staging.require_rows(spark.read.parquet(out))


def build_dim_date(spark: SparkSession, base: str) -> DataFrame:
    return _mart(spark, base).dim_date


def build_dim_book(spark: SparkSession, base: str) -> DataFrame:
    return _mart(spark, base).dim_book


def build_dim_patron(spark: SparkSession, base: str) -> DataFrame:
    return _mart(spark, base).dim_patron


def build_fact_loans(spark: SparkSession, base: str) -> DataFrame:
    return _mart(spark, base).fact


def loan_performance_mart(spark: SparkSession, base: str) -> DataFrame:
    return _mart(spark, base).performance_mart


def monthly_kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    return _mart(spark, base).kpi


def summary_report(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Computes the report, stores it under its run date and returns the stored row."""
    m = _mart(spark, base, as_of)
    report = marts.summary_report(m.fact, as_of)
    out = new_run_dir(spark, "summary")
    refresh.store_dated(report, out)
    run_date = report.select("run_date").first()[0]
    stored = spark.read.parquet(out).filter(F.col("run_date") == F.lit(run_date))
    return stored.select(*report.columns)


def approx_summary_report(spark: SparkSession, base: str) -> DataFrame:
    return marts.approx_summary_report(_mart(spark, base).fact)


def reconcile_datamart(spark: SparkSession, base: str) -> DataFrame:
    """Counts the mart tables against staging and stores the record; returns it.

    Staging and the fact are counted as they are built, so their wide rows are neither moved nor written.
    """
    m = _mart(spark, base)
    staged = m.staging_rows
    record = marts.reconcile_datamart(
        staged.select(*staging.STAGING_COLUMNS), m.dim_book, m.dim_patron, m.dim_date, star.fact_columns(staged, m.as_of),
    )
    out = new_run_dir(spark, "validation")
    record.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# -- reports ---------------------------------------------------------------------

def top_books(spark: SparkSession, base: str) -> DataFrame:
    m = _mart(spark, base)
    return reports.top_books(m.dim_book, m.performance_mart)


def monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.monthly_trend(_mart(spark, base).kpi)


def patron_tenure_cohorts(spark: SparkSession, base: str) -> DataFrame:
    m = _mart(spark, base)
    return reports.patron_tenure_cohorts(m.fact_by_patron, m.dim_patron, m.as_of)


def genre_distribution(spark: SparkSession, base: str) -> DataFrame:
    m = _mart(spark, base)
    return reports.genre_distribution(m.fact_by_book, m.dim_book)


def weekend_utilization(spark: SparkSession, base: str) -> DataFrame:
    m = _mart(spark, base)
    return reports.weekend_utilization(m.kpi, m.dim_date)


def weekend_utilization_actual(spark: SparkSession, base: str) -> DataFrame:
    m = _mart(spark, base)
    return reports.weekend_utilization_actual(m.fact_measures, m.dim_date)


def patron_loan_summary(spark: SparkSession, base: str) -> DataFrame:
    m = _mart(spark, base)
    return reports.patron_loan_summary(m.fact_by_patron, m.dim_patron)


def book_loan_summary(spark: SparkSession, base: str) -> DataFrame:
    m = _mart(spark, base)
    return reports.book_loan_summary(m.performance_mart, m.dim_book)


def genre_monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    m = _mart(spark, base)
    return reports.genre_monthly_trend(m.performance_mart, m.dim_book)


def open_overdue_loans(spark: SparkSession, base: str) -> DataFrame:
    m = _mart(spark, base)
    return reports.open_overdue_loans(m.loans_described(("title",), ("name",)), m.as_of)


def monthly_active_patrons(spark: SparkSession, base: str) -> DataFrame:
    return reports.monthly_active_patrons(_mart(spark, base).loans_clean)


def approx_monthly_active_patrons(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_monthly_active_patrons(_mart(spark, base).loans_clean)


def approx_top_titles(spark: SparkSession, base: str) -> DataFrame:
    m = _mart(spark, base)
    return estimates.approx_top_titles(m.loans_clean, m.books_clean)


def approx_loan_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    m = _mart(spark, base)
    return estimates.approx_loan_duration_quantiles(m.fact_by_book, m.dim_book)


def sql_over_mart(spark: SparkSession, base: str, name: str = "overdue_by_genre_month",
                  args: dict | None = None) -> DataFrame:
    m = _mart(spark, base)
    layers = {
        "staging_data": lambda: m.staging, "Dim_Date": lambda: m.dim_date, "Dim_Book": lambda: m.dim_book,
        "Dim_Patron": lambda: m.dim_patron, "Fact_Loan_Transactions": lambda: m.fact,
        "Loan_Performance_Mart": lambda: m.performance_mart, "Monthly_KPI_Summary": lambda: m.kpi,
    }
    return run_named_sql(spark, layers, name, args)


# -- pipelines and sinks -------------------------------------------------------------

def daily_full_refresh(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return refresh.daily_full_refresh(read_raw(spark, base), new_run_dir(spark, "daily"), as_of)


def strict_full_refresh(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Runs the strict job until it succeeds or its quality gate ends it; returns the gate's stored rows."""
    out = new_run_dir(spark, "strict")
    try:
        return refresh.strict_full_refresh(read_raw(spark, base), out, as_of)
    except QualityGateError:
        return spark.read.parquet(f"{out}/{refresh.GATE_ROWS}")


def atomic_refresh(spark: SparkSession, base: str, previous_as_of="2025-06-30 12:00:00", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refreshes the mart for two run times, each as one version, and counts what the second changed."""
    versions = MartVersions(spark, new_run_dir(spark, "versions"))
    raw = read_raw(spark, base)
    before = versions.refresh(raw, previous_as_of)
    return versions.changes(before, versions.refresh(raw, as_of))


def publish_mart_tables(spark: SparkSession, base: str, source: str = "library_source", target: str = "library_mart",
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Registers the extracts by name in ``source``, then publishes the mart's tables in ``target``."""
    for name in RawExtracts._fields:
        register_table(spark, source, name, source_path(base, name))
    return publishing.publish_mart_tables(spark, source, target, new_run_dir(spark, "published"), as_of)


def extract_snapshots(spark: SparkSession, base: str) -> DataFrame:
    return refresh.extract_snapshots(read_raw(spark, base), new_run_dir(spark, "snapshots"))


def csv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    return refresh.csv_round_trip(read_source(spark, base, "patrons"), new_run_dir(spark, "csv") + "/patrons")


def write_table_modes(spark: SparkSession, base: str, mode: str = "replace") -> DataFrame:
    return refresh.write_twice(read_source(spark, base, "books"), new_run_dir(spark, "modes") + "/books", mode)


def seed_loans(spark: SparkSession, base: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """As many synthetic loans as the loans extract has rows, over the cleaned ids."""
    m = _mart(spark, base)
    if n is None:
        n = m.raw.loans.count()
    return _seed_loans(spark, m.books_clean.select("book_id"), m.patrons_clean.select("patron_id"), n, seed)


# -- activity feed -----------------------------------------------------------------

def late_event_audit(spark: SparkSession, base: str, max_delay_seconds: int = 3600) -> DataFrame:
    return activity.late_event_audit(read_source(spark, base, "loan_activity"), max_delay_seconds)


def upsert_loans_from_activity(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stores the cleaned loans, merges the activity feed into them in place, returns the table."""
    m = _mart(spark, base, as_of)
    path = new_run_dir(spark, "loans") + "/loans"
    activity.store_loans(m.loans_clean, path)
    activity.upsert_stored_loans(path, read_source(spark, base, "loan_activity"), as_of)
    return activity.read_stored_loans(spark, path)


def ingest_loan_activity(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "ingest")
    stream = streams.read_activity_stream(spark, source_path(base, "loan_activity"))
    streams.start_event_ingest(stream, f"{run}/events", f"{run}/_checkpoint")
    return streams.read_events(spark, f"{run}/events")


def stream_daily_desk_activity(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "desk")
    stream = streams.read_activity_stream(spark, source_path(base, "loan_activity"))
    streams.start_daily_desk_activity(stream, f"{run}/daily", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/daily").select(*streams.DAILY_COLUMNS)


def stream_loan_state(spark: SparkSession, base: str) -> DataFrame:
    run = new_run_dir(spark, "loan_state")
    stream = streams.read_activity_stream(spark, source_path(base, "loan_activity"))
    streams.start_loan_state(stream, f"{run}/state", f"{run}/_checkpoint")
    return spark.read.parquet(f"{run}/state").select(*streams.LOAN_STATE_COLUMNS)


def live_monthly_kpis(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Starts the monthly figures from the cleaned loans, then keeps them current with the activity stream."""
    live = LiveKpis(spark, new_run_dir(spark, "live_kpis"), as_of)
    live.start_from(_mart(spark, base, as_of).loans_clean)
    live.follow(streams.read_activity_stream(spark, source_path(base, "loan_activity")))
    return live.table()


# -- learned reports -------------------------------------------------------------------

def overdue_risk_scores(spark: SparkSession, base: str) -> DataFrame:
    from circdesk.plans import models

    m = _mart(spark, base)
    loans = m.loans_described(("genre",), ("membership_date",)).withColumn("is_overdue", overdue_flag())
    return models.overdue_risk_scores(loans, None, m.as_of, m.hot._asdict())


def monthly_loan_forecast(spark: SparkSession, base: str) -> DataFrame:
    from circdesk.plans import models

    return models.monthly_loan_forecast(_mart(spark, base).kpi)


def incremental_refresh(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, parts: int = 3) -> DataFrame:
    """Lands the extracts in ``parts`` batches in insertion order, folding each into the stored mart.

    The second batch is offered twice to show that a processed batch is
    skipped.  Returns the reconciliation of the stored mart after the last batch.
    """
    from circdesk.plans.incremental import IncrementalRefresh, split_in_landing_order

    refresh_job = IncrementalRefresh(spark, new_run_dir(spark, "incremental"), as_of)
    batches = split_in_landing_order(read_raw(spark, base), parts)
    for i, batch in enumerate(batches, start=1):
        refresh_job.process(f"batch-{i}", batch)
    if parts > 1:
        refresh_job.process("batch-2", batches[1])
    return refresh_job.reconcile()


def book_availability(spark: SparkSession, base: str) -> DataFrame:
    m = _mart(spark, base)
    return reports.book_availability(m.loans_clean, m.books_clean)


def patron_return_punctuality(spark: SparkSession, base: str) -> DataFrame:
    m = _mart(spark, base)
    return reports.patron_return_punctuality(m.loans_clean, m.patrons_clean, DEFAULT_AS_OF)


def peak_copies_on_loan(spark: SparkSession, base: str) -> DataFrame:
    m = _mart(spark, base)
    return reports.peak_copies_on_loan(m.loans_clean, m.books_clean, DEFAULT_AS_OF)


# -- accounts, desk records and loan periods ---------------------------------------------

def merge_duplicate_patrons(spark: SparkSession, base: str) -> DataFrame:
    """Writes the patrons that are kept and all loans under kept accounts; returns what became of each account."""
    m = _mart(spark, base)
    out = new_run_dir(spark, "merged")
    accounts = checkpointed(circulation.patron_accounts(m.raw.patrons), "accounts")
    patrons, loans = circulation.merge_accounts(accounts, m.patrons_clean, m.stored_loans, m.hot.patron_id)
    write_table(patrons, f"{out}/patrons")
    write_table(loans, f"{out}/loans")
    return circulation.account_report(accounts, m.stored_loans)


def reconcile_loans_with_activity(spark: SparkSession, base: str) -> DataFrame:
    """Compares the loans extract with the state of each loan in the desk's feed."""
    state = streams.loan_state(read_source(spark, base, "loan_activity"))
    return circulation.loan_differences(read_source(spark, base, "loans"), state)


def loan_return_curve(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return circulation.loan_return_curve(_mart(spark, base, as_of).loans_described(("genre",)), as_of)


def backfill_daily_reports(spark: SparkSession, base: str, first_date: str = "2025-01-01", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stores a summary report for every past run date, beside those of the daily runs, and returns them."""
    reports_of_days = circulation.daily_reports(_mart(spark, base, as_of).loans_clean, first_date, as_of)
    out = f"{new_run_dir(spark, 'backfill')}/reports/summary"
    refresh.store_dated(reports_of_days.withColumn("execution_time_sec", F.lit(None).cast("double")), out)
    return spark.read.parquet(out).select(*reports_of_days.columns)


def anonymous_loan_figures(spark: SparkSession, base: str, min_patrons: int = 5) -> DataFrame:
    return circulation.anonymous_loan_figures(_mart(spark, base).loans_described(("title", "genre")), min_patrons)


def profile_extracts(spark: SparkSession, base: str) -> DataFrame:
    """Profiles every column of the three extracts."""
    books, patrons, loans = (circulation.profile_table(table, name) for name, table in read_raw(spark, base)._asdict().items())
    return books.unionByName(patrons).unionByName(loans).select(
        "table_name", "column_name", "total_rows", "null_rows", "blank_rows", "distinct_values", "min_value", "max_value",
        "max_length", "top_value", "top_rows",
    )


def recommend_books(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = _mart(spark, base)
    return recommend.recommend_books(m.stored_loans, m.books_clean, as_of)
