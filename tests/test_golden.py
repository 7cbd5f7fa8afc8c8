"""A small hand-made library worked through by hand: every layer of the mart and every report.

The books, patrons and loans below are made up for the test.  Run time is
2024-03-20 12:00:00, so "today" is 2024-03-20.
"""

import datetime as dt

import pytest

from circdesk.plans import cleaning, estimates, marts, reports
from circdesk.plans.mart import LibraryMart
from circdesk.plans.sql_reports import run_named_sql
from circdesk.sources.schemas import BOOKS, LOANS, PATRONS
from circdesk.sources.tables import RawExtracts

AS_OF = "2024-03-20 12:00:00"
D = dt.date
T = dt.datetime

BOOK_ROWS = [
    ("B1", "Dune", "A. Writer", "9780000000001", "Fiction", "2019-05-01", 2, 1),
    ("B2", "Dune", "B. Writer", "9780000000002", "Science", "2020-01-01", 1, 2),
    ("B3", " Atlas\t", "C. Writer", "9780000000003", "Travel", "2024-02-30", 3, 3),
    ("B4", "Unread", "D. Writer", None, "Art", None, 1, 4),
    ("B1", "Dune (reprint)", "A. Writer", "9780000000001", "fiction", "2021-01-01", 1, 5),
]
PATRON_ROWS = [
    ("P1", "Ann", "1 Road, Town", "ann@example.org", "0812", "2023-09-22", 1),
    ("P2", " Bob ", "2 Road, Town", "bob@example.org", "+62 81", "2023-09-23", 2),
    ("P3", "Cy", None, None, None, "2020-01-01", 3),
    ("P4", "Dee", "4 Road", "dee@example.org", None, "not-a-date", 4),
]
LOAN_ROWS = [
    ("L000001", "B2", "P2", "2024-02-01 10:00:00", "2024-02-08", "2024-02-08", "Returned", 1),
    ("L000001", "B2", "P2", "2024-02-01 10:00:00", "2024-02-08", "2024-02-08", "Returned", 1),  # landed twice
    ("L000002", "B1", "P1", "2024-02-03 00:00:00", "2024-02-10", "2024-02-12", "Returned", 2),
    ("L000003", "B1", "P2", "2024-03-01 09:00:00", "2024-03-10", None, "Overdue", 3),
    ("L000004", "B3", "P1", "2024-03-10 15:00:00", "2024-03-20", None, "On Loan", 4),
    ("L000005", "B3", "P1", "2024-03-20 08:00:00", "2024-03-27", "2024-03-20", "Returned", 5),
    ("L000006", "B9", "P2", "2024-03-05 10:00:00", "2024-03-12", "2024-03-07", "Returned", 6),
    ("L000007", "B3", "P4", "2024-03-05 11:00:00", "2024-03-12", "not-a-date", "Lost", 7),
    ("L000008", "B1", None, "2024-03-06 11:00:00", "2024-03-13", None, "On Loan", 8),
    ("L000002", "B1", "P1", "2024-02-03 00:00:00", "2024-02-10", None, "Overdue", 20),
]


@pytest.fixture(scope="module")
def mart(spark):
    raw = RawExtracts(
        spark.createDataFrame(BOOK_ROWS, BOOKS),
        spark.createDataFrame(PATRON_ROWS, PATRONS),
        spark.createDataFrame(LOAN_ROWS, LOANS),
    )
    return LibraryMart(raw, AS_OF)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cleaning(mart):
    assert rows(mart.books_clean, "book_id", "title", "publication_date") == [
        ("B1", "Dune", D(2019, 5, 1)), ("B2", "Dune", D(2020, 1, 1)), ("B3", "Atlas", None), ("B4", "Unread", None)]
    assert rows(mart.patrons_clean, "patron_id", "name", "membership_date")[1] == ("P2", "Bob", D(2023, 9, 23))
    assert [r[0] for r in rows(mart.loans_clean, "loan_id")] == [
        "L000001", "L000002", "L000003", "L000004", "L000005", "L000007"]
    l2 = mart.loans_clean.filter("loan_id = 'L000002'").first()
    assert l2["status"] == "Returned" and l2["return_date"] == D(2024, 2, 12)
    assert cleaning.orphan_count(mart.raw.loans, mart.books_clean, mart.patrons_clean).first()[0] == 1
    q = cleaning.quarantine_rejected_loans(mart.raw.loans, mart.books_clean, mart.patrons_clean)
    assert rows(q, "loan_id", "src_rowid", "reason") == [
        ("L000001", 1, "duplicate_key"), ("L000002", 20, "duplicate_key"), ("L000006", 6, "unknown_book"),
        ("L000008", 8, "missing_required")]


def test_staging(mart):
    got = {r["loan_id"]: (r["duration_days"], r["is_late"]) for r in mart.staging.collect()}
    assert got == {"L000001": (6, False), "L000002": (9, True), "L000003": (19, True), "L000004": (9, True),
                   "L000005": (-1, False), "L000007": (15, True)}


def test_dimensions(mart):
    assert rows(mart.dim_book, "book_key", "book_id", "book_title", "genre") == [
        (1, "B2", "Dune", "Science"), (2, "B1", "Dune", "Fiction"), (3, "B3", "Atlas", "Travel")]
    assert rows(mart.dim_patron, "patron_key", "patron_id", "patron_name", "membership_date") == [
        (1, "P2", "Bob", D(2023, 9, 23)), (2, "P1", "Ann", D(2023, 9, 22)), (3, "P4", "Dee", None)]
    cal = mart.dim_date
    assert cal.count() == 547
    assert cal.filter("is_weekend = 1").count() == 156 and cal.filter("is_weekend = 0").count() == 390
    unknown = cal.filter("date_key = -1").first()
    assert unknown["day_name"] == "Unknown" and unknown["year"] is None
    assert cal.filter("date_key = 20240323").first()["day_name"] == "Saturday"


def test_fact(mart):
    got = {r["loan_id"]: (r["book_key"], r["patron_key"], r["loan_date_key"], r["return_date_key"],
                          r["days_loaned"], r["is_overdue"]) for r in mart.fact.collect()}
    assert got == {
        "L000001": (1, 1, 20240201, 20240208, 6, 0),
        "L000002": (2, 2, 20240203, 20240212, 9, 1),
        "L000003": (2, 1, 20240301, -1, 18, 1),
        "L000004": (3, 2, 20240310, -1, 9, 0),
        "L000005": (3, 2, 20240320, 20240320, -1, 0),
        "L000007": (3, 3, 20240305, -1, 14, 0),
    }


def test_marts(mart):
    perf = rows(mart.performance_mart, "book_key", "year", "month", "total_loans", "avg_days_loaned",
                "total_overdue", "monthly_overdue_rate")
    assert perf[:3] == [(1, 2024, 2, 1, 6.0, 0, 0.0), (2, 2024, 2, 1, 9.0, 1, 1.0), (2, 2024, 3, 1, 18.0, 1, 1.0)]
    assert perf[3][:4] == (3, 2024, 3, 3) and perf[3][4] == pytest.approx(22 / 3)
    assert rows(mart.kpi, "year", "month", "monthly_loan_volume", "avg_loan_duration_system",
                "total_overdue_volume", "overdue_rate_kpi") == [(2024, 2, 2, 7.5, 1, 0.5), (2024, 3, 4, 10.0, 1, 0.25)]


def test_reports(mart):
    assert [tuple(r) for r in reports.monthly_trend(mart.kpi).collect()] == [
        (2024, 2, 2, 50.0, 7.5), (2024, 3, 4, 25.0, 10.0)]
    assert [tuple(r) for r in mart.top_books().collect()] == [("Atlas", 3), ("Dune", 3)]
    assert [tuple(r) for r in reports.genre_distribution(mart.fact, mart.dim_book).collect()] == [
        ("Travel", 3, 7.3), ("Fiction", 2, 13.5), ("Science", 1, 6.0)]
    assert rows(reports.patron_tenure_cohorts(mart.fact, mart.dim_patron, AS_OF), "cohort", "transactions",
                "avg_days_loaned") == [("established", 4, 7.8), ("new", 2, 12.0)]
    assert [tuple(r) for r in reports.weekend_utilization(mart.kpi, mart.dim_date).collect()] == [
        ("weekend", 56, 0.0), ("weekday", 126, 0.0)]
    actual = [tuple(r) for r in reports.weekend_utilization_actual(mart.fact, mart.dim_date).collect()]
    assert [a[:3] for a in actual] == [("weekend", 2, 14), ("weekday", 4, 35)]
    assert actual[0][3] == pytest.approx(2 / 14) and actual[1][3] == pytest.approx(4 / 35)
    overdue = rows(reports.open_overdue_loans(mart.staging, AS_OF), "loan_id", "days_past_due")
    assert overdue == [("L000003", 10), ("L000007", 8)]
    active = rows(reports.monthly_active_patrons(mart.loans_clean), "year", "month", "loans", "active_patrons",
                  "active_books")
    assert active == [(2024, 2, 2, 2, 2), (2024, 3, 4, 3, 2)]


def test_top_titles(mart):
    got = estimates.approx_top_titles(mart.loans_clean, mart.books_clean, share=0.5)
    assert rows(got, "title", "est_loans") == [("Atlas", 3), ("Dune", 3)]


def test_sql_builds_only_the_tables_it_names(mart, spark):
    built = []

    def layer(name, table):
        return lambda: built.append(name) or table()

    layers = {"Monthly_KPI_Summary": layer("kpi", lambda: mart.kpi), "Dim_Book": layer("book", lambda: mart.dim_book),
              "Loan_Performance_Mart": layer("mart", lambda: mart.performance_mart)}
    assert [tuple(r) for r in run_named_sql(spark, layers, "monthly_trend").collect()] == [(2024, 2, 2, 50.0, 7.5), (2024, 3, 4, 25.0, 10.0)]
    assert built == ["kpi"]
    assert [tuple(r) for r in run_named_sql(spark, layers, "top_books", {"k": 1}).collect()] == [("Atlas", 3)]
    assert sorted(built) == ["book", "kpi", "mart"]


def test_summary_and_reconcile(mart):
    s = marts.summary_report(mart.fact, AS_OF).first()
    assert (s["run_date"], s["total_records_fact"], s["unique_books"], s["unique_patrons"], s["total_overdue"]) == (
        D(2024, 3, 20), 6, 3, 3, 2)
    assert s["avg_loan_duration"] == pytest.approx(55 / 6)
    rec = rows(marts.reconcile_datamart(mart.staging, mart.dim_book, mart.dim_patron, mart.dim_date, mart.fact),
               "table_name", "row_count", "staging_count", "status")
    assert rec == [("Dim_Book", 3, 6, "TABLE OK"), ("Dim_Date", 547, 6, "TABLE OK"),
                   ("Dim_Patron", 3, 6, "TABLE OK"), ("Fact_Loan_Transactions", 6, 6, "Row count is valid")]
