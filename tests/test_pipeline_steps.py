"""Steps the jobs must take: failures on empty or bad input, gate order, stored layers, reruns.

All rows are made up for the test.
"""

import pytest
from circdesk.plans import refresh, staging
from circdesk.sources.schemas import BOOKS, LOANS, PATRONS
from circdesk.sources.tables import RawExtracts

BOOK_ROWS = [("B00001", "Dune", "A", "978", "Fiction", "2020-01-01", 1, 1),
             ("B00002", "Atlas", "B", "979", "Travel", "2020-01-01", 2, 2)]
PATRON_ROWS = [("P00001", "Ann", None, None, None, "2024-01-01", 1)]
LOAN_ROWS = [("L000001", "B00001", "P00001", "2024-02-01 10:00:00", "2024-02-08", "2024-02-07", "Returned", 1),
             ("L000002", "B00002", "P00001", "2024-02-03 10:00:00", "2024-02-10", None, "On Loan", 2)]


def raw(spark, books=BOOK_ROWS, patrons=PATRON_ROWS, loans=LOAN_ROWS):
    return RawExtracts(spark.createDataFrame(books, BOOKS), spark.createDataFrame(patrons, PATRONS),
                       spark.createDataFrame(loans, LOANS))


def test_strict_loan_time_fails_the_job(spark):
    bad = LOAN_ROWS + [("L000003", "B00001", "P00001", "not-a-date", "2024-02-10", None, "On Loan", 3)]
    r = raw(spark, loans=bad)
    with pytest.raises(Exception, match="unparseable loan_timestamp"):
        staging.load_staging(r.loans, r.books, r.patrons, "2024-03-01 12:00:00").collect()


def test_empty_staging_fails(spark):
    r = raw(spark, loans=[])
    with pytest.raises(staging.StagingEmptyError):
        staging.require_rows(staging.load_staging(r.loans, r.books, r.patrons))


def test_strict_refresh_builds_the_mart_when_the_gate_passes(spark, scratch):
    gate = refresh.strict_full_refresh(raw(spark), f"{scratch}/out", "2024-03-01 12:00:00")
    assert all(r["passed"] for r in gate.collect())
    assert spark.read.parquet(f"{scratch}/out/Fact_Loan_Transactions").count() == 2


def test_daily_refresh_rerun_gives_identical_tables(spark, scratch):
    first = refresh.daily_full_refresh(raw(spark), f"{scratch}/out", "2024-03-01 12:00:00")
    tables = {t: sorted(map(tuple, spark.read.parquet(f"{scratch}/out/{t}").collect()), key=str)
              for t in refresh.MART_TABLES}
    second = refresh.daily_full_refresh(raw(spark), f"{scratch}/out", "2024-03-01 12:00:00")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    for t, rows in tables.items():
        assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out/{t}").collect()), key=str) == rows, t
    summary = spark.read.parquet(f"{scratch}/out/reports/summary").collect()
    assert len(summary) == 1 and summary[0]["total_records_fact"] == 2


def test_activity_merge_in_place_is_idempotent(spark, scratch):
    import datetime as dt

    from circdesk.plans import activity, cleaning
    from circdesk.sources.schemas import LOAN_ACTIVITY

    r = raw(spark)
    loans = cleaning.clean_loans(r.loans, cleaning.clean_books(r.books), cleaning.clean_patrons(r.patrons))
    t = dt.datetime(2024, 2, 5, 9, 0)
    events = spark.createDataFrame([
        (1, "L000002", "B00002", "P00001", "renew", t, t, dt.date(2024, 2, 24)),
        (2, "L000002", "B00002", "P00001", "return", t + dt.timedelta(days=3), t + dt.timedelta(days=3), None),
        (2, "L000002", "B00002", "P00001", "return", t + dt.timedelta(days=3), t + dt.timedelta(days=3), None),
        (3, "L000009", "B00001", "P00001", "borrow", t, t, dt.date(2024, 3, 10)),
    ], LOAN_ACTIVITY)
    path = f"{scratch}/loans"
    activity.store_loans(loans, path)
    activity.upsert_stored_loans(path, events, "2024-03-01 12:00:00")
    once = sorted(map(tuple, activity.read_stored_loans(spark, path).collect()))
    activity.upsert_stored_loans(path, events, "2024-03-01 12:00:00")
    twice = sorted(map(tuple, activity.read_stored_loans(spark, path).collect()))
    assert once == twice
    got = {row[0]: row for row in once}
    assert got["L000002"][4:] == (dt.date(2024, 2, 24), dt.date(2024, 2, 8), "Returned")
    assert got["L000009"][1:] == ("B00001", "P00001", t, dt.date(2024, 3, 10), None, "On Loan")
    assert got["L000001"][6] == "Returned"
