"""Monthly figures that follow the feed equal a full rebuild after every batch, also after stops.

The loans and activity events are made up for the test.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from circdesk.plans.activity import merge_activity
from circdesk.plans.marts import monthly_kpi_summary
from circdesk.plans.star import build_dim_date, fact_columns
from circdesk.sources.schemas import LOAN_ACTIVITY
from circdesk.streaming.activity import read_activity_stream
from circdesk.streaming.live_kpis import LiveKpis

LOANS = "loan_id string, book_id string, patron_id string, loan_timestamp timestamp_ntz, due_date date, return_date date, status string"


def _event(number, loan, kind, when, due=None, book="B1"):
    return number, loan, book, "P1", kind, when, when + dt.timedelta(minutes=1), due


BATCHES = [
    [  # a return of a stored loan, a new loan, and one known only by its renewal
        _event(1, "L1", "return", dt.datetime(2025, 5, 9, 10)),
        _event(2, "L12", "borrow", dt.datetime(2025, 6, 3, 9), dt.date(2025, 6, 20)),
        _event(3, "L13", "renew", dt.datetime(2025, 6, 4, 9), dt.date(2025, 7, 20)),
    ],
    [  # a copy, a renewal that makes the new loan no longer overdue, and a late earlier return that changes nothing
        _event(1, "L1", "return", dt.datetime(2025, 5, 9, 10)),
        _event(4, "L12", "renew", dt.datetime(2025, 6, 19, 9), dt.date(2025, 7, 4)),
        _event(5, "L1", "return", dt.datetime(2025, 5, 8, 10)),
    ],
    [  # the late borrowing of a loan whose renewal is known, and a later borrowing that moves a loan to another month
        _event(6, "L13", "borrow", dt.datetime(2025, 4, 30, 9), dt.date(2025, 5, 20), "B9"),
        _event(7, "L12", "borrow", dt.datetime(2025, 7, 1, 9), dt.date(2025, 7, 20)),
    ],
]


@pytest.fixture()
def loans(spark):
    day = dt.datetime(2025, 5, 2, 11)
    return spark.createDataFrame([
        ("L1", "B1", "P1", day, dt.date(2025, 5, 7), None, "On Loan"),
        ("L2", "B2", "P1", day, dt.date(2025, 5, 20), dt.date(2025, 5, 5), "Returned"),
        ("L11", "B2", "P2", dt.datetime(2024, 12, 31, 23, 59), dt.date(2025, 1, 9), None, "Overdue"),
    ], LOANS)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _rebuilt(loans, events):
    """The monthly summary of the loans after all events, built from scratch."""
    merged = merge_activity(loans, events)
    no_key = F.lit(None).cast("long")
    fact = fact_columns(merged.withColumns({"book_key": no_key, "patron_key": no_key}))
    return _rows(monthly_kpi_summary(fact, build_dim_date(merged.withColumn("membership_date", F.lit(None).cast("date")))))


def _land(spark, folder, number):
    spark.createDataFrame(BATCHES[number], LOAN_ACTIVITY).coalesce(1).write.parquet(f"{folder}/{number}")


def test_every_batch_equals_a_rebuild(spark, scratch, loans):
    live = LiveKpis(spark, f"{scratch}/live", width=10)
    live.start_from(loans)
    assert _rows(live.table()) == _rebuilt(loans, spark.createDataFrame([], LOAN_ACTIVITY))
    december = _files(f"{scratch}/live/kpis/at_month={2024 * 12 + 11}")
    for number in range(len(BATCHES)):
        _land(spark, f"{scratch}/feed", number)
        LiveKpis(spark, f"{scratch}/live", width=10).follow(read_activity_stream(spark, f"{scratch}/feed"))
        events = spark.createDataFrame(sum(BATCHES[:number + 1], []), LOAN_ACTIVITY)
        assert _rows(live.table()) == _rebuilt(loans, events), number
    assert (2025, 6) not in {r[:2] for r in _rows(live.table())}  # its only loan has moved to July
    assert _files(f"{scratch}/live/kpis/at_month={2024 * 12 + 11}") == december  # no event touched this month


def _files(folder):
    return sorted(os.listdir(folder))


@pytest.mark.parametrize("step", ["_add_up", "_publish"])
def test_a_stopped_batch_is_made_good(spark, scratch, loans, monkeypatch, step):
    live = LiveKpis(spark, f"{scratch}/live", width=10)
    live.start_from(loans)
    _land(spark, f"{scratch}/feed", 0)

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(live, step, stop)
        with pytest.raises(Exception, match="InterruptedError"):
            live.follow(read_activity_stream(spark, f"{scratch}/feed"))
    _land(spark, f"{scratch}/feed", 1)
    live.follow(read_activity_stream(spark, f"{scratch}/feed"))
    events = spark.createDataFrame(BATCHES[0] + BATCHES[1], LOAN_ACTIVITY)
    assert _rows(live.table()) == _rebuilt(loans, events)


def test_no_loans_yet(spark, scratch, loans):
    live = LiveKpis(spark, f"{scratch}/live")
    live.start_from(loans.limit(0))
    assert _rows(live.table()) == []
    _land(spark, f"{scratch}/feed", 0)
    live.follow(read_activity_stream(spark, f"{scratch}/feed"))
    assert [r[:3] for r in _rows(live.table())] == [(2025, 6, 1)]
