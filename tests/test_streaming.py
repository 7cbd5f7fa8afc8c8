"""Streaming jobs: a feed arriving in two parts, with copies and late events, and a restart in between.

The activity events are made up for the test.
"""

import collections
import datetime as dt

import pytest

from circdesk.sources.schemas import LOAN_ACTIVITY
from circdesk.streaming import activity as streams

T0 = dt.datetime(2025, 5, 1, 9, 0, 0, 123456)


def _event(eid, loan, kind, minutes, late_minutes=1, due=None, book="B1", patron="P1"):
    t = T0 + dt.timedelta(minutes=minutes)
    return (eid, loan, book, patron, kind, t, t + dt.timedelta(minutes=late_minutes), due)


PART1 = [
    _event(1, "L1", "borrow", 0, due=dt.date(2025, 5, 20)),
    _event(2, "L2", "borrow", 5, due=dt.date(2025, 5, 21), book="B2", patron="P2"),
    _event(3, "L1", "renew", 60 * 24 * 3, due=dt.date(2025, 6, 3)),
    _event(4, "L3", "borrow", 10, due=dt.date(2025, 5, 15), book="B1", patron="P3"),
]
PART2 = [
    PART1[2],  # a copy of an event already delivered
    _event(5, "L2", "return", 60 * 24 * 2, book="B2", patron="P2"),
    _event(6, "L1", "renew", 60 * 24 * 1, late_minutes=60 * 24 * 5, due=dt.date(2025, 5, 30)),  # late, older
    _event(7, "L3", "return", 60 * 24 * 1 + 5, late_minutes=90),
    _event(8, "L4", "renew", 60 * 24 * 4, due=dt.date(2025, 6, 9), book="B3", patron="P4"),  # borrow never arrived
    _event(9, "L3", "return", 60 * 24 * 1 + 5, book="B1", patron="P3"),  # same time as event 7: larger id wins
]


def _feed(spark, folder, rows, name):
    spark.createDataFrame(rows, LOAN_ACTIVITY).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


@pytest.fixture()
def feed_dir(scratch):
    return f"{scratch}/feed"


def _all_events():
    return {e[0]: e for e in PART1 + PART2}


def test_ingest_resumes_without_loss_or_repeat(spark, scratch, feed_dir):
    _feed(spark, feed_dir, PART1, "part1")
    stream = streams.read_activity_stream(spark, feed_dir)
    streams.start_event_ingest(stream, f"{scratch}/events", f"{scratch}/ck")
    assert streams.read_events(spark, f"{scratch}/events").count() == 4
    _feed(spark, feed_dir, PART2, "part2")
    stream = streams.read_activity_stream(spark, feed_dir)
    streams.start_event_ingest(stream, f"{scratch}/events", f"{scratch}/ck")
    got = streams.read_events(spark, f"{scratch}/events").collect()
    assert collections.Counter(r["event_id"] for r in got) == collections.Counter(_all_events().keys())
    assert {tuple(r) for r in got} == set(_all_events().values())


def test_loan_state_by_event_time(spark, scratch, feed_dir):
    _feed(spark, feed_dir, PART1, "part1")
    streams.start_loan_state(streams.read_activity_stream(spark, feed_dir), f"{scratch}/state", f"{scratch}/ck")
    _feed(spark, feed_dir, PART2, "part2")
    streams.start_loan_state(streams.read_activity_stream(spark, feed_dir), f"{scratch}/state", f"{scratch}/ck")
    got = {r["loan_id"]: r for r in spark.read.parquet(f"{scratch}/state").collect()}
    assert sorted(got) == ["L1", "L2", "L3", "L4"]
    assert got["L1"]["current_due_date"] == dt.date(2025, 6, 3) and got["L1"]["renewals"] == 2
    assert got["L1"]["is_open"] and got["L1"]["borrowed_at"] == T0
    assert not got["L2"]["is_open"] and got["L2"]["returned_at"] == T0 + dt.timedelta(days=2)
    assert got["L3"]["returned_at"] == T0 + dt.timedelta(days=1, minutes=5)
    assert got["L4"]["borrowed_at"] is None and got["L4"]["book_id"] == "B3" and got["L4"]["renewals"] == 1


def test_daily_desk_counts(spark, scratch, feed_dir):
    _feed(spark, feed_dir, PART1, "part1")
    streams.start_daily_desk_activity(streams.read_activity_stream(spark, feed_dir), f"{scratch}/daily",
                                      f"{scratch}/ck")
    _feed(spark, feed_dir, PART2, "part2")
    streams.start_daily_desk_activity(streams.read_activity_stream(spark, feed_dir), f"{scratch}/daily",
                                      f"{scratch}/ck")
    got = {(r["activity_date"], r["event_type"]): (r["events"], r["loans"], r["books"])
           for r in spark.read.parquet(f"{scratch}/daily").collect()}
    expected = collections.defaultdict(lambda: (set(), set(), set()))
    for e in _all_events().values():
        ev, lo, bo = expected[(e[5].date(), e[4])]
        ev.add(e[0])
        lo.add(e[1])
        bo.add(e[2])
    assert got == {k: (len(a), len(b), len(c)) for k, (a, b, c) in expected.items()}
