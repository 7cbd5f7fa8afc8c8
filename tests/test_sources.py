"""CSV snapshots, table write modes and dated reports: exact round trips on odd values built here."""

import datetime as dt

import pytest

from circdesk.plans.refresh import csv_round_trip, write_twice
from circdesk.sources.csv import read_csv_snapshot, write_csv_snapshot
from circdesk.sources.schemas import PATRONS

# Made-up patrons with the values a CSV snapshot must survive.
ODD_PATRONS = [
    ("P00001", " Ann, the \"first\" ", "Jl. A No. 1,\nKota \"X\"", "ann@example.org", "0812", "2024-01-01", 1),
    ("P00002", "\tBob\r\n", "", "BOB@EXAMPLE.ORG", "+62 812", "2024-01-02 00:00:00", 2),
    ("P00003", "NA", "null", "N/A", "007", "", 3),
    ("P00004", None, None, None, None, None, 4),
    ("P00004", None, None, None, None, None, 4),
    ("P00005", "Zoë Ünsal", "é, ñ, 王", "zoë@example.org", "0", "not-a-date", 5),
]


def test_snapshot_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame(ODD_PATRONS, PATRONS)
    write_csv_snapshot(df, f"{scratch}/patrons")
    back = read_csv_snapshot(spark, f"{scratch}/patrons", PATRONS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ODD_PATRONS, key=str)
    write_csv_snapshot(df.limit(2), f"{scratch}/patrons")
    assert read_csv_snapshot(spark, f"{scratch}/patrons", PATRONS).count() == 2


def test_csv_round_trip_maps_missing_tokens(spark, scratch):
    df = spark.createDataFrame(ODD_PATRONS, PATRONS)
    got = {(r["patron_id"], r["src_rowid"]): r for r in csv_round_trip(df, f"{scratch}/p").collect()}
    assert len(csv_round_trip(df, f"{scratch}/p2").collect()) == len(ODD_PATRONS)
    p3 = got[("P00003", 3)]
    assert p3["name"] is None and p3["address"] is None and p3["email"] is None and p3["membership_date"] is None
    assert p3["phone"] == "007"
    assert got[("P00002", 2)]["address"] is None
    assert got[("P00001", 1)]["address"] == "Jl. A No. 1,\nKota \"X\""
    assert got[("P00002", 2)]["name"] == "\tBob\r\n"


@pytest.mark.parametrize("mode,copies", [("replace", 1), ("append", 2)])
def test_write_modes(spark, scratch, mode, copies):
    df = spark.createDataFrame(ODD_PATRONS, PATRONS)
    back = write_twice(df, f"{scratch}/t", mode)
    assert back.columns == df.columns and back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ODD_PATRONS * copies, key=str)


def test_fail_mode_keeps_target(spark, scratch):
    df = spark.createDataFrame(ODD_PATRONS, PATRONS)
    back = write_twice(df, f"{scratch}/t", "fail")
    assert back.count() == len(ODD_PATRONS)
