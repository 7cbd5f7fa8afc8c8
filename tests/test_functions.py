"""Column expressions on hand-made values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from circdesk.functions import (
    date_key,
    elapsed_days,
    parse_iso_date,
    parse_loan_timestamp,
    ratio_or_zero,
    round_half_away,
    strip_outer_whitespace,
)
from circdesk.functions.text import WHITESPACE_CHARS


def test_strip_matches_python_strip(spark):
    values = [" a ", "\tDune\r\n", "　Atlas ", "\xa0x y\xa0", "   ", "", "inner  space", None,
              "\x1cz\x1f", "no-strip"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(strip_outer_whitespace("s")).collect()]
    assert got == [None if v is None else v.strip() for v in values]


def test_whitespace_list_is_pythons():
    assert set(WHITESPACE_CHARS) == {chr(i) for i in range(0x110000) if chr(i).isspace()}


def test_parse_iso_date(spark):
    cases = {
        "2024-02-29": dt.date(2024, 2, 29),
        " 2024-03-01\t": dt.date(2024, 3, 1),
        "2024-03-01 10:11:12": dt.date(2024, 3, 1),
        "2025-03-21 00:00:00": dt.date(2025, 3, 21),
        "2024-02-30": None,
        "2023-02-29": None,
        "15/03/2021": None,
        "2024-2-3": None,
        "2024": None,
        "": None,
        "not-a-date": None,
        "N/A": None,
        "2024-03-01T10:11:12": None,
        "2024-03-01 25:00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = dict(df.select("s", parse_iso_date("s").alias("d")).collect())
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] is None


def test_parse_loan_timestamp(spark):
    df = spark.createDataFrame([("2024-03-01 10:11:12",), ("2024-03-01",), ("2024-02-30 10:00:00",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_loan_timestamp("s")).collect()]
    assert got == [dt.datetime(2024, 3, 1, 10, 11, 12), None, None, None]


def test_elapsed_days_floors(spark):
    rows = [("2024-02-01 10:00:00", "2024-02-08 00:00:00", 6), ("2024-03-20 08:00:00", "2024-03-20 00:00:00", -1),
            ("2024-02-03 00:00:00", "2024-02-12 00:00:00", 9), ("2024-03-01 09:00:00", "2024-03-20 00:00:00", 18)]
    df = spark.createDataFrame(rows, "a string, b string, want int").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"), "want"
    )
    for r in df.select(elapsed_days("a", "b").alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_date_key_and_rounding(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 9), 6.75, 1, 8), (None, 1.005, 0, 0)], "d date, x double, a int, b int")
    rows = df.select(date_key("d").alias("k"), round_half_away(F.col("x"), 1).alias("r1"),
                     round_half_away(F.col("x"), 2).alias("r2"), ratio_or_zero(F.col("a"), F.col("b")).alias("q")).collect()
    assert rows[0]["k"] == 20240309 and rows[1]["k"] == -1
    assert rows[0]["r1"] == 6.8 and rows[1]["r2"] == 1.01
    assert rows[0]["q"] == 0.125 and rows[1]["q"] == 0.0


def test_day_counts_ignore_the_session_time_zone(spark):
    rows = [("2024-03-09 00:00:00", "2024-03-11 00:00:00", 2), ("2024-11-02 23:30:00", "2024-11-03 23:30:00", 1),
            ("2024-03-31 01:30:00.250000", "2024-03-31 03:30:00", 0)]
    df = spark.createDataFrame(rows, "a string, b string, want int").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"), "want")
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            for r in df.select(elapsed_days("a", "b").alias("got"), "want").collect():
                assert r["got"] == r["want"], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
