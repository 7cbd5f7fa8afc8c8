"""Estimated figures stay within the promised distance of the exact ones."""

import math
import os

import pytest

from circdesk.plans import estimates, marts, reports
from circdesk.plans.mart import LibraryMart


@pytest.fixture(scope="module")
def mart(spark, data_dir):
    return LibraryMart.from_path(spark, os.path.join(data_dir, "sf0.01"))


def test_monthly_patrons_and_books_within_five_percent(mart):
    exact = {(r["year"], r["month"]): r for r in reports.monthly_active_patrons(mart.stored_loans).collect()}
    found = {(r["year"], r["month"]): r for r in reports.approx_monthly_active_patrons(mart.stored_loans).collect()}
    assert exact and found.keys() == exact.keys()
    for month, row in found.items():
        assert row["loans"] == exact[month]["loans"]
        for column in ("active_patrons", "active_books"):
            true = exact[month][column]
            assert abs(row[column] - true) <= max(0.05 * true, 2 if true < 40 else 0), (month, column)
            assert row[column] <= row["loans"]


def test_summary_within_two_percent(mart):
    exact, found = marts.summary_report(mart.fact).first(), marts.approx_summary_report(mart.fact).first()
    for column in ("run_date", "total_records_fact", "avg_loan_duration", "total_overdue"):
        assert found[column] == exact[column]
    for column in ("unique_books", "unique_patrons"):
        assert abs(found[column] - exact[column]) <= 0.02 * exact[column]


def test_quantiles_have_their_rank(mart):
    days = {}
    for row in mart.fact.join(mart.dim_book, "book_key").select("genre", "days_loaned").collect():
        if row["days_loaned"] is not None:
            days.setdefault(row["genre"], []).append(row["days_loaned"])
    found = {r["genre"]: r for r in estimates.approx_loan_duration_quantiles(mart.fact, mart.dim_book).collect()}
    assert found.keys() == days.keys()
    for genre, values in days.items():
        values.sort()
        assert found[genre]["loans"] == len(values)
        for column, share in (("p50_days", 0.5), ("p90_days", 0.9)):
            rank = math.ceil(share * len(values))
            near = values[max(0, math.floor(rank - 1 - 0.01 * len(values))):math.ceil(rank + 0.01 * len(values))]
            assert found[genre][column] in near
