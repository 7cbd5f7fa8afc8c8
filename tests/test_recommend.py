"""Recommendations: what patrons may be given, and whether they borrow it later."""

import collections
import os

import pytest

from circdesk.plans import cleaning
from circdesk.plans.recommend import recommend_books
from circdesk.sources.tables import read_raw

AS_OF = "2024-12-01 12:00:00"


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    raw = read_raw(spark, os.path.join(data_dir, "sf0.01"))
    books = cleaning.clean_books(raw.books)
    return cleaning.clean_loans(raw.loans, books, cleaning.clean_patrons(raw.patrons)).cache(), books


def test_ten_new_books_that_are_borrowed_later(tables):
    loans, books = tables
    before, after = collections.defaultdict(set), collections.defaultdict(set)
    for loan in loans.select("patron_id", "book_id", "loan_timestamp").collect():
        early = loan["loan_timestamp"] is not None and str(loan["loan_timestamp"]) < AS_OF
        (before if early else after)[loan["patron_id"]].add(loan["book_id"])
    known = set().union(*before.values())
    given = collections.defaultdict(list)
    for row in recommend_books(loans, books, AS_OF).orderBy("patron_id", "rank").collect():
        given[row["patron_id"]].append(row)
    assert set(given) == set(before)
    hits = by_chance = 0
    for patron, rows in given.items():
        ids = [r["book_id"] for r in rows]
        free = known - before[patron]
        assert [r["rank"] for r in rows] == list(range(1, min(10, len(free)) + 1))
        assert len(set(ids)) == len(ids) and set(ids) <= free
        assert [r["score"] for r in rows] == sorted((r["score"] for r in rows), reverse=True)
        wanted = after[patron] & free
        hits += len(wanted & set(ids))
        by_chance += len(wanted) * len(ids) / max(1, len(free))
    assert hits > 3 * by_chance


def test_few_books(spark):
    """Made-up loans: a patron who has nearly all books gets what is left, and a book without a loan is never given."""
    books = spark.createDataFrame([("a", "Art"), ("b", None), ("c", "art "), ("d", "Art")], "book_id string, genre string")
    rows = [("p", "a"), ("p", "b"), ("p", "b"), ("q", "c"), ("Q", "a")]
    loans = spark.createDataFrame(rows, "patron_id string, book_id string").selectExpr("*", "timestamp_ntz '2024-01-01 10:00:00' loan_timestamp")
    found = recommend_books(loans, books, AS_OF).collect()
    assert {(r["patron_id"], r["book_id"]) for r in found} == {("p", "c"), ("q", "a"), ("q", "b"), ("Q", "b"), ("Q", "c")}
    assert recommend_books(loans, books, "2023-01-01 00:00:00").count() == 0


def test_same_books_however_few_places_are_copied(tables):
    """Also those found far down a list, for patrons who have borrowed what stands above."""
    loans, books = tables
    few, many = (recommend_books(loans, books, AS_OF, near=n).collect() for n in (3, 1000))
    assert sorted(few) == sorted(many)
