"""Which tables reports read and how often they move all loans.  All rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from circdesk.operators.dedup import split_repeated
from circdesk.plans import circulation, cleaning, staging
from circdesk.plans.mart import LibraryMart
from circdesk.sources.schemas import BOOKS, LOANS, PATRONS
from circdesk.sources.tables import RawExtracts


@pytest.fixture(scope="module")
def mart(spark):
    """3000 books and patrons, too many for Spark to copy to every task, and loans of which two name an unknown one."""
    known = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")
    ids = range(3000)
    yield LibraryMart(RawExtracts(
        spark.createDataFrame([(f"B{i}", f"Title {i}", "A. Writer", None, "Fiction", None, 1, i) for i in ids], BOOKS),
        spark.createDataFrame([(f"P{i}", f"Name {i}", None, None, None, "2020-01-01", i) for i in ids], PATRONS),
        spark.createDataFrame([(f"L{i}", f"B{i + (i == 7) * 5000}", f"P{i + (i == 8) * 5000}", "2024-02-01 10:00:00", "2024-02-08",
                                None, "On Loan", i) for i in ids], LOANS),
    ), "2024-03-01 12:00:00")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", known)


def plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_cleaning_moves_loans_only_to_find_the_first_row_of_each(mart, capsys):
    assert plan(mart.loans_clean, capsys).count("Exchange hashpartitioning") == 1
    assert mart.loans_clean.count() == 2998


def test_rejected_loans_are_found_without_moving_all_of_them(mart, capsys):
    rejected = cleaning.quarantine_rejected_loans(mart.raw.loans, mart.books_clean, mart.patrons_clean)
    assert "SortMergeJoin" not in plan(rejected, capsys)
    assert {(r.loan_id, r.reason) for r in rejected.collect()} == {("L7", "unknown_book"), ("L8", "unknown_patron")}


def test_reports_join_only_the_tables_whose_columns_they_need(mart, capsys):
    loans = mart.loans_described(("genre",))
    assert plan(loans, capsys).count("SortMergeJoin") == 1
    assert loans.where(F.col("genre") == "Fiction").count() == 2998


def test_single_rows_are_told_from_repeated_ones_without_moving_them(spark, capsys):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), ("c", 4), (None, 5)], "k string, n int")
    once, several = split_repeated(rows, "k")
    assert "Exchange hashpartitioning" not in plan(once, capsys) + plan(several, capsys)
    assert {r.n for r in once.collect()} == {2, 4, 5} and {r.n for r in several.collect()} == {1, 3}
    once, several = split_repeated(rows, "k", max_copied=0)
    assert once.count() == 0 and several.count() == 5


def test_merging_accounts_moves_neither_loans_nor_patrons(mart, spark, capsys):
    accounts = spark.createDataFrame([(f"P{i}", f"P{i - (i == 5)}") for i in range(3000)], "patron_id string, kept_patron_id string")
    patrons, loans = circulation.merge_accounts(accounts, mart.patrons_clean, mart.stored_loans, [])
    assert "SortMergeJoin" not in plan(loans, capsys) + plan(patrons, capsys)
    assert patrons.count() == 2999 and {r.loan_id for r in loans.where("patron_id = 'P4'").collect()} == {"L4", "L5"}


def test_profile_counts_the_values_of_one_column_at_a_time(mart, capsys):
    profile = circulation.profile_table(mart.raw.loans, "loans")
    assert "Generate" not in plan(profile, capsys)
    assert {r.column_name: r.distinct_values for r in profile.collect()}["loan_id"] == 3000


def test_staging_leaves_out_loans_of_unknown_books_and_patrons_by_its_own_joins(mart, capsys):
    loans = cleaning.loans_before_key_check(mart.raw.loans)
    staged = staging.repaired_staging(loans, mart.books_clean, mart.patrons_clean, mart.as_of, mart.hot, known_only=True)
    assert plan(staged, capsys).count("SortMergeJoin") == 2
    assert staged.count() == 2998


def moved_columns(df, key, capsys) -> list[str]:
    """What the plan computes right before it moves rows by ``key``, with no table small enough to be copied to every task."""
    conf = df.sparkSession.conf
    known = conf.get("spark.sql.autoBroadcastJoinThreshold")
    conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lines = plan(df, capsys).splitlines()
    conf.set("spark.sql.autoBroadcastJoinThreshold", known)
    return [below for line, below in zip(lines, lines[1:]) if f"Exchange hashpartitioning({key}" in line]


def test_fact_moves_only_the_columns_that_a_report_reads(mart, capsys):
    read = mart.fact.select("book_key", "patron_key", "days_loaned", "is_overdue")
    moved = moved_columns(read, "book_id", capsys)
    assert len(moved) == 1 and "days_loaned" in moved[0]
    assert "loan_id" not in moved[0] and "loan_timestamp" not in moved[0] and "status" not in moved[0]
    assert read.where("days_loaned = 28 and is_overdue = 0").count() == 2998


def test_fact_reads_no_titles_or_names(mart, capsys):
    found = plan(mart.fact, capsys)
    assert "book_keys" in found and "patron_keys" in found and "_lookup" not in found


def test_staging_is_counted_without_moving_its_columns(mart, capsys):
    counted = mart.staging_rows.agg(F.count(F.lit(1)).alias("n"))
    moved = moved_columns(counted, "book_id", capsys)
    assert len(moved) == 1 and "name" not in moved[0] and "loan_id" not in moved[0]
    assert counted.first().n == 2998
