"""Cleaning of the three extracts, and accounting for every loan row it removes.

Order of the loan steps: (1) first row per ``loan_id`` by ``src_rowid``;
(2) drop rows missing a required field, *before* parsing, so bad due-date text
survives as NULL; (3) parse dates; (4) keep loans whose book and patron exist.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circdesk.config import checkpointed
from circdesk.functions.dates import parse_iso_date, parse_loan_timestamp
from circdesk.functions.text import strip_outer_whitespace
from circdesk.operators.dedup import keep_first, replicate, split_repeated
from circdesk.operators.joins import frequent_keys, skew_join
from circdesk.sources.schemas import ROW_ORDER

LOAN_REQUIRED = ("loan_id", "book_id", "patron_id", "loan_timestamp", "due_date")
CLEAN_LOAN_COLUMNS = ("loan_id", "book_id", "patron_id", "loan_timestamp", "due_date", "return_date", "status")


def clean_books(books: DataFrame) -> DataFrame:
    """One row per ``book_id`` (smallest ``src_rowid``), title stripped, publication date parsed.

    Nothing else changes: genre keeps its case and whitespace, bad copy counts stay.
    """
    first = keep_first(books, ["book_id"], [F.col(ROW_ORDER)])
    return first.select(
        "book_id",
        strip_outer_whitespace("title").alias("title"),
        "author",
        "isbn",
        "genre",
        parse_iso_date("publication_date").alias("publication_date"),
        "total_copies",
    )


def clean_patrons(patrons: DataFrame) -> DataFrame:
    """One row per ``patron_id`` (smallest ``src_rowid``), name stripped, membership date parsed."""
    first = keep_first(patrons, ["patron_id"], [F.col(ROW_ORDER)])
    return first.select(
        "patron_id",
        strip_outer_whitespace("name").alias("name"),
        "address",
        "email",
        "phone",
        parse_iso_date("membership_date").alias("membership_date"),
    )


def loans_before_key_check(loans: DataFrame) -> DataFrame:
    """Steps 1-3 of loan cleaning: first row per id, required fields, parsed dates.

    Only rows whose id is repeated are shuffled to find the first of each.
    Their dates are parsed and the required-field test is taken on the raw text
    before that (parsed values are narrower than text); the test is applied
    after the first row is chosen, so the steps keep their order.
    """
    present = F.lit(True)
    for c in LOAN_REQUIRED:
        present = present & F.col(c).isNotNull()
    parsed = loans.select(
        "loan_id",
        "book_id",
        "patron_id",
        parse_loan_timestamp("loan_timestamp").alias("loan_timestamp"),
        parse_iso_date("due_date").alias("due_date"),
        parse_iso_date("return_date").alias("return_date"),
        "status",
        ROW_ORDER,
        present.alias("__present"),
    )
    once, several = split_repeated(parsed, "loan_id")
    first = once.unionByName(keep_first(several, ["loan_id"], [F.col(ROW_ORDER)]))
    return first.filter(F.col("__present")).select(*CLEAN_LOAN_COLUMNS)


def loan_ids_before_key_check(loans: DataFrame) -> DataFrame:
    """``(loan_id, book_id, patron_id)`` of the loans that pass steps 1-3.

    The same first row per id and the same required-field test as
    ``loans_before_key_check``, on five narrow columns, for steps that only
    need the ids.
    """
    present = F.lit(True)
    for c in LOAN_REQUIRED:
        present = present & F.col(c).isNotNull()
    narrow = loans.select("loan_id", "book_id", "patron_id", ROW_ORDER, present.alias("__present"))
    first = keep_first(narrow, ["loan_id"], [F.col(ROW_ORDER)])
    return first.filter(F.col("__present")).select("loan_id", "book_id", "patron_id")


class LoanHotKeys(NamedTuple):
    """Book and patron ids that may hold a large share of loans."""

    book_id: list
    patron_id: list


def loan_hot_keys(loans: DataFrame) -> LoanHotKeys:
    """Measure the hot book and patron ids of a loans table in one pass."""
    hot = frequent_keys(loans, ["book_id", "patron_id"])
    return LoanHotKeys(hot["book_id"], hot["patron_id"])


def unknown_ids(loans: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Ids of ``key`` that loans name and ``parent`` lacks, stored.

    Only distinct ids are compared.  As the result is stored, a later join with
    it knows its size, and moves no loans while these ids are few.
    """
    named = loans.select(key).where(F.col(key).isNotNull()).distinct()
    return checkpointed(named.join(parent.select(key), key, "left_anti"), f"unknown-{key}")


def clean_loans(
    loans: DataFrame, books_clean: DataFrame, patrons_clean: DataFrame, hot: LoanHotKeys | None = None
) -> DataFrame:
    """Cleaned loans: steps 1-3, then without the loans of unknown books and patrons."""
    hot = hot or loan_hot_keys(loans)
    kept = loans_before_key_check(loans)
    for parent, key in ((books_clean, "book_id"), (patrons_clean, "patron_id")):
        kept = skew_join(kept, unknown_ids(loans, parent, key), key, "left_anti", hot=getattr(hot, key))
    return kept


def orphan_count(loans: DataFrame, books_clean: DataFrame, patrons_clean: DataFrame,
                 hot: LoanHotKeys | None = None) -> DataFrame:
    """Loans removed by the key check (step 4), each counted once even if both ids are unknown.

    Only the ids of the loans after step 3 are joined, each to the ids known.
    """
    hot = hot or loan_hot_keys(loans)
    known = loan_ids_before_key_check(loans)
    for parent, key in ((books_clean, "book_id"), (patrons_clean, "patron_id")):
        ids = parent.select(key, F.lit(True).alias(f"__known_{key}"))
        known = skew_join(known, ids, key, "left", hot=getattr(hot, key))
    unknown = F.col("__known_book_id").isNull() | F.col("__known_patron_id").isNull()
    return known.agg(F.count_if(unknown).alias("orphan_loans"))


def quarantine_rejected_loans(
    loans: DataFrame, books_clean: DataFrame, patrons_clean: DataFrame, hot: LoanHotKeys | None = None
) -> DataFrame:
    """Every raw loan row that does not become a cleaned loan, with the first step that removed it.

    Reasons: ``duplicate_key`` (not the first row of its id, exact copies
    included), ``missing_required``, ``unknown_book``, ``unknown_patron``.
    Raw rows = cleaned rows + quarantined rows.

    Only rows whose id is repeated are moved, to be compared with the first of
    their id.  Exact copies among them are counted by an aggregation over all
    columns (map-side, so a row landed many times costs one row per task), and
    the repeated ones are regenerated in parallel chunks.
    """
    hot = hot or loan_hot_keys(loans)
    raw_cols = loans.columns
    once, repeated = split_repeated(loans, "loan_id")
    first_rowids = repeated.groupBy("loan_id").agg(F.min(ROW_ORDER).alias("__first_rowid"))
    several = skew_join(repeated, first_rowids, "loan_id", "left", null_safe=True).groupBy(*raw_cols, "__first_rowid").agg(
        F.count(F.lit(1)).alias("__copies")
    )
    several = checkpointed(several, "repeated-rows")
    is_first = F.col(ROW_ORDER).eqNullSafe(F.col("__first_rowid"))
    first_rows = once.unionByName(several.where(is_first).select(*raw_cols))

    missing = F.lit(False)
    for c in LOAN_REQUIRED:
        missing = missing | F.col(c).isNull()
    flagged = first_rows
    for parent, key in ((books_clean, "book_id"), (patrons_clean, "patron_id")):
        unknown = unknown_ids(loans, parent, key).withColumn(f"__unknown_{key}", F.lit(True))
        flagged = skew_join(flagged, unknown, key, "left", hot=getattr(hot, key))
    reason = (
        F.when(missing, "missing_required")
        .when(F.col("__unknown_book_id"), "unknown_book")
        .when(F.col("__unknown_patron_id"), "unknown_patron")
    )
    rejected_firsts = flagged.select(*raw_cols, reason.alias("reason")).filter(F.col("reason").isNotNull())
    # Every copy beyond the first of the first row, and every copy of a later row.
    repeats = several.withColumn("__repeat", F.when(is_first, F.col("__copies") - 1).otherwise(F.col("__copies")))
    repeated = replicate(repeats.select(*raw_cols, "__repeat"), "__repeat").withColumn("reason", F.lit("duplicate_key"))
    return rejected_firsts.unionByName(repeated.select(*raw_cols, "reason"))
