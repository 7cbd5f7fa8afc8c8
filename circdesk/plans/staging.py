"""The wide staging table: one row per loan with its book and patron attributes.

Two variants share the same derived columns:

* ``load_staging`` follows the source job exactly: raw extracts, NULL-safe
  left joins (a repeated parent id multiplies the loan, a missing one leaves
  NULLs), strict loan-time parse (bad text fails the job), membership date as
  stored text.
* ``repaired_staging`` joins the *cleaned* tables, so it has one row per
  cleaned loan and a parsed membership date.  The daily job builds the star
  schema from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circdesk.config import as_of_ts
from circdesk.functions.dates import (
    elapsed_days,
    midnight,
    parse_iso_date,
    parse_loan_timestamp_strict,
)
from circdesk.operators.joins import skew_join
from circdesk.plans.cleaning import LoanHotKeys, loan_hot_keys

STAGING_COLUMNS = (
    "loan_id", "book_id", "patron_id", "patron_name", "membership_date", "book_title", "genre", "author",
    "loan_timestamp", "due_date", "return_date", "status", "duration_days", "is_late",
)


class StagingEmptyError(RuntimeError):
    """Raised when a staging table has no rows."""


def _loan_measures(as_of) -> list[Column]:
    end = F.coalesce(midnight("return_date"), as_of_ts(as_of))
    return [
        elapsed_days("loan_timestamp", end).alias("duration_days"),
        F.coalesce(end > midnight("due_date"), F.lit(False)).alias("is_late"),
    ]


def _staging_select(joined: DataFrame, as_of, membership: Column, extra: tuple[str, ...] = ()) -> DataFrame:
    return joined.select(
        "loan_id",
        "book_id",
        "patron_id",
        F.col("name").alias("patron_name"),
        membership.alias("membership_date"),
        F.col("title").alias("book_title"),
        "genre",
        "author",
        "loan_timestamp",
        "due_date",
        "return_date",
        "status",
        *_loan_measures(as_of),
        *extra,
    )


def load_staging(
    loans: DataFrame, books: DataFrame, patrons: DataFrame, as_of=None, hot: LoanHotKeys | None = None
) -> DataFrame:
    """Staging from the uncleaned extracts, as the source job builds it."""
    hot = hot or loan_hot_keys(loans)
    parsed = loans.select(
        "loan_id",
        "book_id",
        "patron_id",
        parse_loan_timestamp_strict("loan_timestamp").alias("loan_timestamp"),
        parse_iso_date("due_date").alias("due_date"),
        parse_iso_date("return_date").alias("return_date"),
        "status",
    )
    # A patron's columns are narrower than a book's, and the first ones joined are moved again by the second join.
    with_patron = skew_join(
        parsed, patrons.select("patron_id", "name", "membership_date"), "patron_id", "left",
        hot=hot.patron_id, null_safe=True,
    )
    joined = skew_join(
        with_patron, books.select("book_id", "title", "genre", "author"), "book_id", "left",
        hot=hot.book_id, null_safe=True,
    )
    return _staging_select(joined, as_of, F.col("membership_date"))


def repaired_staging(
    loans_clean: DataFrame,
    books_clean: DataFrame,
    patrons_clean: DataFrame,
    as_of=None,
    hot: LoanHotKeys | None = None,
    known_only: bool = False,
) -> DataFrame:
    """Staging from the cleaned tables: one row per cleaned loan, membership date as a date.

    With ``known_only``, loans of unknown books and patrons are left out, for
    loans that haven't been checked for these.
    """
    hot = hot or loan_hot_keys(loans_clean)
    how = "inner" if known_only else "left"
    # A patron's columns are narrower than a book's, and the first ones joined are moved again by the second join.
    with_patron = skew_join(
        loans_clean, patrons_clean.select("patron_id", "name", "membership_date"), "patron_id", how, hot=hot.patron_id,
    )
    joined = skew_join(
        with_patron, books_clean.select("book_id", "title", "genre", "author"), "book_id", how, hot=hot.book_id,
    )
    return _staging_select(joined, as_of, F.col("membership_date"))


def repaired_staging_columns(joined: DataFrame, as_of=None) -> DataFrame:
    """Staging columns, then ``book_key`` and ``patron_key``, from loans already joined to their book
    (title, genre, author, book_key) and patron (name, membership date, patron_key)."""
    return _staging_select(joined, as_of, F.col("membership_date"), ("book_key", "patron_key"))


def require_rows(df: DataFrame, what: str = "staging") -> DataFrame:
    """Fail when ``df`` is empty (a one-row probe, not a count)."""
    if df.isEmpty():
        raise StagingEmptyError(f"{what} is empty")
    return df
