"""Star schema: calendar, book and patron dimensions, and the loan fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circdesk.config import as_of_midnight, checkpointed, today
from circdesk.functions.dates import date_key, elapsed_days, midnight, parse_iso_date
from circdesk.operators.calendar import calendar_days, unknown_day
from circdesk.operators.joins import skew_join
from circdesk.operators.keys import dense_keys

# Calendar start when staging holds no date at all.
DEFAULT_CALENDAR_START = "2025-01-01"
_LAST = 9_223_372_036_854_775_807
FACT_COLUMNS = (
    "loan_id", "book_key", "patron_key", "loan_date_key", "due_date_key", "return_date_key", "loan_count", "days_loaned",
    "is_overdue", "status",
)


def loan_order(loan_id: Column | str = "loan_id") -> Column:
    """Loan order: the number after ``L`` (text order breaks past L999999); others last."""
    c = F.col(loan_id) if isinstance(loan_id, str) else loan_id
    number = F.regexp_extract(c, r"^L([0-9]{1,18})$", 1)
    return F.coalesce(F.when(number != "", number.cast("long")), F.lit(_LAST))


def _as_date(col: str, df: DataFrame) -> Column:
    field = df.schema[col].dataType.simpleString()
    return F.col(col) if field == "date" else parse_iso_date(col)


def build_dim_date(staging: DataFrame, as_of=None) -> DataFrame:
    """Calendar from the earliest staging date to one year after the run date, plus the unknown row.

    The earliest date is taken over loan dates, due dates, return dates and
    membership dates; 2025-01-01 if there is none.  The calendar's size is the
    length of that span, so joins may broadcast it.
    """
    bounds = staging.agg(
        F.least(
            F.min(F.to_date("loan_timestamp")),
            F.min("due_date"),
            F.min("return_date"),
            F.min(_as_date("membership_date", staging)),
        ).alias("first_date")
    )
    return calendar_from_first_date(bounds, as_of)


def calendar_from_first_date(bounds: DataFrame, as_of=None) -> DataFrame:
    """The calendar for a one-row frame holding ``first_date`` (NULL when there is no date)."""
    start = F.coalesce(F.col("first_date"), F.lit(DEFAULT_CALENDAR_START).cast("date"))
    end = F.add_months(today(as_of), 12)
    days = calendar_days(bounds, start, end)
    return unknown_day(bounds.sparkSession).unionByName(days)


def _dimension(staging: DataFrame, id_col: str, attrs: dict[str, Column], key_name: str) -> DataFrame:
    """One row per id with attributes from its first loan, keyed 1..N in first-loan order."""
    rows = staging.filter(F.col(id_col).isNotNull()).select(
        id_col, loan_order().alias("__order"), F.col("loan_id").alias("__first_loan"),
        *[expr.alias(name) for name, expr in attrs.items()],
    )
    first = rows.groupBy(id_col).agg(
        F.min_by(F.struct("__order", "__first_loan", *attrs), F.struct("__order", "__first_loan")).alias("__f")
    ).select(id_col, "__f.*")
    # One row per id: numbering samples it and then ranks it, so compute it once.
    first = checkpointed(first)
    keyed = dense_keys(first, "__order", key_name, tiebreak="__first_loan")
    return keyed.select(key_name, id_col, *attrs)


def build_dim_book(staging: DataFrame) -> DataFrame:
    """Loaned books; ``book_key`` 1..N in order of each book's first loan."""
    return _dimension(staging, "book_id", {"book_title": F.col("book_title"), "genre": F.col("genre")}, "book_key")


def build_dim_patron(staging: DataFrame) -> DataFrame:
    """Borrowing patrons; ``patron_key`` 1..N in order of each patron's first loan."""
    membership = _as_date("membership_date", staging)
    return _dimension(
        staging, "patron_id", {"patron_name": F.col("patron_name"), "membership_date": membership}, "patron_key"
    )


def build_fact_loans(
    staging: DataFrame,
    dim_book: DataFrame,
    dim_patron: DataFrame,
    as_of=None,
    hot_books: list | None = None,
    hot_patrons: list | None = None,
) -> DataFrame:
    """One fact row per staging row, with surrogate keys, date keys, days loaned and the overdue flag.

    ``days_loaned`` runs to the return date, or to midnight of the run date for
    open loans.  ``is_overdue`` trusts the status: ``Overdue``, or ``Returned``
    after the due date.
    """
    rows = staging.select("loan_id", "book_id", "patron_id", "loan_timestamp", "due_date", "return_date", "status")
    with_book = skew_join(rows, dim_book.select("book_id", "book_key"), "book_id", "left",
                          hot=hot_books)
    joined = skew_join(with_book, dim_patron.select("patron_id", "patron_key"), "patron_id", "left",
                       hot=hot_patrons)
    return fact_columns(joined, as_of)


def first_loan_keys(clean_loan_ids: DataFrame, id_col: str, key_name: str) -> DataFrame:
    """Dense keys 1..N for the ids of cleaned loans, in order of each id's first loan.

    Reads only ``(loan_id, id_col)``: the order of first loans does not need
    any other column, so the key assignment shuffles two narrow columns.
    """
    first = clean_loan_ids.groupBy(id_col).agg(
        F.min(F.struct(loan_order().alias("o"), F.col("loan_id").alias("l"))).alias("__f")
    ).select(id_col, F.col("__f.o").alias("__order"), F.col("__f.l").alias("__first_loan"))
    first = checkpointed(first)
    return dense_keys(first, "__order", key_name, tiebreak="__first_loan").select(key_name, id_col)


def overdue_flag() -> Column:
    """1 for a loan whose status is ``Overdue``, or ``Returned`` after the due date, else 0."""
    overdue = (F.col("status") == "Overdue") | (
        (F.col("status") == "Returned") & (F.col("return_date") > F.col("due_date"))
    )
    return F.when(F.coalesce(overdue, F.lit(False)), 1).otherwise(0)


def measured_loans(loans: DataFrame, *keys: str, as_of=None) -> DataFrame:
    """``loan_id``, the columns ``keys``, and what the fact says of a loan whatever its surrogate keys are."""
    end = F.coalesce(midnight("return_date"), as_of_midnight(as_of))
    return loans.select(
        "loan_id",
        *keys,
        date_key(F.to_date("loan_timestamp")).alias("loan_date_key"),
        date_key("due_date").alias("due_date_key"),
        date_key("return_date").alias("return_date_key"),
        elapsed_days("loan_timestamp", end).alias("days_loaned"),
        overdue_flag().alias("is_overdue"),
        "status",
    )


def fact_rows(measured: DataFrame) -> DataFrame:
    """The fact from measured loans that carry their surrogate keys."""
    return measured.withColumn("loan_count", F.lit(1)).select(*FACT_COLUMNS)


def fact_columns(keyed_staging: DataFrame, as_of=None) -> DataFrame:
    """The fact's columns from staging rows that already carry their surrogate keys."""
    return fact_rows(measured_loans(keyed_staging, "book_key", "patron_key", as_of=as_of))
