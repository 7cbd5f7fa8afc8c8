"""Synthetic loans over existing book and patron ids, generated as a Spark job.

Every value is drawn from ``xxhash64(seed, row number, field)``, so the same
parameters give the same rows however the rows are split into tasks.  Parent
ids are numbered 1..M by a distributed dense ranking and picked by number
through an equi-join, so no id list ever reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circdesk.config import as_of_text
from circdesk.operators.keys import dense_keys

SPAN_START = "2023-01-01 00:00:00"
RETURNED_SHARE = 0.8
SHORT_RETURN_SHARE = 0.9
_UNIT = 1_000_000


def _draw(seed: int, field: str, n: int) -> Column:
    """A uniform integer in 0..n-1 for the current row and ``field``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit(field)), F.lit(n))


def _uniform(seed: int, field: str) -> Column:
    return _draw(seed, field, _UNIT) / F.lit(float(_UNIT))


def _numbered(ids: DataFrame, col: str, seed: int) -> DataFrame:
    keyed = ids.select(col).distinct().withColumn("__h", F.xxhash64(F.lit(seed), F.col(col)))
    return dense_keys(keyed, "__h", "__idx", tiebreak=col).select(col, "__idx")


def seed_loans(spark: SparkSession, book_ids: DataFrame, patron_ids: DataFrame, n: int, seed: int = 42,
               as_of=None) -> DataFrame:
    """``n`` synthetic loans following the source's return and status rules.

    Loan ids are ``L`` plus 1..n zero-padded to at least six digits.  Loan
    times are uniform whole seconds from 2023-01-01 to ``as_of``; due dates
    7-30 days after the loan date; about 80% are returned, 90% of those after
    1-14 days and the rest after 15-60, never after ``as_of``.  Open loans are
    ``On Loan`` while their due time is after ``as_of``, else ``Overdue``.
    """
    end_text = as_of_text(as_of)
    span = int((dt.datetime.fromisoformat(end_text) - dt.datetime.fromisoformat(SPAN_START)).total_seconds())
    books = _numbered(book_ids, "book_id", seed)
    patrons = _numbered(patron_ids, "patron_id", seed)
    n_books = books.select(F.max("__idx")).scalar()
    n_patrons = patrons.select(F.max("__idx")).scalar()

    as_of_col = F.lit(end_text).cast("timestamp_ntz")
    start = F.lit(SPAN_START).cast("timestamp_ntz")
    rows = spark.range(1, n + 1).select(
        "id",
        F.timestamp_add("SECOND", _draw(seed, "time", span + 1), start).alias("loan_timestamp"),
        (F.lit(7) + _draw(seed, "due", 24)).cast("int").alias("__due_days"),
        _uniform(seed, "returned").alias("__u_ret"),
        _uniform(seed, "short").alias("__u_short"),
        (F.lit(1) + _draw(seed, "short_days", 14)).cast("int").alias("__short_days"),
        (F.lit(15) + _draw(seed, "long_days", 46)).cast("int").alias("__long_days"),
    )
    returned = F.col("__u_ret") < RETURNED_SHARE
    ret_days = F.when(F.col("__u_short") < SHORT_RETURN_SHARE, F.col("__short_days")).otherwise(F.col("__long_days"))
    ret_time = F.least(F.timestamp_add("DAY", ret_days, F.col("loan_timestamp")), as_of_col)
    due_time = F.timestamp_add("DAY", F.col("__due_days"), F.col("loan_timestamp"))
    loans = rows.select(
        "id",
        F.format_string("L%06d", F.col("id")).alias("loan_id"),
        (F.lit(1) + F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("book_pick")), F.lit(n_books))).alias("__b"),
        (F.lit(1) + F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.lit("patron_pick")), F.lit(n_patrons))).alias("__p"),
        "loan_timestamp",
        F.date_add(F.to_date("loan_timestamp"), F.col("__due_days")).alias("due_date"),
        F.when(returned, F.to_date(ret_time)).alias("return_date"),
        F.when(returned, "Returned").when(due_time > as_of_col, "On Loan").otherwise("Overdue").alias("status"),
    )
    return (
        loans.join(books.withColumnRenamed("__idx", "__b"), "__b")
        .join(patrons.withColumnRenamed("__idx", "__p"), "__p")
        .select("loan_id", "book_id", "patron_id", "loan_timestamp", "due_date", "return_date", "status")
    )
