"""Batch jobs over the loan-activity feed: the late-arrival audit and the loan merge.

Delivered copies of an event share its ``event_id`` and all values, so any one
copy stands for the event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from circdesk.config import checkpointed, today
from circdesk.functions.dates import micros_between
from circdesk.operators.ranges import RANGE_WIDTH, number_range
from circdesk.sources.sinks import overwrite_partitions

LOAN_COLUMNS = ("loan_id", "book_id", "patron_id", "loan_timestamp", "due_date", "return_date", "status")


def distinct_events(activity: DataFrame) -> DataFrame:
    """One row per ``event_id`` (copies are identical, so any copy is kept)."""
    return activity.dropDuplicates(["event_id"])


def late_event_audit(activity: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Events that arrived more than ``max_delay_seconds`` after they happened, once per event.

    The delay filter runs before the de-duplication, so only late rows are shuffled.
    """
    micros = micros_between("event_time", "received_at")
    late = activity.filter(micros > F.lit(int(max_delay_seconds) * 1_000_000))
    return distinct_events(late).select(
        "event_id",
        "loan_id",
        "event_type",
        "event_time",
        "received_at",
        F.floor(micros / F.lit(1_000_000.0)).cast("long").alias("delay_seconds"),
    )


def _latest(value: Column, when: Column) -> Column:
    """``value`` of the latest matching event: largest event time, ties to the larger event id."""
    return F.max_by(value, F.when(when, F.struct("event_time", "event_id")))


def activity_per_loan(events: DataFrame) -> DataFrame:
    """Per loan: due date of the latest borrow or renew, latest return, and the borrow event's values."""
    t = F.col("event_type")
    borrow_or_renew = t.isin("borrow", "renew")
    return events.groupBy("loan_id").agg(
        _latest(F.col("due_date"), borrow_or_renew).alias("__new_due"),
        F.to_date(_latest(F.col("event_time"), t == "return")).alias("__returned"),
        _latest(F.struct("book_id", "patron_id", "event_time"), t == "borrow").alias("__borrow"),
    )


def merge_activity(loans: DataFrame, activity: DataFrame, as_of=None) -> DataFrame:
    """Merge returns, renewals and new borrowings into a loans table; one row per loan.

    Loans without events are unchanged.  A loan with events takes the due date
    of its latest borrow or renew, and its latest return (status ``Returned``).
    A loan unknown to the table with a borrow event is inserted, ``On Loan`` if
    due after the run date, else ``Overdue``.  Applying the same events again
    gives the same rows.
    """
    return merge_loan_states(loans, activity_per_loan(distinct_events(activity)), as_of)


def merge_loan_states(loans: DataFrame, per_loan: DataFrame, as_of=None) -> DataFrame:
    """Merge what ``activity_per_loan`` found into a loans table that holds none of it yet; see ``merge_activity``."""
    in_target = F.col("__in_target")
    joined = loans.withColumn("__in_target", F.lit(True)).join(per_loan, "loan_id", "full")
    returned = F.col("__returned").isNotNull()
    new_due = F.coalesce(F.col("__new_due"), F.col("due_date"))
    inserted_status = (
        F.when(returned, "Returned").when(F.col("__new_due") > today(as_of), "On Loan").otherwise("Overdue")
    )
    merged = joined.filter(in_target.isNotNull() | F.col("__borrow").isNotNull()).select(
        "loan_id",
        F.when(in_target.isNotNull(), F.col("book_id")).otherwise(F.col("__borrow.book_id")).alias("book_id"),
        F.when(in_target.isNotNull(), F.col("patron_id")).otherwise(F.col("__borrow.patron_id")).alias("patron_id"),
        F.when(in_target.isNotNull(), F.col("loan_timestamp")).otherwise(F.col("__borrow.event_time"))
        .alias("loan_timestamp"),
        F.when(in_target.isNotNull(), new_due).otherwise(F.col("__new_due")).alias("due_date"),
        F.when(returned, F.col("__returned")).otherwise(F.col("return_date")).alias("return_date"),
        F.when(in_target.isNotNull(), F.when(returned, "Returned").otherwise(F.col("status")))
        .otherwise(inserted_status)
        .alias("status"),
    )
    return merged


def store_loans(loans: DataFrame, path: str, width: int = RANGE_WIDTH) -> None:
    """Write a loans table by ranges of loan numbers, replacing it."""
    loans.withColumn("part", number_range("loan_id", width)).write.mode("overwrite").partitionBy("part").parquet(path)


def upsert_stored_loans(path: str, activity: DataFrame, as_of=None, width: int = RANGE_WIDTH) -> None:
    """Merge the activity feed into the stored loans table at ``path`` in place.

    Only the ranges holding a loan named by an event are read, merged and
    rewritten, so events of recent loans leave older ones alone.  The merged
    rows are stored in the shared checkpoint folder first: the table is never
    overwritten by a plan that still reads it.  Re-running with the same events
    rewrites the same rows.
    """
    touched = activity.select(number_range("loan_id", width).alias("part")).distinct()
    stored = activity.sparkSession.read.parquet(path)
    affected = stored.join(F.broadcast(touched), "part", "left_semi").drop("part")
    merged = merge_activity(affected, activity, as_of)
    ready = checkpointed(merged.withColumn("part", number_range("loan_id", width)))
    overwrite_partitions(ready, path, ["part"])


def read_stored_loans(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*LOAN_COLUMNS)
