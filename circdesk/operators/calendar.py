"""Calendar (date dimension) generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circdesk.functions.dates import date_key

CALENDAR_SCHEMA = (
    "date_key int, full_date date, year int, month int, day_name string, is_weekend int, date timestamp_ntz"
)


def calendar_days(bounds: DataFrame, start: Column, end: Column) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, computed from a one-row frame.

    No rows when ``start`` is after ``end`` (``sequence`` would count
    backwards).  The row count is the length of the span, so the result can be
    broadcast.
    """
    days = bounds.select(
        F.explode(
            F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 DAY"))).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("full_date")
    )
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        # weekday(): Monday = 0 ... Sunday = 6
        F.when(F.weekday("full_date") >= 5, 1).otherwise(0).alias("is_weekend"),
        F.col("full_date").cast("timestamp_ntz").alias("date"),
    )


def unknown_day(spark: SparkSession) -> DataFrame:
    """The calendar's unknown member: key -1, day name ``Unknown``, all else NULL."""
    return spark.createDataFrame([(-1, None, None, None, "Unknown", None, None)], CALENDAR_SCHEMA)
