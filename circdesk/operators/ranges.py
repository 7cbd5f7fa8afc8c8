"""Storage by ranges of the numbers in ids.

Ids are numbered as their rows are first inserted, so new rows fall into the
last ranges and a job that brings them leaves the files of older ranges alone.
A range holds a fixed span of numbers: it can't outgrow a task, however large
the table becomes, and no list of bounds has to be kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids in one range.
RANGE_WIDTH = 1_000_000
# The range that holds no rows (see ``replace_ranges``).
NO_ROWS = -1
_UNNUMBERED = 64


def number_range(col: str, width: int = RANGE_WIDTH) -> Column:
    """The range of an id such as ``L0012345``; ids of another form are spread over ranges below ``NO_ROWS``."""
    number = F.regexp_extract(F.col(col), r"^[A-Z]([0-9]{1,18})\z", 1)
    spread = NO_ROWS - 1 - F.pmod(F.xxhash64(col), F.lit(_UNNUMBERED))
    return F.coalesce(F.when(number != "", F.floor(number.cast("long") / width)), spread).cast("long")


def replace_ranges(rows: DataFrame, path: str, column: str, ranges: DataFrame | None = None) -> None:
    """Replace the ranges of ``rows``, and those listed in ``ranges``, of the table at ``path``.

    ``ranges`` holds the number in ``column``.  Spark replaces only partitions
    that get a row, so each of them gets one with all other columns NULL, which
    readers leave out; it also gives a table without rows its columns.
    """
    marks = rows.sparkSession.createDataFrame([(NO_ROWS,)], f"{column} long")
    if ranges is not None:
        marks = marks.unionByName(ranges.select(column))
    marked = rows.unionByName(marks, allowMissingColumns=True).repartition(column)
    marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
