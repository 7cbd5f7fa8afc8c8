"""Dense surrogate keys 1..N in a given order, without a global sort on one task.

A plain ``row_number()`` over an unpartitioned window moves every row to a
single task.  Instead the order column is cut into contiguous ranges at
approximate quantiles (one sampling pass; the cut points are literals, so a
re-run of any task assigns the same range), rows are numbered inside each range
in parallel, and each range adds the count of all earlier ranges.  The table of
range counts has one row per range, so its running total is cheap.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cuts_below(cuts: list[float], value: Column) -> Column:
    """How many of the sorted cut points are below a value: first by every n-th, then within one stretch of n."""
    step = math.isqrt(len(cuts)) + 1

    def below(points: Column) -> Column:
        return F.size(F.filter(points, lambda c: c < value))

    every = F.array(*map(F.lit, cuts))
    coarse = cuts[step - 1 :: step]
    at = below(F.array(*map(F.lit, coarse))) * step if coarse else F.lit(0)
    return at + below(F.slice(every, at + 1, F.lit(step)))


def dense_keys(
    df: DataFrame,
    order_col: str,
    key_name: str,
    *,
    tiebreak: str | None = None,
    ranges: int | None = None,
) -> DataFrame:
    """Add ``key_name`` = 1..N numbering rows by ``order_col`` (then ``tiebreak``).

    ``order_col`` must be numeric and non-NULL.  Keys are dense and unique, and
    equal to a global ``row_number`` over the same order.  Rows are numbered in
    ``ranges`` ranges (default: the shuffle width), whatever their number.
    """
    spark = df.sparkSession
    order = [F.col(order_col)] + ([F.col(tiebreak)] if tiebreak else [])
    if ranges is None:
        ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    cuts: list[float] = []
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        cuts = sorted(set(df.stat.approxQuantile(order_col, probs, min(0.001, 0.25 / ranges))))
    rng = "__range"
    if cuts:
        # number of cut points strictly below the value: ranges are (c[i-1], c[i]]
        ranged = df.withColumn(rng, _cuts_below(cuts, F.col(order_col).cast("double")))
    else:
        ranged = df.withColumn(rng, F.lit(0))

    numbered = ranged.withColumn("__rn", F.row_number().over(Window.partitionBy(rng).orderBy(*order)))
    counts = ranged.groupBy(rng).agg(F.count(F.lit(1)).alias("__n"))
    # One row per range: a bounded, single-partition running total.
    offsets = counts.select(
        rng,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(rng).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), rng)
        .withColumn(key_name, (F.col("__offset") + F.col("__rn")).cast("long"))
        .drop(rng, "__rn", "__offset")
    )
