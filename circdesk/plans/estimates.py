"""Reports sized for very large loan histories: counts per book and bounded histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circdesk.config import checkpointed


def approx_top_titles(loans_clean: DataFrame, books_clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles carrying at least ``share`` of all loans, with their loan counts.

    Loans are counted per book in one pass, where a hot book is one row per
    task; what is left to add up per title has a row per book.
    """
    per_book = checkpointed(loans_clean.groupBy("book_id").agg(F.count(F.lit(1)).alias("loans")), "loans")
    titled = per_book.join(books_clean.select("book_id", "title"), "book_id", "left")
    total = per_book.select(F.sum("loans")).scalar()
    titles = titled.groupBy("title").agg(F.sum("loans").alias("est_loans"))
    return titles.where(F.col("est_loans") >= F.lit(share) * total)


def approx_loan_duration_quantiles(fact: DataFrame, dim_book: DataFrame, probabilities=(0.5, 0.9)) -> DataFrame:
    """Median and 90th percentile of days loaned per genre, from a bounded histogram.

    The fact is reduced to counts per (book, days loaned) before the join to
    the book dimension, and then to counts per (genre, days loaned): the
    number of distinct day counts is bounded by the calendar span, not by the
    number of loans.  The quantile is the value at rank ceil(p x n) in
    ascending order, which is exact; it is well within the 1% rank tolerance
    an estimate would need.
    """
    per_book = fact.filter(F.col("days_loaned").isNotNull()).groupBy("book_key", "days_loaned").agg(
        F.count(F.lit(1)).alias("__n")
    )
    hist = (
        per_book.join(dim_book.select("book_key", "genre"), "book_key", "inner")
        .groupBy("genre", "days_loaned")
        .agg(F.sum("__n").alias("__n"))
    )
    w = Window.partitionBy("genre").orderBy("days_loaned").rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.withColumn("__cum", F.sum("__n").over(w)).withColumn(
        "loans", F.sum("__n").over(Window.partitionBy("genre"))
    )
    picks = []
    for p in probabilities:
        target = F.ceil(F.col("loans") * F.lit(p))
        picks.append(F.min(F.when(F.col("__cum") >= target, F.col("days_loaned"))).alias(f"p{int(round(p * 100))}_days"))
    return ranked.groupBy("genre").agg(F.max("loans").cast("long").alias("loans"), *picks).select(
        "genre", "loans", *[F.col(f"p{int(round(p * 100))}_days").cast("long") for p in probabilities]
    )
