"""The library's analytical reports over the star schema and marts.

Joins from the fact to a dimension first aggregate the fact by the surrogate
key, so a book or patron holding a large share of loans becomes one row before
any shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circdesk.config import checkpointed, today
from circdesk.functions.numeric import ratio_or_zero, round_half_away


def _loans_by_key(fact: DataFrame, key: str) -> DataFrame:
    """Per surrogate key: loan rows, non-NULL loan ids, and the sum and count of days loaned."""
    return fact.groupBy(key).agg(
        F.sum("loan_count").cast("long").alias("__loans"),
        F.count("loan_id").alias("__ids"),
        F.sum("days_loaned").alias("__days_sum"),
        F.count("days_loaned").alias("__days_n"),
        F.sum("is_overdue").cast("long").alias("__overdue"),
        F.min(F.when(F.col("loan_date_key") != -1, F.col("loan_date_key"))).alias("__first_key"),
        F.max(F.when(F.col("loan_date_key") != -1, F.col("loan_date_key"))).alias("__last_key"),
    )


def _mean(sum_col: str, n_col: str):
    return F.try_divide(F.sum(sum_col).cast("double"), F.sum(n_col))


def top_books(dim_book: DataFrame, mart: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most-loaned titles; books sharing a title are one group, ties by title."""
    per_book = mart.groupBy("book_key").agg(F.sum("total_loans").alias("__loans"))
    return (
        per_book.join(dim_book.select("book_key", "book_title"), "book_key")
        .groupBy("book_title")
        .agg(F.sum("__loans").cast("long").alias("total_loans"))
        .orderBy(F.desc("total_loans"), F.asc_nulls_last("book_title"))
        .limit(k)
    )


def monthly_trend(kpi: DataFrame) -> DataFrame:
    """Monthly volume, overdue percentage (2 decimals) and mean days loaned (1 decimal), in time order."""
    return kpi.select(
        "year",
        "month",
        F.col("monthly_loan_volume").alias("loan_volume"),
        round_half_away(F.col("overdue_rate_kpi") * 100, 2).alias("overdue_pct"),
        round_half_away(F.col("avg_loan_duration_system"), 1).alias("avg_days_loaned"),
    ).orderBy("year", "month")


def patron_tenure_cohorts(fact: DataFrame, dim_patron: DataFrame, as_of=None, new_days: int = 180) -> DataFrame:
    """Loans and mean days of patrons who joined under ``new_days`` days before the run date, against the rest."""
    per_patron = _loans_by_key(fact, "patron_key")
    joined = per_patron.join(dim_patron.select("patron_key", "membership_date"), "patron_key", "inner")
    is_new = F.col("membership_date").isNotNull() & (F.datediff(today(as_of), F.col("membership_date")) < new_days)
    return (
        joined.withColumn("cohort", F.when(is_new, "new").otherwise("established"))
        .groupBy("cohort")
        .agg(
            F.sum("__ids").cast("long").alias("transactions"),
            round_half_away(_mean("__days_sum", "__days_n"), 1).alias("avg_days_loaned"),
        )
    )


def genre_distribution(fact: DataFrame, dim_book: DataFrame) -> DataFrame:
    """Loans and mean days (1 decimal) per genre as stored, most loans first."""
    per_book = _loans_by_key(fact, "book_key")
    return (
        per_book.join(dim_book.select("book_key", "genre"), "book_key", "inner")
        .groupBy("genre")
        .agg(
            F.sum("__loans").cast("long").alias("total_loans"),
            round_half_away(_mean("__days_sum", "__days_n"), 1).alias("avg_days_loaned"),
        )
        .orderBy(F.desc("total_loans"), F.asc_nulls_last("genre"))
    )


def _day_types(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("weekend", 1, 0), ("weekday", 0, 1)], "day_type string, is_weekend int, __pos int")


def weekend_utilization(kpi: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The source's weekend report as written: each month's volume counted once per calendar day of a type.

    The average divides by all calendar days of that type, future year
    included; it does not measure weekend loans (see ``weekend_utilization_actual``).
    """
    days = dim_date.filter(F.col("year").isNotNull()).select("year", "month", "is_weekend")
    pairs = (
        kpi.select("year", "month", "monthly_loan_volume")
        .join(F.broadcast(days), ["year", "month"])
        .groupBy("is_weekend")
        .agg(F.sum("monthly_loan_volume").cast("long").alias("total_volume"))
    )
    per_type_days = days.groupBy("is_weekend").agg(F.count(F.lit(1)).alias("__days"))
    return (
        _day_types(kpi.sparkSession)
        .join(pairs, "is_weekend")
        .join(per_type_days, "is_weekend", "left")
        .select(
            "day_type",
            "total_volume",
            round_half_away(F.try_divide(F.col("total_volume").cast("double"), F.col("__days")), 0).alias(
                "avg_daily_loans"
            ),
            "__pos",
        )
        .orderBy("__pos")
        .drop("__pos")
    )


def weekend_utilization_actual(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Loans made on weekend days and on weekdays, per calendar day of that type in the loan period."""
    cal = dim_date.filter(F.col("year").isNotNull()).select(
        F.col("date_key").alias("loan_date_key"), "full_date", "is_weekend"
    )
    per_day = fact.groupBy("loan_date_key").agg(F.sum("loan_count").cast("long").alias("__loans"))
    # One row per loan day: stored once, so the fact is read by one aggregation only.
    used = checkpointed(per_day.join(F.broadcast(cal), "loan_date_key"), "loan-days")
    span = used.select(F.struct(F.min("full_date").alias("first"), F.max("full_date").alias("last"))).scalar()
    loans = used.groupBy("is_weekend").agg(F.sum("__loans").cast("long").alias("total_loans"))
    days = (
        cal.filter((F.col("full_date") >= span.getField("first")) & (F.col("full_date") <= span.getField("last")))
        .groupBy("is_weekend")
        .agg(F.count(F.lit(1)).alias("days"))
    )
    return (
        _day_types(fact.sparkSession)
        .join(loans, "is_weekend", "left")
        .join(days, "is_weekend", "left")
        .select(
            "day_type",
            F.coalesce("total_loans", F.lit(0)).cast("long").alias("total_loans"),
            F.coalesce("days", F.lit(0)).cast("long").alias("days"),
            ratio_or_zero(F.coalesce("total_loans", F.lit(0)), F.col("days")).alias("avg_daily_loans"),
            "__pos",
        )
        .orderBy("__pos")
        .drop("__pos")
    )


def patron_loan_summary(fact: DataFrame, dim_patron: DataFrame) -> DataFrame:
    """Per borrowing patron: loans, overdue loans, mean days, first and last loan date keys."""
    per_patron = _loans_by_key(fact, "patron_key")
    return per_patron.join(dim_patron.select("patron_key", "patron_id", "patron_name"), "patron_key", "left").select(
        "patron_key",
        "patron_id",
        "patron_name",
        F.col("__loans").alias("total_loans"),
        F.col("__overdue").alias("total_overdue"),
        F.try_divide(F.col("__days_sum").cast("double"), F.col("__days_n")).alias("avg_days_loaned"),
        F.col("__first_key").alias("first_loan_date_key"),
        F.col("__last_key").alias("last_loan_date_key"),
    )


def book_loan_summary(mart: DataFrame, dim_book: DataFrame) -> DataFrame:
    """Per loaned book over all months, rolled up from the performance mart."""
    per_book = mart.groupBy("book_key").agg(
        F.sum("total_loans").cast("long").alias("total_loans"),
        F.sum("total_overdue").cast("long").alias("total_overdue"),
        F.count(F.lit(1)).alias("active_months"),
    )
    return per_book.join(dim_book.select("book_key", "book_id", "book_title", "genre"), "book_key", "left").select(
        "book_key",
        "book_id",
        "book_title",
        "genre",
        "total_loans",
        "total_overdue",
        ratio_or_zero(F.col("total_overdue"), F.col("total_loans")).alias("overdue_rate"),
        F.col("active_months").cast("long").alias("active_months"),
    )


def genre_monthly_trend(mart: DataFrame, dim_book: DataFrame) -> DataFrame:
    """Loans, overdue loans and mean days per genre and loan month (mean over loans, not books)."""
    return (
        mart.join(dim_book.select("book_key", "genre"), "book_key", "inner")
        .groupBy("genre", "year", "month")
        .agg(
            F.sum("total_loans").cast("long").alias("total_loans"),
            F.sum("total_overdue").cast("long").alias("total_overdue"),
            F.try_divide(F.sum(F.col("avg_days_loaned") * F.col("total_loans")), F.sum("total_loans")).alias(
                "avg_days_loaned"
            ),
        )
    )


def open_overdue_loans(staging: DataFrame, as_of=None) -> DataFrame:
    """Loans still out on the run date and past their due date, whatever their stored status."""
    t = today(as_of)
    return staging.filter(
        F.col("return_date").isNull() & F.col("due_date").isNotNull() & (F.col("due_date") < t)
    ).select(
        "loan_id",
        "book_id",
        "book_title",
        "patron_id",
        "patron_name",
        "due_date",
        "status",
        F.datediff(t, F.col("due_date")).cast("int").alias("days_past_due"),
    )


def monthly_active_patrons(loans_clean: DataFrame) -> DataFrame:
    """Exact distinct borrowing patrons and borrowed books per loan month."""
    return (
        loans_clean.withColumn("year", F.year("loan_timestamp"))
        .withColumn("month", F.month("loan_timestamp"))
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_distinct("patron_id").alias("active_patrons"),
            F.count_distinct("book_id").alias("active_books"),
        )
    )


def approx_monthly_active_patrons(loans_clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patrons and books per loan month with HyperLogLog++ sketches.

    Sketches merge map-side, so shuffle volume is one sketch per month per task
    whatever the number of patrons.  Estimates are capped at the loan count.
    """
    agg = (
        loans_clean.withColumn("year", F.year("loan_timestamp"))
        .withColumn("month", F.month("loan_timestamp"))
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.approx_count_distinct("patron_id", rsd).alias("__p"),
            F.approx_count_distinct("book_id", rsd).alias("__b"),
        )
    )
    return agg.select(
        "year",
        "month",
        "loans",
        F.least(F.col("__p"), F.col("loans")).cast("long").alias("active_patrons"),
        F.least(F.col("__b"), F.col("loans")).cast("long").alias("active_books"),
    )


def book_availability(staging: DataFrame, books_clean: DataFrame) -> DataFrame:
    """Copies on the shelf per book on the run date: stated copies minus loans still out.

    A loan is out while it has no return date, unless its status says Returned
    (its date is then missing or unreadable); a lost copy counts as out, as it
    isn't on the shelf.  Open loans are counted per
    book first (a hot book is one row per task), then joined to the cleaned
    books, so every book appears, loaned or not.  ``available`` may be
    negative when the stated copies are fewer than the loans out, and is NULL
    when the copies are unknown.
    """
    returned = F.coalesce(F.lower(F.trim("status")) == "returned", F.lit(False))
    out = staging.filter(F.col("return_date").isNull() & ~returned).groupBy("book_id").agg(
        F.count(F.lit(1)).alias("on_loan")
    )
    joined = books_clean.select("book_id", "title", "total_copies").join(out, "book_id", "left")
    on_loan = F.coalesce(F.col("on_loan"), F.lit(0)).cast("long")
    available = (F.col("total_copies") - on_loan).cast("long")
    return joined.select(
        "book_id",
        "title",
        "total_copies",
        on_loan.alias("on_loan"),
        available.alias("available"),
        F.coalesce(available <= 0, F.lit(False)).alias("fully_loaned"),
    )


def patron_return_punctuality(loans_clean: DataFrame, patrons_clean: DataFrame, as_of=None) -> DataFrame:
    """Per patron, the share of loans returned over the trailing year that came back after the due date.

    Loans are counted per patron first, so a patron with very many loans is a
    few rows when the names are joined.  Returned on the due date is on time,
    and so is a loan without a due date.
    """
    t = today(as_of)
    in_year = (F.col("return_date") > F.add_months(t, -12)) & (F.col("return_date") <= t)
    late = F.coalesce(F.col("return_date") > F.col("due_date"), F.lit(False))
    counts = loans_clean.filter(in_year).groupBy("patron_id").agg(
        F.count(F.lit(1)).alias("returned_loans"), F.count_if(late).alias("late_returns")
    )
    return counts.join(patrons_clean.select("patron_id", F.col("name").alias("patron_name")), "patron_id").select(
        "patron_id", "patron_name", "returned_loans", "late_returns",
        (F.col("late_returns") / F.col("returned_loans")).alias("late_share"),
    )


def peak_copies_on_loan(loans_clean: DataFrame, books_clean: DataFrame, as_of=None) -> DataFrame:
    """Per book, the most copies out on one day and the days with more out than the library owns.

    A loan is out from its loan date up to the day before its return, or
    through the run date while it hasn't come back; one marked Returned without
    a date is left out.  Loans become a +1 and a -1 that are summed per book
    and day first, so the running total has at most one row for each day of
    the calendar, however often a book is borrowed.
    """
    t = today(as_of)
    start = F.to_date("loan_timestamp")
    end = F.least(F.coalesce("return_date", F.date_add(t, 1)), F.date_add(t, 1))
    known = F.col("return_date").isNotNull() | ~F.coalesce(F.col("status") == "Returned", F.lit(False))
    out = loans_clean.filter(known & (start < end))
    steps = out.select("book_id", F.explode(F.array(
        F.struct(start.alias("day"), F.lit(1).alias("step")), F.struct(end.alias("day"), F.lit(-1).alias("step"))
    )).alias("s")).groupBy("book_id", F.col("s.day").alias("day")).agg(F.sum("s.step").alias("step"))
    by_day = Window.partitionBy("book_id").orderBy("day")
    levels = steps.select(
        "book_id", "day", F.sum("step").over(by_day).alias("on_loan"),
        F.datediff(F.lead("day").over(by_day), "day").alias("days"),
    )
    short = (F.col("on_loan") > 0) & (F.col("on_loan") > F.col("total_copies"))
    return (
        levels.join(books_clean.select("book_id", "title", "total_copies"), "book_id")
        .groupBy("book_id", "title", "total_copies")
        .agg(
            F.max("on_loan").alias("peak_on_loan"),
            F.max_by("day", F.struct("on_loan", -F.datediff("day", F.lit("1970-01-01")))).alias("peak_date"),
            F.sum(F.when(short, F.col("days")).otherwise(0)).alias("__short"),
        )
        .select("book_id", "title", "total_copies", "peak_on_loan", "peak_date",
                F.when(F.col("total_copies").isNotNull(), F.col("__short")).alias("days_short"))
    )
