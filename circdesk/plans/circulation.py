"""Reports on accounts, desk records and loan periods that need more than the star schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circdesk.config import as_of_midnight, as_of_text, checkpointed, today
from circdesk.functions.dates import elapsed_days, midnight, parse_iso_date
from circdesk.functions.text import strip_outer_whitespace
from circdesk.operators.dedup import keep_first
from circdesk.operators.joins import skew_join
from circdesk.sources.schemas import ROW_ORDER


# -- accounts of one person ---------------------------------------------------------

def patron_accounts(patrons: DataFrame) -> DataFrame:
    """``patron_id, kept_patron_id``: for each account, the first one of the same person.

    Accounts with the same e-mail address belong to one person, whatever the
    letters' case and outer whitespace; a missing or blank address belongs to
    nobody else.  The first account is the one inserted first.
    """
    address = F.lower(strip_outer_whitespace("email"))
    accounts = keep_first(patrons, ["patron_id"], [F.col(ROW_ORDER)]).select(
        "patron_id", ROW_ORDER, F.when(address != "", address).alias("address")
    )
    first = accounts.where("address is not null").groupBy("address").agg(
        F.min(F.struct(ROW_ORDER, "patron_id")).getField("patron_id").alias("first_id")
    )
    # An address that stands in very many accounts is a hot key.
    return skew_join(accounts, first, "address", "left").select(
        "patron_id", F.coalesce("first_id", "patron_id").alias("kept_patron_id")
    )


def merge_accounts(accounts: DataFrame, patrons_clean: DataFrame, loans_clean: DataFrame, hot: list) -> tuple[DataFrame, DataFrame]:
    """The patrons that are kept, and all loans under kept accounts."""
    # Most accounts stay as they are.  As the others are stored, the joins know how few they are and move no loans or patrons.
    merged = checkpointed(accounts.where("patron_id != kept_patron_id"), "merged")
    moved = skew_join(loans_clean, merged, "patron_id", "left", hot=hot).withColumn("patron_id", F.coalesce("kept_patron_id", "patron_id"))
    return patrons_clean.join(merged, "patron_id", "left_anti"), moved.select(*loans_clean.columns)


def account_report(accounts: DataFrame, loans_clean: DataFrame) -> DataFrame:
    """Each account, the one it is merged into, and its own loans before that."""
    loans = loans_clean.groupBy("patron_id").agg(F.count(F.lit(1)).alias("loans"))
    return accounts.join(loans, "patron_id", "left").select(
        "patron_id", "kept_patron_id", F.coalesce("loans", F.lit(0)).cast("long").alias("loans")
    )


# -- the extract against the desk's feed ------------------------------------------------

def loan_differences(loans: DataFrame, loan_state: DataFrame) -> DataFrame:
    """Every value on which the loans extract and the activity feed disagree, one row per loan and field.

    The extract's side is the first row of each loan, dates parsed and nothing
    dropped; ``loan_state`` is the feed's.  Loans without an event aren't
    compared; one that only the feed knows gives a single row for field
    ``loan``.  Two missing values agree.
    """
    extract = keep_first(loans, ["loan_id"], [F.col(ROW_ORDER)]).select(
        "loan_id", F.struct("book_id", "patron_id", parse_iso_date("due_date").cast("string").alias("due_date"),
                            parse_iso_date("return_date").cast("string").alias("return_date")).alias("loan"),
    )
    joined = loan_state.join(extract, "loan_id", "left")

    def field(name: str, feed: Column, compared: Column | None = None) -> Column:
        differs = F.col("loan").isNotNull() & ~F.col(f"loan.{name}").eqNullSafe(feed)
        row = F.struct(F.lit(name).alias("field"), F.col(f"loan.{name}").alias("loan_value"), feed.alias("activity_value"))
        return F.when(differs if compared is None else differs & compared, row)

    missing = F.struct(F.lit("loan").alias("field"), F.lit(None).cast("string").alias("loan_value"),
                       F.lit(None).cast("string").alias("activity_value"))
    rows = F.array(
        F.when(F.col("loan").isNull(), missing),
        field("book_id", F.col("book_id")),
        field("patron_id", F.col("patron_id")),
        # A loan of which only a return arrived has no due date in the feed.
        field("due_date", F.col("current_due_date").cast("string"), F.col("borrowed_at").isNotNull() | (F.col("renewals") > 0)),
        field("return_date", F.to_date("returned_at").cast("string")),
    )
    return joined.select("loan_id", F.inline(F.array_compact(rows)))


# -- how long loans stay out -------------------------------------------------------------

def loan_return_curve(staging: DataFrame, as_of=None) -> DataFrame:
    """Per genre, the share of loans still out after each number of days (Kaplan-Meier estimate).

    A loan that is still out counts as long as it has been seen out, up to the
    run date.  Loans are first counted per genre and days, so what is left to
    order has at most a row for each day of the calendar.
    """
    end = F.coalesce(midnight("return_date"), as_of_midnight(as_of))
    unknown = F.coalesce(F.col("status") == "Returned", F.lit(False)) & F.col("return_date").isNull()
    days = staging.where(F.col("loan_timestamp").isNotNull() & ~unknown).select(
        "genre", elapsed_days("loan_timestamp", end).alias("days"), F.col("return_date").isNotNull().alias("back")
    )
    counts = days.where("days >= -1").groupBy("genre", "days").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if("back").alias("returned")
    )
    later = Window.partitionBy("genre").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.partitionBy("genre").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rates = counts.withColumn("at_risk", F.sum("loans").over(later)).where("returned > 0")
    left = 1 - F.col("returned") / F.col("at_risk")
    # The product of the shares as a sum of logarithms; once nothing is left, it stays at 0.
    gone = F.max(left <= 0).over(so_far)
    share = F.exp(F.sum(F.when(left > 0, F.ln(left)).otherwise(0.0)).over(so_far))
    return rates.select(
        "genre", "days", "at_risk", "returned", F.when(gone, 0.0).otherwise(F.least(share, F.lit(1.0))).alias("share_out")
    )


# -- reports of past days ------------------------------------------------------------------

def daily_reports(loans_clean: DataFrame, first_date: str, as_of=None) -> DataFrame:
    """The headline figures of every day from ``first_date`` to the run date, as that day's run would have seen them.

    Loans become changes on the day from which a run sees them, on the day they
    come back and on the day they fall overdue.  Only these changes, added up
    per day, are summed over time.
    """
    last, clock = today(as_of), as_of_text(as_of)[11:]
    first = F.lit(first_date).cast("date")
    loan_day = F.to_date("loan_timestamp")
    # A loan made after the run's time of day is seen a day later.
    seen = F.when(F.date_format("loan_timestamp", "HH:mm:ss.SSSSSS") > F.lit(f"{clock}.000000"), F.date_add(loan_day, 1)).otherwise(loan_day)
    loans = loans_clean.where(F.col("loan_timestamp").isNotNull()).select(
        "book_id", "patron_id", "return_date", "due_date", loan_day.alias("loan_day"), seen.alias("seen"),
        # Whole days up to a midnight are one less than the days between the dates, unless the loan began at midnight.
        F.when(F.col("loan_timestamp") > midnight(loan_day), 1).otherwise(0).alias("begun"),
    ).where(F.col("seen") <= last)
    back = F.greatest("return_date", "seen")

    def number(day: Column) -> Column:
        return F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long")

    def change(day: Column, total=0, still_out=0, base=0, overdue=0) -> Column:
        values = {"total": total, "still_out": still_out, "base": base, "overdue": overdue}
        return F.struct(F.greatest(day, first).alias("run_date"), *(
            (v if isinstance(v, Column) else F.lit(v)).cast("long").alias(k) for k, v in values.items()))

    # A loan still out on day t has lasted number(t) - start days; one that is back, number(return_date) - start.
    start = number(F.col("loan_day")) + F.col("begun")
    # Unless it came back in time, a loan is overdue from its due date on, also after its return.
    late = F.col("due_date").isNotNull() & (F.col("return_date").isNull() | (F.col("return_date") > F.col("due_date")))
    changes = loans.select(F.explode(F.array_compact(F.array(
        change(F.col("seen"), total=1, still_out=1, base=-start),
        F.when(F.col("return_date").isNotNull(), change(back, still_out=-1, base=number(F.col("return_date")))),
        F.when(late, change(F.greatest("due_date", "seen"), overdue=1)),
    ))).alias("c")).select("c.*").where(F.col("run_date") <= last)
    parts = changes.groupBy("run_date").agg(*(F.sum(c).alias(c) for c in ("total", "still_out", "base", "overdue")))
    for key in ("book_id", "patron_id"):
        new = loans.groupBy(key).agg(F.min("seen").alias("seen")).groupBy(F.greatest("seen", first).alias("run_date"))
        parts = parts.unionByName(new.agg(F.count(F.lit(1)).alias(key)), allowMissingColumns=True)
    days = loans.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("run_date"))
    columns = ("total", "still_out", "base", "overdue", "book_id", "patron_id")
    # One row for each day of the span.
    daily = days.join(parts.groupBy("run_date").agg(*(F.sum(c).alias(c) for c in columns)), "run_date", "left")
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = checkpointed(daily, "days").select("run_date", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in columns))
    lasted = F.col("still_out") * number(F.col("run_date")) + F.col("base")
    return sums.select(
        "run_date", F.col("total").alias("total_records_fact"), F.col("book_id").alias("unique_books"),
        F.col("patron_id").alias("unique_patrons"), F.try_divide(lasted.cast("double"), "total").alias("avg_loan_duration"),
        F.col("overdue").alias("total_overdue"),
    )


# -- figures for publication -----------------------------------------------------------------

def anonymous_loan_figures(staging: DataFrame, min_patrons: int = 5) -> DataFrame:
    """Monthly loan counts in which every row stands for at least ``min_patrons`` patrons.

    Books with fewer patrons in a month are pooled by genre, pools that are
    still too small over all genres, and what then remains is left out.  No
    loan counts twice.
    """
    month = [F.year("loan_timestamp").alias("year"), F.month("loan_timestamp").alias("month")]
    book = ["year", "month", "genre", "book_id", "book_title"]
    # Loans of a book in a month are brought together once, to be counted per patron and over all patrons.
    loans = staging.where("loan_timestamp is not null").select(*month, "genre", "book_id", "book_title", "patron_id")
    counts = loans.repartition("year", "month", "book_id").groupBy(*book, "patron_id").agg(F.count(F.lit(1)).alias("loans"))
    counts = checkpointed(counts.withColumn("patrons", F.count("patron_id").over(Window.partitionBy(*book))), "loans")
    levels = [
        counts.where(F.col("patrons") >= min_patrons).groupBy(*book)
        .agg(F.sum("loans").alias("total_loans"), F.max("patrons").alias("patrons")).withColumn("level", F.lit("book"))
    ]
    left = counts.where(F.col("patrons") < min_patrons).drop("patrons")
    for level, columns in (("genre", ["genre"]), ("rest", [])):
        keys = ["year", "month", *columns]
        groups = left.groupBy(*keys).agg(F.sum("loans").alias("total_loans"), F.count_distinct("patron_id").alias("patrons"))
        groups = checkpointed(groups, level)
        levels.append(groups.where(F.col("patrons") >= min_patrons).withColumn("level", F.lit(level)))
        small = groups.where(F.col("patrons") < min_patrons).select(*(F.col(k).alias(f"small_{k}") for k in keys))
        same = F.lit(True)
        for key in keys:
            same = same & F.col(key).eqNullSafe(F.col(f"small_{key}"))
        left = left.join(small, same, "left_semi")
    book, genre, rest = levels
    figures = book.unionByName(genre, allowMissingColumns=True).unionByName(rest, allowMissingColumns=True)
    return figures.select("year", "month", "level", "genre", "book_id", "book_title", "total_loans", "patrons")


# -- what a delivery holds ----------------------------------------------------------------------

def profile_table(table: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, missing, blank and distinct values, range, longest and most frequent value.

    Numbers compare as numbers and are given as text.
    """
    return reduce(DataFrame.unionByName, (_profile_column(table, c, kind == "string").select(F.lit(name).alias("table_name"), "*")
                                          for c, kind in table.dtypes))


def _profile_column(table: DataFrame, column: str, is_text: bool) -> DataFrame:
    """Profile of one column.

    Its rows are first counted per value, so a frequent value is one row for each
    task, and a task holds the values of a single column at a time.
    """
    counts = table.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    blank = known & (strip_outer_whitespace("value") == "") if is_text else F.lit(False)
    top = F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value")))

    def rows(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))

    return counts.agg(
        rows(F.lit(True)).alias("total_rows"),
        rows(~known).alias("null_rows"),
        rows(blank).alias("blank_rows"),
        F.count("value").alias("distinct_values"),
        F.min("value").cast("string").alias("min_value"),
        F.max("value").cast("string").alias("max_value"),
        F.max(F.length(F.col("value").cast("string"))).alias("max_length"),
        top.getField("value").cast("string").alias("top_value"),
        F.coalesce(-top.getField("n"), F.lit(0)).alias("top_rows"),
    ).select(F.lit(column).alias("column_name"), "*")
