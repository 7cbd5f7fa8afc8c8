"""Incremental refresh: fold newly landed extract rows into the stored mart.

Tables with a row for each loan, book or patron are stored by ranges of the
numbers in their ids (``operators.ranges``).  For each batch the job

1. lands its rows, replacing any earlier attempt of the same batch;
2. cleans the ranges holding its ids again, and stages the loan ranges whose
   own rows changed or that name a changed book or patron;
3. numbers books and patrons by their first loans.  Each loan range keeps the
   first loan of every id in it, so no loan is read for this;
4. rewrites the fact of the ranges whose rows or surrogate keys changed;
5. derives the marts.  Each loan range keeps its loans, days and overdue loans
   added up per book and month; a month's figures are the sums over the ranges,
   so the rows that a batch replaces leave them and its new rows join them
   without a scan of the fact.

A batch of recent loans so rewrites the last ranges and their months only,
unless it renumbers earlier keys.  Batches may hold any split of the rows and
come in any order; after the last one the tables equal those of a full refresh.

A processed batch is recorded last; a batch already recorded is skipped.  What
a batch changes is stored under its name before the tables it is derived from
are overwritten, so a restart goes on from any point with the same ids and
months still to be updated.  All else can be repeated.
"""

from __future__ import annotations

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circdesk.config import DEFAULT_AS_OF, checkpointed, side_by_side
from circdesk.functions.numeric import ratio_or_zero
from circdesk.operators.keys import dense_keys
from circdesk.operators.ranges import RANGE_WIDTH, number_range, replace_ranges
from circdesk.plans import cleaning, marts, star, staging
from circdesk.sources.sinks import write_table
from circdesk.sources.tables import RawExtracts, path_exists

_KEYS = {"books": "book_id", "patrons": "patron_id", "loans": "loan_id"}
# A column that every row of a table stored by ranges has, for leaving out the rows that only mark a range.
_FILLED = {
    "landed/books": "batch_id", "landed/patrons": "batch_id", "landed/loans": "batch_id",
    "cleaned/books": "book_id", "cleaned/patrons": "patron_id", "cleaned/loans": "loan_id",
    "staging_data": "loan_id", "Fact_Loan_Transactions": "loan_id",
    "named/book_id": "id", "named/patron_id": "id", "first/book_id": "id", "first/patron_id": "id",
    "sums": "book_id", "Loan_Performance_Mart": "book_key",
}
_SUMS = ("loans", "days", "dated", "overdue")


def _month(year: str = "year", month: str = "month") -> Column:
    return (F.col(year) * 12 + F.col(month) - 1).cast("long").alias("at_month")


class IncrementalRefresh:
    """Stored mart under ``root`` kept current batch by batch."""

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, width: int = RANGE_WIDTH):
        """``width`` is the number of ids in a range; it must stay the same for a stored mart."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.width = width

    # -- storage helpers ------------------------------------------------------

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str) -> DataFrame | None:
        if not path_exists(self.spark, self._path(name)):
            return None
        try:
            table = self.spark.read.parquet(self._path(name))
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None  # a first write that was stopped before any file was complete
        return table.filter(F.col(_FILLED[name]).isNotNull()) if name in _FILLED else table

    def _once(self, batch_id: str, name: str, rows: DataFrame) -> DataFrame:
        """Store what a batch changes, or read back what an earlier attempt stored."""
        path, complete = f"_progress/{batch_id}/{name}", f"_progress/{batch_id}/{name}.complete"
        if self._read(complete) is None:
            write_table(rows, self._path(path), "replace")
            write_table(self.spark.createDataFrame([(name,)], "step string"), self._path(complete), "replace")
        return self.spark.read.schema(rows.schema).parquet(self._path(path))

    def _ranged(self, rows: DataFrame, key: str) -> DataFrame:
        return rows.withColumn("part", number_range(key, self.width))

    def _in_ranges(self, name: str, ranges: DataFrame) -> DataFrame | None:
        """Rows of some ranges; only their files are read (there are few ranges, whatever the number of rows)."""
        table = self._read(name)
        return table if table is None else table.join(F.broadcast(ranges), "part", "left_semi")

    def _replace(self, name: str, rows: DataFrame, ranges: DataFrame) -> DataFrame:
        """Replace whole ranges of a table by rows that aren't read from it; returns the stored rows."""
        replace_ranges(rows, self._path(name), "part", ranges)
        return self._in_ranges(name, ranges)

    def processed_batches(self) -> set[str]:
        done = self._read("_batches")
        return set() if done is None else {r["batch_id"] for r in done.collect()}

    # -- one batch ------------------------------------------------------------

    def process(self, batch_id: str, batch: RawExtracts) -> bool:
        """Fold one batch in; returns False when the batch was already processed."""
        if batch_id in self.processed_batches():
            return False
        books, patrons, loans = side_by_side(*(partial(self._land, batch_id, name, getattr(batch, name)) for name in _KEYS))
        changed_books, changed_patrons, _ = side_by_side(
            lambda: self._reclean(batch_id, books, "books", cleaning.clean_books),
            lambda: self._reclean(batch_id, patrons, "patrons", cleaning.clean_patrons),
            lambda: self._reclean_loans(loans),
        )
        staged = self._restage(loans, {"book_id": changed_books, "patron_id": changed_patrons})
        rekeyed = self._renumber(batch_id)
        months = self._refact(batch_id, staged, rekeyed)
        self._remart(months)
        write_table(self.spark.createDataFrame([(batch_id,)], "batch_id string"), self._path("_batches"), "append")
        return True

    def _land(self, batch_id: str, name: str, rows: DataFrame) -> DataFrame:
        """Add the batch's rows to the landed ones; return the ranges that they fall into."""
        new = checkpointed(self._ranged(rows.withColumn("batch_id", F.lit(batch_id)), _KEYS[name]), "landing")
        ranges = checkpointed(new.select("part").distinct(), "parts")
        current = self._in_ranges(f"landed/{name}", ranges)
        if current is not None:
            # A restarted batch replaces its own earlier rows.
            new = checkpointed(new.unionByName(current.filter(F.col("batch_id") != batch_id)), "landed")
        self._replace(f"landed/{name}", new, ranges)
        return ranges

    def _landed(self, name: str, ranges: DataFrame) -> DataFrame:
        return self._in_ranges(f"landed/{name}", ranges).drop("part", "batch_id")

    def _reclean(self, batch_id: str, ranges: DataFrame, name: str, clean) -> DataFrame:
        """Clean the touched ranges again; return the ids whose cleaned row is new, different or gone."""
        key = _KEYS[name]
        fresh = checkpointed(self._ranged(clean(self._landed(name, ranges)), key), "clean")
        old = self._in_ranges(f"cleaned/{name}", ranges)
        changed = self._once(batch_id, f"changed_{name}", self._changed(old, fresh, key))
        self._replace(f"cleaned/{name}", fresh, ranges)
        return changed

    @staticmethod
    def _changed(old: DataFrame | None, new: DataFrame, key: str) -> DataFrame:
        """Ids with a new, different or no longer any row."""
        if old is None:
            return new.select(key).distinct()
        old = old.select(*new.columns)
        return new.exceptAll(old).select(key).unionByName(old.exceptAll(new).select(key)).distinct()

    def _reclean_loans(self, ranges: DataFrame) -> None:
        """Loans before the check of their book and patron, and which of these each range names."""
        loans = self._ranged(cleaning.loans_before_key_check(self._landed("loans", ranges)), "loan_id")
        loans = self._replace("cleaned/loans", loans, ranges)
        side_by_side(*(
            partial(self._replace, f"named/{key}", loans.select("part", F.col(key).alias("id")).distinct(), ranges)
            for key in ("book_id", "patron_id")
        ))

    def _ranges_naming(self, key: str, ids: DataFrame) -> DataFrame:
        """Loan ranges with a loan of one of the books or patrons in ``ids``."""
        named = self._read(f"named/{key}")
        return named.join(ids.select(F.col(key).alias("id")), "id", "left_semi").select("part").distinct()

    def _restage(self, loan_ranges: DataFrame, changed: dict[str, DataFrame]) -> DataFrame:
        """Stage the loan ranges that the batch touches or that name a changed book or patron; return them."""
        ranges = loan_ranges
        for key, ids in changed.items():
            ranges = ranges.unionByName(self._ranges_naming(key, ids))
        ranges = checkpointed(ranges.distinct(), "parts")
        loans = self._in_ranges("cleaned/loans", ranges).drop("part")
        books, patrons = self._read("cleaned/books").drop("part"), self._read("cleaned/patrons").drop("part")
        hot = cleaning.loan_hot_keys(loans)
        rows = staging.repaired_staging(loans, books, patrons, self.as_of, hot, known_only=True)
        rows = self._replace("staging_data", self._ranged(rows, "loan_id"), ranges)
        first_date = F.least(F.min(F.to_date("loan_timestamp")), F.min("due_date"), F.min("return_date"))
        first_loan = F.min(F.struct(star.loan_order().alias("order"), "loan_id"))
        side_by_side(*(
            partial(self._replace, f"first/{key}", rows.groupBy("part", F.col(key).alias("id")).agg(
                first_loan.alias("loan"), first_date.alias("first_date")), ranges)
            for key in changed
        ))
        return ranges

    def _renumber(self, batch_id: str) -> dict[str, DataFrame]:
        """Write the dimensions; return the ids whose surrogate key is new, different or gone."""
        books, patrons = side_by_side(
            lambda: self._dimension("book_id", "book_key", "cleaned/books", {"title": "book_title", "genre": "genre"}),
            lambda: self._dimension("patron_id", "patron_key", "cleaned/patrons",
                                    {"name": "patron_name", "membership_date": "membership_date"}),
        )
        dims = {"Dim_Book": books, "Dim_Patron": patrons}
        dates = self._read("first/book_id").agg(F.min("first_date").alias("loan_date"))
        members = dims["Dim_Patron"].agg(F.min("membership_date").alias("member_date"))
        first_date = dates.select(F.least("loan_date", members.select("member_date").scalar()).alias("first_date"))
        dims["Dim_Date"] = checkpointed(star.calendar_from_first_date(first_date, self.as_of), "dim")
        rekeyed = {}
        for key, name in (("book_id", "Dim_Book"), ("patron_id", "Dim_Patron")):
            numbers = dims[name].columns[:2]
            old = self._read(name)
            changed = self._changed(old and old.select(*numbers), dims[name].select(*numbers), key)
            rekeyed[key] = self._once(batch_id, f"rekeyed_{key}", changed)
        side_by_side(*(partial(write_table, dim, self._path(name), "replace") for name, dim in dims.items()))
        return rekeyed

    def _dimension(self, key: str, number: str, parent: str, attributes: dict[str, str]) -> DataFrame:
        """Ids of staged loans, numbered in the order of their first loans, with attributes of their cleaned row."""
        first = self._read(f"first/{key}").groupBy(F.col("id").alias(key)).agg(F.min("loan").alias("loan"))
        first = checkpointed(first.select(key, "loan.order", "loan.loan_id"), "first")
        keyed = dense_keys(first, "order", number, tiebreak="loan_id").select(number, key)
        values = self._read(parent).select(key, *(F.col(old).alias(new) for old, new in attributes.items()))
        return checkpointed(keyed.join(values, key).select(number, key, *attributes.values()), "dim")

    def _refact(self, batch_id: str, staged: DataFrame, rekeyed: dict[str, DataFrame]) -> DataFrame:
        """Rewrite the fact and the sums of changed ranges; return the months whose figures may change."""
        ranges = staged
        for key, ids in rekeyed.items():
            ranges = ranges.unionByName(self._ranges_naming(key, ids))
        ranges = checkpointed(ranges.distinct(), "parts")
        rows = self._in_ranges("staging_data", ranges).drop("part")
        books, patrons, dates = (self._read(name) for name in ("Dim_Book", "Dim_Patron", "Dim_Date"))
        hot = cleaning.loan_hot_keys(rows)
        fact = star.build_fact_loans(rows, books, patrons, self.as_of, hot.book_id, hot.patron_id)
        fact = self._replace("Fact_Loan_Transactions", self._ranged(fact, "loan_id"), ranges)
        sums = marts.month_sums(marts.dated_fact(fact, dates), "part", "book_key")
        sums = checkpointed(sums.join(books.select("book_key", "book_id"), "book_key").drop("book_key"), "sums")
        # Months of the old and the new rows of these ranges, and of books with another key.
        months, old = sums.select(_month()), self._read("sums")
        if old is not None:
            same_key = old.join(F.broadcast(ranges), "part", "left_anti").join(rekeyed["book_id"], "book_id", "left_semi")
            months = months.unionByName(self._in_ranges("sums", ranges).select(_month()))
            months = months.unionByName(same_key.select(_month()))
        months = self._once(batch_id, "months", months.distinct())
        self._replace("sums", sums, ranges)
        return months

    def _remart(self, months: DataFrame) -> None:
        """Derive the figures of some months per book, and the monthly totals, from the ranges' sums."""
        sums = self._read("sums")
        of_months = sums.withColumn("at_month", _month()).join(F.broadcast(months), "at_month", "left_semi")
        per_book = of_months.groupBy("book_id", "at_month", "year", "month").agg(*(F.sum(c).alias(c) for c in _SUMS))
        performance = per_book.join(self._read("Dim_Book").select("book_id", "book_key"), "book_id").select(
            "book_key", "year", "month", F.col("loans").alias("total_loans"),
            F.try_divide(F.col("days").cast("double"), F.col("dated")).alias("avg_days_loaned"),
            F.col("overdue").alias("total_overdue"), ratio_or_zero(F.col("overdue"), F.col("loans")).alias("monthly_overdue_rate"),
            "at_month",
        )
        replace_ranges(performance, self._path("Loan_Performance_Mart"), "at_month", months)
        write_table(marts.kpis_from_sums(sums), self._path("Monthly_KPI_Summary"), "replace")

    # -- results ----------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        """A stored table with its columns in their published order."""
        return self._read(name).drop("part", "at_month")

    def reconcile(self) -> DataFrame:
        counts = {name: self.table(name).count() for name in
                  ("Dim_Book", "Dim_Patron", "Dim_Date", "Fact_Loan_Transactions")}
        return marts.reconcile_counts(self.spark, counts, self.table("staging_data").count())


def split_in_landing_order(raw: RawExtracts, parts: int) -> list[RawExtracts]:
    """Split each extract into ``parts`` batches of consecutive source insertion numbers.

    Every row lands in exactly one batch; copies of a row share its insertion
    number and so land together.  The cut points come from approximate
    quantiles, so no table is sorted.
    """
    out = []
    cuts = {}
    for name in ("books", "patrons", "loans"):
        df = getattr(raw, name)
        probs = [i / parts for i in range(1, parts)]
        cuts[name] = df.stat.approxQuantile("src_rowid", probs, 0.001) if parts > 1 else []
    for i in range(parts):
        tables = []
        for name in ("books", "patrons", "loans"):
            df = getattr(raw, name)
            c = cuts[name]
            cond = F.lit(True)
            if i > 0:
                cond = cond & (F.col("src_rowid") > F.lit(c[i - 1]))
            if i < parts - 1:
                cond = cond & (F.col("src_rowid") <= F.lit(c[i]))
            tables.append(df.filter(cond))
        out.append(RawExtracts(*tables))
    return out


__all__ = ["IncrementalRefresh", "split_in_landing_order"]
