"""Lazy, shared construction of every layer of the mart from the three extracts.

``LibraryMart`` builds each layer once per instance as a DataFrame and reuses
it, so a report asks only for the layers it reads.  The hot book and patron
ids are measured once on the raw loans and passed to every join on those ids.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circdesk.config import DEFAULT_AS_OF, new_run_dir
from circdesk.operators.joins import default_salt_buckets, skew_join
from circdesk.plans import cleaning, marts, reports, star, staging
from circdesk.sources.tables import RawExtracts, read_raw


def _no_key() -> Column:
    return F.lit(None).cast("long")


class LibraryMart:
    """Cleaned tables, repaired staging, star schema and marts for one run date."""

    def __init__(self, raw: RawExtracts, as_of=DEFAULT_AS_OF, store: str | None = None):
        """``store`` is the folder for the intermediate tables; a fresh folder under the shared work
        area by default."""
        self.raw = raw
        self.as_of = as_of
        self._store_root = store

    @classmethod
    def from_path(cls, spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> "LibraryMart":
        return cls(read_raw(spark, base), as_of)

    @property
    def spark(self) -> SparkSession:
        return self.raw.loans.sparkSession

    @cached_property
    def hot(self) -> cleaning.LoanHotKeys:
        return cleaning.loan_hot_keys(self.raw.loans)

    @cached_property
    def books_clean(self) -> DataFrame:
        return cleaning.clean_books(self.raw.books)

    @cached_property
    def patrons_clean(self) -> DataFrame:
        return cleaning.clean_patrons(self.raw.patrons)

    @cached_property
    def loans_clean(self) -> DataFrame:
        return cleaning.clean_loans(self.raw.loans, self.books_clean, self.patrons_clean, self.hot)

    @cached_property
    def _store(self) -> str:
        return self._store_root or new_run_dir(self.spark, "mart")

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        """Write a layer to this run's folder in the shared work area and read it back.

        Later layers then read compact parquet instead of recomputing the plan,
        and a lost executor costs only the layer being built.
        """
        path = f"{self._store}/{name}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def stored_loans(self) -> DataFrame:
        """The cleaned loans, stored: keys, figures, the fact and staging all start from this table."""
        return self._stored(self.loans_clean, "cleaned/loans")

    @cached_property
    def _book_keys(self) -> DataFrame:
        """Loaned books and their surrogate key, all that the fact needs of a book."""
        return self._stored(star.first_loan_keys(self.stored_loans, "book_id", "book_key"), "book_keys")

    @cached_property
    def _patron_keys(self) -> DataFrame:
        return self._stored(star.first_loan_keys(self.stored_loans, "patron_id", "patron_key"), "patron_keys")

    @cached_property
    def _book_lookup(self) -> DataFrame:
        """Loaned books with their key and every attribute staging needs; one row per book."""
        attrs = self.books_clean.select("book_id", "title", "genre", "author")
        return self._stored(self._book_keys.join(attrs, "book_id"), "book_lookup")

    @cached_property
    def _patron_lookup(self) -> DataFrame:
        attrs = self.patrons_clean.select("patron_id", "name", "membership_date")
        return self._stored(self._patron_keys.join(attrs, "patron_id"), "patron_lookup")

    def _with_lookups(self, loans: DataFrame, book_columns: list[str], patron_columns: list[str]) -> DataFrame:
        """Cleaned loans with columns of their book's and patron's lookup.

        The joins move only what is read of the result: a small number made from
        the loan's id, in place of all columns, spreads the loans of hot ids.
        """
        columns = loans.columns
        spread = F.pmod(F.xxhash64("loan_id"), F.lit(8 * default_salt_buckets(loans))).cast("int")
        loans = loans.withColumn("__spread", spread)
        # A patron's columns are narrower than a book's, and the first ones joined are moved again by the second join.
        if patron_columns:
            patrons = self._patron_keys if patron_columns == ["patron_key"] else self._patron_lookup
            loans = skew_join(loans, patrons.select("patron_id", *patron_columns), "patron_id", "inner",
                              hot=self.hot.patron_id, spread_by=["__spread"])
        if book_columns:
            books = self._book_keys if book_columns == ["book_key"] else self._book_lookup
            loans = skew_join(loans, books.select("book_id", *book_columns), "book_id", "inner",
                              hot=self.hot.book_id, spread_by=["__spread"])
        return loans.select(*columns, *patron_columns, *book_columns)

    def _keyed_fact(self, book_columns: list[str], patron_columns: list[str]) -> DataFrame:
        """Measured loans with the surrogate keys named; days and flags are narrower to move than the dates they come from."""
        loans = star.measured_loans(self.stored_loans, "book_id", "patron_id", as_of=self.as_of)
        return self._with_lookups(loans, book_columns, patron_columns)

    @cached_property
    def staging_rows(self) -> DataFrame:
        """Repaired staging with both surrogate keys, not stored: for who reads it once, or few of its columns."""
        joined = self._with_lookups(
            self.stored_loans, ["title", "genre", "author", "book_key"], ["name", "membership_date", "patron_key"],
        )
        return staging.repaired_staging_columns(joined, self.as_of)

    @cached_property
    def keyed_staging(self) -> DataFrame:
        """Repaired staging with both surrogate keys, stored.

        One pair of joins attaches attributes and keys at once, so a fact built
        beside staging is a projection of this table.
        """
        return self._stored(self.staging_rows, "keyed_staging")

    @property
    def keyed_staging_path(self) -> str:
        """Where ``keyed_staging`` is stored once it has been read."""
        return f"{self._store}/keyed_staging"

    @cached_property
    def staging(self) -> DataFrame:
        """Repaired staging: one row per cleaned loan."""
        return self.keyed_staging.select(*staging.STAGING_COLUMNS)

    def loans_described(self, book_columns: tuple[str, ...] = (), patron_columns: tuple[str, ...] = ()) -> DataFrame:
        """The cleaned loans with some columns of their book and patron, named as in staging.

        For reports that need few columns or few loans: nothing is stored, a table
        without a wanted column isn't joined, and filters apply before the joins.
        """
        names = {"title": "book_title", "name": "patron_name"}
        loans = self.loans_clean
        for parent, key, columns in ((self.books_clean, "book_id", book_columns), (self.patrons_clean, "patron_id", patron_columns)):
            if columns:
                wanted = parent.select(key, *(F.col(c).alias(names.get(c, c)) for c in columns))
                loans = skew_join(loans, wanted, key, "inner", hot=getattr(self.hot, key))
        return loans

    @cached_property
    def dim_date(self) -> DataFrame:
        """Calendar from the earliest loan, due, return or borrower membership date; no dimension needed."""
        loans = self.stored_loans.agg(
            F.least(F.min(F.to_date("loan_timestamp")), F.min("due_date"), F.min("return_date")).alias("__l")
        )
        borrowers = self.stored_loans.select("patron_id").distinct()
        members = self.patrons_clean.join(borrowers, "patron_id", "left_semi").agg(
            F.min("membership_date").alias("__m")
        )
        first = loans.select(F.least(F.col("__l"), members.select("__m").scalar()).alias("first_date"))
        return star.calendar_from_first_date(first, self.as_of)

    @cached_property
    def fact_measures(self) -> DataFrame:
        """Fact rows with the keys left NULL: enough for library-wide figures by date."""
        return star.fact_columns(self.stored_loans.withColumns({"book_key": _no_key(), "patron_key": _no_key()}), self.as_of)

    @cached_property
    def dim_book(self) -> DataFrame:
        return self._book_lookup.select("book_key", "book_id", F.col("title").alias("book_title"), "genre")

    @cached_property
    def dim_patron(self) -> DataFrame:
        return self._patron_lookup.select("patron_key", "patron_id", F.col("name").alias("patron_name"),
                                          "membership_date")

    @cached_property
    def fact(self) -> DataFrame:
        """The fact for reports that don't read staging: loans joined to their keys alone."""
        return star.fact_rows(self._keyed_fact(["book_key"], ["patron_key"]))

    @cached_property
    def fact_by_book(self) -> DataFrame:
        """The fact for reports on books: no patron is joined, and ``patron_key`` is NULL."""
        return star.fact_rows(self._keyed_fact(["book_key"], []).withColumn("patron_key", _no_key()))

    @cached_property
    def fact_by_patron(self) -> DataFrame:
        """The fact for reports on patrons: no book is joined, and ``book_key`` is NULL."""
        return star.fact_rows(self._keyed_fact([], ["patron_key"]).withColumn("book_key", _no_key()))

    @cached_property
    def fact_beside_staging(self) -> DataFrame:
        """The same fact as a projection of the stored staging, for jobs that need both."""
        return star.fact_columns(self.keyed_staging, self.as_of)

    @cached_property
    def performance_mart(self) -> DataFrame:
        return marts.loan_performance_mart(self.fact_by_book, self.dim_date)

    @cached_property
    def kpi(self) -> DataFrame:
        """Monthly figures need no surrogate keys, so they skip the dimensions and keyed staging."""
        return marts.monthly_kpi_summary(self.fact_measures, self.dim_date)

    def top_books(self) -> DataFrame:
        return reports.top_books(self.dim_book, self.performance_mart)
