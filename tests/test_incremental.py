"""Incremental refresh ends with the same tables as one full refresh, whatever the batch order."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from circdesk.plans.incremental import IncrementalRefresh, split_in_landing_order
from circdesk.plans.mart import LibraryMart
from circdesk.sources.tables import RawExtracts, read_raw

TABLES = {
    "staging_data": "staging",
    "Dim_Date": "dim_date",
    "Dim_Book": "dim_book",
    "Dim_Patron": "dim_patron",
    "Fact_Loan_Transactions": "fact",
    "Loan_Performance_Mart": "performance_mart",
    "Monthly_KPI_Summary": "kpi",
}


def _bag(df, cols):
    return collections.Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect()
    )


def _same_as_full(job, full):
    for name, attr in TABLES.items():
        expected = getattr(full, attr)
        assert _bag(job.table(name), expected.columns) == _bag(expected, expected.columns), name


def test_a_stop_before_any_step_is_made_good(spark, data_dir, scratch, monkeypatch):
    """The newest rows land first, so keys renumber; the second batch stops three times on its way."""
    raw = read_raw(spark, os.path.join(data_dir, "sf0.001"))
    job = IncrementalRefresh(spark, f"{scratch}/mart", width=1000)
    first, second = split_in_landing_order(raw, 2)
    assert job.process("b", second)

    def stop(*args, **kwargs):
        raise InterruptedError

    for step in ("_restage", "_refact", "_remart"):
        with monkeypatch.context() as patched:
            patched.setattr(job, step, stop)
            with pytest.raises(InterruptedError):
                job.process("a", first)
    assert job.process("a", first)
    assert not job.process("b", second)
    _same_as_full(job, LibraryMart(raw))


def test_any_order_of_batches(spark, data_dir, scratch):
    """First loans alone, then patrons, then books, with an earlier copy of a loan without a book: it removes the loan."""
    raw = read_raw(spark, os.path.join(data_dir, "sf0.001"))
    loans = raw.loans.filter("book_id is not null and src_rowid > 5").orderBy("src_rowid").limit(12)
    loans = spark.createDataFrame(loans.collect(), raw.loans.schema)
    gone = spark.createDataFrame([{**loans.first().asDict(), "book_id": None, "src_rowid": 0}], raw.loans.schema)
    none = RawExtracts(*(table.limit(0) for table in raw))
    job = IncrementalRefresh(spark, f"{scratch}/mart", width=100)
    job.process("1", none._replace(loans=loans))
    job.process("2", none._replace(patrons=raw.patrons))
    job.process("3", none._replace(books=raw.books, loans=gone))
    _same_as_full(job, LibraryMart(RawExtracts(raw.books, raw.patrons, loans.unionByName(gone))))


def test_recent_loans_leave_older_ranges_alone(spark, data_dir, scratch):
    raw = read_raw(spark, os.path.join(data_dir, "sf0.001"))
    newest = F.col("loan_id") > "L002900"
    # Recent loans of known borrowers and books, so that no earlier key changes.
    job = IncrementalRefresh(spark, f"{scratch}/mart", width=500)
    job.process("old", raw._replace(loans=raw.loans.filter(~newest)))

    def files(table, column):
        found = {}
        for row in spark.read.parquet(f"{scratch}/mart/{table}").select(column, F.input_file_name().alias("file")).distinct().collect():
            found.setdefault(row[column], set()).add(row["file"])
        return found

    tables = {"landed/loans": "part", "staging_data": "part", "Fact_Loan_Transactions": "part", "sums": "part"}
    before = {name: files(name, column) for name, column in tables.items()}
    job.process("new", raw._replace(books=raw.books.limit(0), patrons=raw.patrons.limit(0), loans=raw.loans.filter(newest)))
    for name, column in tables.items():
        after = files(name, column)
        kept = {part for part, names in before[name].items() if after[part] == names}
        assert {0, 1, 2, 3, 4} <= kept and 5 not in kept, (name, kept)
    _same_as_full(job, LibraryMart(raw))
