"""Monthly loan figures kept current from the desk's feed, between two daily refreshes.

``LiveKpis.start_from`` stores the cleaned loans and their figures; ``follow``
then reads the feed.  Each micro-batch

1. adds the state of its loans to a log, under the number of the batch, so a
   batch that is repeated after a stop replaces its own rows;
2. merges the stored loans with the log's latest states, in the ranges of loan
   numbers that the batch touches, and adds up their figures by month;
3. compares the totals with the published ones and replaces the months that differ.

A state is complete (latest by event time, not by arrival), so copies of
events, their order and the size of batches don't matter, and a late event
changes the month of its loan.  Steps 2 and 3 derive tables from stored ones:
repeating them after a stop at any point makes up for what was left undone.

The log lasts until the next ``start_from`` in another folder, usually a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from circdesk.config import DEFAULT_AS_OF, checkpointed, today
from circdesk.functions.dates import date_key
from circdesk.operators.ranges import RANGE_WIDTH, number_range, replace_ranges
from circdesk.plans.activity import activity_per_loan, merge_loan_states, store_loans
from circdesk.plans.marts import kpis_from_sums, month_sums
from circdesk.plans.star import fact_columns
from circdesk.sources.sinks import overwrite_partitions

_LOANS = ("loan_id string, book_id string, patron_id string, loan_timestamp timestamp_ntz, due_date date, "
          "return_date date, status string, part long")
_STATE = "__new_due date, __returned date, __borrow struct<book_id string, patron_id string, event_time timestamp_ntz>"
_SUMS = "year int, month int, loans long, days long, dated long, overdue long, part long"
_KPIS = ("year int, month int, monthly_loan_volume long, avg_loan_duration_system double, total_overdue_volume long, "
         "overdue_rate_kpi double, at_month long")


def _of_ranges(table: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows of some ranges of loan numbers; the other ranges' files are not read."""
    return table.join(F.broadcast(ranges), "part", "left_semi")


class LiveKpis:
    """The figures stored under ``root``, as of one run time."""

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, width: int = RANGE_WIDTH):
        """``width`` is the number of loans in a range; it must stay the same for stored figures."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.width = width

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def start_from(self, loans: DataFrame) -> None:
        """Store the cleaned loans as the starting state, and publish their figures."""
        store_loans(loans, f"{self.root}/loans", self.width)
        loans = self._read("loans", _LOANS)
        self._add_up(loans, checkpointed(loans.select("part").distinct(), "parts"))
        replace_ranges(self._totals(), f"{self.root}/kpis", "at_month")

    def follow(self, stream: DataFrame, *, available_now: bool = True, wait: bool = True) -> StreamingQuery:
        """Keep the figures current with the activity stream; a restart goes on where the last run stopped."""
        writer = (
            activity_per_loan(stream).writeStream.outputMode("update")
            .foreachBatch(self._process)
            .option("checkpointLocation", f"{self.root}/_checkpoint")
        )
        query = writer.trigger(**({"availableNow": True} if available_now else {"processingTime": "30 seconds"})).start()
        if wait and available_now:
            query.awaitTermination()
        return query

    def table(self) -> DataFrame:
        """The published figures: one row per month with loans, with the columns of the monthly KPI summary."""
        return self._read("kpis", _KPIS).filter(F.col("year").isNotNull()).drop("at_month")

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        states = batch.withColumns({"part": number_range("loan_id", self.width), "batch": F.lit(batch_id).cast("long")})
        overwrite_partitions(states, f"{self.root}/states", ["part", "batch"])
        states = self._read("states", f"loan_id string, {_STATE}, part long, batch long")
        ranges = checkpointed(states.filter(F.col("batch") == batch_id).select("part").distinct(), "parts")
        latest = F.max_by(F.struct("__new_due", "__returned", "__borrow"), "batch")
        latest = _of_ranges(states, ranges).groupBy("loan_id").agg(latest.alias("state")).select("loan_id", "state.*")
        loans = _of_ranges(self._read("loans", _LOANS), ranges).drop("part")
        self._add_up(merge_loan_states(loans, latest, self.as_of), ranges)
        self._publish()

    def _add_up(self, loans: DataFrame, ranges: DataFrame) -> None:
        """Replace the sums of some ranges by those of all their loans.

        The calendar starts at the earliest date and ends a year after the run
        date, so only later loans and those without a date are left out.
        """
        no_key = F.lit(None).cast("long")
        fact = fact_columns(loans.withColumns({"book_key": no_key, "patron_key": no_key}), self.as_of)
        day = F.col("loan_date_key")
        dated = fact.filter((day > 0) & (day <= date_key(F.add_months(today(self.as_of), 12)))).withColumns({
            "part": number_range("loan_id", self.width),
            "year": F.floor(day / 10000).cast("int"),
            "month": F.floor(day % 10000 / 100).cast("int"),
        })
        replace_ranges(month_sums(dated, "part"), f"{self.root}/sums", "part", ranges)

    def _totals(self) -> DataFrame:
        """Figures of all months from the ranges' sums: as many rows as there are months in each range."""
        sums = self._read("sums", _SUMS).filter(F.col("loans").isNotNull())
        return kpis_from_sums(sums).withColumn("at_month", (F.col("year") * 12 + F.col("month") - 1).cast("long"))

    def _publish(self) -> None:
        """Replace the months whose published figures differ from their totals."""
        totals = checkpointed(self._totals(), "totals")
        published = self._read("kpis", _KPIS).filter(F.col("year").isNotNull()).select(*totals.columns)
        differing = totals.exceptAll(published).unionByName(published.exceptAll(totals)).select("at_month").distinct()
        months = checkpointed(differing, "months")
        if not months.isEmpty():
            replace_ranges(totals.join(F.broadcast(months), "at_month", "left_semi"), f"{self.root}/kpis", "at_month", months)
