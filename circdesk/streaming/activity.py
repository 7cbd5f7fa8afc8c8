"""Streaming jobs over the loan-activity feed.

The feed delivers some events twice and some hours or days late.  Every job
de-duplicates on ``event_id`` in streaming state (no watermark: a copy may
arrive arbitrarily late, so state is kept; use the RocksDB state store
provider for large feeds) and decides by ``event_time``, never by arrival
order.  Progress lives in the checkpoint folder, so a stopped job resumes
where it left off with no event lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from circdesk.config import checkpointed
from circdesk.operators.ranges import number_range
from circdesk.sources.schemas import LOAN_ACTIVITY
from circdesk.sources.sinks import overwrite_partitions
from circdesk.sources.tables import path_exists

def _stream_path(path: str) -> str:
    """A glob that matches ``path`` itself, so a single parquet file can feed a file stream."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_activity_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The activity feed at ``path`` (a parquet file, or a folder of files at any depth) as a stream.

    The schema is declared, never inferred.  New files under the folder are
    picked up by later micro-batches.
    """
    reader = spark.readStream.schema(LOAN_ACTIVITY).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(path))


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


# -- events table -------------------------------------------------------------

def start_event_ingest(stream: DataFrame, events_path: str, checkpoint: str, *, available_now: bool = True,
                       wait: bool = True) -> StreamingQuery:
    """Append each distinct event once to the events table at ``events_path``.

    The file sink commits each micro-batch atomically together with the
    checkpoint, so a restart neither loses nor repeats events.
    """
    distinct = stream.dropDuplicates(["event_id"]).withColumn("event_date", F.to_date("event_time"))
    writer = (
        distinct.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("event_date")
        .option("checkpointLocation", checkpoint)
        .option("path", events_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(), wait and available_now)


def read_events(spark: SparkSession, events_path: str) -> DataFrame:
    cols = [f.name for f in LOAN_ACTIVITY.fields]
    return spark.read.parquet(events_path).select(*cols)


# -- daily desk counts ----------------------------------------------------------

def daily_desk_counts(stream: DataFrame) -> DataFrame:
    """Distinct events, loans and books per event day and type, as a streaming aggregate.

    Each event contributes three tagged ids (event, loan, book); one streaming
    de-duplication on (day, type, tag, id) then a count per tag gives exact
    distinct counts without keeping id sets per group.  Late events land in
    the day they happened.
    """
    ev = stream.withColumn("activity_date", F.to_date("event_time"))
    tags = [F.struct(F.lit(t).alias("tag"), F.col(f"{t}_id").cast("string").alias("ident")) for t in ("event", "loan", "book")]
    tagged = ev.select("activity_date", "event_type", F.inline(F.array(*tags)))
    return (
        tagged.dropDuplicates(["activity_date", "event_type", "tag", "ident"])
        .groupBy("activity_date", "event_type")
        .agg(
            F.count_if(F.col("tag") == "event").alias("events"),
            F.count_if(F.col("tag") == "loan").alias("loans"),
            F.count_if(F.col("tag") == "book").alias("books"),
        )
    )


def _upsert_daily(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updated = checkpointed(batch)
        if updated.isEmpty():
            return
        days = updated.select("activity_date").distinct()
        rows = updated
        if path_exists(spark, table_path):
            current = spark.read.parquet(table_path)
            kept = current.join(F.broadcast(days), "activity_date", "left_semi").join(
                updated.select("activity_date", "event_type"), ["activity_date", "event_type"], "left_anti"
            )
            rows = checkpointed(kept.unionByName(updated))
        overwrite_partitions(rows, table_path, ["activity_date"])

    return write


def start_daily_desk_activity(stream: DataFrame, table_path: str, checkpoint: str, *, available_now: bool = True,
                              wait: bool = True) -> StreamingQuery:
    """Keep the daily counts table at ``table_path`` current; only changed days are rewritten."""
    writer = (
        daily_desk_counts(stream).writeStream.outputMode("update")
        .foreachBatch(_upsert_daily(table_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(), wait and available_now)


# -- loan state -------------------------------------------------------------------

def loan_state(stream: DataFrame) -> DataFrame:
    """Current state per loan as a streaming aggregate over distinct events.

    Every measure is a max-by on (event time, event id), so the result does
    not depend on arrival order and late events update it correctly.
    """
    t = F.col("event_type")
    order = F.struct("event_time", "event_id")

    def latest(value, cond=None):
        return F.max_by(value, order if cond is None else F.when(cond, order))

    returned = latest(F.col("event_time"), t == "return")
    return (
        stream.dropDuplicates(["event_id"])
        .groupBy("loan_id")
        .agg(
            latest(F.col("book_id")).alias("book_id"),
            latest(F.col("patron_id")).alias("patron_id"),
            latest(F.col("event_time"), t == "borrow").alias("borrowed_at"),
            latest(F.col("due_date"), t.isin("borrow", "renew")).alias("current_due_date"),
            F.count_if(t == "renew").alias("renewals"),
            returned.alias("returned_at"),
        )
        .withColumn("is_open", F.col("returned_at").isNull())
    )


def _upsert_state(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        updated = checkpointed(batch.withColumn("part", number_range("loan_id")))
        if updated.isEmpty():
            return
        ranges = updated.select("part").distinct()
        rows = updated
        if path_exists(spark, table_path):
            current = spark.read.parquet(table_path)
            kept = current.join(F.broadcast(ranges), "part", "left_semi").join(
                updated.select("loan_id"), "loan_id", "left_anti"
            )
            rows = checkpointed(kept.unionByName(updated))
        overwrite_partitions(rows, table_path, ["part"])

    return write


def start_loan_state(stream: DataFrame, table_path: str, checkpoint: str, *, available_now: bool = True,
                     wait: bool = True) -> StreamingQuery:
    """Upsert every changed loan's state into the table at ``table_path``, keyed by ``loan_id``.

    The table is stored by ranges of loan numbers, so only the ranges of changed loans are rewritten.
    """
    writer = (
        loan_state(stream).writeStream.outputMode("update")
        .foreachBatch(_upsert_state(table_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return _run(writer.start(), wait and available_now)


LOAN_STATE_COLUMNS = ("loan_id", "book_id", "patron_id", "borrowed_at", "current_due_date", "renewals",
                      "returned_at", "is_open")
DAILY_COLUMNS = ("activity_date", "event_type", "events", "loans", "books")
