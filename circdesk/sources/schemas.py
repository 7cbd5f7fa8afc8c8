"""Declared schemas of the source extracts and of the activity feed.

Extract dates are text as stored in the source database; they are parsed per
value by the cleaning and staging steps, never inferred.
"""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


BOOKS = StructType(
    _strings("book_id", "title", "author", "isbn", "genre", "publication_date")
    + [StructField("total_copies", IntegerType(), True), StructField("src_rowid", LongType(), True)]
)

PATRONS = StructType(
    _strings("patron_id", "name", "address", "email", "phone", "membership_date")
    + [StructField("src_rowid", LongType(), True)]
)

LOANS = StructType(
    _strings("loan_id", "book_id", "patron_id", "loan_timestamp", "due_date", "return_date", "status")
    + [StructField("src_rowid", LongType(), True)]
)

LOAN_ACTIVITY = StructType(
    [StructField("event_id", LongType(), True)]
    + _strings("loan_id", "book_id", "patron_id", "event_type")
    + [
        StructField("event_time", TimestampNTZType(), True),
        StructField("received_at", TimestampNTZType(), True),
        StructField("due_date", DateType(), True),
    ]
)

RAW_SCHEMAS = {"books": BOOKS, "patrons": PATRONS, "loans": LOANS, "loan_activity": LOAN_ACTIVITY}

# Primary key of each extract, and the column that orders copies of one key
# (the source row's insertion number).
PRIMARY_KEYS = {"books": "book_id", "patrons": "patron_id", "loans": "loan_id"}
ROW_ORDER = "src_rowid"
