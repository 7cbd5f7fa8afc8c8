"""Declared schemas, readers and writers."""

from circdesk.sources.schemas import (
    BOOKS,
    LOAN_ACTIVITY,
    LOANS,
    PATRONS,
    RAW_SCHEMAS,
)
from circdesk.sources.tables import RawExtracts, read_raw, read_source, source_path

__all__ = [
    "BOOKS",
    "LOANS",
    "LOAN_ACTIVITY",
    "PATRONS",
    "RAW_SCHEMAS",
    "RawExtracts",
    "read_raw",
    "read_source",
    "source_path",
]
