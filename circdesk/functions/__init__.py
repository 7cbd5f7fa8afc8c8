"""Column expressions used across the library; all are built-in Spark functions."""

from circdesk.functions.dates import (
    date_key,
    elapsed_days,
    parse_iso_date,
    parse_loan_timestamp,
    parse_loan_timestamp_strict,
)
from circdesk.functions.numeric import ratio_or_zero, round_half_away
from circdesk.functions.text import strip_outer_whitespace

__all__ = [
    "date_key",
    "elapsed_days",
    "parse_iso_date",
    "parse_loan_timestamp",
    "parse_loan_timestamp_strict",
    "ratio_or_zero",
    "round_half_away",
    "strip_outer_whitespace",
]
