"""Date and time expressions.

Source dates are text.  Parsing is per value: a value is either a real calendar
date in the expected layout or NULL, so one bad row can never change how the
rest of a column is read.  All timestamps are ``timestamp_ntz`` so the session
time zone cannot move a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from circdesk.functions.text import strip_outer_whitespace

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_iso_date(col: Column | str) -> Column:
    """Lenient date parse: ``yyyy-MM-dd``, optionally followed by `` HH:mm:ss``.

    Outer whitespace is ignored.  Impossible dates (``2024-02-30``), other
    layouts (``15/03/2021``), empty text and junk give NULL; nothing raises.
    """
    s = strip_outer_whitespace(_c(col))
    return F.when(s.rlike(_DATE_TEXT), F.to_date(s.try_cast("timestamp_ntz")))


def parse_loan_timestamp(col: Column | str) -> Column:
    """Lenient ``yyyy-MM-dd HH:mm:ss`` parse to ``timestamp_ntz``; anything else is NULL."""
    c = _c(col)
    return F.when(c.rlike(_TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def parse_loan_timestamp_strict(col: Column | str, what: str = "loan_timestamp") -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` parse: NULL stays NULL, other bad text fails the job."""
    c = _c(col)
    parsed = parse_loan_timestamp(c)
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNotNull(), parsed
    ).otherwise(F.raise_error(F.concat(F.lit(f"unparseable {what}: "), c)).cast("timestamp_ntz"))


_EPOCH = "1970-01-01"


def wall_micros(col: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-free timestamp, counted on the wall clock.

    Differences of these values never pass through the session time zone, so a
    daylight-saving change cannot add or remove an hour.
    """
    ts = _c(col)
    days = F.datediff(F.to_date(ts), F.lit(_EPOCH).cast("date")).cast("long")
    seconds = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long")
    micros = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return days * _MICROS_PER_DAY + seconds * 1_000_000 + micros


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds, on the wall clock."""
    return wall_micros(end) - wall_micros(start)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (a same-day earlier end gives -1)."""
    micros = micros_between(start, end)
    return F.floor(micros / F.lit(float(_MICROS_PER_DAY))).cast("long")


def date_key(col: Column | str) -> Column:
    """``yyyymmdd`` as an integer, or ``-1`` for a missing date."""
    d = _c(col)
    return F.coalesce(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int"), F.lit(-1)
    )


def midnight(col: Column | str) -> Column:
    """A date at midnight, as ``timestamp_ntz``."""
    return _c(col).cast("timestamp_ntz")
