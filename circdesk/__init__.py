"""circdesk: a Spark-native lending-library data mart.

The package turns the raw extracts of a library's circulation database
(books, patrons, loans and the loan-activity feed) into a cleaned, checked
star schema with monthly marts and reports.  Every function takes and returns
Spark DataFrames; nothing is collected to the driver except small, bounded
results (check rows, bucket counts, hot-key lists).

Sub-packages:

* ``functions``  -- column expressions: text stripping, lenient date parsing,
  whole-day differences, date keys, rounding.
* ``sources``    -- declared schemas, parquet/CSV readers and table writers.
* ``operators``  -- generic DataFrame operators: first-row-per-key, quality
  rules, skew-aware joins, dense surrogate keys, calendars, storage by id ranges.
* ``plans``      -- the library domain: cleaning, staging, dimensions, fact,
  marts, reports and the daily refresh jobs.
* ``streaming``  -- Structured Streaming jobs over the loan-activity feed.
"""

from circdesk.config import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
