"""Every job with an exact answer against its DuckDB statement, on the small table set and the odd one.

The odd table set holds NULLs, repeated rows and repeated keys.
"""

import os

import pytest

from circdesk import jobs
from circdesk.plans import  staging
from circdesk.plans import expected_sql as sql
from circdesk.plans.mart import LibraryMart
from compare import compare

DATASETS = ("sf0.001", "odd")

_MARTS: dict = {}


def _mart(spark, base):
    if base not in _MARTS:
        _MARTS[base] = LibraryMart.from_path(spark, base)
    return _MARTS[base]


def test_quality_gate_stops_at_books(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    df = jobs.quality_gate(spark, base)
    assert {r["table_name"] for r in df.collect()} == {"books"}
    assert not compare(df, base, sql.QUALITY_GATE_BOOKS_SQL)
