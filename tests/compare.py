"""Row-multiset comparison of a Spark DataFrame with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("books", "patrons", "loans", "loan_activity")


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), digits)
    return v


def compare(spark_df, base: str, sql: str, digits: int = 6, ignore: tuple[str, ...] = ()) -> list[str]:
    """Differences between the two results as text lines (empty when they agree)."""
    cols, expected = duckdb_rows(base, sql)
    got_cols = spark_df.columns
    problems = []
    if [c for c in got_cols] != cols:
        problems.append(f"columns differ: spark={got_cols} duckdb={cols}")
        return problems
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = Counter(tuple(_norm(r[i], digits) for i in keep) for r in spark_df.collect())
    exp = Counter(tuple(_norm(r[i], digits) for i in keep) for r in expected)
    if got != exp:
        missing = list((exp - got).elements())[:5]
        extra = list((got - exp).elements())[:5]
        problems.append(f"rows differ: {sum(got.values())} vs {sum(exp.values())}; "
                        f"missing={missing} extra={extra}")
    return problems
