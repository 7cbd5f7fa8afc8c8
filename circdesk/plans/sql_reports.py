"""Named Spark SQL over the registered mart tables.

The library's reports, written as SQL for users who query the mart directly.
``run_named_sql`` registers the mart tables as temporary views under their
table names and runs one named statement with optional parameters.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MART_VIEWS = ("staging_data", "Dim_Date", "Dim_Book", "Dim_Patron", "Fact_Loan_Transactions",
              "Loan_Performance_Mart", "Monthly_KPI_Summary")

NAMED_SQL = {
    "top_books": """
        SELECT d.book_title, CAST(SUM(m.total_loans) AS BIGINT) AS total_loans
        FROM Loan_Performance_Mart m JOIN Dim_Book d ON m.book_key = d.book_key
        GROUP BY d.book_title ORDER BY total_loans DESC, d.book_title ASC NULLS LAST LIMIT :k""",
    "monthly_trend": """
        SELECT year, month, monthly_loan_volume AS loan_volume, ROUND(overdue_rate_kpi * 100, 2) AS overdue_pct,
               ROUND(avg_loan_duration_system, 1) AS avg_days_loaned
        FROM Monthly_KPI_Summary ORDER BY year, month""",
    "genre_distribution": """
        SELECT b.genre, CAST(SUM(f.loan_count) AS BIGINT) AS total_loans, ROUND(AVG(f.days_loaned), 1) AS avg_days_loaned
        FROM Fact_Loan_Transactions f JOIN Dim_Book b ON f.book_key = b.book_key
        GROUP BY b.genre ORDER BY total_loans DESC, b.genre ASC NULLS LAST""",
    "overdue_by_genre_month": """
        SELECT b.genre, m.year, m.month, CAST(SUM(m.total_overdue) AS BIGINT) AS total_overdue,
               CAST(SUM(m.total_loans) AS BIGINT) AS total_loans
        FROM Loan_Performance_Mart m JOIN Dim_Book b ON m.book_key = b.book_key
        GROUP BY b.genre, m.year, m.month""",
    "weekend_utilization": """
        WITH days AS (SELECT is_weekend, COUNT(*) AS n FROM Dim_Date WHERE year IS NOT NULL GROUP BY is_weekend)
        SELECT CASE WHEN d.is_weekend = 1 THEN 'weekend' ELSE 'weekday' END AS day_type,
               CAST(SUM(k.monthly_loan_volume) AS BIGINT) AS total_volume,
               ROUND(SUM(k.monthly_loan_volume) / MAX(c.n), 0) AS avg_daily_loans
        FROM Monthly_KPI_Summary k JOIN Dim_Date d ON k.year = d.year AND k.month = d.month
        JOIN days c ON c.is_weekend = d.is_weekend
        GROUP BY d.is_weekend ORDER BY d.is_weekend DESC""",
}

DEFAULT_ARGS = {"top_books": {"k": 5}}


def register_mart(tables: dict[str, DataFrame]) -> None:
    """Register each mart table as a temporary view under its table name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run SQL text against the registered views, with named parameters."""
    return spark.sql(text, args=args or None)


def tables_named(text: str) -> list[str]:
    """The mart tables whose names occur in a statement, in whatever case."""
    return [name for name in MART_VIEWS if re.search(rf"\b{name}\b", text, re.IGNORECASE)]


def run_named_sql(spark: SparkSession, layers: dict[str, Callable[[], DataFrame]], name: str, args: dict | None = None) -> DataFrame:
    """Run a named statement; of the mart's ``layers``, only the tables it names are built."""
    register_mart({table: layers[table]() for table in tables_named(NAMED_SQL[name])})
    merged = dict(DEFAULT_ARGS.get(name, {}))
    merged.update(args or {})
    return run_sql(spark, NAMED_SQL[name], merged)
