"""What the batch jobs compute, stated independently as DuckDB SQL.

Each constant is a complete query over the raw tables registered as views
under their own names (``books``, ``patrons``, ``loans``, ``loan_activity``),
for the default run time 2025-07-01 12:00:00.  The test suite runs them with
DuckDB and compares the Spark jobs' rows with theirs; they are a second,
plain statement of the rules, not part of the Spark jobs.
"""

AS_OF = "TIMESTAMP '2025-07-01 12:00:00'"
TODAY = "DATE '2025-07-01'"

# Python-style strip: Unicode White_Space plus the information separators.
_WS = r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _parse_date(col: str) -> str:
    s = _strip(col)
    return (
        f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
        f"THEN CAST(TRY_CAST({s} AS TIMESTAMP) AS DATE) END"
    )


def _parse_ts(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN TRY_CAST({col} AS TIMESTAMP) END"
    )


def _floor_days(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"


def _date_key(d: str) -> str:
    return f"COALESCE(CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER), -1)"


CLEAN_BOOKS_CTE = f"""
clean_books AS (
  SELECT book_id, {_strip('title')} AS title, author, isbn, genre,
         {_parse_date('publication_date')} AS publication_date, total_copies
  FROM (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY src_rowid) AS rn FROM books)
  WHERE rn = 1
)"""

CLEAN_PATRONS_CTE = f"""
clean_patrons AS (
  SELECT patron_id, {_strip('name')} AS name, address, email, phone,
         {_parse_date('membership_date')} AS membership_date
  FROM (SELECT *, row_number() OVER (PARTITION BY patron_id ORDER BY src_rowid) AS rn FROM patrons)
  WHERE rn = 1
)"""

LOANS_STEP3_CTE = f"""
loans_step3 AS (
  SELECT loan_id, book_id, patron_id, {_parse_ts('loan_timestamp')} AS loan_timestamp,
         {_parse_date('due_date')} AS due_date, {_parse_date('return_date')} AS return_date, status
  FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY src_rowid) AS rn FROM loans)
  WHERE rn = 1 AND loan_id IS NOT NULL AND book_id IS NOT NULL AND patron_id IS NOT NULL
    AND loan_timestamp IS NOT NULL AND due_date IS NOT NULL
)"""

CLEAN_LOANS_CTE = """
clean_loans AS (
  SELECT * FROM loans_step3
  WHERE book_id IN (SELECT book_id FROM clean_books) AND patron_id IN (SELECT patron_id FROM clean_patrons)
)"""


def _staging_measures(end_default: str) -> str:
    end = f"COALESCE(CAST(return_date AS TIMESTAMP), {end_default})"
    return (
        f"CASE WHEN loan_timestamp IS NULL THEN NULL ELSE {_floor_days('loan_timestamp', end)} END AS duration_days, "
        f"COALESCE({end} > CAST(due_date AS TIMESTAMP), false) AS is_late"
    )


STAGING_CTE = f"""
staging AS (
  SELECT l.loan_id, l.book_id, l.patron_id, p.name AS patron_name, p.membership_date,
         b.title AS book_title, b.genre, b.author, l.loan_timestamp, l.due_date, l.return_date, l.status,
         {_staging_measures(AS_OF)}
  FROM clean_loans l
  LEFT JOIN clean_books b ON l.book_id = b.book_id
  LEFT JOIN clean_patrons p ON l.patron_id = p.patron_id
)"""

_LOAN_NUM = "CAST(substr(loan_id, 2) AS BIGINT)"

DIM_BOOK_CTE = f"""
dim_book AS (
  SELECT CAST(row_number() OVER (ORDER BY first_num, first_loan) AS BIGINT) AS book_key, book_id, book_title, genre
  FROM (
    SELECT book_id, arg_min(book_title, ({_LOAN_NUM}, loan_id)) AS book_title,
           arg_min(genre, ({_LOAN_NUM}, loan_id)) AS genre,
           min({_LOAN_NUM}) AS first_num, arg_min(loan_id, ({_LOAN_NUM}, loan_id)) AS first_loan
    FROM staging GROUP BY book_id
  )
)"""

DIM_PATRON_CTE = f"""
dim_patron AS (
  SELECT CAST(row_number() OVER (ORDER BY first_num, first_loan) AS BIGINT) AS patron_key, patron_id,
         patron_name, membership_date
  FROM (
    SELECT patron_id, arg_min(patron_name, ({_LOAN_NUM}, loan_id)) AS patron_name,
           arg_min(membership_date, ({_LOAN_NUM}, loan_id)) AS membership_date,
           min({_LOAN_NUM}) AS first_num, arg_min(loan_id, ({_LOAN_NUM}, loan_id)) AS first_loan
    FROM staging GROUP BY patron_id
  )
)"""

DIM_DATE_CTE = f"""
cal_bounds AS (
  SELECT COALESCE(min(d), DATE '2025-01-01') AS start_date, CAST({TODAY} + INTERVAL 1 YEAR AS DATE) AS end_date
  FROM (
    SELECT CAST(loan_timestamp AS DATE) AS d FROM staging UNION ALL SELECT due_date FROM staging
    UNION ALL SELECT return_date FROM staging UNION ALL SELECT membership_date FROM staging
  )
),
dim_date AS (
  SELECT -1 AS date_key, CAST(NULL AS DATE) AS full_date, CAST(NULL AS INTEGER) AS year,
         CAST(NULL AS INTEGER) AS month, 'Unknown' AS day_name, CAST(NULL AS INTEGER) AS is_weekend,
         CAST(NULL AS TIMESTAMP) AS date
  UNION ALL
  SELECT {_date_key('d')} AS date_key, d AS full_date, CAST(year(d) AS INTEGER), CAST(month(d) AS INTEGER),
         dayname(d), CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END, CAST(d AS TIMESTAMP)
  FROM (
    SELECT CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
    FROM cal_bounds WHERE start_date <= end_date
  )
)"""

FACT_CTE = f"""
fact AS (
  SELECT s.loan_id, b.book_key, p.patron_key,
         {_date_key('CAST(s.loan_timestamp AS DATE)')} AS loan_date_key,
         {_date_key('s.due_date')} AS due_date_key, {_date_key('s.return_date')} AS return_date_key,
         1 AS loan_count,
         {_floor_days('s.loan_timestamp', f"COALESCE(CAST(s.return_date AS TIMESTAMP), CAST({TODAY} AS TIMESTAMP))")} AS days_loaned,
         CASE WHEN s.status = 'Overdue' OR (s.status = 'Returned' AND s.return_date > s.due_date) THEN 1 ELSE 0 END
           AS is_overdue,
         s.status
  FROM staging s
  LEFT JOIN dim_book b ON s.book_id = b.book_id
  LEFT JOIN dim_patron p ON s.patron_id = p.patron_id
)"""

MARTS_CTE = """
dated_fact AS (
  SELECT f.*, d.year, d.month FROM fact f JOIN dim_date d ON f.loan_date_key = d.date_key WHERE d.year IS NOT NULL
),
perf_mart AS (
  SELECT book_key, year, month, CAST(sum(loan_count) AS BIGINT) AS total_loans, avg(days_loaned) AS avg_days_loaned,
         CAST(sum(is_overdue) AS BIGINT) AS total_overdue,
         COALESCE(sum(is_overdue) / sum(loan_count), 0.0) AS monthly_overdue_rate
  FROM dated_fact WHERE book_key IS NOT NULL GROUP BY book_key, year, month
),
kpi AS (
  SELECT year, month, CAST(sum(loan_count) AS BIGINT) AS monthly_loan_volume,
         avg(days_loaned) AS avg_loan_duration_system, CAST(sum(is_overdue) AS BIGINT) AS total_overdue_volume,
         COALESCE(sum(is_overdue) / sum(loan_count), 0.0) AS overdue_rate_kpi
  FROM dated_fact GROUP BY year, month
)"""

_CLEAN = ",".join([CLEAN_BOOKS_CTE, CLEAN_PATRONS_CTE, LOANS_STEP3_CTE, CLEAN_LOANS_CTE])
_STAR = ",".join([_CLEAN, STAGING_CTE, DIM_BOOK_CTE, DIM_PATRON_CTE, DIM_DATE_CTE, FACT_CTE])
_MARTS = ",".join([_STAR, MARTS_CTE])


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


CLEAN_BOOKS_SQL = _with(CLEAN_BOOKS_CTE, "SELECT * FROM clean_books")
CLEAN_PATRONS_SQL = _with(CLEAN_PATRONS_CTE, "SELECT * FROM clean_patrons")
CLEAN_LOANS_SQL = _with(_CLEAN, "SELECT * FROM clean_loans")
ORPHAN_COUNT_SQL = _with(
    _CLEAN, "SELECT CAST((SELECT count(*) FROM loans_step3) - (SELECT count(*) FROM clean_loans) AS BIGINT) AS orphan_loans"
)

QUARANTINE_SQL = _with(
    ",".join([CLEAN_BOOKS_CTE, CLEAN_PATRONS_CTE]),
    """
SELECT loan_id, book_id, patron_id, loan_timestamp, due_date, return_date, status, src_rowid, reason FROM (
  SELECT l.*,
    CASE WHEN rn > 1 THEN 'duplicate_key'
         WHEN loan_id IS NULL OR book_id IS NULL OR patron_id IS NULL OR loan_timestamp IS NULL OR due_date IS NULL
           THEN 'missing_required'
         WHEN book_id NOT IN (SELECT book_id FROM clean_books) THEN 'unknown_book'
         WHEN patron_id NOT IN (SELECT patron_id FROM clean_patrons) THEN 'unknown_patron'
    END AS reason
  FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY src_rowid) AS rn FROM loans) l
) WHERE reason IS NOT NULL""",
)

LOAD_STAGING_SQL = f"""
SELECT l.loan_id, l.book_id, l.patron_id, p.name AS patron_name, p.membership_date, b.title AS book_title,
       b.genre, b.author, l.loan_timestamp, l.due_date, l.return_date, l.status, {_staging_measures(AS_OF)}
FROM (SELECT loan_id, book_id, patron_id, CAST(loan_timestamp AS TIMESTAMP) AS loan_timestamp,
             {_parse_date('due_date')} AS due_date, {_parse_date('return_date')} AS return_date, status FROM loans) l
LEFT JOIN books b ON l.book_id IS NOT DISTINCT FROM b.book_id
LEFT JOIN patrons p ON l.patron_id IS NOT DISTINCT FROM p.patron_id
"""

BUILD_DIM_DATE_SQL = _with(_STAR, "SELECT * FROM dim_date")
BUILD_DIM_BOOK_SQL = _with(_STAR, "SELECT * FROM dim_book")
BUILD_DIM_PATRON_SQL = _with(_STAR, "SELECT * FROM dim_patron")
BUILD_FACT_LOANS_SQL = _with(_STAR, "SELECT * FROM fact")
LOAN_PERFORMANCE_MART_SQL = _with(_MARTS, "SELECT * FROM perf_mart")
MONTHLY_KPI_SUMMARY_SQL = _with(_MARTS, "SELECT * FROM kpi")

MONTHLY_TREND_SQL = _with(
    _MARTS,
    """SELECT year, month, monthly_loan_volume AS loan_volume, round(overdue_rate_kpi * 100, 2) AS overdue_pct,
       round(avg_loan_duration_system, 1) AS avg_days_loaned FROM kpi ORDER BY year, month""",
)

TOP_BOOKS_SQL = _with(
    _MARTS,
    """SELECT d.book_title, CAST(sum(m.total_loans) AS BIGINT) AS total_loans
FROM perf_mart m JOIN dim_book d ON m.book_key = d.book_key
GROUP BY d.book_title ORDER BY total_loans DESC, d.book_title ASC NULLS LAST LIMIT 5""",
)

PATRON_TENURE_COHORTS_SQL = _with(
    _STAR,
    f"""SELECT CASE WHEN p.membership_date IS NOT NULL AND datediff('day', p.membership_date, {TODAY}) < 180
            THEN 'new' ELSE 'established' END AS cohort,
       CAST(count(f.loan_id) AS BIGINT) AS transactions, round(avg(f.days_loaned), 1) AS avg_days_loaned
FROM fact f JOIN dim_patron p ON f.patron_key = p.patron_key GROUP BY 1""",
)

GENRE_DISTRIBUTION_SQL = _with(
    _STAR,
    """SELECT b.genre, CAST(sum(f.loan_count) AS BIGINT) AS total_loans, round(avg(f.days_loaned), 1) AS avg_days_loaned
FROM fact f JOIN dim_book b ON f.book_key = b.book_key GROUP BY b.genre
ORDER BY total_loans DESC, b.genre ASC NULLS LAST""",
)

WEEKEND_UTILIZATION_SQL = _with(
    _MARTS,
    """SELECT CASE WHEN d.is_weekend = 1 THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(sum(k.monthly_loan_volume) AS BIGINT) AS total_volume,
       round(sum(k.monthly_loan_volume) * 1.0 /
             (SELECT count(*) FROM dim_date x WHERE x.is_weekend = d.is_weekend), 0) AS avg_daily_loans
FROM kpi k JOIN dim_date d ON k.year = d.year AND k.month = d.month
GROUP BY d.is_weekend ORDER BY d.is_weekend DESC""",
)

WEEKEND_UTILIZATION_ACTUAL_SQL = _with(
    _STAR,
    """, used AS (SELECT d.full_date, d.is_weekend FROM fact f JOIN dim_date d ON f.loan_date_key = d.date_key
               WHERE d.year IS NOT NULL),
span AS (SELECT min(full_date) AS first_d, max(full_date) AS last_d FROM used),
types AS (SELECT * FROM (VALUES ('weekend', 1), ('weekday', 0)) t(day_type, is_weekend))
SELECT t.day_type,
       CAST((SELECT count(*) FROM used u WHERE u.is_weekend = t.is_weekend) AS BIGINT) AS total_loans,
       CAST((SELECT count(*) FROM dim_date d, span s WHERE d.is_weekend = t.is_weekend
               AND d.full_date BETWEEN s.first_d AND s.last_d) AS BIGINT) AS days,
       COALESCE((SELECT count(*) FROM used u WHERE u.is_weekend = t.is_weekend) * 1.0 /
         NULLIF((SELECT count(*) FROM dim_date d, span s WHERE d.is_weekend = t.is_weekend
               AND d.full_date BETWEEN s.first_d AND s.last_d), 0), 0.0) AS avg_daily_loans
FROM types t ORDER BY t.is_weekend DESC""",
)

PATRON_LOAN_SUMMARY_SQL = _with(
    _STAR,
    """SELECT f.patron_key, p.patron_id, p.patron_name, CAST(sum(f.loan_count) AS BIGINT) AS total_loans,
       CAST(sum(f.is_overdue) AS BIGINT) AS total_overdue, avg(f.days_loaned) AS avg_days_loaned,
       min(CASE WHEN f.loan_date_key <> -1 THEN f.loan_date_key END) AS first_loan_date_key,
       max(CASE WHEN f.loan_date_key <> -1 THEN f.loan_date_key END) AS last_loan_date_key
FROM fact f LEFT JOIN dim_patron p ON f.patron_key = p.patron_key
GROUP BY f.patron_key, p.patron_id, p.patron_name""",
)

BOOK_LOAN_SUMMARY_SQL = _with(
    _MARTS,
    """SELECT m.book_key, b.book_id, b.book_title, b.genre, CAST(sum(m.total_loans) AS BIGINT) AS total_loans,
       CAST(sum(m.total_overdue) AS BIGINT) AS total_overdue,
       COALESCE(sum(m.total_overdue) * 1.0 / sum(m.total_loans), 0.0) AS overdue_rate,
       CAST(count(*) AS BIGINT) AS active_months
FROM perf_mart m LEFT JOIN dim_book b ON m.book_key = b.book_key
GROUP BY m.book_key, b.book_id, b.book_title, b.genre""",
)

GENRE_MONTHLY_TREND_SQL = _with(
    _MARTS,
    """SELECT b.genre, m.year, m.month, CAST(sum(m.total_loans) AS BIGINT) AS total_loans,
       CAST(sum(m.total_overdue) AS BIGINT) AS total_overdue,
       sum(m.avg_days_loaned * m.total_loans) / sum(m.total_loans) AS avg_days_loaned
FROM perf_mart m JOIN dim_book b ON m.book_key = b.book_key GROUP BY b.genre, m.year, m.month""",
)

OPEN_OVERDUE_LOANS_SQL = _with(
    ",".join([_CLEAN, STAGING_CTE]),
    f"""SELECT loan_id, book_id, book_title, patron_id, patron_name, due_date, status,
       CAST(datediff('day', due_date, {TODAY}) AS INTEGER) AS days_past_due
FROM staging WHERE return_date IS NULL AND due_date IS NOT NULL AND due_date < {TODAY}""",
)

MONTHLY_ACTIVE_PATRONS_SQL = _with(
    _CLEAN,
    """SELECT CAST(year(loan_timestamp) AS INTEGER) AS year, CAST(month(loan_timestamp) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS loans, CAST(count(DISTINCT patron_id) AS BIGINT) AS active_patrons,
       CAST(count(DISTINCT book_id) AS BIGINT) AS active_books
FROM clean_loans GROUP BY 1, 2""",
)

SUMMARY_REPORT_SQL = _with(
    _STAR,
    f"""SELECT CAST({TODAY} AS DATE) AS run_date, CAST(count(*) AS BIGINT) AS total_records_fact,
       CAST(count(DISTINCT book_key) AS BIGINT) AS unique_books,
       CAST(count(DISTINCT patron_key) AS BIGINT) AS unique_patrons,
       avg(days_loaned) AS avg_loan_duration, CAST(sum(is_overdue) AS BIGINT) AS total_overdue,
       CAST(NULL AS DOUBLE) AS execution_time_sec
FROM fact""",
)

RECONCILE_DATAMART_SQL = _with(
    _STAR,
    """SELECT t.table_name, t.row_count, (SELECT count(*) FROM staging) AS staging_count,
       CASE WHEN t.table_name = 'Fact_Loan_Transactions'
            THEN CASE WHEN t.row_count <= (SELECT count(*) FROM staging) THEN 'Row count is valid'
                      ELSE 'Unexpectedly larger than staging' END
            WHEN t.row_count > 0 THEN 'TABLE OK' ELSE 'TABLE EMPTY' END AS status
FROM (SELECT 'Dim_Book' AS table_name, (SELECT count(*) FROM dim_book) AS row_count
      UNION ALL SELECT 'Dim_Patron', (SELECT count(*) FROM dim_patron)
      UNION ALL SELECT 'Dim_Date', (SELECT count(*) FROM dim_date)
      UNION ALL SELECT 'Fact_Loan_Transactions', (SELECT count(*) FROM fact)) t""",
)

VALIDATE_EXTRACTION_SQL = """
SELECT 'books' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM books
UNION ALL SELECT 'patrons', count(*), count(*) > 0 FROM patrons
UNION ALL SELECT 'loans', count(*), count(*) > 0 FROM loans
"""

CHECK_CONSTRAINTS_SQL = """
SELECT *, violations = 0 AS passed FROM (
SELECT 'books' AS table_name, 'primary_key' AS rule, 'book_id' AS column_name,
       CAST(count(*) - count(DISTINCT book_id) AS BIGINT) AS violations FROM books
UNION ALL SELECT 'patrons', 'primary_key', 'patron_id', count(*) - count(DISTINCT patron_id) FROM patrons
UNION ALL SELECT 'loans', 'primary_key', 'loan_id', count(*) - count(DISTINCT loan_id) FROM loans
UNION ALL SELECT 'books', 'not_null', 'title', count(*) - count(title) FROM books
UNION ALL SELECT 'books', 'not_null', 'author', count(*) - count(author) FROM books
UNION ALL SELECT 'books', 'not_null', 'total_copies', count(*) - count(total_copies) FROM books
UNION ALL SELECT 'patrons', 'not_null', 'name', count(*) - count(name) FROM patrons
UNION ALL SELECT 'patrons', 'not_null', 'membership_date', count(*) - count(membership_date) FROM patrons
UNION ALL SELECT 'loans', 'not_null', 'book_id', count(*) - count(book_id) FROM loans
UNION ALL SELECT 'loans', 'not_null', 'patron_id', count(*) - count(patron_id) FROM loans
UNION ALL SELECT 'loans', 'not_null', 'loan_timestamp', count(*) - count(loan_timestamp) FROM loans
UNION ALL SELECT 'loans', 'not_null', 'due_date', count(*) - count(due_date) FROM loans
UNION ALL SELECT 'loans', 'not_null', 'status', count(*) - count(status) FROM loans
UNION ALL SELECT 'books', 'unique', 'isbn', count(isbn) - count(DISTINCT isbn) FROM books
UNION ALL SELECT 'patrons', 'unique', 'email', count(email) - count(DISTINCT email) FROM patrons
UNION ALL SELECT 'loans', 'foreign_key', 'book_id', count(*) FROM loans
  WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM books WHERE book_id IS NOT NULL)
UNION ALL SELECT 'loans', 'foreign_key', 'patron_id', count(*) FROM loans
  WHERE patron_id IS NOT NULL AND patron_id NOT IN (SELECT patron_id FROM patrons WHERE patron_id IS NOT NULL)
)
"""


def _rule_sql(table: str, key: str, not_null: list[str], extra: str, source: str) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS violations FROM {source}"
        for c in not_null
    ]
    parts.append(f"SELECT '{table}', 'key_type', '{key}', 0 FROM (SELECT 1)")
    parts.append(
        f"SELECT '{table}', 'unique_key', '{key}', count(*) - (SELECT count(*) FROM (SELECT DISTINCT {key} FROM {source})) "
        f"FROM {source}"
    )
    if extra:
        parts.append(extra)
    return "\nUNION ALL ".join(parts)


_BOOK_RULES = ("books", "book_id", ["book_id", "title", "author", "total_copies"])
_PATRON_RULES = ("patrons", "patron_id", ["patron_id", "name", "membership_date"])
_LOAN_RULES = ("loans", "loan_id", ["loan_id", "book_id", "patron_id", "loan_timestamp", "due_date", "status"])


def _quality_sql(books: str, patrons: str, loans: str) -> str:
    b = _rule_sql(*_BOOK_RULES, f"SELECT 'books', 'non_negative', 'total_copies', count(*) FROM {books} "
                                "WHERE total_copies < 0", books)
    p = _rule_sql(*_PATRON_RULES, "", patrons)
    loan_extra = (
        f"SELECT 'loans', 'allowed_values', 'status', count(*) FROM {loans} "
        "WHERE status IS NULL OR status NOT IN ('Returned', 'On Loan', 'Overdue')"
    )
    lo = _rule_sql(*_LOAN_RULES, loan_extra, loans)
    return f"SELECT *, violations = 0 AS passed FROM ({b}\nUNION ALL {p}\nUNION ALL {lo})"


# Books always fail on the given tables (ids repeat), so the gate stops after books.
QUALITY_GATE_BOOKS_SQL = (
    f"SELECT *, violations = 0 AS passed FROM ("
    + _rule_sql(*_BOOK_RULES, "SELECT 'books', 'non_negative', 'total_copies', count(*) FROM books "
                "WHERE total_copies < 0", "books")
    + ")"
)

POST_CLEAN_QUALITY_REPORT_SQL = _with(_CLEAN, _quality_sql("clean_books", "clean_patrons", "clean_loans"))

LATE_EVENT_AUDIT_SQL = """
SELECT DISTINCT event_id, loan_id, event_type, event_time, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM loan_activity WHERE received_at - event_time > INTERVAL 1 HOUR
"""

INGEST_LOAN_ACTIVITY_SQL = "SELECT DISTINCT * FROM loan_activity"

STREAM_DAILY_DESK_ACTIVITY_SQL = """
SELECT CAST(event_time AS DATE) AS activity_date, event_type, CAST(count(DISTINCT event_id) AS BIGINT) AS events,
       CAST(count(DISTINCT loan_id) AS BIGINT) AS loans, CAST(count(DISTINCT book_id) AS BIGINT) AS books
FROM loan_activity GROUP BY 1, 2
"""

STREAM_LOAN_STATE_SQL = """
WITH ev AS (SELECT DISTINCT * FROM loan_activity)
SELECT loan_id,
       arg_max(book_id, (event_time, event_id)) AS book_id,
       arg_max(patron_id, (event_time, event_id)) AS patron_id,
       arg_max(event_time, (event_time, event_id)) FILTER (WHERE event_type = 'borrow') AS borrowed_at,
       arg_max_null(due_date, (event_time, event_id)) FILTER (WHERE event_type IN ('borrow', 'renew')) AS current_due_date,
       CAST(count(DISTINCT event_id) FILTER (WHERE event_type = 'renew') AS BIGINT) AS renewals,
       max(event_time) FILTER (WHERE event_type = 'return') AS returned_at,
       max(event_time) FILTER (WHERE event_type = 'return') IS NULL AS is_open
FROM ev GROUP BY loan_id
"""

UPSERT_LOANS_FROM_ACTIVITY_SQL = _with(
    _CLEAN,
    f""", ev AS (SELECT DISTINCT * FROM loan_activity),
per_loan AS (
  SELECT loan_id,
         arg_max_null(due_date, (event_time, event_id)) FILTER (WHERE event_type IN ('borrow', 'renew')) AS new_due,
         CAST(arg_max(event_time, (event_time, event_id)) FILTER (WHERE event_type = 'return') AS DATE) AS ret,
         arg_max(book_id, (event_time, event_id)) FILTER (WHERE event_type = 'borrow') AS b_book,
         arg_max(patron_id, (event_time, event_id)) FILTER (WHERE event_type = 'borrow') AS b_patron,
         arg_max(event_time, (event_time, event_id)) FILTER (WHERE event_type = 'borrow') AS b_time
  FROM ev GROUP BY loan_id
)
SELECT l.loan_id, l.book_id, l.patron_id, l.loan_timestamp,
       COALESCE(e.new_due, l.due_date) AS due_date,
       CASE WHEN e.ret IS NOT NULL THEN e.ret ELSE l.return_date END AS return_date,
       CASE WHEN e.ret IS NOT NULL THEN 'Returned' ELSE l.status END AS status
FROM clean_loans l LEFT JOIN per_loan e ON l.loan_id = e.loan_id
UNION ALL
SELECT e.loan_id, e.b_book, e.b_patron, e.b_time, e.new_due, e.ret,
       CASE WHEN e.ret IS NOT NULL THEN 'Returned' WHEN e.new_due > {TODAY} THEN 'On Loan' ELSE 'Overdue' END
FROM per_loan e WHERE e.b_time IS NOT NULL AND e.loan_id NOT IN (SELECT loan_id FROM clean_loans)""",
)

_DAYS = _floor_days("loan_timestamp", f"COALESCE(CAST(return_date AS TIMESTAMP), CAST({TODAY} AS TIMESTAMP))")

LIVE_MONTHLY_KPIS_SQL = f"""
SELECT CAST(year(loan_timestamp) AS INTEGER) AS year, CAST(month(loan_timestamp) AS INTEGER) AS month,
       count(*) AS monthly_loan_volume, avg({_DAYS}) AS avg_loan_duration_system,
       count(*) FILTER (WHERE status = 'Overdue' OR (status = 'Returned' AND return_date > due_date)) AS total_overdue_volume,
       count(*) FILTER (WHERE status = 'Overdue' OR (status = 'Returned' AND return_date > due_date)) / count(*)
         AS overdue_rate_kpi
FROM ({UPSERT_LOANS_FROM_ACTIVITY_SQL})
WHERE CAST(loan_timestamp AS DATE) <= {TODAY} + INTERVAL 1 YEAR
GROUP BY 1, 2
"""

BOOK_AVAILABILITY_SQL = _with(
    ",".join([_CLEAN, STAGING_CTE]),
    """SELECT b.book_id, b.title, b.total_copies, CAST(COALESCE(o.n, 0) AS BIGINT) AS on_loan,
       CAST(b.total_copies - COALESCE(o.n, 0) AS BIGINT) AS available,
       COALESCE(b.total_copies - COALESCE(o.n, 0) <= 0, false) AS fully_loaned
FROM clean_books b LEFT JOIN (SELECT book_id, count(*) AS n FROM staging
  WHERE return_date IS NULL AND COALESCE(lower(trim(status, ' ')) <> 'returned', true) GROUP BY book_id) o
  ON b.book_id = o.book_id""",
)

PATRON_RETURN_PUNCTUALITY_SQL = _with(
    _CLEAN,
    """SELECT l.patron_id, p.name AS patron_name, count(*) AS returned_loans,
       count(*) FILTER (WHERE l.return_date > l.due_date) AS late_returns,
       count(*) FILTER (WHERE l.return_date > l.due_date) / count(*) AS late_share
FROM clean_loans l JOIN clean_patrons p ON l.patron_id = p.patron_id
WHERE l.return_date > DATE '2024-07-01' AND l.return_date <= DATE '2025-07-01'
GROUP BY l.patron_id, p.name""",
)

PEAK_COPIES_ON_LOAN_SQL = _with(
    _CLEAN,
    """, loan_days AS (
  SELECT book_id, unnest(generate_series(CAST(loan_timestamp AS DATE),
    least(COALESCE(return_date, DATE '2025-07-02'), DATE '2025-07-02') - 1, INTERVAL 1 DAY))::DATE AS day
  FROM clean_loans WHERE loan_timestamp IS NOT NULL AND (return_date IS NOT NULL OR COALESCE(status <> 'Returned', true))
), levels AS (SELECT book_id, day, count(*) AS n FROM loan_days GROUP BY book_id, day)
SELECT b.book_id, b.title, b.total_copies, max(n) AS peak_on_loan, min(day) FILTER (WHERE n = peak) AS peak_date,
       CASE WHEN b.total_copies IS NOT NULL THEN count(*) FILTER (WHERE n > b.total_copies) END AS days_short
FROM (SELECT *, max(n) OVER (PARTITION BY book_id) AS peak FROM levels) l JOIN clean_books b ON l.book_id = b.book_id
GROUP BY b.book_id, b.title, b.total_copies""",
)

_ADDRESS = f"lower({_strip('email')})"

MERGE_DUPLICATE_PATRONS_SQL = _with(
    _CLEAN,
    f"""
    , firsts AS (SELECT patron_id, src_rowid, nullif({_ADDRESS}, '') AS address
                 FROM (SELECT *, row_number() OVER (PARTITION BY patron_id ORDER BY src_rowid) AS rn FROM patrons) WHERE rn = 1)
    SELECT f.patron_id,
           COALESCE((SELECT arg_min(g.patron_id, g.src_rowid) FROM firsts g WHERE g.address = f.address), f.patron_id) AS kept_patron_id,
           (SELECT count(*) FROM clean_loans l WHERE l.patron_id = f.patron_id) AS loans
    FROM firsts f""",
)

LOAN_RETURN_CURVE_SQL = _with(
    _STAR,
    f"""
    , seen AS (SELECT genre, return_date IS NOT NULL AS back,
                      {_floor_days('loan_timestamp', f"COALESCE(CAST(return_date AS TIMESTAMP), CAST({TODAY} AS TIMESTAMP))")} AS days
               FROM staging
               WHERE loan_timestamp IS NOT NULL AND NOT (return_date IS NULL AND COALESCE(status = 'Returned', false))),
    steps AS (SELECT genre, days, count(*) FILTER (back) AS returned,
                     (SELECT count(*) FROM seen s WHERE s.genre IS NOT DISTINCT FROM r.genre AND s.days >= r.days) AS at_risk
              FROM seen r WHERE days >= -1 GROUP BY genre, days)
    SELECT genre, days, at_risk, returned,
           product(1 - returned / at_risk) OVER (PARTITION BY genre ORDER BY days) AS share_out
    FROM steps WHERE returned > 0""",
)

BACKFILL_DAILY_REPORTS_SQL = _with(
    _CLEAN,
    f"""
    , runs AS (SELECT CAST(range AS DATE) AS run_date FROM range(DATE '2025-01-01', {TODAY} + 1, INTERVAL 1 DAY))
    SELECT run_date, count(loan_id) AS total_records_fact, count(DISTINCT book_id) AS unique_books,
           count(DISTINCT patron_id) AS unique_patrons,
           avg({_floor_days('loan_timestamp', "CAST(CASE WHEN return_date <= run_date THEN return_date ELSE run_date END AS TIMESTAMP)")})
               AS avg_loan_duration,
           count(*) FILTER (CASE WHEN return_date <= run_date THEN return_date > due_date ELSE due_date <= run_date END) AS total_overdue
    FROM runs LEFT JOIN clean_loans ON loan_timestamp <= run_date + INTERVAL 12 HOUR GROUP BY run_date""",
)

ANONYMOUS_LOAN_FIGURES_SQL = _with(
    _STAR,
    """
    , l AS (SELECT year(loan_timestamp) AS year, month(loan_timestamp) AS month, genre, book_id, book_title, patron_id
            FROM staging WHERE loan_timestamp IS NOT NULL),
    b AS (SELECT *, (SELECT count(DISTINCT patron_id) FROM l m WHERE (m.year, m.month, m.book_id) = (l.year, l.month, l.book_id)) >= 5 AS ok
          FROM l),
    g AS (SELECT year, month, genre, count(*) AS total_loans, count(DISTINCT patron_id) AS patrons FROM b WHERE NOT ok GROUP BY ALL),
    r AS (SELECT b.year, b.month, count(*) AS total_loans, count(DISTINCT patron_id) AS patrons
          FROM b JOIN g ON b.year = g.year AND b.month = g.month AND b.genre IS NOT DISTINCT FROM g.genre
          WHERE NOT ok AND g.patrons < 5 GROUP BY ALL)
    SELECT year, month, 'book' AS level, genre, book_id, book_title, count(*) AS total_loans, count(DISTINCT patron_id) AS patrons
    FROM b WHERE ok GROUP BY ALL
    UNION ALL SELECT year, month, 'genre', genre, NULL, NULL, total_loans, patrons FROM g WHERE patrons >= 5
    UNION ALL SELECT year, month, 'rest', NULL, NULL, NULL, total_loans, patrons FROM r WHERE patrons >= 5""",
)

RECONCILE_LOANS_WITH_ACTIVITY_SQL = f"""
WITH feed AS ({STREAM_LOAN_STATE_SQL}),
extract AS (SELECT loan_id, book_id, patron_id, {_parse_date('due_date')} AS due_date, {_parse_date('return_date')} AS return_date
            FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY src_rowid) AS rn FROM loans) WHERE rn = 1),
known AS (SELECT f.*, e.loan_id IS NOT NULL AS known, e.book_id AS e_book, e.patron_id AS e_patron, e.due_date AS e_due, e.return_date AS e_return,
                 f.loan_id IN (SELECT loan_id FROM loan_activity WHERE event_type IN ('borrow', 'renew')) AS has_due
          FROM feed f LEFT JOIN extract e ON f.loan_id = e.loan_id)
SELECT loan_id, 'loan' AS field, CAST(NULL AS VARCHAR) AS loan_value, CAST(NULL AS VARCHAR) AS activity_value FROM known WHERE NOT known
UNION ALL SELECT loan_id, 'book_id', e_book, book_id FROM known WHERE known AND e_book IS DISTINCT FROM book_id
UNION ALL SELECT loan_id, 'patron_id', e_patron, patron_id FROM known WHERE known AND e_patron IS DISTINCT FROM patron_id
UNION ALL SELECT loan_id, 'due_date', CAST(e_due AS VARCHAR), CAST(current_due_date AS VARCHAR) FROM known
          WHERE known AND has_due AND e_due IS DISTINCT FROM current_due_date
UNION ALL SELECT loan_id, 'return_date', CAST(e_return AS VARCHAR), CAST(CAST(returned_at AS DATE) AS VARCHAR) FROM known
          WHERE known AND e_return IS DISTINCT FROM CAST(returned_at AS DATE)"""


def _profile_sql(table: str, column: str, blank: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows, count(*) - count({column}) AS null_rows,
           {blank} AS blank_rows, count(DISTINCT {column}) AS distinct_values, CAST(min({column}) AS VARCHAR) AS min_value,
           CAST(max({column}) AS VARCHAR) AS max_value, CAST(max(length(CAST({column} AS VARCHAR))) AS INTEGER) AS max_length,
           (SELECT CAST({column} AS VARCHAR) FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)
               AS top_value,
           COALESCE((SELECT count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY 1 DESC LIMIT 1), 0) AS top_rows
    FROM {table}"""


_PROFILED = {
    "books": "book_id title author isbn genre publication_date total_copies src_rowid",
    "patrons": "patron_id name address email phone membership_date src_rowid",
    "loans": "loan_id book_id patron_id loan_timestamp due_date return_date status src_rowid",
}
PROFILE_EXTRACTS_SQL = " UNION ALL ".join(
    _profile_sql(table, column, "0" if column in ("total_copies", "src_rowid") else f"count(*) FILTER ({_strip(column)} = '')")
    for table, columns in _PROFILED.items() for column in columns.split()
)
