"""Expected-result SQL (DuckDB) for the receivables reports.

Each constant states what one report returns, over views named after the
billing tables; tests run it next to the Spark operator and compare rows.
Reports that age invoices use ``current_date`` as the ageing date, matching the
jobs' default of today.
"""

from billflow.functions.dates_sql import day_first_sql, issue_date_sql

_ISSUED = issue_date_sql("date_issued")


def aged_invoices_sql(as_of: str = "current_date") -> str:
    return f"""
SELECT invoice_id, account_id, d AS date_issued,
       CAST(date_diff('day', d, {as_of}) AS INTEGER) AS days_since_issued,
       CASE WHEN date_diff('day', d, {as_of}) > 30 THEN 1 ELSE 0 END AS is_late
FROM (SELECT invoice_id, account_id, {_ISSUED} AS d FROM invoices)
"""


def late_payment_sql(as_of: str = "current_date") -> str:
    return f"""
SELECT s.account_id, total_late_invoices, total_days_since_issue,
       company_name, contact_person, contact_phone, gender, joining_date,
       regexp_replace(company_address, '[\\r\\n]+', ' ', 'g') AS company_address
FROM (SELECT account_id,
             CAST(sum(is_late) AS BIGINT) AS total_late_invoices,
             CAST(sum(days_since_issued) AS BIGINT) AS total_days_since_issue
      FROM ({aged_invoices_sql(as_of)}) GROUP BY account_id) s
JOIN accounts a ON a.account_id = s.account_id
"""


AGED_INVOICES_SQL = aged_invoices_sql()
LATE_PAYMENT_SQL = late_payment_sql()

_SUMMARY = f"""
SELECT account_id,
       CAST(sum(is_late) AS BIGINT) AS total_late_invoices,
       CAST(sum(days_since_issued) AS BIGINT) AS total_days_since_issue
FROM ({AGED_INVOICES_SQL}) GROUP BY account_id
"""

OVERDUE_INVOICES_SQL = f"""
SELECT i.invoice_id, i.account_id, i.date_issued AS issue_date, i.days_since_issued,
       a.company_name, a.contact_person, a.contact_phone
FROM ({AGED_INVOICES_SQL}) i JOIN accounts a ON a.account_id = i.account_id
WHERE i.is_late = 1
"""

AGING_BUCKETS_SQL = f"""
SELECT account_id,
       count(*) FILTER (WHERE age < 0) AS future,
       count(*) FILTER (WHERE age BETWEEN 0 AND 30) AS d0_30,
       count(*) FILTER (WHERE age BETWEEN 31 AND 60) AS d31_60,
       count(*) FILTER (WHERE age BETWEEN 61 AND 90) AS d61_90,
       count(*) FILTER (WHERE age > 90) AS over_90,
       count(*) FILTER (WHERE age IS NULL) AS undated
FROM (SELECT account_id, date_diff('day', {_ISSUED}, current_date) AS age FROM invoices)
GROUP BY account_id
"""

ACCOUNT_LATE_RANK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_late_invoices DESC, account_id) AS INTEGER) AS rank,
       account_id, company_name, total_late_invoices
FROM (SELECT s.account_id, a.company_name, s.total_late_invoices
      FROM ({_SUMMARY}) s
      JOIN (SELECT DISTINCT ON (account_id) account_id, company_name FROM accounts) a
        ON a.account_id = s.account_id)
ORDER BY total_late_invoices DESC, account_id LIMIT 100
"""

DAYS_OUTSTANDING_STATS_SQL = f"""
SELECT account_id, count(*) AS dated, avg(age) AS mean_age,
       CAST(quantile_disc(age, 0.5) AS INTEGER) AS median_age, CAST(max(age) AS INTEGER) AS max_age
FROM (SELECT account_id, date_diff('day', {_ISSUED}, current_date) AS age FROM invoices)
WHERE age IS NOT NULL GROUP BY account_id
"""

LATE_PAYMENT_SERIES_SQL = f"""
WITH months AS (
  SELECT last_day(m)::DATE AS as_of
  FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
inv AS (
  SELECT account_id, {_ISSUED} AS d FROM invoices
  WHERE account_id IN (SELECT account_id FROM accounts))
SELECT m.as_of,
       (SELECT count(*) FROM inv WHERE date_diff('day', inv.d, m.as_of) > 30) AS late_invoices,
       (SELECT count(DISTINCT account_id) FROM inv WHERE date_diff('day', inv.d, m.as_of) > 30)
         AS accounts_with_late
FROM months m
"""

LATE_RATE_BY_JOINING_YEAR_SQL = f"""
WITH acc AS (SELECT DISTINCT ON (account_id) account_id,
                    CAST(year({day_first_sql("joining_date")}) AS INTEGER) AS joining_year
             FROM accounts),
inv AS (SELECT account_id,
               CASE WHEN date_diff('day', {_ISSUED}, current_date) > 30 THEN 1 ELSE 0 END AS late
        FROM invoices)
SELECT joining_year, count(DISTINCT acc.account_id) AS accounts, count(*) AS invoices,
       CAST(sum(late) AS BIGINT) AS late_invoices, sum(late) / count(*) AS late_share
FROM inv JOIN acc ON acc.account_id = inv.account_id
GROUP BY joining_year
"""

LATE_PAYMENT_PERIOD_COMPARE_SQL = f"""
WITH inv AS (SELECT account_id, {_ISSUED} AS d FROM invoices
             WHERE account_id IN (SELECT account_id FROM accounts)),
t AS (SELECT account_id,
             CAST(sum(CASE WHEN date_diff('day', d, DATE '2024-06-30') > 30 THEN 1 ELSE 0 END) AS BIGINT) AS late_a,
             CAST(sum(CASE WHEN date_diff('day', d, DATE '2024-12-31') > 30 THEN 1 ELSE 0 END) AS BIGINT) AS late_b,
             CAST(sum(date_diff('day', d, DATE '2024-06-30')) AS BIGINT) AS days_a,
             CAST(sum(date_diff('day', d, DATE '2024-12-31')) AS BIGINT) AS days_b
      FROM inv GROUP BY account_id)
SELECT account_id, late_a, late_b, days_a, days_b, 'changed' AS change FROM t
WHERE late_a IS DISTINCT FROM late_b OR days_a IS DISTINCT FROM days_b
"""

ACCOUNT_INVOICE_SPAN_SQL = f"""
SELECT account_id, count(*) AS invoices, count(DISTINCT invoice_id) AS distinct_invoices,
       count(d) AS dated, min(d) AS first_issued, max(d) AS last_issued
FROM (SELECT account_id, invoice_id, {_ISSUED} AS d FROM invoices WHERE account_id IS NOT NULL)
GROUP BY account_id
"""

JOINING_COHORTS_SQL = f"""
WITH acc AS (SELECT DISTINCT ON (account_id) account_id,
                    date_trunc('month', {day_first_sql("joining_date")})::DATE AS month
             FROM accounts),
per AS (SELECT month, count(*) AS accounts FROM acc GROUP BY month)
SELECT month, accounts,
       CASE WHEN month IS NOT NULL THEN
         CAST(sum(accounts) OVER (ORDER BY month NULLS LAST ROWS UNBOUNDED PRECEDING) AS BIGINT) END
         AS cumulative
FROM per
"""

ACCOUNTS_WITHOUT_INVOICES_SQL = """
SELECT DISTINCT ON (account_id) account_id, company_name FROM accounts
WHERE account_id NOT IN (SELECT account_id FROM invoices WHERE account_id IS NOT NULL)
"""

_PUBLISHED = late_payment_sql("DATE '2024-06-30'")
_TEXT = ["company_name", "contact_person", "contact_phone", "gender", "joining_date", "company_address"]

PUBLISH_REPORT_SQL = (
    f"SELECT 'csv' AS format, account_id, total_late_invoices, total_days_since_issue, "
    + ", ".join(f"nullif({c}, '') AS {c}" for c in _TEXT)
    + f" FROM ({_PUBLISHED})\nUNION ALL\nSELECT 'parquet' AS format, * FROM ({_PUBLISHED})"
)

LATE_PAYMENT_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{d}' AS snapshot_date, * FROM ({late_payment_sql(f"DATE '{d}'")})"
    for d in ("2023-12-31", "2024-06-30", "2024-12-31")
)

PARTITIONED_AGING_WRITE_SQL = f"""
SELECT strftime({_ISSUED}, '%Y-%m') AS issue_month, count(*) AS rows FROM invoices GROUP BY 1
"""
