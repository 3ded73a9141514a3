"""Expected-result SQL (DuckDB) for the payment reports, over views named after the tables."""

from billflow.functions.dates_sql import issue_date_sql

_AMOUNTS = f"""
WITH cost AS (
  SELECT l.invoice_id, count(*) AS lines, sum(CAST(s.item_cost_price AS DECIMAL(20,9))) AS total_cost
  FROM invoice_line_items l LEFT JOIN skus s ON s.item_id = l.item_id GROUP BY l.invoice_id),
paid AS (SELECT invoice_id, min(paid_on) AS paid_on FROM payments WHERE status = 'cleared' GROUP BY invoice_id),
bill AS (
  SELECT i.invoice_id, i.account_id, i.issued, c.lines, c.total_cost, coalesce(c.total_cost, 0) AS amount, p.paid_on
  FROM (SELECT DISTINCT invoice_id, account_id, {issue_date_sql("date_issued")} AS issued FROM invoices) i
  LEFT JOIN cost c USING (invoice_id) LEFT JOIN paid p USING (invoice_id))
"""


def _open_sql(condition: str) -> str:
    return f"CAST(coalesce(sum(amount) FILTER (WHERE {condition}), 0) AS DOUBLE)"


ACCOUNT_BALANCE_AGING_SQL = f"""
{_AMOUNTS},
aged AS (SELECT *, DATE '2024-06-30' - issued AS age, coalesce(paid_on > DATE '2024-06-30', true) AS unpaid FROM bill)
SELECT account_id, {_open_sql("unpaid AND age < 0")} AS future, {_open_sql("unpaid AND age BETWEEN 0 AND 30")} AS d0_30,
       {_open_sql("unpaid AND age BETWEEN 31 AND 60")} AS d31_60, {_open_sql("unpaid AND age BETWEEN 61 AND 90")} AS d61_90,
       {_open_sql("unpaid AND age > 90")} AS over_90, {_open_sql("unpaid AND age IS NULL")} AS undated,
       {_open_sql("unpaid")} AS total
FROM aged GROUP BY account_id
"""

RECEIVABLES_ROLL_FORWARD_SQL = f"""
{_AMOUNTS},
known AS (SELECT * FROM bill WHERE account_id IS NOT NULL AND issued IS NOT NULL),
entry AS (
  SELECT account_id, CAST(date_trunc('month', issued) AS DATE) AS month, amount AS billed, 0 AS settled FROM known
  UNION ALL
  SELECT account_id, CAST(date_trunc('month', paid_on) AS DATE), 0, amount FROM known WHERE paid_on IS NOT NULL),
monthly AS (
  SELECT account_id, month, sum(billed) AS billed, sum(settled) AS settled FROM entry GROUP BY account_id, month),
running AS (SELECT *, sum(billed - settled) OVER (PARTITION BY account_id ORDER BY month) AS closing FROM monthly)
SELECT account_id, month, CAST(closing - billed + settled AS DOUBLE) AS opening, CAST(billed AS DOUBLE) AS billed,
       CAST(settled AS DOUBLE) AS settled, CAST(closing AS DOUBLE) AS closing
FROM running
"""

FINANCE_INVOICE_LOAD_SQL = f"""
{_AMOUNTS}
SELECT b.invoice_id, b.account_id, a.company_name, b.issued AS issue_date, coalesce(b.lines, 0) AS lines,
       CAST(b.total_cost AS DOUBLE) AS total_cost, b.paid_on
FROM bill b LEFT JOIN (SELECT DISTINCT account_id, company_name FROM accounts) a USING (account_id)
"""
