"""Expected-result SQL (DuckDB) for the data-quality reports."""

from billflow.functions.dates_sql import day_first_sql, issue_date_sql, trimmed_sql
from billflow.sources.tables import TABLE_COLUMNS

SKU_PRICE_CHECK_SQL = """
SELECT * FROM (
  SELECT item_id, item_name, item_cost_price, item_retail_price,
         CASE WHEN item_cost_price IS NULL THEN 'missing_cost'
              WHEN item_retail_price IS NULL THEN 'missing_retail'
              WHEN item_cost_price > item_retail_price THEN 'cost_above_retail'
              WHEN item_name IS NULL THEN 'missing_name' END AS issue
  FROM skus) WHERE issue IS NOT NULL
"""

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in ("accounts", "skus", "invoices", "invoice_line_items")
)

KEY_CONFLICT_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key, CAST(sum(n) AS BIGINT) AS rows, "
    f"count(*) AS versions FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) "
    f"GROUP BY {k} HAVING count(*) > 1"
    for t, k in (("accounts", "account_id"), ("invoices", "invoice_id"), ("skus", "item_id"))
)

UNMATCHED_LINE_ITEMS_SQL = """
WITH st AS (SELECT i.invoice_id, bool_or(a.account_id IS NOT NULL) AS has_account
            FROM invoices i LEFT JOIN (SELECT DISTINCT account_id FROM accounts) a
              ON a.account_id = i.account_id
            GROUP BY i.invoice_id)
SELECT * FROM (
  SELECT l.invoice_id, l.item_id, l.quantity,
         CASE WHEN l.item_id IS NULL THEN 'null_item'
              WHEN l.item_id NOT IN (SELECT item_id FROM skus) THEN 'unknown_item'
              WHEN l.invoice_id IS NULL THEN 'null_invoice'
              WHEN st.invoice_id IS NULL THEN 'unknown_invoice'
              WHEN NOT st.has_account THEN 'orphan_account' END AS reason
  FROM invoice_line_items l LEFT JOIN st ON st.invoice_id = l.invoice_id)
WHERE reason IS NOT NULL
"""

JOIN_LOSS_SUMMARY_SQL = f"""
SELECT 'invoice_null_account' AS reason, (SELECT count(*) FROM invoices WHERE account_id IS NULL) AS rows
UNION ALL SELECT 'invoice_unknown_account', (SELECT count(*) FROM invoices WHERE account_id IS NOT NULL
  AND account_id NOT IN (SELECT account_id FROM accounts))
UNION ALL SELECT 'invoice_no_date', (SELECT count(*) FROM invoices WHERE {issue_date_sql("date_issued")} IS NULL)
UNION ALL SELECT 'account_no_invoice', (SELECT count(*) FROM accounts WHERE account_id NOT IN
  (SELECT account_id FROM invoices WHERE account_id IS NOT NULL))
UNION ALL SELECT 'line_null_item', (SELECT count(*) FROM invoice_line_items WHERE item_id IS NULL)
UNION ALL SELECT 'line_unknown_item', (SELECT count(*) FROM invoice_line_items WHERE item_id IS NOT NULL
  AND item_id NOT IN (SELECT item_id FROM skus))
UNION ALL SELECT 'line_null_invoice', (SELECT count(*) FROM invoice_line_items WHERE invoice_id IS NULL)
UNION ALL SELECT 'line_unknown_invoice', (SELECT count(*) FROM invoice_line_items WHERE invoice_id IS NOT NULL
  AND invoice_id NOT IN (SELECT invoice_id FROM invoices))
"""

INVALID_INVOICE_DATES_SQL = f"""
SELECT invoice_id, account_id, date_issued,
       CASE WHEN date_issued IS NULL THEN 'null'
            WHEN {trimmed_sql("date_issued")} = '' THEN 'empty'
            WHEN {day_first_sql("date_issued")} IS NOT NULL THEN 'day_first'
            ELSE 'unreadable' END AS kind
FROM invoices WHERE {issue_date_sql("date_issued")} IS NULL
"""

TYPED_INVOICE_LOAD_SQL = f"""
SELECT invoice_id, account_id, issue_date, raw_date_issued,
       CASE WHEN issue_date IS NULL THEN 'bad_date' WHEN account_id IS NULL THEN 'no_account'
            ELSE 'ok' END AS status
FROM (SELECT DISTINCT ON (invoice_id) invoice_id, account_id,
             {issue_date_sql("date_issued")} AS issue_date, date_issued AS raw_date_issued
      FROM invoices)
"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {t}"
    for t, cols in TABLE_COLUMNS.items() for c in cols
)

SHARED_CONTACT_CLUSTERS_SQL = r"""
WITH RECURSIVE acc AS (
  SELECT DISTINCT ON (account_id) account_id,
         CASE WHEN length(regexp_replace(contact_phone, '[^0-9]', '', 'g')) >= 7
              THEN regexp_replace(contact_phone, '[^0-9]', '', 'g') END AS pk,
         nullif(trim(lower(regexp_replace(company_address, '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')), ' '), '') AS ak
  FROM accounts),
e AS (SELECT a.account_id AS x, b.account_id AS y FROM acc a JOIN acc b
      ON (a.pk = b.pk OR a.ak = b.ak) AND a.account_id <> b.account_id),
r(x, y) AS (SELECT x, y FROM e UNION SELECT r.x, e.y FROM r JOIN e ON r.y = e.x)
SELECT x AS account_id, least(x, min(y)) AS cluster_id, count(DISTINCT y) AS cluster_size
FROM r GROUP BY x
"""

REQUIRED_COLUMNS_CHECK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS column_name WHERE false
"""
