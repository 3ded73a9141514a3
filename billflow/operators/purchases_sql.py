"""Expected-result SQL (DuckDB) for the purchase reports, over views named after the tables."""

from billflow.functions.dates_sql import issue_date_sql

_JOINED = """
invoice_line_items l
JOIN skus s ON s.item_id = l.item_id
JOIN invoices i ON i.invoice_id = l.invoice_id
JOIN accounts a ON a.account_id = i.account_id
"""

INVOICE_TOTALS_SQL = """
SELECT l.invoice_id, CAST(sum(CAST(s.item_cost_price AS DECIMAL(20,9))) AS DOUBLE) AS total_cost
FROM invoice_line_items l JOIN skus s ON s.item_id = l.item_id
GROUP BY l.invoice_id
"""

INVOICE_TOTALS_WEIGHTED_SQL = """
SELECT l.invoice_id,
       CAST(sum(CAST(s.item_cost_price AS DECIMAL(20,9)) * l.quantity) AS DOUBLE) AS total_cost
FROM invoice_line_items l JOIN skus s ON s.item_id = l.item_id
GROUP BY l.invoice_id
"""

PRODUCT_MIX_SQL = f"""
SELECT a.account_id, a.company_name,
       coalesce(string_agg(DISTINCT s.item_name, ',' ORDER BY s.item_name COLLATE "binary"), '')
         AS sku_types_purchased
FROM {_JOINED}
GROUP BY a.account_id, a.company_name
"""

ACCOUNT_PRODUCT_NAMES_SQL = f"""
SELECT DISTINCT a.account_id, a.company_name, s.item_name
FROM {_JOINED}
WHERE s.item_name IS NOT NULL
"""

PURCHASE_LINES_SQL = f"""
SELECT l.invoice_id, l.item_id, l.quantity, s.item_name, s.item_cost_price, s.item_retail_price,
       i.account_id, i.date_issued, a.company_name
FROM {_JOINED}
"""

SKU_POPULARITY_SQL = f"""
SELECT item_name, accounts, lines, units,
       CAST(dense_rank() OVER (ORDER BY accounts DESC) AS INTEGER) AS rank
FROM (SELECT s.item_name, count(DISTINCT a.account_id) AS accounts, count(*) AS lines,
             CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units
      FROM {_JOINED} WHERE s.item_name IS NOT NULL GROUP BY s.item_name)
"""

TOP_PRODUCTS_PER_ACCOUNT_SQL = f"""
SELECT account_id, CAST(rank AS INTEGER) AS rank, item_name, lines FROM (
  SELECT account_id, item_name, lines,
         row_number() OVER (PARTITION BY account_id ORDER BY lines DESC, item_name COLLATE "binary") AS rank
  FROM (SELECT a.account_id, s.item_name, count(*) AS lines
        FROM {_JOINED} WHERE s.item_name IS NOT NULL GROUP BY a.account_id, s.item_name))
WHERE rank <= 3
"""

PRODUCT_PAIRS_SQL = f"""
WITH n AS (SELECT DISTINCT a.account_id, s.item_name FROM {_JOINED} WHERE s.item_name IS NOT NULL)
SELECT x.item_name AS name_a, y.item_name AS name_b, count(*) AS accounts
FROM n x JOIN n y ON x.account_id = y.account_id AND x.item_name < y.item_name
GROUP BY 1, 2 HAVING count(*) >= 2
"""

ACCOUNT_COST_TOTALS_SQL = """
WITH t AS (SELECT l.invoice_id, sum(CAST(s.item_cost_price AS DECIMAL(20,9))) AS total_cost
           FROM invoice_line_items l JOIN skus s ON s.item_id = l.item_id GROUP BY l.invoice_id),
inv AS (SELECT DISTINCT invoice_id, account_id FROM invoices WHERE account_id IS NOT NULL),
acc AS (SELECT DISTINCT ON (account_id) account_id, company_name FROM accounts)
SELECT acc.account_id, acc.company_name, count(*) AS invoices,
       CAST(sum(t.total_cost) AS DOUBLE) AS total_cost
FROM inv JOIN acc ON acc.account_id = inv.account_id
LEFT JOIN t ON t.invoice_id = inv.invoice_id
GROUP BY acc.account_id, acc.company_name
"""

INVOICE_LINE_SUMMARY_SQL = """
SELECT i.invoice_id,
       count(l.invoice_id) AS lines,
       count(DISTINCT l.item_id) AS distinct_items,
       CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units,
       count(l.invoice_id) FILTER (WHERE l.item_id IS NULL
                                   OR l.item_id NOT IN (SELECT item_id FROM skus)) AS unmatched_lines
FROM (SELECT DISTINCT invoice_id FROM invoices) i
LEFT JOIN invoice_line_items l ON l.invoice_id = i.invoice_id
GROUP BY i.invoice_id
"""

MONTHLY_BILLING_SQL = f"""
WITH inv AS (SELECT DISTINCT invoice_id, account_id,
                    date_trunc('month', {issue_date_sql("date_issued")})::DATE AS month
             FROM invoices WHERE account_id IS NOT NULL),
ln AS (SELECT l.invoice_id, count(*) AS lines, sum(CAST(s.item_cost_price AS DECIMAL(20,9))) AS cost
       FROM invoice_line_items l JOIN skus s ON s.item_id = l.item_id GROUP BY l.invoice_id)
SELECT inv.account_id, inv.month, count(*) AS invoices,
       CAST(coalesce(sum(ln.lines), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(ln.cost), 0) AS DOUBLE) AS cost
FROM inv LEFT JOIN ln ON ln.invoice_id = inv.invoice_id
WHERE inv.month IS NOT NULL
GROUP BY inv.account_id, inv.month
"""

ENRICHED_LINES_SQL = """
SELECT l.invoice_id, l.item_id, l.quantity, s.item_name, s.item_description, s.item_cost_price,
       s.item_retail_price
FROM invoice_line_items l JOIN skus s ON s.item_id = l.item_id
"""

PRODUCT_SUGGESTIONS_SQL = f"""
WITH n AS (SELECT DISTINCT a.account_id, s.item_name FROM {_JOINED} WHERE s.item_name IS NOT NULL),
alike AS (
    SELECT x.account_id, y.account_id AS other, count(*) AS shared
    FROM n x JOIN n y ON x.item_name = y.item_name AND x.account_id <> y.account_id GROUP BY 1, 2),
scored AS (
    SELECT alike.account_id, n.item_name, CAST(sum(shared) AS BIGINT) AS score
    FROM alike JOIN n ON n.account_id = alike.other
    WHERE (alike.account_id, n.item_name) NOT IN (SELECT (account_id, item_name) FROM n) GROUP BY 1, 2)
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY score DESC, item_name) AS INTEGER) AS position,
    item_name, score
FROM scored QUALIFY position <= 5
"""
