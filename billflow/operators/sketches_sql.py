"""Expected-result SQL (DuckDB) for the exact parts of the sketch and preview reports."""

HEAVY_HITTER_SKUS_SQL = """
SELECT item_id, count(*) AS est_lines FROM invoice_line_items
WHERE item_id IS NOT NULL GROUP BY item_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM invoice_line_items)
"""

PREVIEW_FIRST_ROWS_SQL = """
SELECT * FROM invoices ORDER BY invoice_id LIMIT 20
"""
