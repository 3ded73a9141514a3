"""billflow: billing analytics on Spark.

Loads and validates account, invoice, invoice-line and product tables, ages
invoices against a payment term, totals invoice costs, lists the products each
account buys, applies change feeds, and publishes the reports as CSV and
Parquet. Every transformation is a lazy DataFrame function built from Spark's
own expressions, so the same code runs in local mode or on a cluster.
"""

__version__ = "0.1.0"
