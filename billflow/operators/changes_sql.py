"""Expected-result SQL (DuckDB) for the change-feed operators."""

from billflow.operators.receivables_sql import LATE_PAYMENT_SQL

_DETAILS = "company_name, company_address, contact_person, contact_phone, gender, joining_date"

DEDUP_CHANGE_FEED_SQL = """
SELECT DISTINCT ON (lsn) * FROM invoice_changes ORDER BY lsn, received_at
"""


def _apply_sql(base: str, feed: str, key: str, values: str, cutoff: str = "") -> str:
    where = f"WHERE changed_at <= {cutoff}" if cutoff else ""
    return f"""
WITH ev AS (SELECT DISTINCT ON (lsn) * FROM {feed} {where} ORDER BY lsn, received_at),
w AS (SELECT DISTINCT ON ({key}) * FROM ev ORDER BY {key}, lsn DESC),
b AS (SELECT DISTINCT ON ({key}) {key}, {values} FROM {base})
SELECT {key}, {values} FROM b WHERE {key} NOT IN (SELECT {key} FROM w)
UNION ALL
SELECT {key}, {values} FROM w WHERE op <> 'd'
"""


APPLY_INVOICE_CHANGES_SQL = _apply_sql("invoices", "invoice_changes", "invoice_id",
                                       "account_id, date_issued")
APPLY_ACCOUNT_CHANGES_SQL = _apply_sql("accounts", "account_changes", "account_id", _DETAILS)
INVOICES_AS_OF_SQL = _apply_sql("invoices", "invoice_changes", "invoice_id",
                                "account_id, date_issued", "TIMESTAMPTZ '2024-06-30 00:00:00+00'")
ACCOUNTS_AS_OF_SQL = _apply_sql("accounts", "account_changes", "account_id", _DETAILS,
                                "TIMESTAMPTZ '2024-06-30 00:00:00+00'")

LATE_PAYMENT_AFTER_CHANGES_SQL = f"""
WITH invoices AS ({APPLY_INVOICE_CHANGES_SQL})
{LATE_PAYMENT_SQL}
"""

ACCOUNT_HISTORY_SQL = f"""
WITH ev AS (SELECT DISTINCT ON (lsn) * FROM account_changes ORDER BY lsn, received_at),
v AS (SELECT *, lead(changed_at) OVER (PARTITION BY account_id ORDER BY lsn) AS valid_to,
             count(*) FILTER (WHERE op <> 'd') OVER (PARTITION BY account_id ORDER BY lsn
                                                     ROWS UNBOUNDED PRECEDING) AS version
      FROM ev)
SELECT account_id, {_DETAILS}, CAST(version AS INTEGER) AS version, changed_at AS valid_from,
       valid_to, valid_to IS NULL AS is_current
FROM v WHERE op <> 'd'
"""

LATE_ARRIVAL_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{feed}' AS feed, CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS late_events,
       CAST(floor(max(epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT)
         AS max_delay_seconds
FROM (SELECT DISTINCT ON (lsn) * FROM {feed} ORDER BY lsn, received_at)
GROUP BY 1, 2""" for feed in ("invoice_changes", "account_changes"))

CHANGE_RATE_BY_HOUR_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, changed_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, changed_at) + INTERVAL 1 HOUR AS window_end,
       op, count(*) AS events
FROM (SELECT DISTINCT ON (lsn) * FROM invoice_changes ORDER BY lsn, received_at)
GROUP BY 1, 2, 3
"""
