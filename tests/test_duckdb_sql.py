"""Every report with expected-result SQL returns the same rows as DuckDB over the same tables."""

import math
from collections import Counter

import duckdb
import pytest

from billflow import jobs
from billflow.operators import changes_sql, payments_sql, purchases_sql, quality_sql, receivables_sql, sketches_sql
from billflow.sources.tables import BILLING_TABLES, PAYMENTS

CASES = {
    "late_payment": (jobs.late_payment, receivables_sql.LATE_PAYMENT_SQL),
    "aged_invoices": (jobs.aged_invoices, receivables_sql.AGED_INVOICES_SQL),
    "overdue_invoices": (jobs.overdue_invoices, receivables_sql.OVERDUE_INVOICES_SQL),
    "aging_buckets": (jobs.aging_buckets, receivables_sql.AGING_BUCKETS_SQL),
    "account_late_rank": (jobs.account_late_rank, receivables_sql.ACCOUNT_LATE_RANK_SQL),
    "days_outstanding_stats": (jobs.days_outstanding_stats, receivables_sql.DAYS_OUTSTANDING_STATS_SQL),
    "late_payment_series": (jobs.late_payment_series, receivables_sql.LATE_PAYMENT_SERIES_SQL),
    "late_rate_by_joining_year": (jobs.late_rate_by_joining_year,
                                  receivables_sql.LATE_RATE_BY_JOINING_YEAR_SQL),
    "late_payment_period_compare": (jobs.late_payment_period_compare,
                                    receivables_sql.LATE_PAYMENT_PERIOD_COMPARE_SQL),
    "account_invoice_span": (jobs.account_invoice_span, receivables_sql.ACCOUNT_INVOICE_SPAN_SQL),
    "joining_cohorts": (jobs.joining_cohorts, receivables_sql.JOINING_COHORTS_SQL),
    "accounts_without_invoices": (jobs.accounts_without_invoices,
                                  receivables_sql.ACCOUNTS_WITHOUT_INVOICES_SQL),
    "invoice_totals": (jobs.invoice_totals, purchases_sql.INVOICE_TOTALS_SQL),
    "invoice_totals_weighted": (jobs.invoice_totals_weighted, purchases_sql.INVOICE_TOTALS_WEIGHTED_SQL),
    "product_mix": (jobs.product_mix, purchases_sql.PRODUCT_MIX_SQL),
    "account_product_names": (jobs.account_product_names, purchases_sql.ACCOUNT_PRODUCT_NAMES_SQL),
    "purchase_lines": (jobs.purchase_lines, purchases_sql.PURCHASE_LINES_SQL),
    "account_balance_aging": (jobs.account_balance_aging, payments_sql.ACCOUNT_BALANCE_AGING_SQL),
    "receivables_roll_forward": (jobs.receivables_roll_forward, payments_sql.RECEIVABLES_ROLL_FORWARD_SQL),
    "finance_invoice_load": (jobs.finance_invoice_load, payments_sql.FINANCE_INVOICE_LOAD_SQL),
    "sku_popularity": (jobs.sku_popularity, purchases_sql.SKU_POPULARITY_SQL),
    "top_products_per_account": (jobs.top_products_per_account,
                                 purchases_sql.TOP_PRODUCTS_PER_ACCOUNT_SQL),
    "product_pairs": (jobs.product_pairs, purchases_sql.PRODUCT_PAIRS_SQL),
    "product_suggestions": (jobs.product_suggestions, purchases_sql.PRODUCT_SUGGESTIONS_SQL),
    "account_cost_totals": (jobs.account_cost_totals, purchases_sql.ACCOUNT_COST_TOTALS_SQL),
    "invoice_line_summary": (jobs.invoice_line_summary, purchases_sql.INVOICE_LINE_SUMMARY_SQL),
    "monthly_billing": (jobs.monthly_billing, purchases_sql.MONTHLY_BILLING_SQL),
    "column_profile": (jobs.column_profile, quality_sql.COLUMN_PROFILE_SQL),
    "duplicate_rows_report": (jobs.duplicate_rows_report, quality_sql.DUPLICATE_ROWS_REPORT_SQL),
    "key_conflict_report": (jobs.key_conflict_report, quality_sql.KEY_CONFLICT_REPORT_SQL),
    "sku_price_check": (jobs.sku_price_check, quality_sql.SKU_PRICE_CHECK_SQL),
    "join_loss_summary": (jobs.join_loss_summary, quality_sql.JOIN_LOSS_SUMMARY_SQL),
    "unmatched_line_items": (jobs.unmatched_line_items, quality_sql.UNMATCHED_LINE_ITEMS_SQL),
    "invalid_invoice_dates": (jobs.invalid_invoice_dates, quality_sql.INVALID_INVOICE_DATES_SQL),
    "typed_invoice_load": (jobs.typed_invoice_load, quality_sql.TYPED_INVOICE_LOAD_SQL),
    "shared_contact_clusters": (jobs.shared_contact_clusters, quality_sql.SHARED_CONTACT_CLUSTERS_SQL),
    "dedup_change_feed": (jobs.dedup_change_feed, changes_sql.DEDUP_CHANGE_FEED_SQL),
    "apply_invoice_changes": (jobs.apply_invoice_changes, changes_sql.APPLY_INVOICE_CHANGES_SQL),
    "apply_account_changes": (jobs.apply_account_changes, changes_sql.APPLY_ACCOUNT_CHANGES_SQL),
    "account_history": (jobs.account_history, changes_sql.ACCOUNT_HISTORY_SQL),
    "accounts_as_of": (jobs.accounts_as_of, changes_sql.ACCOUNTS_AS_OF_SQL),
    "invoices_as_of": (jobs.invoices_as_of, changes_sql.INVOICES_AS_OF_SQL),
    "late_payment_after_changes": (jobs.late_payment_after_changes,
                                   changes_sql.LATE_PAYMENT_AFTER_CHANGES_SQL),
    "late_arrival_report": (jobs.late_arrival_report, changes_sql.LATE_ARRIVAL_REPORT_SQL),
    "change_rate_by_hour": (jobs.change_rate_by_hour, changes_sql.CHANGE_RATE_BY_HOUR_SQL),
    "heavy_hitter_skus": (jobs.heavy_hitter_skus, sketches_sql.HEAVY_HITTER_SKUS_SQL),
    "preview_first_rows": (jobs.preview_first_rows, sketches_sql.PREVIEW_FIRST_ROWS_SQL),
    "stream_invoice_totals": (jobs.stream_invoice_totals, purchases_sql.INVOICE_TOTALS_SQL),
    "stream_product_mix": (jobs.stream_product_mix, purchases_sql.PRODUCT_MIX_SQL),
    "stream_line_enrichment": (jobs.stream_line_enrichment, purchases_sql.ENRICHED_LINES_SQL),
    "incremental_late_payment": (jobs.incremental_late_payment, receivables_sql.LATE_PAYMENT_SQL),
    "stream_invoice_upsert": (jobs.stream_invoice_upsert, changes_sql.APPLY_INVOICE_CHANGES_SQL),
    "publish_report": (jobs.publish_report, receivables_sql.PUBLISH_REPORT_SQL),
    "late_payment_snapshot": (jobs.late_payment_snapshot, receivables_sql.LATE_PAYMENT_SNAPSHOT_SQL),
    "partitioned_aging_write": (jobs.partitioned_aging_write, receivables_sql.PARTITIONED_AGING_WRITE_SQL),
    "required_columns_check": (jobs.required_columns_check, quality_sql.REQUIRED_COLUMNS_CHECK_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in [*BILLING_TABLES, PAYMENTS]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, folder, duck, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    rel = duck.execute(sql)
    assert df.columns == [d[0] for d in rel.description]
    want = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    assert got == want
