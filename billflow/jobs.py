"""Runnable jobs: each reads the billing tables from a folder and returns a report.

Every job takes ``(spark, folder)``, where ``folder`` holds one Parquet dataset
per billing table (``accounts.parquet``, ``invoices.parquet`` and so on), and
returns a lazy DataFrame over the whole tables. Jobs that age invoices use
today's date in the session time zone, resolved once per call, unless a
report defines its own dates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow import functions
from billflow.functions import as_of_date, parse_issue_date
from billflow.operators import changes, clusters, payments, purchases, quality, receivables, sketches
from billflow.plans import snapshots
from billflow.session import run_folder
from billflow.sources import inbound, landings, sinks
from billflow.streaming import changefeed, mix_history, payment_match
from billflow.streaming import reports as stream_reports
from billflow.streaming.common import read_latest, read_versions, run_until_caught_up, table_stream
from billflow.sources.tables import (
    ACCOUNT_CHANGES,
    ACCOUNT_DETAILS,
    ACCOUNTS,
    BILLING_TABLES,
    INBOUND_FILES,
    INBOUND_RESENDS,
    INVOICE_CHANGES,
    INVOICES,
    LINES,
    PAYMENTS,
    SKUS,
    read_billing_tables,
    read_table,
)

# Run dates of the stored late-payment snapshots.
SNAPSHOT_DATES = [_dt.date(2023, 12, 31), _dt.date(2024, 6, 30), _dt.date(2024, 12, 31)]


# Receivables -----------------------------------------------------------------

def aged_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return receivables.aged_invoices(read_table(spark, folder, INVOICES), as_of_date(spark))


def late_payment(spark: SparkSession, folder: str) -> DataFrame:
    t = read_billing_tables(spark, folder)
    return receivables.late_payment(t.accounts, t.invoices, as_of_date(spark))


def overdue_invoices(spark: SparkSession, folder: str) -> DataFrame:
    t = read_billing_tables(spark, folder)
    return receivables.overdue_invoices(t.accounts, t.invoices, as_of_date(spark))


def aging_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return receivables.aging_buckets(read_table(spark, folder, INVOICES), as_of_date(spark))


def account_late_rank(spark: SparkSession, folder: str) -> DataFrame:
    t = read_billing_tables(spark, folder)
    return receivables.account_late_rank(t.accounts, t.invoices, as_of_date(spark))


def days_outstanding_stats(spark: SparkSession, folder: str) -> DataFrame:
    return receivables.days_outstanding_stats(read_table(spark, folder, INVOICES), as_of_date(spark))


def late_payment_series(spark: SparkSession, folder: str) -> DataFrame:
    t = read_billing_tables(spark, folder)
    return receivables.late_payment_series(t.accounts, t.invoices)


def late_rate_by_joining_year(spark: SparkSession, folder: str) -> DataFrame:
    t = read_billing_tables(spark, folder)
    return receivables.late_rate_by_joining_year(t.accounts, t.invoices, as_of_date(spark))


def late_payment_period_compare(spark: SparkSession, folder: str) -> DataFrame:
    t = read_billing_tables(spark, folder)
    return receivables.late_payment_period_compare(t.accounts, t.invoices)


def account_invoice_span(spark: SparkSession, folder: str) -> DataFrame:
    return receivables.account_invoice_span(read_table(spark, folder, INVOICES))


def joining_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return receivables.joining_cohorts(read_table(spark, folder, ACCOUNTS))


def accounts_without_invoices(spark: SparkSession, folder: str) -> DataFrame:
    t = read_billing_tables(spark, folder)
    return receivables.accounts_without_invoices(t.accounts, t.invoices)


# Purchases -------------------------------------------------------------------

def _four(spark: SparkSession, folder: str):
    t = read_billing_tables(spark, folder)
    return t.invoice_line_items, t.skus, t.invoices, t.accounts


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.invoice_totals(read_table(spark, folder, LINES), read_table(spark, folder, SKUS))


def invoice_totals_weighted(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.invoice_totals(read_table(spark, folder, LINES), read_table(spark, folder, SKUS),
                                    weighted=True)


def product_mix(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.product_mix(*_four(spark, folder))


def account_product_names(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.account_product_names(*_four(spark, folder))


def purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.purchase_lines(*_four(spark, folder))


def product_mix_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Product names that accounts newly bought, or stopped buying, in 2024 compared with 2023."""
    years = [(_dt.date(y, 1, 1), _dt.date(y, 12, 31)) for y in (2023, 2024)]
    return purchases.product_mix_changes(*_four(spark, folder), *years)


def payment_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """How punctually accounts had paid their invoices by 30 June 2024."""
    return payments.payment_punctuality(
        read_table(spark, folder, INVOICES), read_table(spark, folder, ACCOUNTS),
        read_table(spark, folder, PAYMENTS), _dt.date(2024, 6, 30))


def unapplied_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Received payments that settle no invoice, for refund or correction."""
    return payments.unapplied_payments(read_table(spark, folder, PAYMENTS), read_table(spark, folder, INVOICES))


def account_balance_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Unpaid amounts of each account by age band at 30 June 2024."""
    return payments.account_balance_aging(*_amount_tables(spark, folder), _dt.date(2024, 6, 30))


def receivables_roll_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's balance from month to month."""
    return payments.receivables_roll_forward(*_amount_tables(spark, folder))


def _amount_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in (INVOICES, LINES, SKUS, PAYMENTS)]


def finance_invoice_load(spark: SparkSession, folder: str) -> DataFrame:
    """Complete invoice rows stored as finance.invoices, read back by SQL."""
    complete = payments.finance_invoices(*[
        read_table(spark, folder, name) for name in (INVOICES, ACCOUNTS, LINES, SKUS, PAYMENTS)])
    snapshots.store_finance_invoices(complete, run_folder(spark, "finance"))
    return spark.sql("SELECT * FROM finance.invoices")


def sku_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.sku_popularity(*_four(spark, folder))


def top_products_per_account(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.top_products_per_account(*_four(spark, folder))


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.product_pairs(*_four(spark, folder))


def product_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.product_suggestions(*_four(spark, folder))


def account_cost_totals(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.account_cost_totals(*_four(spark, folder))


def invoice_line_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = read_billing_tables(spark, folder)
    return purchases.invoice_line_summary(t.invoices, t.invoice_line_items, t.skus)


def monthly_billing(spark: SparkSession, folder: str) -> DataFrame:
    t = read_billing_tables(spark, folder)
    return purchases.monthly_billing(t.invoices, t.invoice_line_items, t.skus)


# Data quality ----------------------------------------------------------------

def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """Missing required columns; raises one error naming every missing pair."""
    tables = read_billing_tables(spark, folder).as_dict()
    quality.require_columns(tables)
    return quality.required_columns_report(spark, tables)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_profile({n: read_table(spark, folder, n) for n in BILLING_TABLES})


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows_report(
        {n: read_table(spark, folder, n) for n in (ACCOUNTS, SKUS, INVOICES, LINES)})


def key_conflict_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_conflict_report({
        ACCOUNTS: (read_table(spark, folder, ACCOUNTS), "account_id"),
        INVOICES: (read_table(spark, folder, INVOICES), "invoice_id"),
        SKUS: (read_table(spark, folder, SKUS), "item_id"),
    })


def sku_price_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sku_price_check(read_table(spark, folder, SKUS))


def join_loss_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.join_loss_summary(*_four(spark, folder))


def unmatched_line_items(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_line_items(*_four(spark, folder))


def invalid_invoice_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable issue dates, written to a quarantine folder and read back."""
    out = f"{run_folder(spark, 'invalid_invoice_dates')}/quarantine"
    sinks.write_parquet(quality.invalid_invoice_dates(read_table(spark, folder, INVOICES)), out)
    return spark.read.parquet(out)


def typed_invoice_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed invoices: 'ok' rows to a typed table, the rest to a quarantine folder."""
    typed = quality.typed_invoices(read_table(spark, folder, INVOICES))
    out = run_folder(spark, "typed_invoice_load")
    sinks.write_partitions(typed.withColumn("load", F.when(F.col("status") == "ok", "typed")
                                            .otherwise("quarantine")), out, "load")
    stored = spark.read.parquet(out)
    return stored.select("invoice_id", "account_id", "issue_date", "raw_date_issued", "status")


# Change feeds ----------------------------------------------------------------

# Instant used by the point-in-time reads.
AS_OF_INSTANT = _dt.datetime(2024, 6, 30, tzinfo=_dt.timezone.utc)


def apply_invoice_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The merged invoices table, written and read back; re-applying changes nothing."""
    merged = changes.apply_invoice_changes(read_table(spark, folder, INVOICES),
                                           read_table(spark, folder, INVOICE_CHANGES))
    out = f"{run_folder(spark, 'apply_invoice_changes')}/invoices"
    sinks.write_parquet(merged, out)
    return spark.read.parquet(out)


def apply_account_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The merged accounts table, written and read back; re-applying changes nothing."""
    merged = changes.apply_account_changes(read_table(spark, folder, ACCOUNTS),
                                           read_table(spark, folder, ACCOUNT_CHANGES))
    out = f"{run_folder(spark, 'apply_account_changes')}/accounts"
    sinks.write_parquet(merged, out)
    return spark.read.parquet(out)


def extract_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What differs between the stored extracts and those with all change events applied, by table and id."""
    found = []
    for name, key, newer in ((ACCOUNTS, "account_id", apply_account_changes(spark, folder)),
                             (INVOICES, "invoice_id", apply_invoice_changes(spark, folder))):
        differences = changes.compare_extracts(read_table(spark, folder, name), newer, key)
        stored = snapshots.write_extract_changes(differences, f"{run_folder(spark, 'extract_changes')}/{name}")
        found.append(stored.select(F.lit(name).alias("table_name"), "id", "change", "changed_columns"))
    return found[0].unionByName(found[1])


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """The account history table, stored and read back."""
    out = f"{run_folder(spark, 'account_history')}/account_history"
    sinks.write_parquet(changes.account_history(read_table(spark, folder, ACCOUNT_CHANGES)), out)
    return spark.read.parquet(out)


def accounts_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return changes.accounts_as_of(read_table(spark, folder, ACCOUNTS),
                                  read_table(spark, folder, ACCOUNT_CHANGES), AS_OF_INSTANT)


def invoices_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return changes.invoices_as_of(read_table(spark, folder, INVOICES),
                                  read_table(spark, folder, INVOICE_CHANGES), AS_OF_INSTANT)


def late_payment_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    merged = changes.apply_invoice_changes(read_table(spark, folder, INVOICES),
                                           read_table(spark, folder, INVOICE_CHANGES))
    return receivables.late_payment(read_table(spark, folder, ACCOUNTS), merged, as_of_date(spark))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return changes.late_arrival_report({
        INVOICE_CHANGES: read_table(spark, folder, INVOICE_CHANGES),
        ACCOUNT_CHANGES: read_table(spark, folder, ACCOUNT_CHANGES),
    })


def invoice_account_at_issue(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice with the account details that were valid when it was issued."""
    return changes.invoice_accounts_at_issue(*[read_table(spark, folder, n) for n in (INVOICES, ACCOUNTS, ACCOUNT_CHANGES)])


def late_payment_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Past daily late-payment figures that changes arriving later have made wrong, from 2021 to 2024."""
    return changes.late_payment_restatements(read_table(spark, folder, INVOICES), read_table(spark, folder, INVOICE_CHANGES),
                                             _dt.date(2021, 1, 31), _dt.date(2024, 12, 31))


# Sketches, samples and previews ----------------------------------------------

def approx_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_products(*_four(spark, folder))


def invoice_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.invoice_cost_quantiles(read_table(spark, folder, LINES),
                                           read_table(spark, folder, SKUS))


def heavy_hitter_skus(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_skus(read_table(spark, folder, LINES))


def sample_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.sample_rows(read_table(spark, folder, INVOICES), fraction=0.01, seed=42)


def preview_first_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.preview(read_table(spark, folder, INVOICES), ["invoice_id"], 20)


# Publishing ------------------------------------------------------------------

def publish_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late payment at 2024-06-30 published as CSV and Parquet, both read back."""
    report = receivables.late_payment(read_table(spark, folder, ACCOUNTS),
                                      read_table(spark, folder, INVOICES), _dt.date(2024, 6, 30))
    paths = sinks.publish_report(report, run_folder(spark, "publish_report"), "late_payment")
    return sinks.read_published(spark, paths, report.schema)


def late_payment_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Dated late-payment snapshots, each run replacing only its own date."""
    t = read_billing_tables(spark, folder)
    path = f"{run_folder(spark, 'late_payment_snapshot')}/late_payment"
    for day in SNAPSHOT_DATES:
        sinks.write_snapshot(receivables.late_payment(t.accounts, t.invoices, day), path, day)
    stored = spark.read.parquet(path)
    return stored.select("snapshot_date", *[c for c in stored.columns if c != "snapshot_date"])


def partitioned_aging_write(spark: SparkSession, folder: str) -> DataFrame:
    """Aged invoices stored by issue month; rows per stored month."""
    path = f"{run_folder(spark, 'partitioned_aging_write')}/aged_invoices"
    snapshots.write_aged_by_month(read_table(spark, folder, INVOICES), path, as_of_date(spark))
    return snapshots.rows_per_month(spark, path)


def purchase_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines stored as a named table that SQL can query."""
    snapshots.store_named_table(purchases.purchase_lines(*_four(spark, folder)),
                                run_folder(spark, "purchase_lines"), "purchase_lines")
    return spark.table("purchase_lines")


# Landed raw files --------------------------------------------------------------

def inbound_csv_parse(spark: SparkSession, folder: str) -> DataFrame:
    return inbound.parse_inbound(read_table(spark, folder, INBOUND_FILES))


def csv_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    return inbound.infer_column_types(read_table(spark, folder, INBOUND_FILES))


def inbound_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    return inbound.validate_files(read_table(spark, folder, INBOUND_FILES)).select(
        "file_name", "table_name", "missing_columns", "extra_columns", "records", "malformed",
        "status")


def inbound_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Loads clean landed records into typed tables and returns the quarantine as stored."""
    paths = inbound.load_clean_records(read_table(spark, folder, INBOUND_FILES),
                                       run_folder(spark, "inbound_quarantine"))
    return spark.read.parquet(paths["quarantine"]).select("file_name", "record_no", "reason", "fields")


def schema_evolution_union(spark: SparkSession, folder: str) -> DataFrame:
    return inbound.union_by_header(read_table(spark, folder, INBOUND_FILES), "invoice_line_items")


def _landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INBOUND_FILES).unionByName(read_table(spark, folder, INBOUND_RESENDS))


def inbound_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that repeat records of earlier files of their table."""
    return landings.duplicate_files(_landed_files(spark, folder))


def inbound_load_run(spark: SparkSession, folder: str) -> DataFrame:
    """The first files loaded into the billing tables, then the re-sent ones; every record that the tables hold."""
    root = run_folder(spark, "inbound_load_run")
    landings.load_new_files(read_table(spark, folder, INBOUND_FILES), root)
    landings.load_new_files(_landed_files(spark, folder), root)
    return landings.loaded_records(spark, root)


# Building blocks of the reports --------------------------------------------------

def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts written as one headered CSV file and read back with their types."""
    accounts = read_table(spark, folder, ACCOUNTS)
    path = f"{run_folder(spark, 'csv_sink')}/csv/accounts"
    sinks.write_csv(accounts, path)
    return sinks.read_csv_as(spark, path, accounts.schema)


def parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts written as Parquet and read back."""
    path = f"{run_folder(spark, 'parquet_sink')}/parquet/accounts"
    sinks.write_parquet(read_table(spark, folder, ACCOUNTS), path)
    return spark.read.parquet(path)


def derive_column(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices with a derived parsed issue date column appended."""
    return read_table(spark, folder, INVOICES).withColumn("issued", parse_issue_date("date_issued"))


def drop_column(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts without their multi-line address column."""
    return read_table(spark, folder, ACCOUNTS).drop("company_address")


def rename_column(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices with the raw issue date renamed, as the typed load stores it."""
    return read_table(spark, folder, INVOICES).withColumnsRenamed({"date_issued": "raw_date_issued"})


def late_flag(spark: SparkSession, folder: str) -> DataFrame:
    return aged_invoices(spark, folder).select("invoice_id", "days_since_issued", "is_late")


def cast_date(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INVOICES).select(
        "invoice_id", "date_issued", parse_issue_date("date_issued").alias("issue_date"))


def as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each invoice with the run's ageing date, fixed once for the whole run."""
    return read_table(spark, folder, INVOICES).select("invoice_id", F.lit(as_of_date(spark)).alias("as_of"))


def invoice_age(spark: SparkSession, folder: str) -> DataFrame:
    return aged_invoices(spark, folder).select("invoice_id", "date_issued", "days_since_issued")


def flatten_newlines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACCOUNTS).select(
        "account_id", functions.flatten_newlines("company_address").alias("company_address"))


def clean_address(spark: SparkSession, folder: str) -> DataFrame:
    return receivables.clean_address(read_table(spark, folder, ACCOUNTS))


def join_lines_skus(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.enrich_lines(read_table(spark, folder, LINES), read_table(spark, folder, SKUS))


def join_summary_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return late_payment(spark, folder)


def late_invoice_count(spark: SparkSession, folder: str) -> DataFrame:
    return receivables.late_summary(aged_invoices(spark, folder)).select("account_id", "total_late_invoices")


def invoice_age_total(spark: SparkSession, folder: str) -> DataFrame:
    return receivables.late_summary(aged_invoices(spark, folder)).select("account_id", "total_days_since_issue")


def distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, the sorted array of distinct product names it bought."""
    return purchases.product_name_sets(*_four(spark, folder))


def join_names(spark: SparkSession, folder: str) -> DataFrame:
    sets = purchases.product_name_sets(*_four(spark, folder))
    return sets.select("account_id", functions.join_names("sku_types").alias("sku_types_purchased"))


# Streams ---------------------------------------------------------------------------
# Each job streams the table once to the end (availableNow) with a fresh
# checkpoint, then reads back what the stream published.

def stream_line_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "stream_line_enrichment")
    query = stream_reports.enrich_line_stream(
        table_stream(spark, folder, LINES), read_table(spark, folder, SKUS),
        f"{run}/enriched_lines", f"{run}/checkpoint")
    run_until_caught_up(query)
    return spark.read.parquet(f"{run}/enriched_lines").select(*stream_reports.ENRICHED_COLUMNS)


def stream_invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "stream_invoice_totals")
    query = stream_reports.invoice_totals_stream(
        table_stream(spark, folder, LINES), read_table(spark, folder, SKUS),
        f"{run}/invoice_totals", f"{run}/checkpoint")
    run_until_caught_up(query)
    return read_latest(spark, f"{run}/invoice_totals", "invoice_id")


def stream_product_mix(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "stream_product_mix")
    query = stream_reports.product_mix_stream(
        table_stream(spark, folder, LINES), read_table(spark, folder, SKUS),
        read_table(spark, folder, INVOICES), read_table(spark, folder, ACCOUNTS),
        f"{run}/product_mix", f"{run}/checkpoint")
    run_until_caught_up(query)
    return read_latest(spark, f"{run}/product_mix", "account_id")


def incremental_late_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Late payment at today's date, from invoice counts that a stream keeps current."""
    run = run_folder(spark, "incremental_late_payment")
    run_until_caught_up(stream_reports.late_payment_stream(
        table_stream(spark, folder, INVOICES), f"{run}/invoice_counts", f"{run}/checkpoint"))
    return stream_reports.current_late_payment(f"{run}/invoice_counts", read_table(spark, folder, ACCOUNTS), as_of_date(spark))


def stream_payment_match(spark: SparkSession, folder: str) -> DataFrame:
    """Paid, unpaid and unidentified items, from invoices and payments streamed to their end."""
    run = run_folder(spark, "stream_payment_match")
    run_until_caught_up(payment_match.match_stream(
        table_stream(spark, folder, INVOICES), table_stream(spark, folder, PAYMENTS), f"{run}/matches", f"{run}/checkpoint"))
    return payment_match.matched_and_open(
        spark.read.schema(payment_match.MATCHES).parquet(f"{run}/matches"), read_table(spark, folder, INVOICES), read_table(spark, folder, PAYMENTS))


def change_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    run = run_folder(spark, "change_rate_by_hour")
    query = stream_reports.change_rate_stream(
        table_stream(spark, folder, INVOICE_CHANGES), f"{run}/change_rate", f"{run}/checkpoint")
    run_until_caught_up(query)
    return read_latest(spark, f"{run}/change_rate", "window_start", "op")


def dedup_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Each committed invoice change once, emitted by a stream over the feed."""
    run = run_folder(spark, "dedup_change_feed")
    feed = table_stream(spark, folder, INVOICE_CHANGES)
    query = changefeed.dedup_stream(feed, f"{run}/events", f"{run}/checkpoint")
    run_until_caught_up(query)
    return changefeed.read_deduplicated(spark, f"{run}/events", feed.columns)


def _follow_feed(spark: SparkSession, folder: str, run: str, table: str, feed: str, key: str,
                 values: list[str]) -> DataFrame:
    """The current ``table`` after streaming its change feed to the end."""
    base = read_table(spark, folder, table)
    query = changefeed.upsert_stream(base, table_stream(spark, folder, feed), f"{run}/{table}_state",
                                     f"{run}/{table}_checkpoint", key, values)
    run_until_caught_up(query)
    state = read_versions(spark, f"{run}/{table}_state")
    if state is None:
        return base.dropDuplicates([key]).select(key, *values)
    return changefeed.live_rows(state, key, values)


def stream_invoice_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _follow_feed(spark, folder, run_folder(spark, "stream_invoice_upsert"), INVOICES, INVOICE_CHANGES,
                        "invoice_id", changes.INVOICE_VALUES)


def product_mix_history(spark: SparkSession, folder: str) -> DataFrame:
    """Since when and until when each account held each product name, by streaming the invoice change feed."""
    run = run_folder(spark, "product_mix_history")
    lines, skus, invoices, accounts = _four(spark, folder)
    # names travel as their numbers in this run's catalogue, which take less room
    numbered, names = purchases.number_names(skus)
    sinks.write_parquet(mix_history.invoice_names(lines, numbered.withColumnRenamed("name_no", "item_name")), f"{run}/names")
    query = mix_history.mix_history_stream(table_stream(spark, folder, INVOICE_CHANGES), invoices,
                                           spark.read.parquet(f"{run}/names"), accounts, run, f"{run}/checkpoint")
    run_until_caught_up(query)
    return mix_history.mix_history(spark, run).withColumnRenamed("item_name", "name_no").join(names, "name_no").select(
        "account_id", "item_name", "valid_from", "valid_to")


def feed_driven_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Both change feeds streamed into current tables, and both reports published from those.

    Returns each account's late payment at 31 December 2024 with its product mix.
    """
    run = run_folder(spark, "feed_driven_report_run")
    current = {}
    for table, feed, key, values in ((ACCOUNTS, ACCOUNT_CHANGES, "account_id", ACCOUNT_DETAILS),
                                     (INVOICES, INVOICE_CHANGES, "invoice_id", changes.INVOICE_VALUES)):
        sinks.write_parquet(_follow_feed(spark, folder, run, table, feed, key, values), f"{run}/{table}")
        current[table] = spark.read.parquet(f"{run}/{table}")
    accounts, invoices = current[ACCOUNTS], current[INVOICES]
    late = receivables.late_payment(accounts, invoices, _dt.date(2024, 12, 31))
    mix = purchases.product_mix(read_table(spark, folder, LINES), read_table(spark, folder, SKUS), invoices, accounts)
    late, mix = (spark.read.parquet(sinks.publish_report(report, run, name, single_file=False)["parquet"])
                 for report, name in ((late, "late_payment"), (mix, "product_mix")))
    return late.join(mix.select("account_id", "sku_types_purchased"), "account_id", "left").select(
        "account_id", "company_name", "total_late_invoices", "total_days_since_issue", "sku_types_purchased")


def shared_contact_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.shared_contact_clusters(read_table(spark, folder, ACCOUNTS))
