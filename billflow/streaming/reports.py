"""Reports maintained from streamed invoice lines and invoices.

Lines (or invoices) arrive as a file stream; the product catalogue, invoices
and accounts are static tables joined to each micro-batch. Aggregation state
lives in the checkpoint's state store, so each batch only folds its new rows
into it. A batch writes only the keys that it changed; ``read_latest`` gives the
current table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billflow.functions import age_in_days, join_names, late_flag, parse_issue_date
from billflow.operators.purchases import PRICE_DECIMAL
from billflow.operators.receivables import attach_accounts
from billflow.streaming.common import newest_rows, read_latest, write_version

ENRICHED_COLUMNS = ["invoice_id", "item_id", "quantity", "item_name", "item_description",
                    "item_cost_price", "item_retail_price"]


def enrich_line_stream(lines: DataFrame, skus: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Append each streamed line joined to its product to ``output`` (exactly once).

    The file sink records committed files in its own log, so a restart neither
    repeats nor loses a batch.
    """
    enriched = lines.join(skus, "item_id").select(*ENRICHED_COLUMNS)
    return (enriched.writeStream.format("parquet").outputMode("append")
            .option("path", output).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def invoice_totals_stream(lines: DataFrame, skus: DataFrame, output: str,
                          checkpoint: str) -> StreamingQuery:
    """Keep per-invoice cost totals in state; each batch writes the totals it changed."""
    totals = (
        lines.where(F.col("item_id").isNotNull()).select("invoice_id", "item_id")
        .join(skus.select("item_id", "item_cost_price"), "item_id")
        .groupBy("invoice_id")
        .agg(F.sum(F.col("item_cost_price").cast(PRICE_DECIMAL)).alias("total_cost"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch.select("invoice_id", F.col("total_cost").cast("double").alias("total_cost")),
                      output, batch_id)

    return (totals.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def product_mix_stream(lines: DataFrame, skus: DataFrame, invoices: DataFrame, accounts: DataFrame,
                       output: str, checkpoint: str) -> StreamingQuery:
    """Keep each account's set of product names in state; each batch writes the accounts it changed."""
    billed = invoices.where(F.col("account_id").isNotNull()).select("invoice_id", "account_id")
    sets = (
        lines.where(F.col("invoice_id").isNotNull() & F.col("item_id").isNotNull())
        .select("invoice_id", "item_id")
        .join(skus.select("item_id", "item_name"), "item_id")
        .join(billed, "invoice_id")
        .groupBy("account_id")
        .agg(F.collect_set("item_name").alias("names"))
    )
    names = accounts.select("account_id", "company_name").distinct()

    def publish(batch: DataFrame, batch_id: int) -> None:
        report = batch.join(names, "account_id").select(
            "account_id", "company_name", join_names("names").alias("sku_types_purchased"))
        write_version(report, output, batch_id)

    return (sets.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def late_payment_from_counts(counts: DataFrame, accounts: DataFrame, as_of: _dt.date,
                             term_days: int = 30) -> DataFrame:
    """The late-payment report from invoice counts per (account_id, issue date).

    Lateness depends on ``as_of``, so it is derived here, never stored: the
    counts answer the report for any ageing date.
    """
    age = age_in_days("issued", as_of)
    summary = counts.groupBy("account_id").agg(
        F.sum(late_flag(age, term_days) * F.col("n")).cast("bigint").alias("total_late_invoices"),
        F.sum(age * F.col("n")).cast("bigint").alias("total_days_since_issue"),
    )
    return attach_accounts(summary, accounts)


def late_payment_stream(invoices: DataFrame, counts_output: str, checkpoint: str) -> StreamingQuery:
    """Keep invoice counts per account and issue date, for :func:`current_late_payment`; each batch writes what it changed."""
    counts = (
        invoices.where(F.col("account_id").isNotNull())
        .select("account_id", parse_issue_date("date_issued").alias("issued"))
        .groupBy("account_id", "issued").agg(F.count("*").alias("n"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, counts_output, batch_id, lambda stored: newest_rows(stored, "account_id", "issued"))

    return (counts.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_late_payment(counts_output: str, accounts: DataFrame, as_of: _dt.date, term_days: int = 30) -> DataFrame:
    """The late-payment report of all invoices streamed so far, aged to ``as_of``.

    It is derived from the stored counts whenever it is read, so accounts
    without new invoices age too.
    """
    counts = read_latest(accounts.sparkSession, counts_output, "account_id", "issued")
    if counts is None:
        counts = accounts.sparkSession.createDataFrame([], "account_id long, issued date, n long")
    return late_payment_from_counts(counts, accounts, as_of, term_days)


def change_rate_stream(changes: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Distinct change events per commit hour and operation, over the whole feed.

    Redelivered events are dropped by lsn in the state store before counting.
    No watermark bounds that state, because an event may arrive days after its
    commit and must still count in its own hour.
    """
    counts = (
        changes.dropDuplicates(["lsn"])
        .groupBy(F.window("changed_at", "1 hour"), "op")
        .agg(F.count("*").alias("events"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "op", "events")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, output, batch_id)

    return (counts.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
