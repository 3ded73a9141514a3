"""Reports on payments: punctuality, balances by age and month, and money that settles nothing.

A payment counts when its status is exactly 'cleared'. Payments are taken once
per payment_id and invoices once per invoice_id, so extract overlaps change
nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billflow.functions import age_in_days, parse_issue_date
from billflow.operators.purchases import PRICE_DECIMAL, catalogue, invoice_totals_exact


def payment_punctuality(invoices: DataFrame, accounts: DataFrame, payments: DataFrame, as_of: _dt.date,
                        term_days: int = 30) -> DataFrame:
    """Per account: invoices paid in time, paid late, overdue and not due at ``as_of``, and mean days to pay."""
    paid = (payments.where((F.col("status") == "cleared") & (F.col("paid_on") <= F.lit(as_of)))
            .groupBy("invoice_id").agg(F.min("paid_on").alias("paid_on")))
    issued = (invoices.where(F.col("account_id").isNotNull())
              .select("invoice_id", "account_id", parse_issue_date("date_issued").alias("issued"))
              .where(F.col("issued") <= F.lit(as_of)).dropDuplicates(["invoice_id"]))
    days = F.datediff("paid_on", "issued")
    age = age_in_days("issued", as_of)

    def count(condition):
        return F.count(F.when(condition, 1))

    unpaid = F.col("paid_on").isNull()
    counts = issued.join(paid, "invoice_id", "left").groupBy("account_id").agg(
        count(days <= term_days).alias("paid_in_time"), count(days > term_days).alias("paid_late"),
        count(unpaid & (age > term_days)).alias("overdue"), count(unpaid & (age <= term_days)).alias("not_due"),
        F.avg(days).alias("mean_days_to_pay"))
    names = accounts.select("account_id", "company_name").dropDuplicates(["account_id"])
    return counts.join(names, "account_id").select(
        "account_id", "company_name", "paid_in_time", "paid_late", "overdue", "not_due", "mean_days_to_pay")


def unapplied_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Cleared payments that settle no invoice, each with the first reason that applies.

    The first dated payment of a known invoice settles it; later ones are
    'already_paid'.
    """
    cleared = (payments.where(F.col("status") == "cleared").select("payment_id", "invoice_id", "paid_on")
               .dropDuplicates(["payment_id"]))
    usable = F.col("paid_on").isNotNull() & F.col("invoice_id").isNotNull()
    settling = cleared.where(usable).groupBy("invoice_id").agg(
        F.min_by("payment_id", F.struct("paid_on", "payment_id")).alias("settled_by"))
    known = invoices.select("invoice_id").distinct().join(settling, "invoice_id", "left")
    reason = (F.when(F.col("paid_on").isNull(), "no_date").when(F.col("invoice_id").isNull(), "null_invoice")
              .when(F.col("settled_by").isNull(), "unknown_invoice")
              .when(F.col("payment_id") != F.col("settled_by"), "already_paid"))
    return (cleared.join(known, "invoice_id", "left").withColumn("reason", reason)
            .where(F.col("reason").isNotNull()).select("payment_id", "invoice_id", "paid_on", "reason"))


def _paid_on(payments: DataFrame) -> DataFrame:
    """Per invoice with a dated, cleared payment, the day of the first one."""
    return (payments.where((F.col("status") == "cleared") & F.col("paid_on").isNotNull())
            .select("invoice_id", "paid_on").repartition("invoice_id")
            .groupBy("invoice_id").agg(F.min("paid_on").alias("paid_on")))


def _amounts(invoices: DataFrame, lines: DataFrame, skus: DataFrame, payments: DataFrame) -> DataFrame:
    """Each invoice once: account_id, issue date, exact amount (0 without priced lines) and first payment."""
    totals = invoice_totals_exact(lines.where(F.col("invoice_id").isNotNull()), skus)
    return (invoices.select("invoice_id", "account_id", parse_issue_date("date_issued").alias("issued"))
            .repartition("invoice_id").dropDuplicates(["invoice_id"])
            .join(totals, "invoice_id", "left").join(_paid_on(payments), "invoice_id", "left")
            .withColumn("amount", F.coalesce("total_cost", F.lit(0))))


def account_balance_aging(invoices: DataFrame, lines: DataFrame, skus: DataFrame, payments: DataFrame,
                          as_of: _dt.date) -> DataFrame:
    """Per account_id of invoices (null included), the amount unpaid at ``as_of`` by age band.

    An invoice is open in full until its first cleared payment. Sums are exact
    and only then given as double; accounts that paid everything show zeros.
    """
    age = age_in_days("issued", as_of)
    bands = {"future": age < 0, "d0_30": age.between(0, 30), "d31_60": age.between(31, 60),
             "d61_90": age.between(61, 90), "over_90": age > 90, "undated": age.isNull(), "total": F.lit(True)}
    unpaid = F.coalesce(F.col("paid_on") > F.lit(as_of), F.lit(True))
    return _amounts(invoices, lines, skus, payments).groupBy("account_id").agg(*[
        F.coalesce(F.sum(F.when(unpaid & band, F.col("amount"))), F.lit(0)).cast("double").alias(name)
        for name, band in bands.items()])


def receivables_roll_forward(invoices: DataFrame, lines: DataFrame, skus: DataFrame,
                             payments: DataFrame) -> DataFrame:
    """Per account and month with billing or settlement: opening balance, both amounts, closing balance.

    An invoice is settled whole in the month of its first cleared payment.
    Invoices without an account or issue date are left out. Months are summed
    before balances run over them, so a large account takes one row a month.
    """
    known = _amounts(invoices.where(F.col("account_id").isNotNull()), lines, skus, payments) \
        .where(F.col("issued").isNotNull())
    none = F.lit(0).cast(known.schema["amount"].dataType)
    entry = F.explode(F.array(
        F.struct(F.col("issued").alias("day"), F.col("amount").alias("billed"), none.alias("settled"), F.col("amount").alias("net")),
        F.struct(F.col("paid_on").alias("day"), none.alias("billed"), F.col("amount").alias("settled"), (-F.col("amount")).alias("net"))))
    months = (known.select("account_id", entry.alias("e")).where(F.col("e.day").isNotNull())
              .groupBy("account_id", F.trunc("e.day", "month").alias("month"))
              .agg(*[F.sum(f"e.{c}").alias(c) for c in ("billed", "settled", "net")]))
    so_far = Window.partitionBy("account_id").orderBy("month")
    opening = F.coalesce(F.sum("net").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    closing = F.sum("net").over(so_far.rowsBetween(Window.unboundedPreceding, 0))
    return months.select("account_id", "month", *[c.cast("double").alias(name) for name, c in (
        ("opening", opening), ("billed", F.col("billed")), ("settled", F.col("settled")), ("closing", closing))])


def finance_invoices(invoices: DataFrame, accounts: DataFrame, lines: DataFrame, skus: DataFrame,
                     payments: DataFrame) -> DataFrame:
    """One complete row per invoice: company, issue date, number of lines, total cost and payment day.

    No invoice is left out. Lines are counted and priced in one pass.
    """
    priced = (lines.where(F.col("invoice_id").isNotNull())
              .join(catalogue(skus.select("item_id", F.col("item_cost_price").cast(PRICE_DECIMAL).alias("cost"))), "item_id", "left")
              .groupBy("invoice_id").agg(F.count("*").alias("lines"), F.sum("cost").cast("double").alias("total_cost")))
    names = accounts.select("account_id", "company_name").dropDuplicates(["account_id"])
    return (invoices.select("invoice_id", "account_id", parse_issue_date("date_issued").alias("issue_date"))
            .dropDuplicates(["invoice_id"])
            .join(priced, "invoice_id", "left").join(_paid_on(payments), "invoice_id", "left")
            .join(names, "account_id", "left")
            .select("invoice_id", "account_id", "company_name", "issue_date",
                    F.coalesce("lines", F.lit(0)).alias("lines"), "total_cost", "paid_on"))
