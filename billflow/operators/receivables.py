"""Receivables: invoice ageing, late payment and the reports built on them.

An invoice is late when it was issued more than ``term_days`` days before the
ageing date (``as_of``). No payment is consulted: lateness is purely the age of
the invoice, so results move with ``as_of`` and must be computed against one
fixed date per run.

Scale notes. Invoices are the large input and one account may hold a large
share of them, so every report aggregates invoices per account (or per account
and date) *before* touching accounts: partial aggregation folds the hot account
on the map side, and the join that follows sees one row per account.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billflow.functions import (
    age_in_days,
    flatten_newlines,
    late_flag,
    parse_day_first_date,
    parse_issue_date,
)


def clean_address(accounts: DataFrame, column: str = "company_address") -> DataFrame:
    """Put the address on one line and move it to the last column."""
    others = [F.col(c) for c in accounts.columns if c != column]
    return accounts.select(*others, flatten_newlines(column).alias(column))


def aged_invoices(invoices: DataFrame, as_of: _dt.date, term_days: int = 30,
                  day_first: bool = False) -> DataFrame:
    """Each invoice row with its parsed issue date, age in days and late flag.

    ``day_first`` switches the date reading to ``d/M/yyyy`` text only.
    """
    issued = parse_day_first_date("date_issued") if day_first else parse_issue_date("date_issued")
    age = age_in_days(issued, as_of)
    return invoices.select(
        "invoice_id",
        "account_id",
        issued.alias("date_issued"),
        age.alias("days_since_issued"),
        late_flag(age, term_days).alias("is_late"),
    )


def late_summary(aged: DataFrame) -> DataFrame:
    """Per account: late invoices, and the summed age of all its invoices.

    Invoices without an account make a group of their own.
    """
    return (
        aged.groupBy("account_id")
        .agg(
            F.sum("is_late").cast("bigint").alias("total_late_invoices"),
            F.sum("days_since_issued").cast("bigint").alias("total_days_since_issue"),
        )
    )


def attach_accounts(summary: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the cleaned account details to a per-account summary (inner join)."""
    return summary.join(clean_address(accounts), "account_id", "inner")


def late_payment(accounts: DataFrame, invoices: DataFrame, as_of: _dt.date,
                 term_days: int = 30, day_first: bool = False) -> DataFrame:
    """The late-payment report: one row per joined accounts row.

    Columns: account_id, total_late_invoices, total_days_since_issue, the
    account's other columns as given, and company_address flattened to one line
    as the last column. Accounts without invoices are absent; an account listed
    twice gives two identical rows.
    """
    aged = aged_invoices(invoices, as_of, term_days, day_first)
    return attach_accounts(late_summary(aged.where(F.col("account_id").isNotNull())), accounts)


def overdue_invoices(accounts: DataFrame, invoices: DataFrame, as_of: _dt.date,
                     term_days: int = 30) -> DataFrame:
    """Each late invoice with the account's contact details, for collections."""
    late = (
        aged_invoices(invoices, as_of, term_days)
        .where((F.col("is_late") == 1) & F.col("account_id").isNotNull())
        .select("invoice_id", "account_id", F.col("date_issued").alias("issue_date"),
                "days_since_issued")
    )
    contacts = accounts.select("account_id", "company_name", "contact_person", "contact_phone")
    return late.join(contacts, "account_id").select(
        "invoice_id", "account_id", "issue_date", "days_since_issued",
        "company_name", "contact_person", "contact_phone",
    )


def aging_buckets(invoices: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per account_id of invoices (null included), invoices counted by age band."""
    age = F.col("age")

    def band(cond):
        return F.count(F.when(cond, 1)).cast("bigint")

    return (
        invoices.select("account_id", age_in_days(parse_issue_date("date_issued"), as_of).alias("age"))
        .groupBy("account_id")
        .agg(
            band(age < 0).alias("future"),
            band(age.between(0, 30)).alias("d0_30"),
            band(age.between(31, 60)).alias("d31_60"),
            band(age.between(61, 90)).alias("d61_90"),
            band(age > 90).alias("over_90"),
            band(age.isNull()).alias("undated"),
        )
    )


def _distinct_accounts(accounts: DataFrame, *columns: str) -> DataFrame:
    """Accounts once per account_id; rows sharing an id are copies."""
    return accounts.select("account_id", *columns).dropDuplicates(["account_id"])


def account_late_rank(accounts: DataFrame, invoices: DataFrame, as_of: _dt.date,
                      term_days: int = 30, k: int = 100) -> DataFrame:
    """The k accounts with the most late invoices, ties broken by account_id."""
    summary = late_summary(aged_invoices(invoices, as_of, term_days).where(F.col("account_id").isNotNull()))
    ranked = (
        summary.join(_distinct_accounts(accounts, "company_name"), "account_id")
        .orderBy(F.col("total_late_invoices").desc(), F.col("account_id").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("total_late_invoices").desc(), F.col("account_id").asc())
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "account_id", "company_name", "total_late_invoices",
    )


def days_outstanding_stats(invoices: DataFrame, as_of: _dt.date) -> DataFrame:
    """Per account_id with a dated invoice: count, mean, median and largest age.

    The median is the ceil(n/2)-th smallest age, which is the discrete 50th
    percentile; Spark keeps it as a value-to-count map per group, bounded by the
    number of distinct ages rather than by the number of invoices.
    """
    return (
        invoices.select("account_id", age_in_days(parse_issue_date("date_issued"), as_of).alias("age"))
        .where(F.col("age").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count("*").alias("dated"),
            F.avg("age").alias("mean_age"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY age)").cast("int").alias("median_age"),
            F.max("age").alias("max_age"),
        )
    )


def late_payment_series(accounts: DataFrame, invoices: DataFrame,
                        first_month_end: _dt.date = _dt.date(2021, 1, 31),
                        last_month_end: _dt.date = _dt.date(2024, 12, 31),
                        term_days: int = 30) -> DataFrame:
    """Late invoices and accounts with late invoices at every month end.

    Instead of re-ageing every invoice at every month end, each invoice is
    mapped to the first month end at which it is late; the series is then a
    running total over month ends. The same holds per account with its
    earliest such month end.
    """
    issued = parse_issue_date("date_issued")
    first_late = F.last_day(F.date_add(issued, term_days + 1))
    start, end = F.lit(first_month_end), F.lit(last_month_end)
    known = accounts.select("account_id").distinct()
    per_account = (
        invoices.where(F.col("account_id").isNotNull())
        .select("account_id", F.greatest(first_late, start).alias("month_end"))
        .where(first_late.isNotNull() & (F.col("month_end") <= end))
        .groupBy("account_id", "month_end")
        .agg(F.count("*").alias("n"))
        .join(known, "account_id", "left_semi")
    )
    # An account starts counting at its earliest late month end; one window over
    # its (at most one per month) rows marks it, so a single aggregation per
    # month end yields both series.
    first_month = F.min("month_end").over(Window.partitionBy("account_id"))
    by_month = (
        per_account.withColumn("first", F.col("month_end") == first_month)
        .groupBy("month_end")
        .agg(F.sum("n").alias("n"), F.count(F.when(F.col("first"), 1)).alias("a"))
    )
    months = invoices.sparkSession.range(1).select(
        F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    calendar = months.select(F.last_day(F.trunc("month_start", "month")).alias("month_end"))
    running = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.join(by_month, "month_end", "left")
        .select(
            F.col("month_end").alias("as_of"),
            F.sum(F.coalesce("n", F.lit(0))).over(running).cast("bigint").alias("late_invoices"),
            F.sum(F.coalesce("a", F.lit(0))).over(running).cast("bigint").alias("accounts_with_late"),
        )
    )


def late_rate_by_joining_year(accounts: DataFrame, invoices: DataFrame, as_of: _dt.date,
                              term_days: int = 30) -> DataFrame:
    """Share of late invoices by the year accounts joined (null year is one row)."""
    per_account = (
        aged_invoices(invoices, as_of, term_days)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count("*").alias("n"), F.sum("is_late").alias("late"))
    )
    years = _distinct_accounts(accounts, "joining_date").select(
        "account_id", F.year(parse_day_first_date("joining_date")).alias("joining_year")
    )
    return (
        per_account.join(years, "account_id")
        .groupBy("joining_year")
        .agg(
            F.count("*").alias("accounts"),
            F.sum("n").cast("bigint").alias("invoices"),
            F.sum("late").cast("bigint").alias("late_invoices"),
        )
        .withColumn("late_share", F.col("late_invoices") / F.col("invoices"))
    )


def late_payment_period_compare(accounts: DataFrame, invoices: DataFrame,
                                as_of_a: _dt.date = _dt.date(2024, 6, 30),
                                as_of_b: _dt.date = _dt.date(2024, 12, 31),
                                term_days: int = 30) -> DataFrame:
    """Accounts whose late-payment totals differ between two ageing dates.

    Both reports come from one scan and one aggregation: each invoice is aged
    at both dates at once. Reports taken at two dates over the same tables
    hold the same accounts, so 'added' and 'removed' arise only when comparing
    stored snapshots (see :func:`compare_late_payment`).
    """
    issued = parse_issue_date("date_issued")
    age_a, age_b = age_in_days(issued, as_of_a), age_in_days(issued, as_of_b)
    totals = (
        invoices.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.sum(late_flag(age_a, term_days)).cast("bigint").alias("late_a"),
            F.sum(late_flag(age_b, term_days)).cast("bigint").alias("late_b"),
            F.sum(age_a).cast("bigint").alias("days_a"),
            F.sum(age_b).cast("bigint").alias("days_b"),
        )
        .join(accounts.select("account_id").distinct(), "account_id", "left_semi")
    )
    changed = ~(F.col("late_a").eqNullSafe(F.col("late_b"))
                & F.col("days_a").eqNullSafe(F.col("days_b")))
    return totals.where(changed).select(
        "account_id", "late_a", "late_b", "days_a", "days_b", F.lit("changed").alias("change")
    )


def compare_late_payment(report_a: DataFrame, report_b: DataFrame) -> DataFrame:
    """Compare two late-payment reports (e.g. stored snapshots) account by account."""
    a = report_a.select("account_id", F.col("total_late_invoices").alias("late_a"),
                        F.col("total_days_since_issue").alias("days_a"),
                        F.lit(True).alias("in_a")).dropDuplicates(["account_id"])
    b = report_b.select("account_id", F.col("total_late_invoices").alias("late_b"),
                        F.col("total_days_since_issue").alias("days_b"),
                        F.lit(True).alias("in_b")).dropDuplicates(["account_id"])
    both = a.join(b, "account_id", "full_outer")
    change = (
        F.when(F.col("in_a").isNull(), "added")
        .when(F.col("in_b").isNull(), "removed")
        .when(~(F.col("late_a").eqNullSafe(F.col("late_b"))
                & F.col("days_a").eqNullSafe(F.col("days_b"))), "changed")
    )
    return (
        both.select("account_id", "late_a", "late_b", "days_a", "days_b", change.alias("change"))
        .where(F.col("change").isNotNull())
    )


def account_invoice_span(invoices: DataFrame) -> DataFrame:
    """Per non-null account_id: invoice rows, distinct ids, dated rows, first and last date."""
    issued = parse_issue_date("date_issued")
    return (
        invoices.where(F.col("account_id").isNotNull())
        .select("account_id", "invoice_id", issued.alias("issued"))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("invoices"),
            F.countDistinct("invoice_id").alias("distinct_invoices"),
            F.count("issued").alias("dated"),
            F.min("issued").alias("first_issued"),
            F.max("issued").alias("last_issued"),
        )
    )


def joining_cohorts(accounts: DataFrame) -> DataFrame:
    """New accounts per joining month with the running total; null month last, no total."""
    month = F.trunc(parse_day_first_date("joining_date"), "month")
    per_month = (
        _distinct_accounts(accounts, "joining_date")
        .groupBy(month.alias("month"))
        .agg(F.count("*").alias("accounts"))
    )
    running = Window.orderBy(F.col("month").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_month.select(
        "month",
        "accounts",
        F.when(F.col("month").isNotNull(), F.sum("accounts").over(running)).cast("bigint").alias("cumulative"),
    )


def accounts_without_invoices(accounts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Accounts that no invoice names, so they appear in neither report."""
    billed = invoices.where(F.col("account_id").isNotNull()).select("account_id").distinct()
    return _distinct_accounts(accounts, "company_name").join(billed, "account_id", "left_anti")
