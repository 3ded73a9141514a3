"""Hand-made billing rows covering the report semantics: dates, joins, repeats and nulls."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from billflow.functions import parse_day_first_date, parse_issue_date
from billflow.operators import purchases, receivables

AS_OF = dt.date(2024, 3, 31)
ACCOUNT_SCHEMA = ("account_id bigint, company_name string, company_address string, contact_person string, "
                  "contact_phone string, gender string, joining_date string")


@pytest.fixture()
def tables(spark):
    accounts = spark.createDataFrame([
        (1, "Acme", "1 Main St\nSalem, OR", "Ann", "012", "F", "1/2/2020"),
        (2, "Acme", "2 Oak Rd\r\n\r\nUnit 5\nDover", "Bob", "013", "M", "1/2/2020"),
        (3, 'Bolt "EV", Inc', None, "Cy", "014", "m ", "x"),
        (4, "Idle", "4 Elm St", "Di", "015", "F", None),
        (5, "Echo", "5 Ash St", "Ed", "016", "f", "31/12/2019"),
    ], ACCOUNT_SCHEMA)
    invoices = spark.createDataFrame([
        (10, 1, "2024-03-01"), (11, 1, "2024-02-29"), (12, 2, "2024-04-05"), (13, 2, "2024-01-01"),
        (14, 3, "27/10/2018"), (15, 99, "2024-01-01"), (16, None, "2024-01-01"), (17, 5, "2024-03-31"),
    ], "invoice_id bigint, account_id bigint, date_issued string")
    skus = spark.createDataFrame([
        ("A-1", "Widget", "w", 10.5, 12.0), ("B-X", "Widget", "w", 2.25, 3.0),
        ("C-3", "Bolt,Nut", "b", 1.0, 2.0), ("D-4", None, None, None, None),
    ], "item_id string, item_name string, item_description string, item_cost_price double, "
       "item_retail_price double")
    lines = spark.createDataFrame([
        (10, "A-1", 3), (10, "A-1", 1), (10, "B-X", 2), (11, "C-3", 5), (12, "B-X", 1),
        (13, "Z-9", 1), (14, "D-4", 1), (15, "A-1", 1), (77, "C-3", 2),
    ], "invoice_id bigint, item_id string, quantity int")
    return accounts, invoices, skus, lines


def test_issue_date_reading(spark):
    rows = [(" 2021-3-4 ",), ("2021",), ("2021-7",), ("2021-13",), ("2023-02-30",),
            ("2021-05-09T05:14:00",), ("2021-05-09 junk",), ("+2021-01-01",), ("12345-01-01",),
            ("27/10/2018",), ("N/A",), ("",), (None,)]
    df = spark.createDataFrame(rows, "d string").select(
        parse_issue_date("d").alias("iso"), parse_day_first_date("d").alias("dmy"))
    got = [tuple(r) for r in df.collect()]
    assert [g[0] for g in got] == [
        dt.date(2021, 3, 4), dt.date(2021, 1, 1), dt.date(2021, 7, 1), None, None,
        dt.date(2021, 5, 9), dt.date(2021, 5, 9), None, None, None, None, None, None]
    assert got[9][1] == dt.date(2018, 10, 27)
    assert all(g[1] is None for i, g in enumerate(got) if i != 9)


def test_late_payment(tables):
    accounts, invoices, _, _ = tables
    rows = {r.account_id: r for r in receivables.late_payment(accounts, invoices, AS_OF).collect()}
    assert sorted(rows) == [1, 2, 3, 5]
    assert (rows[1].total_late_invoices, rows[1].total_days_since_issue) == (1, 61)
    assert (rows[2].total_late_invoices, rows[2].total_days_since_issue) == (1, 85)
    assert (rows[3].total_late_invoices, rows[3].total_days_since_issue) == (0, None)
    assert (rows[5].total_late_invoices, rows[5].total_days_since_issue) == (0, 0)
    assert rows[1].company_address == "1 Main St Salem, OR"
    assert rows[2].company_address == "2 Oak Rd Unit 5 Dover"
    assert rows[3].company_address is None


def test_late_payment_columns_and_repeated_account(tables):
    accounts, invoices, _, _ = tables
    doubled = accounts.unionByName(accounts.where("account_id = 1"))
    report = receivables.late_payment(doubled, invoices, AS_OF)
    assert report.columns == ["account_id", "total_late_invoices", "total_days_since_issue",
                              "company_name", "contact_person", "contact_phone", "gender",
                              "joining_date", "company_address"]
    assert report.where("account_id = 1").count() == 2


def test_day_first_switch(tables):
    _, invoices, _, _ = tables
    aged = {r.invoice_id: r for r in receivables.aged_invoices(invoices, AS_OF, day_first=True).collect()}
    assert aged[14].is_late == 1
    assert aged[10].date_issued is None and aged[10].is_late == 0


def test_product_mix(tables):
    accounts, invoices, skus, lines = tables
    rows = {r.account_id: r for r in purchases.product_mix(lines, skus, invoices, accounts).collect()}
    assert {k: v.sku_types_purchased for k, v in rows.items()} == {
        1: "Bolt,Nut,Widget", 2: "Widget", 3: ""}
    assert rows[3].company_name == 'Bolt "EV", Inc'


def test_invoice_totals(tables):
    _, _, skus, lines = tables
    got = {r.invoice_id: r.total_cost for r in purchases.invoice_totals(lines, skus).collect()}
    assert got == {10: 23.25, 11: 1.0, 12: 2.25, 14: None, 15: 10.5, 77: 1.0}
    weighted = {r.invoice_id: r.total_cost for r in purchases.invoice_totals(lines, skus, True).collect()}
    assert weighted[10] == 10.5 * 3 + 10.5 + 2.25 * 2


def test_repeated_line_changes_totals_not_mix(tables):
    accounts, invoices, skus, lines = tables
    more = lines.unionByName(lines.where("invoice_id = 11"))
    before = {r.invoice_id: r.total_cost for r in purchases.invoice_totals(lines, skus).collect()}
    after = {r.invoice_id: r.total_cost for r in purchases.invoice_totals(more, skus).collect()}
    assert after[11] == 2 * before[11]
    mix = lambda ls: sorted(map(tuple, purchases.product_mix(ls, skus, invoices, accounts).collect()))
    assert mix(lines) == mix(more)


def test_late_counts_never_fall_as_date_advances(tables):
    accounts, invoices, _, _ = tables
    totals = []
    for day in (dt.date(2024, 1, 1), dt.date(2024, 3, 31), dt.date(2024, 6, 1)):
        report = receivables.late_payment(accounts, invoices, day)
        totals.append(report.agg(F.sum("total_late_invoices")).first()[0])
    assert totals == sorted(totals)


def test_repartitioning_changes_nothing(tables):
    accounts, invoices, skus, lines = tables
    a = sorted(map(tuple, purchases.product_mix(lines, skus, invoices, accounts).collect()))
    b = sorted(map(tuple, purchases.product_mix(lines.repartition(7), skus, invoices.repartition(3),
                                                accounts).collect()))
    assert a == b


def test_plans_have_no_python_udf_or_cartesian_product(tables):
    accounts, invoices, skus, lines = tables
    for df in (receivables.late_payment(accounts, invoices, AS_OF),
               purchases.product_mix(lines, skus, invoices, accounts),
               purchases.product_pairs(lines, skus, invoices, accounts)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_late_payment_plan_reads_no_lines_or_products(tables):
    accounts, invoices, skus, lines = tables
    report = receivables.late_payment(accounts, invoices, AS_OF)
    assert "item_id" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_building_reports_starts_no_job(spark, tables):
    accounts, invoices, skus, lines = tables
    sc = spark.sparkContext
    sc.setJobGroup("build-only", "building reports without running them")
    try:
        receivables.late_payment(accounts, invoices, AS_OF)
        purchases.product_mix(lines, skus, invoices, accounts)
        purchases.invoice_totals(lines, skus)
        receivables.late_payment_series(accounts, invoices)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert list(sc.statusTracker().getJobIdsForGroup("build-only")) == []
