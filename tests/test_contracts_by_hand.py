"""Reports on hand-made rows whose results are plain to see."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from billflow import jobs
from billflow.functions import as_of_date
from billflow.operators import payments, purchases, receivables, sketches
from billflow.sources.sinks import write_partitions


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect() if columns else df.collect()), key=str)


def test_today_in_any_time_zone(spark):
    held = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("+10:00", "America/New_York", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert abs(as_of_date(spark) - dt.datetime.now(dt.timezone.utc).date()) <= dt.timedelta(1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", held)


def test_purchase_lines_become_a_table_again_and_again(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for _ in range(2):
        n = jobs.purchase_lines_table(spark, folder).count()
        assert spark.sql("SELECT count(*) FROM purchase_lines").first()[0] == n == jobs.purchase_lines(spark, folder).count()


def test_samples_do_not_depend_on_the_split(spark):
    df = spark.range(4000).select((F.col("id") % 1500).alias("a"), F.lit("x").alias("b"))
    picked = [rows(sketches.sample_rows(df.repartition(n), 0.1, 5)) for n in (1, 3, 16)]
    assert picked[0] == picked[1] == picked[2] and 300 < len(picked[0]) < 500


def test_invoices_without_account_keep_their_group(spark):
    aged = spark.createDataFrame([(None, 1, 40), (None, 0, 2), (7, 1, 50)], "account_id long, is_late int, days_since_issued int")
    assert rows(receivables.late_summary(aged)) == [(7, 1, 50), (None, 1, 42)]


def test_files_of_a_partition_follow_its_size(spark, scratch):
    df = spark.range(0, 3000, 1, 24).select("id", (F.col("id") % 3).alias("month"))
    write_partitions(df, f"{scratch}/p", "month")
    write_partitions(df.where("month = 1"), f"{scratch}/p", "month")
    back = spark.read.parquet(f"{scratch}/p")
    assert back.count() == 3000 and len(back.inputFiles()) == 3


@pytest.fixture()
def shop(spark):
    lines = spark.createDataFrame([(1, "p"), (1, "q"), (2, "p"), (2, "r"), (3, "r"), (4, "q"), (2, "r")], "invoice_id long, item_id string")
    skus = spark.createDataFrame([("p", "Pen"), ("q", "Quill"), ("r", None)], "item_id string, item_name string")
    invoices = spark.createDataFrame([(1, 7, "2023-05-01"), (2, 7, "2024-05-01"), (3, 7, "2024-05-02"), (4, 8, "2024-12-31"), (5, 8, "N/A")],
                                     "invoice_id long, account_id long, date_issued string")
    accounts = spark.createDataFrame([(7, "Seven"), (8, "Eight"), (8, "Eight")], "account_id long, company_name string")
    return lines, skus, invoices, accounts


def test_product_mix_changes(shop):
    years = [(dt.date(y, 1, 1), dt.date(y, 12, 31)) for y in (2023, 2024)]
    assert rows(purchases.product_mix_changes(*shop, *years)) == [(7, "Quill", "dropped"), (8, "Quill", "added")]
    assert rows(purchases.product_mix_changes(*shop, *years[::-1])) == [(7, "Quill", "added"), (8, "Quill", "dropped")]


def test_payments(spark, shop):
    day = dt.date
    paid = spark.createDataFrame(
        [(1, 1, day(2023, 5, 20), "cleared"), (2, 1, day(2023, 5, 20), "cleared"), (3, 2, day(2024, 6, 20), "cleared"),
         (3, 2, day(2024, 6, 20), "cleared"), (4, 3, None, "cleared"), (5, None, day(2024, 1, 1), "cleared"),
         (6, 99, day(2024, 1, 1), "cleared"), (7, 3, day(2024, 5, 3), "returned")],
        "payment_id long, invoice_id long, paid_on date, status string")
    assert rows(payments.unapplied_payments(paid, shop[2]), "payment_id", "reason") == [
        (2, "already_paid"), (4, "no_date"), (5, "null_invoice"), (6, "unknown_invoice")]
    assert rows(payments.payment_punctuality(shop[2], shop[3], paid, day(2024, 6, 30))) == [
        (7, "Seven", 1, 1, 1, 0, (19 + 50) / 2)]


@pytest.fixture()
def priced(spark, shop):
    """Invoices 1 and 2 cost 3.3 and 1.1, invoice 4 costs 2.2; the first two are paid."""
    skus = spark.createDataFrame([("p", "Pen", 1.1), ("q", "Quill", 2.2), ("r", None, None)],
                                 "item_id string, item_name string, item_cost_price double")
    paid = spark.createDataFrame(
        [(1, 1, dt.date(2023, 4, 20), "cleared"), (2, 1, dt.date(2023, 6, 1), "cleared"),
         (3, 2, dt.date(2024, 7, 2), "cleared"), (4, 4, dt.date(2024, 1, 1), "returned"), (5, 4, None, "cleared")],
        "payment_id long, invoice_id long, paid_on date, status string")
    return shop[2].union(shop[2]), shop[0], skus, paid


def test_balances_by_age(priced):
    got = rows(payments.account_balance_aging(*priced, dt.date(2024, 6, 30)))
    assert got == [(7, 0.0, 0.0, 1.1, 0.0, 0.0, 0.0, 1.1), (8, 2.2, 0.0, 0.0, 0.0, 0.0, 0.0, 2.2)]
    unpaid = payments.account_balance_aging(*priced[:3], priced[3].limit(0), dt.date(2024, 6, 30))
    assert rows(unpaid, "account_id", "total") == [(7, 4.4), (8, 2.2)]


def test_balances_roll_from_month_to_month(priced):
    month = dt.date
    assert rows(payments.receivables_roll_forward(*priced)) == sorted([
        (7, month(2023, 4, 1), 0.0, 0.0, 3.3, -3.3), (7, month(2023, 5, 1), -3.3, 3.3, 0.0, 0.0),
        (7, month(2024, 5, 1), 0.0, 1.1, 0.0, 1.1), (7, month(2024, 7, 1), 1.1, 0.0, 1.1, 0.0),
        (8, month(2024, 12, 1), 0.0, 2.2, 0.0, 2.2)], key=str)


def test_finance_rows_keep_every_invoice(priced, shop):
    invoices, lines, skus, paid = priced
    day = dt.date
    assert rows(payments.finance_invoices(invoices, shop[3].where("account_id = 7"), lines, skus, paid)) == [
        (1, 7, "Seven", day(2023, 5, 1), 2, 3.3, day(2023, 4, 20)), (2, 7, "Seven", day(2024, 5, 1), 3, 1.1, day(2024, 7, 2)),
        (3, 7, "Seven", day(2024, 5, 2), 1, None, None), (4, 8, None, day(2024, 12, 31), 1, 2.2, None),
        (5, 8, None, None, 0, None, None)]


def test_finance_table_is_replaced_by_each_load(spark, data_root):
    folder = f"{data_root}/odd"
    n = spark.read.parquet(f"{folder}/invoices.parquet").select("invoice_id").distinct().count()
    for _ in range(2):
        jobs.finance_invoice_load(spark, folder)
        assert spark.sql("SELECT count(*), count(DISTINCT invoice_id) FROM finance.invoices").first()[:] == (n, n)


def test_stored_changes_bring_the_older_extract_up_to_date(spark, data_root):
    folder = f"{data_root}/odd"
    older, newer = spark.read.parquet(f"{folder}/invoices.parquet"), jobs.apply_invoice_changes(spark, folder)
    found = jobs.extract_changes(spark, folder).where("table_name = 'invoices'")
    n = {r.change: r.n for r in found.groupBy("change").agg(F.count("*").alias("n")).collect()}
    assert newer.count() == older.select("invoice_id").distinct().count() + n.get("added", 0) - n.get("removed", 0)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_reports_from_feeds_equal_those_from_merged_tables(spark, data_root, name):
    folder = f"{data_root}/{name}"
    accounts, invoices = jobs.apply_account_changes(spark, folder), jobs.apply_invoice_changes(spark, folder)
    lines, skus = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("invoice_line_items", "skus"))
    late = receivables.late_payment(accounts, invoices, dt.date(2024, 12, 31))
    mix = {r.account_id: r.sku_types_purchased for r in purchases.product_mix(lines, skus, invoices, accounts).collect()}
    want = [(*r, mix.get(r[0])) for r in rows(late, "account_id", "company_name", "total_late_invoices", "total_days_since_issue")]
    assert rows(jobs.feed_driven_report_run(spark, folder)) == sorted(want, key=str) and want
