"""CSV and Parquet sinks, the required-column check, and CSV loading by header name."""

import os

import pytest
from pyspark.sql import functions as F

from billflow import jobs
from billflow.sources import sinks


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    df = spark.createDataFrame([
        (1, 'say "hi", ok', "  padded  ", "two\nlines\r\nthree"),
        (2, "", None, ","),
    ], "id bigint, a string, b string, c string")
    paths = sinks.publish_report(df, scratch, "report")
    back = sinks.read_published(spark, paths, df.schema)
    csv = sorted(tuple(r)[1:] for r in back.where("format = 'csv'").collect())
    parquet = sorted(tuple(r)[1:] for r in back.where("format = 'parquet'").collect())
    assert parquet == [(1, 'say "hi", ok', "  padded  ", "two\nlines\r\nthree"), (2, "", None, ",")]
    assert csv == [(1, 'say "hi", ok', "  padded  ", "two\nlines\r\nthree"), (2, None, None, ",")]
    parts = [f for f in os.listdir(paths["csv"]) if f.startswith("part-")]
    assert len(parts) == 1


def test_publishing_twice_keeps_only_the_second(spark, scratch):
    sinks.publish_report(spark.range(5), scratch, "r")
    paths = sinks.publish_report(spark.range(2), scratch, "r")
    assert spark.read.parquet(paths["parquet"]).count() == 2
    assert spark.read.option("header", "true").csv(paths["csv"]).count() == 2


def test_publishing_nothing_fails_and_writes_nothing(scratch):
    with pytest.raises(ValueError):
        sinks.publish_report(None, scratch, "missing")
    assert not os.path.exists(os.path.join(scratch, "csv", "missing"))


def test_snapshots_replace_only_their_date(spark, scratch):
    import datetime as dt

    path = os.path.join(scratch, "snaps")
    sinks.write_snapshot(spark.range(3), path, dt.date(2024, 1, 31))
    sinks.write_snapshot(spark.range(5), path, dt.date(2024, 2, 29))
    sinks.write_snapshot(spark.range(4), path, dt.date(2024, 1, 31))
    assert sinks.read_snapshot_as_of(spark, path, dt.date(2024, 2, 15)).count() == 4
    assert sinks.read_snapshot_as_of(spark, path, dt.date(2024, 3, 1)).count() == 5
    assert sinks.read_snapshot_as_of(spark, path, dt.date(2023, 12, 1)).count() == 0


def test_partitioned_write_replaces_only_touched_months(spark, scratch):
    import datetime as dt

    from billflow.plans import snapshots

    path = os.path.join(scratch, "aged")
    first = spark.createDataFrame([(1, 1, "2024-01-05"), (2, 1, "2024-02-05"), (3, 1, None)],
                                  "invoice_id bigint, account_id bigint, date_issued string")
    snapshots.write_aged_by_month(first, path, dt.date(2024, 3, 1))
    second = spark.createDataFrame([(4, 1, "2024-02-07")], first.schema)
    snapshots.write_aged_by_month(second, path, dt.date(2024, 3, 1))
    counts = dict(snapshots.rows_per_month(spark, path).collect())
    assert counts == {"2024-01": 1, "2024-02": 1, None: 1}
    feb = spark.read.parquet(path).where(F.col("issue_month") == "2024-02").first()
    assert feb.invoice_id == 4


def test_column_jobs_keep_values_and_order(spark, scratch):
    spark.createDataFrame([(1, 7, " 2024-01-02"), (2, None, "N/A")], "invoice_id long, account_id long, date_issued string") \
        .write.parquet(f"{scratch}/invoices.parquet")
    spark.createDataFrame([(7, "Acme", "1 Main\nSt", "F")], "account_id long, company_name string, company_address string, gender string") \
        .write.parquet(f"{scratch}/accounts.parquet")
    derived = jobs.derive_column(spark, scratch)
    assert derived.columns == ["invoice_id", "account_id", "date_issued", "issued"]
    assert sorted((r[0], str(r[3])) for r in derived.collect()) == [(1, "2024-01-02"), (2, "None")]
    assert jobs.drop_column(spark, scratch).first().asDict() == {"account_id": 7, "company_name": "Acme", "gender": "F"}
    renamed = jobs.rename_column(spark, scratch)
    assert renamed.columns == ["invoice_id", "account_id", "raw_date_issued"]
    assert sorted(map(tuple, renamed.collect())) == [(1, 7, " 2024-01-02"), (2, None, "N/A")]


def test_large_tables_become_csv_files_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_FILE", 10)
    sinks.write_csv(spark.range(0, 35, 1, 1), f"{scratch}/numbers", single_file=False)
    files = [f for f in os.listdir(f"{scratch}/numbers") if f.startswith("part-")]
    assert len(files) == 4
    assert sinks.read_csv_as(spark, f"{scratch}/numbers", spark.range(0).schema).count() == 35


def test_reports_from_feeds_are_not_written_by_one_task(spark, data_root, monkeypatch):
    single = []
    write = sinks.write_csv
    monkeypatch.setattr(sinks, "write_csv", lambda df, path, single_file=True: (single.append(single_file), write(df, path, single_file)))
    jobs.feed_driven_report_run(spark, f"{data_root}/sf0.001")
    assert single == [False, False]
