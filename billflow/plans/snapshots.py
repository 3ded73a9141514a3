"""Stored views of the reports: month-partitioned ageing and named tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.operators.receivables import aged_invoices
from billflow.sources.sinks import write_partitions


def aged_by_month(invoices: DataFrame, as_of: _dt.date, term_days: int = 30) -> DataFrame:
    """Aged invoices with issue_month ('yyyy-MM' of the parsed date, null without one)."""
    aged = aged_invoices(invoices, as_of, term_days)
    return aged.withColumn("issue_month", F.date_format("date_issued", "yyyy-MM"))


def write_aged_by_month(invoices: DataFrame, path: str, as_of: _dt.date, term_days: int = 30) -> None:
    """Store aged invoices partitioned by issue month, replacing only the months written.

    The number of files of a month follows its size (see ``write_partitions``).
    """
    write_partitions(aged_by_month(invoices, as_of, term_days), path, "issue_month")


def rows_per_month(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows per issue_month partition (the null month included)."""
    return spark.read.parquet(path).groupBy(
        F.col("issue_month").cast("string").alias("issue_month")).agg(F.count("*").alias("rows"))


def store_named_table(df: DataFrame, folder: str, name: str) -> None:
    """Store ``df`` as the catalog's table ``name``, with its files in ``folder``; replaces the table."""
    df.write.mode("overwrite").option("path", f"{folder.rstrip('/')}/{name}").saveAsTable(name)


def store_finance_invoices(invoices: DataFrame, folder: str) -> None:
    """Store finished invoice rows as the table ``finance.invoices``; replaces its content.

    Files hold ranges of issue dates, so a query for some dates skips the others.
    """
    invoices.sparkSession.sql("CREATE DATABASE IF NOT EXISTS finance")
    ranged = invoices.repartitionByRange("issue_date", "invoice_id").sortWithinPartitions("issue_date", "invoice_id")
    store_named_table(ranged, folder, "finance.invoices")


def write_extract_changes(differences: DataFrame, folder: str) -> DataFrame:
    """Store compared extracts: ``upserts`` holds added and changed rows whole, ``removed`` the other ids.

    Returns the stored differences without the rows themselves.
    """
    spark = differences.sparkSession
    differences.write.parquet(f"{folder}/differences")
    stored = spark.read.parquet(f"{folder}/differences")
    stored.where(F.col("change") != "removed").select("newer.*").write.parquet(f"{folder}/upserts")
    stored.where(F.col("change") == "removed").select("id").write.parquet(f"{folder}/removed")
    return stored.select("id", "change", "changed_columns")
