"""Report sinks: headered CSV, Parquet, partitioned and snapshot tables.

CSV is written so that it reads back unchanged: quotes are escaped by
doubling, leading and trailing spaces are kept, and values with commas or line
breaks are quoted. Only an empty string comes back as null, as CSV cannot tell
the two apart.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The most rows of one CSV file where a table is written as several.
ROWS_PER_FILE = 1_000_000

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Overwrite ``path`` with headered CSV; one part file unless ``single_file`` is off.

    A single file is produced by a final one-partition shuffle, so everything
    before it still runs in parallel and only the file write is serial. Several
    files get ``ROWS_PER_FILE`` rows at most, as CSV with line breaks inside
    values is read by one task a file.
    """
    out = df.repartition(1) if single_file else df
    (out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
     .option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE).csv(path))


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def read_csv_as(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with the given types."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def publish_report(df: DataFrame | None, out_dir: str, name: str,
                   single_file: bool = True) -> dict[str, str]:
    """Write a report as CSV under ``<out>/csv/<name>`` and Parquet under ``<out>/parquet/<name>``.

    Both replace earlier output. The report is persisted for the two writes so
    it is computed once. Publishing ``None`` raises before anything is written.
    """
    if df is None:
        raise ValueError(f"No report to publish as {name!r}")
    paths = {"csv": f"{out_dir.rstrip('/')}/csv/{name}",
             "parquet": f"{out_dir.rstrip('/')}/parquet/{name}"}
    df.persist()
    try:
        write_csv(df, paths["csv"], single_file)
        write_parquet(df, paths["parquet"])
    finally:
        df.unpersist()
    return paths


def read_published(spark: SparkSession, paths: dict[str, str], schema: T.StructType) -> DataFrame:
    """Both published formats read back with the report's types, tagged by format."""
    csv = read_csv_as(spark, paths["csv"], schema)
    parquet = spark.read.parquet(paths["parquet"])
    cols = [F.col(f.name).cast(f.dataType) for f in schema.fields]
    return (csv.select(F.lit("csv").alias("format"), *cols)
            .unionByName(parquet.select(F.lit("parquet").alias("format"), *cols)))


def write_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Write ``df`` partitioned by one column, replacing only the partitions it holds.

    Rows are rebalanced by that column first, so that a small partition gets one
    file and a large one is split by size among several tasks.
    """
    (df.hint("rebalance", partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by)
     .parquet(path))


def write_snapshot(df: DataFrame, path: str, snapshot_date: _dt.date) -> None:
    """Store ``df`` as the snapshot of ``snapshot_date``, replacing only that snapshot."""
    write_partitions(df.withColumn("snapshot_date", F.lit(snapshot_date)), path, "snapshot_date")


def read_snapshot_as_of(spark: SparkSession, path: str, as_of: _dt.date) -> DataFrame:
    """The stored snapshot with the greatest snapshot_date on or before ``as_of``.

    Empty before the first snapshot. The chosen date is a scalar subquery, so
    only that partition's files are scanned.
    """
    snaps = spark.read.parquet(path)
    chosen = snaps.where(F.col("snapshot_date") <= F.lit(as_of)).select(F.max("snapshot_date")).scalar()
    return snaps.where(F.col("snapshot_date") == chosen)
