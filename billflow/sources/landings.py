"""Landed files loaded once each into the billing tables, and files that repeat earlier ones.

A load run parses the files that no run before has loaded and stores their
clean records by table, with the file, record number and landing time of each.
Bad records go to the run's quarantine. A run counts once its entry stands in
the ledger, a single small file written last: a run that stopped before that
left only files that nothing reads, and can be repeated.

Which records a table holds depends on landing times alone, so files may be
loaded one by one or together, in any order. Tables are read from the last run
that stored them whole and from those since then.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from billflow.sources.inbound import KEY_COLUMN, bind_columns, classify_records, field, validate_files
from billflow.sources.tables import LINES, REQUIRED_COLUMNS
from billflow.streaming.common import read_versions, write_version

ORIGIN = ["landed_at", "file_name", "record_no"]


def fingerprint() -> Column:
    """A 256-bit digest of a record's required columns by name; null equals empty text.

    Column order, extra columns, quoting and line ends of the file don't
    matter; case and white space in values do.
    """

    def digest(columns: list[str]) -> Column:
        values = [F.coalesce(field(c), F.lit("")) for c in columns]
        return F.sha2(F.concat(*[x for v in values for x in (F.length(v), F.lit(":"), v)]), 256)

    return F.coalesce(*[F.when(F.col("table_name") == table, digest(columns)) for table, columns in REQUIRED_COLUMNS.items()])


def duplicate_files(files: DataFrame) -> DataFrame:
    """Files of which a file of the same table that landed earlier also holds a record.

    Columns: file_name, table_name, landed_at, records, repeated_records (those
    in an earlier file) and earlier_files (how many share a record with it).
    Files without a required column, and records whose number of fields differs
    from the header's, are left out.
    """
    records = (validate_files(files).where(F.col("status") != "rejected")
               .select("file_name", "table_name", "landed_at", "header", F.explode("data").alias("fields"))
               .where(F.size("fields") == F.size("header")))
    counted = records.groupBy("table_name", "file_name", "landed_at", fingerprint().alias("record")).agg(F.count("*").alias("n"))
    holder = F.struct("landed_at", "file_name", "n")
    shared = (counted.groupBy("table_name", "record").agg(F.sort_array(F.collect_list(holder)).alias("holders"))
              .where(F.size("holders") > 1))
    repeated = (shared.select(F.col("holders")[0]["landed_at"].alias("first"), F.inline("holders"))
                .where(F.col("landed_at") > F.col("first"))
                .groupBy("file_name").agg(F.sum("n").alias("repeated_records")))
    # most records of a file are shared by the same files, so each set of files is looked at once
    sets = shared.select(F.transform("holders", lambda h: F.struct(h["landed_at"], h["file_name"])).alias("files")).distinct()
    earlier = (sets.select(F.explode("files").alias("file"), "files")
               .select(F.col("file")["file_name"].alias("file_name"), F.explode(F.filter(
                   "files", lambda other: other["landed_at"] < F.col("file")["landed_at"])["file_name"]).alias("other"))
               .distinct().groupBy("file_name").agg(F.count("*").alias("earlier_files")))
    totals = counted.groupBy("file_name", "table_name", "landed_at").agg(F.sum("n").alias("records"))
    return totals.join(repeated, "file_name").join(earlier, "file_name").select(
        "file_name", "table_name", "landed_at", "records", "repeated_records", "earlier_files")


def _held(records: DataFrame, table: str) -> DataFrame:
    """The records that a table holds of those given: the latest of each key, or the first landing of each line."""
    if table == LINES:
        first = records.groupBy("fingerprint").agg(F.min("landed_at").alias("first"))
        return records.join(first, "fingerprint").where(F.col("landed_at") == F.col("first")).select(records.columns)
    latest = F.max_by(F.struct(*records.columns), F.struct(*ORIGIN))
    return records.groupBy(KEY_COLUMN[table]).agg(latest.alias("latest")).select("latest.*")


def _runs(spark: SparkSession, root: str) -> list[Row]:
    """The runs to read, oldest first: the last one that stored the tables whole, and those since then."""
    ledger = read_versions(spark, f"{root}/ledger")
    runs = [] if ledger is None else sorted(ledger.collect(), key=lambda r: r.number)
    return runs[max((n for n, r in enumerate(runs) if r.whole), default=0):]


def _stored(spark: SparkSession, runs: list[Row], name: str) -> DataFrame:
    return spark.read.parquet(*[f"{r.folder}/{name}" for r in runs])


def load_new_files(files: DataFrame, root: str, whole_after: int = 20) -> bool:
    """Load those of ``files`` that no run before has loaded; False if there are none.

    Every ``whole_after`` runs the tables are stored whole again, so that reads
    stay short. Only one run may be under way at a time.
    """
    spark, runs = files.sparkSession, _runs(files.sparkSession, root)
    new = files.join(_stored(spark, runs, "files"), "file_name", "left_anti") if runs else files
    if new.isEmpty():
        return False
    folder, whole = f"{root}/runs/{uuid.uuid4().hex}", not runs or len(runs) > whole_after
    earlier = runs if whole else []
    records = classify_records(new).withColumn("fingerprint", fingerprint()).persist()
    try:
        records.where(F.col("reason").isNotNull()).select(
            "file_name", "table_name", "record_no", "reason", "fields").write.parquet(f"{folder}/quarantine")
        for table, columns in REQUIRED_COLUMNS.items():
            rows = bind_columns(records.where((F.col("table_name") == table) & F.col("reason").isNull()), columns,
                                [*ORIGIN, "fingerprint"])
            if earlier:
                rows = rows.unionByName(_stored(spark, earlier, table))
            _held(rows, table).write.parquet(f"{folder}/{table}")
    finally:
        records.unpersist()
    names = new.select("file_name")
    (names.unionByName(_stored(spark, earlier, "files")) if earlier else names).write.parquet(f"{folder}/files")
    number = runs[-1].number + 1 if runs else 0
    entry = spark.createDataFrame([(number, folder, whole)], "number long, folder string, whole boolean").coalesce(1)
    write_version(entry, f"{root}/ledger", number)
    return True


def loaded_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The records that ``table`` holds after all runs, with their origin; at least one run must have ended."""
    return _held(_stored(spark, _runs(spark, root), table), table).drop("fingerprint")


def loaded_records(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, key, file_name, record_no) of every record that a table holds."""
    parts = [loaded_table(spark, root, table).select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key"),
                                                     "file_name", "record_no") for table, key in KEY_COLUMN.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
