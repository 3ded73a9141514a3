"""Invoices matched with their payments as both arrive, in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billflow.streaming.common import write_version

COLUMNS = ["invoice_id", "account_id", "payment_id", "paid_on", "state"]
MATCHES = "invoice_id long, account_id long, payment_id long, paid_on date, state string"


def _cleared(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("status") == "cleared").select("payment_id", "invoice_id", "paid_on")


def match_stream(invoices: DataFrame, payments: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Append each cleared payment with its invoice to ``output`` once both have arrived.

    Repeated rows count once. A payment may come long before or after its
    invoice, so what has arrived is stored beside ``output``, and a batch looks
    up only its own invoice ids there. A match belongs to the batch that brings
    its second side; a batch that is run again writes the same rows in place of
    its own.
    """
    arrivals = invoices.select("invoice_id", "account_id").unionByName(
        _cleared(payments).where(F.col("invoice_id").isNotNull()), allowMissingColumns=True)
    arrived = f"{output.rstrip('/')}_arrived"

    def match(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, arrived, batch_id)
        seen = batch.sparkSession.read.parquet(arrived).where(F.col("version") <= batch_id)
        if batch_id > 0:
            own = seen.where(F.col("version") == batch_id).select("invoice_id").distinct()
            seen = seen.join(own, "invoice_id", "left_semi")
        is_bill = F.col("payment_id").isNull()
        bills = seen.where(is_bill).groupBy("invoice_id").agg(
            F.min("version").alias("billed"), F.max("account_id").alias("account_id"))
        paid = seen.where(~is_bill).groupBy("payment_id", "invoice_id").agg(
            F.min("version").alias("paid"), F.max("paid_on").alias("paid_on"))
        matches = bills.join(paid, "invoice_id").where(F.greatest("billed", "paid") == batch_id)
        write_version(matches.withColumn("state", F.lit("paid")).select(COLUMNS), output, batch_id)

    return (arrivals.writeStream.foreachBatch(match).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def matched_and_open(matches: DataFrame, invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """The matches so far, invoices without a payment ('unpaid'), and payments without an invoice ('unidentified')."""
    unpaid = (invoices.select("invoice_id", "account_id").dropDuplicates(["invoice_id"])
              .join(matches, "invoice_id", "left_anti").withColumn("state", F.lit("unpaid")))
    unidentified = (_cleared(payments).dropDuplicates(["payment_id"])
                    .join(matches, "payment_id", "left_anti").withColumn("state", F.lit("unidentified")))
    return (matches.select(COLUMNS).unionByName(unpaid, allowMissingColumns=True)
            .unionByName(unidentified, allowMissingColumns=True))
