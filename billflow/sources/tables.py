"""The billing data model: table schemas, required columns and readers.

Four extract tables carry the reports (accounts, invoices, invoice lines and
products); two change feeds update invoices and accounts; raw CSV files land in
``inbound_files``. Tables are addressed by name inside a folder that holds one
Parquet dataset per table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCOUNTS = "accounts"
SKUS = "skus"
INVOICES = "invoices"
LINES = "invoice_line_items"
INVOICE_CHANGES = "invoice_changes"
PAYMENTS = "payments"
ACCOUNT_CHANGES = "account_changes"
INBOUND_FILES = "inbound_files"
INBOUND_RESENDS = "inbound_resends"

# Columns each billing table must carry, by table name.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "accounts": ["account_id", "company_name", "company_address", "contact_person",
                 "contact_phone", "gender", "joining_date"],
    "invoices": ["invoice_id", "account_id", "date_issued"],
    "invoice_line_items": ["invoice_id", "item_id", "quantity"],
    "skus": ["item_id", "item_name", "item_cost_price", "item_description", "item_retail_price"],
}

# Declared types of the known columns; every other column is text.
COLUMN_TYPES: dict[str, T.DataType] = {
    "account_id": T.LongType(),
    "invoice_id": T.LongType(),
    "item_id": T.StringType(),
    "quantity": T.IntegerType(),
    "item_cost_price": T.DoubleType(),
    "item_retail_price": T.DoubleType(),
}

# Stored columns of the seven billing tables, in order.
TABLE_COLUMNS: dict[str, list[str]] = {
    "accounts": ["account_id", "company_name", "company_address", "contact_person",
                 "contact_phone", "gender", "joining_date"],
    "skus": ["item_id", "item_name", "item_description", "item_cost_price", "item_retail_price"],
    "invoices": ["invoice_id", "account_id", "date_issued"],
    "invoice_line_items": ["invoice_id", "item_id", "quantity"],
    "invoice_changes": ["lsn", "op", "invoice_id", "account_id", "date_issued", "changed_at",
                        "received_at"],
    "account_changes": ["lsn", "op", "account_id", "company_name", "company_address",
                        "contact_person", "contact_phone", "gender", "joining_date", "changed_at",
                        "received_at"],
    "inbound_files": ["file_name", "table_name", "body", "landed_at"],
}

ACCOUNT_DETAILS = ["company_name", "company_address", "contact_person", "contact_phone",
                   "gender", "joining_date"]

# The seven tables of the billing model.
BILLING_TABLES = [ACCOUNTS, SKUS, INVOICES, LINES, INVOICE_CHANGES, ACCOUNT_CHANGES,
                  INBOUND_FILES]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A path a file stream can watch for a table stored as one file or a folder.

    The file stream source needs a directory or a glob; a one-character class
    turns a single stored file into a glob that matches only that file.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class BillingTables:
    """The four extract tables the reports read, passed by name."""

    accounts: DataFrame
    invoices: DataFrame
    invoice_line_items: DataFrame
    skus: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {ACCOUNTS: self.accounts, INVOICES: self.invoices,
                LINES: self.invoice_line_items, SKUS: self.skus}


def read_billing_tables(spark: SparkSession, folder: str) -> BillingTables:
    return BillingTables(
        accounts=read_table(spark, folder, ACCOUNTS),
        invoices=read_table(spark, folder, INVOICES),
        invoice_line_items=read_table(spark, folder, LINES),
        skus=read_table(spark, folder, SKUS),
    )
