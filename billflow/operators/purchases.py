"""Purchases: invoice lines joined to products, invoices and accounts.

All joins are inner equi-joins on exactly equal keys (case and white space
matter); null or unmatched keys drop the line. Lines are the largest table and
one product (and one account) may hold a large share of them, so:

* the product catalogue is copied to every task, so lines aren't moved by
  product and a popular one needs no task of its own;
* names are reduced to distinct (account, name) pairs with a partial
  aggregation before accounts are joined, so a hot account reaches the account
  join as at most one row per product name.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billflow.functions import parse_issue_date
from billflow.session import run_folder

# Exact type for one unit price (at most 9 decimals); sums widen it by 10 digits.
PRICE_DECIMAL = "decimal(20,9)"


def catalogue(skus: DataFrame) -> DataFrame:
    """``skus`` for a join with lines: copied to every task, so it must fit in the memory of one."""
    return F.broadcast(skus)


def enrich_lines(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Each invoice line with its product's details (inner join on item_id)."""
    return lines.join(skus, "item_id", "inner")


def _line_names(lines: DataFrame, skus: DataFrame, invoices: DataFrame) -> DataFrame:
    """(account_id, item_name) of every line that joins a product and an invoice."""
    named = (
        lines.where(F.col("invoice_id").isNotNull() & F.col("item_id").isNotNull())
        .select("invoice_id", "item_id")
        .join(catalogue(skus.select("item_id", "item_name")), "item_id")
    )
    billed = invoices.where(F.col("account_id").isNotNull()).select("invoice_id", "account_id")
    return named.join(billed, "invoice_id").select("account_id", "item_name")


def _account_names(accounts: DataFrame) -> DataFrame:
    return accounts.select("account_id", "company_name").distinct()


def purchase_lines(lines: DataFrame, skus: DataFrame, invoices: DataFrame,
                   accounts: DataFrame) -> DataFrame:
    """Each invoice line with its product, invoice and account; repeats multiply.

    Invoices get their accounts before lines join them, and products come last,
    so that lines are moved once, with their own columns only.
    """
    billed = invoices.select("invoice_id", "account_id", "date_issued").join(
        accounts.select("account_id", "company_name"), "account_id")
    return (
        lines.select("invoice_id", "item_id", "quantity")
        .where(F.col("invoice_id").isNotNull() & F.col("item_id").isNotNull())
        .join(billed, "invoice_id")
        .join(catalogue(skus.select("item_id", "item_name", "item_cost_price", "item_retail_price")), "item_id")
        .select("invoice_id", "item_id", "quantity", "item_name", "item_cost_price",
                "item_retail_price", "account_id", "date_issued", "company_name")
    )


def account_product_names(lines: DataFrame, skus: DataFrame, invoices: DataFrame,
                          accounts: DataFrame) -> DataFrame:
    """One row per distinct (account_id, company_name, item_name) bought; names non-null."""
    pairs = _line_names(lines, skus, invoices).where(F.col("item_name").isNotNull()).distinct()
    return pairs.join(_account_names(accounts), "account_id").select(
        "account_id", "company_name", "item_name")


def product_name_sets(lines: DataFrame, skus: DataFrame, invoices: DataFrame,
                      accounts: DataFrame) -> DataFrame:
    """Per (account_id, company_name) with a joined line: the array of distinct names.

    ``collect_set`` aggregates partially on the map side, so a hot account's
    partial sets are bounded by the number of product names.
    """
    sets = _line_names(lines, skus, invoices).groupBy("account_id").agg(
        F.collect_set("item_name").alias("names"))
    return sets.join(_account_names(accounts), "account_id").select(
        "account_id", "company_name", F.array_sort("names").alias("sku_types"))


def product_mix(lines: DataFrame, skus: DataFrame, invoices: DataFrame,
                accounts: DataFrame) -> DataFrame:
    """Per account, its distinct product names sorted by code point and joined with ','.

    Accounts whose joined lines all have null names get ''. Accounts with no
    joined line are absent.
    """
    return product_name_sets(lines, skus, invoices, accounts).select(
        "account_id", "company_name", F.array_join("sku_types", ",").alias("sku_types_purchased"))


def invoice_totals_exact(lines: DataFrame, skus: DataFrame, weighted: bool = False) -> DataFrame:
    """Per invoice_id with a matched line, the exact decimal sum of its line costs.

    Each line row counts once and quantity is ignored unless ``weighted``, in
    which case each line contributes cost times quantity (credits negative).
    Invoices are not consulted, so unknown and null invoice ids form their own
    rows. Lines are moved before they are summed: a task that reads many lines
    would otherwise hold the sums of nearly as many invoices.
    """
    cost = F.col("item_cost_price").cast(PRICE_DECIMAL)
    amount = cost * F.col("quantity").cast("decimal(10,0)") if weighted else cost
    return (
        lines.where(F.col("item_id").isNotNull())
        .select("invoice_id", "item_id", *(["quantity"] if weighted else []))
        .join(catalogue(skus.select("item_id", "item_cost_price")), "item_id")
        .select("invoice_id", amount.alias("amount"))
        .repartition("invoice_id")
        .groupBy("invoice_id")
        .agg(F.sum("amount").alias("total_cost"))
    )


def invoice_totals(lines: DataFrame, skus: DataFrame, weighted: bool = False) -> DataFrame:
    """Per invoice_id, the summed unit cost of its matched lines, as double.

    The sum is exact in decimal and only then given as double, so the result
    does not depend on row order.
    """
    exact = invoice_totals_exact(lines, skus, weighted)
    return exact.select("invoice_id", F.col("total_cost").cast("double").alias("total_cost"))


def account_cost_totals(lines: DataFrame, skus: DataFrame, invoices: DataFrame,
                        accounts: DataFrame) -> DataFrame:
    """Per account with an invoice: distinct invoices and the summed invoice totals."""
    totals = invoice_totals_exact(lines, skus).where(F.col("invoice_id").isNotNull())
    per_invoice = (
        invoices.where(F.col("account_id").isNotNull())
        .select("invoice_id", "account_id").repartition("invoice_id").dropDuplicates(["invoice_id"])
        .join(totals, "invoice_id", "left")
    )
    per_account = per_invoice.groupBy("account_id").agg(
        F.count("*").alias("invoices"),
        F.sum("total_cost").cast("double").alias("total_cost"),
    )
    return per_account.join(
        accounts.select("account_id", "company_name").dropDuplicates(["account_id"]), "account_id"
    ).select("account_id", "company_name", "invoices", "total_cost")


def sku_popularity(lines: DataFrame, skus: DataFrame, invoices: DataFrame,
                   accounts: DataFrame) -> DataFrame:
    """Product names ranked by how many accounts buy them, with line and unit counts."""
    numbered, names = number_names(skus)
    joined = (
        lines.where(F.col("invoice_id").isNotNull() & F.col("item_id").isNotNull())
        .select("invoice_id", "item_id", "quantity")
        .join(catalogue(numbered), "item_id").drop("item_id")
        .join(invoices.where(F.col("account_id").isNotNull()).select("invoice_id", "account_id"),
              "invoice_id")
    )
    # Pre-aggregate per (account, name) so the account join sees one row per pair.
    pairs = joined.groupBy("account_id", "name_no").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"))
    per_account_rows = accounts.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count("*").alias("copies"))
    stats = (
        pairs.join(per_account_rows, "account_id")
        .groupBy("name_no")
        .agg(
            F.count("*").alias("accounts"),
            F.sum(F.col("lines") * F.col("copies")).cast("bigint").alias("lines"),
            F.coalesce(F.sum(F.col("units") * F.col("copies")), F.lit(0)).cast("bigint").alias("units"),
        )
    )
    # Dense rank needs one global order, but only over the distinct account
    # counts (at most the number of accounts), not over every product name.
    levels = stats.select("accounts").distinct()
    ranks = levels.select("accounts", F.dense_rank().over(
        Window.orderBy(F.col("accounts").desc())).cast("int").alias("rank"))
    return stats.join(ranks, "accounts").join(names, "name_no").select(
        "item_name", "accounts", "lines", "units", "rank")


def top_products_per_account(lines: DataFrame, skus: DataFrame, invoices: DataFrame,
                             accounts: DataFrame, k: int = 3) -> DataFrame:
    """Each account's k most often bought product names by joined line count."""
    named = (
        lines.where(F.col("invoice_id").isNotNull() & F.col("item_id").isNotNull())
        .select("invoice_id", "item_id")
        .join(catalogue(skus.where(F.col("item_name").isNotNull()).select("item_id", "item_name")), "item_id")
        .join(invoices.where(F.col("account_id").isNotNull()).select("invoice_id", "account_id"),
              "invoice_id")
    )
    pairs = named.groupBy("account_id", "item_name").agg(F.count("*").alias("n"))
    # Copies of an account multiply all its counts alike, so ranks come first: each
    # task passes on k names of an account at most, however many it bought.
    order = Window.partitionBy("account_id").orderBy(F.col("n").desc(), F.col("item_name").asc())
    top = pairs.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    copies = accounts.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count("*").alias("copies"))
    return top.join(copies, "account_id").select(
        "account_id", "rank", "item_name", (F.col("n") * F.col("copies")).cast("bigint").alias("lines"))


def number_names(skus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The catalogue with numbers for names, and the names: (item_id, name_no) and (name_no, item_name).

    Numbers start at 0 and follow the code-point order of the names. They take
    less room than names where many lines are moved or compared.
    """
    ordered = skus.where(F.col("item_name").isNotNull()).select("item_name").distinct().orderBy("item_name")
    names = ordered.rdd.zipWithIndex().map(lambda found: (found[1], found[0][0])).toDF("name_no int, item_name string")
    return skus.join(names, "item_name").select("item_id", "name_no"), names


def _baskets(lines: DataFrame, numbered: DataFrame, invoices: DataFrame, accounts: DataFrame) -> DataFrame:
    """The distinct (account_id, name_no) that known accounts bought.

    They are stored in the shared folder, as they are needed more than once and
    are much smaller than the lines.
    """
    bought = _line_names(lines, numbered.withColumnRenamed("name_no", "item_name"), invoices).distinct()
    known = bought.join(accounts.select("account_id").distinct(), "account_id", "left_semi")
    path = run_folder(lines.sparkSession, "baskets")
    known.withColumnRenamed("item_name", "name_no").write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def _held_together(baskets: DataFrame, block_size: int) -> DataFrame:
    """(a, b, accounts) for name numbers a < b: how many accounts hold both.

    Numbers are cut into blocks. For each two blocks a task counts all of its
    accounts in one table of ``block_size`` squared numbers, so neither its
    memory nor the rows it passes on grow with the number of accounts.
    """
    blocks = baskets.groupBy("account_id", F.floor(F.col("name_no") / block_size).cast("int").alias("block")).agg(
        F.collect_list((F.col("name_no") % block_size).cast("int")).alias("held"))
    left = blocks.select("account_id", F.col("block").alias("block_a"), F.col("held").alias("held_a"))
    right = blocks.select("account_id", F.col("block").alias("block_b"), F.col("held").alias("held_b"))
    both = (left.join(right, "account_id").where(F.col("block_a") <= F.col("block_b"))
            .select("block_a", "block_b", "held_a", "held_b").sortWithinPartitions("block_a", "block_b"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, at = np.zeros((block_size, block_size), "int32"), None
        cells = table.reshape(-1)

        def counted() -> Iterator[pa.RecordBatch]:
            for first in range(0, block_size, 64):  # few rows of the table at a time keep the output small
                a, b = np.nonzero(table[first:first + 64])
                n = table[first:first + 64][a, b].astype("int64")
                a, b = a + first + at[0] * block_size, b + at[1] * block_size
                kept = a < b
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a[kept].astype("int32")), pa.array(b[kept].astype("int32")), pa.array(n[kept])], ["a", "b", "n"])
            table[:] = 0

        for batch in batches:
            keys = zip(batch["block_a"].to_pylist(), batch["block_b"].to_pylist())
            for key, held_a, held_b in zip(keys, _arrays(batch["held_a"]), _arrays(batch["held_b"])):
                if at is not None and key != at:
                    yield from counted()
                at = key
                cells[(held_a.astype("int64")[:, None] * block_size + held_b).reshape(-1)] += 1
        if at is not None:
            yield from counted()

    return both.mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("accounts"))


def _arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The lists of an Arrow column as numpy arrays, without copying."""
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (values[i:j] for i, j in zip(ends[:-1], ends[1:]))


def product_pairs(lines: DataFrame, skus: DataFrame, invoices: DataFrame,
                  accounts: DataFrame, min_accounts: int = 2,
                  block_size: int = 2000) -> DataFrame:
    """Unordered pairs of product names bought by at least ``min_accounts`` accounts.

    Co-occurrence is counted over each account's distinct names (a basket), so
    the work grows with names per account, not with lines. Pairs are counted in
    place, by blocks of ``block_size`` names (see ``_held_together``), and never
    become rows of their own for each account.
    """
    numbered, names = number_names(skus)
    baskets = _baskets(lines, numbered, invoices, accounts)
    # a pair has at most as many accounts as its rarer name
    frequent = baskets.groupBy("name_no").count().where(F.col("count") >= min_accounts).select("name_no")
    pairs = _held_together(baskets.join(frequent, "name_no", "left_semi"), block_size)
    return (pairs.where(F.col("accounts") >= min_accounts)
            .join(names.select(F.col("name_no").alias("a"), F.col("item_name").alias("name_a")), "a")
            .join(names.select(F.col("name_no").alias("b"), F.col("item_name").alias("name_b")), "b")
            .select("name_a", "name_b", "accounts"))


def product_suggestions(lines: DataFrame, skus: DataFrame, invoices: DataFrame,
                        accounts: DataFrame, per_account: int = 5, block_size: int = 2000,
                        counts_per_task: int = 16_000_000) -> DataFrame:
    """The product names that each account lacks and accounts with a similar mix hold.

    A name scores, for every other account that holds it, the number of names
    which that account shares with this one. Summed over accounts this equals
    the times that the name is held together with each of the account's own
    names. So the counts of name pairs are enough, and accounts are never
    compared with each other. Equal scores rank by name. Returns account_id,
    position (from 1), item_name and score; names that score nothing are left out.

    Each task gets the counts of one block of names with all others, about
    ``counts_per_task`` numbers, then adds them up for one account after the
    other and passes on the block's best names only.
    """
    numbered, names = number_names(skus)
    baskets = _baskets(lines, numbered, invoices, accounts)
    size = names.count()
    width = max(1, min(size, counts_per_task // max(size, 1)))
    shares = 4 * baskets.sparkSession.sparkContext.defaultParallelism
    pairs = _held_together(baskets, block_size)
    counts = (pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "accounts"))
              .groupBy("a", F.floor(F.col("b") / width).cast("int").alias("block"))
              .agg(F.collect_list(F.struct("b", "accounts")).alias("found"))
              .select("block", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
                      F.lit(None).cast("long").alias("account_id"), F.col("a").alias("own"),
                      F.col("found.b").alias("held"), F.col("found.accounts").alias("accounts")))
    holders = baskets.groupBy("account_id").agg(F.collect_list("name_no").alias("held")).select(
        F.explode(F.sequence(F.lit(0), F.lit(max(size - 1, 0) // width))).alias("block"),
        F.pmod(F.xxhash64("account_id"), F.lit(shares)).cast("int").alias("share"),
        "account_id", F.lit(None).cast("int").alias("own"), "held", F.lit(None).cast("array<long>").alias("accounts"))
    # a share's counts come before its accounts
    dealt = counts.unionByName(holders).repartition("block", "share").sortWithinPartitions(
        "block", "share", F.asc_nulls_first("account_id"))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together, at = np.zeros((size, width), "int64"), None
        for batch in batches:
            rows = []
            keys = zip(batch["block"].to_pylist(), batch["share"].to_pylist())
            for key, account, own, held, n in zip(keys, batch["account_id"].to_pylist(), batch["own"].to_pylist(),
                                                  _arrays(batch["held"]), _arrays(batch["accounts"])):
                if key != at:
                    together[:], at = 0, key
                first = key[0] * width
                if account is None:
                    together[own, held - first] = n
                    continue
                score = sum(together[held[i:i + 500]].sum(axis=0) for i in range(0, len(held), 500))
                score[held[(held >= first) & (held < first + width)] - first] = 0
                least = max(1, np.partition(score, -per_account)[-per_account]) if width > per_account else 1
                found = np.flatnonzero(score >= least)
                for k in found[np.argsort(-score[found], kind="stable")][:per_account]:
                    rows.append((account, int(k) + first, int(score[k])))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64()))], ["account_id", "name_no", "score"])

    by_score = Window.partitionBy("account_id").orderBy(F.desc("score"), "name_no")
    return (dealt.mapInArrow(best, "account_id long, name_no int, score long")
            .withColumn("position", F.row_number().over(by_score))
            .where(F.col("position") <= per_account).join(names, "name_no")
            .select("account_id", "position", "item_name", "score"))


def invoice_line_summary(invoices: DataFrame, lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Per distinct invoice_id: lines, distinct products, units and unmatched lines."""
    known = skus.select("item_id", F.lit(True).alias("known"))  # ids are unique
    per_invoice = (
        lines.where(F.col("invoice_id").isNotNull())
        .select("invoice_id", "item_id", "quantity")
        .join(catalogue(known), "item_id", "left")
        .groupBy("invoice_id")
        .agg(
            F.count("*").alias("lines"),
            F.countDistinct("item_id").alias("distinct_items"),
            F.sum("quantity").alias("units"),
            F.count(F.when(F.col("known").isNull(), 1)).alias("unmatched_lines"),
        )
    )
    ids = invoices.select("invoice_id").distinct()
    return ids.join(per_invoice, "invoice_id", "left").select(
        "invoice_id",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("distinct_items", F.lit(0)).cast("bigint").alias("distinct_items"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("unmatched_lines", F.lit(0)).cast("bigint").alias("unmatched_lines"),
    )


def monthly_billing(invoices: DataFrame, lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Per (account_id, issue month): invoices, matched lines and their summed unit cost."""
    dated = (
        invoices.where(F.col("account_id").isNotNull())
        .select("invoice_id", "account_id",
                F.trunc(parse_issue_date("date_issued"), "month").alias("month"))
        .where(F.col("month").isNotNull())
        .dropDuplicates(["invoice_id"])
    )
    per_invoice = (
        lines.where(F.col("invoice_id").isNotNull() & F.col("item_id").isNotNull())
        .select("invoice_id", "item_id")
        .join(catalogue(skus.select("item_id", "item_cost_price")), "item_id")
        .groupBy("invoice_id")
        .agg(F.count("*").alias("lines"),
             F.sum(F.col("item_cost_price").cast(PRICE_DECIMAL)).alias("cost"))
    )
    return (
        dated.join(per_invoice, "invoice_id", "left")
        .groupBy("account_id", "month")
        .agg(
            F.count("*").alias("invoices"),
            F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.sum("cost"), F.lit(0)).cast("double").alias("cost"),
        )
    )


def product_mix_changes(lines: DataFrame, skus: DataFrame, invoices: DataFrame, accounts: DataFrame,
                        earlier: tuple[_dt.date, _dt.date], later: tuple[_dt.date, _dt.date]) -> DataFrame:
    """Product names that an account bought in one of two periods only.

    A period is its first and last day; undated invoices are in neither.
    ``change`` is 'added' for names of the later period, 'dropped' for names of
    the earlier one. Both periods come from one pass over the tables.
    """
    issued = parse_issue_date("date_issued")
    dated = invoices.where(F.col("account_id").isNotNull()).select(
        "invoice_id", "account_id", issued.between(*earlier).alias("was"), issued.between(*later).alias("now")
    ).where("was or now")
    named = (lines.select("invoice_id", "item_id")
             .join(catalogue(skus.where(F.col("item_name").isNotNull()).select("item_id", "item_name")), "item_id")
             .join(dated, "invoice_id"))
    mix = named.groupBy("account_id", "item_name").agg(F.max("was").alias("was"), F.max("now").alias("now"))
    return (mix.where(F.col("was") != F.col("now"))
            .join(accounts.select("account_id").distinct(), "account_id", "left_semi")
            .select("account_id", "item_name", F.when(F.col("now"), "added").otherwise("dropped").alias("change")))
