"""Approximate and sampled views: distinct counts, quantiles, heavy hitters, samples, previews.

Sketches are mergeable aggregates (HyperLogLog++, Greenwald-Khanna), so they
combine partially on the map side and a hot key never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billflow.operators.purchases import _line_names, invoice_totals


def approx_distinct_products(lines: DataFrame, skus: DataFrame, invoices: DataFrame,
                             accounts: DataFrame, method: str = "exact",
                             rsd: float = 0.01) -> DataFrame:
    """Distinct product names per (account_id, company_name), exact or estimated.

    ``method="exact"`` (the default) counts distinct (account, name) pairs after
    a partial aggregation; it meets any error bound and costs one shuffle of
    distinct pairs. ``method="hll"`` uses HyperLogLog++ with relative standard
    deviation ``rsd``: constant memory per account, but Spark's dense registers
    can undercount small sets by a collision or two. Accounts whose names are
    all null are absent either way.
    """
    names = _line_names(lines, skus, invoices).where(F.col("item_name").isNotNull())
    if method == "exact":
        estimates = names.distinct().groupBy("account_id").agg(F.count("*").alias("approx_names"))
    elif method == "hll":
        estimates = names.groupBy("account_id").agg(
            F.approx_count_distinct("item_name", rsd).alias("approx_names"))
    else:
        raise ValueError(f"unknown method {method!r}; use 'exact' or 'hll'")
    accounts_once = accounts.select("account_id", "company_name").distinct()
    return estimates.join(accounts_once, "account_id").select(
        "account_id", "company_name", "approx_names")


def invoice_cost_quantiles(lines: DataFrame, skus: DataFrame,
                           qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of invoice cost totals; rank error at most n / accuracy."""
    totals = invoice_totals(lines, skus).where(F.col("total_cost").isNotNull())
    values = totals.agg(
        F.percentile_approx("total_cost", list(qs), accuracy).alias("v"))
    return values.select(
        F.posexplode("v").alias("i", "total_cost")
    ).select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
             "total_cost")


def heavy_hitter_skus(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Product ids holding at least ``share`` of all invoice lines, with their line counts.

    Counting per id is one partial aggregation whose state is bounded by the
    number of ids, so counts are exact and the hot product costs nothing extra;
    the threshold is compared against the total line count as a scalar subquery.
    """
    total = lines.select(F.count("*")).scalar()
    return (
        lines.where(F.col("item_id").isNotNull())
        .groupBy("item_id").agg(F.count("*").alias("est_lines"))
        .where(F.col("est_lines") >= total * F.lit(share))
    )


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    A row's number among its copies and its values decide, so the same rows
    come back however the input is split.
    """
    copy = F.row_number().over(Window.partitionBy(*df.columns).orderBy(F.lit(0)))
    # 53 bits of the hash, as a number from 0 to 1
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_copy", *df.columns), 11) / F.lit(2.0**53)
    return df.withColumn("_copy", copy).where(drawn < fraction).drop("_copy")


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order: a repeatable, lazy preview."""
    return df.orderBy(*order_by).limit(n)
