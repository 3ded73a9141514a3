"""Contact clusters against union-find, and sketches against exact answers."""

import random

from pyspark.sql import functions as F
from billflow.operators import clusters, purchases, sketches

ACCOUNT_SCHEMA = ("account_id bigint, company_name string, company_address string, contact_person string, "
                  "contact_phone string, gender string, joining_date string")


def union_find(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for aid, phone, addr in rows:
        digits = "".join(ch for ch in (phone or "") if ch.isdigit())
        keys = []
        if len(digits) >= 7:
            keys.append(("p", digits))
        a = " ".join((addr or "").lower().split())
        if a:
            keys.append(("a", a))
        find(aid)
        for k in keys:
            if k in by_key:
                parent[find(aid)] = find(by_key[k])
            else:
                by_key[k] = aid
    groups = {}
    for aid in {r[0] for r in rows}:
        groups.setdefault(find(aid), []).append(aid)
    out = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_clusters_follow_long_chains(spark):
    # Made-up accounts: a chain where each account shares a phone with the next
    # and an address with the one after, plus a hub address and loners.
    rows = []
    for i in range(1, 41):
        phone = f"(02) 555-{i // 2:04d}" if i < 30 else f"x{i}"
        addr = f"{i // 3} Long Rd\r\nTown" if i < 35 else None
        rows.append((i, f"Co {i}", addr, "P", phone, "F", "1/1/2020"))
    rows += [(100 + i, "Hub", " 9  HUB st ", "P", None, "M", None) for i in range(25)]
    rows += [(200, "Solo", None, "P", "123", "M", None), (201, "Dup", "7 Same", "P", None, "F", None),
             (201, "Dup", "7 Same", "P", None, "F", None)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, ACCOUNT_SCHEMA)
    got = {r.account_id: (r.cluster_id, r.cluster_size) for r in clusters.shared_contact_clusters(df).collect()}
    want = union_find([(r[0], r[4], r[2]) for r in rows])
    assert got == want


def test_approx_distinct_and_quantiles_are_within_bounds(spark):
    rng = random.Random(7)
    skus = spark.createDataFrame([(f"S{i}", f"name{i % 300}", None, float(i % 97) + 0.25, 1.0)
                                  for i in range(600)],
                                 "item_id string, item_name string, item_description string, "
                                 "item_cost_price double, item_retail_price double")
    invoices = spark.createDataFrame([(i, i % 40, "2024-01-01") for i in range(2000)],
                                     "invoice_id bigint, account_id bigint, date_issued string")
    accounts = spark.createDataFrame([(a, f"Co{a}", None, None, None, None, None) for a in range(40)],
                                     ACCOUNT_SCHEMA)
    lines = spark.createDataFrame([(rng.randrange(2000), f"S{rng.randrange(600)}", 1) for _ in range(20000)],
                                  "invoice_id bigint, item_id string, quantity int")
    exact = dict(purchases.account_product_names(lines, skus, invoices, accounts)
                 .groupBy("account_id").count().collect())
    approx = {r.account_id: r.approx_names
              for r in sketches.approx_distinct_products(lines, skus, invoices, accounts).collect()}
    assert approx == exact
    hll = {r.account_id: r.approx_names for r in sketches.approx_distinct_products(
        lines, skus, invoices, accounts, method="hll").collect()}
    assert set(hll) == set(exact)
    assert all(abs(hll[a] - exact[a]) <= 0.15 * exact[a] for a in exact)
    totals = sorted(r.total_cost for r in purchases.invoice_totals(lines, skus).collect()
                    if r.total_cost is not None)
    n = len(totals)
    for r in sketches.invoice_cost_quantiles(lines, skus).collect():
        ranks = [i + 1 for i, v in enumerate(totals) if v == r.total_cost]
        assert any(abs(k - r.q * n) <= 0.01 * n for k in ranks)


def test_heavy_hitters_and_sample(spark):
    rows = [(i, "HOT" if i % 3 == 0 else f"I{i % 500}", 1) for i in range(9000)] + [(1, None, 1)] * 10
    lines = spark.createDataFrame(rows, "invoice_id bigint, item_id string, quantity int")
    hh = dict(sketches.heavy_hitter_skus(lines, 0.01).collect())
    assert hh == {"HOT": 3000}
    a = sorted(map(tuple, sketches.sample_rows(lines, 0.1, seed=5).collect()), key=str)
    b = sorted(map(tuple, sketches.sample_rows(lines, 0.1, seed=5).collect()), key=str)
    assert a == b and 900 - 4 * 28.5 <= len(a) <= 900 + 4 * 28.5
    first = sketches.preview(lines, ["invoice_id"], 20).collect()
    assert [r.invoice_id for r in first] == sorted(r[0] for r in rows)[:20]


def test_product_pairs_block_split_matches_brute_force(spark):
    rng = random.Random(11)
    skus = spark.createDataFrame([(f"S{i}", f"n{i}", None, 1.0, 2.0) for i in range(30)],
                                 "item_id string, item_name string, item_description string, "
                                 "item_cost_price double, item_retail_price double")
    invoices = spark.createDataFrame([(i, i % 6, "2024-01-01") for i in range(60)],
                                     "invoice_id bigint, account_id bigint, date_issued string")
    accounts = spark.createDataFrame([(a, f"Co{a}", None, None, None, None, None) for a in range(6)],
                                     ACCOUNT_SCHEMA)
    raw = [(rng.randrange(60), f"S{rng.randrange(30)}", 1) for _ in range(400)]
    lines = spark.createDataFrame(raw, "invoice_id bigint, item_id string, quantity int")
    baskets = {}
    for inv, item, _ in raw:
        baskets.setdefault(inv % 6, set()).add(f"n{item[1:]}")
    want = {}
    for names in baskets.values():
        for a in names:
            for b in names:
                if a < b:
                    want[(a, b)] = want.get((a, b), 0) + 1
    want = {k: v for k, v in want.items() if v >= 2}
    got = {(r.name_a, r.name_b): r.accounts
           for r in purchases.product_pairs(lines, skus, invoices, accounts, block_size=4).collect()}
    assert got == want


def test_suggestions_equal_brute_force_however_names_are_cut(spark):
    mixes = {a: {f"n{(a * k * k + k) % 23:02d}" for k in range(a % 9 + 1)} for a in range(40)}
    mixes[40] = {f"n{k:02d}" for k in range(23)}
    rows = [(a, a, name) for a, held in mixes.items() for name in held]
    lines = spark.createDataFrame([(i, n, 1) for i, _, n in rows], "invoice_id long, item_id string, quantity int")
    skus = spark.createDataFrame([(f"n{k:02d}", f"n{k:02d}") for k in range(23)], "item_id string, item_name string")
    invoices = spark.createDataFrame([(a, a) for a in mixes], "invoice_id long, account_id long")
    accounts = spark.createDataFrame([(a, "x") for a in mixes], "account_id long, company_name string")
    want = set()
    for a, own in mixes.items():
        scores = {n: sum(len(own & held) for b, held in mixes.items() if b != a and n in held)
                  for n in set().union(*mixes.values()) - own}
        ranked = sorted((-s, n) for n, s in scores.items() if s)[:5]
        want |= {(a, k, n, -s) for k, (s, n) in enumerate(ranked, 1)}
    for sizes in ({}, {"block_size": 4, "counts_per_task": 23 * 5}):
        got = purchases.product_suggestions(lines, skus, invoices, accounts, **sizes).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want


def test_pairs_are_counted_before_they_are_moved(spark):
    """100 accounts with the same 60 names: a task passes on each of the 1770 pairs once, not once an account."""
    baskets = spark.range(100).selectExpr("id account_id", "explode(sequence(0, 59)) name_no")
    pairs = purchases._held_together(baskets, 25)
    assert pairs.count() == 1770 and {r.accounts for r in pairs.select("accounts").distinct().collect()} == {100}


def _moves_lines_by_product(spark, report):
    """Whether a report's plan shuffles by item_id even where no table is small enough to be broadcast by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return "hashpartitioning(item_id" in report()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
