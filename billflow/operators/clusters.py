"""Shared-contact clusters: accounts linked through a phone number or postal address.

Two accounts are linked when their phone keys or address keys are equal, and a
cluster is a connected group of the link graph. Links are never expanded to
all pairs of a key's accounts: each key contributes a star from its smallest
account to the others, which keeps the graph linear in the number of accounts
even when one key is shared by a large share of them.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a grouping and a join, the number of rounds grows with the log
of the component size rather than with the length of the longest chain, and
every round is checkpointed to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.functions import address_key, phone_key
from billflow.session import shared_folder


def contact_links(accounts: DataFrame) -> DataFrame:
    """Undirected links (src < dst) from each shared key's smallest account to the others."""
    keyed = accounts.select(
        "account_id", phone_key("contact_phone").alias("phone"),
        address_key("company_address").alias("address"),
    ).dropDuplicates(["account_id"])
    edges = None
    for key in ("phone", "address"):
        members = keyed.where(F.col(key).isNotNull()).select("account_id", key)
        roots = members.groupBy(key).agg(F.min("account_id").alias("root"))
        star = (members.join(roots, key)
                .where(F.col("account_id") != F.col("root"))
                .select(F.col("root").alias("src"), F.col("account_id").alias("dst")))
        edges = star if edges is None else edges.unionByName(star)
    return edges.distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _normalized(pairs: DataFrame) -> DataFrame:
    """Pairs as undirected edges (src < dst), without self-loops or repeats."""
    return (pairs.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    directed = _both_ways(edges)
    smallest = directed.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    larger = directed.where(F.col("dst") > F.col("src")).join(smallest, "src")
    return _normalized(larger.select(F.col("dst").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    directed = _both_ways(edges)
    smaller = directed.where(F.col("dst") < F.col("src"))
    smallest = smaller.groupBy("src").agg(F.min("dst").alias("m"))
    joined = smaller.join(smallest, "src")
    to_min = joined.select(F.col("dst").alias("a"), F.col("m").alias("b"))
    self_to_min = smallest.select(F.col("src").alias("a"), F.col("m").alias("b"))
    return _normalized(to_min.unionByName(self_to_min))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected edge list (src, dst).

    The component id is the smallest node of the component. Rounds repeat until
    the edge set stops changing; each round's edges are checkpointed to the
    shared checkpoint folder so lineage stays short and a lost executor only
    recomputes one round.
    """
    shared_folder(edges.sparkSession)
    current = edges.select("src", "dst").distinct().checkpoint()
    changed = True
    while changed:
        following = _small_star(_large_star(current)).checkpoint()
        # both have distinct rows, so an edge that stays occurs twice
        both = current.unionByName(following).groupBy("src", "dst").agg(F.count("*").alias("n"))
        changed = not both.where("n = 1").isEmpty()
        current = following
    directed = _both_ways(current)
    return directed.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("component")) \
        .select(F.col("src").alias("node"), "component")


def shared_contact_clusters(accounts: DataFrame) -> DataFrame:
    """Accounts in clusters of two or more: account_id, cluster_id (smallest id), cluster_size."""
    components = connected_components(contact_links(accounts))
    sizes = components.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("account_id"), F.col("component").alias("cluster_id"), "cluster_size")
