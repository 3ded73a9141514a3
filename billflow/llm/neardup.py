"""Near-duplicate documents, by a Hamming join of MinHash signatures.

A document's set holds its distinct word shingles, and two documents are
linked when their sets are similar enough. Each distinct set gets a signature
of 64 MinHash cells of 16 bits. Linked sets differ in few cells; the allowed
number is chosen so that fewer than one link in 100,000 exceeds it even right
at the threshold.

The join that finds all signatures within that distance is exact. The cells
are split into chunks, one for every two allowed errors, so by the pigeonhole
principle two near signatures have a chunk with one error at most. Every chunk
is indexed once for each cell that may be wrong, with that cell left out:
near signatures share such a key.

No step forms all pairs of a key. A key ties its documents to the smallest one,
and the connected groups of these ties hold every possible link. Inside a
group, sets are dealt into blocks of bounded size by their own size (linked
sets have similar sizes), and blocks are compared pairwise on full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billflow.llm.words import id_and_text, lower_ascii, map_rows, mixed, shingles
from billflow.operators.clusters import connected_components
from billflow.session import run_folder

CELLS = 64
#: Shingles in one block of sets that are compared together: 8 MB of hashes.
BLOCK_SHINGLES = 1_000_000
_SEEDS = np.random.default_rng(20).integers(1, 1 << 32, (2, CELLS), np.uint32) | np.uint32(1)


def allowed_errors(similarity: float, chance: float = 1e-5) -> int:
    """Cells in which signatures of sets with this similarity differ at most, but for ``chance``."""
    p, more = 1 - similarity, 1.0
    for errors in range(CELLS + 1):
        more -= math.comb(CELLS, errors) * p**errors * (1 - p) ** (CELLS - errors)
        if more < chance:
            return errors
    return CELLS


def signature(found: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest hash of the set under each of CELLS hash functions."""
    low = (found ^ (found >> np.uint64(32))).astype(np.uint32)
    least = np.full(CELLS, 0xFFFFFFFF, np.uint32)
    for part in range(0, len(low), 1 << 14):
        some = low[part:part + (1 << 14)]
        for cell in range(CELLS):
            hashed = (some ^ _SEEDS[0, cell]) * _SEEDS[1, cell]
            least[cell] = min(least[cell], hashed.min())
    return (least ^ (least >> np.uint32(16))).astype(np.uint16)


def chunk_keys(signatures: np.ndarray, errors: int) -> np.ndarray:
    """Keys of each signature (a row), of which any two within ``errors`` cells share one at least."""
    n_chunks = max(1, (errors + 2) // 2)
    edges = np.linspace(0, CELLS, n_chunks + 1).round().astype(int)
    keys = []
    for start, end in zip(edges[:-1], edges[1:]):
        for left_out in range(start, end):
            key = np.full(len(signatures), left_out, np.uint64)
            for cell in range(start, end):
                if cell != left_out:
                    key = mixed(key, signatures[:, cell].astype(np.uint64))
            keys.append(key)
    return np.stack(keys, axis=1)


def _sketches(texts: DataFrame, length: int) -> DataFrame:
    def sketch(c: dict) -> dict:
        sizes, names, signatures = [], [], []
        for text in c["text"].to_pylist():
            found = shingles(text, length)
            sizes.append(len(found))
            names.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            signatures.append(signature(found).tobytes() if len(found) else None)
        return {"id": c["id"], "size": sizes, "set_name": names, "signature": signatures}

    return map_rows(texts, sketch, "id long, size long, set_name binary, signature binary")


def _ties(sets: DataFrame, errors: int, folder: str) -> DataFrame:
    """(src, dst): the smallest set of each key that several sets share, tied to the others."""

    def index(c: dict) -> dict:
        signatures = np.frombuffer(b"".join(c["signature"].to_pylist()), np.uint16).reshape(-1, CELLS)
        keys = chunk_keys(signatures, errors)
        return {"id": np.repeat(c["id"].to_numpy(), keys.shape[1]), "key": keys.reshape(-1).view(np.int64)}

    keys = map_rows(sets.select("id", "signature"), index, "id long, key long")
    keys.groupBy("key").agg(F.min("id").alias("src"), F.max("id").alias("last")) \
        .where(F.col("src") < F.col("last")).select("key", "src").write.parquet(f"{folder}/shared_keys")
    shared = sets.sparkSession.read.parquet(f"{folder}/shared_keys")
    return (keys.join(shared, "key").where(F.col("src") < F.col("id"))
            .select("src", F.col("id").alias("dst")).distinct())


def _units(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """(id, unit, side): each set in every pair of blocks in which it must be compared.

    A block holds sets of one group whose sizes share a power of two. Blocks
    of the same or of neighbouring powers meet, each pair of them once.
    """
    member = (sets.join(groups, sets.id == groups.node).select("id", "size", "component")
              .withColumn("power", F.floor(F.log2("size")).cast("int")))
    counts = (member.groupBy("component", "power").agg(F.sum("size").alias("shingles"))
              .withColumn("blocks", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int")))
    near = Window.partitionBy("component").orderBy("power").rangeBetween(-1, -1)
    after = Window.partitionBy("component").orderBy("power").rangeBetween(1, 1)
    counts = counts.select("component", "power", "blocks",
                           F.coalesce(F.max("blocks").over(near), F.lit(0)).alias("blocks_below"),
                           F.coalesce(F.max("blocks").over(after), F.lit(0)).alias("blocks_above"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")

    def pairs(power, first, second):
        return F.struct(power.alias("power"), first.alias("first"), second.alias("second"))

    own = F.expr("transform(sequence(0, blocks - 1), x -> struct(power, least(x, block) AS first, "
                 "greatest(x, block) AS second, 0 AS apart, int(x < block) AS side))")
    above = F.expr("transform(if(blocks_above > 0, sequence(0, blocks_above - 1), array()), x -> "
                   "struct(power, block AS first, int(x) AS second, 1 AS apart, 0 AS side))")
    below = F.expr("transform(if(blocks_below > 0, sequence(0, blocks_below - 1), array()), x -> "
                   "struct(power - 1 AS power, int(x) AS first, block AS second, 1 AS apart, 1 AS side))")
    return (member.join(counts, ["component", "power"]).withColumn("block", block)
            .select("id", F.explode(F.concat(own, above, below)).alias("u"), "component")
            .select("id", F.xxhash64("component", "u.power", "u.first", "u.second", "u.apart").alias("unit"),
                    F.when((F.col("u.apart") == 0) & (F.col("u.first") == F.col("u.second")), -1)
                    .otherwise(F.col("u.side")).alias("side")))


def linked(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of one unit, a spanning forest of them at most.

    Sets of side 0 are compared with those of side 1, those of side -1 with each other.
    """
    order = np.argsort(ids, kind="stable")
    ids, sides, sets = ids[order], sides[order], [sets[i] for i in order]
    sizes = np.array([len(x) for x in sets])
    flat, starts = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)[:-1]])
    names, flat = np.unique(flat, return_inverse=True)
    mark, group, links = np.zeros(len(names), np.int32), np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        own = flat[starts[i]:starts[i] + sizes[i]]
        mark[own] = 1
        shared = np.add.reduceat(mark[flat[starts[i + 1]:]], starts[i + 1:] - starts[i + 1])
        mark[own] = 0
        similar = 100 * shared >= percent * (sizes[i] + sizes[i + 1:] - shared)
        similar &= (sides[i] == -1) | (sides[i + 1:] != sides[i])
        for j in np.flatnonzero(similar) + i + 1:
            if group[i] != group[j]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def _links(units: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """(src, dst): confirmed links between sets, from all units in which sets meet."""

    def full_sets(c: dict) -> dict:
        return {"id": c["id"], "units": c["units"],
                "shingles": [shingles(t, length).tobytes() for t in c["text"].to_pylist()]}

    def compare(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, held = None, []

        def links() -> pa.RecordBatch:
            ids, sides, sets = zip(*held)
            found = linked(np.array(ids), np.array(sides), [np.frombuffer(x, np.uint64) for x in sets], percent)
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)],
                                              ["src", "dst"])

        for batch in source:
            for row_unit, *row in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if row_unit != unit:
                    if len(held) > 1:
                        yield links()
                    unit, held = row_unit, []
                held.append(row)
        if len(held) > 1:
            yield links()

    wanted = units.groupBy("id").agg(F.collect_list(F.struct("unit", "side")).alias("units"))
    with_sets = map_rows(texts.join(wanted, "id"), full_sets,
                         "id long, units array<struct<unit: long, side: int>>, shingles binary")
    dealt = (with_sets.select("id", "shingles", F.explode("units").alias("u"))
             .select("u.unit", "id", "u.side", "shingles")
             .repartition("unit").sortWithinPartitions("unit"))
    return dealt.mapInArrow(compare, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked, directly or through others, by similar sets of word shingles.

    Two documents are linked when ``100 * shared >= percent * united`` for
    their sets of distinct ``length``-word shingles, with A-Z in lower case;
    fewer words make one shingle. Returns one row per document: doc_id long,
    n_shingles long, component_id long (the smallest doc_id of its group) and
    kept boolean (whether it is that document). Null, empty and blank texts
    have no shingles and link with nothing; rows without an id are left out;
    of rows that repeat an id, one stands for all. ``percent`` must be 50 or
    more: only sets of which none is more than twice as large are compared.
    """
    if percent < 50:
        raise ValueError(f"percent must be 50 or more, not {percent}")
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")
    texts = id_and_text(docs.withColumn(text_col, lower_ascii(text_col)), id_col, text_col)
    _sketches(texts, length).write.parquet(f"{folder}/sketches")
    every = (spark.read.parquet(f"{folder}/sketches")
             .groupBy("id").agg(F.min(F.struct("size", "set_name", "signature")).alias("s")).select("id", "s.*"))
    every.where("size > 0").groupBy("set_name").agg(
        F.min("id").alias("id"), F.first("size").alias("size"), F.first("signature").alias("signature")) \
        .write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    groups = connected_components(_ties(sets, allowed_errors(percent / 100), folder))
    links = connected_components(_links(_units(sets, groups), texts, length, percent))
    component = F.coalesce("component", "first", "id")
    return (every.select("id", "size", "set_name")
            .join(sets.select("set_name", F.col("id").alias("first")), "set_name", "left")
            .join(links.withColumnRenamed("node", "first"), "first", "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))
