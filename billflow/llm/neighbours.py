"""Nearest neighbours by inner product, with cross-polytope hashing.

A table turns every vector with three fast Hadamard rotations and files it
under the signed axis that it then lies nearest to. A query looks into the
buckets of its ``probes`` nearest axes in each table. Vectors of like norm are
filed together, and a query looks through every such band, since a longer
vector may win by its norm. What the buckets hold is compared exactly. A query
whose buckets hold too few vectors is compared with all of them.

A bucket may hold a large share of all vectors, such as copies of one. It is
therefore dealt into blocks of bounded size, of vectors as of queries, and each
pair of blocks passes on its best vectors for each query only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billflow.llm.words import map_rows
from billflow.session import run_folder

#: Vectors, or queries, in one block of a bucket.
BLOCK = 4096


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Vectors after the table's pseudo-random rotation, padded to a power of two."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    for signs in np.random.default_rng([7, table]).choice([-1.0, 1.0], (3, size)):
        out *= signs
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def axes(vectors: np.ndarray, table: int, n: int) -> np.ndarray:
    """The ``n`` signed axes nearest to each rotated vector, nearest first."""
    turned = rotated(vectors, table)
    both = np.hstack([turned, -turned])
    n = min(n, both.shape[1])
    near = np.argpartition(-both, n - 1, axis=1)[:, :n]
    return np.take_along_axis(near, np.argsort(-np.take_along_axis(both, near, 1), axis=1), 1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products in double precision, summed in order, so that equal vectors give equal sums."""
    out = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        out += np.multiply.outer(x, y)
    return out


def _filed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """Each (id, vector, band) in its ``probes`` nearest buckets of each table: ``size``, ``band`` and ``place``."""

    def file(c: dict) -> dict:
        ids, bands, raw = c["id"].to_numpy(), c["band"].to_numpy(), c["vector"]
        sizes = np.diff(np.asarray(raw.offsets))
        out: dict = {"id": [], "vector": [], "size": [], "band": [], "place": []}
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            matrix = raw.take(pa.array(own)).flatten().to_numpy().reshape(-1, size)
            data = [row.tobytes() for row in matrix]
            for table in range(tables):
                near = axes(matrix, table, probes)
                out["id"].append(np.repeat(ids[own], near.shape[1]))
                out["band"].append(np.repeat(bands[own], near.shape[1]))
                out["vector"] += [d for d in data for _ in range(near.shape[1])]
                out["place"].append((table * 2 * (1 << int(size).bit_length()) + near).reshape(-1))
                out["size"].append(np.full(near.size, size))
        return {k: v if k == "vector" else np.concatenate(v) for k, v in out.items()}

    return map_rows(vectors, file, "id long, vector binary, size int, band int, place long")


def _top(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of the vectors found for each query, with their ``rank``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def _compared(filed: DataFrame, asked: DataFrame, bucket: list[str], k: int, few_buckets: bool = False) -> DataFrame:
    """The ``k`` best vectors for each query among those ``filed`` in a bucket in which it is ``asked``."""

    def blocks(frame: DataFrame, name: str) -> DataFrame:
        return frame.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    counts = blocks(filed, "blocks").join(blocks(asked, "query_blocks"), bucket)
    if few_buckets:  # their counts go to the vectors, which would else meet in as few tasks
        counts = F.broadcast(counts)

    def dealt(frame: DataFrame, own: str, others: str, is_query: bool) -> DataFrame:
        """Rows of a bucket's block for each block of the other kind."""
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.col(others) - 1))
        rows = frame.join(counts, bucket).select(*bucket, "id", "vector", mine.alias("mine"), other.alias("other"))
        pair = ("mine", "other") if is_query else ("other", "mine")
        return rows.select(F.xxhash64(*bucket, *pair).alias("unit"), F.lit(is_query).alias("is_query"), "id", "vector")

    units = (dealt(asked, "query_blocks", "blocks", True).unionByName(dealt(filed, "blocks", "query_blocks", False))
             .repartition("unit").sortWithinPartitions("unit"))

    def best(rows: list) -> pa.RecordBatch | None:
        sides = [sorted((i, v) for q, i, v in rows if q == side) for side in (True, False)]
        if not all(sides):
            return None
        (query_ids, query), (ids, held) = [
            (np.array([i for i, _ in s]), np.array([np.frombuffer(v) for _, v in s])) for s in sides]
        ids, starts = np.unique(ids, return_index=True)
        found: tuple[list, list, list] = ([], [], [])
        for start in range(0, len(query), 256):
            # of rows that repeat an id, the best counts
            scores = np.maximum.reduceat(inner_products(query[start:start + 256], held), starts, axis=1)
            for query_id, row in zip(query_ids[start:], scores):
                row[ids == query_id] = -np.inf
                if len(row) > k:  # all that tie with the k-th stay until ids decide
                    keep = np.flatnonzero(row >= np.partition(row, -k)[-k])
                else:
                    keep = np.arange(len(row))
                keep = keep[np.lexsort((ids[keep], -row[keep]))][:k]
                keep = keep[row[keep] > -np.inf]
                found[0].append(np.full(len(keep), query_id))
                found[1].append(ids[keep])
                found[2].append(row[keep])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in found], ["query_id", "vec_id", "score"])

    def compare(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, held = None, []
        for batch in source:
            for row_unit, *row in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if row_unit != unit:
                    if (made := best(held)) is not None:
                        yield made
                    unit, held = row_unit, []
                held.append(row)
        if (made := best(held)) is not None:
            yield made

    return _top(units.mapInArrow(compare, "query_id long, vec_id long, score double"), k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 12, probes: int = 8,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors found with the largest inner product for each query, itself excepted.

    A query gets fewer only where there are no more. ``vectors`` and ``queries`` share their columns. Returns (query_id long,
    rank int from 1, vec_id long, score double); ties go to the smaller id.
    Rows without an id, and vectors that are null, empty, zero or hold a null
    or non-finite number, take no part; only vectors of one length are compared.
    """

    def valid(frame: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return (frame.where(F.col(id_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
                .select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")))

    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    members = valid(vectors).withColumn("band", F.round(F.log2(norm)).cast("int"))
    bands = members.select("band").distinct()  # powers of two of a double: 2,100 at most
    filed = _filed(members, tables, 1)
    asked = _filed(valid(queries).withColumn("band", F.lit(0)), tables, probes).drop("band").join(F.broadcast(bands))
    stored = f"{run_folder(vectors.sparkSession, 'neighbours')}/in_buckets"
    _compared(filed, asked, ["size", "band", "place"], k).write.parquet(stored)
    found = vectors.sparkSession.read.parquet(stored)
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = valid(queries).join(enough, "id", "left_anti").withColumn("band", F.lit(0))
    rest = _compared(_filed(members, 1, 1), _filed(short, 1, 1), ["size"], k, few_buckets=True)
    return _top(found.unionByName(rest), k).select("query_id", "rank", "vec_id", "score")
