"""Files of token ids: documents in order of their ids, as compressed blocks.

Texts are dealt out by ranges of ids before they are encoded, so each task
writes one part of the sequence. A row holds the ids of some whole documents.
Rows are first kept as plain ids; when all ids are counted, they
are coded with one frequency table (see ``rans``). A folder holds ``blocks`` and
``frequencies`` as Parquet, so it may lie in any store that Spark reads, and
``plain``, which is not read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billflow.llm.rans import FrequencyTable, decode_block, encode_block
from billflow.llm.subwords import encoder
from billflow.llm.words import map_rows

#: A block ends with the document that brings it to so many ids.
BLOCK_IDS = 1 << 19
_PLACES = "part int, first_id long, before long, doc_ids binary, counts binary"


def _plain_blocks(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Blocks of ids, with their documents, how many ids of the same part precede them, and how often each id occurs."""
    texts = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
             .where(F.col("id").isNotNull())
             .repartitionByRange("id").sortWithinPartitions("id", "text")
             .withColumn("part", F.spark_partition_id()))

    def blocks(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, before, size, doc_ids, held = encoder(tokenizer_path).encode, 0, 0, [], []

        def block(part: int) -> pa.RecordBatch:
            counts = np.array([len(x) for x in held], np.int64)
            ids = np.concatenate(held).astype("<u4")
            times = np.bincount(ids)
            used = np.flatnonzero(times)
            values = (part, doc_ids[0], before, np.array(doc_ids, np.int64).tobytes(), counts.tobytes(), ids.tobytes(),
                      used.tobytes(), times[used].tobytes())
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, (pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 5))],
                ["part", "first_id", "before", "doc_ids", "counts", "ids", "used", "times"])

        for batch in source:
            part, numbers = batch["part"][0].as_py(), batch["id"].to_pylist()
            for k in range(0, batch.num_rows, 500):  # bounds the memory for ids
                for number, ids in zip(numbers[k:k + 500], encode(batch["text"][k:k + 500].to_pylist())):
                    doc_ids.append(number)
                    held.append(np.append(ids, np.uint32(end_id)))
                    size += len(held[-1])
                    if size >= BLOCK_IDS:
                        yield block(part)
                        before, size, doc_ids, held = before + size, 0, [], []
        if held:
            yield block(part)

    return texts.mapInArrow(blocks, f"{_PLACES}, ids binary, used binary, times binary")


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` to each, and write all ids to the new folder.

    Null texts count as empty; rows without an id are left out; rows that
    repeat an id are all written, side by side. The tokenizer file must lie at
    its path on every executor.
    """
    spark = docs.sparkSession
    _plain_blocks(docs, tokenizer_path, end_id, id_col, text_col) \
        .write.option("compression", "zstd").parquet(f"{folder}/plain")
    plain = spark.read.parquet(f"{folder}/plain")

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in source:
            for used, times in zip(batch["used"], batch["times"]):
                tokens = np.frombuffer(used.as_buffer(), np.int64)
                total = np.append(total, np.zeros(max(0, tokens[-1] + 1 - len(total)), np.int64))
                total[tokens] += np.frombuffer(times.as_buffer(), np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    plain.select("used", "times").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")) \
        .coalesce(1).write.parquet(f"{folder}/frequencies")
    table = spark.sparkContext.broadcast(_frequencies(spark, folder))

    def code(c: dict) -> dict:
        return {**{k: c[k] for k in ("part", "first_id", "before", "doc_ids", "counts")},
                "block": [encode_block(np.frombuffer(x.as_buffer(), "<u4"), table.value) for x in c["ids"]]}

    map_rows(plain.drop("used", "times"), code, f"{_PLACES}, block binary").sortWithinPartitions("part", "before") \
        .write.option("compression", "none").parquet(f"{folder}/blocks")


def _frequencies(spark: SparkSession, folder: str) -> FrequencyTable:
    """The shared table; it has a row for each id of the vocabulary at most."""
    rows = spark.read.parquet(f"{folder}/frequencies").toArrow()
    counts = np.zeros(max(rows["token"].to_pylist(), default=0) + 1, np.int64)
    counts[rows["token"].to_numpy()] = rows["n"].to_numpy()
    return FrequencyTable(counts)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id long, start long, ids binary): each document's ids as little-endian 32-bit
    integers, and how many ids of earlier documents precede them."""
    table = spark.sparkContext.broadcast(_frequencies(spark, folder))
    blocks = spark.read.parquet(f"{folder}/blocks")
    # one row for each part, so the running sum over all parts is small
    ends = map_rows(blocks.select("part", "first_id", "counts"), lambda c: {
        "part": c["part"], "first_id": c["first_id"],
        "n": [int(np.frombuffer(x.as_buffer(), np.int64).sum()) for x in c["counts"]]},
        "part int, first_id long, n long")
    parts = ends.groupBy("part").agg(F.min("first_id").alias("first_id"), F.sum("n").alias("n"))
    earlier = Window.orderBy("first_id", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))

    def documents(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for before, offset, doc_ids, counts, block in zip(*(batch[k] for k in (
                    "before", "offset", "doc_ids", "counts", "block"))):
                ids = decode_block(block.as_buffer(), table.value).astype("<u4")
                counts = np.frombuffer(counts.as_buffer(), np.int64)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(doc_ids.as_buffer(), np.int64)),
                     pa.array(before.as_py() + offset.as_py() + ends - counts),
                     pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, counts)], pa.binary())],
                    ["doc_id", "start", "ids"])

    return (blocks.join(F.broadcast(offsets), "part")
            .mapInArrow(documents, "doc_id long, start long, ids binary"))
