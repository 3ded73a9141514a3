"""Search for benchmark items inside long documents, by containment of their word shingles.

An item is found in a document that holds at least ``containment`` of the
item's distinct shingles, however long the document is. Items are partitioned
by size, and the smallest hashes of an item's shingles are its MinHash sketch:
a partition takes so many of them that a document which lacks them all must
lack too many shingles to qualify, so the search loses no match. Documents
are scanned once. Two bitmaps of a fixed size tell the scan which shingles
may belong to an item's sketch or to an item at all, so a full bitmap costs
time, not results. What passes is joined with the sketches, and only pairs of a
document and an item found there are counted exactly.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.llm.words import id_and_text, lower_ascii, map_rows, run_hashes, word_hashes
from billflow.session import run_folder

#: Bits of each bitmap: 2 MB, whatever the number of items.
BITMAP_BITS = 1 << 24


def _shingled_items(items: DataFrame, length: int, containment: float, id_col: str, text_col: str) -> DataFrame:
    """(item_id, item_text, size, words, shingle, in_sketch) of each item.

    ``item_text`` is a hash that tells apart the texts of items that share an
    id, and ``words`` the length of the item's shingles: an item with fewer
    words than ``length`` is one shingle.
    """

    def sets(c: dict) -> dict:
        hashes = [word_hashes(t) for t in c["text"].to_pylist()]
        words = np.array([min(length, len(h)) for h in hashes])
        found = [np.unique(run_hashes(h, max(1, n))) for h, n in zip(hashes, words)]
        sizes = np.array([len(x) for x in found], np.int64)
        rank = np.concatenate([np.arange(n) for n in sizes])
        # sizes from 2**k to 2**(k+1)-1 share a partition and the sketch its largest size needs
        largest = np.array([(1 << int(n).bit_length()) - 1 for n in sizes])
        sketch = np.floor(largest * (1 - containment) + 1e-9) + 1
        names = np.array([xxhash.xxh3_64_intdigest(t or b"") for t in c["text"].to_pylist()], np.uint64)
        return {"item_id": np.repeat(np.array(c["id"].to_pylist(), np.int64), sizes),
                "item_text": np.repeat(names.view(np.int64), sizes),
                "size": np.repeat(sizes, sizes), "words": np.repeat(words, sizes), "shingle": np.concatenate(found).view(np.int64),
                "in_sketch": rank < np.repeat(sketch, sizes)}

    texts = id_and_text(items.withColumn(text_col, lower_ascii(text_col)), id_col, text_col)
    return map_rows(texts.dropDuplicates(["id", "text"]), sets,
                    "item_id long, item_text long, size long, words int, shingle long, in_sketch boolean")


def _bitmap(shingles: DataFrame) -> np.ndarray:
    """A bitmap of the shingles' low bits, put together on the executors by 64-bit word."""
    bit = F.col("shingle").bitwiseAND(BITMAP_BITS - 1)
    words = (shingles.select(F.shiftright(bit, 6).alias("word"), (bit % 64).cast("int").alias("bit")).distinct()
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")))
    table = words.toArrow()
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[table["word"].to_numpy()] = table["bits"].to_numpy()
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)


def contained_items(docs: DataFrame, items: DataFrame, length: int = 5, containment: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, n_shared, n_item, containment) of each item found in a document.

    Words are compared with A-Z in lower case. An item of fewer than ``length``
    words is found where all its words follow each other; one without words is
    never found. Rows without an id are left out; repeated rows count once. Items
    that share an id but not their text are searched one by one, and each one
    found has a row.
    """
    spark = docs.sparkSession
    stored = f"{run_folder(spark, 'benchmark_items')}/shingles"
    _shingled_items(items, length, containment, item_id_col, item_text_col).write.parquet(stored)
    shingled = spark.read.parquet(stored)
    maps = spark.sparkContext.broadcast(
        (_bitmap(shingled.where("in_sketch")), _bitmap(shingled)))
    lengths = [r.words for r in shingled.select("words").distinct().collect()]  # 1 to ``length``
    low = np.uint64(BITMAP_BITS - 1)

    def scan(c: dict) -> dict:
        sketch, every = maps.value
        ids, hits = [], []
        for doc_id, text in zip(c["id"].to_pylist(), c["text"].to_pylist()):
            words = word_hashes(text)
            runs = np.concatenate([words[:0], *[run_hashes(words, n) for n in lengths]])
            slots = (runs & low).astype(np.int64)
            if sketch[slots].any():
                found = np.unique(runs[every[slots]])
                ids.append(np.full(len(found), doc_id, np.int64))
                hits.append(found.view(np.int64))
        none = np.zeros(0, np.int64)
        return {"doc_id": np.concatenate(ids or [none]), "shingle": np.concatenate(hits or [none])}

    texts = id_and_text(docs.withColumn(text_col, lower_ascii(text_col)), id_col, text_col)
    hits = map_rows(texts, scan, "doc_id long, shingle long").distinct()
    pair = ["doc_id", "item_id", "item_text"]
    candidates = hits.join(shingled.where("in_sketch"), "shingle").select(pair).distinct()
    return (candidates.join(shingled, ["item_id", "item_text"]).join(hits, ["doc_id", "shingle"])
            .groupBy(pair).agg(F.count("*").alias("n_shared"), F.first("size").alias("n_item"))
            .where(F.col("n_shared") >= containment * F.col("n_item") - 1e-9)
            .select("doc_id", "item_id", "n_shared", "n_item",
                    (F.col("n_shared") / F.col("n_item")).alias("containment")))
