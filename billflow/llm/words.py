"""Words, runs of words and their hashes, for operators that compare texts.

A word is a run of bytes other than ASCII white space. Runs of words are
hashed by doubling: two runs that overlap or touch make the hash of the run
they cover together, so a run of n words costs about log2(n) vector steps.
Equal runs always have equal 64-bit hashes; different ones collide with a
chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct words that a Python worker remembers; about 60 MB at most.
REMEMBERED = 400_000
#: Rows that a function gets at a time, which bounds the memory for copies of their texts.
ROWS = 2_000


class Remembered(dict):
    """A bounded memory of ``make(key)``: it starts afresh when it is full."""

    def __init__(self, make: Callable, limit: int = REMEMBERED):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


_hashes = Remembered(xxhash.xxh3_64_intdigest)


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of every word of the text, in order."""
    words = (text or b"").split()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of each ordered pair of hashes."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def run_hashes(hashes: np.ndarray, length: int, known: int = 1) -> np.ndarray:
    """Hashes of all runs of ``length`` words, from those of runs of ``known`` words."""
    if len(hashes) + known - 1 < length:
        return hashes[:0]
    while known < length:
        step = min(known, length - known)
        hashes = mixed(hashes[:-step], hashes[step:])
        known += step
    return hashes


def shingles(text: bytes | None, length: int) -> np.ndarray:
    """The sorted set of hashed runs of ``length`` words; a shorter text is one run."""
    hashes = word_hashes(text)
    return np.unique(run_hashes(hashes, max(1, min(length, len(hashes)))))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    known = 1
    while known < width:
        step = min(known, width - known)
        values = np.minimum(values[:-step], values[step:])
        known += step
    return values


def freed(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """A function for ``mapInArrow`` that returns its memory when a task ends.

    Workers outlive their tasks. What they keep would take memory from the
    next ones, which often run in other workers.
    """
    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(source)
        _hashes.clear()
        pa.default_memory_pool().release_unused()

    return batches


def lower_ascii(text: str | Column) -> Column:
    """UTF-8 bytes of a text with only the letters A-Z in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").cast("binary")


def map_rows(frame: DataFrame, function: Callable[[dict], dict], schema: str) -> DataFrame:
    """Apply a function from columns to columns to the rows of the frame, some at a time.

    ``function`` gets a dict of Arrow arrays and returns a dict of arrays or
    lists with the columns of ``schema``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for first in range(0, batch.num_rows, ROWS):
                some = batch.slice(first, ROWS)
                made = function(dict(zip(some.schema.names, some.columns)))
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, pa.Array) else pa.array(x, f.type)
                     for f, x in ((f, made[f.name]) for f in target)], schema=target)

    return frame.mapInArrow(freed(batches), schema)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns ``id`` (long) and ``text`` (UTF-8 bytes), for rows that have an id."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")) \
        .where(F.col("id").isNotNull())
