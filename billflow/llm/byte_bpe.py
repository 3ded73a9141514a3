"""Byte-level BPE with Spark's higher-order functions.

A word starts as one symbol for each byte. A symbol is one character, which
stands for a token's rank, so one replacement merges a pair of symbols
everywhere. A token merges two tokens of lower ranks; so each merge that can
happen in a word makes a token that the word contains, and one pass over those
in order of their ranks applies them all. The ranks are a literal: buckets of
small maps, found by checksum. A task encodes each distinct word once, as long
as it remembers it; numpy then puts the documents together by the words'
numbers, within the same task, so that nothing is shuffled. Decoding looks up
the bytes of each id and joins them.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billflow.llm.subwords import gather, parts, spelt
from billflow.llm.words import freed

_S = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How texts are cut into words before merges; white space is spelt out, as libraries differ on \s.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
BUCKETS = 1 << 16
#: Characters of text whose new words are encoded together.
BATCH_CHARACTERS = 4_000_000
#: Characters of distinct words that a task remembers; about 200 MB at most.
REMEMBERED_CHARACTERS = 10_000_000
#: Symbols at the start of a token that tell how long such tokens can be.
PREFIX = 4


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with lines of a base64 token and its rank; its size is that of the vocabulary."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _symbol(rank: int) -> str:
    """The character that stands for a rank; texts can't hold surrogates, which are left out."""
    return chr(rank + 1 if rank + 1 < 0xD800 else rank + 0x801)


def _byte_symbols(ranks: dict[bytes, int]) -> str:
    """The symbols of the 256 single bytes."""
    return "".join(_symbol(ranks[bytes([byte])]) for byte in range(256))


def _buckets(values: dict[str, int]) -> Column:
    """A literal that ``_found`` searches for one of the keys."""
    buckets = [""] * BUCKETS  # the entries of each map as JSON
    for key, value in values.items():
        bucket = zlib.crc32(key.encode()) % BUCKETS
        buckets[bucket] += f"{',' if buckets[bucket] else ''}{json.dumps(key)}:{value}"
    return F.from_json(F.lit("[{" + "},{".join(buckets) + "}]"), "array<map<string,int>>")


def _found(buckets: Column, key: Column) -> Column:
    return F.get(buckets, F.pmod(F.crc32(key.cast("binary")), F.lit(BUCKETS)).cast("int"))[key]


def _merged(token: bytes, ranks: dict[bytes, int], below: int) -> list[bytes]:
    """The bytes of a token after all merges of ranks under ``below``."""
    symbols = [token[i:i + 1] for i in range(len(token))]
    while len(symbols) > 1:
        rank, at = min((ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
        if rank >= below:
            break
        symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
    return symbols


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _merge_words(words: str, ranks: dict[bytes, int]) -> Column:
    """Each word of the array as the symbols that remain after all merges in order of their ranks."""
    single = _byte_symbols(ranks)
    spelt_out = {token: "".join(single[byte] for byte in token) for token in ranks}
    reach: dict[str, int] = {}
    pairs = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        if len(token) >= PREFIX:
            start = spelt_out[token][:PREFIX]
            reach[start] = max(reach.get(start, 0), len(token))
        if len(token) > 1:
            pairs[rank] = "".join(_symbol(ranks[half]) for half in _merged(token, ranks, rank))
    longest = max(map(len, ranks))
    literals = F.struct(
        _buckets({spelt_out[token]: rank for token, rank in ranks.items()}).alias("ranks"),
        _buckets(reach).alias("reach"),
        F.split(F.lit("\0".join(pairs)), "\0").alias("pairs"),
        F.split(F.lit("\0".join(map(_symbol, range(len(pairs))))), "\0").alias("symbols"))

    def merge(word: Column, known: Column) -> Column:
        tails = F.transform(F.sequence(F.lit(1), F.length(word) - 1), lambda i: F.substring(word, i, longest))
        inside = F.flatten(F.transform(tails, lambda tail: F.transform(
            F.sequence(F.lit(2), F.least(F.length(tail), F.coalesce(
                _found(known["reach"], F.substring(tail, 1, PREFIX)), F.lit(PREFIX - 1)))),
            lambda n: _found(known["ranks"], F.substring(tail, F.lit(1), n)))))
        merges = F.sort_array(F.array_distinct(F.array_compact(inside)))
        return F.when(F.length(word) == 1, word).otherwise(F.aggregate(merges, word, lambda text, rank: F.replace(
            text, F.get(known["pairs"], rank), F.get(known["symbols"], rank))))

    return _with(literals, lambda known: F.transform(words, lambda word: merge(word, known)))


def _new_words(source: Iterator[pa.RecordBatch], single: str, batch_characters: int,
               remembered_characters: int) -> Iterator[pa.RecordBatch]:
    """One row for some documents: their ids, the words that each one has, and those not seen before.

    Words are numbered as they come; ``known`` is the number of the first new
    one. It is 0 when the task starts afresh, as it remembers too much.
    """
    names = ["doc_ids", "counts", "numbers", "known", "words"]
    types = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.int64(), pa.list_(pa.string())]
    words: dict[str, int] = {}
    remembered = 0
    for batch in source:
        ids, texts, start = batch["id"].to_pylist(), batch["text"].to_pylist(), 0
        while start < len(ids):
            if remembered > remembered_characters:
                words, remembered = {}, 0
            known = len(words)
            distinct: dict[str, int] = {}
            numbers, size, end = [], 0, start
            while end < len(ids) and size < batch_characters:
                first, *rest = parts(texts[end])
                own = [first, *map(spelt, rest)]
                numbers.append(np.fromiter((distinct.setdefault(x, len(distinct)) for x in own), np.uint32, len(own)))
                size += len(texts[end])
                end += 1
            cut = [WORDS.findall(part) for part in distinct]
            lengths = np.fromiter(map(len, cut), np.int64, len(cut))
            flat = np.fromiter((words.setdefault(w, len(words)) for c in cut for w in c), np.uint32, int(lengths.sum()))
            starts = np.cumsum(lengths) - lengths
            own = [gather(flat, starts[x], lengths[x]) for x in numbers]
            new = list(islice(words, known, None))
            remembered += sum(map(len, new))
            values = (ids[start:end], [len(x) for x in own], np.concatenate(own).tobytes(), known,
                      [w.encode().decode("latin-1").translate(single) for w in new])
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)
            start = end


def _documents(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each document, from the merged words of its own row and of those before it."""
    flat, lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)
    for batch in source:
        for row in range(batch.num_rows):
            if batch["known"][row].as_py() == 0:
                flat, lengths = flat[:0], lengths[:0]
            new = batch["merged"].slice(row, 1).flatten()
            symbols = np.frombuffer("".join(new.to_pylist()).encode("utf-32-le"), np.int32)
            flat = np.concatenate([flat, symbols - np.where(symbols < 0xD800, 1, 0x801).astype(np.int32)])
            lengths = np.concatenate([lengths, pc.utf8_length(new).to_numpy(zero_copy_only=False).astype(np.int64)])
            starts = np.cumsum(lengths) - lengths
            numbers = np.frombuffer(batch["numbers"][row].as_buffer(), np.uint32)
            counts = np.asarray(batch["counts"][row].values)
            stops = np.cumsum(counts)
            for first in range(0, len(counts), 500):  # bounds the memory for ids
                last = min(first + 500, len(counts)) - 1
                begin = int(stops[first] - counts[first])
                own = numbers[begin:int(stops[last])]
                before = np.concatenate([[0], np.cumsum(lengths[own])])[
                    np.concatenate([[0], stops[first:last + 1] - begin])]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values.slice(first, last + 1 - first),
                     pa.ListArray.from_arrays(pa.array(before, pa.int32()),
                                              pa.array(gather(flat, starts[own], lengths[own]), pa.int32()))],
                    ["doc_id", "ids"])


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
           batch_characters: int = BATCH_CHARACTERS, remembered_characters: int = REMEMBERED_CHARACTERS) -> DataFrame:
    """(doc_id long, ids array<int>) of every row; null and empty texts have no ids.

    ``ranks`` must hold all 256 single bytes. Special tokens have no meaning here.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    single = _byte_symbols(ranks)
    batches = texts.mapInArrow(
        freed(lambda source: _new_words(source, single, batch_characters, remembered_characters)),
        "doc_ids array<long>, counts array<int>, numbers binary, known long, words array<string>")
    return batches.select("doc_ids", "counts", "numbers", "known", _merge_words("words", ranks).alias("merged")) \
        .mapInArrow(freed(_documents), "doc_id long, ids array<int>")


def decode(ids: str | Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of ids stands for."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    pieces = F.split(F.lit(" ".join(t.hex() for t in tokens)), " ")
    column = F.col(ids) if isinstance(ids, str) else ids
    return _with(pieces, lambda p: F.unhex(F.array_join(F.transform(column, lambda i: F.get(p, i)), "")))
