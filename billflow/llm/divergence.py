"""How the sources of a language differ in the terms that they use.

A term is a run of letters: A-Z in either case, or any characters outside
ASCII. Only terms in enough documents of a language count. They are found by
iceberg refinement of their first bytes: each level doubles the length of the
prefixes that are counted, and looks only at terms whose prefix of the level
before occurs in enough documents. A term shorter than a level's prefixes is
counted there in full. Levels end when no prefix is left to extend.

Prefixes are told apart by 64-bit hashes, and those that go on are marked in a
bitmap of fixed size, so their number never matters to the driver or to a
worker's memory. If two share a hash or a bit, one that should have ended may
be extended once more; its terms are still judged by their own counts.

Sources are compared on blocks of terms: a task adds up one number for every
two sources, whatever the number of terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billflow.llm.subwords import gather
from billflow.llm.words import map_rows, mixed
from billflow.session import run_folder

#: Bytes of the prefixes that the first level counts.
FIRST_PREFIX = 8
#: Bits that mark the prefixes of a level: 16 MB.
MARKS = 1 << 27
#: Bytes of text that a task counts together; a longer text is counted alone.
TOGETHER = 12_000_000
#: Whole parts that each distribution's shares are expressed in.
PARTS = 1_000_000_000
#: Sources in one block; a unit of work compares those of two blocks, on some of the terms.
SOURCES = 500
#: Terms, each counted once for every source that holds it, in one unit of work.
HELD = 100_000
#: Lower-case letters for the bytes of terms, and 0 for all others.
_LETTERS = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 0 for c in range(256)], np.uint8)
#: What keeps the first 0 to 8 bytes of a word of 8 bytes.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Terms:
    """The terms of some texts: where each one starts, its length, and the number of its text."""

    def __init__(self, texts: pa.Array):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        source = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets -= offsets[0]
        self.letters = np.zeros(len(source) + 8, np.uint8)  # room to read 8 bytes from anywhere
        np.take(_LETTERS, source, out=self.letters[:len(source)])
        inside = np.zeros(len(source) + 1, bool)
        inside[:-1] = self.letters[:len(source)] != 0
        edge = np.zeros(len(source) + 1, bool)
        edge[offsets] = True
        before = np.concatenate([[False], inside[:-1]])
        self.starts = np.flatnonzero(inside & (edge | ~before))
        self.lengths = np.flatnonzero(before & (edge | ~inside)) - self.starts
        self.text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(self.starts, offsets)))

    def where(self, chosen: np.ndarray) -> Terms:
        out = object.__new__(Terms)
        out.letters, out.starts, out.lengths, out.text = (
            self.letters, self.starts[chosen], self.lengths[chosen], self.text[chosen])
        return out

    def prefixes(self, length: int, seeds: np.ndarray) -> np.ndarray:
        """Hashes of the first ``length`` bytes of each term, by its text's seed."""
        words = np.ndarray(len(self.letters) - 7, np.uint64, self.letters, strides=(1,))
        hashes = seeds[self.text]
        for first in range(0, length, 8):
            hashes = mixed(hashes, words[self.starts + first] & _FIRST[min(8, length - first)])
        return hashes

    def spelt(self) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(self.lengths)]).astype(np.int32)
        data = gather(self.letters, self.starts, self.lengths)
        return pa.Array.from_buffers(pa.binary(), len(self.starts), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _in_texts(keys: np.ndarray, texts: np.ndarray, n_keys: int) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs of a text and a key."""
    pairs = np.unique(texts * n_keys + keys)
    return pairs // max(n_keys, 1), pairs % max(n_keys, 1)


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + TOGETHER, "right")))
        yield batch.slice(start, end - start)
        start = end


def _count_level(docs: DataFrame, length: int, alive: np.ndarray | None) -> DataFrame:
    """Documents and occurrences of whole terms by source, and documents of prefixes of ``length`` bytes.

    Of terms at least half as long, those that ``alive`` marks are looked at; all terms if it is None.
    """
    marks = docs.sparkSession.sparkContext.broadcast(alive)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = marks.value
        for piece in (p for batch in batches for p in _pieces(batch)):
            lang = piece["lang"].dictionary_encode()
            source = piece["source"].dictionary_encode()
            seeds = np.array([xxhash.xxh3_64_intdigest(x.encode()) for x in lang.dictionary.to_pylist()], np.uint64)[
                lang.indices.to_numpy()]
            found = Terms(piece["text"])
            if bits is not None:
                found = found.where(found.lengths >= length // 2)
                at = found.prefixes(length // 2, seeds) % np.uint64(MARKS)
                found = found.where((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool))
            longer = found.where(found.lengths >= length)
            prefixes, numbers = np.unique(longer.prefixes(length, seeds), return_inverse=True)
            documents = np.bincount(_in_texts(numbers, longer.text, len(prefixes))[1], minlength=len(prefixes))
            none = pa.nulls(len(prefixes))
            yield pa.RecordBatch.from_arrays(
                [none.cast(pa.string()), none.cast(pa.string()), none.cast(pa.binary()), pa.array(documents),
                 none.cast(pa.int64()), pa.array(prefixes.view(np.int64))], names)
            whole = found.where(found.lengths < length)
            spelt = whole.spelt().dictionary_encode()
            numbers, size = spelt.indices.to_numpy().astype(np.int64), len(spelt.dictionary)
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            keys, occurrences = np.unique(group[whole.text] * size + numbers, return_counts=True)
            texts, numbers = _in_texts(numbers, whole.text, size)
            documents = np.unique(group[texts] * size + numbers, return_counts=True)[1]
            group, term = keys // max(size, 1), keys % max(size, 1)
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(group // len(source.dictionary))),
                 source.dictionary.take(pa.array(group % len(source.dictionary))), spelt.dictionary.take(pa.array(term)),
                 pa.array(documents), pa.array(occurrences), pa.nulls(len(keys), pa.int64())], names)

    names = ["lang", "source", "term", "documents", "occurrences", "prefix"]
    return docs.mapInArrow(
        count, "lang string, source string, term binary, documents long, occurrences long, prefix long")


def _marked(prefixes: DataFrame) -> np.ndarray | None:
    """A bitmap of the prefixes' marks, or None if there are none."""
    mark = F.expr(f"(prefix & {MARKS - 1}L) + 1")  # parts of the bitmap and marks in it count from 1
    maps = (prefixes.groupBy(F.bitmap_bucket_number(mark).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(mark)).alias("bits"))).toArrow()
    if not maps.num_rows:
        return None
    size = len(maps["bits"][0].as_py())
    out = np.zeros((MARKS // 8 // size, size), np.uint8)
    for part, bits in zip(maps["part"].to_pylist(), maps["bits"]):
        out[part - 1] = np.frombuffer(bits.as_buffer(), np.uint8)
    return out.reshape(-1)


def _named(docs: DataFrame, lang_col: str, source_col: str) -> list[Column]:
    return [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))]


def kept_terms(docs: DataFrame, least_documents: int = 3, lang_col: str = "lang", source_col: str = "source",
               text_col: str = "text") -> DataFrame:
    """The terms that ``least_documents`` rows or more of a language hold.

    Columns: lang, term binary, in_lang long (occurrences) and held, an array
    of (source, occurrences) for the sources that hold it. Each row is one
    document; null languages, sources and texts count as ''.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "terms")
    rows = docs.select(*_named(docs, lang_col, source_col),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    length, alive = FIRST_PREFIX, None
    while True:
        _count_level(rows, length, alive).write.parquet(f"{folder}/level={length}")
        prefixes = spark.read.parquet(f"{folder}/level={length}").where(F.col("prefix").isNotNull())
        alive = _marked(prefixes.groupBy("prefix").agg(F.sum("documents").alias("documents"))
                        .where(F.col("documents") >= least_documents))
        if alive is None:
            break
        length *= 2
    by_source = (spark.read.parquet(folder).where(F.col("term").isNotNull()).groupBy("lang", "term", "source")
                 .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences")))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("in_lang"),
                 F.collect_list(F.struct("source", "occurrences")).alias("held"))
            .where(F.col("documents") >= least_documents).drop("documents"))


def shares(counts: np.ndarray, totals: np.ndarray | int, n_terms: int) -> np.ndarray:
    """Smoothed shares of a distribution in whole parts from 1; exact for counts up to 10**14."""
    step, whole = 32_000, totals + n_terms
    quotient, rest = np.divmod(step * (counts + 1), whole)  # in two steps, as the whole product may not fit 64 bits
    return 1 + PARTS // step * quotient + PARTS // step * rest // whole


def _excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare_with(terms_per_source: int):
    """What compares the sources of one unit of work: its rows name either a source or a term."""

    def compare(table: pa.Table) -> pa.Table:
        rows = table.filter(table["term"].is_null()).sort_by("source")
        names, totals, side = rows["source"].combine_chunks(), rows["total"].to_numpy(), rows["side"].to_numpy()
        n_terms, in_lang = rows["n_terms"][0].as_py(), rows["lang_total"][0].as_py()
        lacking = shares(np.zeros_like(totals), totals, n_terms) if n_terms else np.ones_like(totals)
        base = _excess(lacking[:, None], lacking)
        # a pair's sum starts with all terms as if both sources lacked them; those that they hold correct it
        sums = base * (n_terms if table["chunk"][0].as_py() == 0 else 0)
        chosen = []
        held = table.filter(table["term"].is_valid()).combine_chunks()
        step = max(1, (1 << 19) // len(names))  # terms, so that a table of them takes 4 MB at most
        for start in range(0, held.num_rows, step):
            some = held.slice(start, step)
            lists = some["held"].combine_chunks()
            entries = lists.flatten()
            place = pc.index_in(entries.field("source"), names)
            own = place.is_valid().to_numpy(zero_copy_only=False)  # the others are in other blocks
            term = np.repeat(np.arange(some.num_rows), pc.list_value_length(lists).to_numpy())[own]
            place = place.drop_null().to_numpy()
            share = shares(entries.field("occurrences").to_numpy()[own], totals[place], n_terms)
            table_of = np.tile(lacking, (some.num_rows, 1))
            table_of[term, place] = share
            has = np.zeros(table_of.shape, bool)
            has[term, place] = True
            for k in range(len(names)):
                with_it = has[:, k]
                mine, theirs = table_of[with_it, k][:, None], table_of[with_it]
                sums[k] += (_excess(mine, theirs) - base[k]).sum(0)
                sums[:, k] += np.where(has[with_it], 0, _excess(lacking, mine) - base[:, k]).sum(0)
            if side[0] == 2:
                usual = shares(some["in_lang"].to_numpy(), in_lang, n_terms)[term]
                more = share > usual
                chosen.append(pa.table({"source": names.take(pa.array(place[more])),
                                        "item": some["term"].take(pa.array(term[more])).cast(pa.string()),
                                        "value": _excess(share[more], usual[more])}))
        one, other = np.nonzero((side[:, None] != side) | (side == 2) & ~np.eye(len(side), dtype=bool))
        parts = [pa.table({"source": names.take(pa.array(one)), "item": names.take(pa.array(other)),
                           "value": sums[one, other], "part": pa.repeat("pair", len(one))})]
        if chosen:
            found = pa.concat_tables(chosen).sort_by([("source", "ascending"), ("value", "descending"), ("item", "ascending")])
            number = pc.rank(found["source"], tiebreaker="first").to_numpy() - pc.rank(found["source"], tiebreaker="min").to_numpy()
            found = found.filter(pa.array(number < terms_per_source))
            parts.append(found.append_column("part", pa.repeat("term", found.num_rows)))
        out = pa.concat_tables(parts)
        return out.append_column("lang", pa.repeat(table["lang"][0], out.num_rows)).select(
            ["lang", "source", "part", "item", "value"])

    return compare


def source_divergence(docs: DataFrame, least_documents: int = 3, terms_per_source: int = 200, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How each source's terms differ from those of every other source of its language, and which terms stand out.

    Columns: lang, source, part, item, value long, rank int. A distribution
    gives every kept term p = 1 + floor(10**9 * (count + 1) / (all counts + number of terms)),
    and p exceeds q by floor((p - q)**2 / q). Part 'pair' has the sum over all
    terms against each other source. Part 'term' has the terms that the source
    uses more than its language does, the ``terms_per_source`` highest ones.
    Ranks count from 1, highest value first, then by item. Each row of
    ``docs`` is one document; null languages, sources and texts count as ''.
    Sources without terms are compared too.
    """
    spark, stored = docs.sparkSession, f"{run_folder(docs.sparkSession, 'kept_terms')}/terms"
    kept_terms(docs, least_documents, lang_col, source_col, text_col).write.parquet(stored)
    kept = spark.read.parquet(stored)
    by_source = kept.select("lang", F.inline("held")).groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    by_lang = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("in_lang").alias("lang_total"),
                                       F.sum(F.size("held")).alias("n_held"))
    groups = (docs.select(*_named(docs, lang_col, source_col)).distinct()
              .join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left").fillna(0))
    lang = Window.partitionBy("lang")
    groups = groups.withColumns({
        "block": F.floor((F.row_number().over(lang.orderBy("source")) - 1) / SOURCES).cast("int"),
        "blocks": F.ceil(F.count("*").over(lang) / SOURCES).cast("int"),
        "chunks": F.greatest(F.lit(1), F.ceil(F.col("n_held") / HELD)).cast("int")})
    sources = groups.select(
        "lang", "source", "total", "n_terms", "lang_total", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"),
        "block", "blocks").select("*", F.expr(
            "inline(transform(sequence(0, blocks - 1), x -> struct(least(x, block) AS first, greatest(x, block) AS second, "
            "if(x = block, 2, int(x < block)) AS side)))")).drop("block", "blocks")
    every = "inline(flatten(transform(sequence(0, blocks - 1), x -> transform(sequence(x, blocks - 1), y -> struct(x AS first, y AS second)))))"
    terms = (kept.join(groups.select("lang", "blocks", "chunks").distinct(), "lang")
             .select("lang", "term", "in_lang", "held", F.pmod(F.xxhash64("term"), "chunks").cast("int").alias("chunk"), F.expr(every)))
    unit = ["lang", "chunk", "first", "second"]
    compared = (sources.unionByName(terms, allowMissingColumns=True)
                .repartition(*unit)  # else all of a language could stay in the task that joined it
                .groupBy(*unit)
                .applyInArrow(_compare_with(terms_per_source), "lang string, source string, part string, item string, value long")
                .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return compared.withColumn("rank", F.row_number().over(by_value)).where(
        (F.col("part") == "pair") | (F.col("rank") <= terms_per_source))
