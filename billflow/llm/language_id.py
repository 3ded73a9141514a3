"""The language of a text, from the character n-grams of its words.

A text is described by how often each hashed n-gram occurs in it, weighted by
how few texts hold that n-gram (TF-IDF). A multinomial logistic regression
turns this into one chance for each language. It is trained text by text by
following the regularised leader, with an elastic net that leaves most weights
at 0. Texts kept aside then set a temperature, so that a chance of 0.9 is right
about nine times in ten.

The sums are linear in a text's words, so each worker remembers those of the
words that it has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billflow.llm.words import REMEMBERED, map_rows, run_hashes

BUCKETS = 1 << 16
#: Lengths of n-grams, in characters, with a mark at both ends of the word.
LENGTHS = (1, 2, 3)
#: A text's shares of n-grams are taken times this much, as each is small.
SCALE = 30.0
UNKNOWN = "und"


def ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words' n-grams, one word after the other, and how many each word has."""
    letters = np.frombuffer(f"<{'><'.join(words)}>".encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 2)
    word = np.repeat(np.arange(len(words)), np.diff(ends, prepend=0))
    left = ends[word] - np.arange(len(letters))  # letters from each one to the end of its word
    places, found, hashes, known = [], [], letters, 1
    for length in LENGTHS:
        hashes = run_hashes(hashes, length, known)
        known = length
        inside = np.flatnonzero(left[:len(hashes)] >= length)
        places.append(word[inside])
        found.append(((hashes[inside] + np.uint64(length)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int32))
    order = np.argsort(np.concatenate(places), kind="stable")
    return np.concatenate(found)[order], sum(np.bincount(p, minlength=len(words)) for p in places)


def _split(text: str | None) -> list[str]:
    return (text or "").lower().split()


def frequencies(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's n-grams, and the share of each among them."""
    words = _split(text)
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    buckets, counts = np.unique(ngrams(words)[0], return_counts=True)
    return buckets, (counts / counts.sum()).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and what each bucket adds to their log odds, before division by the number of n-grams."""

    languages: list[str]
    weights: np.ndarray  # buckets by languages
    offsets: np.ndarray

    def chances(self, sums: np.ndarray) -> np.ndarray:
        odds = sums + self.offsets
        odds = np.exp(odds - odds.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def train(texts: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, n_languages: int, passes: int = 3,
          rate: float = 0.5, least: float = 0.1, decay: float = 0.001) -> tuple[np.ndarray, np.ndarray]:
    """Weights and offsets of the languages, from the buckets and weighted shares of texts.

    ``least`` is the weight of the absolute part of the elastic net, which
    leaves weights at 0, and ``decay`` that of its square part. The last row
    stands for a bucket that every text has, the offset.
    """
    leader, seen = np.zeros((BUCKETS + 1, n_languages)), np.zeros((BUCKETS + 1, n_languages))

    def weights(rows):
        z = leader[rows]
        return np.where(np.abs(z) > least, (np.sign(z) * least - z) / ((1 + np.sqrt(seen[rows])) / rate + decay), 0)

    order = np.random.default_rng(1).permutation(len(texts))
    for text in np.tile(order, passes):
        buckets, values = texts[text]
        rows, values = np.append(buckets, BUCKETS), np.append(values, 1)[:, None]
        current = weights(rows)
        odds = (current * values).sum(0)
        odds = np.exp(odds - odds.max())
        gradient = values * (odds / odds.sum() - np.eye(n_languages)[target[text]])
        grown = seen[rows] + gradient**2
        leader[rows] += gradient - (np.sqrt(grown) - np.sqrt(seen[rows])) / rate * current
        seen[rows] = grown
    found = weights(slice(None))
    return found[:-1], found[-1]


def temperature(odds: np.ndarray, target: np.ndarray) -> float:
    """What the log odds must be divided by for the best likelihood of the targets, from 1/8 to 8."""

    def loss(t: float) -> float:
        scaled = odds / t
        scaled = scaled - scaled.max(1, keepdims=True)
        return float((np.log(np.exp(scaled).sum(1)) - scaled[np.arange(len(target)), target]).mean())

    return min(2 ** np.linspace(-3, 3, 97), key=loss) if len(target) else 1.0


def _text_counts(texts: DataFrame) -> tuple[int, np.ndarray]:
    """How many texts there are, and how many hold each bucket; all are read."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_by = np.zeros(BUCKETS + 1, np.int64)  # the last one counts texts
        for batch in batches:
            for text in batch["text"].to_pylist():
                inside = np.zeros(BUCKETS + 1, np.int64)
                words = _split(text)
                if words:
                    inside[ngrams(words)[0]] = 1
                inside[BUCKETS] = 1
                held_by += inside
        found = np.flatnonzero(held_by)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(held_by[found])], ["bucket", "texts"])

    sums = texts.select("text").mapInArrow(count, "bucket int, texts long").groupBy("bucket").agg(F.sum("texts")).toArrow()
    out = np.zeros(BUCKETS + 1, np.int64)
    out[sums[0].to_numpy()] = sums[1].to_numpy()
    return int(out[BUCKETS]), out[:BUCKETS]


def fit_languages(docs: DataFrame, texts_per_language: int = 500, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> LanguageModel:
    """Learn the languages that ``docs`` names, from ``texts_per_language`` rows of each at most.

    Rows are drawn by a hash of their id; one in five of them sets the
    temperature. How many texts hold an n-gram is counted over all rows. Rows
    without an id or language take no part, null texts count as empty, and of
    rows that repeat an id the sample has one. The driver gets the n-gram
    shares of the sample, not its texts.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")) \
        .where(F.col("id").isNotNull() & F.col("lang").isNotNull())
    n_texts, held_by = _text_counts(texts)
    rarity = np.log((1 + n_texts) / (1 + held_by)) + 1
    order = [F.xxhash64("id"), F.col("id")]
    drawn = texts.select("id", "lang", (F.spark_partition_id() % 1000).alias("some"))
    for group in (["lang", "some"], ["lang"]):  # a language is first drawn from in parts, so that no task gets too many rows
        drawn = drawn.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(
            F.col("place") <= texts_per_language)
    drawn = drawn.groupBy("id", "lang").agg(F.min("place").alias("place"))
    chosen = texts.join(F.broadcast(drawn), ["id", "lang"]).groupBy("lang", "place").agg(F.min("text").alias("text"))

    def describe(c: dict) -> dict:
        found = [frequencies(t) for t in c["text"].to_pylist()]
        return {"lang": c["lang"], "place": c["place"], "buckets": [b.tobytes() for b, _ in found],
                "shares": [s.tobytes() for _, s in found]}

    sample = map_rows(chosen, describe, "lang string, place int, buckets binary, shares binary").toArrow()
    sample = sample.sort_by([("place", "ascending"), ("lang", "ascending")])
    languages = sorted(set(sample["lang"].to_pylist()))
    target = np.array([languages.index(x) for x in sample["lang"].to_pylist()], int)
    described = []
    for buckets, values in zip(sample["buckets"], sample["shares"]):
        own = np.frombuffer(buckets.as_buffer(), np.int32)
        described.append((own, np.frombuffer(values.as_buffer(), np.float32) * rarity[own] * SCALE))
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((BUCKETS, len(languages))), np.zeros(len(languages)))
    aside = sample["place"].to_numpy() % 5 == 0
    weights, offsets = train([d for d, a in zip(described, aside) if not a], target[~aside], len(languages))
    odds = np.array([values @ weights[own] + offsets for (own, values), a in zip(described, aside) if a])
    by = temperature(odds, target[aside])
    return LanguageModel(languages, weights * rarity[:, None] * SCALE / by, offsets / by)


class _Seen(dict):
    """The sums of the words that this worker has met under one model."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.limit = REMEMBERED * 4 // (len(model.languages) + 3)
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.new, self.sums = [], np.zeros((0, len(self.model.languages) + 1))

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def chances(self, texts: list[str | None]) -> np.ndarray:
        if len(self) > self.limit:
            self._forget()
        split = [_split(t) for t in texts]
        numbers = [np.fromiter(map(self.__getitem__, own), np.int64, len(own)) for own in split]
        learnt, portion = [self.sums], max(1, 20_000 // len(self.model.languages))  # bounds the memory for n-grams
        for first in range(0, len(self.new), portion):
            buckets, counts = ngrams(self.new[first:first + portion])
            sums = np.add.reduceat(self.model.weights[buckets], np.cumsum(counts) - counts)
            learnt.append(np.column_stack([sums, counts]))
        self.sums, self.new = np.concatenate(learnt), []
        sums = np.array([self.sums[n].sum(0) for n in numbers])
        return self.model.chances(sums[:, :-1] / np.maximum(sums[:, -1:], 1))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id long, lang_pred string, score double) of every row; score is the chance of that language.

    Texts that are null or have no letter, and all texts if the model knows no
    language, get ``und`` with score 0.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    memory: list[_Seen] = []

    def identify(c: dict) -> dict:
        if not memory:
            memory.append(_Seen(held.value))
        known = np.array([*held.value.languages, UNKNOWN], object)
        best, score = np.full(len(c["id"]), len(known) - 1), np.zeros(len(c["id"]))
        some = np.flatnonzero(c["known"].to_numpy(zero_copy_only=False)) if len(known) > 1 else []
        if len(some):
            chances = memory[0].chances(c["text"].take(pa.array(some)).to_pylist())
            best[some], score[some] = chances.argmax(1), chances.max(1)
        return {"doc_id": c["id"], "lang_pred": known[best].tolist(), "score": score}

    text = F.col(text_col)
    return map_rows(docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), has_letter(text).alias("known")),
                    identify, "doc_id long, lang_pred string, score double")
