"""A toxicity score from the character n-grams of a text's words.

A word is the mean of the vectors of its own spelling and of its n-grams, so an
unseen misspelling shares most of its vectors with the word it stands for. A
text is the mean of its words, and a linear softmax over that mean tells the
two classes apart. Vectors and softmax are trained together, in numpy.

The model is linear in the text, so a word's share of the score is one number,
which each worker remembers for the words that it has seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.llm.words import REMEMBERED, map_rows, mixed, run_hashes

BUCKETS = 1 << 18
SIZE = 2
#: A text's mean is taken times this much, since few of its words tell.
SCALE = 100.0
#: Lengths of n-grams, in UTF-8 bytes with a mark at both ends of the word.
LENGTHS = (4, 5, 6)
#: Buckets that fewer texts of the sample hold get no vector.
LEAST_TEXTS = 4


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words' n-grams and spellings, one word after the other, and how many each word has."""
    sizes = np.array([len(w) + 2 for w in words])
    letters = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), sizes)
    ends = np.cumsum(sizes)
    left = ends[word] - np.arange(len(letters))  # letters from each one to the end of its word
    places, found, hashes, known = [], [], letters, 1
    for length in LENGTHS:
        hashes = run_hashes(hashes, length, known)
        known = length
        inside = np.flatnonzero(left[:len(hashes)] >= length)
        places.append(word[inside])
        found.append(hashes[inside] + np.uint64(length))
    powers = np.cumprod(np.full(max(sizes), 0x100000001B3, np.uint64))  # a polynomial of the whole word
    spelling = np.add.reduceat((letters + np.uint64(1)) * powers[left - 1], ends - sizes)
    places.append(np.arange(len(words)))
    found.append(mixed(spelling, spelling))
    places = np.concatenate(places)
    order = np.argsort(places, kind="stable")
    return (np.concatenate(found)[order] >> np.uint64(20)).astype(np.int64) % BUCKETS, np.bincount(places)


class _Seen(dict):
    """The shares of the words that this worker has met under one model."""

    def __init__(self, shares: np.ndarray):
        super().__init__()
        self.shares, self.values, self.new = shares, np.zeros(0), []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def means(self, texts: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
            self.values = np.zeros(0)
        split = [t.split() for t in texts]
        numbers = [np.fromiter(map(self.__getitem__, own), np.int64, len(own)) for own in split]
        for first in range(0, len(self.new), 10_000):  # bounds the memory for n-grams
            buckets, counts = subwords(self.new[first:first + 10_000])
            sums = np.add.reduceat(self.shares[buckets], np.cumsum(counts) - counts)
            self.values = np.concatenate([self.values, sums / counts])
        self.new = []
        return np.array([self.values[n].mean() if len(n) else 0.0 for n in numbers])


_seen: dict[int, _Seen] = {}


@dataclass(frozen=True)
class ToxicityModel:
    """What each bucket adds to the log odds of a toxic text, and the log odds of an empty one."""

    name: int
    shares: np.ndarray
    offset: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The chance that each lower-case text is toxic."""
        if self.name not in _seen:
            _seen.clear()
            _seen[self.name] = _Seen(self.shares)
        return 1 / (1 + np.exp(-np.clip(SCALE * _seen[self.name].means(texts) + self.offset, -500, 500)))


def mean_weights(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text, and the weight of each in the text's mean."""
    own = text.split()
    if not own:
        return np.zeros(0, np.int64), np.zeros(0)
    buckets, counts = subwords(own)
    buckets, place = np.unique(buckets, return_inverse=True)
    return buckets, np.bincount(place, np.repeat(1 / (counts * len(own)), counts))


def train(buckets: list[np.ndarray], values: list[np.ndarray], toxic: np.ndarray, steps: int = 150,
          rate: float = 0.03, seed: int = 1) -> ToxicityModel:
    """Fit vectors and softmax to texts given as the weight of each bucket in their mean."""
    random = np.random.default_rng(seed)
    held_by = np.zeros(BUCKETS, np.int32)
    for own in buckets:
        held_by[own] += 1
    held_by[0] = LEAST_TEXTS  # each text has an entry there, without weight if need be, so that none is empty
    rows, weights, columns = [], [], []
    for text, (own, value) in enumerate(zip(buckets, values)):
        common = held_by[own] >= LEAST_TEXTS
        columns.append(np.append(own[common], 0).astype(np.int32))
        weights.append(np.append(value[common] * SCALE, 0).astype(np.float32))
        rows.append(np.full(len(columns[-1]), text, np.int32))
    row, weight, bucket = (np.concatenate(x) for x in (rows, weights, columns))
    del rows, weights, columns
    starts = np.searchsorted(row, np.arange(len(buckets)))
    columns = np.flatnonzero(np.bincount(bucket, minlength=BUCKETS))
    place = np.zeros(BUCKETS, np.int32)
    place[columns] = np.arange(len(columns))
    column = place[bucket]
    by_column = np.argsort(column, kind="stable").astype(np.int32)
    column_starts = np.searchsorted(column[by_column], np.arange(len(columns)))
    weight_by_column, row_by_column = weight[by_column], row[by_column]
    del by_column, bucket
    vectors = random.normal(0, 0.01, (len(columns), SIZE)).astype(np.float32)
    softmax, bias = random.normal(0, 0.5, (SIZE, 2)).astype(np.float32), np.zeros(2, np.float32)
    target = np.eye(2, dtype=np.float32)[toxic.astype(int)]
    # a start that knows in how many texts of each class a bucket occurs
    texts = np.bincount(column)
    with_it = np.bincount(column[toxic[row] == 1], minlength=len(columns))
    odds = np.log((with_it + 1) / (toxic.sum() + 2)) - np.log((texts - with_it + 1) / (len(toxic) - toxic.sum() + 2))
    vectors[:, 0] += 0.5 * odds
    softmax[0] = -0.5, 0.5
    held = [vectors, softmax, bias]
    first, second = [np.zeros_like(x) for x in held], [np.zeros_like(x) for x in held]
    for step in range(1, steps + 1):
        mean = np.stack([np.add.reduceat(vectors[column, k] * weight, starts) for k in range(SIZE)], 1)
        logits = mean @ softmax + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        error = (odds / odds.sum(1, keepdims=True) - target) / np.float32(len(toxic))
        back = error @ softmax.T
        change = np.stack([np.add.reduceat(back[row_by_column, k] * weight_by_column, column_starts)
                           for k in range(SIZE)], 1)
        for x, gradient, m, v in zip(held, (change + 1e-6 * vectors, mean.T @ error, error.sum(0)), first, second):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            x -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    shares = np.zeros(BUCKETS)
    shares[columns] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(int(random.integers(1 << 62)) ^ hash(shares.tobytes()), shares, float(bias[1] - bias[0]))


def _lower(text_col: str):
    return F.lower(F.coalesce(F.col(text_col), F.lit(""))).cast("binary")


def fit_toxicity(docs: DataFrame, labels: DataFrame, n_toxic: int = 600, n_clean: int = 1800, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train on a sample of labelled documents: ``n_toxic`` with label 1 and ``n_clean`` with label 0 at most.

    Rows are drawn by a hash of their id. The driver gets the bucket weights of
    the sample, not its texts. Without rows of both labels the model gives
    every text the share of toxic rows.
    """
    keyed = labels.select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("toxic"))
    sample = [keyed.where(F.col("toxic") == label).orderBy(F.xxhash64("labelled"), "labelled").limit(n)
              for label, n in ((1, n_toxic), (0, n_clean))]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), _lower(text_col).alias("text"))
    rows = texts.join(F.broadcast(sample[0].unionByName(sample[1])), F.col("id") == F.col("labelled"))

    def weigh(c: dict) -> dict:
        found = [mean_weights(t) for t in c["text"].to_pylist()]
        return {"id": c["id"], "toxic": c["toxic"], "buckets": [b.astype("<i4").tobytes() for b, _ in found],
                "weights": [w.astype("<f4").tobytes() for _, w in found]}

    table = map_rows(rows.select("id", "toxic", "text"),
                     weigh, "id long, toxic int, buckets binary, weights binary").toArrow().sort_by("id")
    toxic = table["toxic"].to_numpy()
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(0, np.zeros(BUCKETS), float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1))))
    return train([np.frombuffer(b.as_buffer(), "<i4") for b in table["buckets"]],
                 [np.frombuffer(w.as_buffer(), "<f4") for w in table["weights"]], toxic)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id long, score double) of every row; null texts count as empty."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    return map_rows(docs.select(F.col(id_col).cast("long").alias("id"), _lower(text_col).alias("text")),
                    lambda c: {"doc_id": c["id"], "score": held.value.scores(c["text"].to_pylist())},
                    "doc_id long, score double")
