"""Expected quality grades of texts, by ordinal regression on graded examples.

A cumulative-link model: one weighted sum over a text's hashed features is
shared by all grades, and ordered thresholds on it divide the grades. It gives
the expected grade and the chance of a grade or better, by which texts are
selected. Features are the words of a text, their shapes (letters, digits and
signs in runs), and how many words repeat the one before.

A text's sum is the mean of its words' sums, and each worker remembers those
of the words that it has seen.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.llm.words import ROWS, Remembered, freed, id_and_text, map_rows

BUCKETS = 1 << 12
REPEATS = BUCKETS  # the feature behind the buckets
_SHAPE = bytes(b"a"[0] if 97 <= c <= 122 or c >= 128 else b"A"[0] if 65 <= c <= 90 else b"0"[0] if 48 <= c <= 57 else c
               for c in range(256))
_RUN = re.compile(rb"(.)\1+", re.DOTALL)


def features(word: bytes) -> tuple[int, int]:
    """The buckets of a word and of its shape."""
    shape = _RUN.sub(rb"\1", word.translate(_SHAPE))
    return xxhash.xxh3_64_intdigest(word) % BUCKETS, xxhash.xxh3_64_intdigest(b"shape " + shape) % BUCKETS


def _repeats(words: list[bytes]) -> int:
    return sum(map(operator.eq, words, words[1:]))


def feature_means(text: bytes | None) -> np.ndarray:
    """How often each feature occurs per word; an empty text has none."""
    words = (text or b"").split()
    out = np.zeros(BUCKETS + 1, np.float32)
    if words:
        out[:BUCKETS] = np.bincount([b for w in words for b in features(w)], minlength=BUCKETS)
        out[REPEATS] = _repeats(words)
        out /= len(words)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


@dataclass(frozen=True)
class QualityModel:
    """Weights shared by all grades, and the ordered thresholds between grades 0, 1, 2 and so on."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, sums: np.ndarray) -> np.ndarray:
        """The chances, by text, of grade 1 or better, of grade 2 or better, and so on."""
        return _sigmoid(np.asarray(sums)[:, None] - self.thresholds)


def train(means: np.ndarray, grades: np.ndarray, steps: int = 400, rate: float = 0.1, decay: float = 1e-5) -> QualityModel:
    """Fit weights and thresholds to the feature means of graded texts, by gradient steps on the likelihood."""
    n_grades = int(grades.max()) + 1
    weights = np.zeros(means.shape[1], np.float32)
    below = np.array([(grades <= k).mean() for k in range(n_grades - 1)])
    thresholds = np.log(np.clip(below, 1e-3, 1 - 1e-3) / np.clip(1 - below, 1e-3, 1))
    first, second = np.zeros(len(weights) + n_grades - 1), np.zeros(len(weights) + n_grades - 1)
    for step in range(1, steps + 1):
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        sums = means @ weights
        upper, lower = (1 / (1 + np.exp(-np.clip(edges[grades + k] - sums, -60, 60))) for k in (1, 0))
        chance = np.maximum(upper - lower, 1e-9)
        by_sum = ((1 - upper - lower) / len(grades)).astype(np.float32)
        by_threshold = [(np.where(grades == k + 1, lower * (1 - lower), 0) - np.where(grades == k, upper * (1 - upper), 0))
                        @ (1 / chance) / len(grades) for k in range(n_grades - 1)]
        gradient = np.concatenate([by_sum @ means + decay * weights, by_threshold])
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient**2 - second)
        change = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        weights -= change[:len(weights)].astype(np.float32)
        thresholds = np.sort(thresholds - change[len(weights):])
    return QualityModel(weights, thresholds)


def fit_quality(docs: DataFrame, ratings: DataFrame, sample: int = 6000, id_col: str = "doc_id", text_col: str = "text",
                grade_col: str = "grade") -> QualityModel:
    """Train on ``sample`` graded documents at most, drawn by a hash of their id.

    Grades are whole numbers from 0. The driver gets the features of the
    sample, not its texts. Rows without a grade take no part; without two
    grades among the ratings, every text gets the best chances.
    """
    drawn = (ratings.select(F.col(id_col).alias("rated"), F.col(grade_col).cast("int").alias("grade"))
             .where("grade >= 0").orderBy(F.xxhash64("rated"), "rated").limit(sample))
    rows = id_and_text(docs, id_col, text_col).join(F.broadcast(drawn), F.col("id") == F.col("rated"))
    def describe(c: dict) -> dict:
        found = [feature_means(t) for t in c["text"].to_pylist()]
        places = [np.flatnonzero(m).astype(np.int32) for m in found]
        return {"id": c["id"], "grade": c["grade"], "places": [p.tobytes() for p in places],
                "means": [m[p].tobytes() for m, p in zip(found, places)]}

    table = map_rows(rows.select("id", "grade", "text"), describe,
                     "id long, grade int, places binary, means binary").toArrow().sort_by("id")
    grades = table["grade"].to_numpy()
    if len(np.unique(grades)) < 2:
        return QualityModel(np.zeros(BUCKETS + 1, np.float32), np.array([-60.0]))
    means = np.zeros((len(grades), BUCKETS + 1), np.float32)
    for row, places, values in zip(means, table["places"], table["means"]):
        row[np.frombuffer(places.as_buffer(), np.int32)] = np.frombuffer(values.as_buffer(), np.float32)
    return train(means, grades)


def _grader(docs: DataFrame, model: QualityModel) -> Callable[[pa.Array], np.ndarray]:
    """What gives each text of a column its chances, on any worker."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    memory: list[Remembered] = []

    def grade(texts: pa.Array) -> np.ndarray:
        weights = held.value.weights
        if not memory:
            memory.append(Remembered(lambda w: float(sum(weights[b] for b in features(w)))))
        sums = []
        for text in texts:
            words = (text.as_py() or b"").split()
            sums.append((sum(map(memory[0].__getitem__, words)) + float(weights[REPEATS]) * _repeats(words)) / len(words)
                        if words else 0.0)
        return held.value.tails(np.array(sums))

    return grade


def grade_documents(docs: DataFrame, model: QualityModel, least_grade: int = 1, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id long, expected_grade double, tail double) of every row.

    ``tail`` is the chance of ``least_grade`` or better. Null and empty texts
    have no features, so the thresholds alone grade them.
    """
    grade = _grader(docs, model)

    def describe(c: dict) -> dict:
        tails = grade(c["text"])
        return {"doc_id": c["id"], "expected_grade": tails.sum(1), "tail": tails[:, least_grade - 1]}

    return map_rows(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")),
                    describe, "doc_id long, expected_grade double, tail double")


def select_documents(docs: DataFrame, model: QualityModel, least_grade: int = 1, chance: float = 0.5,
                     text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, whole, whose text has ``least_grade`` or better with at least this ``chance``."""
    grade = _grader(docs, model)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                some = batch.slice(first, ROWS)
                yield some.filter(pa.array(grade(some[text_col].cast(pa.binary()))[:, least_grade - 1] >= chance))

    return docs.mapInArrow(freed(select), docs.schema)
