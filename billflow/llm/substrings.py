"""Removal of passages that an earlier document already holds.

A window is ``window`` consecutive words of one document. A word goes when a
window that covers it also starts in a document with a smaller id.

Windows are compared at two levels, half their length and all of it. At half
the length, a document offers only the smallest run hash of each window: equal
windows hold equal runs and so offer the same one, which leaves about one word
in thirteen to shuffle and loses no repeat. Only windows whose smallest run
was offered by a second document are extended to the full length and compared
there. The texts are dealt out by id once and serve both later passes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billflow.llm.words import id_and_text, map_rows, run_hashes, sliding_min, word_hashes


def _smallest_runs(text: bytes | None, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all half windows, and the least of them in each window."""
    half = (window + 1) // 2
    runs = run_hashes(word_hashes(text), half)
    return runs, sliding_min(runs, window - half + 1)


def _pairs(ids: list, lists: list[np.ndarray]) -> np.ndarray:
    return np.repeat(np.array(ids, np.int64), [len(x) for x in lists])


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """(id, start): windows of ``texts`` (id, text) that also start in a document with a smaller id."""
    half = (window + 1) // 2

    def offer(c: dict) -> dict:
        ids = c["id"].to_pylist()
        least = [np.unique(_smallest_runs(t, window)[1]) for t in c["text"].to_pylist()]
        return {"id": _pairs(ids, least), "run": np.concatenate(least).view(np.int64)}

    def extend(c: dict) -> dict:
        ids, starts, hashes = c["id"].to_pylist(), [], []
        for text, repeated in zip(c["text"].to_pylist(), c["runs"]):
            runs, least = _smallest_runs(text, window)
            at = np.flatnonzero(np.isin(least, repeated.values.to_numpy().view(np.uint64)))
            starts.append(at.astype(np.int32))
            hashes.append(run_hashes(runs, window, half)[at])
        return {"id": _pairs(ids, starts), "start": np.concatenate(starts),
                "hash": np.concatenate(hashes).view(np.int64)}

    by_run = Window.partitionBy("run").orderBy("id")
    survivors = (map_rows(texts, offer, "id long, run long")
                 .withColumn("other", F.coalesce(F.lag("id").over(by_run), F.lead("id").over(by_run)))
                 .where(F.col("other").isNotNull())
                 .groupBy("id").agg(F.collect_list("run").alias("runs")))
    windows = map_rows(texts.join(survivors, "id"), extend, "id long, start int, hash long")
    return (windows.withColumn("first", F.min("id").over(Window.partitionBy("hash").orderBy("id")))
            .where(F.col("first") < F.col("id")).select("id", "start"))


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word covered by a window that a document with a smaller id also holds.

    Returns (doc_id long, n_words long, n_removed long, kept string): the kept
    words joined by one space. Windows are judged on the input, not on what is
    left. Null and empty texts have no words; texts shorter than a window stay
    whole; rows without an id are left out; rows that repeat an id count as
    one document for each other.
    """
    texts = id_and_text(docs, id_col, text_col).repartition("id")
    removed = repeated_windows(texts, window).groupBy("id").agg(F.collect_list("start").alias("starts"))

    def cut(c: dict) -> dict:
        n_words, n_removed, kept = [], [], []
        for text, starts in zip(c["text"].to_pylist(), c["starts"]):
            words = (text or b"").split()
            gone = 0
            if starts.is_valid:
                edges = np.zeros(len(words) + window + 1, np.int32)
                at = starts.values.to_numpy()
                np.add.at(edges, at, 1)
                np.add.at(edges, at + window, -1)
                covered = np.cumsum(edges)[:len(words)] > 0
                gone = int(covered.sum())
                words = [words[i] for i in np.flatnonzero(~covered)]
            n_words.append(len(words) + gone)
            n_removed.append(gone)
            kept.append(b" ".join(words))
        return {"doc_id": c["id"], "n_words": n_words, "n_removed": n_removed,
                "kept": pa.array(kept, pa.binary()).cast(pa.string())}

    return map_rows(texts.join(removed, "id", "left"), cut,
                    "doc_id long, n_words long, n_removed long, kept string")
