"""Token counts of whole texts, with huge texts encoded piece by piece.

A text longer than ``chunk`` characters is encoded in overlapping chunks with
offsets. Two neighbouring chunks are spliced where both begin a token at a
boundary that no token can cross: a space after another character, given a
vocabulary in which no piece holds a space after another character. What stands
before such a boundary cannot change the tokens behind it, so the counts equal
those of the whole text. Where the overlap holds no such boundary it is
doubled, up to the whole rest of the text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.llm.words import map_rows

SPACE = "▁"


@lru_cache(maxsize=4)
def _model(path: str) -> tuple[sentencepiece.SentencePieceProcessor, bool]:
    """The model, and whether none of its pieces holds a space after another character."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, not any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in range(model.vocab_size()))


def _begins(model: sentencepiece.SentencePieceProcessor, text: str, start: int, end: int) -> list[int]:
    """Where each token of ``text[start:end]`` begins, in characters of the text."""
    part = text[start:end]
    pieces = model.encode(part, return_type="proto").pieces  # with offsets in bytes
    heads = (np.frombuffer(part.encode(), np.uint8) & 0xC0) != 0x80
    characters = start + np.concatenate([[0], np.cumsum(heads)])
    return characters[[piece.begin for piece in pieces]].tolist() if len(pieces) else []


def count_spliced(path: str, text: str, chunk: int, overlap: int) -> int:
    """Tokens of a text that is encoded in chunks of ``chunk`` characters."""
    model, can_splice = _model(path)
    if not can_splice or len(text) <= chunk:
        return len(model.encode(text))
    at, first, total = 0, 0, 0  # ``total`` tokens precede character ``at``, where token ``first`` of ``left`` begins
    end = chunk
    left = _begins(model, text, 0, end)
    while end < len(text):
        width, splice = overlap, None
        while splice is None and end - width > at:
            start = end - width
            reach = min(len(text), start + max(chunk, 2 * width))
            right = _begins(model, text, start, reach)
            number = {begin: k for k, begin in reversed(list(enumerate(right)))}
            splice = next((k for k in range(first, len(left)) if left[k] > start and left[k] in number
                           and text[left[k]] == " " != text[left[k] - 1]), None)
            width *= 2
        if splice is None:  # no safe boundary behind ``at``: one longer chunk from there
            end = min(len(text), at + 2 * (end - at))
            left = _begins(model, text, max(0, at - 1), end)
            first = left.index(at) if at else 0
        else:
            total += splice - first
            at, first, left, end = left[splice], number[left[splice]], right, reach
    return total + len(left) - first


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, chunk: int = 20_000, overlap: int = 200,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id long, n_bytes long, n_tokens long, over_limit boolean) of every row.

    Tokens are those of the sentencepiece model without begin, end or other
    added tokens; ``over_limit`` tells whether a text has more than ``limit``.
    Null texts count as empty. The model file must lie at ``model_path`` on
    every executor.
    """

    def count(c: dict) -> dict:
        texts = c["text"].to_pylist()
        short = list({t for t in texts if len(t) <= chunk})
        counts = dict(zip(short, map(len, _model(model_path)[0].encode(short, num_threads=1))))
        n = [counts[t] if t in counts else count_spliced(model_path, t, chunk, overlap) for t in texts]
        return {"doc_id": c["id"], "n_bytes": c["n_bytes"], "n_tokens": n,
                "over_limit": pa.array([x > limit for x in n])}

    text = F.coalesce(F.col(text_col), F.lit(""))
    return map_rows(docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"),
                                F.octet_length(text).cast("long").alias("n_bytes")), count,
                    "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
