"""Texts cut at spaces where a byte-level BPE pre-tokenizer always cuts too.

The split pattern of these tokenizers starts a new match at every space that
has a character other than white space before or behind it, and matches on
each side of the cut are the same with and without the other side. So each
distinct part needs to be encoded once only.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: Distinct parts that an encoder remembers; about 250 MB at most.
REMEMBERED = 1_200_000

_TWO_SPACES = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S) | (?=\S)")
_LINE = "\ud800"  # stands for a line break before a part; no text can hold it
_WORD = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")  # always one match of the split pattern
_OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]


def _spaces_meet(text: str) -> bool:
    """Whether two characters of white space are side by side; plain searches decide most texts."""
    if any(c in text for c in _OTHER_SPACES):
        return _TWO_SPACES.search(text) is not None
    return "  " in text or "\n\n" in text or " \n" in text or "\n " in text


def parts(text: str) -> list[str]:
    """The text cut at such spaces, and at single line breaks; ``spelt`` gives a part but the first in full."""
    return _CUT.split(text) if _spaces_meet(text) else text.replace("\n", " " + _LINE).split(" ")


def spelt(part: str) -> str:
    """A part with the space or line break before it."""
    return "\n" + part[1:] if part[:1] == _LINE else " " + part


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(sorted({*range(256)} - {*plain}))}


def _joined(some: list[str]) -> str:
    """The parts in full, one after the other."""
    return (" " + " ".join(some)).replace(" " + _LINE, "\n")


def _byte_ends(text: str, lengths: np.ndarray) -> np.ndarray:
    """Where pieces of so many characters end in the UTF-8 bytes of the text that they make up."""
    ends = np.cumsum(lengths)
    if text.isascii():
        return ends
    held = np.frombuffer(text.encode(), np.uint8)
    return np.append(np.flatnonzero(held & 0xC0 != 0x80), len(held))[ends]


def _has_mark(part: str) -> bool:
    """Whether a part ends with a letter and a comma or full stop, which are never in one token."""
    return part[-1:] in (",", ".") and part[-2:-1].isalpha()


class PartEncoder(dict):
    """Token ids of texts from a tokenizer file; remembers the ids of distinct parts."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.n_bytes[number] = len(token)  # one character stands for each byte
        self.characters = _byte_characters()
        self.model = self.tokenizer.model
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.is_word = _WORD.fullmatch if not any(_WORD.fullmatch(t.content.strip()) for t in added) else lambda part: None
        self.marks = {mark: self.tokenizer.encode(mark, add_special_tokens=False).ids[0] for mark in ",."}
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.new, self.ids = [], np.zeros(1, np.uint32)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __missing__(self, part: str) -> int:
        number = self[part] = len(self)
        self.new.append(part)
        return number

    def _in_characters(self, word: str) -> str:
        """A word and the space before it, with a character for each byte."""
        return self.characters[32] + (word if word.isascii() else word.encode().decode("latin-1").translate(self.characters))

    def _learn(self) -> None:
        """Encode the new parts: words by the model itself, others in long texts, where the tokens' bytes tell them apart."""
        words, marked, stems, plain, lone = [], [], [], [], []  # numbers of parts
        known = len(self.starts)
        for number, p in enumerate(self.new, known):
            if self.is_word(p):
                words.append(number)
                continue
            if _has_mark(p):
                marked.append(number)
                stems.append(self[p[:-1]])  # new ones join the list
                continue
            inner = p[1:] if p[:1] == _LINE else p
            (plain if inner and inner == inner.strip() else lone).append(number)
        held = [self.new[n - known] for n in plain]
        texts = [_joined(held[k:k + 2000]) for k in range(0, len(held), 2000)]
        apart = [spelt(self.new[n - known]) for n in lone]
        lengths = np.fromiter(map(len, held), np.int64, len(held)) + 1
        lengths -= np.fromiter((p[0] == _LINE for p in held), np.int64, len(held))
        ends = _byte_ends("".join(texts + apart), np.concatenate([lengths, np.array([len(w) for w in apart], np.int64)]))
        found = self.tokenizer.encode_batch_fast(texts + apart, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *[np.array(e.ids, np.uint32) for e in found]])
        stops = np.searchsorted(np.cumsum(self.n_bytes[ids]), ends, side="left") + 1
        begins = np.concatenate([np.zeros(1, np.int64), stops])[:-1]
        self.starts, self.counts = (np.concatenate([x, np.zeros(len(self.new), np.int64)]) for x in (self.starts, self.counts))
        numbers = np.array(plain + lone, np.int64)
        self.starts[numbers], self.counts[numbers] = begins + len(self.ids), stops - begins
        self.ids = np.concatenate([self.ids, ids, np.zeros(1, np.uint32)])
        if words:
            found = [[t.id for t in self.model.tokenize(self._in_characters(self.new[n - known]))] for n in words]
            counts = np.fromiter(map(len, found), np.int64, len(found))
            self.starts[words], self.counts[words] = len(self.ids) + np.cumsum(counts) - counts, counts
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32), np.zeros(1, np.uint32)])
        if marked:  # the stem's ids and one more, for the mark
            counts = self.counts[stems] + 1
            own = gather(self.ids, self.starts[stems], counts)
            behind = np.cumsum(counts)
            own[behind - 1] = [self.marks[self.new[n - known][-1]] for n in marked]
            self.starts[marked], self.counts[marked] = len(self.ids) + behind - counts, counts
            self.ids = np.concatenate([self.ids, own])
        self.new = []

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer gives them without added special tokens."""
        if len(self) > REMEMBERED:
            self._forget()
        cut = [parts(t) for t in texts]
        firsts = [np.array(e.ids, np.uint32)
                  for e in self.tokenizer.encode_batch_fast([c[0] for c in cut], add_special_tokens=False)]
        numbers = [np.fromiter(map(self.__getitem__, c[1:]), np.int64, len(c) - 1) for c in cut]
        if self.new:
            self._learn()
        return [np.concatenate([first, gather(self.ids, self.starts[n], self.counts[n])]) for first, n in zip(firsts, numbers)]


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``values[s:s + n]`` of each start and count, one after the other."""
    if not len(counts):
        return values[:0]
    before = np.cumsum(counts) - counts
    return values[np.repeat(starts - before, counts) + np.arange(before[-1] + counts[-1])]


@lru_cache(maxsize=2)
def encoder(path: str) -> PartEncoder:
    """This worker's encoder for a tokenizer file."""
    return PartEncoder(path)
