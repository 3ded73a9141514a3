"""Differences between sources against a plain count of terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from billflow.llm import divergence
from billflow.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def excess(p, q):
    return (p - q) ** 2 // q


def plain_divergence(rows, most=200):
    held_by, counts, out = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter)), set()
    for text, lang, source in rows:
        found = Counter(TERM.findall((text or "").translate(LOWER)))
        counts[lang or ""][source or ""].update(found)
        held_by[lang or ""].update(found.keys())
    for lang, sources in counts.items():
        kept = [t for t, n in held_by[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        usual = shares(sum(sources.values(), Counter()))
        by_source = {s: shares(c) for s, c in sources.items()}
        for source, p in by_source.items():
            parts = {"pair": [(sum(excess(p[t], q[t]) for t in kept), s) for s, q in by_source.items() if s != source],
                     "term": [(excess(p[t], usual[t]), t) for t in kept if sources[source][t] and p[t] > usual[t]]}
            for part, found in parts.items():
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, source, part, item, value, rank)
                        for rank, (value, item) in enumerate(found[:most if part == "term" else None], 1)}
    return out


def made_up_documents():
    pick = random.Random(3)
    words = [pick.choice("abcÄéß") * pick.choice((1, 2, 7, 8, 9, 15, 16, 17, 40, 200)) + pick.choice("xyZ") for _ in range(80)]
    rows = [(" ".join(pick.choices(words, k=pick.randint(0, 30))) + pick.choice(("", ".", "-İ9 ")),
             pick.choice(("en", "de", None, "")), pick.choice("stuvw")) for _ in range(150)]
    return rows + [(None, "en", "s"), ("", "fr", "only"), ("", "fr", None), (rows[0][0], "en", "s"), ("a" * 100_000, "en", "t")]


def frame_of(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, total int")


def test_sources_equal_a_plain_count(spark):
    rows = made_up_documents()
    got = [tuple(r) for r in source_divergence(frame_of(spark, rows)).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergence(rows)
    assert source_divergence(frame_of(spark, rows).where("false")).count() == 0


def test_blocks_of_sources_and_terms_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SOURCES", 2)
    monkeypatch.setattr(divergence, "HELD", 40)
    rows = made_up_documents()
    got = source_divergence(frame_of(spark, rows), terms_per_source=3).collect()
    assert {tuple(r) for r in got} == plain_divergence(rows, most=3)


def test_shares_are_exact_for_large_counts():
    counts = np.array([0, 7, 10**10, 10**13 + 3, 10**14 - 1])
    want = [1 + 10**9 * (int(c) + 1) // (10**14 + 12_345) for c in counts]
    assert divergence.shares(counts, 10**14, 12_345).tolist() == want
