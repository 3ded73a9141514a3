"""Near duplicates, repeated passages, benchmark items and neighbours against plain searches."""

from itertools import combinations

import numpy as np
import pytest

from billflow.llm import neardup
from billflow.llm.decontaminate import contained_items
from billflow.llm.neardup import near_duplicates
from billflow.llm.neighbours import nearest_neighbours
from billflow.llm.substrings import remove_repeats


def runs(text, n, lower=True):
    words = (text or "").encode()
    words = (words.lower() if lower else words).split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def plain_groups(texts, n, percent):
    sets, group = {i: runs(t, n) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in combinations(texts, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, texts):
    for n, percent in ((3, 85), (5, 80)):
        rows = near_duplicates(docs, n, percent).collect()
        assert len(rows) == len(texts)
        assert {r.doc_id: tuple(r)[1:] for r in rows} == plain_groups(texts, n, percent)


def test_near_duplicates_dealt_into_many_blocks(docs, texts, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 100)
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs, 3, 85).collect()}
    assert got == plain_groups(texts, 3, 85)


def test_near_duplicates_refuse_thresholds_that_would_lose_links():
    with pytest.raises(ValueError, match="50 or more"):
        near_duplicates(None, percent=49)


def test_signatures_within_the_distance_share_a_key():
    random = np.random.default_rng(1)
    for errors in (0, 5, 17, 22, 31):
        near = random.integers(0, 1 << 16, (2000, neardup.CELLS), np.uint16)
        other = near.copy()
        for row in other:
            row[random.choice(neardup.CELLS, errors, replace=False)] ^= 1
        keys = neardup.chunk_keys(near, errors) == neardup.chunk_keys(other, errors)
        assert keys.any(axis=1).all()


def test_repeated_passages_equal_a_scan_in_order_of_ids(docs, texts):
    for window in (7, 50):
        seen, want = {}, {}
        for i in sorted(texts):
            words = (texts[i] or "").encode().split()
            gone = set()
            for k in range(len(words) - window + 1):
                if seen.setdefault(tuple(words[k:k + window]), i) < i:
                    gone |= set(range(k, k + window))
            want[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
        assert {r.doc_id: tuple(r)[1:] for r in remove_repeats(docs, window).collect()} == want


def test_benchmark_items_equal_exact_containment(spark, docs, texts):
    items = {1: " ".join(texts[3].split()[5:75]), 2: " ".join(texts[10].split()[:30]) + " unknown words follow here now",
             3: "four words are few", 4: None, 5: "none of this occurs in any text at all"}
    frame = spark.createDataFrame(list(items.items()), "item_id long, text string")
    items |= {6: " ".join(texts[3].split()[7:10]).upper(), 7: texts[10].split()[3], 8: " "}  # too short for a shingle
    frame = spark.createDataFrame(list(items.items()), "item_id long, text string")
    lengths = {i: min(5, len((t or "").split())) for i, t in items.items()}
    want = {(d, i) for d, t in texts.items() for i, n in lengths.items()
            if n and len(own := (t or "").split()) >= n and len(runs(items[i], n) & runs(" ".join(own), n)) >= 0.8 * len(runs(items[i], n))}
    assert {(3, 6), (10, 7)} <= want
    got = {(r.doc_id, r.item_id) for r in contained_items(docs, frame).collect()}
    assert got == want and len(want) > 5
    assert contained_items(docs, frame.where("false")).count() == 0


def test_benchmark_items_that_share_an_id_are_all_found(spark):
    first, second = "one two three four five six seven", "red green blue black white grey"
    items = spark.createDataFrame([(0, first), (0, second), (0, second)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"a {first}"), (2, f"{second} b"), (3, "one two three four five red green blue")],
                                 "doc_id long, text string")
    assert sorted(tuple(r) for r in contained_items(docs, items).collect()) == [(1, 0, 3, 3, 1.0), (2, 0, 2, 2, 1.0)]


def test_neighbours_find_most_and_order_ties_by_id(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(600, 24)) * random.choice([0.3, 1, 5], (600, 1))
    vectors[100:140] = vectors[99]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 24), (903, [float("nan")] * 24), (904, [None] + [1.0] * 23)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), k=10).collect():
        got.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert set(got) == set(range(0, 600, 20))
    found = 0
    for i, near in got.items():
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        best = np.lexsort((np.arange(600), -np.round(scores, 9)))[:10].tolist()
        found += len(set(best) & set(near.values()))
    assert found >= 0.9 * 10 * len(got)
    assert [got[120][k] for k in range(1, 11)] == list(range(99, 109))


def test_neighbours_are_all_found_where_buckets_hold_too_few(spark):
    random = np.random.default_rng(5)
    few = random.normal(size=(6, 64))
    tight = few[0] + 0.01 * random.normal(size=(200, 64))
    for vectors, queries, want in ((few, range(6), 5), (np.vstack([tight, -few[:1]]), [200], 20)):
        rows = [(i, v.tolist()) for i, v in enumerate(vectors)] * 25  # repeated rows take no places
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        rows = nearest_neighbours(frame, frame.where(frame.vec_id.isin(list(queries)))).collect()
        for i in queries:
            best = [int(j) for j in np.argsort(-(vectors @ vectors[i])) if j != i][:20]
            assert [r.vec_id for r in sorted(rows, key=lambda r: r.rank) if r.query_id == i] == best and len(best) == want


def test_empty_tables(nothing, docs):
    assert near_duplicates(nothing).count() == remove_repeats(nothing).count() == 0
