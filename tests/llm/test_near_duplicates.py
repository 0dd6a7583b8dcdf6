import random
from itertools import combinations

import numpy as np
import pytest

from apportion.llm.near_duplicates import connected_components, drop_near_duplicates, link_near_duplicates, parity

SCHEMA = "doc_id long, text string, node string"


def _components(texts, words, percent=80):
    """Brute force: every pair of shingle sets compared."""
    sets, parent = {}, {}
    for i, text in texts.items():
        tokens = (text or "").lower().split()
        size = min(words, len(tokens))
        sets[i] = {tuple(tokens[k:k + size]) for k in range(len(tokens) - size + 1)} if tokens else set()
        parent[i] = i

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in texts}


@pytest.mark.parametrize("words,percent", [(2, 80), (5, 80), (2, 50)])
def test_components_equal_brute_force(spark, words, percent):
    rng = random.Random(words)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = {}
    for group in range(12):
        base = [word() for _ in range(rng.choice([1, 3, 12, 60, 200]))]
        for copy in range(rng.choice([1, 2, 9])):
            edited = list(base)
            for _ in range(rng.choice([0, 1, 2])):
                edited[rng.randrange(len(edited))] = word()
            texts[len(texts) * 7 % 1009] = " ".join(edited).upper() if copy % 2 else "\t".join(edited)
    texts |= {2001: "", 2002: None, 2003: " \n ", 2004: "one", 2005: "ONE", 2006: "long " * 30_000}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_duplicates(docs, words, percent).collect()}
    assert found == _components(texts, words, percent)


def test_texts_unlike_the_centre_of_their_group_are_linked(spark):
    rng = random.Random(5)
    texts = {}
    for chain in range(5):
        words, at = [f"w{rng.randrange(10**6)}" for _ in range(600)], 0
        for _ in range(40):
            texts[len(texts)] = " ".join(words[at:at + 100])
            at += rng.choice([6, 8, 10])
    docs = spark.createDataFrame([(i, t, None) for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_duplicates(docs, 2).collect()}
    assert found == _components(texts, 2)


def test_pairs_within_a_large_template_group_are_linked(spark):
    template = [f"t{k}" for k in range(86)]
    # Any two texts share the template, 75 per cent; the two of a pair also share four words more, 82 per cent.
    texts = {i: " ".join([*template, *(f"p{i // 2}-{k}" for k in range(4)), *(f"o{i}-{k}" for k in range(10))])
             for i in range(2000)}
    docs = spark.createDataFrame([(i, t, None) for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: r.component_id for r in link_near_duplicates(docs, 1).collect()}
    assert found == {i: i - i % 2 for i in texts}


def test_bitmaps_never_differ_more_than_the_sets():
    rng = np.random.default_rng(1)
    for size in (1, 30, 400, 6000):
        pool = np.unique(rng.integers(0, 2**63, size + 9, dtype=np.uint64))
        for share in (0.0, 0.1, 0.5):
            a, b = (pool[rng.random(len(pool)) >= share] for _ in range(2))
            bits = np.unpackbits(np.frombuffer(parity(a), np.uint8) ^ np.frombuffer(parity(b), np.uint8))
            assert bits.sum() <= len(np.setxor1d(a, b))


def test_one_of_each_group_stays(spark):
    text = "a b c d e f g h"
    rows = [(3, text, None), (1, text, "x"), (2, "other words stand here alone", None), (None, text, None), (4, None, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "node"]
    assert {r.doc_id for r in kept.collect()} == {1, 2, None, 4}
    repeated = spark.createDataFrame([(1, text, "x"), (1, text, "x")], SCHEMA)
    assert drop_near_duplicates(repeated).count() == 2
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {i: 1 for i in range(2, 41)} | {101: 100}
