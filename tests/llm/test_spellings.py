import random
from collections import Counter

import pytest

from apportion.llm.spellings import count_words, group_spellings, near_words, spelling_variants


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_groups(words, ratio):
    near = {w: [v for v in words if one_letter_apart(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words[form[w]] if form[w] else None) for w, n in words.items()}


@pytest.mark.parametrize("ratio", [2, 5])
def test_groups_match_comparing_all_words(spark, many_tasks, ratio):
    # Made-up words over few letters, so that most have neighbours, with runs of equal letters and a long chain of forms.
    draw = random.Random(12)
    words = {"".join(draw.choices("abéz", k=draw.randint(1, 7))): draw.choice([1, 5, 5, 25, 130]) for _ in range(350)}
    words |= {"x" * k + "y" * (12 - k): 6**k for k in range(13)} | {"q" * 3_000: 9, "q" * 2_999: 90}
    rows = [(w, n, "other") for w, n in words.items()]
    found = group_spellings(spark.createDataFrame(rows, "word string, n long, root string").repartition(5), ratio)
    assert {r.word: tuple(r)[1:] for r in found.collect()} == plain_groups(words, ratio)


def test_neighbours_come_once_in_each_direction(spark, many_tasks):
    words = spark.createDataFrame([("aab", 1), ("ab", 2), ("aaab", 3), ("cb", 4), ("b", 5)], "word string, n long")
    dictionary, near = near_words(words)
    names = {r.id: r.word for r in dictionary.collect()}
    assert [names[i] for i in sorted(names)] == ["aaab", "aab", "ab", "b", "cb"]
    pairs = Counter((names[r.id], names[r.near]) for r in near.collect())
    assert pairs == Counter({(a, b): 1 for a in names.values() for b in names.values() if one_letter_apart(a, b)})


def test_words_of_texts(spark):
    texts = ["Jurisdiction jurisdiction, JURISDICTION! jurisdiction/jurisdiction short", "Élèves Élèves élèves", None, "", "jurisdicton " * 5,
             "jurisdiction " * 20, "Élèves " * 3]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    assert {r.word: r.n for r in count_words(docs).collect()} == {"jurisdiction": 25, "jurisdicton": 5, "Élèves": 5}
    assert {r.word: r.form for r in spelling_variants(docs).collect()} == {"jurisdiction": None, "jurisdicton": "jurisdiction", "Élèves": None}
    assert spelling_variants(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        group_spellings(docs, ratio=1)
