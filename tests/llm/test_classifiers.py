"""Classifiers learn made-up labels and are held to rows they have not seen."""

import random

import numpy as np
import pandas as pd
import pytest

from apportion.llm import language, licences, quality, toxicity

RNG = random.Random(4)
SYLLABLES = {"aa": "ba ke mi tor lan".split(), "bb": "schu zen grö flü anz".split()}


def _text(lang, n=40):
    return " ".join("".join(RNG.choices(SYLLABLES[lang], k=3)) for _ in range(n)) + "."


def test_language_of_unseen_texts(spark):
    rows = [(i, _text(lang), lang, "x") for i, lang in enumerate(["aa", "bb"] * 40)] + [(900, None, "aa", "x"), (901, "x", None, "x")]
    schema = "doc_id long, text string, lang string, score string"
    trees = language.train_language_trees(spark.createDataFrame(rows, schema), documents_per_language=30)
    new = [(1, _text("aa"), None, "clash"), (2, _text("bb", 4000), None, None), (3, None, None, None), (4, "", None, None),
           (5, "12 !?", None, None), (None, _text("aa"), None, None), (1, _text("bb"), None, None)]
    found = language.identify_language(spark.createDataFrame(new, schema), trees)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    rows = found.collect()
    assert [r.lang_pred for r in rows] == ["aa", "bb", "und", "und", "und", "aa", "bb"]
    assert all(0 <= r.score <= 1 for r in rows)
    empty = spark.createDataFrame([], schema)
    assert language.train_language_trees(empty) is None
    assert language.identify_language(empty, None).count() == 0


def test_code_length_is_the_sum_of_byte_codes():
    counts = [("aa", int(r), 1) for text in ("abab", "abcb") for r in language.byte_runs(text.encode(), language.ORDER + 1)]
    trees = language.build_trees(pd.DataFrame(counts, columns=["lang", "run", "count"]).groupby(["lang", "run"], as_index=False).sum())
    # The first byte is an a after the empty start in both texts: count 2 of 2 + 1 kind.
    assert trees.code_lengths("a")[0] == pytest.approx(-np.log2(2 / 3))
    # A byte never seen escapes every context and costs 8 bits at last.
    escape = sum(-np.log2(k / (n + k)) for n, k in ((2, 1), (2, 1), (2, 1), (2, 1), (8, 3)))
    assert trees.code_lengths("z")[0] == pytest.approx(escape + 8)


def test_long_texts_are_coded_in_pieces(monkeypatch):
    runs = language.byte_runs(_text("aa", 300).encode(), language.ORDER + 1)
    trees = language.build_trees(pd.DataFrame({"lang": "aa", "run": runs, "count": 1}).groupby(["lang", "run"], as_index=False).sum())
    text = _text("bb", 100) + _text("aa", 100)
    whole = trees.code_lengths(text)
    monkeypatch.setattr(language, "PIECE", 7)
    assert trees.code_lengths(text) == pytest.approx(whole)


def test_quality_of_unseen_documents(spark):
    good = lambda: _text("aa", 60)
    bad = lambda: " ".join(w.upper() + "!!" for w in _text("aa", 60).split())
    docs = spark.createDataFrame([(i, bad() if i % 3 == 0 else good(), "x") for i in range(300)] + [(None, "x", "x")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(250, None), (None, 1)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    scored = quality.score_quality(docs, model)
    assert scored.columns == docs.columns
    unseen = {r.doc_id: r.score for r in scored.where("doc_id >= 200").collect()}
    assert all((score > 0.5) == (i % 3 > 0) for i, score in unseen.items())
    odd = spark.createDataFrame([(1, None), (1, ""), (2, "a " * 200_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    untrained = quality.train_quality(docs.limit(0), labels.limit(0))
    assert {r.score for r in quality.score_quality(odd, untrained).collect()} == {0.5}


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(3)
    x = rng.random((2000, len(quality.FEATURES)))
    y = ((x[:, 1] > 0.5) ^ (x[:, 4] > 0.5)).astype(float)
    model = quality.fit(x[:1500], y[:1500])
    assert ((model.score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.9


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distance():
    entries = {"moron": 1.0, "worm": 2.0, "disgusting": 3.0, "sna*": 4.0}
    automaton, rng = toxicity.LexiconAutomaton(entries), random.Random(1)
    words = ["".join(rng.choices("mornwdisgut", k=rng.randint(1, 11))) for _ in range(1500)]
    for base in ("moron", "worm", "disgusting"):
        for _ in range(300):
            word = list(base)
            for _ in range(rng.randint(0, 3)):
                word[rng.randrange(len(word))] = rng.choice(["", "x", "mo"])
            words.append("".join(word) or "x")
    for word in words:
        near = [(_distance(word, e), -s) for e, s in entries.items()
                if not e.endswith("*") and _distance(word, e) <= toxicity.allowed_errors(e)]
        want = (min(near)[0], -min(near)[1]) if near else None
        assert automaton.match(word) == want, word
    assert automaton.match("snake") == (0, 4.0) and automaton.match("sn") is None


def test_toxicity_of_unseen_documents(spark):
    # Made-up insults; the labels follow them.
    def text(toxic):
        words = _text("aa", 30).split()
        return " ".join([*words, *RNG.choices(["zorkface", "blimpo"], k=3)] if toxic else words)

    docs = spark.createDataFrame([(i, text(i % 4 == 0)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (350, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    assert {"zorkface", "blimpo"} <= set(model.lexicon)
    unseen = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).where("doc_id >= 300").collect()}
    assert all((score > 0.5) == (i % 4 == 0) for i, score in unseen.items())
    odd = spark.createDataFrame([(1, None), (1, ""), (2, "a " * 100_000)], "doc_id long, text string")
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(odd, model).collect())
    assert toxicity.train_toxicity(docs.limit(0), labels.limit(0)).lexicon == {}


def test_inflected_terms_allow_typing_errors(spark):
    # Made-up insult in three forms: their common stem marks more texts than any form.
    forms = ["zorkface", "zorkfaces", "zorkfaced"]
    rows = [(f"plain words {forms[i % 3]}", 1) if i % 2 else ("plain words only", 0) for i in range(120)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, label long"), 5, 18.0, 200)
    assert any(entry.endswith(toxicity.STEM) for entry in lexicon)
    automaton = toxicity.LexiconAutomaton(lexicon)
    assert automaton.match("zorkfacing")[0] == 0 and automaton.match("zrkface")[0] == 1


def test_quoted_insults_weigh_less():
    matches = toxicity.TokenMatches(toxicity.LexiconAutomaton({"zorkface": 5.0}))
    model = toxicity.ToxicityModel({"zorkface": 5.0}, toxicity.PRIOR)
    abuse, misspelled, quoted = (model.score(np.array([toxicity.hit_features(t, matches)]))[0] for t in (
        "you are a zorkface again", "you are a zorkfase again", 'the word "zorkface" is rude'))
    assert abuse > misspelled > quoted


@pytest.mark.parametrize("text,quoted", [
    ('"Hello," he went, you zorkface, go "home" now', False), ('he went "you zorkface" and left', True),
    ('the "zorkface" left', True), ("the « zorkface » left", True), ('a " zorkface " left', True),
    ('"yes" zorkface, go', False), ('„Du zorkface!“ rief er', True), ("« oui » zorkface « non »", False),
    ("she called him a zorkface", True), ("zorkface", False)])
def test_only_paired_marks_quote(text, quoted):
    tokens = text.split()
    assert toxicity.is_quoted(tokens, next(k for k, t in enumerate(tokens) if "zorkface" in t)) == quoted


def test_licences(spark):
    notices = ["Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3.",
               "Licensed under CC BY-NC 4.0."]
    rows = [(i, _text("aa") + "\n" + "the end of the day under the sun") for i in range(60)]
    rows += [(100 + k, f"intro line\n{notice}\nmore") for k, notice in enumerate(notices)]
    rows += [(200, None), (201, ""), (None, notices[0]), (202, "the MIT team met under the bridge"), (203, "a b " * 50_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, grams string")
    found = licences.find_licences(docs, licences.train_licences(docs))
    assert sorted((str(r.doc_id), r.paragraph, r.family) for r in found.collect()) == [
        ("100", 1, "mit"), ("101", 1, "gpl"), ("102", 1, "creative-commons"), ("None", 0, "mit")]
    wrapped = """The MIT License (MIT)

Copyright (c) 2020 Some Body

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software."""
    commented = "x = 1\n# Redistribution and use in source\n# and binary forms, with or without\n# modification, are permitted\ny = 2"
    files = spark.createDataFrame([(1, wrapped), (2, commented)], "doc_id long, text string")
    found = licences.find_licences(files, licences.train_licences(docs)).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [(1, "mit"), (2, "bsd")]
    headers = {
        1: "Copyright (c) 2020, Some Body\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or\n"
           "without modification, are permitted provided that the following conditions are met:",
        2: "Licensed under the Academic Free License, Version 3.0", 3: "// SPDX-License-Identifier: MIT",
        4: "/* SPDX-License-Identifier: GPL-2.0-only */", 5: "# SPDX-License-Identifier: Apache-2.0",
        6: "This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0",
        7: "Copyright 2021 Some Body. All rights reserved.", 8: "Distributed under the Boost Software License, Version 1.0."}
    found = licences.find_licences(spark.createDataFrame(list(headers.items()), "doc_id long, text string"),
                                   licences.train_licences(docs)).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [
        (1, "bsd"), (3, "mit"), (4, "gpl"), (5, "apache"), (6, "eclipse"), (7, "proprietary"), (8, "boost")]
    assert licences.find_licences(docs.limit(0), licences.train_licences(docs.limit(0))).count() == 0
