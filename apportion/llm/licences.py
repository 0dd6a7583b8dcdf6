"""Licence notices in documents, found with DataFrame operations only.

A multinomial logistic regression over word one- and two-grams reads every
paragraph and names a licence family or ``unknown``.  It is trained on notice
templates, whole and in part, against paragraphs of the corpus itself.  The
bar for a family is the highest probability that held-out corpus paragraphs
reach, and a family is reported only if one of its templates also covers the
paragraph, its name included if the template states it.  A paragraph is a line, or a line with those after it over which a
notice is wrapped.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apportion.llm.common import bounded_sample, staged
from apportion.sources.tables import read_table

UNKNOWN = "unknown"
# A notice may be wrapped over so many lines.
NOTICE_LINES = 8

# Usual notices of each licence family.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache",
               "you may not use this file except in compliance with the License",
               "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"],
    "mit": ["Released under the MIT License", "SPDX-License-Identifier: MIT", "This project is licensed under the terms of the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Use of this source code is governed by a BSD-style license", "Licensed under the BSD 3-Clause License",
            "SPDX-License-Identifier: BSD"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "it under the terms of the GNU General Public License as published by the Free Software Foundation",
            "Licensed under the GNU Lesser General Public License", "Released under the GNU Affero General Public License",
            "SPDX-License-Identifier: GPL", "SPDX-License-Identifier: LGPL", "SPDX-License-Identifier: AGPL"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
            "SPDX-License-Identifier: MPL"],
    "eclipse": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
                "Licensed under the Eclipse Public License", "SPDX-License-Identifier: EPL"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Licensed under the ISC License", "SPDX-License-Identifier: ISC"],
    "boost": ["Distributed under the Boost Software License, Version 1.0", "SPDX-License-Identifier: BSL"],
    "creative-commons": ["Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0", "Licensed under CC BY-NC 4.0",
                         "SPDX-License-Identifier: CC",
                         "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "public-domain": ["This is free and unencumbered software released into the public domain",
                      "To the extent possible under law, the author has waived all copyright and related rights"],
    "proprietary": ["All rights reserved", "Unauthorized copying of this file, via any medium, is strictly prohibited"],
}

# Words that name a family.  A template with such a word covers only paragraphs that name the family too.
NAMES = {"apache": "apache", "mit": "mit", "bsd": "bsd", "gpl": "gnu gpl lgpl agpl", "mpl": "mozilla mpl",
         "eclipse": "eclipse epl", "isc": "isc", "boost": "boost bsl", "creative-commons": "cc creative"}
# Formulas of this family also stand in the headers of others.
RESERVED = "proprietary"


def grams(text: Column) -> Column:
    """Distinct lower-case words and word pairs of a text."""
    words = F.filter(F.split(F.lower(text), r"[^a-z0-9.]+|\.(?=\s|$)"), lambda word: word != "")
    # The transform binds the words to a name, so that they are split once.
    return F.get(F.transform(F.array(words), lambda w: F.array_distinct(F.concat(w, _pairs(w)))), F.lit(0))


def _pairs(words: Column) -> Column:
    following = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    return F.filter(F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b)), lambda pair: pair.isNotNull())


# Pairs of these words are too common to open a paragraph to a closer look.
_COMMON = frozenset("a all and any as be by for in is it may not of on or the this to under with you".split())


def template_grams(spark: SparkSession) -> dict[str, list[list[str]]]:
    """Grams of the templates of each family."""
    rows = spark.createDataFrame([(f, t) for f, texts in TEMPLATES.items() for t in texts], "family string, text string")
    found: dict[str, list[list[str]]] = {family: [] for family in TEMPLATES}
    for family, known in rows.select("family", grams(F.col("text"))).collect():
        found[family].append(known)
    return found


def _strings(values: list[str]) -> Column:
    """Constant array; grams hold no line break."""
    return F.split(F.lit("\n".join(values)), "\n")


def _telling(templates: dict[str, list[list[str]]]) -> Column:
    """Word pairs of the templates that are not made of common words only."""
    return _strings(sorted({gram for known in templates.values() for one in known for gram in one
                            if " " in gram and not set(gram.split()) <= _COMMON}))


def _coverage(templates: list[list[str]]) -> Column:
    """Largest share of one of the templates that a paragraph's grams hold."""
    return F.greatest(F.lit(0.0), F.lit(0.0), *[F.size(F.array_intersect("grams", _strings(one))) / F.lit(len(one)) for one in templates])


def _named(family: str, known: list[str]) -> bool:
    """Whether the grams hold a name of the family."""
    return not set(NAMES.get(family, "").split()).isdisjoint(word for gram in known for word in gram.split())


def _family_coverage(family: str, templates: list[list[str]], pairs_only: bool) -> Column:
    """Coverage by the templates of a family; those that name it count only where the paragraph does."""
    def part(named: bool) -> Column:
        chosen = [one for one in templates if _named(family, one) == named]
        return _coverage([[gram for gram in one if " " in gram] for one in chosen] if pairs_only else chosen)

    names = _strings(NAMES.get(family, "").split())
    return F.greatest(part(False), F.when(F.arrays_overlap("grams", names), part(True)).otherwise(F.lit(0.0)))


def _paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, r"[\r\n]+")).alias("paragraph", "text"))
    return lines.select("id", "paragraph", grams(F.col("text")).alias("grams"))


def _near_paragraphs(docs: DataFrame, telling: Column, id_col: str, text_col: str) -> DataFrame:
    """Lines that hold a telling word pair, each alone and ``wrapped``, joined with the lines after it."""
    lines = F.split(text_col, r"[\r\n]+")
    joined = F.transform("lines", lambda line, k: F.struct(line.alias("line"), F.array_join(
        F.slice("lines", k + 1, NOTICE_LINES), " ").alias("joined")))
    near = (docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), lines.alias("lines"))
            .select("id", "row", F.posexplode(joined).alias("paragraph", "text"))
            .where(F.arrays_overlap(grams(F.col("text.line")), telling)))
    pieces = F.array(F.struct(F.lit(False).alias("wrapped"), F.col("text.line").alias("text")),
                     F.struct(F.lit(True).alias("wrapped"), F.col("text.joined").alias("text")))
    return (near.select("id", "row", "paragraph", F.explode(pieces).alias("piece"))
            .select("id", "row", "paragraph", "piece.wrapped", grams(F.col("piece.text")).alias("grams")))


class LicenceModel:
    """A fitted classifier with the bar that each family must pass."""

    def __init__(self, templates: dict[str, list[list[str]]], vectors: CountVectorizerModel,
                 regression: LogisticRegressionModel, bars: dict[str, float]):
        self.templates, self.vectors, self.regression, self.bars = templates, vectors, regression, bars

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the likeliest ``family`` and its ``probability`` to rows with ``grams``."""
        names = _strings([UNKNOWN, *self.templates])
        scored = self.regression.transform(self.vectors.transform(rows))
        return scored.select(*rows.columns, F.get(names, F.col("prediction").cast("int")).alias("family"),
                             F.array_max(vector_to_array("probability")).alias("probability"))


def train_licences(docs: DataFrame, sample: int = 400, id_col: str = "doc_id", text_col: str = "text") -> LicenceModel:
    """Fit the classifier on the templates and the paragraphs of at most ``sample`` documents.

    Every template teaches its family as a whole and by each half, but not by a
    half that lacks the family's name if the whole states it.  Corpus
    paragraphs that hold less than a third of any template teach ``unknown``;
    half of them are kept back to set the bars.
    """
    spark = docs.sparkSession
    templates = template_grams(spark)
    names = [UNKNOWN, *templates]
    examples = [(float(names.index(family)), part) for family, known in templates.items() for one in known
                for part in (one, one[:len(one) // 2], one[len(one) // 2:]) if _named(family, part) == _named(family, one)]
    chosen = bounded_sample(docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_chosen_id")), "_chosen_id", sample)
    # Only the chosen documents are split into paragraphs.
    sampled = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_chosen_id"), "left_semi")
    corpus = _paragraphs(sampled, id_col, text_col)
    nearest = _coverage([one for known in templates.values() for one in known])
    negatives = staged(corpus.where(~F.arrays_overlap("grams", _telling(templates)) | (nearest < 1 / 3))
                       .select(F.lit(0.0).alias("label"), "grams", "id"), "licence-examples")
    kept_back = F.pmod(F.xxhash64("id"), F.lit(2)) == 1
    positives = spark.createDataFrame([*examples, (0.0, [])], "label double, grams array<string>")
    rows = positives.union(negatives.where(~kept_back).drop("id"))
    vectors = CountVectorizerModel.from_vocabulary(
        sorted({gram for known in templates.values() for one in known for gram in one}), "grams", "features")
    vectors.setBinary(True)
    regression = LogisticRegression(maxIter=40, regParam=0.001, family="multinomial").fit(
        vectors.transform(rows).select("label", "features").coalesce(1))
    model = LicenceModel(templates, vectors, regression, {})
    reached = model.predict(negatives.where(kept_back).drop("id", "label")).groupBy("family").agg(F.max("probability"))
    model.bars = {name: 0.5 for name in templates} | {f: max(0.5, p) for f, p in reached.collect() if f != UNKNOWN}
    return model


def find_licences(docs: DataFrame, model: LicenceModel, coverage: float = 0.6, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Licence notices of all documents, one row per paragraph that holds one.

    Returns ``id_col``, ``paragraph`` (the place of its first line in the text),
    ``family``, ``probability`` and ``coverage``, the share of a template's
    words and word pairs that the paragraph holds.  Null and empty texts hold
    no notice.  Rows with a null or repeated id are reported like others.
    Other columns are ignored.

    Only paragraphs that share a telling word pair with a template are
    classified: without one, no template can cover them.  Of joined lines, a
    template must also cover the word pairs, since single words of it may be
    scattered over them; they are reported once, and only if no line does alone.
    A reservation of rights within a few lines of a licence belongs to that
    licence and is not reported.
    """
    near = _near_paragraphs(docs, _telling(model.templates), id_col, text_col)
    found = model.predict(near).where(F.col("family") != UNKNOWN)
    covered, in_order, bar = F.lit(0.0), F.lit(0.0), F.lit(1.0)
    for name, known in model.templates.items():
        covered = F.when(F.col("family") == name, _family_coverage(name, known, pairs_only=False)).otherwise(covered)
        in_order = F.when(F.col("family") == name, _family_coverage(name, known, pairs_only=True)).otherwise(in_order)
        bar = F.when(F.col("family") == name, F.lit(model.bars[name])).otherwise(bar)
    notices = found.withColumn("coverage", covered).where(
        (F.col("probability") >= bar) & (F.col("coverage") >= coverage) & (~F.col("wrapped") | (in_order >= coverage)))
    place = Window.partitionBy("row", "family").orderBy("paragraph")
    repeated = F.coalesce(F.max("wrapped").over(place.rangeBetween(1 - NOTICE_LINES, -1)), F.lit(False))
    alone = ~F.min("wrapped").over(place.rangeBetween(0, NOTICE_LINES - 1))
    around = Window.partitionBy("row").orderBy("paragraph").rangeBetween(-NOTICE_LINES, NOTICE_LINES)
    licensed = F.max(F.col("family") != RESERVED).over(around)
    return (notices.withColumn("again", F.col("wrapped") & (repeated | alone)).where("not again")
            .withColumn("licensed", licensed).where((F.col("family") != RESERVED) | ~F.col("licensed"))
            .select(F.col("id").alias(id_col), "paragraph", "family", "probability", "coverage"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    docs = read_table(spark, base_dir, "documents")
    return find_licences(docs, train_licences(docs))
