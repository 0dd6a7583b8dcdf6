"""Spelling variants: which words of a corpus differ by one letter, and which form is meant.

The words are sorted and their prefixes numbered as the nodes of a trie; the
reversed words give the nodes of a trie of suffixes.  A word then is a chain of
integer pairs (prefix node, suffix node).  Two words that differ in one letter
agree on the pair around the skipped position; a word with a letter more than
another agrees, around that letter, with a pair that splits the other.  Joining
the pairs finds exactly these neighbours: as the skipped letter is the only
difference, a pair is shared by no more words than there are letters.

A word's form is its most frequent neighbour, if that one is frequent enough
to take the word for a misspelling.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructType

from apportion.llm.common import staged

LETTERS = "A-Za-zÀ-ÿ"
# Distinct words that a task counts before it hands the counts on.
WORDS_AT_ONCE = 300_000
# Nodes are numbered within tasks; the task stands above these bits.
TASK_BITS = 40
# Every step to a form multiplies the count by the ratio, so a few doublings reach the end of any chain.
MOST_COUNT = 2**63


def count_words(docs: DataFrame, least_letters: int = 6, least_count: int = 5, text_col: str = "text") -> DataFrame:
    """(word, n) for the runs of Latin letters with enough letters and occurrences in all texts; A-Z are lower-cased."""
    run = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                counts.update(run.findall(text.encode().lower().decode()))
                if len(counts) > WORDS_AT_ONCE:
                    yield pd.DataFrame(counts.items(), columns=["word", "n"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "n"])

    return (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def _common_start(a: str, b: str) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def number_nodes(words: DataFrame, key: str, nodes: str) -> DataFrame:
    """``words`` with the trie nodes of all prefixes of ``key``, the empty one first, in array ``nodes``.

    ``key`` is unique.  Node numbers rise with the sorted words.  A node that the
    words of several tasks share has a number in each; ``<nodes>_edge`` marks the
    first and last words of the tasks, from which :func:`shared_nodes` tells them.
    """
    edge = f"{nodes}_edge"

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TaskContext.get().partitionId() << TASK_BITS
        before, chain, held = "", [0], None
        for batch in batches:
            chains = []
            for word in batch[key]:
                same = _common_start(before, word)
                chain = chain[:same + 1] + list(range(counter + 1, counter + 1 + len(word) - same))
                counter += len(word) - same
                before = word
                chains.append(chain)
            batch = batch.assign(**{nodes: chains, edge: False})
            if held is None:
                batch.iloc[:1, batch.columns.get_loc(edge)] = True
            # The last word is known only when no batch follows.
            if len(batch):
                if held is not None:
                    yield held
                held = batch
        if held is not None:
            held.iloc[-1:, held.columns.get_loc(edge)] = True
            yield held

    schema = StructType(words.schema.fields).add(nodes, ArrayType(LongType())).add(edge, BooleanType())
    return words.repartitionByRange(key).sortWithinPartitions(key).mapInPandas(number, schema)


def shared_nodes(numbered: DataFrame, key: str, nodes: str) -> dict[int, int]:
    """The first number of each node that has several; two words of every task decide."""
    edges = numbered.where(f"{nodes}_edge").select(key, nodes).toPandas()
    first: dict[int, int] = {}
    before, chain, task = "", [0], None
    for word, own in sorted(zip(edges[key], edges[nodes]), key=lambda edge: edge[1][-1]):
        if own[-1] >> TASK_BITS != task:
            same = _common_start(before, word)
            first.update((int(a), int(b)) for a, b in zip(own[1:same + 1], chain[1:same + 1]))
        before, chain, task = word, [first.get(int(a), int(a)) for a in own], own[-1] >> TASK_BITS
    return first


def near_words(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbers the words of ``words`` (word, n) and finds all that differ by one letter inserted, deleted or replaced.

    Returns the dictionary (id, word, n), where ids rise with the words in
    code-point order, and the neighbours (id, near, near_n), each in both directions.
    """
    forward = staged(number_nodes(words.select("word", "n"), "word", "prefixes"), "word-prefixes")
    reverse = forward.select("word", "n", "prefixes", F.reverse("word").alias("drow"))
    both = staged(number_nodes(reverse, "drow", "suffixes"), "word-suffixes")
    first_prefix, first_suffix = shared_nodes(forward, "word", "prefixes"), shared_nodes(both, "drow", "suffixes")

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            before, after, lengths = [], [], batch["word"].str.len().to_numpy()
            for chains, first, out in ((batch["prefixes"], first_prefix, before), (batch["suffixes"], first_suffix, after)):
                out += [[first.get(node, node) for node in chain.tolist()] for chain in chains]
            # Around each letter first, then between the letters.
            around = pd.DataFrame({
                "before": np.concatenate([b[:-1] for b in before]), "after": np.concatenate([a[-2::-1] for a in after]),
                "id": np.repeat([b[-1] for b in before], lengths), "n": np.repeat(batch["n"].to_numpy(), lengths), "skips": True,
                # Without any letter of a run of equal ones the same word is left; the first stands for all.
                "shortens": np.concatenate([[x != y for x, y in zip(word, " " + word)] for word in batch["word"]])})
            between = pd.DataFrame({
                "before": np.concatenate(before), "after": np.concatenate([a[::-1] for a in after]),
                "id": np.repeat([b[-1] for b in before], lengths + 1), "n": np.repeat(batch["n"].to_numpy(), lengths + 1),
                "skips": False, "shortens": False})
            yield pd.concat([around, between])

    parts = staged(both.select("word", "n", "prefixes", "suffixes").mapInPandas(
        pairs, "before long, after long, id long, n long, skips boolean, shortens boolean"), "word-pairs")
    other = parts.toDF("before", "after", "near", "near_n", "near_skips", "near_shortens")
    near = parts.join(other, ["before", "after"]).where(
        (F.col("id") != F.col("near")) & F.when(F.col("skips"), F.col("near_skips") | F.col("shortens")).otherwise(F.col("near_shortens")))
    return both.select(F.element_at("prefixes", -1).alias("id"), "word", "n"), near.select("id", "near", "near_n")


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The form and root of every word of ``words`` (word, n).

    A word's ``form`` is its neighbour of largest n, by :func:`near_words`, ties
    going to the first in code-point order, if that n is at least ``ratio``
    times, 2 or more, the word's own; otherwise null.  ``root`` is where following the
    forms ends, the word itself if it has none.  ``n_near`` counts the neighbours
    and ``form_n`` is the n of the form.  Words are distinct and not null, and n
    is positive; other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms never lead back")
    dictionary, near = near_words(words)
    best = near.groupBy("id").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    known = staged(dictionary.join(best, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.col1") >= ratio * F.col("n"), F.col("best.near")).alias("form_id")), "spellings")
    roots = known.where("form_id is not null").select("id", F.col("form_id").alias("root_id"))
    steps = 1
    while ratio**steps < MOST_COUNT:
        onward = roots.toDF("root_id", "next_id")
        roots = staged(roots.join(onward, "root_id", "left").select(
            "id", F.coalesce("next_id", "root_id").alias("root_id")), "spelling-roots")
        steps *= 2
    names = known.select("id", "word", "n")
    return (known.join(roots, "id", "left")
            .join(names.toDF("form_id", "form", "form_n"), "form_id", "left")
            .join(names.select("id", "word").toDF("root_id", "root"), "root_id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Forms and roots of the words of all texts; null texts hold none.  See :func:`group_spellings`."""
    return group_spellings(staged(count_words(docs, text_col=text_col), "words"))
