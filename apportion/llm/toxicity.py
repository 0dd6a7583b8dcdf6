"""Toxic documents by an error-tolerant lexicon and the words around each hit.

The lexicon holds whole words and word stems, learned from labelled documents.
Its trie is intersected with Levenshtein automata: one pass over a word finds
every entry within the allowed number of typing errors.  The combined automaton
is built lazily, state by state, so most words leave it after a few letters.
Each hit is then read in its context: inside quotation marks or beside a
reporting verb it counts as quoted, otherwise as abuse.  A small logistic model
weighs exact, misspelled and quoted hits.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.common import bounded_sample, fold
from apportion.sources.tables import read_table

STEM = "*"
# An entry is at least this many times (as a logarithm) likelier in toxic texts.
LEAST_SEVERITY = 2.0
CONTEXT = 6
_WORD = re.compile(r"\w+")
_QUOTES = "\"'“”„«»‘’"
_PUNCTUATION = ".,;:!?()"
# Verbs that introduce someone else's words.
REPORTING = frozenset("said says wrote writes called calls quoted quotes replied told shouted dit disait "
                      "sagte sagt schrieb dijo dice escribió".split())


def allowed_errors(entry: str) -> int:
    """Typing errors allowed for a lexicon entry: none in stems, else one from five letters, two from ten."""
    if entry.endswith(STEM):
        return 0
    return (len(entry) >= 5) + (len(entry) >= 10)


class LexiconAutomaton:
    """Levenshtein automata of all entries, intersected with their trie.

    A state is the set of trie nodes that the letters so far can reach, each
    with its fewest errors; the empty state means that no entry can match.
    """

    def __init__(self, entries: dict[str, float]):
        self.children: list[dict[str, int]] = [{}]
        # By node: most errors that any entry below allows, and the entries that end here.
        self.budget: list[int] = [0]
        self.end: list[list[tuple[str, int, float]]] = [[]]
        for entry, severity in entries.items():
            at, errors = 0, allowed_errors(entry)
            self.budget[0] = max(self.budget[0], errors)
            for letter in entry.removesuffix(STEM):
                if letter not in self.children[at]:
                    self.children[at][letter] = len(self.children)
                    self.children.append({})
                    self.budget.append(0)
                    self.end.append([])
                at = self.children[at][letter]
                self.budget[at] = max(self.budget[at], errors)
            self.end[at].append((entry, errors, severity))
        self.states = [self._close({0: 0})]
        self.ends = [False]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[tuple[int, str], int] = {}

    def _close(self, nodes: dict[int, int]) -> frozenset[tuple[int, int]]:
        """Add the nodes reached by letters that the text leaves out."""
        queue = list(nodes.items())
        for node, errors in queue:
            for child in self.children[node].values():
                if errors + 1 <= self.budget[child] and errors + 1 < nodes.get(child, 99):
                    nodes[child] = errors + 1
                    queue.append((child, errors + 1))
        return frozenset(nodes.items())

    def _step(self, state: int, letter: str) -> int:
        nodes: dict[int, int] = {}
        for node, errors in self.states[state]:
            moves = [(node, errors + 1)] + [(child, errors + (own != letter)) for own, child in self.children[node].items()]
            for to, cost in moves:
                if cost <= self.budget[to] and cost < nodes.get(to, 99):
                    nodes[to] = cost
        closed = self._close(nodes)
        if closed not in self.numbers:
            self.numbers[closed] = len(self.states)
            self.states.append(closed)
            self.ends.append(any(self.end[node] for node, _ in closed))
        number = self.steps[state, letter] = self.numbers[closed]
        return number

    def _matches(self, state: int, stems_only: bool) -> list[tuple[int, float]]:
        return [(errors, -severity) for node, errors in self.states[state] for entry, allowed, severity in self.end[node]
                if errors <= allowed and (entry.endswith(STEM) or not stems_only)]

    def match(self, word: str) -> tuple[int, float] | None:
        """(errors, severity) of the entry nearest to ``word``, the most severe among equals, or None."""
        state, found = 0, []
        for letter in word:
            step = self.steps.get((state, letter))
            state = self._step(state, letter) if step is None else step
            if not self.states[state]:
                break
            if self.ends[state]:
                found += self._matches(state, stems_only=True)
        else:
            found += self._matches(state, stems_only=False)
        return (min(found)[0], -min(found)[1]) if found else None


class TokenMatches(dict):
    """Best match of each raw token, or None, remembered for frequent tokens."""

    def __init__(self, automaton: LexiconAutomaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, token: str) -> tuple[int, float] | None:
        found = [m for m in map(self.automaton.match, _WORD.findall(token.lower())) if m]
        if len(self) >= 1 << 18:
            self.clear()
        self[token] = best = min(found, key=lambda m: (m[0], -m[1]), default=None)
        return best


def _facing_mark(words: list[str], away: str) -> bool:
    """Whether the first quotation mark found encloses the place where the search starts.

    ``words`` lead away from that place, each spelled towards it.  A mark at the
    near end of a word belongs to another quotation.  A mark that stands alone
    encloses the place unless it is ``away``, which never does on this side.
    """
    for word in words:
        if len(word) == 1 and word in _QUOTES:
            return word != away
        if word and (word[-1] in _QUOTES or word[0] in _QUOTES):
            return word[-1] not in _QUOTES
    return False


def is_quoted(tokens: list[str], at: int) -> bool:
    """Whether the token stands inside one pair of quotation marks or near a reporting verb."""
    first = max(at - CONTEXT, 0)
    near = [t.strip(_PUNCTUATION) for t in tokens[first:at + CONTEXT + 1]]
    before, own, after = near[:at - first], near[at - first], near[at - first + 1:]
    opened = own[:1] != "" and own[:1] in _QUOTES or _facing_mark(before[::-1], "»")
    closed = own[-1:] != "" and own[-1:] in _QUOTES or _facing_mark([t[::-1] for t in after], "«")
    return opened and closed or any(t.lower().strip(_PUNCTUATION + _QUOTES) in REPORTING for t in [*before, own])


def hit_features(text: str | None, matches: TokenMatches) -> list[float]:
    """Summed, greatest and relative severity of abusive hits, misspelled and quoted hits, and length."""
    tokens = (text or "").split()
    hits = [(k, m) for k, m in enumerate(map(matches.__getitem__, tokens)) if m is not None]
    exact, wrong, quoted = [], 0, 0
    for k, (errors, severity) in hits:
        if is_quoted(tokens, k):
            quoted += 1
        elif errors:
            wrong += 1
        else:
            exact.append(severity)
    return [np.log1p(sum(exact)), max(exact, default=0.0) / 5, min(10 * sum(exact) / max(len(tokens), 1), 3.0),
            np.log1p(wrong), np.log1p(quoted), np.log1p(len(tokens)) / 5]


# Weights that the fit starts from and keeps where the labels say nothing:
# exact hits weigh most, misspelled ones less, quoted ones hardly.
PRIOR = np.array([-3.0, 1.5, 1.0, 0.5, 1.0, 0.2, 0.0])


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    weights: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30)))


def _fit_weights(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards PRIOR."""
    full, w = np.column_stack([np.ones(len(y)), x]), PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(full @ w, -30, 30)))
        slope = full.T @ (y - p) - ridge * (w - PRIOR)
        step = np.linalg.solve((full * (p * (1 - p))[:, None]).T @ full + ridge * np.eye(len(w)), slope)
        w = w + np.clip(step, -2, 2)
    return w


def _entries(text: str) -> set[str]:
    """Words of a text as possible lexicon entries: whole, and as stems of four to eight letters."""
    words = {w for w in _WORD.findall(text.lower()) if len(w) >= 4}
    return words | {w[:k] + STEM for w in words for k in range(4, min(len(w), 9))}


def learn_lexicon(labelled: DataFrame, least_documents: int, least_evidence: float, size: int) -> dict[str, float]:
    """Entries that mark toxic texts of a (text, label) table, with their severity.

    Severity is the logarithm of how many times likelier a toxic text holds
    the entry than another; severity times the number of toxic texts is the
    evidence.  Entries are taken by evidence, the more specific first among
    equals.  A stem is skipped when a taken entry covers it or is covered by it.
    A whole word stays beside a stem that covers it, since only whole words allow
    typing errors; it then does not count towards ``size``.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: tuple[Counter[str], Counter[str]] = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"]):
                seen[int(label > 0)].update(_entries(text or ""))
            entries = list(seen[0] | seen[1])
            yield pd.DataFrame({"entry": entries, "clean": [seen[0][e] for e in entries],
                                "toxic": [seen[1][e] for e in entries]})

    clean, toxic = labelled.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") > 0)).first()
    severity = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    found = (labelled.mapInPandas(count, "entry string, clean long, toxic long")
             .groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(F.col("toxic") >= least_documents).withColumn("severity", severity)
             .withColumn("evidence", F.col("severity") * F.col("toxic")).where((F.col("evidence") >= least_evidence) & (F.col("severity") >= LEAST_SEVERITY))
             .orderBy(F.desc("evidence"), F.desc(F.length("entry")), F.desc("entry"))
             .limit(20 * size).toPandas())
    taken: dict[str, float] = {}
    counted = 0
    for entry, value in zip(found["entry"], found["severity"]):
        stem = entry.removesuffix(STEM)
        covered = any(stem.startswith(t.removesuffix(STEM)) and t.endswith(STEM)
                      or entry.endswith(STEM) and t.startswith(stem) for t in taken)
        if covered and not entry.endswith(STEM):
            taken[entry] = float(value)
        elif counted < size and not covered:
            taken[entry] = float(value)
            counted += 1
    return taken


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, least_documents: int = 5,
                   least_evidence: float = 18.0, lexicon_size: int = 200, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn lexicon and weights from at most ``sample`` labelled documents.

    Three quarters of the documents give the lexicon and the rest the weights,
    so that the weights see the lexicon's mistakes.  Rows with a null id or label
    are left out; without labels the lexicon is empty and the weights are PRIOR.
    """
    chosen = bounded_sample(labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label")), "id", sample)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    part = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(4))
    lexicon = learn_lexicon(rows.where(part > 0).select("text", "label"), least_documents, least_evidence, lexicon_size)
    seen = rows.where(part == 0).select("id", "label", _hits(lexicon)("text").alias("x")).orderBy("id", "label").toPandas()
    x = np.array(seen["x"].tolist(), float).reshape(len(seen), len(PRIOR) - 1)
    return ToxicityModel(lexicon, _fit_weights(x, seen["label"].to_numpy(float)))


def _hits(lexicon: dict[str, float]):
    @F.pandas_udf("array<double>")
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matches = TokenMatches(LexiconAutomaton(lexicon))
        for texts in batches:
            yield pd.Series([hit_features(text, matches) for text in texts])

    return hits


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """Add ``out_col``, the probability from 0 to 1 that a document is toxic.

    Whole texts are read; a null or empty text is scored as one without hits.
    All columns are kept; one already named ``out_col`` is replaced.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matches = TokenMatches(LexiconAutomaton(model.lexicon))
        for texts in batches:
            yield pd.Series(model.score(np.array([hit_features(t, matches) for t in texts], float).reshape(len(texts), -1)))

    return docs.withColumn(out_col, score(F.col(text_col)))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside fold 0 of 5."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    scored = score_toxicity(docs.select("doc_id", "text"), train_toxicity(docs, labels))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
