"""Document quality by an additive model with pairwise interactions.

A document is described by a few shape features of its whole text.  Training
cycles over the features and gives each a very small tree on the residuals,
so the sum of all trees of one feature is a lookup table over that feature's
bins; the feature pairs that explain most of what is left get tables of their
own in the same way.  A score is the sum of the looked-up values, so every
decision can be read off the tables.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from apportion.llm.common import bounded_sample, fold
from apportion.sources.tables import read_table

FEATURES = ("words", "word_length", "distinct_words", "distinct_pairs", "top_word", "upper", "digits",
            "symbols", "clean_ends", "line_length", "repeated_lines", "letters")
BINS = 32
PAIRS = 6
ROUNDS = 60
RATE = 0.2
SHRINK = 5.0

# Byte classes of UTF-8 text; bytes above 127 belong to letters.
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES > 127)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_PLAIN = np.isin(_BYTES, [ord(c) for c in ".,;:?'\"()-"])
_CLASSES = np.stack([_UPPER, _DIGIT, _LETTER, ~(_UPPER | _DIGIT | _LETTER | _SPACE | _PLAIN)], axis=1).astype(float)
_CLEAN_END = re.compile(rb"[a-z\x80-\xff][.,;:?]?(?=\s|$)")


def text_features(text: str | None) -> list[float]:
    """Shape of a text, in the order of FEATURES; zeros for a text without words."""
    data = (text or "").encode("utf-8")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    lines = [line for line in data.split(b"\n") if line.strip()]
    upper, digits, letters, symbols = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES
    size = sum(map(len, words))
    return [np.log1p(n), size / n, len(counts) / n, len(set(zip(words, words[1:]))) / max(n - 1, 1),
            max(counts.values()) / n, upper / size, digits / size, symbols / size,
            len(_CLEAN_END.findall(data)) / n, np.log1p(n / len(lines)), 1 - len(set(lines)) / len(lines), letters / size]


@F.pandas_udf(ArrayType(DoubleType()))
def features_of(texts: pd.Series) -> pd.Series:
    return pd.Series([text_features(text) for text in texts])


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; all parts are small arrays."""

    start: float
    cuts: list[np.ndarray]
    single: np.ndarray
    pairs: list[tuple[int, int]]
    double: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, x[:, k], side="right") for k, cuts in enumerate(self.cuts)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of a good document for each row of features."""
        at = self.bins(x)
        total = self.start + self.single[np.arange(at.shape[1]), at].sum(axis=1)
        for table, (i, j) in zip(self.double, self.pairs):
            total = total + table[at[:, i], at[:, j]]
        return 1 / (1 + np.exp(-total))


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + SHRINK)


def _stump(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Best single split of binned gradients: a value per bin, and its gain."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    gain = left_g * _leaf(left_g, left_h) + right_g * _leaf(right_g, right_h)
    k = int(gain.argmax())
    low = np.arange(len(g)) <= k
    return np.where(low, _leaf(left_g[k], left_h[k]), _leaf(right_g[k], right_h[k])), float(gain[k])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Split the first feature once, then each side once on the second feature."""
    best, best_gain = np.zeros_like(g), -1.0
    for k in range(3, BINS, 4):
        (low, low_gain), (high, high_gain) = (
            _stump(g[part].sum(axis=0), h[part].sum(axis=0)) for part in (slice(0, k + 1), slice(k + 1, None)))
        if low_gain + high_gain > best_gain:
            best_gain = low_gain + high_gain
            best = np.where((np.arange(BINS) <= k)[:, None], low, high)
    return best, best_gain


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Train on a feature matrix and 0/1 labels; without rows every score is one half."""
    n_features = len(FEATURES)
    if not len(y):
        return AdditiveModel(0.0, [np.empty(0)] * n_features, np.zeros((n_features, BINS)), [], np.zeros((0, BINS, BINS)))
    cuts = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) for k in range(n_features)]
    rate = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(float(np.log(rate / (1 - rate))), cuts, np.zeros((n_features, BINS)), [], np.zeros((0, BINS, BINS)))
    at = model.bins(x)
    total = np.full(len(y), model.start)

    def slopes(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, y - p, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(ROUNDS):
        for k in range(n_features):
            step = RATE * _stump(*slopes(at[:, k], BINS))[0]
            model.single[k] += step
            total += step[at[:, k]]
    square = (BINS, BINS)
    cells = {pair: at[:, pair[0]] * BINS + at[:, pair[1]] for pair in combinations(range(n_features), 2)}
    gains = {pair: _pair_tree(*(s.reshape(square) for s in slopes(c, BINS * BINS)))[1] for pair, c in cells.items()}
    model.pairs = sorted(gains, key=lambda pair: -gains[pair])[:PAIRS]
    model.double = np.zeros((len(model.pairs), BINS, BINS))
    for _ in range(ROUNDS):
        for table, pair in zip(model.double, model.pairs):
            step = RATE * _pair_tree(*(s.reshape(square) for s in slopes(cells[pair], BINS * BINS)))[0]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> AdditiveModel:
    """Fit the model on at most ``sample`` labelled documents.

    ``labels`` holds one 0/1 label per id; rows with a null id or label are
    left out.  The chosen labels are few enough to broadcast, so no text is
    shuffled, and only feature values reach the driver.
    """
    chosen = bounded_sample(labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")), "id", sample)
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
            .select("id", "label", features_of("text").alias("x")).orderBy("id", "label").toPandas())
    return fit(np.array(rows["x"].tolist(), float).reshape(len(rows), len(FEATURES)), rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """Add ``out_col``, the probability from 0 to 1 that a document is good.

    Null and empty texts are scored as texts without words.  All columns are
    kept; one already named ``out_col`` is replaced.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(text) for text in texts], float).reshape(len(texts), -1)))

    return docs.withColumn(out_col, score(F.col(text_col)))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside fold 0 of 5."""
    docs = read_table(spark, base_dir, "documents")
    labels = read_table(spark, base_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    scored = score_quality(docs.select("doc_id", "text"), train_quality(docs, labels))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
