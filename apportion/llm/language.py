"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts of up to four bytes, with counts of
the byte that followed.  The tree predicts the next byte from the longest
context it knows and escapes to shorter ones otherwise, which gives each text
an exact code length in bits per language; the shortest code wins.  The counts
are frozen after training, so the code length of one byte depends only on the
bytes before it and can be tabled for all languages at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apportion.llm.common import fold
from apportion.sources.tables import read_table

ORDER = 4
UNKNOWN = "und"
# Texts are coded in pieces of this many bytes, to bound the memory of very long ones.
PIECE = 1 << 20


def byte_runs(data: bytes, size: int) -> np.ndarray:
    """Every run of ``size`` bytes as one integer; the text is preceded by zero bytes."""
    padded = np.concatenate([np.zeros(size - 1, np.int64), np.frombuffer(data, np.uint8).astype(np.int64)])
    total = np.zeros(len(data), np.int64)
    for k in range(size):
        total = (total << 8) | padded[k:k + len(data)]
    return total


@dataclass
class ContextTrees:
    """Code lengths in bits for all languages (one column each).

    ``runs[k]`` are the known runs of a ``k``-byte context and its next byte,
    ``bits[k]`` their code lengths; ``contexts[k]`` are the known contexts and
    ``escapes[k]`` the price of leaving each.
    """

    languages: list[str]
    runs: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits needed for ``text`` in each language."""
        data, total = text.encode("utf-8"), np.zeros(len(self.languages))
        for start in range(0, len(data), PIECE):
            head = max(start - ORDER, 0)
            total += self._piece(byte_runs(data[head:start + PIECE], ORDER + 1)[start - head:])
        return total

    def _piece(self, runs: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.languages))
        runs, times = np.unique(runs, return_counts=True)
        for order in range(ORDER, -1, -1):
            if not len(runs):
                return total
            key = runs & ((1 << 8 * (order + 1)) - 1)
            at, known = _find(self.runs[order], key)
            total += times[known] @ self.bits[order][at[known]]
            runs, key, times = runs[~known], key[~known], times[~known]
            at, known = _find(self.contexts[order], key >> 8)
            total += times[known] @ self.escapes[order][at[known]]
        return total + 8.0 * times.sum()


def _find(table: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, key), len(table) - 1)
    return at, table[at] == key


def build_trees(counts: pd.DataFrame) -> ContextTrees | None:
    """Trees from the counts of (lang, run) over runs of ORDER + 1 bytes."""
    if not len(counts):
        return None
    languages = sorted(counts["lang"].unique())
    column = counts["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy()
    run, count = counts["run"].to_numpy(np.int64), counts["count"].to_numpy(float)
    trees = ContextTrees(languages, [], [], [], [])
    for order in range(ORDER + 1):
        keys, at = np.unique(run & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
        seen = np.zeros((len(keys), len(languages)))
        np.add.at(seen, (at, column), count)
        contexts, parent = np.unique(keys >> 8, return_inverse=True)
        total, kinds = (np.zeros((len(contexts), len(languages))) for _ in range(2))
        np.add.at(total, parent, seen)
        np.add.at(kinds, parent, seen > 0)
        # A context gives its number of distinct next bytes as weight to the escape.
        escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / np.maximum(total + kinds, 1)), 0.0)
        if order:
            shorter, _ = _find(trees.runs[-1], keys & ((1 << 8 * order) - 1))
            fallback = trees.bits[-1][shorter]
        else:
            fallback = np.full(seen.shape, 8.0)
        own = -np.log2(np.maximum(seen, 1) / np.maximum((total + kinds)[parent], 1))
        trees.runs.append(keys)
        trees.bits.append(np.where(seen > 0, own, escape[parent] + fallback))
        trees.contexts.append(contexts)
        trees.escapes.append(escape)
    return trees


def train_language_trees(docs: DataFrame, documents_per_language: int = 500, id_col: str = "doc_id",
                         text_col: str = "text", lang_col: str = "lang") -> ContextTrees | None:
    """Count byte runs over at most ``documents_per_language`` whole texts of each language.

    Rows with a null text or language teach nothing; without any other row
    there are no trees.  The sample is chosen by a hash of the id.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= documents_per_language))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen.select("id", "lang")), "id").select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                runs = [byte_runs(text.encode("utf-8"), ORDER + 1) for text in group["text"] if text]
                keys, counts = np.unique(np.concatenate([np.empty(0, np.int64), *runs]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "run": keys, "count": counts})

    return build_trees(texts.mapInPandas(count, "lang string, run long, count long")
                       .groupBy("lang", "run").agg(F.sum("count").alias("count")).toPandas())


def identify_language(docs: DataFrame, trees: ContextTrees | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from the whole text.

    ``score`` is the probability of the chosen language given the code
    lengths.  A null text, one without any letter, and every text when nothing
    was learned get ``und`` with score 0.  Equal code lengths choose the first
    language by name.  Existing columns of these two names are replaced.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            if trees is None or not text:
                rows.append((UNKNOWN, 0.0))
                continue
            bits = trees.code_lengths(text)
            best = int(bits.argmin())
            rows.append((trees.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())))
        return pd.DataFrame(rows, columns=["lang", "score"])

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return (docs.select(*kept, lettered.alias("_lettered"), predict(F.col(text_col)).alias("_predicted"))
            .select(*kept, F.when(F.col("_lettered"), F.col("_predicted.lang")).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(F.col("_lettered"), F.col("_predicted.score")).otherwise(0.0).alias("score")))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside fold 2 of 4."""
    docs = read_table(spark, base_dir, "documents")
    trees = train_language_trees(docs.where(fold(F.col("doc_id"), 4) != 2))
    return identify_language(docs.select("doc_id", "text"), trees).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")
