"""Helpers shared by the training-data operators."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apportion.session import new_run_dir
from apportion.sources.tables import read_stage, write_stage


def staged(df: DataFrame, job: str) -> DataFrame:
    """Save ``df`` in the shared work folder and read it back.

    Cuts the lineage at a table that outlives any executor, and computes an
    expensive step once however often the result is used.
    """
    spark = df.sparkSession
    return read_stage(spark, write_stage(df, new_run_dir(spark, job)))


def fold(key: Column, folds: int) -> Column:
    """Fold number of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, chosen by the hash of ``key``: the same ones every time."""
    return rows.orderBy(F.xxhash64(key), key).limit(size)


def word_hashes(text: str) -> np.ndarray:
    """64-bit hash of each word: A-Z lower-cased, split at ASCII white space."""
    words = text.encode("utf-8").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive codes, in order."""
    n = len(codes) - size + 1
    total = np.full(max(n, 0), size, np.uint64)
    for k in range(size if n > 0 else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n]
    return mixed(total)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of ``text``.

    A text with fewer than ``size`` words has its whole word sequence as its
    only shingle; one without words has none.
    """
    codes = word_hashes(text or "")
    return np.unique(window_hashes(codes, min(size, len(codes)))) if len(codes) else codes
