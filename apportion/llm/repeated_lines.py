"""Removal of lines that repeat across documents.

Every line becomes a 128-bit hash with its document and position.  The rows
are range-partitioned and sorted by hash, document and position, so each task
streams over its range once: a line stays in the first document that holds it
and goes from all later ones.  Document and position are part of the range, so
a line found in very many documents is spread over many tasks; where a task
starts within such a line, the few rows that the ends of other ranges decide
are settled afterwards.

The result is a compressed bitmap per document instead of text: small enough
to keep, to combine with other filters and to apply when the text is read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from apportion.llm.common import staged
from apportion.sources.tables import read_table

# What a streamed row says: its line goes; the ends of other ranges decide on
# it; or it only names the first document of the last hash of its range.
GOES, OPEN, LAST = 0, 1, 2


def _hashed_lines(least: int):
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            digests, lines, counts = [], [], []
            for text in batch["text"]:
                before = len(lines)
                for line, key in enumerate(text.encode().lower().split(b"\n")):
                    key = key.strip()
                    # A code point takes four bytes at most.
                    if len(key) >= least and (len(key) >= 4 * least or len(key.decode()) >= least):
                        digests.append(xxhash.xxh3_128_digest(key))
                        lines.append(line)
                counts.append(len(lines) - before)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pd.DataFrame({"high": halves[:, 0], "low": halves[:, 1], "id": np.repeat(batch["id"].to_numpy(), counts),
                                "text_id": np.repeat(batch["text_id"].to_numpy(), counts), "line": np.array(lines, np.int32)})

    return hashed


def _later_occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of all but the first document of each hash, from one sorted range."""
    last, opening = None, True
    for batch in batches:
        if not len(batch):
            continue
        high, low, doc = (batch[c].to_numpy() for c in ("high", "low", "id"))
        starts = np.append(last is None or (high[0], low[0]) != last[:2], (np.diff(high) != 0) | (np.diff(low) != 0))
        # Group 0 goes on from the batch before.
        group = starts.cumsum()
        firsts = np.append(doc[0] if last is None else last[2], doc[starts])[group]
        undecided = (group == (last is None)) & (doc == firsts) if opening else np.zeros(len(batch), bool)
        opening = opening and group[-1] == (last is None)
        last = high[-1], low[-1], firsts[-1]
        goes = doc != firsts
        found = goes | undecided
        yield batch[found].assign(kind=np.where(goes, GOES, OPEN)[found])
    if last:
        yield pd.DataFrame([(*last, 0, 0, LAST)], columns=["high", "low", "id", "text_id", "line", "kind"])


@F.pandas_udf(BinaryType())
def _bitmap(gone: pd.Series) -> pd.Series:
    def bitmap(lines: np.ndarray) -> bytes:
        # The rest of the last byte stays, too.
        keep = np.ones((lines.max() // 8 + 1) * 8, bool)
        keep[lines] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return gone.map(bitmap)


@F.pandas_udf(StringType())
def _kept_lines(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
    def kept(text: str | None, bitmap: bytes | None) -> str | None:
        if text is None:
            return None
        lines = text.split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        return "\n".join([line for k, line in enumerate(lines) if k >= len(keep) or keep[k]])

    return pd.Series(list(map(kept, texts, bitmaps)), dtype=object)


def repeated_line_bitmaps(docs: DataFrame, least: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which lines stay, for each document that loses some.

    Texts are split at line breaks.  Lines are equal if they are so after ASCII
    white space at both ends is removed and A-Z lower-cased.  A line of at
    least ``least`` code points that several documents hold stays only in the
    one with the smallest id, there every time it occurs.

    Returns ``id_col``, a whole number; ``text_id``, the CRC-32 of the text;
    ``n_dropped``; and ``keep``, a zlib-compressed bitmap whose bit k, from the
    highest of each byte, is 0 if line k goes.  Lines after its end stay.

    Rows without an id or a text take no part.  Rows that repeat an id count as
    one document, and each of its distinct texts has a bitmap.
    """
    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.crc32(text_col).alias("text_id"), F.col(text_col).alias("text"))
    order = ["high", "low", "id", "text_id", "line"]
    lines = rows.mapInPandas(_hashed_lines(least), "high long, low long, id long, text_id long, line int")
    later = staged(lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        _later_occurrences, "high long, low long, id long, text_id long, line int, kind int"), "repeated-lines")
    first = later.where(F.col("kind") != GOES).groupBy("high", "low").agg(F.min("id").alias("first_id"))
    settled = later.where(F.col("kind") == OPEN).join(first, ["high", "low"]).where("id > first_id")
    gone = later.where(F.col("kind") == GOES).select("id", "text_id", "line").union(settled.select("id", "text_id", "line"))
    per_text = gone.groupBy("id", "text_id").agg(F.collect_set("line").alias("gone"))
    return per_text.select(F.col("id").alias(id_col), "text_id", F.size("gone").cast("long").alias("n_dropped"),
                           _bitmap("gone").alias("keep"))


def drop_repeated_lines(docs: DataFrame, least: int = 10, id_col: str = "doc_id", text_col: str = "text",
                        count_col: str = "n_dropped") -> DataFrame:
    """``docs`` without the lines that an earlier document holds, and their number in ``count_col``.

    See :func:`repeated_line_bitmaps`.  A document that loses all its lines has
    an empty text; a null text stays null, and a row without an id as it is.
    """
    bitmaps = repeated_line_bitmaps(docs, least, id_col, text_col).select(
        F.col(id_col).alias("_id"), F.col("text_id").alias("_text_id"), F.col("n_dropped").alias("_dropped"), F.col("keep").alias("_keep"))
    found = docs.join(bitmaps, (F.col(id_col) == F.col("_id")) & (F.crc32(text_col) == F.col("_text_id")), "left")
    # Only texts that lose lines go through Python.
    changed = _kept_lines(F.when(F.col("_keep").isNotNull(), F.col(text_col)), "_keep")
    return found.select(*(F.coalesce(changed, F.col(c)).alias(c) if c == text_col else F.col(c) for c in docs.columns if c != count_col),
                        F.coalesce("_dropped", F.lit(0)).alias(count_col))


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of every document, how many of them earlier documents hold, and the digest of the rest."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return drop_repeated_lines(docs.withColumn("n_lines", n_lines.cast("long"))).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
