"""Packing of documents into padded batches from optimal length buckets.

Documents are tokenized and cut into sequences of bounded length.  Dynamic
programming over the histogram of all sequence lengths chooses the bucket
lengths that waste the fewest padding tokens, and each bucket's sequences are
dealt into batches that hold at most a fixed number of tokens, padding
included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.common import staged
from apportion.llm.tokens import encoding, read_ranks
from apportion.sources.tables import read_table


def optimal_buckets(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Bucket lengths that minimise padding for a histogram sorted by length.

    A sequence is padded to the shortest bucket that holds it.  Ties go to
    the shorter bucket length.
    """
    n = len(lengths)
    if not n:
        return []
    before = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    cost = lengths * before[1:]
    cuts = []
    for _ in range(min(buckets, n) - 1):
        # cost[j]: fewest padded tokens for the first j + 1 lengths, the last bucket ending at length j.
        best, cut = cost.copy(), np.full(n, -1)
        for j in range(1, n):
            options = cost[:j] + lengths[j] * (before[j + 1] - before[1:j + 1])
            k = int(options.argmin())
            if options[k] < best[j]:
                best[j], cut[j] = options[k], k
        cost = best
        cuts.append(cut)
    ends, at = [n - 1], n - 1
    for cut in reversed(cuts):
        if cut[at] >= 0:
            at = int(cut[at])
            ends.append(at)
    return [int(lengths[k]) for k in reversed(ends)]


def tokenize(docs: DataFrame, ranks: bytes, max_length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sequences of at most ``max_length`` tokens: id, piece number, length, tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoding(shared.value).encode_ordinary
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                tokens = np.array(encode(text or ""), "<i4")
                rows += [(doc, k, len(part), part.tobytes()) for k, part in enumerate(
                    np.split(tokens, range(max_length, len(tokens), max_length))) if len(part)]
            out = pd.DataFrame(rows, columns=["id", "piece", "length", "tokens"])
            yield out.astype({"id": "Int64"})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        pieces, "id long, piece int, length int, tokens binary")


def pack(docs: DataFrame, ranks: bytes, buckets: int = 16, max_length: int = 2048, batch_tokens: int = 65_536,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal whole documents into padded batches, one row per sequence.

    Returns ``id_col``, ``piece`` (place of the sequence in its document),
    ``bucket_length`` (the length it is padded to), ``batch_id``, ``slot``
    (place in the batch), ``length`` and ``tokens``, the ids as little-endian
    32-bit integers (``np.frombuffer(tokens, "<i4")``).  ``batch_tokens`` bounds
    the slots of a batch times its bucket length.

    Null and empty texts have no tokens and no row.  Rows without an id or
    with a repeated one are packed like all others.  Other columns are ignored.
    Batches are filled within each task as sequences stream by, so no sequence
    is shuffled; the last batch of a bucket in a task may be part full.
    """
    if batch_tokens < max_length:
        raise ValueError("batch_tokens must hold at least one sequence of max_length")
    sequences = staged(tokenize(docs, ranks, max_length, id_col, text_col), "packing-tokens")
    # At most max_length rows, whatever the number of documents.
    histogram = sequences.groupBy("length").count().orderBy("length").toPandas()
    bounds = np.array(optimal_buckets(histogram["length"].to_numpy(float), histogram["count"].to_numpy(float), buckets), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, placed = TaskContext.get().partitionId(), np.zeros(len(bounds), np.int64)
        for batch in batches:
            bucket = np.searchsorted(bounds, batch.column("length").to_numpy())
            place = placed[bucket] + pd.Series(bucket).groupby(bucket).cumcount().to_numpy()
            placed += np.bincount(bucket, minlength=len(bounds))
            room = batch_tokens // bounds[bucket]
            names = [f"{task}-{length}-{number}" for length, number in zip(bounds[bucket], place // room)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("piece"), pa.array(bounds[bucket], pa.int32()), pa.array(names, pa.string()),
                 pa.array(place % room, pa.int32()), batch.column("length"), batch.column("tokens")],
                names=["id", "piece", "bucket_length", "batch_id", "slot", "length", "tokens"])

    return sequences.mapInArrow(deal, "id long, piece int, bucket_length int, batch_id string, slot int, length int, "
                                      "tokens binary").withColumnRenamed("id", id_col)


def document_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as padded training batches."""
    return pack(read_table(spark, base_dir, "documents"), read_ranks())
