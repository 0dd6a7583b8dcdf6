"""Nearest neighbours by collision counting.

Every vector is projected on many random lines.  Around a query's projection,
a window on each line's sorted values grows step by step, which stands for
hashing anew with wider buckets; a vector that lies in enough windows at once
is verified by its exact distance.  The search of a block stops when any nearer
vector would, but for a small chance, already have been verified.
"""

from __future__ import annotations

from math import ceil, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apportion.sources.tables import read_table

LINES = 96
# Share of the lines on which a vector must collide before it is verified.
COLLISIONS = 0.6
GROWTH = 1.15
BLOCK = 8192
QUERY_BLOCK = 1024


class ProjectedBlock:
    """One block of vectors with its projections in sorted order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lines = np.random.default_rng(7).standard_normal((vectors.shape[1], LINES))
        projected = vectors @ self.lines
        self.order = np.argsort(projected, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(projected.T, self.order, axis=1)
        # Half a window that holds about a third of a line's values around its middle.
        self.width = max(0.4 * float(projected.std()), 1e-12)

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest found, nearest first, ties to smaller ids."""
        centre, n = query @ self.lines, len(self.ids)
        low = np.array([np.searchsorted(line, c) for line, c in zip(self.sorted, centre)])
        high, counts, verified = low.copy(), np.zeros(n, np.int64), np.zeros(n, bool)
        found, distances = np.empty(0, np.int64), np.empty(0)
        width = self.width
        while True:
            new = []
            for j, c in enumerate(centre):
                a, b = np.searchsorted(self.sorted[j], (c - width, c + width))
                new += [self.order[j, a:low[j]], self.order[j, high[j]:b]]
                low[j], high[j] = min(a, low[j]), max(b, high[j])
            counts += np.bincount(np.concatenate(new), minlength=n)
            fresh = np.flatnonzero((counts >= COLLISIONS * LINES) & ~verified)
            verified[fresh] = True
            fresh = fresh[self.ids[fresh] != query_id]
            found = np.concatenate([found, self.ids[fresh]])
            gap = self.vectors[fresh] - query
            distances = np.concatenate([distances, np.sqrt(np.einsum("ij,ij->i", gap, gap))])
            near = np.arange(len(found))
            if len(found) > k:
                near = np.flatnonzero(distances <= np.partition(distances, k - 1)[k - 1])
            best = near[np.lexsort((found[near], distances[near]))[:k]]
            found, distances = found[best], distances[best]
            if verified.all() or len(found) == k and self._settled(width, distances[-1]):
                return found, distances
            width *= GROWTH

    @staticmethod
    def _settled(width: float, distance: float) -> bool:
        """Whether a vector at ``distance`` passes the collision count with a margin of two deviations."""
        p = erf(width / (max(distance, 1e-300) * sqrt(2)))
        return LINES * p - 2 * sqrt(LINES * p * (1 - p)) >= COLLISIONS * LINES


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query by Euclidean distance.

    Both tables hold ids and arrays of numbers.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the distance in double
    precision; ties go to the smaller id.  A row with a query's id is never its
    neighbour.  Rows whose id or vector is null, whose vector is zero, or holds
    a null or non-finite number take no part, and vectors are compared only
    with those of the same length.  Rows that repeat an id are candidates each;
    of queries that repeat an id, the answers are ranked together.

    Vectors and queries meet in blocks of bounded size, each block in one task.
    """
    def usable(rows: DataFrame) -> DataFrame:
        value = F.col(vector_col).cast("array<double>")
        finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.where(F.col(id_col).isNotNull() & finite & F.exists(value, lambda x: x != 0))
                .select(F.col(id_col).cast("long").alias("id"), value.alias("vector"), F.size(value).alias("dims")))

    base, asked = usable(vectors), usable(queries)
    base_blocks, query_blocks = (max(1, ceil(rows.count() / size)) for rows, size in ((base, BLOCK), (asked, QUERY_BLOCK)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = base.withColumn("block", block(base_blocks)).withColumn("part", every(query_blocks))
    right = asked.withColumn("part", block(query_blocks)).withColumn("block", every(base_blocks))

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(wanted):
            held = ProjectedBlock(rows["id"].to_numpy(np.int64), np.stack(rows["vector"].to_numpy()))
            for query_id, query in zip(wanted["id"], wanted["vector"]):
                out += [(query_id, i, d) for i, d in zip(*held.nearest(query_id, query, k))]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ("dims", "block", "part")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all others."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
