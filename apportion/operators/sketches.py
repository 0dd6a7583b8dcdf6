"""Approximate distinct counts and quantiles per group.

Both are mergeable sketches, aggregated partially on every map task and
merged after the shuffle, so their memory does not grow with the rows of a
group.  Distinct counts use HyperLogLog sketches, which count exactly while a
group has few distinct values and keep a relative standard error near
``1.04 / sqrt(2^lg_k)`` after that (about 0.8% at ``lg_k=14``).  Quantiles use
Spark's Greenwald-Khanna summary with rank error at most ``1 / accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, keys: Sequence[str], column: str,
                       out: str = "distinct", lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct non-null values of ``column`` per group."""
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).cast("bigint").alias(out))


def approx_quantiles_by(df: DataFrame, keys: Sequence[str], column: str,
                        probabilities: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of non-null ``column`` per group, as doubles."""
    names = list(probabilities)
    q = F.percentile_approx(F.col(column).cast("double"),
                            [probabilities[n] for n in names], accuracy)
    agg = df.where(F.col(column).isNotNull()).groupBy(*keys).agg(q.alias("__q"))
    return agg.select(*keys, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
