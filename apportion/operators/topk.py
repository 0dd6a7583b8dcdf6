"""Top-k rows per group, ties at the cut kept.

``rank() <= k`` over a window partitioned by the group lets Spark insert a
partial group limit before the shuffle (``WindowGroupLimit``), so each map
task sends at most about ``k`` rows per group and a group holding a large
share of the rows does not flood one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], value: str, k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Rows whose descending rank of ``value`` within the group is at most ``k``.

    Rows with a null value take no rank and are not returned.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return (df.where(F.col(value).isNotNull())
            .withColumn(rank_name, F.rank().over(w))
            .where(F.col(rank_name) <= k)
            .withColumn(rank_name, F.col(rank_name).cast("bigint")))
