"""Exact repeated rows: find them, remove them, and merge exports without
doubling them.

Exports have no column that identifies a record, so a record is the whole
row, nulls equal to nulls, and a table is a multiset of rows.  Grouping by
every column is a partial-plus-final aggregation, so a row repeated very many
times is counted on the map side and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Copies of one row that a merge generates in one place.
COPIES_PER_CHUNK = 1000


def duplicate_rows(df: DataFrame, copies_name: str = "copies", min_copies: int = 2) -> DataFrame:
    """One row per distinct row occurring at least ``min_copies`` times."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies_name))
            .where(F.col(copies_name) >= min_copies))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each group of equal rows."""
    return df.distinct()


def row_digest(columns: Sequence[str]) -> Column:
    """16 bytes of SHA-256 that tell rows apart by ``columns``, nulls equal to nulls.

    Stands for a wide row where only equality matters, so that a shuffle needn't
    carry its text.  Every value is preceded by its length: no two rows read alike.
    """
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def _replicate(df: DataFrame, copies: str, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Emit each row ``copies`` times.

    Copies are made in chunks that are first dealt to all tasks, so one row
    repeated very many times is expanded in parallel.
    """
    cols = [c for c in df.columns if c != copies]
    last = F.floor((F.col(copies) - 1) / chunk).cast("bigint")
    chunks = (df.where(F.col(copies) > 0)
              .withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
              .repartition("__chunk", *cols))
    here = F.least(F.lit(chunk).cast("bigint"), F.col(copies) - F.col("__chunk") * chunk)
    return (chunks.withColumn("__i", F.explode(F.sequence(F.lit(1).cast("bigint"), here))).select(*cols))


def multiset_merge(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge a new export into a table without losing or doubling records.

    Each distinct row ends with as many copies as the larger of its counts
    in the two inputs: rows already loaded stay as they are, rows only in the
    new export are added, and rows present in both are not added again.
    Loading the same export twice changes nothing.  Both inputs are counted
    in one aggregation over their union (nulls group with nulls).
    """
    cols = current.columns
    tagged = (current.select(*cols, F.lit(True).alias("__have"))
              .unionByName(incoming.select(*cols, F.lit(False).alias("__have"))))
    # Copies to add: +1 per copy in the new export, -1 per copy already loaded.
    counts = tagged.groupBy(*cols).agg(
        F.sum(F.when(F.col("__have"), F.lit(-1)).otherwise(F.lit(1))).alias("__extra"))
    extra = counts.select(*cols, "__extra")
    return current.unionByName(_replicate(extra, "__extra"))


def replace_by_key(current: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """``current`` with all rows of each key that ``incoming`` lists replaced by its rows.

    Keys that ``incoming`` doesn't list keep their rows, and so do rows
    without a key, which replace nothing.  The result holds every distinct row
    once; loading the same export twice changes nothing.
    """
    listed = incoming.select(key).where(F.col(key).isNotNull()).distinct()
    # Rows without a key may be many; they skip the join, which would put them all in one task.
    kept = current.where(F.col(key).isNotNull()).join(listed, key, "left_anti").select(*current.columns)
    others = current.where(F.col(key).isNull()).unionByName(incoming.select(*current.columns))
    # No kept row equals one of the others.  The join has already brought equal
    # rows together, so on their own they lose repeats without another shuffle.
    return distinct_rows(kept).union(distinct_rows(others))
