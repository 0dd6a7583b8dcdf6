"""Equi-joins with the semantics of the analyses.

Keys match null to null (``eqNullSafe``), the left table keeps its column
order, a key repeated on the right multiplies rows, and a join that would
silently match nothing because no column is shared is an error.  Spark plans
null-safe keys as ordinary hash or sort-merge join keys.

Broadcasting is left to Spark unless a side is bounded by construction: the
optimizer broadcasts small tables from their statistics, and adaptive
execution re-plans a join as a broadcast join once the real size of a side is
known, falling back to a shuffle join beyond the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_safe(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]):
    cond = None
    for lk, rk in pairs:
        term = F.col(f"l.{lk}").eqNullSafe(F.col(f"r.{rk}"))
        cond = term if cond is None else cond & term
    return cond


def join_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]],
            how: str = "inner", broadcast_right: bool = False) -> DataFrame:
    """Join on ``(left key, right key)`` pairs, null equal to null.

    Output: every left column in order, then the right columns that are not
    right keys.  A right column whose name clashes with a left column gets
    the suffix ``_y`` and the left one keeps its name.
    """
    right_keys = {rk for _, rk in pairs}
    r = F.broadcast(right) if broadcast_right else right
    joined = left.alias("l").join(r.alias("r"), _null_safe(left, right, pairs), how)
    cols = [F.col(f"l.{c}").alias(c) for c in left.columns]
    for c in right.columns:
        if c in right_keys:
            continue
        name = f"{c}_y" if c in left.columns else c
        cols.append(F.col(f"r.{c}").alias(name))
    return joined.select(*cols)


def join_left_natural(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on every column name the two tables share."""
    shared = [c for c in left.columns if c in right.columns]
    if not shared:
        raise ValueError("tables share no column to join on")
    return join_on(left, right, [(c, c) for c in shared], "left")


def join_inner_using(left: DataFrame, right: DataFrame, key: str,
                     broadcast_right: bool = False) -> DataFrame:
    """Inner join on a key with the same name on both sides."""
    return join_on(left, right, [(key, key)], "inner", broadcast_right)


def join_inner_mapped(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                      broadcast_right: bool = False) -> DataFrame:
    """Inner join on differently named keys; the left name stays."""
    return join_on(left, right, [(left_key, right_key)], "inner", broadcast_right)


def semi_scope(df: DataFrame, keys: DataFrame, key: str, keys_key: str | None = None,
               broadcast_keys: bool = False) -> DataFrame:
    """Keep rows whose key occurs in ``keys`` (a semi join; rows never multiply)."""
    keys_key = keys_key or key
    k = keys.select(F.col(keys_key).alias("__scope_key"))
    if broadcast_keys:
        k = F.broadcast(k)
    return df.join(k, F.col(key) == F.col("__scope_key"), "left_semi")


def unmatched_rows(joined: DataFrame, value: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows of a left join that got no value.

    Unlike an anti join this also lists keys that matched only a null value.
    """
    out = joined.where(F.col(value).isNull())
    return out.select(*keep) if keep else out


def join_boundaries(shapes: DataFrame, measures: DataFrame, shape_key: str,
                    measure_key: str) -> DataFrame:
    """Attach measures to every boundary row by id; geometry passes through."""
    return join_on(shapes, measures, [(shape_key, measure_key)], "left")
