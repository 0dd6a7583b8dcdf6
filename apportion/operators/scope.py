"""Scoping: which jurisdictions and records an analysis covers.

The scope of a money analysis is "the first 51 jurisdiction codes in code
order" - the 50 states and DC without territories - followed by exclusions of
single agencies, recipients and titles.  The code list is at most ``n`` rows
by construction, so it is broadcast to the semi join and never shuffles the
fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apportion.functions.text import contains_word
from apportion.operators.joins import semi_scope


def first_keys_in_order(df: DataFrame, key: str, order_col: str, n: int | None,
                        ordinal: str = "ordinal") -> DataFrame:
    """The first ``n`` distinct keys by their smallest ``order_col``.

    Ties are broken by the key.  The result has ``key``, ``order_col`` and a
    1-based ``ordinal``; the ordinal window runs over at most ``n`` rows.
    With ``n=None`` every distinct key is returned, sorted, without ordinal.
    """
    firsts = (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.min(order_col).alias(order_col))
              .orderBy(F.col(order_col).asc_nulls_last(), F.col(key)))
    if n is None:
        return firsts
    w = Window.orderBy(F.col(order_col).asc_nulls_last(), F.col(key))
    return firsts.limit(n).withColumn(ordinal, F.row_number().over(w).cast("int"))


def first_rows(df: DataFrame, order: list[str], n: int = 6) -> DataFrame:
    """The first ``n`` rows in the given key order (a global top-n)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def keep_keys(df: DataFrame, keys: DataFrame, key: str, keys_key: str | None = None) -> DataFrame:
    """Semi join with a bounded key list (broadcast)."""
    return semi_scope(df, keys, key, keys_key, broadcast_keys=True)


def exclusion_filter(rules: Sequence[tuple[str, str]]) -> Column:
    """AND of ``column != value`` terms; a null in a ruled column drops the row."""
    cond = F.lit(True)
    for column, value in rules:
        cond = cond & (F.col(column) != F.lit(value))
    return cond


def apply_exclusions(df: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Remove rows matching any ``(column, value)`` rule."""
    return df.where(exclusion_filter(rules)) if rules else df


def keyword_screen(df: DataFrame, column: str, word: str, ignore_case: bool = False,
                   select: Sequence[str] | None = None) -> DataFrame:
    """Records whose text column contains a keyword (substring, not word)."""
    out = df.where(contains_word(column, word, ignore_case))
    return out.select(*select) if select else out
