"""Column-list operations, resolved while the plan is built.

These look only at ``df.columns``; Spark's column pruning then makes sure
that the scan reads only what the final projection needs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.functions.headers import unique_headers


def _check_present(df: DataFrame, names: Sequence[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")


def clean_names(df: DataFrame) -> DataFrame:
    """Rename every column to unique lower snake case."""
    return df.toDF(*unique_headers(df.columns))


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace all headers by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place; unknown names are an error."""
    _check_present(df, list(mapping))
    return df.withColumnsRenamed(dict(mapping))


def select_renamed(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Project and rename together: ``{new: old}`` in output order."""
    _check_present(df, list(mapping.values()))
    return df.select(*[F.col(old).alias(new) for new, old in mapping.items()])


def move_to_front(df: DataFrame, front: Sequence[str]) -> DataFrame:
    """Named columns first, the rest in their old order."""
    _check_present(df, front)
    return df.select(*front, *[c for c in df.columns if c not in front])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns; unknown names are an error rather than ignored."""
    _check_present(df, names)
    return df.drop(*names)


def drop_matching(df: DataFrame, text: str) -> DataFrame:
    """Drop columns whose name contains ``text``, ignoring case."""
    needle = text.lower()
    return df.select(*[c for c in df.columns if needle not in c.lower()])


def select_by_suffix(df: DataFrame, suffix: str, keep_first: Sequence[str] = ()) -> DataFrame:
    """``keep_first`` columns, then every column ending in ``suffix`` in table order."""
    return df.select(*keep_first, *[c for c in df.columns
                                    if c.endswith(suffix) and c not in keep_first])
