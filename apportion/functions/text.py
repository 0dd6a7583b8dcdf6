"""Text cleaning as native column expressions.

Names coming from spreadsheets carry tabs, newlines and no-break spaces at
their ends and change case between sources, so the join key for a
jurisdiction is its lower-cased name with every Unicode white-space character
trimmed from both ends.  Spark's ``trim`` only removes ASCII spaces, hence the
regular expression with Java's Unicode character classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode White_Space (tab, newline, no-break
# space, ideographic space, ...); (?U) turns on Java's Unicode classes.
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"

# Text values that a spreadsheet export uses for "no value".
MISSING_TOKENS = ("", "NA")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    """Strip all Unicode white space at both ends; inner spaces stay."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def normalize_key(c: Column | str) -> Column:
    """Lower-case and trim a jurisdiction name so that sources join."""
    return trim_space(F.lower(_col(c)))


def blank_to_null(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Turn the export's missing-value tokens into null; other text unchanged."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def remove_first(c: Column | str, pattern: str) -> Column:
    """Remove only the first match of a regular expression (later ones stay)."""
    return F.regexp_replace(_col(c), f"(?s)^(.*?)(?:{pattern})(.*)$", "$1$2")


def contains_word(c: Column | str, word: str, ignore_case: bool = False) -> Column:
    """Substring test, optionally after full Unicode upper-casing.

    The test is a plain substring, not a word match, so ``NATIONAL`` is found
    in ``International``.  A null text gives null, which a filter drops.
    """
    c = _col(c)
    if ignore_case:
        return F.upper(c).contains(word.upper())
    return c.contains(word)


def yes_no_flag(condition: Column, yes: str = "Y", no: str = "N") -> Column:
    """Two-way label; a null condition gives a null label, not ``no``."""
    return F.when(condition, F.lit(yes)).when(~condition, F.lit(no))
