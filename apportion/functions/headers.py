"""Header text to unique lower snake-case names.

Exported tables arrive with headers such as ``Award Amount``, ``GEOID``,
``% Paid`` or ``Region`` twice.  The rule, applied in this order:

1. strip accents (``é`` -> ``e``);
2. ``%`` becomes ``percent`` and ``#`` becomes ``number``;
3. split camelCase with ``_`` (a lower-case letter or digit followed by an
   upper-case letter);
4. lower-case;
5. every run of other non-alphanumeric characters becomes one ``_``, with
   none left at either end;
6. a leading digit gets the prefix ``x``; an empty result is ``x``.

Repeated results get ``_2``, ``_3``, ... in the order of their raw text.

The same rule exists twice: :func:`clean_header` in Python for column names
while a plan is built, and :func:`clean_header_col` as a native expression for
header-like text stored in a table.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code point ranges whose precomposed letters are an ASCII letter plus
# accents: Latin-1 Supplement to Latin Extended-B, and Latin Extended
# Additional.
_ACCENTED_RANGES = ((0x00C0, 0x024F), (0x1E00, 0x1EFF))


def _accent_table() -> tuple[str, str]:
    """Pairs (accented letter, base letter) derived from Unicode decomposition."""
    accented, plain = [], []
    for lo, hi in _ACCENTED_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            decomposed = unicodedata.normalize("NFD", ch)
            base, marks = decomposed[0], decomposed[1:]
            if (len(decomposed) > 1 and base.isascii() and base.isalpha()
                    and all(unicodedata.combining(m) for m in marks)):
                accented.append(ch)
                plain.append(base)
    return "".join(accented), "".join(plain)


ACCENTED_LETTERS, PLAIN_LETTERS = _accent_table()


def strip_accents(text: str) -> str:
    """Drop combining marks after canonical decomposition (é -> e)."""
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def clean_header(text: str) -> str:
    """Clean one header (see the module docstring)."""
    s = strip_accents(text)
    s = s.replace("%", "percent").replace("#", "number")
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    s = s.lower()
    s = re.sub(r"[^a-z0-9]+", "_", s).strip("_")
    if not s:
        return "x"
    if s[0].isdigit():
        s = "x" + s
    return s


def unique_headers(headers: list[str]) -> list[str]:
    """Clean a header row, suffixing repeats ``_2``, ``_3`` in column order.

    A number that another column already has is passed over, so no name is
    ever given twice.
    """
    seen: dict[str, int] = {}
    out: list[str] = []
    for h in headers:
        name = clean_header(h)
        seen[name] = seen.get(name, 0) + 1
        free = name if seen[name] == 1 else f"{name}_{seen[name]}"
        while free in out:
            seen[name] += 1
            free = f"{name}_{seen[name]}"
        out.append(free)
    return out


def clean_header_col(c: Column | str) -> Column:
    """:func:`clean_header` as a native column expression."""
    c = F.col(c) if isinstance(c, str) else c
    s = F.translate(c, ACCENTED_LETTERS, PLAIN_LETTERS)
    s = F.regexp_replace(s, r"\p{M}+", "")
    s = F.replace(s, F.lit("%"), F.lit("percent"))
    s = F.replace(s, F.lit("#"), F.lit("number"))
    s = F.regexp_replace(s, "([a-z0-9])([A-Z])", "$1_$2")
    s = F.lower(s)
    s = F.regexp_replace(s, "[^a-z0-9]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return (F.when(s == "", F.lit("x"))
            .when(s.rlike("^[0-9]"), F.concat(F.lit("x"), s))
            .otherwise(s))
