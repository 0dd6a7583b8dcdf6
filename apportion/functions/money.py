"""Formatted dollar text to exact decimal amounts.

Grant exports print money as ``$1,234.50``, ``-$1,234.50``, ``$-7.00``,
``($50.00)`` or plain ``1234.50``.  The amount is the first signed number left
after removing ``$`` and ``,``.  A parenthesised amount stays positive, as the
export's own tools read it.  Amounts are kept as ``decimal(18,2)`` so that
totals are exact and do not depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign, then digits with optional decimals, or a bare
# decimal part such as ".5".
AMOUNT_NUMBER = r"-?(?:\d+\.?\d*|\.\d+)"

MONEY_TYPE = "decimal(18,2)"


def amount_from_text(c: Column | str, money_type: str = MONEY_TYPE) -> Column:
    """Parse dollar text; text without a number (``n/a``, empty) gives null."""
    c = F.col(c) if isinstance(c, str) else c
    stripped = F.regexp_replace(c, r"[$,]", "")
    number = F.regexp_extract(stripped, AMOUNT_NUMBER, 0)
    return number.try_cast(money_type)
