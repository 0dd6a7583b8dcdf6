"""Month-day-year text to dates.

Exports mix several spellings of the same date.  Each format is tried in
order and the first that reads the whole text as a real calendar date wins;
``2/30/2020`` or ``TBD`` give null.  Spark reads a two-digit year ``yy`` as
20yy, so years 69-99 are moved back a century (1969-1999), the usual pivot for
two-digit years.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings, tried in this order: 4/7/2020, 4-7-2020,
# April 7, 2020, Apr 7, 2020, 04072020, 4/7/20.
DATE_FORMATS = ("M/d/yyyy", "M-d-yyyy", "MMMM d, yyyy", "MMM d, yyyy", "MMddyyyy")
TWO_DIGIT_YEAR_FORMAT = "M/d/yy"

# Two-digit years at or above this value belong to the previous century.
TWO_DIGIT_YEAR_PIVOT = 69


def date_from_text(c: Column | str) -> Column:
    """Parse month-day-year text; anything unreadable gives null."""
    c = F.col(c) if isinstance(c, str) else c
    candidates = [F.try_to_date(c, fmt) for fmt in DATE_FORMATS]
    short = F.try_to_date(c, TWO_DIGIT_YEAR_FORMAT)
    short = F.when(F.year(short) >= 2000 + TWO_DIGIT_YEAR_PIVOT,
                   F.add_months(short, -1200)).otherwise(short)
    return F.coalesce(*candidates, short)
