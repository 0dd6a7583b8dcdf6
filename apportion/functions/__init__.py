"""Column-level functions: text keys, money and date parsing, ratios, headers."""

from apportion.functions.arith import abs_difference, rate_per, ratio, round_half_away
from apportion.functions.dates import date_from_text
from apportion.functions.headers import clean_header, clean_header_col, unique_headers
from apportion.functions.money import MONEY_TYPE, amount_from_text
from apportion.functions.text import (
    blank_to_null,
    contains_word,
    normalize_key,
    remove_first,
    trim_space,
    yes_no_flag,
)

__all__ = [
    "MONEY_TYPE",
    "abs_difference",
    "amount_from_text",
    "blank_to_null",
    "clean_header",
    "clean_header_col",
    "contains_word",
    "date_from_text",
    "normalize_key",
    "rate_per",
    "ratio",
    "remove_first",
    "round_half_away",
    "trim_space",
    "unique_headers",
    "yes_no_flag",
]
