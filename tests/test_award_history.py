"""Amendment chains and late entries against a brute-force fold in Python."""

import datetime
import decimal
import re
from collections import defaultdict

from apportion.plans.award_history import EXPORT_WINDOW_START, amendment_chain_frame, late_entry_frame
from apportion.plans.awards import AWARD_COLUMNS, clean_award_frame

# Made-up award actions: amendments with negative amounts, a number without
# a suffix, missing and blank numbers, unparsable amounts and dates, a
# two-digit year, a repeated row and a number whose suffix is not digits.
ROWS = [
    ("1 U01AB000001-01-00", "CDC", "P1", "T1", "R1", "A", "NY", "X", "$1,000.00", "3/1/2020"),
    ("1 U01AB000001-01-01", "CDC", "P1", "T1", "R1", "A", "NY", "X", "-$250.50", "6/1/2020"),
    ("1 U01AB000001-01-01", "CDC", "P1", "T1", "R1", "A", "NY", "X", "-$250.50", "6/1/2020"),
    ("1 U01AB000001-01-02", "CDC", "P1", "T1", "R1", "A", "NY", "X", "n/a", "1/5/21"),
    ("2 H79XY000002-00", "HRSA", "P2", "T2", "R2", "B", "AK", "Y", "$10.00", "7/4/2018"),
    ("2 H79XY000002", "HRSA", "P2", "T2", "R2", "B", "AK", "Y", "$5.00", "12/31/2019"),
    (None, "HRSA", "P2", "T2", "R3", "B", "AK", "Y", "$7.25", "1/1/2017"),
    ("", "ACF", "P3", "T3", "R4", "C", None, "Z", "$1.00", "13/45/2019"),
    ("NA", "ACF", "P3", "T3", "R4", "C", None, "Z", "$2.00", None),
    ("3 U50QQ000003-AB", "ACF", "P3", "T3", "R4", "C", None, "Z", "$3.00", "2/2/2016"),
    ("4 UC0QQ000004-03-00", None, "P4", "T4", "R5", "D", "DC", "W", "$4.00", "1/1/2019"),
]


def _typed(spark):
    raw = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in AWARD_COLUMNS))
    return clean_award_frame(raw)


def test_amendment_chains_match_a_brute_force_fold(spark):
    awards = _typed(spark)
    rows = awards.collect()
    groups = defaultdict(list)
    for r in rows:
        chain = None if r.award_number is None else re.sub(r"-[0-9]+\Z", "", r.award_number)
        groups[chain].append(r)
    want = {}
    for chain, rs in groups.items():
        dates = [r.action_date for r in rs if r.action_date is not None]
        amounts = [r.award_amount for r in rs if r.award_amount is not None]
        want[chain] = (len(rs), len({r.award_number for r in rs if r.award_number is not None}),
                       min(dates, default=None), max(dates, default=None),
                       sum(amounts, decimal.Decimal(0)) if amounts else None,
                       sum(r.award_amount is None for r in rs))
    got = {r.award_chain: tuple(r)[1:] for r in amendment_chain_frame(awards).collect()}
    assert got == want
    # Every action lands in exactly one chain.
    assert sum(v[0] for v in got.values()) == len(ROWS)
    first = got["1 U01AB000001-01"]
    assert first[:2] == (4, 3)
    assert first[4] == decimal.Decimal("499.00")
    assert first[5] == 1
    assert first[3] == datetime.date(2021, 1, 5)
    assert got["3 U50QQ000003-AB"][0] == 1


def test_late_entries_match_a_brute_force_fold(spark):
    awards = _typed(spark)
    rows = [r for r in awards.collect()
            if r.action_date is not None and r.action_date < EXPORT_WINDOW_START]
    groups = defaultdict(list)
    for r in rows:
        groups[(r.opdiv, r.state)].append(r)
    want = {k: (len(rs), sum((r.award_amount for r in rs), decimal.Decimal(0)),
                min(r.action_date for r in rs), max(r.action_date for r in rs))
            for k, rs in groups.items()}
    out = late_entry_frame(awards).collect()
    got = {(r.opdiv, r.state): tuple(r)[2:] for r in out}
    assert got == want
    assert [r.actions for r in out] == sorted((r.actions for r in out), reverse=True)
    assert got[("HRSA", "AK")][0] == 3


def test_late_entries_window_is_a_parameter(spark):
    awards = _typed(spark)
    out = late_entry_frame(awards, datetime.date(2017, 1, 2)).collect()
    assert [(r.opdiv, r.state, r.actions) for r in out] == [("ACF", None, 1), ("HRSA", "AK", 1)]
