"""Jobs over the scope and over a later export, with results worked out by hand."""

from decimal import Decimal
from itertools import product

import pytest

from apportion.operators.duplicates import replace_by_key, row_digest
from apportion.operators.ranking import rank_correlations
from apportion.plans.award_updates import distinct_state_totals, export_changes_frame, scorecard_update_frame
from apportion.plans.coverage import jurisdiction_coverage
from apportion.plans.scope_reports import exclusion_steps_frame, scope_sensitivity, sensitivity_totals
from apportion.plans.scorecards import scorecard_frame

AWARDS = "award_number string, state string, opdiv string, recipient_name string, award_title string, award_amount decimal(18,2)"
BOARD = "NATIONAL INDIAN HEALTH BOARD, INC"
COUNCIL = "NATIONAL COUNCIL OF URBAN INDIAN HEALTH"
EBOLA = "National Ebola Training and Education Center"


def awards(spark, rows):
    return spark.createDataFrame([(*row[:-1], None if row[-1] is None else Decimal(row[-1])) for row in rows], AWARDS)


SCOPE_ROWS = [
    ("1", "OH", "CDC", "CITY", "Title", 100), ("1", "OH", "CDC", "CITY", "Title", 100), ("2", "NY", "ACF", "CITY", "Title", None),
    ("3", "ZZ", "CDC", "CITY", "Title", 7), ("4", None, "NIH", None, None, 5), ("5", "OH", "NIH", BOARD, "Title", 30), ("6", "OH", None, "CITY", "Title", None),
    ("7", "NY", "CDC", BOARD, EBOLA, 40), ("8", "NY", "CDC", None, "Title", 2), ("9", "OH", "CDC", COUNCIL, "Title", -3),
    ("10", "OH", "CDC", "CITY", EBOLA, 11), ("11", "NY", "CDC", "CITY", None, 13), ("12", "TX", "NIH", "CITY", "Title", 17)]


def codes(spark):
    return spark.createDataFrame([("OH", "39", "Ohio"), ("NY", "36", "New York"), ("NY", "36", "New York"), ("TX", "48", "Texas")],
                                 "state string, state_code string, state_name string")


def test_every_step_accounts_for_what_it_removes(spark):
    steps = exclusion_steps_frame(awards(spark, SCOPE_ROWS), codes(spark)).orderBy("step").collect()
    assert [tuple(r) for r in steps] == [
        (1, 2, 1, 12, 11, 310), (2, 3, 1, 47, 8, 263), (3, 2, 1, 42, 6, 221), (4, 1, 0, -3, 5, 224), (5, 2, 1, 24, 3, 200)]
    empty = exclusion_steps_frame(awards(spark, []), codes(spark)).collect()
    assert [tuple(r) for r in empty] == [(k, 0, 0, 0, 0, 0) for k in range(1, 6)]


def test_totals_with_one_exclusion_lifted(spark):
    states = awards(spark, [row for row in SCOPE_ROWS if row[1] in ("OH", "NY", "TX")])
    found = {r.state: tuple(r)[1:] for r in sensitivity_totals(states).collect()}
    # TX is found only where the research agency stays.
    assert found == {"OH": (200, 200, 197, 211), "NY": (None, None, 2, 13), "TX": (None, 17, None, None)}


def test_later_rows_replace_those_of_their_number(spark):
    earlier = awards(spark, [
        ("A", "OH", "CDC", "CITY", "Title", 10), ("A", "OH", "CDC", "CITY", "Title", 10), ("B", "OH", "CDC", "CITY", "Title", 1),
        ("B", "OH", "CDC", "CITY", "Title", None), ("C", "NY", "CDC", "CITY", "Title", 5), (None, "NY", "CDC", "CITY", "Title", 8)])
    later = awards(spark, [
        ("A", "OH", "CDC", "CITY", "Title", 10), ("B", "OH", "CDC", "CITY", "Title", 1), ("B", "OH", "CDC", "CITY", "Title", 1),
        ("D", "NY", None, "CITY", "Title", None), (None, "NY", "CDC", "CITY", "Title", 8), (None, "NY", "CDC", "CITY", "Title", 9)])
    changes = {r.award_number: tuple(r)[1:] for r in export_changes_frame(earlier, later).collect()}
    assert changes == {"B": ("changed", 2, 1, 1, 1), "D": ("new", 0, 1, None, None)}

    updated = replace_by_key(earlier, later, "award_number")
    amounts = sorted(((r.award_number, r.award_amount) for r in updated.collect()), key=str)
    assert amounts == sorted([("A", 10), ("B", 1), ("C", 5), ("D", None), (None, 8), (None, 9)], key=str)
    again = replace_by_key(updated, later, "award_number")
    assert again.exceptAll(updated).count() == updated.exceptAll(again).count() == 0


def physical_plan(df):
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))


def test_kept_rows_are_shuffled_once(spark):
    earlier, later = (awards(spark, SCOPE_ROWS).hint("merge") for _ in range(2))
    above_join, join, _ = physical_plan(replace_by_key(earlier, later, "award_number")).partition("SortMergeJoin")
    assert join and "Exchange" not in above_join


def test_state_totals_dont_shuffle_the_text_of_awards(spark):
    shuffles = [line for line in physical_plan(distinct_state_totals(awards(spark, SCOPE_ROWS))).splitlines() if "Exchange" in line]
    assert shuffles and not any("recipient_name" in line for line in shuffles)


def test_exports_are_compared_without_shuffling_their_text(spark):
    rows = awards(spark, SCOPE_ROWS)
    shuffles = [line for line in physical_plan(export_changes_frame(rows, rows)).splitlines() if "Exchange" in line]
    assert shuffles and not any("recipient_name" in line for line in shuffles)


def test_digests_tell_rows_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), ("abc", None), (None, "abc"), ("abc", ""), ("", "abc"), ("-", None), (None, "-"), (None, None), ("1:a", "é")]
    found = spark.createDataFrame(rows + rows, "x string, y string").select("x", "y", row_digest(["x", "y"]).alias("row")).distinct().collect()
    assert len({bytes(r.row) for r in found}) == len(found) == len(rows)


def test_repeats_of_an_award_count_once_in_state_totals(spark):
    found = {r.state: (r.num_records, r.total_dollars) for r in distinct_state_totals(awards(spark, SCOPE_ROWS)).collect()}
    assert found == {"OH": (5, 138), "NY": (4, 55), "ZZ": (1, 7), None: (1, 5), "TX": (1, 17)}


def denominators(spark):
    population = spark.createDataFrame([("39", "ohio", 10), ("36", "new york", 20), ("48", "texas", 0)], "geoid string, name string, censuspop2018 long")
    # New York's cases are listed twice, so its rows double.
    cases = spark.createDataFrame([("ohio", 5), ("new york", 0), ("new york", 4), ("texas", None)], "name string, term_case_counts long")
    return codes(spark).select("state", "state_name").distinct().selectExpr("state", "lower(state_name) as state_name"), population, cases


def totals(spark, rows):
    return spark.createDataFrame([(state, None if n is None else Decimal(n)) for state, n in rows], "state string, total_dollars decimal(28,2)")


def test_scorecard_by_hand(spark):
    card = scorecard_frame(totals(spark, [("OH", 100), ("NY", 40), ("TX", 7), ("ZZ", 9)]), *denominators(spark))
    inf = float("inf")
    assert {(r.state_name, r.casecount, r.dollars_percase, r.dollars_percapita, r.casecount_rank, r.dollars_percase_rank, r.pop_rank,
             r.dollars_percapita_rank, r.rankspread_casecount_dollarspercase, r.rankspread_population_dollarsperpop) for r in card.collect()} == {
        ("ohio", 5, 20.0, 10.0, 1, 2, 3, 2, 1, 1), ("new york", 0, inf, 2.0, 3, 1, 1, 3, 2, 2),
        ("new york", 4, 10.0, 2.0, 2, 3, 1, 3, 1, 2), ("texas", None, None, inf, None, None, 4, 1, None, 3)}


def test_scorecard_moves_with_an_update(spark):
    before, after = totals(spark, [("OH", 100), ("NY", 40)]), totals(spark, [("OH", 5), ("NY", 40), ("TX", None)])
    card = scorecard_update_frame(before, after, *denominators(spark)).collect()
    assert {(r.state_name, r.casecount, r.percase_rank_before, r.percase_rank_after, r.percase_rank_change,
             r.percapita_rank_before, r.percapita_rank_after, r.percapita_rank_change) for r in card} == {
        ("ohio", 5, 2, 3, -1, 1, 3, -2), ("new york", 0, 1, 1, 0, 2, 1, 1), ("new york", 4, 3, 2, 1, 2, 1, 1),
        ("texas", None, None, None, None, None, None, None)}


def mean_ranks(values):
    return [sum(v < x for v in values) + (sum(v == x for v in values) + 1) / 2 for x in values]


def test_rank_correlation_with_many_ties(spark, scratch_dir):
    metrics = {"ties": [(x % 4, (x * 7) % 5) for x in range(200)] + [(0, 0)] * 300, "opposite": [(k, -k) for k in range(50)],
               "one value": [(3, k) for k in range(9)], "single": [(1, 1)]}
    rows = [(m, float(x), float(y)) for m, pairs in metrics.items() for x, y in pairs]
    rows += [("ties", None, 1.0), ("ties", 2.0, None), ("ties", float("nan"), 1.0), ("nothing", None, None)]
    found = {r.metric: r for r in rank_correlations(spark.createDataFrame(rows, "metric string, x double, y double"), f"{scratch_dir}/r").collect()}
    assert set(found) == set(metrics) and all(found[m].places == len(pairs) for m, pairs in metrics.items())
    assert found["one value"].correlation is None and found["single"].correlation is None
    assert found["opposite"].correlation == -1.0
    a, b = (mean_ranks(side) for side in zip(*metrics["ties"]))
    middle = (len(a) + 1) / 2
    products = [sum((x - middle) * (y - middle) for x, y in zip(*sides)) for sides in ((a, b), (a, a), (b, b))]
    assert found["ties"].correlation == pytest.approx(products[0] / (products[1] * products[2]) ** 0.5, abs=1e-12)


def test_sources_of_each_jurisdiction(spark, data_dir):
    base = f"{data_dir}/odd"
    rows = jurisdiction_coverage(spark, base).collect()
    assert len({(r.state, r.state_name) for r in rows}) == len(rows)
    grants = {r.state_name for r in scope_sensitivity(spark, base).where("total_dollars is not null").collect()}
    assert grants <= {r.state_name for r in rows if r.in_grant_scorecard}
    for r, (card, money) in product(rows, (("in_grant_scorecard", "scoped_awards"), ("in_fund_scorecard", "fund_rows"))):
        assert not r[card] or min(r[money], r.population_rows, r.case_rows) > 0
