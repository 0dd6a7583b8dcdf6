import re
from decimal import Decimal

from apportion.plans.recipients import LEGAL_FORMS, resolve_recipients


def _key(name):
    """Plain-Python statement of the resolution key, for comparison."""
    s = name.upper().replace("&", " AND ")
    s = re.sub(r"[^\w]|_", " ", s).strip()
    s = re.sub(r"^THE\s+", "", s)
    s = re.sub(r"(\s+(" + "|".join(LEGAL_FORMS) + r"))+$", "", s)
    s = re.sub(r"\s+", " ", s)
    return s or None


def test_spellings_resolve_to_one_organisation(spark):
    # Made-up recipient names for the test.
    names = ["Acme Health, Inc.", "ACME HEALTH INC", "ACME HEALTH INC", "Acme Health",
             "The Acme Health LLC", "Bay & Sons Company", "BAY AND SONS", "Inc", None, "St. Mary's"]
    rows = [(n, Decimal(i + 1)) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "recipient_name string, award_amount decimal(18,2)")
    got = {r.recipient_name: r for r in resolve_recipients(df).collect()}
    assert set(got) == {n for n in names if n is not None}
    for n, r in got.items():
        assert r.organisation_key == _key(n)
    acme = got["Acme Health"]
    assert acme.organisation == "ACME HEALTH INC"
    assert acme.spellings == 4 and acme.organisation_records == 5
    assert acme.organisation_dollars == Decimal(1 + 2 + 3 + 4 + 5)
    assert got["Bay & Sons Company"].organisation_key == got["BAY AND SONS"].organisation_key
    assert got["Inc"].organisation_key == "INC"


def test_recipient_concentration_matches_a_brute_force_fold(spark):
    from collections import defaultdict

    from apportion.plans.grant_reports import recipient_concentration_frame

    # Made-up award rows: one recipient with most of a state's rows, a net
    # negative recipient, a recipient with only unparsed amounts, a missing
    # name, a missing state and a state whose recipients net to nothing.
    rows = ([("NY", "Big Hospital", Decimal("10.00"))] * 40
            + [("NY", "Small Clinic", Decimal("100.00")), ("NY", None, Decimal("50.00")),
               ("NY", "Refund Only", Decimal("-30.00")), ("NY", "Unparsed", None),
               ("AK", "One", Decimal("5.00")), ("AK", "One", None),
               (None, "Nowhere", Decimal("1.00")), ("DC", "Gone", Decimal("-1.00"))])
    df = spark.createDataFrame(rows, "state string, recipient_name string, award_amount decimal(18,2)")
    nets = defaultdict(list)
    for state, name, amount in rows:
        nets[(state, name)].append(amount)
    per_state = defaultdict(list)
    for (state, _), amounts in nets.items():
        known = [a for a in amounts if a is not None]
        if known and sum(known) > 0:
            per_state[state].append(float(sum(known)))
    got = {r.state: r for r in recipient_concentration_frame(df).collect()}
    assert set(got) == set(per_state) == {"NY", "AK", None}
    for state, totals in per_state.items():
        whole = sum(totals)
        r = got[state]
        assert r.recipients == len(totals)
        assert float(r.total_dollars) == whole
        assert abs(r.top_recipient_share - max(totals) / whole) < 1e-12
        assert abs(r.hhi - sum((t / whole) ** 2 for t in totals)) < 1e-12
    assert got["AK"].hhi == 1.0


def test_monthly_cumulative_matches_a_brute_force_fold(spark):
    import datetime
    from collections import defaultdict

    from apportion.plans.grant_reports import monthly_cumulative_frame

    d = datetime.date
    # Made-up award rows: a hot month, an undated action, an unparsed
    # amount, a negative amendment, a missing state and months out of order.
    rows = ([("NY", d(2020, 4, 3), Decimal("1.00"))] * 30
            + [("NY", d(2020, 4, 30), None), ("NY", d(2020, 3, 1), Decimal("10.00")),
               ("NY", None, Decimal("5.00")), ("NY", d(2021, 1, 9), Decimal("-4.00")),
               ("AK", d(2020, 6, 1), None), ("AK", d(2020, 5, 1), Decimal("2.50")),
               (None, d(2020, 5, 2), Decimal("7.00"))])
    df = spark.createDataFrame(rows, "state string, action_date date, award_amount decimal(18,2)")
    groups = defaultdict(list)
    for state, date, amount in rows:
        groups[(state, None if date is None else date.replace(day=1))].append(amount)
    want = []
    for state in {k[0] for k in groups}:
        months = sorted((m for s, m in groups if s == state), key=lambda m: (m is None, m))
        totals = []
        for m in months:
            known = [a for a in groups[(state, m)] if a is not None]
            totals.append(sum(known) if known else None)
        whole = sum(t for t in totals if t is not None)
        running = Decimal(0)
        seen = False
        for m, t in zip(months, totals):
            if t is not None:
                running += t
                seen = True
            cum = running if seen else None
            share = None if cum is None else float(cum) / float(whole)
            want.append((state, m, len(groups[(state, m)]), t, cum, share))
    got = [tuple(r) for r in monthly_cumulative_frame(df).collect()]
    key = lambda r: (r[0] is None, r[0] or "", r[1] is None, r[1] or d(1, 1, 1))
    assert got == sorted(want, key=key)
    assert [r for r in got if r[0] == "NY"][-1][5] == 1.0


def test_program_reach_matches_a_brute_force_fold(spark):
    from collections import defaultdict

    from apportion.plans.grant_reports import program_reach_frame

    # Made-up award rows: a program paid almost all in one state, a state
    # netting to a refund, a missing state, an unparsed amount and a missing
    # program name.
    rows = ([("P1", "NY", Decimal("5.00"))] * 50
            + [("P1", "AK", Decimal("1.00")), ("P1", "DC", Decimal("-2.00")), ("P1", None, Decimal("3.00")),
               ("P2", "AK", Decimal("4.00")), ("P2", "HI", Decimal("4.00")), ("P2", "HI", None),
               (None, "NY", Decimal("9.00")), ("P3", "TX", Decimal("-1.00"))])
    df = spark.createDataFrame(rows, "cfda_program_title string, state string, award_amount decimal(18,2)")
    nets = defaultdict(list)
    for program, state, amount in rows:
        nets[(program, state)].append(amount)
    per_program = defaultdict(list)
    for (program, _), amounts in nets.items():
        known = [a for a in amounts if a is not None]
        if known and sum(known) > 0:
            per_program[program].append(float(sum(known)))
    out = program_reach_frame(df).collect()
    got = {r.cfda_program_title: r for r in out}
    assert set(got) == set(per_program) == {"P1", "P2", None}
    for program, totals in per_program.items():
        whole = sum(totals)
        r = got[program]
        assert r.states == len(totals)
        assert float(r.total_dollars) == whole
        assert abs(r.top_state_share - max(totals) / whole) < 1e-12
        assert abs(r.hhi - sum((t / whole) ** 2 for t in totals)) < 1e-12
    assert got["P2"].hhi == 0.5
    assert [r.hhi for r in out] == sorted((r.hhi for r in out), reverse=True)


def test_places_and_signs_stay_apart(spark):
    names = ["Jefferson Co", "Jefferson PA", "Jefferson", "JEFFERSON, INC.", "***", "---"]
    awards = spark.createDataFrame([(n, 1) for n in names], "recipient_name string, award_amount int")
    found = {r.recipient_name: r.organisation_key for r in resolve_recipients(awards).collect()}
    assert found == {"Jefferson Co": "JEFFERSON CO", "Jefferson PA": "JEFFERSON PA", "Jefferson": "JEFFERSON",
                     "JEFFERSON, INC.": "JEFFERSON", "***": "***", "---": "---"}
