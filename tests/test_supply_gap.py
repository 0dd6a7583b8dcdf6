"""Case-proportional delivery gaps against a brute-force computation."""

from collections import defaultdict

from apportion.plans.supplies import GAP_ITEMS, case_gap_frame

# Made-up delivery lines: a kind holding most lines, kinds spelled with
# different case and spaces, a missing kind, missing case counts and items,
# and a kind whose lines all have zero cases.
ROWS = ([(f"county {i}", "Local", 10 + i, 100 * i, i % 3) for i in range(40)]
        + [("alpha", " local ", None, 500, 1), ("beta", "local", 7, None, 2),
           ("north", "State", 1000, 90000, 300), ("south", "state", 3000, 10000, None),
           ("east", None, 5, 50, 5), ("west", None, 15, None, 1),
           ("zero one", "tribe", 0, 10, 1), ("zero two", "tribe", 0, 20, 2)])

SCHEMA = "name string, state_or_local string, casecount bigint, n95_respirators bigint, ventilator bigint"


def _kind(raw):
    return None if raw is None else raw.strip().lower()


def test_case_gap_matches_a_brute_force_split(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    pools = defaultdict(lambda: defaultdict(int))
    for name, kind, cases, n95, vent in ROWS:
        if cases is None:
            continue
        p = pools[_kind(kind)]
        p["cases"] += cases
        p["n95_respirators"] += n95 or 0
        p["ventilator"] += vent or 0
    got = {r.name: r for r in case_gap_frame(df).collect()}
    assert len(got) == len(ROWS)
    for name, kind, cases, n95, vent in ROWS:
        r = got[name]
        assert r.state_or_local == _kind(kind)
        p = pools.get(_kind(kind))
        share = None if cases is None or not p or p["cases"] == 0 else cases / p["cases"]
        assert r.case_share == share
        for item, column in GAP_ITEMS.items():
            value = {"n95_respirators": n95, "ventilator": vent}[column]
            expected = None if share is None else p[column] * share
            gap = None if expected is None or value is None else value - expected
            assert getattr(r, f"{item}_expected") == expected
            assert getattr(r, f"{item}_gap") == gap


def test_gaps_of_a_kind_cancel_out(spark):
    rows = case_gap_frame(spark.createDataFrame(ROWS, SCHEMA)).where("state_or_local = 'local'").collect()
    # Every local line with a case count has a ventilator figure.
    gaps = [r.vent_gap for r in rows if r.vent_gap is not None]
    assert abs(sum(gaps)) < 1e-6
