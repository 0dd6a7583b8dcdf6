"""Approximate queries checked against exact answers from DuckDB."""

import math
import os

import duckdb
import pytest

from apportion.plans import awards, grant_reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scoped(request, data_dir):
    base = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in ("awards", "codes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    con.execute(f"CREATE TABLE scoped AS {awards.SCOPE_AWARDS_SQL}")
    return base, con


def test_distinct_recipients_within_five_percent(spark, scoped):
    base, con = scoped
    exact = dict(con.execute(
        "SELECT state, count(DISTINCT recipient_name) FROM scoped GROUP BY state").fetchall())
    got = {r.state: r.recipients for r in grant_reports.approx_recipients_by_state(spark, base).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        if n < 100:
            assert got[state] == n
        else:
            assert abs(got[state] - n) <= 0.05 * n


def test_amount_quantiles_within_one_percent_of_rank(spark, scoped):
    base, con = scoped
    amounts = {}
    for opdiv, amount in con.execute(
            "SELECT opdiv, CAST(award_amount AS DOUBLE) FROM scoped WHERE award_amount IS NOT NULL").fetchall():
        amounts.setdefault(opdiv, []).append(amount)
    got = {r.opdiv: (r.p50, r.p90)
           for r in grant_reports.award_amount_quantiles_by_agency(spark, base).collect()}
    assert set(got) == set(amounts)
    for opdiv, values in amounts.items():
        values.sort()
        n = len(values)
        for q, p in zip(got[opdiv], (0.5, 0.9)):
            target = math.ceil(p * n)
            lo = sum(1 for v in values if v < q) + 1
            hi = sum(1 for v in values if v <= q)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
