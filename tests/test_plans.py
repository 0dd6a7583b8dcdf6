"""Each analysis against its reference SQL in DuckDB, on the shipped table
sets, plus checks on the physical plans."""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from apportion.operators.aggregate import share_breakdown
from apportion.plans import (award_history, award_updates, awards, coverage, grant_reports, map_layers, need, population,
                             report_book, scope_reports, scorecards, supplies)

TABLES = ["awards", "award_updates", "deliveries", "case_counts", "fund", "indicators", "codes", "boundaries"]

CASES = [
    (awards.title_headers, awards.TITLE_HEADERS_SQL),
    (supplies.name_keys, supplies.NAME_KEYS_SQL),
    (awards.amount_texts, awards.AMOUNT_TEXTS_SQL),
    (awards.date_texts, awards.DATE_TEXTS_SQL),
    (awards.award_duplicates, awards.AWARD_DUPLICATES_SQL),
    (awards.awards_dedup, awards.AWARDS_DEDUP_SQL),
    (awards.jurisdiction_order, awards.JURISDICTION_ORDER_SQL),
    (awards.clean_awards, awards.CLEAN_AWARDS_SQL),
    (awards.scope_awards, awards.SCOPE_AWARDS_SQL),
    (awards.award_parse_audit, awards.AWARD_PARSE_AUDIT_SQL),
    (supplies.deliveries_name_collisions, supplies.DELIVERIES_NAME_COLLISIONS_SQL),
    (supplies.prepare_cases, supplies.PREPARE_CASES_SQL),
    (supplies.merge_deliveries, supplies.MERGE_DELIVERIES_SQL),
    (supplies.unmatched_cases_audit, supplies.UNMATCHED_CASES_AUDIT_SQL),
    (supplies.supply_scorecard, supplies.SUPPLY_SCORECARD_SQL),
    (supplies.supply_rank_matrix, supplies.SUPPLY_RANK_MATRIX_SQL),
    (population.prepare_population, population.PREPARE_POPULATION_SQL),
    (population.code_crosswalk, population.CODE_CROSSWALK_SQL),
    (scorecards.grant_scorecard, scorecards.GRANT_SCORECARD_SQL),
    (scorecards.fund_scorecard, scorecards.FUND_SCORECARD_SQL),
    (scorecards.grant_scorecard_by_agency, scorecards.GRANT_SCORECARD_BY_AGENCY_SQL),
    (map_layers.grant_map_layer, map_layers.GRANT_MAP_LAYER_SQL),
    (map_layers.fund_map_layer, map_layers.FUND_MAP_LAYER_SQL),
    (map_layers.boundary_join_audit, map_layers.BOUNDARY_JOIN_AUDIT_SQL),
    (scorecards.fund_facility_scorecard, scorecards.FUND_FACILITY_SCORECARD_SQL),
    (supplies.supply_totals_by_kind, supplies.SUPPLY_TOTALS_BY_KIND_SQL),
    (scorecards.scorecard_rank_changes, scorecards.SCORECARD_RANK_CHANGES_SQL),
    (scorecards.grant_scorecard_by_program, scorecards.GRANT_SCORECARD_BY_PROGRAM_SQL),
    (scorecards.grant_concentration, scorecards.GRANT_CONCENTRATION_SQL),
    (supplies.supply_case_gap, supplies.SUPPLY_CASE_GAP_SQL),
    (scorecards.hospital_grants_vs_fund, scorecards.HOSPITAL_GRANTS_VS_FUND_SQL),
    (award_history.award_amendment_chains, award_history.AWARD_AMENDMENT_CHAINS_SQL),
    (award_history.late_award_entries, award_history.LATE_AWARD_ENTRIES_SQL),
    (scope_reports.scope_exclusion_steps, scope_reports.SCOPE_EXCLUSION_STEPS_SQL),
    (scope_reports.scope_sensitivity, scope_reports.SCOPE_SENSITIVITY_SQL),
    (award_updates.award_export_changes, award_updates.AWARD_EXPORT_CHANGES_SQL),
    (award_updates.grant_scorecard_update, award_updates.GRANT_SCORECARD_UPDATE_SQL),
    (need.need_correlation, need.NEED_CORRELATION_SQL),
    (coverage.jurisdiction_coverage, coverage.JURISDICTION_COVERAGE_SQL),
    (report_book.award_report_book, report_book.AWARD_REPORT_BOOK_SQL),
] + [
    (getattr(grant_reports, name), getattr(grant_reports, name.upper() + "_SQL"))
    for name in ["awards_by_agency", "awards_by_agency_program", "awards_by_agency_title",
                 "awards_by_recipient", "awards_by_appropriation", "awards_by_jurisdiction",
                 "state_counts", "agency_counts", "agency_drilldown", "program_drilldown",
                 "other_agency_totals", "recipient_keyword", "title_keyword", "jurisdiction_records",
                 "jurisdiction_keyword", "jurisdiction_flag_share", "scoped_by_appropriation",
                 "scoped_by_agency_title", "scoped_by_title", "scoped_by_program", "scoped_by_state",
                 "scoped_by_state_agency", "scoped_by_month", "state_program_share",
                 "state_title_share", "state_recipient_share", "state_program_titles",
                 "program_set_state_share", "program_set_by_state", "top_recipients_by_state",
                 "recipient_concentration_by_state", "state_monthly_cumulative",
                 "program_state_reach"]
]


def _norm(v):
    if v is None:
        return "null"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{v:.12g}"
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (datetime.date, datetime.datetime)):
        return str(v)[:10]
    return str(v)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table_set(request, data_dir):
    base = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return base, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, table_set, job, sql):
    base, con = table_set
    df = job(spark, base)
    cur = con.execute(sql)
    assert df.columns == [d[0] for d in cur.description]
    got = sorted(tuple(_norm(v) for v in r) for r in df.collect())
    want = sorted(tuple(_norm(v) for v in r) for r in cur.fetchall())
    assert got == want


def test_research_agency_gone_after_scope(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    assert awards.no_research_awards(spark, base).where("opdiv = 'NIH'").count() == 0
    assert grant_reports.agency_drilldown(spark, base).count() > 0
    assert set(r.state for r in grant_reports.state_counts(spark, base).collect()) <= {
        r.state for r in awards.jurisdiction_order(spark, base).collect()}


def test_report_order(spark, data_dir):
    rows = grant_reports.scoped_by_program(spark, os.path.join(data_dir, "sf0.01")).collect()
    totals = [r.total_dollars for r in rows]
    known = [t for t in totals if t is not None]
    assert known == sorted(known, reverse=True)
    assert totals[:len(known)] == known


def test_shares_sum_to_hundred(spark):
    rows = spark.sql("select state, cast(amount as decimal(18,2)) as award_amount from values ('OH', 1), ('OH', 2), ('NY', 5), (null, 4) as t(state, amount)")
    shares = {r.state: r.pct for r in share_breakdown(rows, ["state"]).collect()}
    assert shares == {"OH": 25.0, "NY": pytest.approx(500 / 12), None: pytest.approx(400 / 12)} and sum(shares.values()) == pytest.approx(100)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_award_reports_stay_in_the_jvm_and_distributed(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    for job in (grant_reports.scoped_by_state, grant_reports.awards_by_recipient,
                grant_reports.top_recipients_by_state, grant_reports.state_program_share):
        plan = _plan(job(spark, base))
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "SinglePartition" not in plan.split("Window")[-1] or "Window" not in plan


def test_scope_reads_only_needed_columns(spark, data_dir):
    df = grant_reports.awards_by_agency(spark, os.path.join(data_dir, "sf0.01"))
    plan = _plan(df)
    assert "ReadSchema: struct<opdiv:string,award_amount:string>" in plan


def test_top_recipients_limits_before_shuffle(spark, data_dir):
    plan = _plan(grant_reports.top_recipients_by_state(spark, os.path.join(data_dir, "sf0.01")))
    assert "WindowGroupLimit" in plan


def test_scope_filters_reach_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(grant_reports.state_program_share(spark, os.path.join(data_dir, "sf0.01")))
    assert "EqualTo(state,AK)" in plan
    assert "Not(EqualTo(opdiv,NIH))" in plan


def test_hospital_grants_are_part_of_scoped_grants(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    hospital = scorecards.hospital_grants_vs_fund(spark, base).collect()
    scoped = {r.state: r.num_records for r in grant_reports.scoped_by_state(spark, base).collect()}
    assert hospital and any(r.grant_records > 0 for r in hospital)
    for r in hospital:
        assert r.grant_records <= scoped.get(r.state, 0)
        if r.grant_percapita_rank is not None and r.fund_percapita_rank is not None:
            assert r.rank_gap == abs(r.grant_percapita_rank - r.fund_percapita_rank)
