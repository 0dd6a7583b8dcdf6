"""All count-and-dollar breakdowns of the award export in one table.

The awards are grouped once by every column that any report uses, with the
number of records, of known amounts and their sum.  These add up exactly to
each coarser report, so no report reads the awards again: every saved group is
dealt to the reports whose scope holds it, and one aggregation builds them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.operators.aggregate import order_by_total, with_share
from apportion.operators.joins import join_on
from apportion.plans.awards import (
    NATIONAL_AWARD_RULES,
    RESEARCH_AGENCY_RULES,
    AwardSource,
    award_source,
    jurisdiction_order_frame,
)
from apportion.plans.grant_reports import FOCUS_STATE, NATIVE_PROGRAMS, RESEARCH_AGENCY, RESEARCH_PROGRAM
from apportion.session import new_run_dir
from apportion.sources.tables import read_stage, read_table, write_stage

GROUP_COLUMNS = ("opdiv", "cfda_program_title", "award_title", "recipient_name", "approp_code", "state")

# Scope, keys and whether the report shows shares.
REPORTS = {
    "awards_by_agency": ("all", ("opdiv",), False),
    "awards_by_agency_program": ("all", ("opdiv", "cfda_program_title"), False),
    "awards_by_agency_title": ("all", ("opdiv", "award_title"), False),
    "awards_by_recipient": ("all", ("recipient_name",), False),
    "awards_by_appropriation": ("all", ("approp_code",), False),
    "awards_by_jurisdiction": ("all", ("state",), False),
    "agency_drilldown": ("research agency", ("cfda_program_title", "award_title"), False),
    "program_drilldown": ("research program", ("cfda_program_title", "award_title"), False),
    "scoped_by_appropriation": ("scoped", ("approp_code",), False),
    "scoped_by_agency_title": ("scoped", ("opdiv", "award_title"), False),
    "scoped_by_title": ("scoped", ("award_title",), False),
    "scoped_by_program": ("scoped", ("cfda_program_title",), False),
    "scoped_by_state": ("scoped", ("state",), False),
    "state_program_share": ("focus state", ("cfda_program_title",), True),
    "state_title_share": ("focus state", ("award_title",), True),
    "state_recipient_share": ("focus state", ("recipient_name",), True),
    "state_program_titles": ("focus state", ("cfda_program_title", "award_title"), False),
    "program_set_state_share": ("native programs", ("state",), True),
    "program_set_by_state": ("native programs", ("cfda_program_title", "state"), False),
}


def _differs(rules: tuple[tuple[str, str], ...]) -> Column:
    cond = F.lit(True)
    for column, value in rules:
        cond = cond & (F.col(column) != value)
    return F.coalesce(cond, F.lit(False))


def award_groups(awards: DataFrame, codes: DataFrame) -> DataFrame:
    """Cleaned awards grouped by all report columns, with a flag for the 50 states and DC."""
    groups = awards.groupBy(*GROUP_COLUMNS).agg(
        F.count("*").alias("num_records"), F.count("award_amount").alias("known_amounts"),
        F.sum("award_amount").cast("decimal(28,2)").alias("known_dollars"))
    scope = jurisdiction_order_frame(codes).select("state", F.lit(True).alias("in_states"))
    return join_on(groups, scope, [("state", "state")], "left", broadcast_right=True).fillna(False, subset=["in_states"])


def report_book_frame(groups: DataFrame) -> DataFrame:
    """Every report's groups from the rows of :func:`award_groups`."""
    no_research = F.col("in_states") & _differs(RESEARCH_AGENCY_RULES)
    scoped = no_research & _differs(NATIONAL_AWARD_RULES)
    scopes = {
        "all": F.lit(True),
        "research agency": F.col("in_states") & (F.col("opdiv") == RESEARCH_AGENCY),
        "research program": no_research & (F.col("cfda_program_title") == RESEARCH_PROGRAM),
        "scoped": scoped,
        "focus state": scoped & (F.col("state") == FOCUS_STATE),
        "native programs": scoped & F.col("cfda_program_title").isin(*NATIVE_PROGRAMS),
    }
    entries = []
    for report, (scope, keys, _) in REPORTS.items():
        first, second = (*map(F.col, keys), F.lit(None).cast("string"))[:2]
        entries.append(F.when(scopes[scope], F.struct(F.lit(report).alias("report"), first.alias("group1"), second.alias("group2"))))
    rows = groups.select(F.explode(F.array_compact(F.array(*entries))).alias("r"), "num_records", "known_amounts", "known_dollars")
    totals = rows.groupBy("r.report", "r.group1", "r.group2").agg(
        *(F.sum(c).alias(c) for c in ("num_records", "known_amounts")), F.sum("known_dollars").cast("decimal(28,2)").alias("known_dollars"))
    # One missing amount makes a total missing, as in the single reports.
    total = F.when(F.col("known_amounts") == F.col("num_records"), F.col("known_dollars"))
    return totals.select("report", "group1", "group2", "num_records", total.alias("total_dollars"), "known_amounts", "known_dollars")


def report_from_book(book: DataFrame, report: str) -> DataFrame:
    """One report with the columns and order of the job of that name."""
    _, keys, shares = REPORTS[report]
    rows = book.where(F.col("report") == report).select(
        *(F.col(group).alias(key) for group, key in zip(("group1", "group2"), keys)), "num_records", "total_dollars")
    ordered = order_by_total(rows, "total_dollars", keys)
    return with_share(ordered, "total_dollars") if shares else ordered


def award_report_book(spark: SparkSession, base_dir: str, source: AwardSource | None = None) -> DataFrame:
    """All breakdowns of the award export, saved as one table beside the grouping that they add up."""
    run = new_run_dir(spark, "award_report_book")
    groups = read_stage(spark, write_stage(
        award_groups(award_source(spark, base_dir, source).cleaned(), read_table(spark, base_dir, "codes")), f"{run}/groups"))
    return read_stage(spark, write_stage(report_book_frame(groups), f"{run}/book"))


# --- reference SQL (DuckDB, over the input tables as views) -----------------

def _book_sql() -> str:
    from apportion.plans.awards import SCOPE_CTES_SQL

    program = RESEARCH_PROGRAM.replace("'", "''")
    natives = ", ".join("'" + p.replace("'", "''") + "'" for p in NATIVE_PROGRAMS)
    scopes = {"all": "cleaned", "research agency": "states WHERE opdiv = 'NIH'", "scoped": "scoped",
              "research program": f"no_nih WHERE cfda_program_title = '{program}'", "focus state": "scoped WHERE state = 'AK'",
              "native programs": f"scoped WHERE cfda_program_title IN ({natives})"}
    parts = [f"""SELECT '{report}' AS report, {keys[0]} AS group1, {keys[1] if len(keys) > 1 else 'CAST(NULL AS VARCHAR)'} AS group2,
 count(*) AS num_records, CAST(CASE WHEN count(award_amount) = count(*) THEN sum(award_amount) END AS DECIMAL(28,2)) AS total_dollars,
 count(award_amount) AS known_amounts, CAST(sum(award_amount) AS DECIMAL(28,2)) AS known_dollars
 FROM {scopes[scope]} GROUP BY ALL""" for report, (scope, keys, _) in REPORTS.items()]
    return SCOPE_CTES_SQL + " UNION ALL ".join(parts)


AWARD_REPORT_BOOK_SQL = _book_sql()
