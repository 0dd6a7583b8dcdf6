"""All allocation reports as one batch run.

A scheduled run parses the raw award export once: it saves the cleaned award
table, then builds every grant report, scorecard and map layer from that
staged table, where scope filters are plain column filters pushed into its
Parquet scan.  The count-and-dollar breakdowns add up one saved grouping of
the awards instead of reading them again.  Supply, fund and denominator jobs read their own (small)
tables.  Each result is saved as Parquet under one run folder; scorecards are
also exported as CSV reports.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from apportion.plans import award_history, grant_reports, map_layers, population, report_book, scorecards, supplies
from apportion.plans.awards import AwardSource, cleaned_awards, jurisdiction_order
from apportion.plans.loads import awards_from_csv
from apportion.session import new_run_dir
from apportion.sources.tables import export_report, read_stage, read_table, write_stage

# Reports over the award scopes, in the order an analyst reads them.
AWARD_REPORTS = (
    "awards_by_agency", "awards_by_agency_program", "awards_by_agency_title",
    "awards_by_recipient", "awards_by_appropriation", "awards_by_jurisdiction",
    "state_counts", "agency_counts", "agency_drilldown", "program_drilldown",
    "other_agency_totals", "recipient_keyword", "title_keyword", "jurisdiction_records",
    "jurisdiction_keyword", "jurisdiction_flag_share", "scoped_by_appropriation",
    "scoped_by_agency_title", "scoped_by_title", "scoped_by_program", "scoped_by_state",
    "scoped_by_state_agency", "scoped_by_month", "state_program_share", "state_title_share",
    "state_recipient_share", "state_program_titles", "program_set_state_share",
    "program_set_by_state", "top_recipients_by_state", "approx_recipients_by_state",
    "award_amount_quantiles_by_agency", "recipient_concentration_by_state",
    "state_monthly_cumulative", "program_state_reach",
)

# Scorecards exported as shareable CSV as well.
EXPORTED = ("grant_scorecard", "fund_scorecard", "supply_scorecard", "supply_rank_matrix")


def run_all(spark: SparkSession, base_dir: str, out_dir: str | None = None,
            awards_csv: str | None = None) -> dict[str, str]:
    """Run every report; returns ``{report name: saved folder}``.

    The awards come from the CSV exports in the folder ``awards_csv`` if given,
    else from the award table in ``base_dir``.
    """
    run = out_dir or new_run_dir(spark, "allocation_reports")
    saved: dict[str, str] = {}

    def save(name: str, df) -> None:
        saved[name] = write_stage(df, f"{run}/{name}")
        if name in EXPORTED:
            export_report(read_stage(spark, saved[name]), f"{run}/{name}_csv")

    save("clean_awards", awards_from_csv(spark, awards_csv) if awards_csv else cleaned_awards(spark, base_dir))
    source = AwardSource(spark, base_dir, cleaned=read_stage(spark, saved["clean_awards"]))
    save("jurisdiction_order", jurisdiction_order(spark, base_dir))
    save("scope_awards", source.scoped())
    save("award_groups", report_book.award_groups(source.cleaned(), read_table(spark, base_dir, "codes")))
    save("award_report_book", report_book.report_book_frame(read_stage(spark, saved["award_groups"])))
    book = read_stage(spark, saved["award_report_book"])
    for name in AWARD_REPORTS:
        save(name, report_book.report_from_book(book, name) if name in report_book.REPORTS
             else getattr(grant_reports, name)(spark, base_dir, source=source))

    save("code_crosswalk", population.code_crosswalk(spark, base_dir))
    save("prepare_population", population.population(spark, base_dir))
    save("grant_scorecard", scorecards.grant_scorecard_frame(spark, base_dir, source))
    save("grant_scorecard_by_agency", scorecards.grant_scorecard_by_agency(spark, base_dir, source))
    save("grant_scorecard_by_program", scorecards.grant_scorecard_by_program(spark, base_dir, source))
    save("fund_scorecard", scorecards.fund_scorecard_frame(spark, base_dir))
    save("fund_facility_scorecard", scorecards.fund_facility_scorecard(spark, base_dir))
    save("scorecard_rank_changes", scorecards.scorecard_rank_changes(spark, base_dir, source))
    save("grant_concentration", scorecards.grant_concentration(spark, base_dir, source))
    save("hospital_grants_vs_fund", scorecards.hospital_grants_vs_fund(spark, base_dir, source))
    save("award_amendment_chains", award_history.award_amendment_chains(spark, base_dir, source))
    save("late_award_entries", award_history.late_award_entries(spark, base_dir, source))
    save("grant_map_layer", map_layers.grant_map_layer(spark, base_dir, source))
    save("fund_map_layer", map_layers.fund_map_layer(spark, base_dir))

    merged = supplies.merged_deliveries(spark, base_dir)
    save("merge_deliveries", merged)
    merged = read_stage(spark, saved["merge_deliveries"])
    save("unmatched_cases_audit", supplies.unmatched_frame(merged))
    save("supply_scorecard", supplies.supply_scorecard_frame(merged))
    save("supply_rank_matrix", supplies.supply_rank_matrix_frame(merged))
    save("supply_totals_by_kind", supplies.supply_totals_by_kind(spark, base_dir))
    save("supply_case_gap", supplies.case_gap_frame(merged))
    return saved
