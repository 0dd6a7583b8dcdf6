"""Grant reports: who got the award money, by agency, program, title,
recipient, appropriation and jurisdiction.

Each report is a small composition of the operators over one of the award
scopes defined in :mod:`apportion.plans.awards`:

* profile of all cleaned awards (every row of the export);
* checks and drill-downs while the scope is narrowed (states, no-NIH);
* breakdowns of the fully scoped awards, for the whole country, for one
  state (Alaska) and for two tribal and native programs;
* extra views used to compare states within agencies and over time.

Totals are missing when any amount in the group is missing (see
:func:`apportion.operators.aggregate.strict_sum`); reports are sorted by total,
largest first, ties by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apportion.functions.text import contains_word, yes_no_flag
from apportion.operators.aggregate import (
    breakdown,
    concentration_by,
    flagged_share,
    share_breakdown,
    value_counts,
)
from apportion.operators.scope import keyword_screen
from apportion.operators.sketches import approx_distinct_by, approx_quantiles_by
from apportion.operators.topk import top_k_per_group
from apportion.plans.awards import (
    SCOPE_CTES_SQL,
    AwardSource,
    award_source,
    text_differs,
    text_equals,
    text_in,
)

# Literal selections used by the drill-down reports, as they appear in the
# export: the research agency, the program looked at within it, the agency
# left out of the "other agencies" view, the keyword of national bodies,
# the District of Columbia, the keyword of tribal recipients and Alaska.
RESEARCH_AGENCY = "NIH"
RESEARCH_PROGRAM = "Allergy and Infectious Diseases Research"
LARGEST_AGENCY = "HRSA"
NATIONAL_KEYWORD = "NATIONAL"
CAPITAL = "DC"
TRIBAL_KEYWORD = "INDIAN"
FOCUS_STATE = "AK"

# The two tribal and native programs compared across states.
NATIVE_PROGRAMS = (
    "Tribal Public Health Capacity Building and Quality Improvement Umbrella Cooperative Agreement",
    "Special Programs for the Aging, Title VI, Part A, Grants to Indian Tribes, Part B, Grants to Native Hawaiians",
)

TOP_RECIPIENTS = 10


# --- profile of all cleaned awards ------------------------------------------

def awards_by_agency(spark: SparkSession, base_dir: str,
                     source: AwardSource | None = None) -> DataFrame:
    """Count and dollars by operating division over all cleaned awards."""
    return breakdown(award_source(spark, base_dir, source).cleaned(), ["opdiv"])


def awards_by_agency_program(spark: SparkSession, base_dir: str,
                             source: AwardSource | None = None) -> DataFrame:
    """Count and dollars by division and program over all cleaned awards."""
    return breakdown(award_source(spark, base_dir, source).cleaned(), ["opdiv", "cfda_program_title"])


def awards_by_agency_title(spark: SparkSession, base_dir: str,
                           source: AwardSource | None = None) -> DataFrame:
    """Count and dollars by division and award title over all cleaned awards."""
    return breakdown(award_source(spark, base_dir, source).cleaned(), ["opdiv", "award_title"])


def awards_by_recipient(spark: SparkSession, base_dir: str,
                        source: AwardSource | None = None) -> DataFrame:
    """Count and dollars by recipient over all cleaned awards."""
    return breakdown(award_source(spark, base_dir, source).cleaned(), ["recipient_name"])


def awards_by_appropriation(spark: SparkSession, base_dir: str,
                            source: AwardSource | None = None) -> DataFrame:
    """Count and dollars by appropriation code over all cleaned awards."""
    return breakdown(award_source(spark, base_dir, source).cleaned(), ["approp_code"])


def awards_by_jurisdiction(spark: SparkSession, base_dir: str,
                           source: AwardSource | None = None) -> DataFrame:
    """By state code as exported: territories and malformed codes included."""
    return breakdown(award_source(spark, base_dir, source).cleaned(), ["state"])


# --- checks and drill-downs while scoping -----------------------------------

def state_counts(spark: SparkSession, base_dir: str,
                 source: AwardSource | None = None) -> DataFrame:
    """Records per state after the state scope; only the 51 codes appear."""
    return value_counts(award_source(spark, base_dir, source).states(), "state")


def agency_counts(spark: SparkSession, base_dir: str,
                  source: AwardSource | None = None) -> DataFrame:
    """Records per agency once the research agency is removed."""
    return value_counts(award_source(spark, base_dir, source).no_research(), "opdiv")


def agency_drilldown(spark: SparkSession, base_dir: str,
                     source: AwardSource | None = None) -> DataFrame:
    """Research-agency awards in the states, by program and title.

    Taken from the state scope, before the agency is removed.
    """
    rows = award_source(spark, base_dir, source).states(where=text_equals("opdiv", RESEARCH_AGENCY))
    return breakdown(rows, ["cfda_program_title", "award_title"])


def program_drilldown(spark: SparkSession, base_dir: str,
                      source: AwardSource | None = None) -> DataFrame:
    """One research program's awards outside the research agency, by program and title."""
    rows = award_source(spark, base_dir, source).no_research(
        where=text_equals("cfda_program_title", RESEARCH_PROGRAM))
    return breakdown(rows, ["cfda_program_title", "award_title"])


def other_agency_totals(spark: SparkSession, base_dir: str,
                        source: AwardSource | None = None) -> DataFrame:
    """Dollars by program, agency, title and recipient outside the largest agency."""
    keys = ["cfda_program_title", "opdiv", "award_title", "recipient_name"]
    rows = award_source(spark, base_dir, source).no_research(where=text_differs("opdiv", LARGEST_AGENCY))
    totals = breakdown(rows, keys, count_name=None, sort=False)
    return totals.orderBy(F.col("cfda_program_title").asc_nulls_last(),
                          F.col("total_dollars").desc_nulls_last(),
                          *[F.col(k).asc_nulls_last() for k in keys[1:]])


def recipient_keyword(spark: SparkSession, base_dir: str,
                      source: AwardSource | None = None) -> DataFrame:
    """Title, recipient and city of awards whose recipient contains NATIONAL, any case."""
    return keyword_screen(award_source(spark, base_dir, source).no_research(), "recipient_name", NATIONAL_KEYWORD,
                          ignore_case=True, select=["award_title", "recipient_name", "city"])


def title_keyword(spark: SparkSession, base_dir: str,
                  source: AwardSource | None = None) -> DataFrame:
    """Title, recipient and city of awards whose title contains NATIONAL, any case."""
    return keyword_screen(award_source(spark, base_dir, source).no_research(), "award_title", NATIONAL_KEYWORD,
                          ignore_case=True, select=["award_title", "recipient_name", "city"])


def _capital(spark: SparkSession, base_dir: str,
             source: AwardSource | None = None) -> DataFrame:
    return award_source(spark, base_dir, source).no_research(where=text_equals("state", CAPITAL))


def jurisdiction_records(spark: SparkSession, base_dir: str,
                         source: AwardSource | None = None) -> DataFrame:
    """Every cleaned column of the District of Columbia's awards."""
    return _capital(spark, base_dir, source)


def jurisdiction_keyword(spark: SparkSession, base_dir: str,
                         source: AwardSource | None = None) -> DataFrame:
    """Recipient and amount of DC awards whose recipient contains INDIAN (case-sensitive)."""
    return keyword_screen(_capital(spark, base_dir, source), "recipient_name", TRIBAL_KEYWORD,
                          select=["recipient_name", "award_amount"])


def jurisdiction_flag_share(spark: SparkSession, base_dir: str,
                            source: AwardSource | None = None) -> DataFrame:
    """Capital dollars split by the tribal-recipient flag, with shares."""
    flag = yes_no_flag(contains_word("recipient_name", TRIBAL_KEYWORD))
    return flagged_share(_capital(spark, base_dir, source), flag, "natlnativeamer")


# --- breakdowns of the scoped awards -----------------------------------------

def scoped_by_appropriation(spark: SparkSession, base_dir: str,
                            source: AwardSource | None = None) -> DataFrame:
    """Count and dollars by appropriation code over the scoped awards."""
    return breakdown(award_source(spark, base_dir, source).scoped(), ["approp_code"])


def scoped_by_agency_title(spark: SparkSession, base_dir: str,
                           source: AwardSource | None = None) -> DataFrame:
    """Count and dollars by agency and award title over the scoped awards."""
    return breakdown(award_source(spark, base_dir, source).scoped(), ["opdiv", "award_title"])


def scoped_by_title(spark: SparkSession, base_dir: str,
                    source: AwardSource | None = None) -> DataFrame:
    """Count and dollars by award title over the scoped awards."""
    return breakdown(award_source(spark, base_dir, source).scoped(), ["award_title"])


def scoped_by_program(spark: SparkSession, base_dir: str,
                      source: AwardSource | None = None) -> DataFrame:
    """Count and dollars by program over the scoped awards."""
    return breakdown(award_source(spark, base_dir, source).scoped(), ["cfda_program_title"])


def scoped_by_state(spark: SparkSession, base_dir: str,
                    source: AwardSource | None = None) -> DataFrame:
    """Count and dollars per state: the totals behind the grant scorecard."""
    return breakdown(award_source(spark, base_dir, source).scoped(), ["state"])


def scoped_by_state_agency(spark: SparkSession, base_dir: str,
                           source: AwardSource | None = None) -> DataFrame:
    """Count and dollars by state and agency over the scoped awards."""
    return breakdown(award_source(spark, base_dir, source).scoped(), ["state", "opdiv"])


def scoped_by_month(spark: SparkSession, base_dir: str,
                    source: AwardSource | None = None) -> DataFrame:
    """Count and dollars by calendar month of the action date."""
    rows = award_source(spark, base_dir, source).scoped().withColumn(
        "action_month", F.trunc("action_date", "month"))
    return (breakdown(rows, ["action_month"], sort=False)
            .orderBy(F.col("action_month").asc_nulls_last()))


def state_monthly_cumulative(spark: SparkSession, base_dir: str,
                             source: AwardSource | None = None) -> DataFrame:
    """Per state and month: scoped count, dollars and running dollars."""
    return monthly_cumulative_frame(award_source(spark, base_dir, source).scoped())


def monthly_cumulative_frame(awards: DataFrame) -> DataFrame:
    """How fast money reached each state, month by month.

    One row per (state, calendar month of the action date); undated actions
    form a null month that comes last.  ``total_dollars`` sums the parsed
    amounts (missing ones skipped, null if none parse); ``cumulative_dollars``
    runs over the state's months in order and ``cumulative_share`` divides
    it by the state's total, so the last row of a state is 1.  Rows are
    aggregated to (state, month) before the running window, which is
    partitioned by state and so covers a few dozen rows per state.
    """
    rows = awards.withColumn("action_month", F.trunc("action_date", "month"))
    monthly = breakdown(rows, ["state", "action_month"], skip_nulls=True, sort=False)
    by_state = Window.partitionBy("state")
    running = by_state.orderBy(F.col("action_month").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cumulative = F.sum("total_dollars").over(running)
    whole = F.sum("total_dollars").over(by_state)
    return (monthly.select(
                "state", "action_month", "num_records", "total_dollars",
                cumulative.alias("cumulative_dollars"),
                F.try_divide(cumulative.cast("double"), whole.cast("double")).alias("cumulative_share"))
            .orderBy(F.col("state").asc_nulls_last(), F.col("action_month").asc_nulls_last()))

def _focus_state(spark: SparkSession, base_dir: str,
                 source: AwardSource | None = None) -> DataFrame:
    return award_source(spark, base_dir, source).scoped(where=text_equals("state", FOCUS_STATE))


def state_program_share(spark: SparkSession, base_dir: str,
                        source: AwardSource | None = None) -> DataFrame:
    """Alaska's scoped count, dollars and dollar share by program."""
    return share_breakdown(_focus_state(spark, base_dir, source), ["cfda_program_title"])


def state_title_share(spark: SparkSession, base_dir: str,
                      source: AwardSource | None = None) -> DataFrame:
    """Alaska's scoped count, dollars and dollar share by award title."""
    return share_breakdown(_focus_state(spark, base_dir, source), ["award_title"])


def state_recipient_share(spark: SparkSession, base_dir: str,
                          source: AwardSource | None = None) -> DataFrame:
    """Alaska's scoped count, dollars and dollar share by recipient."""
    return share_breakdown(_focus_state(spark, base_dir, source), ["recipient_name"])


def state_program_titles(spark: SparkSession, base_dir: str,
                         source: AwardSource | None = None) -> DataFrame:
    """Alaska's scoped count and dollars by program and award title."""
    return breakdown(_focus_state(spark, base_dir, source), ["cfda_program_title", "award_title"])


def _native_programs(spark: SparkSession, base_dir: str,
                     source: AwardSource | None = None) -> DataFrame:
    return award_source(spark, base_dir, source).scoped(where=text_in("cfda_program_title", NATIVE_PROGRAMS))


def program_set_state_share(spark: SparkSession, base_dir: str,
                            source: AwardSource | None = None) -> DataFrame:
    """Count, dollars and share by state for the two tribal and native programs."""
    return share_breakdown(_native_programs(spark, base_dir, source), ["state"])


def program_set_by_state(spark: SparkSession, base_dir: str,
                         source: AwardSource | None = None) -> DataFrame:
    """Count and dollars by program and state for the two tribal and native programs."""
    return breakdown(_native_programs(spark, base_dir, source), ["cfda_program_title", "state"])


# --- distribution views --------------------------------------------------------

def top_recipients_by_state(spark: SparkSession, base_dir: str,
                            source: AwardSource | None = None) -> DataFrame:
    """The ten recipients with the most scoped dollars in each state.

    Totals skip missing amounts here (a recipient with one unparsed amount
    still ranks by the rest); recipients whose total is missing are not
    ranked.  Ties at the cut are all kept.
    """
    totals = breakdown(award_source(spark, base_dir, source).scoped(), ["state", "recipient_name"],
                       skip_nulls=True, sort=False)
    top = top_k_per_group(totals, ["state"], "total_dollars", TOP_RECIPIENTS)
    return (top.select("state", "recipient_name", "num_records", "total_dollars", "rank")
            .orderBy("state", "rank", F.col("recipient_name").asc_nulls_last()))


def approx_recipients_by_state(spark: SparkSession, base_dir: str,
                               source: AwardSource | None = None) -> DataFrame:
    """Estimated distinct recipients per state (HyperLogLog, exact when small)."""
    return approx_distinct_by(award_source(spark, base_dir, source).scoped(), ["state"], "recipient_name",
                              out="recipients")


def award_amount_quantiles_by_agency(spark: SparkSession, base_dir: str,
                                     source: AwardSource | None = None) -> DataFrame:
    """Approximate median and 90th percentile of scoped amounts per agency."""
    return approx_quantiles_by(award_source(spark, base_dir, source).scoped(), ["opdiv"], "award_amount",
                               {"p50": 0.5, "p90": 0.9})


def recipient_concentration_by_state(spark: SparkSession, base_dir: str,
                                     source: AwardSource | None = None) -> DataFrame:
    """How concentrated each state's scoped dollars are among its recipients."""
    return recipient_concentration_frame(award_source(spark, base_dir, source).scoped())


def recipient_concentration_frame(awards: DataFrame) -> DataFrame:
    """Recipient concentration per state of the given award rows.

    Recipients count when their net dollars (missing amounts skipped) are
    positive; see :func:`concentration_by`.  Most concentrated states first.
    """
    out = concentration_by(awards, "state", "recipient_name", count_name="recipients")
    return (out.withColumnRenamed("top_share", "top_recipient_share")
            .orderBy(F.col("hhi").desc(), F.col("state").asc_nulls_last()))


def program_state_reach(spark: SparkSession, base_dir: str,
                        source: AwardSource | None = None) -> DataFrame:
    """How widely each program's scoped dollars spread over the states."""
    return program_reach_frame(award_source(spark, base_dir, source).scoped())


def program_reach_frame(awards: DataFrame) -> DataFrame:
    """Per program: states with positive net dollars, their total, the top
    state's share and the Herfindahl index of state shares.

    A program whose money goes to one state has an index of 1; one spread
    evenly over n states has 1/n.  Most concentrated programs first.
    """
    out = concentration_by(awards, "cfda_program_title", "state", count_name="states")
    return (out.withColumnRenamed("top_share", "top_state_share")
            .orderBy(F.col("hhi").desc(), F.col("cfda_program_title").asc_nulls_last()))

# --- reference SQL (DuckDB, over the input tables as views) -----------------

def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def breakdown_sql(source: str, keys: list[str], where: str = "TRUE", count: bool = True,
                  total_sum: str = "CASE WHEN count(award_amount) = count(*) THEN sum(award_amount) END",
                  share: bool = False) -> str:
    """Count and strict total by keys over one of the scope CTEs."""
    cols = ", ".join(keys)
    count_sql = "CAST(count(*) AS BIGINT) AS num_records, " if count else ""
    inner = (f"SELECT {cols}, {count_sql}CAST({total_sum} AS DECIMAL(28,2)) AS total_dollars "
             f"FROM {source} WHERE {where} GROUP BY {cols}")
    if not share:
        return f"{SCOPE_CTES_SQL} {inner}"
    return (f"{SCOPE_CTES_SQL}, g AS ({inner}) SELECT g.*, "
            "100.0 * CAST(total_dollars AS DOUBLE) / CAST((SELECT CASE WHEN count(total_dollars) = count(*) "
            "THEN sum(total_dollars) END FROM g) AS DOUBLE) AS pct FROM g")


AWARDS_BY_AGENCY_SQL = breakdown_sql("cleaned", ["opdiv"])
AWARDS_BY_AGENCY_PROGRAM_SQL = breakdown_sql("cleaned", ["opdiv", "cfda_program_title"])
AWARDS_BY_AGENCY_TITLE_SQL = breakdown_sql("cleaned", ["opdiv", "award_title"])
AWARDS_BY_RECIPIENT_SQL = breakdown_sql("cleaned", ["recipient_name"])
AWARDS_BY_APPROPRIATION_SQL = breakdown_sql("cleaned", ["approp_code"])
AWARDS_BY_JURISDICTION_SQL = breakdown_sql("cleaned", ["state"])
STATE_COUNTS_SQL = SCOPE_CTES_SQL + "SELECT state, count(*) AS n FROM states GROUP BY state"
AGENCY_COUNTS_SQL = SCOPE_CTES_SQL + "SELECT opdiv, count(*) AS n FROM no_nih GROUP BY opdiv"
AGENCY_DRILLDOWN_SQL = breakdown_sql("states", ["cfda_program_title", "award_title"],
                                     f"opdiv = '{RESEARCH_AGENCY}'")
PROGRAM_DRILLDOWN_SQL = breakdown_sql("no_nih", ["cfda_program_title", "award_title"],
                                      f"cfda_program_title = '{RESEARCH_PROGRAM}'")
OTHER_AGENCY_TOTALS_SQL = breakdown_sql(
    "no_nih", ["cfda_program_title", "opdiv", "award_title", "recipient_name"],
    f"opdiv <> '{LARGEST_AGENCY}'", count=False)
RECIPIENT_KEYWORD_SQL = (SCOPE_CTES_SQL + "SELECT award_title, recipient_name, city FROM no_nih "
                         f"WHERE contains(upper(recipient_name), '{NATIONAL_KEYWORD}')")
TITLE_KEYWORD_SQL = (SCOPE_CTES_SQL + "SELECT award_title, recipient_name, city FROM no_nih "
                     f"WHERE contains(upper(award_title), '{NATIONAL_KEYWORD}')")
JURISDICTION_RECORDS_SQL = SCOPE_CTES_SQL + f"SELECT * FROM no_nih WHERE state = '{CAPITAL}'"
JURISDICTION_KEYWORD_SQL = (SCOPE_CTES_SQL + "SELECT recipient_name, award_amount FROM no_nih "
                            f"WHERE state = '{CAPITAL}' AND contains(recipient_name, '{TRIBAL_KEYWORD}')")
JURISDICTION_FLAG_SHARE_SQL = SCOPE_CTES_SQL + f"""
, flagged AS (
  SELECT CASE WHEN contains(recipient_name, '{TRIBAL_KEYWORD}') THEN 'Y'
              WHEN NOT contains(recipient_name, '{TRIBAL_KEYWORD}') THEN 'N' END AS natlnativeamer,
         award_amount
  FROM no_nih WHERE state = '{CAPITAL}'),
g AS (SELECT natlnativeamer,
             CAST(CASE WHEN count(award_amount) = count(*) THEN sum(award_amount) END AS DECIMAL(28,2)) AS sumtotal
      FROM flagged GROUP BY natlnativeamer)
SELECT g.*, 100.0 * CAST(sumtotal AS DOUBLE) / CAST((SELECT CASE WHEN count(sumtotal) = count(*)
       THEN sum(sumtotal) END FROM g) AS DOUBLE) AS pct FROM g
"""
SCOPED_BY_APPROPRIATION_SQL = breakdown_sql("scoped", ["approp_code"])
SCOPED_BY_AGENCY_TITLE_SQL = breakdown_sql("scoped", ["opdiv", "award_title"])
SCOPED_BY_TITLE_SQL = breakdown_sql("scoped", ["award_title"])
SCOPED_BY_PROGRAM_SQL = breakdown_sql("scoped", ["cfda_program_title"])
SCOPED_BY_STATE_SQL = breakdown_sql("scoped", ["state"])
SCOPED_BY_STATE_AGENCY_SQL = breakdown_sql("scoped", ["state", "opdiv"])
SCOPED_BY_MONTH_SQL = (SCOPE_CTES_SQL + ", m AS (SELECT date_trunc('month', action_date)::DATE AS action_month, "
                       "award_amount FROM scoped) "
                       "SELECT action_month, CAST(count(*) AS BIGINT) AS num_records, "
                       "CAST(CASE WHEN count(award_amount) = count(*) THEN sum(award_amount) END "
                       "AS DECIMAL(28,2)) AS total_dollars FROM m GROUP BY action_month")
STATE_PROGRAM_SHARE_SQL = breakdown_sql("scoped", ["cfda_program_title"], f"state = '{FOCUS_STATE}'",
                                        share=True)
STATE_TITLE_SHARE_SQL = breakdown_sql("scoped", ["award_title"], f"state = '{FOCUS_STATE}'", share=True)
STATE_RECIPIENT_SHARE_SQL = breakdown_sql("scoped", ["recipient_name"], f"state = '{FOCUS_STATE}'",
                                          share=True)
STATE_PROGRAM_TITLES_SQL = breakdown_sql("scoped", ["cfda_program_title", "award_title"],
                                         f"state = '{FOCUS_STATE}'")
PROGRAM_SET_STATE_SHARE_SQL = breakdown_sql("scoped", ["state"],
                                            f"cfda_program_title IN ({_quoted(NATIVE_PROGRAMS)})",
                                            share=True)
PROGRAM_SET_BY_STATE_SQL = breakdown_sql("scoped", ["cfda_program_title", "state"],
                                         f"cfda_program_title IN ({_quoted(NATIVE_PROGRAMS)})")
TOP_RECIPIENTS_BY_STATE_SQL = SCOPE_CTES_SQL + f"""
, t AS (SELECT state, recipient_name, CAST(count(*) AS BIGINT) AS num_records,
               CAST(sum(award_amount) AS DECIMAL(28,2)) AS total_dollars
        FROM scoped GROUP BY state, recipient_name),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY state ORDER BY total_dollars DESC) AS BIGINT) AS rank
      FROM t WHERE total_dollars IS NOT NULL)
SELECT * FROM r WHERE rank <= {TOP_RECIPIENTS}
"""
RECIPIENT_CONCENTRATION_BY_STATE_SQL = SCOPE_CTES_SQL + """
, t AS (SELECT state, recipient_name, sum(award_amount) AS total_dollars
        FROM scoped GROUP BY state, recipient_name),
p AS (SELECT * FROM t WHERE total_dollars > 0),
s AS (SELECT state, count(*) AS recipients, sum(total_dollars) AS total_dollars,
             max(CAST(total_dollars AS DOUBLE)) AS top,
             sum(CAST(total_dollars AS DOUBLE) * CAST(total_dollars AS DOUBLE)) AS squares
      FROM p GROUP BY state)
SELECT state, recipients, total_dollars,
       top / CAST(total_dollars AS DOUBLE) AS top_recipient_share,
       squares / (CAST(total_dollars AS DOUBLE) * CAST(total_dollars AS DOUBLE)) AS hhi
FROM s
"""
STATE_MONTHLY_CUMULATIVE_SQL = SCOPE_CTES_SQL + """
, m AS (SELECT state, date_trunc('month', action_date)::DATE AS action_month,
               CAST(count(*) AS BIGINT) AS num_records, sum(award_amount) AS total_dollars
        FROM scoped GROUP BY 1, 2)
SELECT state, action_month, num_records, total_dollars,
       sum(total_dollars) OVER (PARTITION BY state ORDER BY action_month NULLS LAST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_dollars,
       CAST(sum(total_dollars) OVER (PARTITION BY state ORDER BY action_month NULLS LAST
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / CAST(sum(total_dollars) OVER (PARTITION BY state) AS DOUBLE) AS cumulative_share
FROM m
"""

PROGRAM_STATE_REACH_SQL = SCOPE_CTES_SQL + """
, t AS (SELECT cfda_program_title, state, sum(award_amount) AS net FROM scoped GROUP BY 1, 2),
p AS (SELECT * FROM t WHERE net > 0),
s AS (SELECT cfda_program_title, count(*) AS states, sum(net) AS total_dollars,
             max(CAST(net AS DOUBLE)) AS top, sum(CAST(net AS DOUBLE) * CAST(net AS DOUBLE)) AS squares
      FROM p GROUP BY cfda_program_title)
SELECT cfda_program_title, states, total_dollars,
       top / CAST(total_dollars AS DOUBLE) AS top_state_share,
       squares / (CAST(total_dollars AS DOUBLE) * CAST(total_dollars AS DOUBLE)) AS hhi
FROM s
"""
