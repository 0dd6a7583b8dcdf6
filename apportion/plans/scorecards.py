"""State scorecards: dollars per person and per case, ranks and rank spreads.

The question behind every scorecard is whether money followed population and
need.  For each state the total is divided by population and by cases, each
of the four measures is ranked (largest first), and the unsigned gap between
a denominator's rank and the rank of dollars per unit of it shows how far a
state's share strays from its size or its burden.

Totals are aggregated before any join, so the joins see at most one row per
state and code; the crosswalk, population and case tables are joined on the
normalised state name.  A state missing from any source drops out, and a
repeated match multiplies rows.  The ranking window covers only these rows -
bounded by the number of jurisdictions - so it runs in one task by design.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from apportion.functions.arith import ratio
from apportion.functions.text import contains_word
from apportion.operators.joins import join_inner_mapped, join_inner_using, join_on
from apportion.operators.ranking import rank_descending, rank_spread
from apportion.operators.scope import keep_keys
from apportion.operators.aggregate import breakdown
from apportion.plans.awards import AwardSource, award_source, jurisdiction_order_frame
from apportion.plans.grant_reports import scoped_by_state
from apportion.plans.population import code_crosswalk_frame, population
from apportion.plans.supplies import prepare_cases_frame
from apportion.session import new_run_dir
from apportion.sources.tables import export_report, read_stage, read_table, write_stage

SCORECARD_COLUMNS = [
    "geoid", "state_name", "total_dollars", "casecount", "dollars_percase",
    "censuspop2018", "dollars_percapita", "casecount_rank", "dollars_percase_rank",
    "rankspread_casecount_dollarspercase", "pop_rank", "dollars_percapita_rank",
    "rankspread_population_dollarsperpop",
]


def attach_denominators(totals: DataFrame, crosswalk: DataFrame, population_df: DataFrame,
                        cases: DataFrame) -> DataFrame:
    """Add name, id, population and case count to per-state totals."""
    named = join_inner_using(totals, crosswalk, "state")
    with_pop = join_inner_mapped(named, population_df.select("geoid", "name", "censuspop2018"),
                                 "state_name", "name")
    counts = cases.select("name", F.col("term_case_counts").alias("casecount"))
    return join_inner_mapped(with_pop, counts, "state_name", "name")


def scorecard_frame(totals: DataFrame, crosswalk: DataFrame, population_df: DataFrame,
                    cases: DataFrame) -> DataFrame:
    """Scorecard from ``(state, total_dollars)`` rows."""
    joined = attach_denominators(totals.select("state", "total_dollars"), crosswalk,
                                 population_df, cases)
    rated = joined.withColumns({
        "dollars_percase": ratio("total_dollars", "casecount"),
        "dollars_percapita": ratio("total_dollars", "censuspop2018"),
    })
    ranked = rank_descending(rated, {
        "casecount_rank": "casecount",
        "dollars_percase_rank": "dollars_percase",
        "pop_rank": "censuspop2018",
        "dollars_percapita_rank": "dollars_percapita",
    })
    spread = rank_spread(ranked, {
        "rankspread_casecount_dollarspercase": ("casecount_rank", "dollars_percase_rank"),
        "rankspread_population_dollarsperpop": ("pop_rank", "dollars_percapita_rank"),
    })
    return spread.select(*SCORECARD_COLUMNS)


def denominators(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Crosswalk, population and case counts, as :func:`attach_denominators` takes them."""
    crosswalk = code_crosswalk_frame(read_table(spark, base_dir, "codes"))
    cases = prepare_cases_frame(read_table(spark, base_dir, "case_counts"))
    return crosswalk, population(spark, base_dir), cases


def grant_scorecard_frame(spark: SparkSession, base_dir: str,
                          source: AwardSource | None = None) -> DataFrame:
    """Scorecard of scoped grant dollars per state."""
    return scorecard_frame(scoped_by_state(spark, base_dir, source), *denominators(spark, base_dir))


def fund_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fund dollars of the 50 states and DC, as given."""
    fund = read_table(spark, base_dir, "fund")
    codes = jurisdiction_order_frame(read_table(spark, base_dir, "codes"))
    return keep_keys(fund, codes.select("state"), "state").select("state", "total_dollars")


def fund_scorecard_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorecard of fund dollars of the 50 states and DC."""
    return scorecard_frame(fund_totals(spark, base_dir), *denominators(spark, base_dir))


def _export(spark: SparkSession, card: DataFrame, job: str) -> DataFrame:
    run = new_run_dir(spark, job)
    saved = read_stage(spark, write_stage(card, f"{run}/table"))
    # At most a few rows per jurisdiction, so one shareable file.
    export_report(saved, f"{run}/report", single_file=True)
    return saved


def grant_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grant scorecard, saved and exported as a CSV report."""
    return _export(spark, grant_scorecard_frame(spark, base_dir), "grant_scorecard")


def fund_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fund scorecard, saved and exported as a CSV report."""
    return _export(spark, fund_scorecard_frame(spark, base_dir), "fund_scorecard")


def _per_person_within(spark: SparkSession, base_dir: str, group: str,
                       source: AwardSource | None) -> DataFrame:
    """Scoped dollars per person for each ``group`` value and state, ranked
    among states within the group (at most one row per state per group)."""
    scoped = award_source(spark, base_dir, source).scoped()
    totals = breakdown(scoped, ["state", group], sort=False).select("state", group, "total_dollars")
    crosswalk = code_crosswalk_frame(read_table(spark, base_dir, "codes"))
    named = join_inner_using(totals, crosswalk, "state")
    joined = join_inner_mapped(named, population(spark, base_dir).select("name", "censuspop2018"),
                               "state_name", "name")
    rated = joined.withColumn("dollars_percapita", ratio("total_dollars", "censuspop2018"))
    ranked = rank_descending(rated, {"rank": "dollars_percapita"}, partition_by=[group])
    return ranked.select(group, "state", "total_dollars", "censuspop2018", "dollars_percapita", "rank")


def grant_scorecard_by_agency(spark: SparkSession, base_dir: str,
                              source: AwardSource | None = None) -> DataFrame:
    """Dollars per person for each agency and state, ranked within the agency.

    Each agency's window holds at most one row per state.
    """
    return _per_person_within(spark, base_dir, "opdiv", source)


def grant_scorecard_by_program(spark: SparkSession, base_dir: str,
                               source: AwardSource | None = None) -> DataFrame:
    """Dollars per person for each program and state, ranked within the program.

    Shows which states a program favours relative to their population; each
    program's window holds at most one row per state.
    """
    return _per_person_within(spark, base_dir, "cfda_program_title", source)


def fund_facility_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fund dollars per facility paid and facilities per 100,000 people, ranked.

    Complements the fund scorecard: a state can rank high on dollars per
    person because it has many facilities, or because each got more.  One
    row per state in scope that has a name and a population; ranks run over
    these rows only (at most a few per state).
    """
    fund = read_table(spark, base_dir, "fund")
    codes = read_table(spark, base_dir, "codes")
    in_scope = keep_keys(fund, jurisdiction_order_frame(codes).select("state"), "state")
    named = join_inner_using(in_scope.select("state", "num_facilities", "total_dollars"),
                             code_crosswalk_frame(codes), "state")
    joined = join_inner_mapped(named, population(spark, base_dir).select("geoid", "name", "censuspop2018"),
                               "state_name", "name")
    rated = joined.withColumns({
        "dollars_per_facility": ratio("total_dollars", "num_facilities"),
        "facilities_per_100k": ratio(F.col("num_facilities").cast("double") * F.lit(100000.0),
                                     "censuspop2018"),
    })
    ranked = rank_descending(rated, {
        "dollars_per_facility_rank": "dollars_per_facility",
        "facilities_per_100k_rank": "facilities_per_100k",
        "pop_rank": "censuspop2018",
    })
    return ranked.select("state", "state_name", "geoid", "num_facilities", "total_dollars",
                         "censuspop2018", "dollars_per_facility", "facilities_per_100k",
                         "dollars_per_facility_rank", "facilities_per_100k_rank", "pop_rank")


def scorecard_rank_changes(spark: SparkSession, base_dir: str,
                           source: AwardSource | None = None) -> DataFrame:
    """Per state, how the grant and the fund scorecards rank it differently.

    A state ranked high on grant dollars per case but low on fund dollars
    per case received the two streams of money on different terms.  Rows of
    one scorecard with the same id and case count are identical, so each
    scorecard is reduced to distinct rows and the two are paired on
    ``(geoid, casecount)``; a state in only one scorecard is left out.
    ``*_rank_change`` is the fund rank minus the grant rank (positive: the
    state ranks lower on the fund).
    """
    measures = ["geoid", "state_name", "casecount", "censuspop2018",
                "dollars_percase", "dollars_percase_rank",
                "dollars_percapita", "dollars_percapita_rank"]
    grant = grant_scorecard_frame(spark, base_dir, source).select(*measures).distinct()
    fund = fund_scorecard_frame(spark, base_dir).select(*measures).distinct()
    g, f = grant.alias("g"), fund.alias("f")
    cond = (F.col("g.geoid").eqNullSafe(F.col("f.geoid"))
            & F.col("g.casecount").eqNullSafe(F.col("f.casecount")))
    paired = g.join(f, cond)
    return paired.select(
        F.col("g.geoid").alias("geoid"), F.col("g.state_name").alias("state_name"),
        F.col("g.casecount").alias("casecount"), F.col("g.censuspop2018").alias("censuspop2018"),
        F.col("g.dollars_percase_rank").alias("grant_percase_rank"),
        F.col("f.dollars_percase_rank").alias("fund_percase_rank"),
        (F.col("f.dollars_percase_rank") - F.col("g.dollars_percase_rank")).alias("percase_rank_change"),
        F.col("g.dollars_percapita_rank").alias("grant_percapita_rank"),
        F.col("f.dollars_percapita_rank").alias("fund_percapita_rank"),
        (F.col("f.dollars_percapita_rank") - F.col("g.dollars_percapita_rank"))
        .alias("percapita_rank_change"))


def _strict_total(column: str, window) -> Column:
    """Sum over the window; null if any value in it is null."""
    c = F.col(column)
    return F.when(F.count(c).over(window) == F.count(F.lit(1)).over(window), F.sum(c).over(window))

def grant_concentration(spark: SparkSession, base_dir: str,
                        source: AwardSource | None = None) -> DataFrame:
    """How evenly scoped grant dollars follow population (a Lorenz table).

    One row per state with a name and a population, ordered from the least
    to the most dollars per person (ties by state).  Each row has its share
    of all population and of all dollars, and the running totals of both
    shares in that order: if money followed population exactly, the two
    running shares would be equal on every row.  Amounts whose text does not
    parse are left out of the dollar totals (``award_parse_audit`` lists
    them), so one bad row does not blank a state.  The running window covers
    at most one row per state.
    """
    scoped = award_source(spark, base_dir, source).scoped()
    totals = breakdown(scoped, ["state"], skip_nulls=True, sort=False).select("state", "total_dollars")
    named = join_inner_using(totals, code_crosswalk_frame(read_table(spark, base_dir, "codes")), "state")
    joined = join_inner_mapped(named, population(spark, base_dir).select("name", "censuspop2018"),
                               "state_name", "name")
    rated = joined.withColumn("dollars_percapita", ratio("total_dollars", "censuspop2018"))
    # Totals over all rows from a window rather than scalar subqueries, so
    # the award scan and joins run once; the rows are at most one per state.
    everything = Window.partitionBy()
    pop_total = _strict_total("censuspop2018", everything)
    dollar_total = _strict_total("total_dollars", everything)
    order = [F.col("dollars_percapita").asc_nulls_last(), F.col("state")]
    running = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = rated.withColumns({
        "population_share": F.try_divide(F.col("censuspop2018").cast("double"), pop_total.cast("double")),
        "dollar_share": F.try_divide(F.col("total_dollars").cast("double"), dollar_total.cast("double")),
        "cumulative_population_share": F.try_divide(
            F.sum("censuspop2018").over(running).cast("double"), pop_total.cast("double")),
        "cumulative_dollar_share": F.try_divide(
            F.sum("total_dollars").over(running).cast("double"), dollar_total.cast("double")),
    })
    return shares.select("state", "state_name", "censuspop2018", "total_dollars", "dollars_percapita",
                         "population_share", "dollar_share", "cumulative_population_share",
                         "cumulative_dollar_share").orderBy(*order)


# Word in a program title that marks a hospital program (any case).
HOSPITAL_KEYWORD = "HOSPITAL"


def hospital_grants_vs_fund(spark: SparkSession, base_dir: str,
                            source: AwardSource | None = None) -> DataFrame:
    """Hospital program grants beside hospital fund payments, per state.

    Two federal streams paid hospitals: grants of programs whose title names
    hospitals, and the hospital fund.  For each state in scope that has a
    name and a population: the fund's facilities and dollars, the scoped
    hospital-program grant records and dollars (missing amounts skipped; a
    state without such grants has 0 records and 0 dollars), both per person
    with their ranks, the gap between the two ranks and grant dollars per
    fund dollar.  Grants are aggregated per state before the join, so the
    ranking windows cover at most one row per state.
    """
    scoped = award_source(spark, base_dir, source).scoped()
    hospital = scoped.where(contains_word("cfda_program_title", HOSPITAL_KEYWORD, ignore_case=True))
    grants = breakdown(hospital, ["state"], count_name="grant_records", total_name="grant_dollars",
                       skip_nulls=True, sort=False)
    fund = read_table(spark, base_dir, "fund")
    codes = read_table(spark, base_dir, "codes")
    in_scope = keep_keys(fund, jurisdiction_order_frame(codes).select("state"), "state").select(
        "state", "num_facilities", F.col("total_dollars").alias("fund_dollars"))
    named = join_inner_using(in_scope, code_crosswalk_frame(codes), "state")
    joined = join_inner_mapped(named, population(spark, base_dir).select("name", "censuspop2018"),
                               "state_name", "name")
    paired = join_on(joined, grants, [("state", "state")], "left")
    found = F.col("grant_records").isNotNull()
    filled = paired.withColumns({
        "grant_records": F.coalesce(F.col("grant_records"), F.lit(0).cast("bigint")),
        "grant_dollars": F.when(found, F.col("grant_dollars")).otherwise(F.lit(0).cast("decimal(28,2)")),
    })
    rated = filled.withColumns({
        "grant_dollars_percapita": ratio("grant_dollars", "censuspop2018"),
        "fund_dollars_percapita": ratio("fund_dollars", "censuspop2018"),
        "grant_per_fund_dollar": ratio("grant_dollars", "fund_dollars"),
    })
    ranked = rank_descending(rated, {
        "grant_percapita_rank": "grant_dollars_percapita",
        "fund_percapita_rank": "fund_dollars_percapita",
    })
    spread = rank_spread(ranked, {"rank_gap": ("grant_percapita_rank", "fund_percapita_rank")})
    return spread.select("state", "state_name", "censuspop2018", "num_facilities", "fund_dollars",
                         "grant_records", "grant_dollars", "fund_dollars_percapita",
                         "grant_dollars_percapita", "fund_percapita_rank", "grant_percapita_rank",
                         "rank_gap", "grant_per_fund_dollar")

# --- reference SQL (DuckDB, over the input tables as views) -----------------

def _scorecard_ctes(totals_sql: str) -> str:
    from apportion.plans.awards import SCOPE_CTES_SQL
    from apportion.plans.population import CODE_CROSSWALK_SQL, PREPARE_POPULATION_SQL
    from apportion.plans.supplies import PREPARE_CASES_SQL, rank_sql, ratio_sql

    return f"""{SCOPE_CTES_SQL},
totals AS ({totals_sql}),
xw AS ({CODE_CROSSWALK_SQL}), pop AS ({PREPARE_POPULATION_SQL}), cases AS ({PREPARE_CASES_SQL}),
j AS (SELECT p.geoid, x.state_name, t.total_dollars, c.term_case_counts AS casecount, p.censuspop2018
      FROM totals t JOIN xw x ON t.state = x.state JOIN pop p ON x.state_name = p.name
      JOIN cases c ON x.state_name = c.name),
r AS (SELECT *, {ratio_sql('total_dollars', 'casecount')} AS dollars_percase,
                {ratio_sql('total_dollars', 'censuspop2018')} AS dollars_percapita FROM j),
k AS (SELECT *, {rank_sql('casecount')} AS casecount_rank, {rank_sql('dollars_percase')} AS dollars_percase_rank,
                {rank_sql('censuspop2018')} AS pop_rank, {rank_sql('dollars_percapita')} AS dollars_percapita_rank
      FROM r),
card AS (SELECT geoid, state_name, total_dollars, casecount, dollars_percase, censuspop2018,
                dollars_percapita, casecount_rank, dollars_percase_rank,
                abs(casecount_rank - dollars_percase_rank) AS rankspread_casecount_dollarspercase,
                pop_rank, dollars_percapita_rank,
                abs(pop_rank - dollars_percapita_rank) AS rankspread_population_dollarsperpop
         FROM k)"""


GRANT_SCORECARD_CTES_SQL = _scorecard_ctes(
    "SELECT state, CAST(CASE WHEN count(award_amount) = count(*) THEN sum(award_amount) END "
    "AS DECIMAL(28,2)) AS total_dollars FROM scoped GROUP BY state")
FUND_SCORECARD_CTES_SQL = _scorecard_ctes(
    "SELECT state, total_dollars FROM fund WHERE state IN (SELECT state FROM codes51)")
GRANT_SCORECARD_SQL = GRANT_SCORECARD_CTES_SQL + " SELECT * FROM card"
FUND_SCORECARD_SQL = FUND_SCORECARD_CTES_SQL + " SELECT * FROM card"


def _per_person_within_sql(group: str) -> str:
    from apportion.plans.awards import SCOPE_CTES_SQL
    from apportion.plans.population import CODE_CROSSWALK_SQL, PREPARE_POPULATION_SQL
    from apportion.plans.supplies import rank_sql, ratio_sql

    return f"""{SCOPE_CTES_SQL},
t AS (SELECT state, {group}, CAST(CASE WHEN count(award_amount) = count(*) THEN sum(award_amount) END
             AS DECIMAL(28,2)) AS total_dollars FROM scoped GROUP BY state, {group}),
xw AS ({CODE_CROSSWALK_SQL}), pop AS ({PREPARE_POPULATION_SQL}),
r AS (SELECT t.{group}, t.state, t.total_dollars, p.censuspop2018,
             {ratio_sql('t.total_dollars', 'p.censuspop2018')} AS dollars_percapita
      FROM t JOIN xw x ON t.state = x.state JOIN pop p ON x.state_name = p.name)
SELECT *, {rank_sql('dollars_percapita', group)} AS rank FROM r"""


GRANT_SCORECARD_BY_AGENCY_SQL = _per_person_within_sql("opdiv")
GRANT_SCORECARD_BY_PROGRAM_SQL = _per_person_within_sql("cfda_program_title")


def _facility_sql() -> str:
    from apportion.plans.awards import JURISDICTION_ORDER_SQL
    from apportion.plans.population import CODE_CROSSWALK_SQL, PREPARE_POPULATION_SQL
    from apportion.plans.supplies import rank_sql, ratio_sql

    return f"""
WITH codes51 AS ({JURISDICTION_ORDER_SQL}), xw AS ({CODE_CROSSWALK_SQL}), pop AS ({PREPARE_POPULATION_SQL}),
j AS (SELECT f.state, x.state_name, p.geoid, f.num_facilities, f.total_dollars, p.censuspop2018
      FROM fund f JOIN xw x ON f.state = x.state JOIN pop p ON x.state_name = p.name
      WHERE f.state IN (SELECT state FROM codes51)),
r AS (SELECT *, {ratio_sql('total_dollars', 'num_facilities')} AS dollars_per_facility,
                {ratio_sql('CAST(num_facilities AS DOUBLE) * 100000.0', 'censuspop2018')} AS facilities_per_100k
      FROM j)
SELECT *, {rank_sql('dollars_per_facility')} AS dollars_per_facility_rank,
          {rank_sql('facilities_per_100k')} AS facilities_per_100k_rank,
          {rank_sql('censuspop2018')} AS pop_rank
FROM r"""


FUND_FACILITY_SCORECARD_SQL = _facility_sql()

SCORECARD_RANK_CHANGES_SQL = f"""
WITH g AS (SELECT DISTINCT geoid, state_name, casecount, censuspop2018, dollars_percase_rank,
                  dollars_percapita_rank FROM ({GRANT_SCORECARD_SQL})),
f AS (SELECT DISTINCT geoid, state_name, casecount, censuspop2018, dollars_percase_rank,
             dollars_percapita_rank FROM ({FUND_SCORECARD_SQL}))
SELECT g.geoid, g.state_name, g.casecount, g.censuspop2018,
       g.dollars_percase_rank AS grant_percase_rank, f.dollars_percase_rank AS fund_percase_rank,
       f.dollars_percase_rank - g.dollars_percase_rank AS percase_rank_change,
       g.dollars_percapita_rank AS grant_percapita_rank, f.dollars_percapita_rank AS fund_percapita_rank,
       f.dollars_percapita_rank - g.dollars_percapita_rank AS percapita_rank_change
FROM g JOIN f ON g.geoid IS NOT DISTINCT FROM f.geoid AND g.casecount IS NOT DISTINCT FROM f.casecount
"""


def _concentration_sql() -> str:
    from apportion.plans.awards import SCOPE_CTES_SQL
    from apportion.plans.population import CODE_CROSSWALK_SQL, PREPARE_POPULATION_SQL
    from apportion.plans.supplies import ratio_sql

    strict = "CASE WHEN count({c}) = count(*) THEN sum({c}) END"
    return f"""{SCOPE_CTES_SQL},
t AS (SELECT state, CAST(sum(award_amount) AS DECIMAL(28,2)) AS total_dollars FROM scoped GROUP BY state),
xw AS ({CODE_CROSSWALK_SQL}), pop AS ({PREPARE_POPULATION_SQL}),
r AS (SELECT t.state, x.state_name, p.censuspop2018, t.total_dollars,
             {ratio_sql('t.total_dollars', 'p.censuspop2018')} AS dollars_percapita
      FROM t JOIN xw x ON t.state = x.state JOIN pop p ON x.state_name = p.name),
tot AS (SELECT {strict.format(c='censuspop2018')} AS pop_total, {strict.format(c='total_dollars')} AS dollar_total
        FROM r)
SELECT state, state_name, censuspop2018, total_dollars, dollars_percapita,
       CAST(censuspop2018 AS DOUBLE) / CAST(pop_total AS DOUBLE) AS population_share,
       CAST(total_dollars AS DOUBLE) / CAST(dollar_total AS DOUBLE) AS dollar_share,
       CAST(sum(censuspop2018) OVER w AS DOUBLE) / CAST(pop_total AS DOUBLE) AS cumulative_population_share,
       CAST(sum(total_dollars) OVER w AS DOUBLE) / CAST(dollar_total AS DOUBLE) AS cumulative_dollar_share
FROM r, tot
WINDOW w AS (ORDER BY dollars_percapita ASC NULLS LAST, state ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


GRANT_CONCENTRATION_SQL = _concentration_sql()


def _hospital_sql() -> str:
    from apportion.plans.awards import SCOPE_CTES_SQL
    from apportion.plans.population import CODE_CROSSWALK_SQL, PREPARE_POPULATION_SQL
    from apportion.plans.supplies import rank_sql, ratio_sql

    return f"""{SCOPE_CTES_SQL},
xw AS ({CODE_CROSSWALK_SQL}), pop AS ({PREPARE_POPULATION_SQL}),
g AS (SELECT state, count(*) AS grant_records, sum(award_amount) AS grant_dollars FROM scoped
      WHERE contains(upper(cfda_program_title), '{HOSPITAL_KEYWORD}') GROUP BY state),
j AS (SELECT f.state, x.state_name, p.censuspop2018, f.num_facilities, f.total_dollars AS fund_dollars,
             CASE WHEN g.grant_records IS NULL THEN 0 ELSE g.grant_records END AS grant_records,
             CASE WHEN g.grant_records IS NULL THEN CAST(0 AS DECIMAL(28,2)) ELSE g.grant_dollars END
               AS grant_dollars
      FROM fund f JOIN xw x ON f.state = x.state JOIN pop p ON x.state_name = p.name
      LEFT JOIN g ON f.state = g.state
      WHERE f.state IN (SELECT state FROM codes51)),
r AS (SELECT *, {ratio_sql('fund_dollars', 'censuspop2018')} AS fund_dollars_percapita,
                {ratio_sql('grant_dollars', 'censuspop2018')} AS grant_dollars_percapita,
                {ratio_sql('grant_dollars', 'fund_dollars')} AS grant_per_fund_dollar
      FROM j),
k AS (SELECT *, {rank_sql('fund_dollars_percapita')} AS fund_percapita_rank,
                {rank_sql('grant_dollars_percapita')} AS grant_percapita_rank
      FROM r)
SELECT state, state_name, censuspop2018, num_facilities, fund_dollars, grant_records, grant_dollars,
       fund_dollars_percapita, grant_dollars_percapita, fund_percapita_rank, grant_percapita_rank,
       abs(grant_percapita_rank - fund_percapita_rank) AS rank_gap, grant_per_fund_dollar
FROM k"""


HOSPITAL_GRANTS_VS_FUND_SQL = _hospital_sql()
