"""A later award export against the awards already loaded.

The later export lists only part of the awards, with corrections and new
ones.  Within an award number its rows replace the earlier ones; numbers that
it doesn't list stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.functions.arith import ratio
from apportion.operators.aggregate import breakdown
from apportion.operators.duplicates import replace_by_key, row_digest
from apportion.operators.joins import join_on
from apportion.operators.ranking import rank_descending
from apportion.plans.awards import CLEANED_AWARDS_SQL, SCOPE_CTES_SQL, AwardSource, clean_award_frame, cleaned_awards
from apportion.plans.scorecards import attach_denominators, denominators
from apportion.session import new_run_dir
from apportion.sources.tables import export_report, read_stage, read_table, write_stage

DOLLARS = "decimal(28,2)"
WHEN = ("before", "after")


def cleaned_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The later export, cleaned as the awards are."""
    return clean_award_frame(read_table(spark, base_dir, "award_updates"))


def export_changes_frame(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Award numbers of ``later`` whose set of rows differs from that in ``earlier``.

    Both are cleaned awards.  All rows are compared in one grouping over the
    two exports, so a number or row that repeats very often reaches the shuffle
    once per task.  A digest stands for the text of a row there.  Rows without an
    award number are left out.
    """
    columns = ["award_number", "award_amount", row_digest(earlier.columns).alias("row")]
    both = (earlier.select(*columns, F.lit(True).alias("in_before"))
            .unionByName(later.select(*columns, F.lit(False).alias("in_before"))).where("award_number is not null"))
    rows = both.groupBy("award_number", "award_amount", "row").agg(F.max("in_before").alias("before"), F.max(~F.col("in_before")).alias("after"))
    numbers = rows.groupBy("award_number").agg(
        F.bool_or(F.col("before") != F.col("after")).alias("differs"),
        *(F.count_if(when).alias(f"records_{when}") for when in WHEN),
        *(F.sum(F.when(F.col(when), F.col("award_amount"))).cast(DOLLARS).alias(f"dollars_{when}") for when in WHEN))
    return numbers.where("differs and records_after > 0").select(
        "award_number", F.when(F.col("records_before") == 0, "new").otherwise("changed").alias("change"),
        *(f"records_{when}" for when in WHEN), *(f"dollars_{when}" for when in WHEN))


def award_export_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Awards that the later export adds or corrects, saved beside a report of its rows without an award number."""
    run = new_run_dir(spark, "award_export_changes")
    later = cleaned_updates(spark, base_dir)
    export_report(later.where("award_number is null"), f"{run}/rows_without_number")
    return read_stage(spark, write_stage(export_changes_frame(cleaned_awards(spark, base_dir), later), f"{run}/changes"))


def scorecard_update_frame(totals_before: DataFrame, totals_after: DataFrame, crosswalk: DataFrame,
                           population: DataFrame, cases: DataFrame) -> DataFrame:
    """Both scorecards side by side from (state, total_dollars) rows before and after an update."""
    sides = [totals.select("state", F.col("total_dollars").alias(f"total_dollars_{when}"))
             for totals, when in zip((totals_before, totals_after), WHEN)]
    joined = attach_denominators(sides[0].join(sides[1], "state", "full"), crosswalk, population, cases)
    measures = {"percase": "casecount", "percapita": "censuspop2018"}
    rated = joined.withColumns({f"{measure}_{when}": ratio(f"total_dollars_{when}", of)
                                for measure, of in measures.items() for when in WHEN})
    ranked = rank_descending(rated, {f"{measure}_rank_{when}": f"{measure}_{when}" for measure in measures for when in WHEN})
    columns = ["geoid", "state_name", "casecount", "censuspop2018", *(f"total_dollars_{when}" for when in WHEN)]
    for measure in measures:
        columns += [*(f"{measure}_{when}" for when in WHEN), *(f"{measure}_rank_{when}" for when in WHEN),
                    (F.col(f"{measure}_rank_before") - F.col(f"{measure}_rank_after")).alias(f"{measure}_rank_change")]
    return ranked.select(*columns)


def distinct_state_totals(rows: DataFrame) -> DataFrame:
    """Records and known dollars per state, exact repeats of a row counted once."""
    distinct = rows.select("state", "award_amount", row_digest(rows.columns).alias("row")).distinct()
    return breakdown(distinct, ["state"], skip_nulls=True, sort=False)


def grant_scorecard_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """State scorecard before and after the later export, with the moves in rank.

    Exact repeats count once on both sides.  Saves the updated award table, the
    comparison, and the comparison as one CSV report.
    """
    run = new_run_dir(spark, "grant_scorecard_update")
    updated = read_stage(spark, write_stage(
        replace_by_key(cleaned_awards(spark, base_dir), cleaned_updates(spark, base_dir), "award_number"), f"{run}/awards"))
    before = distinct_state_totals(AwardSource(spark, base_dir).scoped())
    after = breakdown(AwardSource(spark, base_dir, cleaned=updated).scoped(), ["state"], skip_nulls=True, sort=False)
    card = read_stage(spark, write_stage(scorecard_update_frame(before, after, *denominators(spark, base_dir)), f"{run}/table"))
    export_report(card, f"{run}/report", single_file=True)
    return card


# --- reference SQL (DuckDB, over the input tables as views) -----------------

CLEANED_UPDATES_SQL = CLEANED_AWARDS_SQL.replace("FROM awards", "FROM award_updates")

AWARD_EXPORT_CHANGES_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM ({CLEANED_AWARDS_SQL}) WHERE award_number IS NOT NULL),
a AS (SELECT DISTINCT * FROM ({CLEANED_UPDATES_SQL}) WHERE award_number IS NOT NULL),
differing AS (SELECT award_number FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
              UNION SELECT award_number FROM (SELECT * FROM b EXCEPT SELECT * FROM a)),
nb AS (SELECT award_number, count(*) AS n, sum(award_amount) AS dollars FROM b GROUP BY 1),
na AS (SELECT award_number, count(*) AS n, sum(award_amount) AS dollars FROM a GROUP BY 1)
SELECT award_number, CASE WHEN nb.n IS NULL THEN 'new' ELSE 'changed' END AS change,
       coalesce(nb.n, 0) AS records_before, na.n AS records_after,
       CAST(nb.dollars AS DECIMAL(28,2)) AS dollars_before, CAST(na.dollars AS DECIMAL(28,2)) AS dollars_after
FROM na LEFT JOIN nb USING (award_number) WHERE award_number IN (SELECT award_number FROM differing)
"""


def _update_sql() -> str:
    from apportion.plans.population import CODE_CROSSWALK_SQL, PREPARE_POPULATION_SQL
    from apportion.plans.supplies import PREPARE_CASES_SQL, rank_sql, ratio_sql

    scope = SCOPE_CTES_SQL.split("scoped AS (SELECT * FROM no_nih")[1].rstrip().removesuffix(")")
    def total(rows: str) -> str:
        return (f"SELECT state, sum(award_amount) AS dollars FROM (SELECT * FROM {rows} WHERE state IN (SELECT state FROM codes51) "
                f"AND opdiv <> 'NIH') {scope} GROUP BY state")
    parts = []
    for measure in ("percase", "percapita"):
        parts += [f"{measure}_before, {measure}_after", *(f"{rank_sql(f'{measure}_{when}')} AS {measure}_rank_{when}" for when in WHEN),
                  f"{measure}_rank_before - {measure}_rank_after AS {measure}_rank_change"]
    return f"""{SCOPE_CTES_SQL},
b AS (SELECT DISTINCT * FROM cleaned), u AS (SELECT DISTINCT * FROM ({CLEANED_UPDATES_SQL})),
a AS (SELECT * FROM u UNION ALL (SELECT * FROM (SELECT * FROM b EXCEPT SELECT * FROM u) x WHERE award_number IS NULL
      OR award_number NOT IN (SELECT award_number FROM u WHERE award_number IS NOT NULL))),
tb AS ({total('b')}), ta AS ({total('a')}),
t AS (SELECT coalesce(tb.state, ta.state) AS state, CAST(tb.dollars AS DECIMAL(28,2)) AS total_dollars_before,
             CAST(ta.dollars AS DECIMAL(28,2)) AS total_dollars_after FROM tb FULL JOIN ta ON tb.state = ta.state),
xw AS ({CODE_CROSSWALK_SQL}), pop AS ({PREPARE_POPULATION_SQL}), cases AS ({PREPARE_CASES_SQL}),
j AS (SELECT p.geoid, x.state_name, c.term_case_counts AS casecount, p.censuspop2018, total_dollars_before, total_dollars_after
      FROM t JOIN xw x ON t.state = x.state JOIN pop p ON x.state_name = p.name JOIN cases c ON x.state_name = c.name),
r AS (SELECT *, {', '.join(f"{ratio_sql(f'total_dollars_{when}', of)} AS {measure}_{when}"
                           for measure, of in (('percase', 'casecount'), ('percapita', 'censuspop2018')) for when in WHEN)} FROM j)
SELECT geoid, state_name, casecount, censuspop2018, total_dollars_before, total_dollars_after, {', '.join(parts)} FROM r"""


GRANT_SCORECARD_UPDATE_SQL = _update_sql()
