"""What the scope of the money analysis leaves out, and what that changes.

``scope_exclusion_steps`` accounts for every record and dollar that a scoping
step removes; ``scope_sensitivity`` shows how each state would rank if one of
the exclusions were lifted.  Both read the award export once: the rows carry
flags for all steps, and are aggregated before anything else happens.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.functions.arith import ratio
from apportion.operators.joins import join_on
from apportion.operators.ranking import rank_descending
from apportion.plans.awards import (
    NATIONAL_AWARD_RULES,
    RESEARCH_AGENCY_RULES,
    SCOPE_CTES_SQL,
    AwardSource,
    award_source,
    jurisdiction_order_frame,
    state_award_frame,
)
from apportion.plans.scorecards import attach_denominators, denominators
from apportion.sources.tables import read_table

DOLLARS = "decimal(28,2)"


def exclusion_steps_frame(awards: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per scoping step with the records and dollars that it removes and leaves.

    ``awards`` are cleaned.  Step 1 keeps the states, the others apply the
    exclusion rules in their order; a null in a step's column removes the row.
    """
    rules = RESEARCH_AGENCY_RULES + NATIONAL_AWARD_RULES
    last = len(rules) + 1
    # The first exclusion that removes a row, and whether a null did it.
    step, by_null = F.lit(last + 1), F.lit(False)
    for k, (column, value) in reversed(list(enumerate(rules, start=2))):
        goes = F.col(column).isNull() | (F.col(column) == value)
        step, by_null = F.when(goes, k).otherwise(step), F.when(goes, F.col(column).isNull()).otherwise(by_null)
    totals = (awards.select("state", step.alias("step"), by_null.alias("by_null"), "award_amount")
              .groupBy("state", "step", "by_null").agg(F.count("*").alias("records"), F.sum("award_amount").alias("dollars")))
    scope = jurisdiction_order_frame(codes).select("state", F.lit(True).alias("in_scope"))
    placed = join_on(totals, scope, [("state", "state")], "left", broadcast_right=True).select(
        F.when(F.col("in_scope"), F.col("step")).otherwise(1).alias("step"),
        F.when(F.col("in_scope"), F.col("by_null")).otherwise(F.col("state").isNull()).alias("by_null"), "records", "dollars")

    def total(column: str, rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col(column))), F.lit(0))

    steps = [F.struct(
        F.lit(k).alias("step"), total("records", F.col("step") == k).alias("records_removed"),
        total("records", (F.col("step") == k) & F.col("by_null")).alias("null_records"),
        total("dollars", F.col("step") == k).cast(DOLLARS).alias("dollars_removed"),
        total("records", F.col("step") > k).alias("records_left"),
        total("dollars", F.col("step") > k).cast(DOLLARS).alias("dollars_left")) for k in range(1, last + 1)]
    return placed.agg(F.array(*steps).alias("steps")).select(F.inline("steps"))


def scope_exclusion_steps(spark: SparkSession, base_dir: str, source: AwardSource | None = None) -> DataFrame:
    """Records and dollars that each scoping step removes from the award export."""
    return exclusion_steps_frame(award_source(spark, base_dir, source).cleaned(), read_table(spark, base_dir, "codes"))


# Exclusions that are lifted one at a time: name in the report and rules.
LIFTED = {
    "nih": RESEARCH_AGENCY_RULES,
    "recipients": tuple(rule for rule in NATIONAL_AWARD_RULES if rule[0] == "recipient_name"),
    "title": tuple(rule for rule in NATIONAL_AWARD_RULES if rule[0] == "award_title"),
}


def sensitivity_totals(states: DataFrame) -> DataFrame:
    """Per state, the known dollars in scope, and with each exclusion lifted."""
    passes = {name: reduce(lambda a, b: a & b, [F.coalesce(F.col(c) != v, F.lit(False)) for c, v in rules])
              for name, rules in LIFTED.items()}
    flagged = states.select("state", "award_amount", *(rule.alias(name) for name, rule in passes.items()))
    without = {name: reduce(lambda a, b: a & b, [F.col(other) for other in LIFTED if other != name]) for name in LIFTED}
    everything = reduce(lambda a, b: a & b, map(F.col, LIFTED))
    return (flagged.where(reduce(lambda a, b: a | b, without.values())).groupBy("state").agg(
        F.sum(F.when(everything, F.col("award_amount"))).cast(DOLLARS).alias("total_dollars"),
        *(F.sum(F.when(rows, F.col("award_amount"))).cast(DOLLARS).alias(f"total_with_{name}") for name, rows in without.items())))


def scope_sensitivity(spark: SparkSession, base_dir: str, source: AwardSource | None = None) -> DataFrame:
    """Each state's dollars and rank per case, and how they change if one exclusion is lifted.

    Ranks cover a few rows per state.
    """
    awards = award_source(spark, base_dir, source).cleaned()
    totals = sensitivity_totals(state_award_frame(awards, read_table(spark, base_dir, "codes")))
    joined = attach_denominators(totals, *denominators(spark, base_dir))
    variants = {"percase_rank": "total_dollars"} | {f"percase_rank_with_{name}": f"total_with_{name}" for name in LIFTED}
    rated = joined.withColumns({f"_{rank}": ratio(total, "casecount") for rank, total in variants.items()})
    ranked = rank_descending(rated, {rank: f"_{rank}" for rank in variants})
    shifts = [F.abs(F.col("percase_rank") - F.col(rank)) for rank in variants if rank != "percase_rank"]
    return ranked.select("geoid", "state_name", "casecount", *variants.values(), *variants,
                         F.greatest(*shifts).alias("largest_shift"))


# --- reference SQL (DuckDB, over the input tables as views) -----------------

def _steps_sql() -> str:
    steps = ["state NOT IN (SELECT state FROM codes51)", "opdiv = 'NIH'", "recipient_name = 'NATIONAL INDIAN HEALTH BOARD, INC'",
             "recipient_name = 'NATIONAL COUNCIL OF URBAN INDIAN HEALTH'", "award_title = 'National Ebola Training and Education Center'"]
    columns = [step.split()[0] for step in steps]
    tables, before = [], "cleaned"
    for k, (step, column) in enumerate(zip(steps, columns), start=1):
        tables.append(f"left{k} AS (SELECT * FROM {before} WHERE NOT ({step}))")
        before = f"left{k}"
    rows = [f"""SELECT {k} AS step, (SELECT count(*) FROM {source}) - (SELECT count(*) FROM left{k}) AS records_removed,
 (SELECT count(*) FROM {source} WHERE {column} IS NULL) AS null_records,
 CAST((SELECT coalesce(sum(award_amount), 0) FROM {source}) - (SELECT coalesce(sum(award_amount), 0) FROM left{k})
      AS DECIMAL(28,2)) AS dollars_removed, (SELECT count(*) FROM left{k}) AS records_left,
 CAST((SELECT coalesce(sum(award_amount), 0) FROM left{k}) AS DECIMAL(28,2)) AS dollars_left"""
            for k, (column, source) in enumerate(zip(columns, ["cleaned", "left1", "left2", "left3", "left4"]), start=1)]
    return f"{SCOPE_CTES_SQL}, {', '.join(tables)} " + " UNION ALL ".join(rows)


def _sensitivity_sql() -> str:
    from apportion.plans.population import CODE_CROSSWALK_SQL, PREPARE_POPULATION_SQL
    from apportion.plans.supplies import PREPARE_CASES_SQL, rank_sql, ratio_sql

    nih = "opdiv <> 'NIH'"
    recipients = ("recipient_name NOT IN ('NATIONAL INDIAN HEALTH BOARD, INC', 'NATIONAL COUNCIL OF URBAN INDIAN HEALTH')")
    title = "award_title <> 'National Ebola Training and Education Center'"
    scopes = {"total_dollars": (nih, recipients, title), "total_with_nih": (recipients, title),
              "total_with_recipients": (nih, title), "total_with_title": (nih, recipients)}
    ranks = dict(zip(scopes, ["percase_rank", "percase_rank_with_nih", "percase_rank_with_recipients", "percase_rank_with_title"]))
    parts = ", ".join(f"s_{name} AS (SELECT state, sum(award_amount) AS dollars FROM states WHERE {' AND '.join(where)} GROUP BY state)"
                      for name, where in scopes.items())
    found = " UNION ".join(f"SELECT state FROM s_{name}" for name in scopes)
    totals = ", ".join(f"CAST((SELECT dollars FROM s_{name} s WHERE s.state = f.state) AS DECIMAL(28,2)) AS {name}" for name in scopes)
    return f"""{SCOPE_CTES_SQL}, {parts}, totals AS (SELECT state, {totals} FROM ({found}) f),
xw AS ({CODE_CROSSWALK_SQL}), pop AS ({PREPARE_POPULATION_SQL}), cases AS ({PREPARE_CASES_SQL}),
j AS (SELECT p.geoid, x.state_name, c.term_case_counts AS casecount, t.* EXCLUDE (state)
      FROM totals t JOIN xw x ON t.state = x.state JOIN pop p ON x.state_name = p.name JOIN cases c ON x.state_name = c.name),
q AS (SELECT *, {', '.join(f"{ratio_sql(name, 'casecount')} AS r_{name}" for name in scopes)} FROM j),
k AS (SELECT * EXCLUDE ({', '.join(f'r_{name}' for name in scopes)}),
             {', '.join(f"{rank_sql(f'r_{name}')} AS {rank}" for name, rank in ranks.items())} FROM q)
SELECT *, greatest(abs(percase_rank - percase_rank_with_nih), abs(percase_rank - percase_rank_with_recipients),
                   abs(percase_rank - percase_rank_with_title)) AS largest_shift FROM k"""


SCOPE_EXCLUSION_STEPS_SQL = _steps_sql()
SCOPE_SENSITIVITY_SQL = _sensitivity_sql()
