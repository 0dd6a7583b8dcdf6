"""Whether money and supplies followed population or need.

For every resource, places are ranked by what they received and by population
or case counts; the correlation of the two rankings is near 1 if the resource
followed the need and near 0 if it did not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.operators.aggregate import breakdown
from apportion.operators.ranking import rank_correlations
from apportion.plans.awards import SCOPE_CTES_SQL, AwardSource, award_source
from apportion.plans.scorecards import attach_denominators, denominators, fund_totals
from apportion.plans.supplies import SUPPLY_ITEMS, merged_deliveries
from apportion.session import new_run_dir

NEEDS = ("population", "cases")


def place_amounts(spark: SparkSession, base_dir: str, source: AwardSource | None = None) -> DataFrame:
    """(resource, amount, population, cases) for every place: states for money, delivery lines for supplies."""
    grants = breakdown(award_source(spark, base_dir, source).scoped(), ["state"], skip_nulls=True, sort=False)
    parts = []
    for resource, totals in (("grants", grants), ("fund", fund_totals(spark, base_dir))):
        joined = attach_denominators(totals.select("state", "total_dollars"), *denominators(spark, base_dir))
        parts.append(joined.select(F.lit(resource).alias("resource"), F.col("total_dollars").cast("double").alias("amount"),
                                   F.col("censuspop2018").alias("population"), F.col("casecount").alias("cases")))
    items = F.explode(F.array(*(F.struct(F.lit(item).alias("resource"), F.col(item).cast("double").alias("amount"))
                                for item in SUPPLY_ITEMS.values())))
    lines = merged_deliveries(spark, base_dir).select(
        items.alias("item"), F.col("censuspop2010").alias("population"), F.col("casecount").alias("cases"))
    return parts[0].union(parts[1]).union(lines.select("item.*", "population", "cases"))


def need_correlation(spark: SparkSession, base_dir: str, source: AwardSource | None = None) -> DataFrame:
    """Rank correlation of every resource with population and with case counts, over places that have both."""
    needs = F.explode(F.array(*(F.struct(F.lit(need).alias("need"), F.col(need).alias("y")) for need in NEEDS)))
    pairs = (place_amounts(spark, base_dir, source).select("resource", F.col("amount").alias("x"), needs.alias("need"))
             .select(F.concat_ws("/", "resource", "need.need").alias("metric"), "x", "need.y"))
    found = rank_correlations(pairs, new_run_dir(spark, "need_correlation"))
    rows = [(resource, need) for resource in ("grants", "fund", *SUPPLY_ITEMS.values()) for need in NEEDS]
    every = spark.createDataFrame(rows, "resource string, need string")
    return every.join(found, F.concat_ws("/", "resource", "need") == F.col("metric"), "left").select(
        "resource", "need", F.coalesce("places", F.lit(0)).alias("places"), "correlation")


# --- reference SQL (DuckDB, over the input tables as views) -----------------

def _correlation_sql() -> str:
    from apportion.plans.awards import JURISDICTION_ORDER_SQL
    from apportion.plans.population import CODE_CROSSWALK_SQL, PREPARE_POPULATION_SQL
    from apportion.plans.supplies import MERGE_DELIVERIES_SQL, PREPARE_CASES_SQL

    items = " UNION ALL ".join(f"SELECT '{item}', CAST({item} AS DOUBLE), censuspop2010, casecount FROM merged"
                               for item in SUPPLY_ITEMS.values())
    mean_rank = "rank() OVER (PARTITION BY resource, need ORDER BY {0}) + (count(*) OVER (PARTITION BY resource, need, {0}) - 1) / 2.0"
    resources = ", ".join(f"('{item}')" for item in ("grants", "fund", *SUPPLY_ITEMS.values()))
    return f"""{SCOPE_CTES_SQL}, merged AS ({MERGE_DELIVERIES_SQL}),
xw AS ({CODE_CROSSWALK_SQL}), pop AS ({PREPARE_POPULATION_SQL}), cases AS ({PREPARE_CASES_SQL}),
totals AS (SELECT 'grants' AS resource, state, CAST(sum(award_amount) AS DOUBLE) AS amount FROM scoped GROUP BY state
           UNION ALL SELECT 'fund', state, CAST(total_dollars AS DOUBLE) FROM fund WHERE state IN (SELECT state FROM ({JURISDICTION_ORDER_SQL}))),
places AS (SELECT t.resource, t.amount, p.censuspop2018 AS population, c.term_case_counts AS cases
           FROM totals t JOIN xw x ON t.state = x.state JOIN pop p ON x.state_name = p.name JOIN cases c ON x.state_name = c.name
           UNION ALL {items}),
pairs AS (SELECT resource, 'population' AS need, amount, population AS y FROM places
          UNION ALL SELECT resource, 'cases', amount, cases FROM places),
ranks AS (SELECT resource, need, {mean_rank.format('amount')} AS a, {mean_rank.format('y')} AS b
          FROM pairs WHERE amount IS NOT NULL AND y IS NOT NULL),
found AS (SELECT resource, need, count(*) AS places, CASE WHEN count(DISTINCT a) > 1 AND count(DISTINCT b) > 1 THEN corr(a, b) END
          AS correlation FROM ranks GROUP BY ALL)
SELECT resource, need, coalesce(places, 0) AS places, correlation
FROM (VALUES {resources}) r(resource) CROSS JOIN (VALUES ('population'), ('cases')) n(need) LEFT JOIN found USING (resource, need)"""


NEED_CORRELATION_SQL = _correlation_sql()
