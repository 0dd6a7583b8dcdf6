"""Which sources know each jurisdiction.

A jurisdiction is missing from a scorecard when one of the joined sources
doesn't have it under the same code or name.  Every source is counted by its
key first, so joining the counts never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.functions.text import normalize_key
from apportion.plans.awards import JURISDICTION_ORDER_SQL, SCOPE_CTES_SQL, AwardSource, award_source
from apportion.plans.population import code_crosswalk_frame, population
from apportion.plans.scorecards import fund_totals
from apportion.plans.supplies import prepare_cases_frame
from apportion.sources.tables import read_table


def jurisdiction_coverage(spark: SparkSession, base_dir: str, source: AwardSource | None = None) -> DataFrame:
    """Rows that each source has for every code and name of the code table, territories included.

    A jurisdiction is in a scorecard if its money, population and cases are all
    known: these are the sources that a scorecard joins.
    """
    sources = {
        "scoped_awards": ("state", award_source(spark, base_dir, source).scoped().select("state")),
        "fund_rows": ("state", read_table(spark, base_dir, "fund").select("state")),
        "population_rows": ("state_name", population(spark, base_dir).select("name")),
        "case_rows": ("state_name", prepare_cases_frame(read_table(spark, base_dir, "case_counts")).select("name")),
        "delivery_rows": ("state_name", read_table(spark, base_dir, "deliveries").select(normalize_key("name"))),
        "boundary_rows": ("state", read_table(spark, base_dir, "boundaries").select("STUSPS")),
        "scoped_fund": ("state", fund_totals(spark, base_dir).select("state")),
    }
    found = code_crosswalk_frame(read_table(spark, base_dir, "codes"))
    for name, (key, rows) in sources.items():
        found = found.join(rows.toDF(key).groupBy(key).agg(F.count("*").alias(name)), key, "left")
    counts = found.fillna(0, subset=list(sources))
    joined = (F.col("population_rows") > 0) & (F.col("case_rows") > 0)
    return counts.select(
        "state", "state_name", *(name for name in sources if name != "scoped_fund"),
        (joined & (F.col("scoped_awards") > 0)).alias("in_grant_scorecard"),
        (joined & (F.col("scoped_fund") > 0)).alias("in_fund_scorecard"))


# --- reference SQL (DuckDB, over the input tables as views) -----------------

def _coverage_sql() -> str:
    from apportion.plans.population import CODE_CROSSWALK_SQL, PREPARE_POPULATION_SQL
    from apportion.plans.supplies import PREPARE_CASES_SQL, key_sql

    card = ("EXISTS (SELECT 1 FROM {0} t JOIN pop p ON p.name = x.state_name JOIN cases c ON c.name = x.state_name "
            "WHERE t.state = x.state)")
    return f"""{SCOPE_CTES_SQL}, pop AS ({PREPARE_POPULATION_SQL}), cases AS ({PREPARE_CASES_SQL}),
scoped_fund AS (SELECT state FROM fund WHERE state IN (SELECT state FROM ({JURISDICTION_ORDER_SQL})))
SELECT x.state, x.state_name, (SELECT count(*) FROM scoped WHERE state = x.state) AS scoped_awards,
       (SELECT count(*) FROM fund WHERE state = x.state) AS fund_rows,
       (SELECT count(*) FROM pop WHERE name = x.state_name) AS population_rows,
       (SELECT count(*) FROM cases WHERE name = x.state_name) AS case_rows,
       (SELECT count(*) FROM deliveries WHERE {key_sql('name')} = x.state_name) AS delivery_rows,
       (SELECT count(*) FROM boundaries WHERE STUSPS = x.state) AS boundary_rows,
       {card.format('scoped')} AS in_grant_scorecard, {card.format('scoped_fund')} AS in_fund_scorecard
FROM ({CODE_CROSSWALK_SQL}) x"""


JURISDICTION_COVERAGE_SQL = _coverage_sql()
